"""Importance draws, the source audit and the phrase search against brute force
on small texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import divergence, importance, phrases

SCHEMA = "doc_id long, text string, lang string, source string, weight string, terms string, items string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rows():
    rnd = random.Random(8)
    words = "ab le on ti der und the wo ra mi su Été Po x9 7".split()
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.choice([1, 8, 25, 60])))) for i in range(80)]
    item = "the wo ra mi su Été Po x9 7 ab le on"
    rows += [(80, None), (81, ""), (82, " .,;! "), (83, rows[5][1]), (84, "the-wo, RA mi su Été po X9\n7 ab"),
             (85, f"on {item} le {item}"), (86, "ab " * 3000), (87, "lone word"), (88, "Ünü " * 9),
             (89, "the wo ra mi su Été Po x9 7"), (90, "ab le on " * 5)]
    return [(i, t, [None, "en", "de"][i % 3], ["b", "a", None, "é", "solo"][i % 5 if i != 87 else 4], "w", "t", "i")
            for i, t in rows]


ITEMS = [(1, "The wo ra mi su Été Po x9 7 ab le on"), (2, "lone WORD!"), (3, None), (4, " ... "), (5, "not here at all"),
         (10, "The wo ra mi su Été Po x9 7 ab le on"), (11, "ab " * 12), (None, "Ünü ünü"), (12, "le the")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def _buckets(text):
    words = WORD.findall(_lower(text))
    return [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_draw_equals_plain_sums(spark, docs, items):
    corpus = Counter(b for r in _rows() for b in _buckets(r[1]))
    target = Counter(b for _, t in ITEMS for b in _buckets(t))
    s_all, t_all = sum(corpus.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000))))
            for b in corpus}
    want = {}
    for i, text, *_ in _rows():
        found = _buckets(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = [i for i, text, *_ in _rows() if len(WORD.findall(_lower(text))) >= 20]
    best = sorted(long_enough, key=lambda i: (-want[i][2], i))[:30 * len(long_enough) // 100]
    for rank, i in enumerate(best, 1):
        want[i][3] = rank
    rows = importance.draw_like_target(docs, items, percent=30).collect()
    assert {r[0]: list(r[1:]) for r in rows} == want and len(best) > 5


def test_importance_of_odd_tables(spark, docs, items):
    empty = docs.limit(0)
    assert importance.draw_like_target(empty, items, percent=5).count() == 0
    assert importance.draw_like_target(docs, items.limit(0), percent=5).filter("rank is not null").count() > 0
    nameless = spark.createDataFrame([(None, "ab " * 30), (3, "ab " * 30), (3, "ab " * 30)], "doc_id long, text string")
    rows = importance.draw_like_target(nameless, items, percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in rows) == [(0, 0), (3, 1), (3, 2)]


def test_bit_sliced_sums_equal_products(monkeypatch):
    rnd = np.random.default_rng(1)
    counts = rnd.integers(0, 5, (7, 130)) * rnd.integers(0, 900, (7, 130)) * (rnd.random((7, 130)) < 0.4)
    gains = rnd.integers(-20000, 20000, 130)
    assert (importance.sliced_weights(counts, importance.gain_planes(gains)) == counts @ gains).all()
    words = [str(i % 50).encode() for i in range(400)]
    whole = importance.feature_counts(words)
    monkeypatch.setattr(importance, "_STRETCH", 7)
    assert (importance.feature_counts(words) == whole).all() and whole.sum() == 3 * 400 - 3


def _audit(rows, min_docs, top):
    groups = {(r[2] or "", r[3] or ""): Counter() for r in rows}
    in_docs = Counter()
    for _, text, lang, source, *_ in rows:
        found = TERM.findall(_lower(text))
        groups[lang or "", source or ""].update(found)
        in_docs.update((lang or "", t) for t in set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (l, t), n in in_docs.items() if l == lang and n >= min_docs]
        v = len(kept)
        sources = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def share(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (n + v) for t in kept}

        q_lang = share(whole)
        for source, uses in sources.items():
            p = share(uses)
            pairs = [(other, sum((p[t] - q) ** 2 // q for t, q in share(c).items()))
                     for other, c in sources.items() if other != source]
            terms = [(t, (p[t] - q_lang[t]) ** 2 // q_lang[t]) for t in kept if uses[t] and p[t] > q_lang[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)
                        if part == "pair" or rank <= top}
    return out


@pytest.mark.parametrize("min_docs,top", [(3, 4), (1, 200), (10 ** 6, 5)])
def test_source_audit_equals_plain_sums(docs, min_docs, top):
    rows = divergence.audit_sources(docs, min_docs, top).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == _audit(_rows(), min_docs, top)


def test_source_audit_flushes_and_empty(spark, docs, monkeypatch):
    assert divergence.audit_sources(docs.limit(0)).count() == 0

    def batches():
        table = docs.selectExpr("coalesce(lang, '') l", "coalesce(source, '') s", "text").toArrow()
        total = Counter()
        for b in divergence._count_terms(iter(table.to_batches())):
            for lang, source, term, n_docs, uses in zip(*(c.to_pylist() for c in b.columns)):
                total[lang, source, term, "docs"] += n_docs
                total[lang, source, term, "uses"] += uses
        return [(k[0], k[1], k[2], k[3], v) for k, v in total.items()]

    whole = sorted(batches())
    monkeypatch.setattr(divergence, "_MOST_TERMS", 5)
    assert sorted(batches()) == whole


def test_terms_are_counted_source_by_source(docs):
    counted = divergence.kept_terms(docs, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [lang" in counted[counted.index("MapInArrow"):]


def test_equal_rows_are_thinned_in_order():
    high, low = np.array([2, 1, 2, 2, 1, 2]), np.array([3, 1, 3, 3, 1, 4])
    assert divergence._first_of_equal(high, low, 2).tolist() == [0, 1, 2, 4, 5]
    assert divergence._first_of_equal(high[:0], low[:0], 2).tolist() == []


def test_skyband_keeps_rows_beaten_by_few(monkeypatch):
    rnd = np.random.default_rng(2)
    high, low = rnd.integers(0, 30, 700), rnd.integers(0, 30, 700)
    want = [i for i in range(700) if sum((high[:i] >= high[i]) & (low[:i] <= low[i])) < 5]
    for block in (1, 64, 1000):
        monkeypatch.setattr(divergence, "_BLOCK", block)
        assert divergence.skyband(high, low, 5).tolist() == want


def _hits(text, length=10):
    words = WORD.findall(_lower(text))
    hit, found = set(), set()
    for item, phrase in ITEMS:
        phrase = WORD.findall(_lower(phrase))
        size = min(length, len(phrase))
        for a in range(len(phrase) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == phrase[a:a + size]:
                    hit |= set(range(b, b + size))
                    found |= {item} - {None}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes,segment_words", [(1 << 20, 1 << 20), (30, 100)])
def test_phrases_found_as_by_plain_search(docs, items, monkeypatch, block_bytes, segment_words):
    monkeypatch.setattr(phrases, "SEGMENT_WORDS", segment_words)
    rows = phrases.find_test_items(docs, items, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == {r[0]: _hits(r[1]) for r in _rows()}
    assert all(sum(r["ends"]) - sum(r["starts"]) == r["n_hit"] for r in rows)


def test_phrases_of_odd_tables(docs, items):
    assert phrases.find_test_items(docs.limit(0), items).count() == 0
    assert phrases.find_test_items(docs, items.limit(0)).filter("n_hit > 0").count() == 0
    twice = phrases.find_test_items(docs.union(docs), items)
    assert twice.count() == 2 * len(_rows())


def test_a_task_holds_few_segments_at_a_time(spark):
    words = phrases.SEGMENT_WORDS // 2 + 1
    index = phrases.build_index(spark.range(0, 6, 1, 1).selectExpr("id doc_id", f"repeat('a ', {words}) text"))
    in_file = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(in_file) > phrases.SEGMENTS_PER_FILE >= max(in_file)


def test_phrases_started_in_parts(monkeypatch):
    texts = [[b"a", b"b"] * 30, [b"b"], [], [b"a"] * 9]
    wanted = phrases.Phrases([(1, [b"b", b"a", b"b"]), (2, [b"a"] * 3), (3, [b"c", b"a"])], 3)
    index = phrases.invert(texts)
    whole = [sorted(zip(*map(np.ndarray.tolist, phrases.find_phrases(wanted, *index))))]
    monkeypatch.setattr(phrases, "_CANDIDATES", 3)
    assert [sorted(zip(*map(np.ndarray.tolist, phrases.find_phrases(wanted, *index))))] == whole
    assert len(whole[0]) == 29 + 7
