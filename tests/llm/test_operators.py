"""Corpus operators against brute force on small tables made up for the tests,
with nulls, empty and repeated rows, and columns of clashing names."""

import hashlib
import json
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import bpe, exact, language, lines, mixing, near, quality, repeats, shards, urls
from tally.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, hash string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(rnd, n):
    return [rnd.choice("ab le on ti der und the wo ra mi su po".split()) + rnd.choice("xyz") * rnd.randint(0, 2)
            + rnd.choice("bcdfgh") for _ in range(n)]


def _rows():
    rnd = random.Random(4)
    passage = " ".join(_words(rnd, 60))
    line = "All of these forty characters stand in many documents."
    rows = []
    for i in range(60):
        words = _words(rnd, rnd.choice([3, 40, 200]))
        text = " ".join(words)
        if i % 7 == 0:
            text += "\n" + ("  " + line.upper() if i % 2 else line) + "\nend"
        if i % 5 == 0:
            text = text[:50] + passage + text[50:]
        rows.append([i, text])
    near_copy = rows[11][1].split(" ")
    near_copy[-1] = "other"
    rows += [[60, rows[3][1].upper()], [61, rows[3][1]], [62, None], [63, ""], [64, " \n\t"], [65, "1 2 3 !"],
             [66, " ".join(near_copy)], [67, "é" * 30 + rows[3][1]], [68, "\n\n"], [69, "w" * 3000]]
    return [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "é"][min(i % 9, 3)], "s", "h", "z") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_mix_meets_targets_and_repeats(docs, empty):
    weigh = lambda s: mixing.cyclic_weights(s, (5, 2, 1))
    rows = mixing.mix_sources(docs, weigh).collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in _rows()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken, target = {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] + 1e-6
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), weigh).collect())
    assert mixing.mix_sources(empty, weigh).count() == 0
    assert mixing.mixed_documents(docs, weigh).columns == docs.columns


@pytest.mark.parametrize("share,cap", [(1.5, 2.0), (0.4, 1.0), (3.0, 2.0)])
def test_targets_equal_water_filling_by_hand(docs, share, cap):
    sizes = {}
    for r in _rows():
        sizes[r[3]] = sizes.get(r[3], 0) + len(WORD.findall(r[1] or ""))
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1) * 2))
    target, free = {}, set(sizes)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        want = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        above = {s for s in free if want[s] > cap * sizes[s]}
        target |= {s: cap * sizes[s] for s in above} if above else want
        free = free - above if above else set()
    rows = mixing.mix_sources(docs, lambda s: mixing.cyclic_weights(s, (5, 2, 1)), share, cap).collect()
    assert {r["source"]: r["source_size"] for r in rows} == sizes
    assert all(r["target"] == pytest.approx(target[r["source"]]) for r in rows)


def test_the_mix_holds_each_document_as_often_as_it_is_taken(docs):
    weigh = lambda s: mixing.cyclic_weights(s, (5, 2, 1))
    times = Counter(r["doc_id"] for r in mixing.mixed_documents(docs, weigh).collect())
    taken = {r["doc_id"] for r in mixing.mix_sources(docs, weigh).filter("copies > 0").collect()}
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in _rows()}
    assert set(times) == taken and max(times.values()) <= 2
    assert abs(sum(sizes[i] * n for i, n in times.items()) - 1.5 * sum(sizes.values())) <= 4 * 45


def test_shards_only_move_into_the_new_one(docs, empty):
    now = shards.shard_rows(docs, 5).collect()
    texts = {r[0]: (r[1] or "").encode() for r in _rows()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in now} == {
        i: (len(t) + 8, crc32(t)) for i, t in texts.items()}
    assert all(r["grown_shard"] in (r["shard"], 5) for r in now) and len(now) == docs.count()
    more = {r["doc_id"]: r["shard"] for r in shards.shard_rows(docs, 6).collect()}
    assert all(more[r["doc_id"]] == r["grown_shard"] for r in now)
    for shard in range(5):
        slots = sorted(r["slot"] for r in now if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.shard_rows(empty, 5).count() == 0


@pytest.mark.parametrize("content_hash", [exact.first_128_bits, lambda digest: F.substring(digest, 1, 1)])
def test_exact_copies_even_if_hashes_collide(docs, empty, content_hash):
    groups = {}
    for r in _rows():
        groups.setdefault(_lower(r[1]), []).append(r[0])
    want = {i: (max(g), len(g), i == max(g), _sha(t)) for t, g in groups.items() for i in g}
    got = {r[0]: tuple(r[1:]) for r in exact.exact_copies(docs, content_hash=content_hash).collect()}
    assert got == want
    assert exact.exact_copies(empty).count() == 0
    once = exact.without_copies(docs.union(docs))
    assert once.count() == len(groups) and once.columns == docs.columns


def _shingles(text):
    w = WORD.findall(_lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("common_sets", [4, 1000])
def test_near_duplicates_match_all_pairs(docs, empty, monkeypatch, common_sets):
    monkeypatch.setattr(near, "COMMON_SETS", common_sets)
    sets = {r[0]: _shingles(r[1]) for r in _rows()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in near.near_duplicates(docs, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near.near_duplicates(empty).count() == 0


def test_a_crowded_key_is_compared_in_full(spark, monkeypatch):
    """Made-up sketches: all differ but the first and the last, which the scan
    of near neighbours never brings together."""
    rnd = random.Random(8)
    rows = [(1, i, i % 97, True, 400, bytearray(rnd.randbytes(near.BINS))) for i in range(150)]
    rows[149] = (1, 149, 149, True, 400, rows[0][5])
    rows[140] = (1, 140, 0, True, 400, rows[0][5])  # already in the first one's group
    members = spark.createDataFrame(rows, "key long, node long, group long, indexed boolean, n_shingles long, sketch binary")
    monkeypatch.setattr(near, "BLOCK", 16)
    found = {tuple(r) for r in near._pairs_in_blocks(members, 85).collect()}
    assert found == {(0, 149), (140, 149)}
    assert near._pairs_in_blocks(members.filter("node < 60"), 85).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_alike_sets_share_one_of_their_rarest_shingles(percent):
    rnd = np.random.RandomState(6)
    counts = rnd.randint(1, 9, 64)
    alike = 0
    for _ in range(3000):
        one = np.unique(rnd.randint(0, 1000, rnd.randint(1, 60))).astype(np.uint64)
        other = np.unique(np.append(one[rnd.rand(len(one)) > 0.08], rnd.randint(0, 1000, rnd.randint(0, 5)))).astype(np.uint64)
        small, large = sorted((one, other), key=len)
        common = len(np.intersect1d(small, large))
        if len(small) and 100 * common >= percent * (len(small) + len(large) - common):
            alike += 1
            keys, index = near.rarest(small, counts, percent)
            assert np.isin(keys[:index], near.rarest(large, counts, percent)[0]).any()
    assert alike > 1000


def test_documents_filled_into_a_template_hardly_meet(spark, monkeypatch):
    """Made-up documents with 400 words in common and 60 of their own; two of
    them differ in two words only."""
    rnd = random.Random(12)
    template = [f"t{i}" for i in range(400)]
    texts = [" ".join(template + [f"w{rnd.randrange(10**9)}" for _ in range(60)]) for _ in range(300)]
    texts.append(" ".join(texts[5].split(" ")[:-2] + ["an", "end"]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = []
    in_blocks = near._pairs_in_blocks
    monkeypatch.setattr(near, "_pairs_in_blocks", lambda members, percent: met.append(members.count()) or in_blocks(members, percent))
    groups = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(table, 85).collect()}
    assert groups == {**{i: i for i in range(300)}, 300: 5}
    assert met[0] < 300

    # The same if no scan of neighbours has found the pair before.
    nodes = [(1, i, i, 456, bytearray(near.BINS)) for i in range(301)]
    members = spark.createDataFrame(nodes, "key long, node long, group long, n_shingles long, sketch binary")
    assert (5, 300) in {tuple(r) for r in near._wide_bucket_pairs(table, members, 85, 5).collect()}


def test_a_small_bucket_is_never_cut(spark):
    """Made-up sketches: all differ but the first and the last in the bucket."""
    rnd = random.Random(9)
    rows = [(1, near.REACH, i, i, i, 400, bytearray(rnd.randbytes(near.BINS))) for i in range(near.REACH)]
    rows[-1] = (*rows[-1][:6], rows[0][6])
    members = spark.createDataFrame(
        rows, "key long, n long, node long, rest long, group long, n_shingles long, sketch binary")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        assert [tuple(r) for r in near._alike_pairs(members, 85, 1).collect()] == [(0, near.REACH - 1)]
    finally:
        spark.conf.set(coalesce, before)


def test_shared_lines_leave_all_but_the_last(docs, empty):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for r in _rows():
        for line in (r[1] or "").split("\n"):
            holders.setdefault(key(line), set()).add(r[0])
    want = {}
    for r in _rows():
        all_lines = (r[1] or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r[0]]
        want[r[0]] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    assert {r[0]: tuple(r[1:]) for r in lines.drop_shared_lines(docs).collect()} == want
    assert any(w[2] for w in want.values())
    assert lines.drop_shared_lines(empty).count() == 0


def test_languages_of_held_out_documents(spark, sf001, docs, empty):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    found = language.identify_language(table, ~held).filter(held)
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert right >= 0.97 * total
    odd = {r["doc_id"]: r for r in language.identify_language(docs, F.lit(True)).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (62, 63, 64, 65, 68))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.identify_language(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("labelled", [True, False])
def test_only_texts_without_a_letter_have_no_language(docs, labelled):
    table = docs if labelled else docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in language.with_a_language(table).collect()}
    assert kept == {r[0] for r in _rows()} - {62, 63, 64, 65, 68}


@pytest.mark.parametrize("most_texts", [repeats.MOST_TEXTS, 1])
def test_repeated_passages_match_every_window(docs, empty, monkeypatch, most_texts):
    monkeypatch.setattr(repeats, "MOST_TEXTS", most_texts)
    seen, want = {}, {}
    for r in sorted(_rows()):
        text = (r[1] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if seen.setdefault(text[i:i + 50], r[0]) < r[0]:
                gone[i:i + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        want[r[0]] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_need_no_more_than_a_step_of_disk(spark, docs, monkeypatch):
    """In rounds the result is the same, and of all steps only the last one's rows stay."""
    whole = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "ROUND_BYTES", 1)
    lineage = os.path.join(shared_dir(spark).removeprefix("file:"), "tally", "lineage")
    before = set(os.listdir(lineage))
    in_rounds = repeats.remove_repeats(docs)
    assert len(set(os.listdir(lineage)) - before) == 1
    assert sorted(map(tuple, in_rounds.collect())) == whole


def test_previous_factors_equal_plain_search():
    rnd = np.random.RandomState(5)
    for count in (0, 1, 2, 3, 17, 200):
        suffixes, docs = rnd.randint(0, 3, (count, 6)).astype(np.uint8), rnd.randint(0, 40, count)
        common = lambda i, j: next((k for k in range(6) if suffixes[i, k] != suffixes[j, k]), 6)
        expected = [max((common(i, j) for j in range(count) if docs[j] < docs[i]), default=0) for i in range(count)]
        assert repeats.previous_factors(suffixes, docs).tolist() == expected
        smaller = [max((j for j in range(i) if docs[j] < docs[i]), default=-1) for i in range(count)]
        assert repeats.previous_smaller(docs).tolist() == smaller


def test_a_common_passage_fills_no_part():
    """Made-up texts that share a passage and differ on both sides of it."""
    rnd = random.Random(5)
    passage = rnd.randbytes(80)
    texts = pa.table({"doc_id": list(range(1000)), "text": [rnd.randbytes(60) + passage + rnd.randbytes(60) for _ in range(1000)]})
    groups = repeats.MIN_GROUPS
    told = pa.Table.from_batches(repeats._ask(50, groups)(iter(texts.to_batches())))
    told = repeats._compare(50, groups)(texts, told)
    anchors = repeats._read(told, repeats.ASK, "u8")[0]
    assert np.unique(anchors, return_counts=True)[1].max() <= repeats.MOST_TEXTS // groups
    told = repeats._send_texts(50, groups)(texts, repeats._answer_compared(50, groups)(told))
    windows = repeats._read(told, repeats.WINDOW, "u8")[0]
    assert len(windows) == len(np.unique(windows)) > 1000


def test_quality_counts_and_votes(spark, sf001, docs, empty):
    failed = F.expr("n_words < 50")
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs, failed).collect()}
    for r in _rows():
        words = WORD.findall(r[1] or "")
        assert (rows[r[0]]["n_words"], rows[r[0]]["word_chars"]) == (len(words), sum(map(len, words)))
        assert rows[r[0]]["base_failed"] == (len(words) < 50)
    assert quality.judge_quality(empty, failed).count() == 0
    table = quality.judge_quality(spark.read.parquet(os.path.join(sf001, "documents.parquet")), failed)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", F.col("quality").alias("good"))
    right, total = (table.filter("not base_failed").join(labels, "doc_id")
                    .agg(F.count_if(F.col("kept") == (F.col("good") == 1)), F.count("*")).first())
    assert right >= 0.95 * total


def test_quality_counts_equal_plain_counts(spark):
    """Texts made up to hold symbols, repeated lines and repeated phrases."""
    texts = [None, "", " \n ", "a b c a b c", "a b a b a", "x\nx\n\n\nx \nx", "#a $% <b> & | * é\t#\n#\n#", "one two\nthree one two three",
             "line\n" * 4, "ü ü ü ü", "a b\n a b\na b", "end\r\nend\r\nend"]
    rows = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(False)).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words, lines_ = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        dup = sum(1 for i, line in enumerate(lines_) if WORD.search(line) and line in lines_[:i])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)), text


def test_url_rules_and_link_trust(spark):
    link = '<a href="http://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://A.example.com/en/1?q", link("good.org")), (2, "x", None), (3, None, None),
        (4, "https://spam.net/es/", None), (5, "https://friend.org/a#b", link("spam.net") + link("bad.net")),
        (6, "http://bad.net/es/", None), (7, "http://good.org/", ""), (8, "http://www.example.com/en/", ""),
    ], "page_id long, url string, html string")
    rules = [urls.UrlRule("allow", "com"), urls.UrlRule("block", "example.com", "/en/"),
             urls.UrlRule("allow", "www.example.com", "/en/"), urls.UrlRule("block", "net", "/es/")]
    got = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_pages(pages, rules).collect()}
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == ("net/es/", "block") and got[8][2:] == ("www.example.com/en/", "allow")
    assert got[5][2:] == (None, "block")  # it links to blocked hosts and nobody trusts it
    assert got[7][2:] == (None, "allow")
    assert urls.judge_pages(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("size", [1, 300])
def test_a_host_is_judged_alike_whatever_its_size(spark, size):
    """Made-up hosts: one links to a blocked host only, one to a good one on most pages."""
    link = '<a href="http://{}/x">'.format
    rows = [("http://bad.net/{}", "", 10), ("http://good.org/{}", "", 10), ("http://friend.info/{}", link("bad.net"), size),
            ("http://fair.info/{}", link("good.org") + '<a href="/">', 3 * size), ("http://fair.info/b{}", link("bad.net"), size)]
    pages = spark.createDataFrame([(i, url.format(i), html) for url, html, n in rows for i in range(n)],
                                  "page_id long, url string, html string")
    judged = urls.judge_pages(pages, [urls.UrlRule("block", "bad.net"), urls.UrlRule("allow", "good.org")])
    got = {tuple(r) for r in judged.select("host", "verdict", F.round("trust", 6), F.round("distrust", 6)).distinct().collect()}
    verdicts = {host: verdict for host, verdict, _, _ in got}
    assert len(got) == 4 and verdicts == {"bad.net": "block", "good.org": "allow", "friend.info": "block", "fair.info": "allow"}


def test_host_scores_equal_a_dense_pagerank(spark):
    rnd = np.random.default_rng(3)
    n = 9
    share = rnd.random((n, n)) * (rnd.random((n, n)) < 0.3)
    known = {0: (1.0, 0.0), 3: (0.0, 0.6), 5: (0.2, 0.5)}
    links = spark.createDataFrame([(f"h{i}", f"h{j}", float(share[i, j])) for i, j in zip(*share.nonzero())],
                                  "host string, to string, share double")
    seeds = spark.createDataFrame([(f"h{i}", *v) for i, v in known.items()], "host string, trust double, distrust double")
    want = np.zeros((n, 2))
    for side, graph in enumerate((share, share.T)):
        steps = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1e-300)
        start = np.array([[known.get(i, (0, 0))[side], i in known] for i in range(n)], dtype=float) * 0.15
        mass = start
        for _ in range(10):
            mass = start + 0.85 * steps.T @ mass
        want[:, side] = mass[:, 0] / np.where(mass[:, 1] > 0, mass[:, 1], 1)
    got = {r["host"]: (r["trust"], r["distrust"]) for r in urls.host_trust(seeds, links).collect()}
    for i in range(n):
        assert got.get(f"h{i}", (0, 0)) == pytest.approx(tuple(want[i]))


def test_a_domain_and_its_subdomain_with_equal_pages_get_equal_verdicts(spark):
    """Made-up hosts: seven of ten pages are blocked by a rule."""
    rows = [(f"http://{host}/{'es' if i < 7 else 'de'}/{i}", '<a href="/x">') for host in ("bad.net", "www.worse.net") for i in range(10)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    judged = urls.judge_pages(pages, [urls.UrlRule("block", "net", "/es/")])
    assert {tuple(r) for r in judged.filter("rule is null").select("host", "verdict").collect()} == {
        ("bad.net", "block"), ("www.worse.net", "block")}


def test_bpe_equals_the_library_and_decodes(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = bpe.tokenize(docs, path).select("text", "token_ids", "decoded_text").collect()
    for r in rows:
        assert r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded_text"] == (r["text"] or "")
    assert bpe.tokenize(empty, path).count() == 0


def test_ids_of_a_large_batch_come_in_slices():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(json.load(file))
    batch = pa.record_batch({"doc_id": list(range(1000)), "text": [f"text {i}" for i in range(1000)]})
    slices = list(bpe.add_ids(tokenizer, iter([batch]), 1))
    assert max(part.num_rows for part in slices) <= bpe.SLICE_ROWS
    rows = pa.Table.from_batches(slices)
    assert rows.select(["doc_id", "text"]).equals(pa.Table.from_batches([batch]))
    assert [coded["text"] for coded in rows["__coded"].to_pylist()] == batch["text"].to_pylist()


def test_short_pieces_are_encoded_side_by_side_as_merging_would():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(json.load(file))
    draw = np.random.RandomState(5)
    # Made-up words, so that most are cut into several tokens.
    words = ["".join(draw.choice(list("aeinrstäé字.,!1"), draw.randint(1, 15))) for _ in range(3000)]
    texts = [" ".join(words[:1500]), "  ".join(words[1500:]), "", " "]
    tokenizer.learn(texts)
    tokenizer.pieces.encode = None  # what is left for one by one fails
    for text in texts:
        ids = np.concatenate([np.zeros(0, np.int32), *tokenizer.encode(text)]).tolist()
        assert ids == [i for piece in bpe.PIECE.findall(text) for i in tokenizer.merges.merge(piece.encode())]


def test_anchors_name_the_text_they_lie_in():
    # Made-up texts: short, empty and long ones, over more than one block.
    sizes = np.array([0, 60, 0, 0, 49, repeats.BLOCK, 50, 0, 300, 0])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    text = np.random.RandomState(4).randint(97, 101, offsets[-1]).astype(np.uint8)
    windows = np.zeros(len(sizes), dtype=int)
    for _, row, first, last in repeats.anchors(text, offsets, 50):
        assert (offsets[row] <= first).all() and (last + 50 <= offsets[row + 1]).all()
        np.add.at(windows, row, last - first + 1)
    assert windows.tolist() == np.maximum(sizes - 49, 0).tolist()


def test_known_values_are_found_exactly():
    known = np.array([1, 5, 2**63, 2**64 - 1], dtype=np.uint64)
    values = np.array([0, 1, 5, 2**63 + 1, 2**63, 2**64 - 2, 2**64 - 1], dtype=np.uint64)
    assert repeats._among(values, known).tolist() == np.isin(values, known).tolist()
    assert not repeats._among(values, known[:0]).any()
