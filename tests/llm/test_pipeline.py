"""The corpus pipeline on small tables made up for the tests."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import SCHEMA, WORD, _lower, _rows, _shingles


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_every_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = _run(spark, tmp_path, _rows())

    text = {r[0]: r[1] for r in _rows()}
    lettered = [i for i, t in text.items() if any(c.isalpha() for c in t or "")]
    last_copy = {_lower(text[i]): i for i in sorted(lettered)}
    sets = {i: _shingles(text[i]) for i in sorted(last_copy.values())}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    kept = {i for i, g in group.items() if i == g}
    assert len(kept) < len(sets) < len(lettered) < len(text)

    times = Counter(r["doc_id"] for r in rows)
    words = {i: len(WORD.findall(text[i])) for i in kept}
    assert set(times) <= kept and max(times.values()) == 2
    assert abs(sum(words[i] * n for i, n in times.items()) - 1.5 * sum(words.values())) <= 4 * 45
    for r in rows:
        assert r["round_trip"] and r["n_tokens"] == len(r["token_ids"])
        assert r["token_ids"] == library.encode(text[r["doc_id"]], add_special_tokens=False).ids


def test_nothing_in_nothing_out(spark, tmp_path):
    assert _run(spark, tmp_path, []) == []
