"""Stages of the corpus pipeline on rows whose ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(5)
    twice, unnamed, other, shared = (words(rng, 200) for _ in range(4))
    rows = [(9, twice), (4, twice), (4, twice), (None, unnamed), (None, unnamed), (None, other), (7, shared), (None, shared), (4, words(rng, 200))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    want = [(4, twice), (None, unnamed), (None, other), (7, shared), rows[-1]]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_leaks_are_dropped_by_row(spark, tmp_path):
    rng = random.Random(6)
    item, clean = words(rng, 40), words(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, clean), (3, item), (3, clean)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, clean), (3, clean)], key=repr)


def test_no_fragments_of_near_copies_are_left(spark):
    rng = random.Random(7)
    rows, originals = [], []
    for n in range(20):
        lines = [words(rng, 12) for _ in range(30)]
        originals.append("\n".join(lines))
        copies = [[words(rng, 12) if i in (5 + c, 20 + c) else line for i, line in enumerate(lines)] for c in range(3)]
        rows += [(10 * n + c, "\n".join(own), 0, "x") for c, own in enumerate([lines, *copies])]
    notice = "\n".join(words(rng, 30) for _ in range(3))
    own = [words(rng, 60) for _ in range(3)]
    rows += [(900 + i, f"{notice}\n{text}", 0, "x") for i, text in enumerate(own)] + [(990, None, 0, "x"), (991, "\n \t\n", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, whole string")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "").collect()}
    assert found == {10 * n: text for n, text in enumerate(originals)} | {900: f"{notice}\n{own[0]}", 901: own[1], 902: own[2]}
    assert corpus_pipeline.drop_repeated_passages(spark, docs.where("false"), "").count() == 0
