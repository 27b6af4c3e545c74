"""Skew-safe ranking and limits: one group holding most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bincatalog.operators.selection import rank_within_groups, top_per_group


def skewed(spark):
    # Made-up paths: group "hot" holds 90% of the rows.
    rows = [("hot" if i % 10 else f"g{i % 7}", f"p{(i * 7919) % 100003:06d}-{i}") for i in range(6000)]
    return spark.createDataFrame(rows, "source_dir string, path string").repartition(8), rows


def brute_ranks(rows):
    by = {}
    for g, p in rows:
        by.setdefault(g, []).append(p)
    return {(g, p): i + 1 for g, ps in by.items() for i, p in enumerate(sorted(ps, key=lambda s: s.encode()))}


def test_rank_within_groups_matches_a_plain_rank(spark):
    df, rows = skewed(spark)
    got = {(r["source_dir"], r["path"]): r["rank"] for r in rank_within_groups(df, "source_dir", "path").collect()}
    assert got == brute_ranks(rows)


def test_top_per_group_small_and_salted_large_limits(spark):
    df, rows = skewed(spark)
    want = brute_ranks(rows)
    for k in (5, 1500):
        got = {(r["source_dir"], r["path"]): r["rank"] for r in top_per_group(df, ["source_dir"], [F.col("path").asc()], k).collect()}
        assert got == {key: r for key, r in want.items() if r <= k}
