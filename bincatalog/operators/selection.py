"""Choosing what to ingest: skip what is catalogued, then take a fair share per directory.

Selection runs on listings without bytes, so no object is read before it is
chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A limit per group is first applied to this many parts of each group, then to what they leave.
SALT_BUCKETS = 64


def quota(max_files: int | None, directories: int) -> int | None:
    """Files per directory: ``floor(max_files / directories)``; None means no limit.

    Unused quota is not shared between directories.  A negative budget is an
    error; a budget below the number of directories gives 0.
    """
    if directories <= 0:
        raise ValueError("the directory configuration is empty")
    if max_files is None:
        return None
    if isinstance(max_files, bool) or not isinstance(max_files, int):
        raise TypeError("the file budget must be an integer or None")
    if max_files < 0:
        raise ValueError(f"the file budget must not be negative, got {max_files}")
    return max_files // directories


def skip_processed_files(listing: DataFrame, catalogued_paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows of ``listing`` whose path equals no catalogued path exactly.

    Comparison is exact (case, white space and Unicode form count).  Duplicate
    catalogue rows change nothing and an empty catalogue keeps everything.
    A NULL path is never a file and is dropped.
    """
    known = catalogued_paths.select(F.col("file_path").alias("_known")).where(F.col("_known").isNotNull())
    return listing.where(F.col(path_col).isNotNull()).join(
        known, F.col(path_col) == F.col("_known"), "left_anti"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties must be broken by ``order``).

    Skew-safe at every ``k``: salted parts of each group are limited first, so
    no task ever holds a whole group.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).where(F.lit(False))
    groups = [F.col(c) for c in group_cols]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALT_BUCKETS))
    salted = df.withColumn("_salt", salt)
    w_salt = Window.partitionBy(*groups, F.col("_salt")).orderBy(*order)
    df = salted.withColumn("_r", F.row_number().over(w_salt)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def limit_per_directory(new_files: DataFrame, per_directory: int | None, rank_col: str = "rank") -> DataFrame:
    """At most ``per_directory`` files per ``source_dir``, lowest paths (binary order) first.

    ``None`` keeps every file (rank is then not computed).
    """
    if per_directory is None:
        return new_files
    return top_per_group(new_files, ["source_dir"], [F.col("path").asc()], per_directory, rank_col)


def rank_within_groups(df: DataFrame, group_col: str, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Exact 1-based rank of every row inside its group, without one task per group.

    The rows are range-partitioned on (group, order) - so a hot group spreads
    over many partitions - sorted inside each partition and materialised.
    Small per-(partition, group) counts then give each run of rows its
    offset.  ``order_col`` must be unique within a group.
    """
    from bincatalog.work import materialize

    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (
        df.repartitionByRange(parts, F.col(group_col), F.col(order_col))
        .sortWithinPartitions(F.col(group_col), F.col(order_col))
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    fixed = materialize(ordered)
    runs = fixed.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_pid", group_col, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # At most (partitions + groups) rows: one per run of a group inside a partition.
    joined = fixed.join(F.broadcast(offsets), ["_pid", group_col])
    return joined.select(
        *[c for c in df.columns], (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias(rank_col)
    )
