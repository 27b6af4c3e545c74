"""Shards of bounded size by extendible hashing.

Documents are hashed by id, and a shard is a prefix of hash bits. Starting from one shard for everything,
only a shard over the byte limit splits on one more bit. The directory that results lists each shard's
prefix. Sizes are added up per hash cell first, so a pass over the documents settles many bits at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table
from bincatalog.work import materialize

SHARD_BYTES = 64 << 20
#: Hash bits that one pass over the documents can settle.
PASS_BITS = 12
HASH_BITS = 60


def _prefix(depth: F.Column | str) -> F.Column:
    """The first ``depth`` of HASH_BITS bits."""
    return F.expr(f"shiftright(hash, {HASH_BITS} - cast({depth} as int))")


def assign_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, shard, depth, part, bytes``: the shard of each document.

    ``shard`` is the hash prefix in binary digits (empty if everything fits one shard) and ``depth`` its
    length. ``bytes`` counts the UTF-8 text; a NULL text has none. Documents that no bit can part, because
    they share one id, are dealt in order into numbered ``part``s within the limit; all others have part
    0. Only a single document over the limit makes a larger shard. The same ids and sizes give the same
    shards in any order of rows. Columns other than ``doc_id`` and ``text`` are not read.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    opened = materialize(documents.select("doc_id", size.alias("bytes"), hashed.alias("hash")))
    settled: list[DataFrame] = []
    for base in range(0, HASH_BITS, PASS_BITS):
        deepest = min(HASH_BITS, base + PASS_BITS)
        cells = opened.groupBy(_prefix(str(deepest)).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(deepest))))
        levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {deepest} - depth)"))
        whole = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"), F.sum("rows").alias("rows"))
        fits = whole.where((F.col("total") <= shard_bytes) | (F.col("rows") == 1)).select("depth", "prefix")
        depths = materialize(levels.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth")))
        placed = opened.withColumn("cell", _prefix(str(deepest))).join(depths, "cell", "left")
        settled.append(placed.where("depth is not null").select("doc_id", "bytes", "hash", "depth", F.lit(0).cast("long").alias("part")))
        if cells.count() == depths.count():
            break
        opened = materialize(placed.where("depth is null").select("doc_id", "bytes", "hash"))
    else:
        before = Window.partitionBy("hash").orderBy("bytes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Half the limit per step leaves room for the document that crosses it.
        part = F.floor(F.sum("bytes").over(before) / F.lit(max(1, shard_bytes // 2))).cast("long")
        settled.append(opened.select("doc_id", "bytes", "hash", F.lit(HASH_BITS).alias("depth"), part.alias("part")))
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    bits = F.lpad(F.bin(_prefix("depth")), F.col("depth"), F.lit("0"))
    return every.select("doc_id", F.when(F.col("depth") == 0, "").otherwise(bits).alias("shard"), "depth", "part", "bytes")


def shard_directory(assigned: DataFrame) -> DataFrame:
    """One row per shard: its prefix, depth and part, and the documents and bytes it holds."""
    return assigned.groupBy("shard", "depth", "part").agg(F.count("*").alias("documents"), F.sum("bytes").alias("bytes"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each of the ``documents``, for shards of at most 64 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"))
