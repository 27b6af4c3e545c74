"""Token ids on disk as directly addressable codes: any token can be read without decoding a block.

Each id is cut into 8-bit chunks, lowest first, with no more chunks than it needs. Level k holds the
k-th chunks, end to end, of the ids that have one, and a bitmap that says which of them go on at
level k + 1. A token's place there is the number of set bits before it (its rank), which a directory
of counts and a look at one directory span give in constant time.

A token table is a Parquet folder with one row per block of consecutive documents. Partition p holds
smaller ``doc_id`` values than partition p + 1, and blocks ascend within it, so the table reads as one
long sequence of ids in ascending ``doc_id`` order, on any store that Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bincatalog.llm.batches import read_table, text_column, text_slices
from bincatalog.llm.tokens import default_tokenizer, word_encoder
from bincatalog.work import scratch_path, ship_by_value

ship_by_value(__name__)

END_ID = 2
#: Bits of a bitmap that one count of its rank directory covers.
RANK_SPAN = 512
LEVEL = T.StructType([T.StructField("chunks", T.BinaryType()), T.StructField("more", T.BinaryType()), T.StructField("ranks", T.BinaryType())])
BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_ends", T.ArrayType(T.LongType())),
        T.StructField("levels", T.ArrayType(LEVEL)),
    ]
)
BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))),
    ]
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of unsigned 32-bit ids; an empty sequence has none."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        spans = np.add.reduceat(more, np.arange(0, len(more), RANK_SPAN), dtype=np.uint32)
        ranks = np.cumsum(spans, dtype=np.uint32) - spans
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


class AddressableIds:
    """Reads single ids or runs of ids from the levels of one block."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [tuple(np.frombuffer(level[k], kind) for k, kind in (("chunks", np.uint8), ("more", np.uint8), ("ranks", np.uint32))) for level in levels]

    @staticmethod
    def _bits(more: np.ndarray, start: int, stop: int) -> np.ndarray:
        first = start // 8
        return np.unpackbits(more[first : (stop + 7) // 8], bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)

    def _rank(self, more: np.ndarray, ranks: np.ndarray, at: int) -> int:
        span = min(at // RANK_SPAN, len(ranks) - 1)
        return int(ranks[span]) + int(self._bits(more, span * RANK_SPAN, at).sum())

    def run(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive), reading only their own chunks."""
        out = np.zeros(max(0, stop - start), np.uint32)
        which = np.arange(len(out))
        for level, (chunks, more, ranks) in enumerate(self.levels):
            if not len(which):
                break
            out[which] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            goes_on = self._bits(more, start, stop)
            start = self._rank(more, ranks, start)
            which = which[goes_on]
            stop = start + len(which)
        return out

    def __getitem__(self, at: int) -> int:
        return int(self.run(at, at + 1)[0])


def write_token_table(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts and write them to ``path``, in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not read. A NULL or empty
    text is a document that holds only ``end_id``. Repeated ``doc_id`` values stay separate documents,
    next to each other. NULL ids come first. An empty input gives an empty table.
    """
    tokenizer = tokenizer or default_tokenizer()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text", keeps="tokenizers"):
            ids, bounds = encoder.encode(text_column(batch, "text"))
            ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, batch.num_rows + 1)
            row = {"part": part, "part_start": before, "n_tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(), "doc_ends": ends, "levels": encode_levels(ids)}
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token table, with ``start``: the number of ids in the table before the block.

    Only one count per partition is brought together for this, however long the table is.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, before = [], 0
    for row in parts:
        starts.append((row["part"], before))
        before += row["n"]
    offsets = spark.createDataFrame(starts, "part int, before long")
    return blocks.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def token_digests(blocks: DataFrame) -> DataFrame:
    """Per document: where its ids start in the table, how many there are, and their CRC-32 as little-endian 32-bit integers."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in ("start", "doc_ids", "levels")}
                ids, ends = AddressableIds(block["levels"]), batch.column("doc_ends")[row].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids.run(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("start", "doc_ids", "doc_ends", "levels").mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to a token table in shared scratch space and digest what it reads back."""
    path = scratch_path(spark, "token-table")
    write_token_table(read_table(spark, folder, "documents"), path)
    return token_digests(read_token_table(spark, path))
