"""Near-duplicate documents by SimHash fingerprints, found through keys of a Golay code.

The 23-bit Golay code is perfect: every 23-bit word lies within three bits of exactly one of its 4096
codewords, and words at most two bits apart always share a codeword within four bits of both. A word
has one or six such codewords.

If two 64-bit fingerprints differ in at most four bits, then at least one of five blocks of 12 or 13
bits is equal in both. Of the other bits, two disjoint segments of 23 are looked at; one of them holds
at most two of the differences. So the fingerprints share a key made of an equal block and a codeword.
Fingerprints that share a key are compared bit by bit, which removes chance meetings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, string_bytes, text_column, text_slices
from bincatalog.llm.components import connected_components
from bincatalog.work import materialize, ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 4
HASH_SEED = 42
#: The keys below find every pair up to this distance.
MAX_BITS = 4
#: First bit and width of the blocks of which one must be equal.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints of one key that are compared in one piece of work; larger groups are cut into blocks.
GROUP_BLOCK = 4000
#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16

#: The code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of each 12-bit value, and per syndrome the error patterns of up to four bits (-1: none)."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    parity = np.array([remainder(value << 11) for value in range(4096)], np.int64)
    single = [remainder(1 << bit) for bit in range(23)]
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            patterns[syndrome].append(sum(1 << b for b in bits))
    return parity, np.array([p + [-1] * (6 - len(p)) for p in patterns], np.int64)


PARITY, PATTERNS = _golay_tables()


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Indices of all codewords within four bits of each 23-bit word, in rows of six (-1: no more)."""
    patterns = PATTERNS[PARITY[words >> 11] ^ (words & 2047)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of unsigned 64-bit fingerprints, and the row that each belongs to."""
    keys, rows = [], []
    for k, (low, width) in enumerate(BLOCKS):
        block = ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        above = prints >> np.uint64(low + width) if low + width < 64 else np.zeros_like(prints)
        rest = (prints & np.uint64((1 << low) - 1)) | (above << np.uint64(low))
        for half in range(2):
            indices = golay_indices(((rest >> np.uint64(23 * half)) & np.uint64((1 << 23) - 1)).astype(np.int64))
            row, column = np.nonzero(indices >= 0)
            keys.append((2 * k + half) << 25 | block[row] << 12 | indices[row, column])
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; a text without words has zero."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    starts = [0, *ends[: len(stops) - 1].tolist()]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(stops), HASHES_AT_ONCE):
        part = range(i, min(len(stops), i + HASHES_AT_ONCE))
        hashes = np.fromiter((digest(joined[starts[j] : stops[j]], HASH_SEED) for j in part), "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: the SimHash of each whole text, as a signed long."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            raw, bounds = string_bytes(text_column(batch, "text"))
            raw, bounds = raw.tobytes(), bounds.tolist()
            values = np.array([simhash(raw[a:b], shingle_words) for a, b in zip(bounds, bounds[1:], strict=False)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(prints, "doc_id long, print long")


def spanning_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which share a key and are linked, directly or by others with that key.

    ``keys`` are sorted. Every pair of a key is compared, but a link within what is joined already is
    left out, so there are fewer links than fingerprints.
    """
    parent = np.arange(len(keys))

    def root(at: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := parent[at], at):
            at = up
        return at

    left, right, first, lag = [], [], np.arange(len(keys)), 1
    while True:
        first = first[first + lag < len(keys)]
        first = first[keys[first] == keys[first + lag]]
        if not len(first):
            break
        near = first[np.bitwise_count(prints[first] ^ prints[first + lag]) <= max_bits]
        if len(near):
            near = near[root(near) != root(near + lag)]
            for i in near.tolist():
                a, b = i, i + lag
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    left.append(i)
                    right.append(i + lag)
        lag += 1
    return prints[np.array(left, np.int64)], prints[np.array(right, np.int64)]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, group_block: int = GROUP_BLOCK) -> DataFrame:
    """Links ``a, b`` that join all distinct values of ``print`` at most ``max_bits`` apart into their groups.

    Keys with more than ``group_block`` fingerprints are cut into blocks, and every two blocks are
    compared as a piece of work of their own, so no task holds a whole group.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys find pairs up to {MAX_BITS} bits apart, not {max_bits}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, rows = fingerprint_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
            ready = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            if ready:
                a, b = spanning_links(held[0, :ready], held[1, :ready].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                held = held[:, ready:]
        a, b = spanning_links(held[0], held[1].view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = prints.select("print").mapInArrow(keyed, "key long, print long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    members = keys.join(shared.select("key", F.ceil(F.col("n") / group_block).alias("blocks")), "key").withColumn("own", own)
    work = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    work = work.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("work"), "print")
    return work.repartition("work").sortWithinPartitions("work").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents belong together if a chain of fingerprints at most ``max_bits`` bits apart joins them;
    ``component_id`` is the smallest ``doc_id`` of the group, and a document alone has its own. The
    fingerprint is 16 lower-case hex digits over shingles of ``shingle_words`` words, repeats included;
    a shorter text is one shingle. NULL, empty and blank texts have fingerprint zero and are linked like
    any other. Other columns are not read. An empty input gives no rows.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "print")
    classes = classes.join(parts, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(classes.join(smallest, "component").select("print", "component_id"))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(named, "print").select("doc_id", fingerprint, "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
