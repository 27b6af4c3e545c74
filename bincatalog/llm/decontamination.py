"""Documents that contain benchmark items, found by greedy string tiling.

Runs of words that a document shares with a benchmark item are seeds; only pairs with a seed are looked
at closely. Seeds that many documents and items have, such as a common opening, are left aside as long as
they alone could not cover enough of the item, so texts that share nothing else are not compared. For such a pair, the longest common runs that do not overlap are marked as tiles, again and
again, until no run of the least length is left. The share of the item's words under tiles shows a leak
even if the item's passages stand in another order or other text is mixed in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import UNSPACED, UNSPACED_CHARACTER, read_table, stored, text_column, text_slices
from bincatalog.work import materialize, ship_by_value

ship_by_value(__name__)

#: Words of a seed, and of the shortest tile.
LEAST_WORDS = 5
#: Share of an item's words under tiles from which a document counts as contaminated.
COVERAGE = 0.6
#: The running hash of words: a polynomial in BASE modulo a Mersenne prime.
BASE = 1_000_003
MODULUS = (1 << 61) - 1
#: Multiplier of the seeds' hash, modulo 2^64.
ROLL = 0x9E3779B97F4A7C15


PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|-"
#: Bits of the filter that holds the benchmark's seeds, whatever their number.
FILTER_BITS = 1 << 24


def normal(word: str) -> str:
    return word.lower().strip(PUNCTUATION)


def words_of(text: str) -> list[str]:
    """Lower-case words without the punctuation around them; in scripts without spaces, single characters."""
    if not text.isascii():
        text = UNSPACED_CHARACTER.sub(r" \g<0> ", text)
    return [w for w in map(normal, text.split()) if w]


def longest_run(item: list[str | None], text: list[str | None]) -> int:
    """Words in the longest common run; None is equal to nothing."""
    places, best, before = defaultdict(list), 0, {}
    for i, word in enumerate(item):
        if word is not None:
            places[word].append(i)
    for word in text:
        before = {i: before.get(i - 1, 0) + 1 for i in places.get(word, ())}
        if before:
            best = max(best, *before.values())
    return best


def hashed_runs(words: list[str | None], size: int) -> Iterator[tuple[int, int]]:
    """Start and running Karp-Rabin hash of each run of ``size`` words without None."""
    value, length, leaves = 0, 0, pow(BASE, size, MODULUS)
    for i, word in enumerate(words):
        if word is None:
            value = length = 0
            continue
        value, length = value * BASE + hash(word), length + 1
        if length > size:
            value -= hash(words[i - size]) * leaves
        value %= MODULUS
        if length >= size:
            yield i - size + 1, value


def tiles(item: list[str], text: list[str], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The greedy tiling: ``(place in item, place in text, words)`` of each tile, longest first.

    Places of equal length are taken from the start of the text. Words under a tile become None.
    """
    item, text, found = list(item), list(text), []
    while (size := longest_run(item, text)) >= least:
        places = defaultdict(list)
        for place, value in hashed_runs(item, size):
            places[value].append(place)
        for at, value in list(hashed_runs(text, size)):
            for place in places.get(value, ()):
                run = item[place : place + size]
                if None not in run and run == text[at : at + size]:
                    found.append((place, at, size))
                    item[place : place + size] = text[at : at + size] = [None] * size
                    break
    return found


def seeds(texts: pa.Array, size: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of NULL-free texts, and the text that each is from."""
    split = pc.utf8_split_whitespace(pc.replace_substring_regex(texts, f"([{UNSPACED}])", r" \1 "))
    coded = split.flatten().dictionary_encode()
    known = [normal(w) for w in coded.dictionary.to_pylist()]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in known), np.uint64, len(known))[coded.indices.to_numpy()]
    of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[hashes > 0]
    hashes = hashes[hashes > 0]
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(ROLL) + hashes[k : k + n]
    whole = of[:n] == of[size - 1 : size - 1 + n]
    return runs[whole], of[:n][whole]


def filter_places(runs: np.ndarray) -> np.ndarray:
    """The two bits of the filter that a seed sets."""
    return np.stack([runs >> np.uint64(40), (runs * np.uint64(ROLL)) >> np.uint64(40)]).astype(np.int64)


def leading_seeds(found: list[dict[str, int]], coverage: float) -> list[int]:
    """The item's seeds without the most common ones that together cover less than ``coverage`` of its words.

    ``found`` has the place (``at``) of every seed of the item and how ``common`` it is. A document that has
    none of the seeds returned cannot hold so much of the item.
    """
    found = sorted(found, key=lambda s: (-s["common"], s["at"]))
    needed, covered = coverage * (len(found) + LEAST_WORDS - 1) - 1e-6, set()
    for k, seed in enumerate(found):
        covered.update(range(seed["at"], seed["at"] + LEAST_WORDS))
        if len(covered) >= needed:
            return sorted({s["seed"] for s in found[k:]})
    return []


def _benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``seed, item, at``: every run of words of every item."""

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs, of = seeds(text_column(batch, "text"))
            at = np.arange(len(of)) - np.searchsorted(of, of)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), batch.column("item").take(pa.array(of)), pa.array(at)], ["seed", "item", "at"])

    return benchmark.select("item", "text").mapInArrow(of_items, "seed long, item long, at long")


def _seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits, which is all that reaches the driver and every task."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(filter_places(batch.column(0).to_numpy().view(np.uint64))).astype(np.int32))], ["place"])

    found = item_seeds.select("seed").mapInArrow(places, "place int").distinct().toArrow()
    bits = np.zeros(FILTER_BITS, bool)
    bits[found.column("place").to_numpy()] = True
    return np.packbits(bits)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least: float = 0.0) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each document and item that share a run of five words.

    With ``least``, pairs of less coverage may be missing, which saves the work on them. ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are not read. ``coverage`` is the share of the item's words under tiles. NULL or empty texts, and
    items of fewer than five words, overlap with nothing. Of rows with one ``doc_id`` or ``item_id``, or with
    none, each has its own. In scripts without spaces, characters count as words.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = materialize(items).withColumn("item", F.monotonically_increasing_id())
    item_seeds = materialize(_benchmark_seeds(items))
    bitmap = documents.sparkSession.sparkContext.broadcast(_seed_filter(item_seeds))

    def with_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = text_column(batch, "text")
            runs, of = seeds(texts)
            places = filter_places(runs)
            known = ((bitmap.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0)
            runs, of = runs[known], of[known]
            rows, starts = np.unique(of, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(of)], pa.int32()), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), texts.take(pa.array(rows)), lists], ["doc_id", "text", "seeds"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    candidates = materialize(texts.mapInArrow(with_seeds, "doc_id long, text string, seeds array<long>")).withColumn("row", F.monotonically_increasing_id())
    held = candidates.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))

    @F.arrow_udf("array<long>")
    def leading(found: pa.Array) -> pa.Array:
        return pa.array([leading_seeds(f, least) for f in found.to_pylist()], pa.list_(pa.int64()))

    # Pairs of documents and items that each seed would make.
    common = held.groupBy("seed").agg(F.count("*").alias("documents")).join(item_seeds.groupBy("seed").agg(F.count("*").alias("items")), "seed")
    weighed = item_seeds.join(common.select("seed", (F.col("documents") * F.col("items")).alias("common")), "seed", "left").fillna(0, ["common"])
    leads = weighed.groupBy("item").agg(F.collect_list(F.struct("seed", "at", "common")).alias("found")).select("item", F.explode(leading("found")).alias("seed"))
    pairs = held.join(stored(leads, "benchmark-seeds"), "seed").select("row", "item").distinct()

    @F.arrow_udf("struct<coverage: double, tiles: int>")
    def tiled(texts: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for text, item in zip(texts.to_pylist(), items.to_pylist(), strict=True):
            words = words_of(item)
            found = tiles(words, words_of(text))
            out.append({"coverage": sum(n for _, _, n in found) / max(1, len(words)), "tiles": len(found)})
        return pa.array(out, pa.struct([("coverage", pa.float64()), ("tiles", pa.int32())]))

    texts_of_pairs = pairs.join(items.withColumnRenamed("text", "item_text"), "item").join(candidates.select("row", "doc_id", "text"), "row")
    return texts_of_pairs.select("doc_id", "item_id", tiled("text", "item_text").alias("t")).select("doc_id", "item_id", "t.coverage", "t.tiles")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, items, coverage`` of documents that hold at least ``coverage`` of an item, and the most they hold of one.

    ``items`` lists ids, so an item without one leaves no trace there.
    """
    found = benchmark_overlaps(documents, benchmark, coverage).where(F.col("coverage") >= coverage)
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.max("coverage").alias("coverage"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For all ``documents``: whether they leak an item of ``benchmark``, which ones, and how much of one at most."""
    documents = read_table(spark, folder, "documents")
    found = contaminated_documents(documents, read_table(spark, folder, "benchmark"))
    every = documents.select("doc_id").join(found, "doc_id", "left")
    return every.select("doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
