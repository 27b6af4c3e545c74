"""Packing documents into training sequences of a fixed number of tokens, by a grouping genetic algorithm.

Texts become token ids, and only those longer than a sequence are cut. Full pieces are sequences of
their own. The others are dealt at random into groups of bounded size, and several islands evolve
packings of each group. A packing is a list of bins. Crossover takes whole well-filled bins from one
parent, drops every bin of the other parent that shares a document with them, and places the documents
left over into the tightest gaps. Between epochs each island passes its best packing to the next.
Badly filled bins of all groups are then opened, and their documents dealt and packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import bisect
import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, text_column, text_slices
from bincatalog.llm.tokens import default_tokenizer, word_encoder
from bincatalog.work import materialize, ship_by_value

ship_by_value(__name__)

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces in a group that one task packs.
GROUP_PIECES = 2000
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
GENERATIONS = 8
#: Bins filled less than this are opened and packed again with those of other groups.
WELL_FILLED = 0.995
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A NULL or empty text is one piece that holds only ``end_id``.
    """
    tokenizer = tokenizer or default_tokenizer()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text", keeps="tokenizers"):
            ids, bounds = encoder.encode(text_column(batch, "text"))
            data = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            rows = [
                (doc, k, start, min(size, n - start), zlib.crc32(data[first + start : first + min(n, start + size)].tobytes()))
                for doc, first, n in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), np.diff(bounds).tolist(), strict=False)
                for k, start in enumerate(range(0, n, size))
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECE_COLUMNS)


def best_fit(bins: list[list[int]], items: list[int], lengths: list[int], size: int) -> list[list[int]]:
    """Add items, longest first, each to the fullest bin that still has room, or to a new one."""
    gaps = sorted((size - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -lengths[i]):
        at = bisect.bisect_left(gaps, (lengths[i], -1))
        if at == len(gaps):
            gap, k = size, len(bins)
            bins.append([])
        else:
            gap, k = gaps.pop(at)
        bins[k].append(i)
        bisect.insort(gaps, (gap - lengths[i], k))
    return bins


def fitness(bins: list[list[int]], lengths: list[int], size: int) -> float:
    """Mean squared fill: of two packings with as many bins, the one with fuller bins wins."""
    return sum((sum(lengths[i] for i in b) / size) ** 2 for b in bins) / max(1, len(bins))


def crossover(first: list[list[int]], second: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """A child with the fuller bins of ``first``, what fits of ``second`` whole, and the rest by best fit."""
    order = sorted(first, key=lambda b: -sum(lengths[i] for i in b))
    injected = [list(b) for b in order[: rng.randint(1, max(1, len(order) // 2))]]
    taken = {i for b in injected for i in b}
    kept = [list(b) for b in second if taken.isdisjoint(b)]
    displaced = [i for b in second if not taken.isdisjoint(b) for i in b if i not in taken]
    return best_fit(injected + kept, displaced, lengths, size)


def mutate(bins: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """Open the emptiest bin and a few others, and place their documents anew."""
    fills = sorted(range(len(bins)), key=lambda k: sum(lengths[i] for i in bins[k]))
    opened = {fills[0], *rng.sample(range(len(bins)), min(len(bins), 3))}
    return best_fit([list(b) for k, b in enumerate(bins) if k not in opened], [i for k in opened for i in bins[k]], lengths, size)


def evolve(start: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """The best packing after some generations that begin with ``start`` and disturbed best fits.

    It ends as soon as no packing could use fewer bins.
    """
    least = math.ceil(sum(lengths) / size)
    if len(start) <= least:
        return start

    def score(bins: list[list[int]]) -> tuple[int, float]:
        return -len(bins), fitness(bins, lengths, size)

    population = sorted([start, *first_population(lengths, size, POPULATION - 1, rng)], key=score, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        a, b = rng.sample(population[: max(2, len(population) // 2)], 2)
        child = mutate(crossover(a, b, lengths, size, rng), lengths, size, rng)
        population = sorted([*population[:-1], child], key=score, reverse=True)
    return population[0]


def first_population(lengths: list[int], size: int, count: int, rng: random.Random) -> list[list[list[int]]]:
    """Packings by best fit, each after a random tenth of the documents has been placed first."""
    everything, population = list(range(len(lengths))), []
    while len(population) < count:
        some = rng.sample(everything, max(1, len(everything) // 10))
        held = set(some)
        start = best_fit([], some, lengths, size)
        population.append(best_fit(start, [i for i in everything if i not in held], lengths, size))
    return population


def _pack_groups(pieces: DataFrame, size: int) -> DataFrame:
    """Pack ``key, group, length`` group by group: ``key, group, bin, fill``."""
    groups = pieces.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("length", "key")), asc=False).alias("items"))
    groups = groups.select("group", F.col("items.length").alias("lengths"), F.col("items.key").alias("keys"))
    islands = groups.select("group", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")).withColumn("elite", F.lit(None).cast("array<int>"))

    def run(epoch: int):
        def evolve_islands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                elites = []
                for group, island, lengths, elite in zip(frame["group"], frame["island"], frame["lengths"], frame["elite"], strict=True):
                    lengths, rng = [int(n) for n in lengths], random.Random(f"{group} {island} {epoch}")
                    if elite is None:
                        start = best_fit([], list(range(len(lengths))), lengths, size)
                    else:
                        start = [np.flatnonzero(elite == b).tolist() for b in range(max(elite) + 1)]
                    where = np.zeros(len(lengths), np.int32)
                    for k, b in enumerate(evolve(start, lengths, size, rng)):
                        where[b] = k
                    elites.append(where)
                yield frame.assign(elite=elites)

        return evolve_islands

    schema = "group long, lengths array<long>, island int, elite array<int>"
    for epoch in range(EPOCHS):
        islands = islands.repartition("group", "island").mapInPandas(run(epoch), schema)
        if epoch < EPOCHS - 1:  # to the next island of the ring
            islands = materialize(islands.withColumn("island", (F.col("island") + 1) % ISLANDS))
    bins = F.array_max("elite")
    best = islands.groupBy("group").agg(F.min_by("elite", F.struct(bins, "island")).alias("elite"))
    placed = groups.join(best, "group").select("group", F.explode(F.arrays_zip("keys", "lengths", "elite")).alias("p"))
    return placed.select("group", F.col("p.keys").alias("key"), F.col("p.lengths").alias("length"), F.col("p.elite").alias("bin"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place each row of ``key`` (unique) and ``length`` (1 to ``size``): ``key, sequence_id, offset``.

    Sequences have no gaps. Ties and repeated lengths are placed in any order; an empty input gives no
    rows. A group holds about ``group_pieces`` rows however many there are, so work grows with the input.
    """
    done: list[DataFrame] = []
    left = pieces.where(F.col("length") < size).select("key", "length")
    count, level, sequences = left.count(), 0, None
    while count:
        groups = math.ceil(count / group_pieces)
        dealt = left.withColumn("group", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(groups)))
        placed = materialize(_pack_groups(dealt, size))
        bins = placed.groupBy("group", "bin").agg(F.sum("length").alias("fill"))
        again = bins.where(F.col("fill") < WELL_FILLED * size)
        total, opened = bins.count(), again.count()
        saved = sequences is None or total < sequences
        if groups == 1 or not saved:
            done.append(placed.withColumn("level", F.lit(level)))
            break
        done.append(placed.join(again, ["group", "bin"], "left_anti").withColumn("level", F.lit(level)))
        left = materialize(placed.join(again, ["group", "bin"], "left_semi").select("key", "length"))
        count, level, sequences = left.count(), level + 1, opened
    full = pieces.where(F.col("length") >= size).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not done:
        return full
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    sequence = F.shiftleft(F.col("level").cast("long"), 56) + F.shiftleft("group", 20) + F.col("bin")
    earlier = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("sequence_id", sequence)
    return placed.select("key", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")).unionByName(full)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not read. Returns ``doc_id,
    piece`` (from 0), ``start`` (ids of the document before the piece), ``length, ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` (place in the sequence). A
    NULL or empty text is one id long. Repeated ``doc_id`` values are packed as documents of their own.
    """
    pieces = materialize(cut_documents(documents, tokenizer, size, end_id)).withColumn("key", F.monotonically_increasing_id())
    return pieces.join(pack(pieces, size), "key").drop("key")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
