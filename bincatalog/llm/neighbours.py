"""Nearest neighbours by inner product, from cross-polytope hash tables.

A table turns unit vectors by a fast pseudo-random rotation (signs, then a Hadamard transform, three
times) and files each under the signed axis that it then lies closest to. A query looks into the buckets
of its closest axes in every table, and all candidates found are ranked by their exact inner product.

Long vectors have large inner products even in directions that a query does not look into. So the longest
ones are in one bucket of their own, which every query looks into.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table
from bincatalog.work import materialize, ship_by_value

ship_by_value(__name__)

#: Of few vectors the nearest are far away and easily missed. With fewer tables, some of 400 are.
TABLES = 8
#: Share of a table's buckets that a query looks into, however many vectors there are. On directions spread
#: evenly over 64 dimensions, the hardest case, this finds over 99 % of the 20 nearest of 400 to 20,000 vectors.
PROBED = 0.2
#: Share of the vectors, the longest, that every query is compared with. They are more than it asks for, at
#: least, so that no query finds too few.
LONGEST = 0.1
#: The bucket of the longest vectors.
LONG_BUCKET = -1
NEAREST = 20
ROTATIONS = 3
#: Vectors of one bucket that a task compares at a time; larger buckets are dealt to several tasks.
BUCKET_BLOCK = 4000
#: Inner products held at a time.
SCORES_AT_ONCE = 1_000_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors padded to a power of two and turned by the table's pseudo-random rotation."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((width, len(vectors)))  # a column each, so that sums run along all vectors
    turned[: vectors.shape[1]] = vectors.T
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, width, 1))
    for flips in signs:
        turned *= flips
        half = 1
        while half < width:
            pairs = turned.reshape(-1, 2, half, len(vectors))
            differences = pairs[:, 0] - pairs[:, 1]
            pairs[:, 0] += pairs[:, 1]
            pairs[:, 1] = differences
            half *= 2
    return turned.T


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Numbers of the ``count`` signed axes closest to each vector, closest first."""
    turned = rotated(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    if count == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def usable(embedding: Column | str) -> Column:
    """Whether a vector has components, all of them finite, and is not zero."""
    column = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(column) > 0) & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values[column.offsets[0].as_py() : column.offsets[-1].as_py()].to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _buckets(tables: int, probed: float | None = None) -> Callable[[Column | str], Column]:
    """The bucket of a vector in each table; with ``probed``, the buckets that a query looks into."""

    @F.arrow_udf("array<int>")
    def numbers(embeddings: pa.Array) -> pa.Array:
        if not len(embeddings):
            return pa.array([], pa.list_(pa.int32()))
        matrix = _matrix(embeddings)
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        axes = 2 << max(1, matrix.shape[1] - 1).bit_length()
        count = 1 if probed is None else math.ceil(probed * axes)
        found = np.concatenate([table * axes + nearest_axes(unit, table, count) for table in range(tables)], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel().astype(np.int32))

    return numbers


def best_places(scores: np.ndarray, floors: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``nearest`` largest scores of each row that reach its floor; of equal ones, the first."""
    many = np.count_nonzero(scores >= floors[:, None], axis=1) > nearest
    if many.any():
        floors = floors.copy()
        floors[many] = -np.partition(-scores[many], nearest - 1, axis=1)[:, nearest - 1]
    row, column = np.nonzero(scores >= floors[:, None])
    order = np.lexsort((-scores[row, column], row))
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < nearest]
    return row[order], column[order]


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = NEAREST, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each row that ``queries`` holds for.

    ``vectors`` needs ``vec_id`` (long, unique) and ``embedding`` (numbers, all rows alike in length); other
    columns are not read. A query is no neighbour of its own. Rank 1 has the largest inner product, in
    double precision; ties go to the smaller ``vec_id``. Vectors that are NULL or zero, or hold NULL or
    non-finite components, take no part. A query with fewer other vectors than ``nearest`` gets all.
    Lengths need not be one: they count in the ranking, and the longest vectors are compared with every query.
    They are compared first. What the tables lead to then counts only if it scores as high as the last of the
    nearest found so far.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1000)) / 1e6  # parts vectors of one length
    known = vectors.where(usable("embedding")).select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks"), (F.sqrt(squares) * (1 + spread)).alias("length"))
    known = materialize(known.withColumn("buckets", _buckets(tables)("embedding")))
    enough = known.select("length").orderBy(F.desc("length")).limit(nearest + 1).agg(F.min("length")).first()[0]
    long = (F.col("length") > F.lit(known.agg(F.percentile_approx("length", 1 - LONGEST)).first()[0])) | (F.col("length") >= F.lit(enough))

    held = known.select("vec_id", "embedding", F.explode(F.when(long, F.array(F.lit(LONG_BUCKET))).otherwise(F.col("buckets"))).alias("bucket"))
    blocks = materialize(held.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks")))
    held = held.join(F.broadcast(blocks), "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    asking = known.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))

    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids, matrix = candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"].combine_chunks())
            # Sums of products in another order may differ by so much, for each unit of a query's length.
            rounding = np.finfo(float).eps * matrix.shape[1] * np.linalg.norm(matrix, axis=1).max()
            step = max(1, SCORES_AT_ONCE // max(len(ids), nearest * matrix.shape[1]))
            for i in range(0, len(queries), step):
                part = queries.slice(i, step)
                asked = _matrix(part["vector"].combine_chunks())
                scores = asked @ matrix.T
                scores[part["query_id"].to_numpy()[:, None] == ids] = -np.inf
                floors = part["floor"].to_numpy() - rounding * np.linalg.norm(asked, axis=1)
                row, column = best_places(scores, np.fmax(floors, np.finfo(float).min), nearest)
                # A matrix product may round equal vectors apart, by their places; these sums are alike for them.
                exact = (matrix[column] * asked[row]).sum(axis=1)
                found.append(pa.table({"query_id": part["query_id"].take(row), "vec_id": candidates["vec_id"].take(column), "score": exact}))
        return pa.concat_tables(found)

    def compared(asked: DataFrame, held: DataFrame) -> DataFrame:
        """The nearest vectors in each block of the buckets that a query looks into."""
        asked = asked.join(F.broadcast(blocks), "bucket").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        return asked.groupBy("bucket", "block").cogroup(held.groupBy("bucket", "block")).applyInArrow(rank, "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

    in_long = F.col("bucket") == LONG_BUCKET
    first = materialize(best(compared(asking.withColumns({"floor": F.lit(float("-inf")), "bucket": F.lit(LONG_BUCKET)}), held.where(in_long))))
    floors = first.where(F.col("rank") == nearest).select("query_id", F.col("score").alias("floor"))
    asking = asking.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    rest = compared(asking.withColumn("bucket", F.explode(_buckets(tables, probed)("vector"))), held.where(~in_long))
    return best(first.drop("rank").unionByName(rest))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one, by its id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
