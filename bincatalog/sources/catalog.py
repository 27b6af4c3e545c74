"""The catalogue table: the output of every ingest run and its only record of progress.

Three backends share one interface:

* ``TableCatalog`` - a Parquet table in Spark's session catalogue (external,
  with an explicit location).  Appends are ``INSERT INTO``; a rewrite
  (de-duplication, updates, merges) is written to a fresh folder and the
  table is pointed at it with ``ALTER TABLE ... SET LOCATION``, which
  replaces the contents atomically for readers.  Earlier folders are left in
  place for the operator to expire.
* ``ParquetCatalog`` - a plain Parquet folder: read, append and create.
* ``JdbcCatalog`` - a table in a relational database over JDBC: read,
  append and create-if-missing.  Rewrites need the database's own MERGE and
  are refused.

Ids are assigned here: distinct and above the largest existing id, computed
from per-partition row counts so no step funnels the batch through one task.
On Parquet a writer first reserves its ids, and writes its files aside before it
moves them into the table, so several writers can append at once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bincatalog.functions.paths import folder_of
from bincatalog.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, RECORD_COLUMNS
from bincatalog.work import materialize, move_data_files, reserve_numbers

log = logging.getLogger(__name__)

# Target rows per catalogue file written by one append (metadata rows are ~100 bytes).
ROWS_PER_FILE = 1_000_000


class Catalog:
    spark: SparkSession

    def exists(self) -> bool:
        raise NotImplementedError

    def _read(self) -> DataFrame:
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Every catalogue row; an absent catalogue reads as empty (other errors propagate)."""
        if not self.exists():
            return self.spark.createDataFrame([], CATALOG_SCHEMA)
        return self._read().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])

    def paths(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Every catalogued path, duplicates kept: the set of already processed files.

        With ``folders`` (URIs), a catalogue may leave out paths that lie directly in none of them.
        """
        return self.read().select("file_path")

    def max_id(self) -> int:
        row = self.read().agg(F.max("id").alias("m")).collect()[0]
        return int(row["m"]) if row["m"] is not None else 0

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` ids for the caller and return the number before the first of them."""
        return self.max_id()

    def create_if_missing(self) -> bool:
        """Create the empty table when absent; returns True if it was created."""
        raise NotImplementedError

    def _append(self, rows: DataFrame) -> None:
        raise NotImplementedError

    def append(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Append rows that already carry every catalogue column (no upsert).

        With ``row_count`` known, the rows are coalesced (no shuffle) to about
        one file per ``ROWS_PER_FILE`` rows, so small incremental runs do not
        leave a trail of tiny files.
        """
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])
        if row_count is not None:
            typed = typed.coalesce(max(1, -(-row_count // ROWS_PER_FILE)))
        self._append(typed)

    def append_in_turn(self, rows: DataFrame, turn: str, turns: int) -> None:
        """Append rows by ``turns`` appends, one after the other: those with 1 in column ``turn``, then those with 2, and so on."""
        for number in range(1, turns + 1):
            self.append(rows.where(F.col(turn) == number).drop(turn))

    def _move_in_turn(self, aside: str, target: str, turn: str, turns: int) -> None:
        """Append files that lie in one folder per turn, by a move for each turn."""
        for number in range(1, turns + 1):
            move_data_files(self.spark, f"{aside}/{turn}={number}", target, f"{number}-")

    def replace(self, rows: DataFrame) -> None:
        raise NotImplementedError

    def insert(self, records: DataFrame) -> DataFrame:
        """Give each record a new id (above the current maximum) and append it.

        ``records`` carries every catalogue column but ``id``.  Returns the
        inserted rows, materialised, exactly as written.
        """
        numbered = number_rows(records.select(*RECORD_COLUMNS), self.reserve_ids)
        self.append(numbered.rows, numbered.count)
        return numbered.rows


def with_ids(records: DataFrame, after: int) -> DataFrame:
    """``records`` numbered ``after + 1, after + 2, ...`` (see ``number_rows``)."""
    return number_rows(records, after).rows


@dataclass
class Numbered:
    """A materialised batch, numbered from ``after + 1``, with its size and how many rows carry the corrupt sentinel."""

    rows: DataFrame
    count: int
    sentinels: int
    after: int = 0


def number_rows(records: DataFrame, after: int | Callable[[int], int], keep: Sequence[str] = ()) -> Numbered:
    """Materialise ``records`` and number them ``after + 1, after + 2, ...`` without a global sort.

    ``after`` may be a function of the row count that reserves the ids. Columns in ``keep`` stay.

    One small aggregation gives the row count of every partition (and of
    sentinel rows, whose size is 0); each partition then numbers its rows
    from its offset.  Ids are deterministic because the batch is checkpointed.
    """
    fixed = materialize(records)
    tagged = fixed.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    per_part = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("size") == 0, 1).otherwise(0)).alias("s")
    )
    counts = sorted((r["_pid"], r["n"], r["s"]) for r in per_part.collect())
    if callable(after):
        after = after(sum(n for _, n, _ in counts)) if counts else 0
    offsets, acc, sentinels = [], after, 0
    for pid, n, s in counts:
        offsets.append((pid, acc))
        acc += n
        sentinels += s
    if not offsets:
        empty = fixed.select(F.lit(None).cast("long").alias("id"), *RECORD_COLUMNS, *keep).where(F.lit(False))
        return Numbered(empty, 0, 0, after)
    # One row per non-empty partition.
    offsets_df = fixed.sparkSession.createDataFrame(offsets, "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets_df), "_pid").select(
        (F.col("_offset") + local + 1).alias("id"), *RECORD_COLUMNS, *keep
    )
    return Numbered(numbered, acc - after, sentinels, after)


class TableCatalog(Catalog):
    """A Parquet table of the session catalogue, e.g. ``TableCatalog(spark, "ops.file_catalog")``.

    With ``buckets`` the table is bucketed by ``file_path``: the anti join of
    every run then shuffles only the listing, while the (ever growing)
    catalogue side is read already partitioned by path.

    With ``by_folder`` too, it is bucketed by the folder of each path instead: a run
    over a few directories then opens only the files with their paths. That suits a
    large catalogue whose runs take turns over many directories.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None, buckets: int | None = None, by_folder: bool = False):
        if by_folder and not buckets:
            raise ValueError("a catalogue by folder needs a number of buckets")
        self.spark = spark
        self.name = name
        self.location = location
        self.buckets = buckets
        self.by_folder = by_folder

    def _stored(self, rows: DataFrame, *keep: str) -> DataFrame:
        """The rows as the table stores them, and the columns to ``keep``."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields], *keep)
        return rows.withColumn("folder", folder_of(F.col("file_path"))) if self.by_folder else rows

    def paths(self, folders: Sequence[str] | None = None) -> DataFrame:
        if folders is None or not self.by_folder or not self.exists():
            return super().paths()
        return self._read().where(F.col("folder").isin([f.rstrip("/") for f in folders])).select("file_path")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _read(self) -> DataFrame:
        # Another session (e.g. a streaming micro-batch) may have appended: list files afresh.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _ddl(self, name: str, location: str | None) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
        cols += ", folder string" if self.by_folder else ""
        bucketed = f" CLUSTERED BY ({'folder' if self.by_folder else 'file_path'}) INTO {self.buckets} BUCKETS" if self.buckets else ""
        where = f" LOCATION '{location}'" if location else ""
        return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{bucketed}{where}"

    def create_if_missing(self) -> bool:
        if self.exists():
            return False
        self.spark.sql(self._ddl(self.name, self.location))
        return True

    def reserve_ids(self, count: int) -> int:
        self.create_if_missing()
        return reserve_numbers(self.spark, f"{self._folder()}__ids", count, self.max_id())

    def _folder(self) -> str:
        """Where the table lies, without the version that ``replace`` adds."""
        return self.current_location().rstrip("/").split("__v")[0]

    def _append(self, rows: DataFrame) -> None:
        """Write the rows as a table of their own beside this one, bucketed alike, and move its files here."""
        self.create_if_missing()
        token = uuid.uuid4().hex
        helper, aside = f"{self.name}__a{token}", f"{self._folder()}__a{token}"
        self.spark.sql(f"CREATE TABLE {helper} LIKE {self.name} LOCATION '{aside}'")
        self._stored(rows).write.insertInto(helper)
        move_data_files(self.spark, aside, self.current_location())
        self.spark.sql(f"DROP TABLE {helper}")
        self.spark.catalog.refreshTable(self.name)

    def append_in_turn(self, rows: DataFrame, turn: str, turns: int) -> None:
        """One job writes the files of all turns aside, bucketed like this table; each turn's are then moved here by themselves."""
        self.create_if_missing()
        token, described = uuid.uuid4().hex, self._described()
        helper, aside = f"{self.name}__a{token}", f"{self._folder()}__a{token}"
        stored = self._stored(rows, turn).write.partitionBy(turn)
        if "Num Buckets" in described:
            column = described["Bucket Columns"].strip("[]`")
            stored.bucketBy(int(described["Num Buckets"]), column).saveAsTable(helper, format="parquet", path=aside)
            self.spark.sql(f"DROP TABLE {helper}")
        else:
            stored.parquet(aside)
        self._move_in_turn(aside, described["Location"], turn, turns)
        self.spark.catalog.refreshTable(self.name)

    def _described(self) -> dict[str, str]:
        return {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}

    def current_location(self) -> str:
        described = self._described()
        if "Location" not in described:
            raise RuntimeError(f"table {self.name} has no location")
        return described["Location"]

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the new contents and switch the table to them in one step.

        The new version is written through a second table definition over a
        fresh folder (so bucketing is kept), then the catalogue table is
        pointed at that folder; the helper definition is dropped, its files stay.
        """
        here = self.current_location().rstrip("/")
        parent, leaf = here.rsplit("/", 1)
        token = uuid.uuid4().hex
        target = f"{parent}/{leaf.split('__v')[0]}__v{token}"
        helper = f"{self.name}__v{token}"
        self.spark.sql(self._ddl(helper, target))
        self._stored(rows).write.insertInto(helper)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{target}'")
        self.spark.sql(f"DROP TABLE {helper}")
        self.spark.sql(f"REFRESH TABLE {self.name}")


class ParquetCatalog(Catalog):
    """A catalogue kept as a plain Parquet folder (or file): read, append, create.

    A missing path reads as an empty catalogue; any other read error is
    raised, since hiding it would re-ingest everything.  A plain folder cannot
    be switched atomically, so rewrites need a ``TableCatalog``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        try:
            self._read().schema
            return True
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return False
            raise

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def create_if_missing(self) -> bool:
        if self.exists():
            return False
        self.spark.createDataFrame([], CATALOG_SCHEMA).write.mode("append").parquet(self.path)
        return True

    def reserve_ids(self, count: int) -> int:
        return reserve_numbers(self.spark, f"{self.path.rstrip('/')}__ids", count, self.max_id())

    def _append(self, rows: DataFrame) -> None:
        aside = f"{self.path.rstrip('/')}__a{uuid.uuid4().hex}"
        rows.write.parquet(aside)
        move_data_files(self.spark, aside, self.path)

    def append_in_turn(self, rows: DataFrame, turn: str, turns: int) -> None:
        """One job writes the files of all turns aside; each turn's are then moved here by themselves."""
        aside = f"{self.path.rstrip('/')}__a{uuid.uuid4().hex}"
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields]
        rows.select(*typed, turn).write.partitionBy(turn).parquet(aside)
        self._move_in_turn(aside, self.path, turn, turns)

    def replace(self, rows: DataFrame) -> None:
        raise NotImplementedError("a plain Parquet folder cannot be replaced atomically; use a TableCatalog")


class JdbcCatalog(Catalog):
    """A catalogue table reached over JDBC (read, append, create-if-missing).

    It is read by ``readers`` tasks at once, each a range of ids.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, readers: int = 8):
        self.readers = readers
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def exists(self) -> bool:
        try:
            self._read().schema
            return True
        except AnalysisException:
            raise
        except Exception as exc:
            text = str(exc).lower()
            if "does not exist" in text or "not found" in text or "42x05" in text or "42p01" in text:
                return False
            raise

    def _read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def read(self) -> DataFrame:
        ids = super().read().agg(F.min("id"), F.max("id")).first()
        if ids[0] is None or self.readers == 1:
            return super().read()
        rows = self.spark.read.jdbc(self.url, self.table, column="id", lowerBound=ids[0], upperBound=ids[1] + 1, numPartitions=self.readers, properties=self.properties)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])

    def max_id(self) -> int:
        return super().read().agg(F.max("id")).first()[0] or 0

    def create_if_missing(self) -> bool:
        if self.exists():
            return False
        self.spark.createDataFrame([], CATALOG_SCHEMA).write.jdbc(
            self.url, self.table, mode="append", properties=self.properties
        )
        return True

    def _append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def replace(self, rows: DataFrame) -> None:
        raise NotImplementedError("rewriting a JDBC catalogue needs the database's MERGE; use a TableCatalog")
