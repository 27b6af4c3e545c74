"""Where the binaries come from: object storage read with Spark's ``binaryFile``
reader, or an inventory table that already holds the same four columns.

Both sources answer the same three questions, so every plan works on either:

* ``scan(directory)`` - every object directly inside one directory, with bytes;
* ``listing(directories)`` - the objects of several directories *without*
  bytes, tagged with ``source_dir``; this is what selection runs on;
* ``fetch(chosen)`` - the bytes of an already chosen set of paths.

A directory scan follows the rules of a non-recursive ``binaryFile`` read with
default options: direct children only, no names starting with '_' or '.', and
no zero-byte objects.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bincatalog.functions.paths import directory_of, folder_of, is_scannable_name, rest_of
from bincatalog.schema import BINARY_FILE_SCHEMA
from bincatalog.work import materialize, qualified, ship_by_value

ship_by_value(__name__)

log = logging.getLogger(__name__)

# Inventory rows that one scan of a choice covers. It takes a bit for each: at most 128 MiB reach a task.
INVENTORY_BLOCK = 1 << 30
# Path ranges that the scan of a choice is narrowed to, one per directory; for more directories, one in all.
CHOICE_RANGES = 64
# Bytes of files that a task opens, and that it hands on at a time (or one file, if that is larger).
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
# Names of a listed directory that a task hands on at a time.
BATCH_NAMES = 10_000

# Schemes of Hadoop's connectors under the names that pyarrow knows.
STORE_SCHEMES = {"s3a": "s3", "s3n": "s3"}

LISTING_COLUMNS = ["source_dir", "path", "modificationTime", "length"]


@dataclass(frozen=True)
class ScanTarget:
    """One configured directory under one root (bucket) URI."""

    root: str
    directory: str

    @property
    def uri(self) -> str:
        return f"{self.root}/{self.directory}/"


def configured_directories(scan_dirs: DataFrame) -> list[ScanTarget]:
    """Distinct (root, directory) pairs of a configuration table, in first-position order.

    The table has ``position``, ``bucket`` (root URI) and ``directory``.  A
    directory listed twice is scanned once.  An empty configuration is an
    error rather than an empty run.
    """
    first = (
        scan_dirs.where(F.col("directory").isNotNull() & F.col("bucket").isNotNull())
        .groupBy(F.col("bucket").cast("string").alias("bucket"), F.col("directory").cast("string").alias("directory"))
        .agg(F.min("position").alias("position"))
    )
    rows = first.orderBy("position").collect()  # a list that people keep
    if not rows:
        raise ValueError("the directory configuration is empty")
    return [ScanTarget(r["bucket"].rstrip("/"), r["directory"]) for r in rows]


def targets(root: str, directories: Iterable[str | int]) -> list[ScanTarget]:
    """Scan targets for one root; integer directory names are used as text, repeats dropped."""
    seen: dict[str, None] = {}
    for d in directories:
        seen.setdefault(str(d), None)
    if not seen:
        raise ValueError("the directory configuration is empty")
    return [ScanTarget(root.rstrip("/"), d) for d in seen]


class ObjectSource:
    """Common interface of the two sources."""

    def scan(self, target: ScanTarget) -> DataFrame:
        raise NotImplementedError

    def listing(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        raise NotImplementedError

    def scanned(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        """Objects of the targets with bytes and ``source_dir``: ``listing`` plus ``content``."""
        raise NotImplementedError

    def fetch(self, chosen: DataFrame, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        """``path``, ``modificationTime``, ``length`` and ``content`` of the paths in ``chosen``, and the
        ``source_dir`` that they have among the targets, if any are given.

        One scan reads them, however many there are, and their bytes stay in its tasks.
        """
        raise NotImplementedError


def path_ranges(chosen: DataFrame) -> Column:
    """A filter that holds for all paths of ``chosen``, as ranges, so that a scan can skip what lies outside."""
    spans = [F.min("path").alias("low"), F.max("path").alias("high")]
    found = chosen.groupBy(folder_of(F.col("path"))).agg(*spans).limit(CHOICE_RANGES + 1).collect()
    if len(found) > CHOICE_RANGES:
        found = chosen.agg(*spans).collect()
    return reduce(Column.__or__, [F.col("path").between(r["low"], r["high"]) for r in found], F.lit(False))


class InventorySource(ObjectSource):
    """An inventory table with the ``binaryFile`` schema, e.g. an export of a bucket.

    ``objects`` must have ``path``, ``modificationTime``, ``length`` and
    ``content``.  Filters on ``path`` prefixes reach the Parquet scan, and any
    plan that does not select ``content`` never reads the bytes column.
    """

    def __init__(self, objects: DataFrame):
        self.objects = objects.select(*[f.name for f in BINARY_FILE_SCHEMA.fields])

    @staticmethod
    def _scannable(df: DataFrame, rest: Column) -> DataFrame:
        return df.where(is_scannable_name(rest) & (F.col("length") > 0))

    def scan(self, target: ScanTarget) -> DataFrame:
        prefix = target.uri
        rest = F.substring(F.col("path"), len(prefix) + 1, 2**31 - 1)
        return self._scannable(self.objects.where(F.col("path").startswith(prefix)), rest)

    def _tagged(self, df: DataFrame, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        by_root: dict[str, list[str]] = {}
        for t in scan_targets:
            by_root.setdefault(t.root, []).append(t.directory)
        frames = []
        for root, dirs in by_root.items():
            r = F.lit(root)
            tagged = df.where(F.col("path").startswith(root + "/")).withColumn("source_dir", directory_of(F.col("path"), r))
            frames.append(
                self._scannable(tagged.where(F.col("source_dir").isin(dirs)), rest_of(F.col("path"), r))
            )
        return union_directories(frames)

    def listing(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        return self._tagged(self.objects.select("path", "modificationTime", "length"), scan_targets).select(
            *LISTING_COLUMNS
        )

    def scanned(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        return self._tagged(self.objects, scan_targets).select(*LISTING_COLUMNS, "content")

    def fetch(self, chosen: DataFrame, scan_targets: Sequence[ScanTarget] = ()) -> DataFrame:
        """The rows of the chosen paths; row groups outside their path ranges are not read.

        Tasks tell the rows by their places in the inventory's Parquet files: a bit per row, so the broadcast
        grows with neither the number nor the length of the chosen paths. A frame that is not read from
        Parquet files, such as a batch of a stream, has no such places; there the paths themselves are
        broadcast, which are no more than the batch.
        """
        chosen = materialize(chosen.select("path").where(F.col("path").isNotNull()))
        within = self.objects.where(path_ranges(chosen))
        try:
            row = F.col("_metadata.row_index")
            placed = within.select("*", F.col("_metadata.file_path").alias("_file"), F.bitmap_bucket_number(row).alias("_block"), F.bitmap_bit_position(row).alias("_bit"))
        except AnalysisException:
            found = within.join(F.broadcast(chosen), "path", "left_semi")
        else:
            bitmaps = placed.join(chosen, "path", "left_semi").groupBy("_file", "_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
            found = self._marked(placed, bitmaps).select(*self.objects.columns)
        return self._tagged(found, scan_targets) if scan_targets else found

    def _marked(self, placed: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Rows whose bit is set. A very large inventory is scanned in parts, each over its own files."""
        scans = max(1, -(-self.objects.count() // INVENTORY_BLOCK))
        bitmaps = materialize(bitmaps) if scans > 1 else bitmaps
        part = F.pmod(F.xxhash64("_file"), F.lit(scans))
        byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        joined = [placed.where(part == i).join(F.broadcast(bitmaps.where(part == i)), ["_file", "_block"]) for i in range(scans)]
        return union_directories([frame.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1) for frame in joined])


class StorageSource(ObjectSource):
    """Directories on any Hadoop-compatible store, read with ``binaryFile``.

    ``options`` pass through to the reader (e.g. ``pathGlobFilter``).  A
    directory that does not exist contributes nothing, like an empty one.
    ``open_file`` opens the percent-encoded URI of a chosen file inside a task.

    Spark's reader keeps the name of every file in the driver and gives a task few small files. So tasks list
    directories of a ``file:`` path and open the files found, as long as there are no ``options``.
    """

    def __init__(self, spark: SparkSession, options: dict[str, str] | None = None, open_file: Callable[[str], BinaryIO] | None = None):
        self.spark = spark
        self.options = dict(options or {})
        self.open_file = open_file or open_uri

    def _read(self, target: ScanTarget) -> DataFrame | None:
        try:
            return self.spark.read.format("binaryFile").options(**self.options).load(target.uri)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                log.warning("configured directory %s does not exist", target.uri)
                return None
            raise

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], BINARY_FILE_SCHEMA)

    def _by_tasks(self, scan_targets: Sequence[ScanTarget]) -> bool:
        return not self.options and all(qualified(self.spark, t.uri)[1].startswith("file:") for t in scan_targets)

    def _listed(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        """The listing, made by a task for each directory."""
        folders = [(t.directory, *qualified(self.spark, t.uri)) for t in scan_targets]
        spread = self.spark.sparkContext.parallelize(folders, len(folders))
        schema = T.StructType([T.StructField("source_dir", T.StringType()), *BINARY_FILE_SCHEMA.fields[:3], T.StructField("_file", T.StringType())])
        return self.spark.createDataFrame(spread, "source_dir string, name string, uri string").mapInArrow(list_files, schema)

    def scan(self, target: ScanTarget) -> DataFrame:
        if self._by_tasks([target]):
            return self.scanned([target]).select(*BINARY_FILE_SCHEMA.names)
        df = self._read(target)
        return df if df is not None else self._empty()

    def _frames(self, scan_targets: Sequence[ScanTarget], with_content: bool) -> DataFrame:
        frames = []
        for t in scan_targets:
            df = self._read(t)
            if df is None:
                continue
            cols = [F.lit(t.directory).alias("source_dir"), "path", "modificationTime", "length"]
            if with_content:
                cols.append("content")
            else:
                cols.append(F.col("_metadata.file_path").alias("_file"))
            frames.append(df.select(*cols))
        if not frames:
            empty = self._empty().select(F.lit(None).cast("string").alias("source_dir"), "*")
            return empty if with_content else empty.drop("content").withColumn("_file", F.lit(None).cast("string"))
        return union_directories(frames)

    def listing(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        return self._listed(scan_targets) if self._by_tasks(scan_targets) else self._frames(scan_targets, with_content=False)

    def scanned(self, scan_targets: Sequence[ScanTarget]) -> DataFrame:
        if self._by_tasks(scan_targets):
            return self.fetch(self._listed(scan_targets), scan_targets)
        return self._frames(scan_targets, with_content=True)

    def fetch(self, chosen: DataFrame, scan_targets: Sequence[ScanTarget] = ()) -> DataFrame:
        """Read only the chosen files, which must come from this source's listing.

        Tasks open the files by themselves, each about TASK_BYTES of them, so the plan is the same for any
        number of files and no name passes through Spark's driver. ``path`` is unescaped while
        ``_metadata.file_path`` is percent-encoded, so files are opened by the second and known by the first.
        """
        listed = materialize(chosen.select(*LISTING_COLUMNS, "_file"))
        tasks = listed.agg(F.ceil(F.sum("length") / TASK_BYTES)).first()[0] or 1
        spread = listed.repartition(max(tasks, self.spark.sparkContext.defaultParallelism), "_file")
        limit, opener = int(self.spark.conf.get("spark.sql.sources.binaryFile.maxLength")), self.open_file
        schema = T.StructType([*listed.drop("_file").schema.fields, BINARY_FILE_SCHEMA["content"]])
        return spread.mapInArrow(lambda batches: read_files(batches, opener, limit), schema)


def open_uri(uri: str) -> BinaryIO:
    """Open a percent-encoded URI of a local, S3, GCS, Azure or HDFS file with the task's own credentials."""
    from pyarrow import fs

    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return open(unquote("/" + rest.lstrip("/")), "rb")
    store, path = fs.FileSystem.from_uri(f"{STORE_SCHEMES.get(scheme, scheme)}:{rest}")
    return store.open_input_stream(path)


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files directly in each folder, without hidden and empty ones, as ``binaryFile`` finds them."""
    types = [pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string()]
    names = ["source_dir", "path", "modificationTime", "length", "_file"]
    for folder in (row for batch in batches for row in batch.to_pylist()):
        local = unquote("/" + folder["uri"].split(":", 1)[1].lstrip("/"))
        if not os.path.isdir(local):
            log.warning("configured directory %s does not exist", folder["name"])
            continue
        rows = []
        with os.scandir(local) as entries:
            for entry in entries:
                hidden = entry.name.startswith(".") or entry.name.startswith("_") and "=" not in entry.name or entry.name.endswith("._COPYING_")
                if hidden or not entry.is_file() or not (stat := entry.stat()).st_size:
                    continue
                changed = stat.st_mtime_ns // 1_000_000 * 1000
                rows.append((folder["source_dir"], f"{folder['name']}/{entry.name}", changed, stat.st_size, f"{folder['uri']}/{quote(entry.name)}"))
                if len(rows) == BATCH_NAMES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_files(batches: Iterator[pa.RecordBatch], opener: Callable[[str], BinaryIO], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with the ``content`` of their ``_file``, at most BATCH_BYTES or one file at a time."""
    for batch in batches:
        names, sizes = batch.column("_file").to_pylist(), batch.column("length").to_pylist()
        start, held, held_bytes, rows = 0, [], 0, batch.drop_columns(["_file"])
        for i, (name, size) in enumerate(zip(names, sizes)):
            with opener(name) as file:
                # A read sets aside all the memory it is asked for, so ask for the listed size; more only if the file grew.
                content = file.read(min(size, limit) + 1)
                if size < len(content) <= limit:
                    content += file.read(limit + 1 - len(content))
            if len(content) > limit:
                raise ValueError(f"{name} is larger than spark.sql.sources.binaryFile.maxLength ({limit})")
            held.append(content)
            held_bytes += len(content)
            if i + 1 == len(names) or held_bytes >= BATCH_BYTES:
                part = rows.slice(start, len(held))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(held, pa.binary())], [*part.schema.names, "content"])
                start, held, held_bytes = i + 1, [], 0


def union_directories(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of per-directory frames, by column name; duplicates are kept."""
    if not frames:
        raise ValueError("no directory frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
