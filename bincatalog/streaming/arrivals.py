"""Structured Streaming jobs over arriving objects.

The input is any streaming DataFrame with the ``binaryFile`` schema: a
``binaryFile`` stream over a directory, or a stream of inventory files (see
``object_stream``).  Progress lives in each query's checkpoint location, so a
stopped job resumes where it left off; every sink below is idempotent per
micro-batch, so a replayed batch writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bincatalog.functions.times import wall_clock
from bincatalog.operators.extract import with_metadata
from bincatalog.operators.selection import skip_processed_files
from bincatalog.schema import BINARY_FILE_SCHEMA
from bincatalog.sources.catalog import Catalog, number_rows
from bincatalog.sources.objects import InventorySource, ScanTarget

# What the sinks hold. Readers name it, as a sink that no batch has reached has no file to tell it.
ALERTS_SCHEMA = "path string, source_dir string, length long"
COUNTS_SCHEMA = "source_dir string, file_type string, architecture string, files long, bytes long"
HOURS_SCHEMA = "hour_start timestamp, hour_end timestamp, source_dir string, files long, bytes long"


def object_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Inventory files (Parquet with the ``binaryFile`` schema) landing in ``folder``, as a stream.

    ``glob`` names them. What it matches may also be a folder, as Spark writes a table: its files are streamed.
    """
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only when a pattern leads to it, so a plain name gets one: "a.parque[t]".
    pattern = glob if set(glob) & set("*?[{\\") else f"{glob[:-1]}[{glob[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def binary_directory_stream(spark: SparkSession, target: ScanTarget) -> DataFrame:
    """Files arriving in one directory, read with ``binaryFile`` as they land."""
    return spark.readStream.format("binaryFile").load(target.uri)


def in_configured_directories(stream: DataFrame, scan_targets: Sequence[ScanTarget]) -> DataFrame:
    """Rows of configured directories that a default directory scan would return, tagged ``source_dir``.

    The same scoping as a batch inventory listing, applied to a stream.
    """
    return InventorySource(stream).scanned(scan_targets)


def _run(query_builder, checkpoint: str, trigger_once: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def corrupt_file_alerts(
    stream: DataFrame, scan_targets: Sequence[ScanTarget], sink: str, checkpoint: str, drain: bool = True
):
    """Append one alert (path, source_dir, length) per arriving object that is not a valid PE.

    The file sink commits each batch exactly once, so a restart neither
    repeats nor skips alerts.
    """
    tagged = in_configured_directories(stream, scan_targets)
    flagged = with_metadata(tagged, keep=["source_dir", "length"], headers_only=True)
    alerts = flagged.where(F.col("_corrupt")).select(F.col("file_path").alias("path"), "source_dir", "length")
    return _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, drain)


def directory_counts(
    stream: DataFrame, scan_targets: Sequence[ScanTarget], result: str, checkpoint: str, drain: bool = True
):
    """Keep a result table of running counts per (source_dir, file_type, architecture).

    The state store holds one row per group. Each batch adds the complete (small)
    result to the table at ``result`` as one file under its own number, so readers of
    ``latest_counts`` see whole results only, and always have one.
    """
    tagged = in_configured_directories(stream, scan_targets)
    m = with_metadata(tagged, keep=["source_dir", "content"])
    counts = m.groupBy("source_dir", "file_type", "architecture").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")).alias("bytes")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # coalesce(1) would have a single task count and keep the state of all groups.
        batch.repartition(1).write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, drain)


def latest_counts(spark: SparkSession, result: str) -> DataFrame:
    """The counts that the latest batch of ``directory_counts`` published; no rows before the first one."""
    try:
        every = spark.read.schema(COUNTS_SCHEMA).parquet(result)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], COUNTS_SCHEMA)
        raise
    return every.where(F.col("batch") == every.agg(F.max("batch")).first()[0]).drop("batch")


def hourly_arrivals(
    stream: DataFrame,
    scan_targets: Sequence[ScanTarget],
    sink: str,
    checkpoint: str,
    lateness: str = "2 hours",
    drain: bool = True,
):
    """Files per directory and hour of modification time; an hour closes ``lateness`` after the
    newest time seen, and objects arriving after their hour closed are dropped."""
    tagged = in_configured_directories(stream, scan_targets).select("source_dir", "modificationTime", "length")
    counts = (
        tagged.withWatermark("modificationTime", lateness)
        .groupBy(F.window("modificationTime", "1 hour"), "source_dir")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        .select(
            F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "source_dir", "files", "bytes"
        )
    )
    return _run(counts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, drain)


def ingest_stream(
    stream: DataFrame, scan_targets: Sequence[ScanTarget], catalog: Catalog, checkpoint: str, drain: bool = True
):
    """Catalogue objects as they arrive, one append per micro-batch.

    Each batch skips paths already in the catalogue before appending, so a
    batch replayed after a failure (or an object listed twice) is never
    catalogued twice.  Only paths and decoded metadata are shuffled or written
    to the checkpoint folder, never bytes.  ``created_at`` is the time the
    batch ran.
    """
    tagged = in_configured_directories(stream, scan_targets)

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = skip_processed_files(batch.select("path").distinct(), catalog.paths())
        m = with_metadata(InventorySource(batch).fetch(fresh)).dropDuplicates(["file_path"])
        ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = m.select(
            "file_path",
            F.col("size").cast("int").alias("size"),
            "file_type",
            "architecture",
            "imports",
            "exports",
            wall_clock(ts).alias("created_at"),
        )
        numbered = number_rows(records, catalog.reserve_ids)
        if numbered.count:
            catalog.append(numbered.rows, numbered.count)

    return _run(tagged.writeStream.foreachBatch(append), checkpoint, drain)
