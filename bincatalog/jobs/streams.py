"""Streaming jobs: the inventory table read as a stream and drained once (``availableNow``).

Sinks and checkpoints go to fresh folders under the checkpoint directory;
the returned DataFrame is the sink read back after the stream is drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bincatalog.jobs._common import scan_targets
from bincatalog.streaming import arrivals
from bincatalog.work import scratch_path

INVENTORY_GLOB = "binary_files.parquet"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.object_stream(spark, folder, INVENTORY_GLOB)


def stream_corrupt_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = scratch_path(spark, "alerts"), scratch_path(spark, "alerts-checkpoint")
    arrivals.corrupt_file_alerts(_stream(spark, folder), scan_targets(spark, folder), sink, ckpt)
    return spark.read.schema(arrivals.ALERTS_SCHEMA).parquet(sink)


def stream_directory_counts(spark: SparkSession, folder: str) -> DataFrame:
    result, ckpt = scratch_path(spark, "directory-counts"), scratch_path(spark, "directory-counts-checkpoint")
    arrivals.directory_counts(_stream(spark, folder), scan_targets(spark, folder), result, ckpt)
    return arrivals.latest_counts(spark, result)


def stream_hourly_arrivals(spark: SparkSession, folder: str, lateness: str = "2 hours") -> DataFrame:
    sink, ckpt = scratch_path(spark, "hourly"), scratch_path(spark, "hourly-checkpoint")
    arrivals.hourly_arrivals(_stream(spark, folder), scan_targets(spark, folder), sink, ckpt, lateness)
    return spark.read.schema(arrivals.HOURS_SCHEMA).parquet(sink)
