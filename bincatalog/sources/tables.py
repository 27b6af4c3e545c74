"""Reading the Parquet tables a deployment keeps next to each other in one folder.

Layout: ``<folder>/<name>.parquet`` for ``binary_files`` (the object
inventory), ``file_catalog`` (the catalogue), ``scan_dirs`` (configured
directories), ``run_schedule`` (ingest invocations) and ``manual_records``
(hand-supplied catalogue records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bincatalog.schema import BINARY_FILE_SCHEMA, CATALOG_SCHEMA

SCAN_DIRS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("directory", T.StringType(), True),
    ]
)
RUN_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("run_no", T.LongType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("max_files", T.IntegerType(), True),
        T.StructField("headers_only", T.BooleanType(), True),
    ]
)
MANUAL_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_type", T.StringType(), True),
        T.StructField("architecture", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("imports", T.IntegerType(), True),
        T.StructField("exports", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """``<folder>/<name>.parquet``, with a declared schema when one is given (no inference)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def objects(spark: SparkSession, folder: str) -> DataFrame:
    """The object inventory, read with the ``binaryFile`` schema."""
    return read_table(spark, folder, "binary_files", BINARY_FILE_SCHEMA)


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_catalog", CATALOG_SCHEMA)


def scan_dirs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scan_dirs", SCAN_DIRS_SCHEMA)


def run_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_schedule", RUN_SCHEDULE_SCHEMA)


def manual_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manual_records", MANUAL_RECORDS_SCHEMA)
