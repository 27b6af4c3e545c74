"""Listing and selection jobs: what a run would read and choose, without writing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.jobs._common import bucket_root, inventory, scan_targets
from bincatalog.operators.selection import limit_per_directory as limit_op
from bincatalog.operators.selection import quota, skip_processed_files as skip_op
from bincatalog.plans import ingest
from bincatalog.sources import tables
from bincatalog.sources.catalog import ParquetCatalog
from bincatalog.sources.objects import ScanTarget, union_directories as union_op


def _catalog(spark: SparkSession, folder: str) -> ParquetCatalog:
    """The folder's catalogue table, read as it is (selection never writes)."""
    return ParquetCatalog(spark, f"{folder.rstrip('/')}/file_catalog.parquet")


def scan_binary_files(spark: SparkSession, folder: str, directory: str = "incoming") -> DataFrame:
    """Every object directly inside one directory of the bucket, with its bytes."""
    root = bucket_root(spark, folder)
    return inventory(spark, folder).scan(ScanTarget(root, directory))


def scan_directories(spark: SparkSession, folder: str) -> DataFrame:
    """The configured directories' objects, tagged with the directory they came from (no bytes)."""
    return inventory(spark, folder).listing(scan_targets(spark, folder))


def union_directories(
    spark: SparkSession, folder: str, directories: Sequence[str] = ("drivers", "7", "drivers")
) -> DataFrame:
    """Bag union of per-directory scans in the given order; a repeated directory appears twice."""
    root = bucket_root(spark, folder)
    source = inventory(spark, folder)
    frames = [
        source.scan(ScanTarget(root, str(d))).select(F.lit(str(d)).alias("source_dir"), "path", "length")
        for d in directories
    ]
    return union_op(frames)


def catalog_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued path, duplicates kept: the already processed set."""
    return _catalog(spark, folder).paths()


def skip_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Configured directories' objects whose path is not catalogued."""
    listing = inventory(spark, folder).listing(scan_targets(spark, folder))
    return skip_op(listing, tables.catalog_rows(spark, folder)).select("source_dir", "path", "length")


def limit_per_directory(spark: SparkSession, folder: str, max_files: int = 500) -> DataFrame:
    """The uncatalogued files a run with budget ``max_files`` would take, ranked per directory."""
    targets = scan_targets(spark, folder)
    q = quota(max_files, len(targets))
    listing = inventory(spark, folder).listing(targets)
    new = skip_op(listing, tables.catalog_rows(spark, folder))
    return limit_op(new, q).select("source_dir", "path", F.col("rank").cast("int").alias("rank"))


def select_new_files(spark: SparkSession, folder: str, max_files: int = 500) -> DataFrame:
    """The next balanced batch with bytes; only the chosen objects are read."""
    return ingest.select_new_files(
        inventory(spark, folder), scan_targets(spark, folder), _catalog(spark, folder), max_files
    )


# SQL (DuckDB over the tables as views) stating what each job returns; tests compare the jobs with it.
SCANNABLE_OBJECTS_SQL = """
WITH cfg AS (SELECT DISTINCT bucket, directory FROM scan_dirs),
listed AS (
  SELECT c.directory AS source_dir, b.path, b.modificationTime, b.length,
         substr(b.path, length(c.bucket) + length(c.directory) + 3) AS rest
  FROM binary_files b JOIN cfg c ON starts_with(b.path, c.bucket || '/' || c.directory || '/')
)
SELECT source_dir, path, modificationTime, length FROM listed
WHERE strpos(rest, '/') = 0 AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.') AND length > 0
"""

SCAN_BINARY_FILES_SQL = """
SELECT path, modificationTime, length, content FROM binary_files
WHERE starts_with(path, (SELECT min(bucket) FROM scan_dirs) || '/incoming/')
  AND strpos(substr(path, length((SELECT min(bucket) FROM scan_dirs)) + 11), '/') = 0
  AND NOT starts_with(substr(path, length((SELECT min(bucket) FROM scan_dirs)) + 11), '_')
  AND NOT starts_with(substr(path, length((SELECT min(bucket) FROM scan_dirs)) + 11), '.')
  AND length > 0
"""

SCAN_DIRECTORIES_SQL = SCANNABLE_OBJECTS_SQL

UNION_DIRECTORIES_SQL = f"""
WITH s AS ({SCANNABLE_OBJECTS_SQL})
SELECT source_dir, path, length FROM s WHERE source_dir = 'drivers'
UNION ALL SELECT source_dir, path, length FROM s WHERE source_dir = '7'
UNION ALL SELECT source_dir, path, length FROM s WHERE source_dir = 'drivers'
"""

CATALOG_PATHS_SQL = "SELECT file_path FROM file_catalog"

SKIP_PROCESSED_FILES_SQL = f"""
WITH s AS ({SCANNABLE_OBJECTS_SQL})
SELECT source_dir, path, length FROM s
WHERE NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.file_path = s.path)
"""

LIMIT_PER_DIRECTORY_SQL = f"""
WITH s AS ({SCANNABLE_OBJECTS_SQL}),
fresh AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.file_path = s.path)),
ranked AS (SELECT source_dir, path, CAST(row_number() OVER (PARTITION BY source_dir ORDER BY path) AS INTEGER) AS rank
           FROM fresh)
SELECT * FROM ranked WHERE rank <= 500 // (SELECT count(DISTINCT directory) FROM scan_dirs)
"""

SELECT_NEW_FILES_SQL = f"""
WITH s AS ({SCANNABLE_OBJECTS_SQL}),
fresh AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.file_path = s.path)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_dir ORDER BY path) AS rank FROM fresh)
SELECT r.path, r.source_dir, r.modificationTime, r.length, b.content
FROM ranked r JOIN binary_files b ON b.path = r.path
WHERE r.rank <= 500 // (SELECT count(DISTINCT directory) FROM scan_dirs)
"""
