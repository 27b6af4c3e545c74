"""Read-only catalogue audits, plus jobs that write new tables beside the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bincatalog.operators import records
from bincatalog.plans import audit
from bincatalog.sources import tables
from bincatalog.work import scratch_path


def catalog_summary_by_type_arch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_summary_by_type_arch(tables.catalog_rows(spark, folder))


def catalog_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_label_audit(tables.catalog_rows(spark, folder))


def catalog_duplicate_paths(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_duplicate_paths(tables.catalog_rows(spark, folder))


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_orphans(tables.catalog_rows(spark, folder), tables.objects(spark, folder))


def modified_since_catalogued(spark: SparkSession, folder: str) -> DataFrame:
    return audit.modified_since_catalogued(tables.catalog_rows(spark, folder), tables.objects(spark, folder))


def catalog_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_growth_by_month(tables.catalog_rows(spark, folder))


def catalog_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 6, 30, 23, 59, 59)
) -> DataFrame:
    """Snapshot of the catalogue at ``as_of``, written to a new Parquet folder and read back."""
    return audit.catalog_as_of(tables.catalog_rows(spark, folder), as_of, scratch_path(spark, "catalog-as-of"))


def ingest_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ingest_run_history(tables.catalog_rows(spark, folder))


def lookup_catalogued_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each supplied record's path is catalogued, and how."""
    return audit.lookup_catalogued_files(tables.manual_records(spark, folder), tables.catalog_rows(spark, folder))


def catalog_extraction_diff(spark: SparkSession, folder: str) -> DataFrame:
    return audit.catalog_extraction_diff(tables.catalog_rows(spark, folder), tables.objects(spark, folder))


def conform_catalog_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied records that pass the catalogue contract, cast to its columns."""
    return records.conform_catalog_schema(tables.manual_records(spark, folder))


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split supplied records: refused ones (with reason) to a quarantine table, the rest to an
    accepted table; returns the quarantine table read back."""
    supplied = tables.manual_records(spark, folder)
    quarantine = scratch_path(spark, "quarantine")
    accepted = scratch_path(spark, "accepted-records")
    records.quarantine_invalid_records(supplied).write.mode("errorifexists").parquet(quarantine)
    records.conform_catalog_schema(supplied).write.mode("errorifexists").parquet(accepted)
    return spark.read.parquet(quarantine)


# SQL (DuckDB over the tables as views) stating what each job returns; tests compare the jobs with it.
CATALOG_SUMMARY_BY_TYPE_ARCH_SQL = """
SELECT file_type, architecture, count(*) AS rows, count(DISTINCT file_path) AS paths,
       sum(CAST(size AS BIGINT)) AS total_size, sum(CAST(imports AS BIGINT)) AS sum_imports,
       sum(CAST(exports AS BIGINT)) AS sum_exports
FROM file_catalog GROUP BY file_type, architecture
"""

CATALOG_LABEL_AUDIT_SQL = """
SELECT id, file_path, file_type, architecture,
       (file_type IS NOT NULL AND file_type NOT IN ('DLL', 'EXE')) AS bad_type,
       (architecture IS NOT NULL AND architecture NOT IN ('x64', 'x32')) AS bad_arch
FROM file_catalog
WHERE (file_type IS NOT NULL AND file_type NOT IN ('DLL', 'EXE'))
   OR (architecture IS NOT NULL AND architecture NOT IN ('x64', 'x32'))
"""

CATALOG_DUPLICATE_PATHS_SQL = """
SELECT file_path, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT (size, file_type, architecture, imports, exports)) = 1 AS same_values
FROM file_catalog GROUP BY file_path HAVING count(*) >= 2
"""

CATALOG_ORPHANS_SQL = """
SELECT id, file_path, created_at FROM file_catalog c
WHERE NOT EXISTS (SELECT 1 FROM binary_files b WHERE b.path = c.file_path)
"""

MODIFIED_SINCE_CATALOGUED_SQL = """
SELECT c.id, c.file_path, c.created_at, b.modificationTime
FROM file_catalog c JOIN binary_files b ON b.path = c.file_path
WHERE c.created_at IS NOT NULL AND c.created_at < (b.modificationTime AT TIME ZONE 'UTC')
"""

CATALOG_GROWTH_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows,
         count(DISTINCT file_path) AS distinct_paths
  FROM file_catalog GROUP BY 1
)
SELECT month, rows, distinct_paths,
       sum(rows) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rows
FROM m
"""

CATALOG_AS_OF_SQL = """
SELECT * FROM file_catalog
WHERE created_at IS NULL OR created_at <= TIMESTAMP '2026-06-30 23:59:59'
"""

LOOKUP_CATALOGUED_FILES_SQL = """
WITH probes AS (SELECT DISTINCT file_path FROM manual_records WHERE file_path IS NOT NULL),
per_path AS (SELECT file_path, count(*) AS rows, max(id) AS last_id FROM file_catalog GROUP BY file_path)
SELECT p.file_path, q.file_path IS NOT NULL AS catalogued, coalesce(q.rows, 0) AS rows, q.last_id
FROM probes p LEFT JOIN per_path q ON q.file_path = p.file_path
"""

CONFORM_CATALOG_SCHEMA_SQL = """
SELECT file_path, CAST(size AS INTEGER) AS size, file_type, architecture, imports, exports, created_at
FROM manual_records
WHERE file_path IS NOT NULL AND size IS NOT NULL AND size BETWEEN -2147483648 AND 2147483647
"""

QUARANTINE_INVALID_RECORDS_SQL = """
SELECT file_path, size,
       CASE WHEN file_path IS NULL THEN 'null_path' WHEN size IS NULL THEN 'null_size'
            ELSE 'size_out_of_range' END AS reason
FROM manual_records
WHERE file_path IS NULL OR size IS NULL OR size NOT BETWEEN -2147483648 AND 2147483647
"""

INGEST_RUN_HISTORY_SQL = """
WITH gaps AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER (ORDER BY created_at) + INTERVAL 1 HOUR, true) AS begins
  FROM file_catalog WHERE created_at IS NOT NULL
),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (ORDER BY created_at) AS run_no FROM gaps)
SELECT CAST(run_no AS BIGINT) AS run_no, min(created_at) AS started, max(created_at) AS ended, count(*) AS rows,
       count(DISTINCT file_path) AS paths,
       count(*) FILTER (WHERE file_type IS NULL AND architecture IS NULL AND size = 0 AND imports = 0 AND exports = 0) AS corrupt,
       CAST(sum(size) AS BIGINT) AS bytes
FROM numbered GROUP BY run_no
"""
