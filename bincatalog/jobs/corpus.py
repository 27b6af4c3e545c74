"""Corpus profiling jobs over the object inventory and the directory configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bincatalog.jobs._common import inventory, scan_targets
from bincatalog.plans import contents, corpus
from bincatalog.sources import tables
from bincatalog.work import scratch_path


def approx_distinct_contents_per_directory(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.approx_distinct_contents_per_directory(inventory(spark, folder), scan_targets(spark, folder))


def size_quantiles_by_architecture(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.size_quantiles_by_architecture(tables.objects(spark, folder))


def corpus_profile_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.corpus_profile_by_directory(inventory(spark, folder), scan_targets(spark, folder))


def content_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.content_duplicate_groups(tables.objects(spark, folder))


def top_exporting_dlls(spark: SparkSession, folder: str, top_n: int = 100) -> DataFrame:
    return corpus.top_exporting_dlls(tables.objects(spark, folder), top_n)


def largest_files_per_directory(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return corpus.largest_files_per_directory(inventory(spark, folder), scan_targets(spark, folder), top_n)


def import_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.import_count_distribution(tables.objects(spark, folder))


def catalog_distinct_binaries(spark: SparkSession, folder: str, target: str | None = None, earlier: str | None = None) -> DataFrame:
    """The catalogue by content, in a fresh folder unless ``target`` names one."""
    target = target or scratch_path(spark, "distinct-binaries")
    return contents.catalog_distinct_binaries(tables.objects(spark, folder), tables.catalog_rows(spark, folder), target, earlier)


def new_content_per_binary(spark: SparkSession, folder: str) -> DataFrame:
    return contents.new_content_per_binary(tables.objects(spark, folder))


def binary_string_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The index of readable text, in a fresh folder unless ``target`` names one."""
    return contents.index_binary_strings(tables.objects(spark, folder), target or scratch_path(spark, "string-index"))


def path_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.path_collisions(tables.objects(spark, folder))


def validate_scan_config(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.validate_scan_config(inventory(spark, folder), tables.scan_dirs(spark, folder))


def unscanned_objects(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.unscanned_objects(tables.objects(spark, folder), scan_targets(spark, folder))


def backlog_per_directory(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    return corpus.backlog_per_directory(
        inventory(spark, folder), scan_targets(spark, folder), tables.catalog_rows(spark, folder), max_files
    )


def extension_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.extension_type_mismatch(tables.objects(spark, folder))


def cluster_files_by_header_profile(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.cluster_files_by_header_profile(tables.objects(spark, folder))


def imported_module_usage(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.imported_module_usage(tables.objects(spark, folder))


def import_hash_families(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.import_hash_families(tables.objects(spark, folder))


def section_entropy_profile(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.section_entropy_profile(tables.objects(spark, folder))


# SQL (DuckDB over the tables as views) stating what each job returns; tests compare the jobs with it.
_SCANNABLE = """
WITH cfg AS (SELECT DISTINCT bucket, directory FROM scan_dirs),
listed AS (
  SELECT c.directory AS source_dir, b.path, b.length, b.content,
         substr(b.path, length(c.bucket) + length(c.directory) + 3) AS rest
  FROM binary_files b JOIN cfg c ON starts_with(b.path, c.bucket || '/' || c.directory || '/')
),
scannable AS (
  SELECT * FROM listed
  WHERE strpos(rest, '/') = 0 AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.') AND length > 0
)
"""

CONTENT_DUPLICATE_GROUPS_SQL = """
SELECT sha256(content) AS sha256, count(*) AS copies, max(octet_length(content)) AS length,
       min(path) AS first_path,
       count(DISTINCT split_part(regexp_replace(path, '^[^:/]+://[^/]*/', ''), '/', 1)) AS directories
FROM binary_files WHERE content IS NOT NULL AND octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
"""

LARGEST_FILES_PER_DIRECTORY_SQL = _SCANNABLE + """
SELECT source_dir, CAST(rank AS INTEGER) AS rank, path, length FROM (
  SELECT source_dir, path, length,
         row_number() OVER (PARTITION BY source_dir ORDER BY length DESC, path) AS rank
  FROM scannable) t
WHERE rank <= 10
"""

VALIDATE_SCAN_CONFIG_SQL = _SCANNABLE + """
, files AS (SELECT source_dir, count(*) AS files FROM scannable GROUP BY source_dir)
SELECT position, directory, coalesce(f.files, 0) AS files,
       CASE WHEN row_number() OVER (PARTITION BY directory ORDER BY position) > 1 THEN 'duplicate'
            WHEN coalesce(f.files, 0) = 0 THEN 'no_files' ELSE 'ok' END AS status
FROM scan_dirs s LEFT JOIN files f ON f.source_dir = s.directory
"""

UNSCANNED_OBJECTS_SQL = """
WITH root AS (SELECT min(bucket) AS bucket FROM scan_dirs),
parts AS (
  SELECT b.path, b.length, substr(b.path, length(r.bucket) + 2) AS rel FROM binary_files b, root r
),
split AS (
  SELECT path, length, split_part(rel, '/', 1) AS directory,
         CASE WHEN strpos(rel, '/') > 0 THEN substr(rel, strpos(rel, '/') + 1) END AS rest,
         regexp_extract(path, '[^/]*$') AS name
  FROM parts
),
reasons AS (
  SELECT path, directory,
         CASE WHEN directory NOT IN (SELECT directory FROM scan_dirs) OR rest IS NULL THEN 'unconfigured'
              WHEN strpos(rest, '/') > 0 THEN 'nested'
              WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
              WHEN length = 0 THEN 'empty' END AS reason
  FROM split
)
SELECT path, directory, reason FROM reasons WHERE reason IS NOT NULL
"""

BACKLOG_PER_DIRECTORY_SQL = _SCANNABLE + """
, dirs AS (SELECT DISTINCT directory AS source_dir FROM scan_dirs),
q AS (SELECT 100 // count(*) AS q FROM dirs),
per AS (
  SELECT source_dir, count(*) AS files,
         count(*) FILTER (WHERE path IN (SELECT file_path FROM file_catalog)) AS catalogued
  FROM scannable GROUP BY source_dir
)
SELECT d.source_dir, coalesce(files, 0) AS files, coalesce(catalogued, 0) AS catalogued,
       coalesce(files, 0) - coalesce(catalogued, 0) AS pending,
       CASE WHEN coalesce(files, 0) - coalesce(catalogued, 0) = 0 THEN 0
            WHEN (SELECT q FROM q) = 0 THEN NULL
            ELSE CAST(ceil((coalesce(files, 0) - coalesce(catalogued, 0)) / (SELECT q FROM q)) AS BIGINT) END
         AS runs_needed
FROM dirs d LEFT JOIN per p ON p.source_dir = d.source_dir
"""


def catalog_content_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued paths sharing their bytes with another catalogued path."""
    return corpus.catalog_content_copies(tables.objects(spark, folder), tables.catalog_rows(spark, folder))


def directory_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and bytes per configured directory and month of modification."""
    return corpus.directory_arrivals_by_month(inventory(spark, folder), scan_targets(spark, folder))


DIRECTORY_ARRIVALS_BY_MONTH_SQL = _SCANNABLE + """
SELECT source_dir, CAST(date_trunc('month', modificationTime AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS files, sum(length) AS bytes
FROM (SELECT l.*, b.modificationTime FROM scannable l JOIN binary_files b ON b.path = l.path) t
GROUP BY 1, 2
"""

CATALOG_CONTENT_COPIES_SQL = """
WITH known AS (SELECT DISTINCT file_path FROM file_catalog),
hashed AS (
  SELECT DISTINCT b.path, sha256(b.content) AS sha256 FROM binary_files b
  WHERE b.content IS NOT NULL AND octet_length(b.content) > 0 AND b.path IN (SELECT file_path FROM known)
),
groups AS (
  SELECT sha256, count(DISTINCT path) AS copies, min(path) AS first_path FROM hashed
  GROUP BY sha256 HAVING count(DISTINCT path) >= 2
)
SELECT h.path AS file_path, h.sha256, g.copies, g.first_path FROM hashed h JOIN groups g USING (sha256)
"""
