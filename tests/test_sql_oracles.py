"""Jobs whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck, rows_of, sql_rows

from bincatalog.jobs import catalog, corpus, selection

CASES = [
    (selection.scan_binary_files, selection.SCAN_BINARY_FILES_SQL),
    (selection.scan_directories, selection.SCAN_DIRECTORIES_SQL),
    (selection.union_directories, selection.UNION_DIRECTORIES_SQL),
    (selection.catalog_paths, selection.CATALOG_PATHS_SQL),
    (selection.skip_processed_files, selection.SKIP_PROCESSED_FILES_SQL),
    (selection.limit_per_directory, selection.LIMIT_PER_DIRECTORY_SQL),
    (selection.select_new_files, selection.SELECT_NEW_FILES_SQL),
    (catalog.catalog_summary_by_type_arch, catalog.CATALOG_SUMMARY_BY_TYPE_ARCH_SQL),
    (catalog.catalog_label_audit, catalog.CATALOG_LABEL_AUDIT_SQL),
    (catalog.catalog_duplicate_paths, catalog.CATALOG_DUPLICATE_PATHS_SQL),
    (catalog.catalog_orphans, catalog.CATALOG_ORPHANS_SQL),
    (catalog.modified_since_catalogued, catalog.MODIFIED_SINCE_CATALOGUED_SQL),
    (catalog.catalog_growth_by_month, catalog.CATALOG_GROWTH_BY_MONTH_SQL),
    (catalog.catalog_as_of, catalog.CATALOG_AS_OF_SQL),
    (catalog.ingest_run_history, catalog.INGEST_RUN_HISTORY_SQL),
    (catalog.lookup_catalogued_files, catalog.LOOKUP_CATALOGUED_FILES_SQL),
    (catalog.conform_catalog_schema, catalog.CONFORM_CATALOG_SCHEMA_SQL),
    (catalog.quarantine_invalid_records, catalog.QUARANTINE_INVALID_RECORDS_SQL),
    (corpus.content_duplicate_groups, corpus.CONTENT_DUPLICATE_GROUPS_SQL),
    (corpus.largest_files_per_directory, corpus.LARGEST_FILES_PER_DIRECTORY_SQL),
    (corpus.validate_scan_config, corpus.VALIDATE_SCAN_CONFIG_SQL),
    (corpus.unscanned_objects, corpus.UNSCANNED_OBJECTS_SQL),
    (corpus.backlog_per_directory, corpus.BACKLOG_PER_DIRECTORY_SQL),
    (corpus.catalog_content_copies, corpus.CATALOG_CONTENT_COPIES_SQL),
    (corpus.directory_arrivals_by_month, corpus.DIRECTORY_ARRIVALS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    got = rows_of(job(spark, data_dir(folder)))
    want = sql_rows(duck(data_dir(folder)), sql)
    assert got == want
