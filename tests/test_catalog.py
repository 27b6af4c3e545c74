"""Catalogue backends: appends, ids, atomic rewrites, JDBC on an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from bincatalog.operators.records import conform_catalog_schema, quarantine_invalid_records
from bincatalog.schema import CATALOG_COLUMNS
from bincatalog.sources.catalog import JdbcCatalog, TableCatalog
from bincatalog.work import scratch_path

# Invented for these tests: rows as runs write them and as people type them.
RECORDS = [
    ("s3a://lab/intake/setup_wizard.exe", 733_184, "EXE", "x32", 9, 0),
    ("s3a://lab/intake/codec_h26x.dll", 91_648, "DLL", "x64", 4, 37),
    ("D:\\tools\\probe.sys", 18_432, "driver", "arm64", None, 1),
    ("s3a://lab/intake/readme first.md", 0, "text", None, 0, 0),
    ("ftp drop/installer (2).msi", 2_110_003, "archive", "", 0, None),
]
RECORD_SCHEMA = "file_path string, size bigint, file_type string, architecture string, imports int, exports int"


def records_df(spark, rows=RECORDS):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("created_at", F.lit(ts).cast("timestamp_ntz"))


def new_table(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    return TableCatalog(spark, name, scratch_path(spark, name))


def test_missing_catalogue_reads_empty_and_insert_gives_ids(spark):
    cat = new_table(spark)
    assert cat.read().count() == 0 and cat.paths().count() == 0
    cat.insert(conform_catalog_schema(records_df(spark)))
    rows = cat.read().collect()
    assert sorted(r["file_path"] for r in rows) == sorted(r[0] for r in RECORDS)
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5]
    cat.insert(conform_catalog_schema(records_df(spark)))
    ids = [r["id"] for r in cat.read().collect()]
    assert len(set(ids)) == 10 and min(i for i in ids if i > 5) > 5


def test_replace_switches_contents_in_one_step(spark):
    cat = new_table(spark)
    cat.insert(conform_catalog_schema(records_df(spark)))
    kept = cat.read().where(F.col("size") > 1024)
    cat.replace(kept.select(*CATALOG_COLUMNS).checkpoint())
    assert sorted(r["size"] for r in cat.read().collect()) == sorted(r[1] for r in RECORDS if r[1] > 1024)


def test_contract_diverts_rows_instead_of_truncating(spark):
    rows = RECORDS + [(None, 1, None, None, 0, 0), ("big", 2**31, None, None, 0, 0), ("nosize", None, None, None, 0, 0)]
    df = records_df(spark, rows)
    assert conform_catalog_schema(df).count() == 5
    reasons = {(r["file_path"], r["reason"]) for r in quarantine_invalid_records(df).collect()}
    assert reasons == {(None, "null_path"), ("big", "size_out_of_range"), ("nosize", "null_size")}


def test_jdbc_catalogue_on_in_process_derby(spark):
    url = f"jdbc:derby:memory:cat{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}
    cat = JdbcCatalog(spark, url, "FILE_METADATA", props)
    assert cat.read().count() == 0
    cat.create_if_missing()
    cat.insert(conform_catalog_schema(records_df(spark, [r for r in RECORDS if r[2] is not None])))
    got = sorted(r["file_path"] for r in cat.paths().collect())
    assert got == sorted(r[0] for r in RECORDS)


def test_bucketed_catalogue_is_not_reshuffled_by_the_anti_join(spark):
    from bincatalog.operators.selection import skip_processed_files

    name = f"b_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name), buckets=4)
    cat.insert(conform_catalog_schema(records_df(spark)))
    listing = spark.createDataFrame([(p,) for p in (RECORDS[0][0], "/new/a.exe", "/new/b.dll")], "path string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = skip_processed_files(listing, cat.paths())
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["path"] for r in fresh.collect()) == ["/new/a.exe", "/new/b.dll"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    cat.replace(cat.read().where(F.col("size") > 1024).checkpoint())
    assert sorted(r["size"] for r in cat.read().collect()) == sorted(r[1] for r in RECORDS if r[1] > 1024)
    spec = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert spec.get("Num Buckets") == "4"


def test_ids_are_dense_distinct_and_survive_coalescing(spark):
    from bincatalog.schema import RECORD_COLUMNS
    from bincatalog.sources.catalog import number_rows

    df = spark.range(0, 20000, 1, 16).select(
        F.col("id").cast("string").alias("file_path"),
        F.lit(1).alias("size"),
        F.lit(None).cast("string").alias("file_type"),
        F.lit(None).cast("string").alias("architecture"),
        F.lit(0).alias("imports"),
        F.lit(0).alias("exports"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    numbered = number_rows(df.select(*RECORD_COLUMNS), 41)
    assert numbered.count == 20000
    ids = sorted(r["id"] for r in numbered.rows.coalesce(1).collect())
    assert ids == list(range(42, 20042))


def test_parquet_folder_catalogue(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from bincatalog.sources.catalog import ParquetCatalog

    cat = ParquetCatalog(spark, "file:" + str(tmp_path / "catalog"))
    assert not cat.exists() and cat.read().count() == 0 and cat.max_id() == 0
    cat.insert(conform_catalog_schema(records_df(spark)))
    cat.insert(conform_catalog_schema(records_df(spark)))
    rows = cat.read().collect()
    assert len(rows) == 10 and sorted(r["id"] for r in rows) == list(range(1, 11))
    bad = tmp_path / "not_parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"made-up bytes that are not a Parquet file")
    with pytest.raises(Exception) as err:
        ParquetCatalog(spark, "file:" + str(bad)).read().collect()
    assert not isinstance(err.value, AssertionError)


def test_a_run_over_one_directory_reads_only_its_part_of_the_catalogue(spark):
    from test_ingest import T0, fresh_catalog, source_and_targets

    from bincatalog.plans import ingest

    source, targets = source_and_targets(spark, "sf0.01")
    name = f"by_folder_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name), buckets=32, by_folder=True)
    plain = fresh_catalog(spark, "sf0.01")
    cat.append(plain.read())
    cat.replace(cat.read())
    for own in ([t for t in targets if t.directory == "incoming"], targets):
        want = sorted(r["path"] for r in ingest.new_files(source, own, plain).collect())
        assert sorted(r["path"] for r in ingest.new_files(source, own, cat).collect()) == want and want
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # so that the plan tells the buckets
    try:
        plan = ingest.new_files(source, targets[:1], cat)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 32" in plan
    assert cat.read().exceptAll(plain.read()).count() == 0 and cat.read().count() == plain.read().count()
    ingest.backfill_catalog(source, targets, cat, T0)
    assert ingest.new_files(source, targets, cat).count() == 0
