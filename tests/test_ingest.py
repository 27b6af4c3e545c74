"""Ingest runs on a copy of the catalogue, checked against a plain Python selection."""

from __future__ import annotations

import datetime as dt
import uuid

import brute_pe
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bincatalog.operators.selection import quota
from bincatalog.plans import ingest
from bincatalog.sources import tables
from bincatalog.sources.catalog import TableCatalog
from bincatalog.sources.objects import InventorySource, ScanTarget, configured_directories
from bincatalog.work import scratch_path

T0 = dt.datetime(2026, 12, 2)


def fresh_catalog(spark, folder, empty=False):
    name = f"t_catalog_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name))
    cat.create_if_missing()
    if not empty:
        cat.append(tables.catalog_rows(spark, data_dir(folder)))
    return cat


def plain_new_files(spark, folder):
    """Scannable, uncatalogued objects per configured directory, by plain Python."""
    d = data_dir(folder)
    cfg = {(r["bucket"], r["directory"]) for r in tables.scan_dirs(spark, d).collect()}
    known = {r["file_path"] for r in tables.catalog_rows(spark, d).collect()}
    per_dir = {}
    for r in tables.objects(spark, d).collect():
        for bucket, directory in cfg:
            prefix = f"{bucket}/{directory}/"
            if r["path"].startswith(prefix):
                rest = r["path"][len(prefix):]
                if "/" in rest or rest.startswith(("_", ".")) or r["length"] <= 0 or r["path"] in known:
                    continue
                b = bytes(r["content"]) if r["content"] is not None else None
                per_dir.setdefault(directory, []).append(brute_pe.metadata(r["path"], b))
    return {k: sorted(v) for k, v in per_dir.items()}, len({c[1] for c in cfg})


def source_and_targets(spark, folder):
    d = data_dir(folder)
    return InventorySource(tables.objects(spark, d)), configured_directories(tables.scan_dirs(spark, d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_run_takes_the_lowest_paths_per_directory(spark, folder):
    source, targets = source_and_targets(spark, folder)
    cat = fresh_catalog(spark, folder)
    before = cat.max_id()
    result = ingest.ingest_files(source, targets, cat, 500, T0)
    new, dirs = plain_new_files(spark, folder)
    q = 500 // dirs
    want = sorted(m for rows in new.values() for m in rows[:q])
    got = result.appended.collect()
    assert sorted((r["file_path"], r["file_type"], r["architecture"], r["size"], r["imports"], r["exports"]) for r in got) == want
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > before
    assert all(r["created_at"] == T0 for r in got)
    assert result.corrupt_files == sum(1 for m in want if m[3] == 0)


def test_drain_catalogues_every_new_file_once_and_backfill_then_appends_nothing(spark):
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    out = ingest.drain_catalog(source, targets, cat, 100, T0).collect()
    new, dirs = plain_new_files(spark, "sf0.01")
    assert sorted(r["file_path"] for r in out) == sorted(m[0] for rows in new.values() for m in rows)
    q = 100 // dirs
    for directory, rows in new.items():
        runs = {r["file_path"]: r["run_no"] for r in out}
        for i, m in enumerate(rows):
            assert runs[m[0]] == i // q + 1
    again = ingest.backfill_catalog(source, targets, cat, T0)
    assert again.rows == 0


def test_budget_rules(spark):
    assert quota(10, 3) == 3 and quota(1, 2) == 0 and quota(None, 4) is None and quota(0, 5) == 0
    with pytest.raises(ValueError):
        quota(-5, 3)
    with pytest.raises(ValueError):
        quota(10, 0)
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    with pytest.raises(ValueError):
        ingest.ingest_files(source, targets, cat, -1, T0)
    with pytest.raises(ValueError):
        ingest.ingest_files(source, targets, cat, None, T0)
    assert ingest.ingest_files(source, targets, cat, 0, T0).rows == 0


def test_replay_rejects_a_negative_budget_and_goes_on(spark):
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    runs = [
        ingest.ScheduledRun(1, T0, 34),
        ingest.ScheduledRun(2, T0 + dt.timedelta(days=1), -5),
        ingest.ScheduledRun(3, T0 + dt.timedelta(days=2), 34, headers_only=True),
        ingest.ScheduledRun(4, T0 + dt.timedelta(days=3), None),
    ]
    out = ingest.replay_ingest_runs(source, targets, cat, runs).collect()
    new, dirs = plain_new_files(spark, "sf0.01")
    assert sorted(r["file_path"] for r in out) == sorted(m[0] for rows in new.values() for m in rows)
    assert {r["run_no"] for r in out} <= {1, 3, 4}
    assert all(r["imports"] == 0 and r["exports"] == 0 for r in out if r["run_no"] == 3)
    assert len({r["file_path"] for r in out}) == len(out)


def test_resume_finishes_a_partly_written_run(spark):
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    manifest = scratch_path(spark, "manifest")
    planned = ingest.plan_run(source, targets, cat, 500, manifest, T0)
    start = cat.max_id()
    cat.insert(planned.where(F.length("file_path") % 2 == 0))
    ingest.resume_run(cat, manifest)
    ingest.resume_run(cat, manifest)
    added = [r["file_path"] for r in cat.read().where(F.col("id") > start).collect()]
    assert sorted(added) == sorted(r["file_path"] for r in planned.collect())


def test_selection_reads_no_bytes_of_unchosen_objects(spark):
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    chosen = ingest.select_new_files(source, targets, cat, 500)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    # the byte-carrying scan meets a broadcast choice; no shuffle moves content
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line:
            assert "content" not in line


def test_a_choice_of_many_blocks_takes_the_same_files(spark, monkeypatch):
    from bincatalog.sources import objects

    source, targets = source_and_targets(spark, "sf0.01")
    want = sorted(tuple(r)[1:7] for r in ingest.ingest_files(source, targets, fresh_catalog(spark, "sf0.01"), 100, T0).appended.collect())
    monkeypatch.setattr(objects, "INVENTORY_BLOCK", 40)
    got = sorted(tuple(r)[1:7] for r in ingest.ingest_files(source, targets, fresh_catalog(spark, "sf0.01"), 100, T0).appended.collect())
    assert got == want


def test_fetching_reads_only_row_groups_of_chosen_paths(spark, tmp_path):
    from bincatalog.sources.objects import InventorySource

    rows = [(f"s3a://b/d{i // 100}/f{i % 100:03d}", T0, 4, bytes([i % 250] * 4)) for i in range(300)]
    table = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    table.repartitionByRange(6, "path").sortWithinPartitions("path").write.parquet(str(tmp_path / "objects"))
    source = InventorySource(spark.read.parquet(str(tmp_path / "objects")))
    chosen = spark.createDataFrame([("s3a://b/d0/f003",), ("s3a://b/d2/f099",)], "path string")
    fetched = source.fetch(chosen)
    assert sorted(r["path"] for r in fetched.collect()) == ["s3a://b/d0/f003", "s3a://b/d2/f099"]
    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(path,s3a://b/d0/f003)" in plan and "LessThanOrEqual(path,s3a://b/d0/f003)" in plan
    assert source.fetch(chosen.where("false")).count() == 0


def test_appended_times_do_not_depend_on_the_session_time_zone(spark):
    source, targets = source_and_targets(spark, "sf0.001")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            appended = ingest.ingest_files(source, targets, fresh_catalog(spark, "sf0.001"), 40, T0).appended
            assert {r[0] for r in appended.select(F.col("created_at").cast("string")).collect()} == {T0.isoformat(sep=" ")}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_when_clocks_go_back(spark):
    from bincatalog.functions.times import utc_wall_clock

    moments = spark.sql("select timestamp_micros(v) t from values (1793514600000000), (1793511000000123) as x(v)")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in moments.select(utc_wall_clock(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-11-01 06:30:00", "2026-11-01 05:30:00.000123"]


def test_replayed_runs_without_files_change_nothing_for_the_others(spark):
    source, targets = source_and_targets(spark, "sf0.001")
    cat = fresh_catalog(spark, "sf0.001")
    new, dirs = plain_new_files(spark, "sf0.001")
    runs = [ingest.ScheduledRun(n, T0, budget) for n, budget in enumerate([0, dirs, 1, None, None, 0])]
    got = {r["file_path"]: r["run_no"] for r in ingest.replay_ingest_runs(source, targets, cat, runs).collect()}
    assert got == {m[0]: 1 if i == 0 else 3 for own in new.values() for i, m in enumerate(own)}


@pytest.mark.parametrize("buckets", [None, 4])
def test_a_drain_of_many_runs_starts_no_more_jobs_than_one_of_few(spark, buckets):
    # Made-up objects that are no programs, and a name for each catalogue.
    objects = spark.range(40).selectExpr("concat('s3a://b/d/', lpad(id, 3, '0')) path", "timestamp'2026-03-01' modificationTime", "2L length", "cast('ab' as binary) content")
    source, scan, jobs = InventorySource(objects), [ScanTarget("s3a://b", "d")], []
    for budget in (20, 1):
        name = f"drained_{uuid.uuid4().hex[:10]}"
        cat = TableCatalog(spark, name, scratch_path(spark, name), buckets=buckets)
        spark.sparkContext.setJobGroup(name, "drain")
        rows = ingest.drain_catalog(source, scan, cat, budget, T0).orderBy("id").collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
        assert [(r["file_path"], r["run_no"]) for r in rows] == [(f"s3a://b/d/{i:03d}", i // budget + 1) for i in range(40)]
        assert cat.read().count() == 40
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 5
