"""Catalogue repairs (rewrite, update, merge) and streaming jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import brute_pe
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bincatalog.jobs import decode as decode_jobs
from bincatalog.jobs import streams as stream_jobs
from bincatalog.plans import audit
from bincatalog.sources import tables
from bincatalog.sources.catalog import TableCatalog
from bincatalog.sources.objects import InventorySource, ScanTarget, configured_directories
from bincatalog.streaming import arrivals
from bincatalog.work import scratch_path

T0 = dt.datetime(2026, 12, 2)
FOLDER = "odd"


def staged(spark, folder=FOLDER):
    name = f"r_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name))
    cat.create_if_missing()
    cat.append(tables.catalog_rows(spark, data_dir(folder)))
    return cat


def fresh_by_path(spark, folder=FOLDER):
    out = {}
    for r in tables.objects(spark, data_dir(folder)).collect():
        b = bytes(r["content"]) if r["content"] is not None else None
        out[r["path"]] = (brute_pe.metadata(r["path"], b), brute_pe.header(b) is not None, r["modificationTime"])
    return out


def test_dedupe_keeps_the_earliest_row_and_is_idempotent(spark):
    cat = staged(spark)
    before = cat.read().collect()
    earliest = {}
    for r in before:
        if r["file_path"] not in earliest or r["id"] < earliest[r["file_path"]]["id"]:
            earliest[r["file_path"]] = r
    once = {tuple(r) for r in audit.dedupe_catalog(cat).collect()}
    assert once == {tuple(r) for r in earliest.values()}
    assert {tuple(r) for r in audit.dedupe_catalog(cat).collect()} == once


def test_sync_mirrors_the_bucket_and_reports_each_path(spark):
    cat, objects = staged(spark), tables.objects(spark, data_dir(FOLDER))
    scan = configured_directories(tables.scan_dirs(spark, data_dir(FOLDER)))
    before, fresh = {}, fresh_by_path(spark)
    for r in cat.read().collect():
        before.setdefault(r["file_path"], []).append(r)
    listed = {r["path"] for r in InventorySource(objects).listing(scan).collect()}
    want = {}
    for path in before.keys() | listed:
        rows, times = before.get(path, []), [r["created_at"] for r in before.get(path, []) if r["created_at"]]
        if rows and path not in fresh:
            want[path] = ("removed", None, None, None, None, None)
            continue
        m = fresh[path][0]
        written = fresh[path][2].astimezone(dt.timezone.utc).replace(tzinfo=None)
        if rows and not any(t < written for t in times):
            first = min(rows, key=lambda r: r["id"])
            want[path] = ("kept", *[first[c] for c in ("file_type", "architecture", "size", "imports", "exports")])
        else:
            want[path] = ("refreshed" if rows else "added", m[1], m[2], m[3], m[4], m[5])
    report = audit.sync_catalog_with_bucket(cat, objects, scan, T0).collect()
    assert {r[0]: tuple(r[1:]) for r in report} == want and len(report) == len(want)
    held = [r["file_path"] for r in cat.read().collect()]
    assert sorted(held) == sorted(p for p, w in want.items() if w[0] != "removed")
    again = audit.sync_catalog_with_bucket(cat, objects.where(F.col("modificationTime") < F.lit("2026-12-01")), scan, T0)
    assert {r["action"] for r in again.collect()} <= {"kept", "removed"}


def test_refresh_and_retry_update_in_place(spark):
    cat = staged(spark)
    before = {r["id"]: r.asDict() for r in cat.read().collect()}
    fresh = fresh_by_path(spark)
    updates = {r["id"]: r.asDict() for r in audit.refresh_header_only_counts(cat, tables.objects(spark, data_dir(FOLDER))).collect()}
    for i, row in before.items():
        target = (
            row["created_at"] is None and row["imports"] == 0 and row["exports"] == 0
            and row["file_path"] in fresh and fresh[row["file_path"]][1]
        )
        assert (i in updates) == target
        if target:
            m = fresh[row["file_path"]][0]
            assert (updates[i]["imports"], updates[i]["exports"]) == (m[4], m[5])
    after = {r["id"]: r.asDict() for r in cat.read().collect()}
    assert after.keys() == before.keys()
    for i, row in after.items():
        if i in updates:
            assert (row["imports"], row["exports"]) == (updates[i]["imports"], updates[i]["exports"])
        else:
            assert row == before[i]
    retried = audit.retry_corrupt_entries(cat, tables.objects(spark, data_dir(FOLDER))).collect()
    for r in retried:
        m = fresh[r["file_path"]][0]
        assert (r["file_type"], r["architecture"], r["size"], r["imports"], r["exports"]) == m[1:]


def test_recatalog_replaces_every_row_of_a_changed_path_with_one_fresh_row(spark):
    cat = staged(spark)
    before = cat.read().collect()
    fresh = fresh_by_path(spark)
    changed = {
        r["file_path"]
        for r in before
        if r["created_at"] is not None and r["file_path"] in fresh and r["created_at"] < fresh[r["file_path"]][2]
    }
    after = audit.recatalog_changed_files(cat, tables.objects(spark, data_dir(FOLDER)), T0).collect()
    old_max = max(r["id"] for r in before)
    for p in changed:
        rows = [r for r in after if r["file_path"] == p]
        assert len(rows) == 1 and rows[0]["id"] > old_max and rows[0]["created_at"] == T0
    assert sorted(tuple(r) for r in after if r["file_path"] not in changed) == sorted(
        tuple(r) for r in before if r["file_path"] not in changed
    )


def test_stream_alerts_match_the_batch_fallback_and_survive_a_restart(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r) for r in stream_jobs.stream_corrupt_file_alerts(spark, folder).collect()}
    invalid = {r["file_path"] for r in decode_jobs.corrupt_file_fallback(spark, folder).collect()}
    assert {g[0] for g in got} <= invalid and len(got) == len({g[0] for g in got})
    targets = configured_directories(tables.scan_dirs(spark, folder))
    sink, ckpt = scratch_path(spark, "alerts"), scratch_path(spark, "alerts-ckpt")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        arrivals.corrupt_file_alerts(arrivals.object_stream(spark, folder, "binary_files.parquet"), targets, sink, ckpt)
    assert {tuple(r) for r in spark.read.parquet(sink).collect()} == got


def test_stream_directory_counts_match_a_batch_count(spark):
    folder = data_dir("sf0.01")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in stream_jobs.stream_directory_counts(spark, folder).collect()}
    from bincatalog.operators.extract import with_metadata
    from bincatalog.sources.objects import InventorySource

    targets = configured_directories(tables.scan_dirs(spark, folder))
    m = with_metadata(InventorySource(tables.objects(spark, folder)).scanned(targets), keep=["source_dir", "content"])
    batch = m.groupBy("source_dir", "file_type", "architecture").agg(
        F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length("content"), F.lit(0)))
    )
    assert got == {(r[0], r[1], r[2]): (r[3], r[4]) for r in batch.collect()}


def test_stream_ingest_catalogues_each_new_file_once_across_restarts(spark):
    folder = data_dir("sf0.01")
    cat = staged(spark, "sf0.01")
    start = cat.max_id()
    targets = configured_directories(tables.scan_dirs(spark, folder))
    ckpt = scratch_path(spark, "ingest-ckpt")
    for _ in range(2):
        arrivals.ingest_stream(arrivals.object_stream(spark, folder, "binary_files.parquet"), targets, cat, ckpt)
    added = [r["file_path"] for r in cat.read().where(F.col("id") > start).collect()]
    assert len(added) == len(set(added)) and len(added) > 0
    from bincatalog.plans.ingest import new_files
    from bincatalog.sources.objects import InventorySource

    expected_cat = staged(spark, "sf0.01")
    expected = {r["path"] for r in new_files(InventorySource(tables.objects(spark, folder)), targets, expected_cat).collect()}
    assert set(added) == expected


def test_an_hour_closes_and_later_stragglers_are_dropped(spark, tmp_path):
    folder, target = tmp_path / "arriving", ScanTarget("s3a://b", "d")
    sink, ckpt = scratch_path(spark, "hourly"), scratch_path(spark, "hourly-ckpt")

    def arrive(number, times):
        rows = [(f"s3a://b/d/f{number}-{i}", dt.datetime(2026, 3, 1, *t, tzinfo=dt.timezone.utc), 10, b"x" * 10) for i, t in enumerate(times)]
        files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
        files.coalesce(1).write.mode("append").parquet(str(folder))
        arrivals.hourly_arrivals(arrivals.object_stream(spark, str(folder)), [target], sink, ckpt, "2 hours")
        return sorted((r["hour_start"].hour, r["files"], r["bytes"]) for r in spark.read.parquet(sink).collect())

    assert arrive(1, [(10, 5), (10, 50), (14, 30)]) == [(10, 2, 20)]
    # 10:20 comes after its hour closed; 13:40 is late too, but its hour is still open.
    assert arrive(2, [(10, 20), (13, 40), (20, 0)]) == [(10, 2, 20), (13, 1, 10), (14, 1, 10)]


def test_readers_of_the_counts_see_the_latest_whole_result(spark, tmp_path):
    folder = tmp_path / "arriving"
    result, ckpt = scratch_path(spark, "counts"), scratch_path(spark, "counts-ckpt")
    for n in (1, 2, 3):
        rows = spark.range(n).selectExpr(f"concat('s3a://b/d/{n}-', id) path", "timestamp'2026-03-01' modificationTime", "2L length", "cast('ab' as binary) content")
        rows.coalesce(1).write.mode("append").parquet(str(folder))
        arrivals.directory_counts(arrivals.object_stream(spark, str(folder)), [ScanTarget("s3a://b", "d")], result, ckpt)
        files = n * (n + 1) // 2
        assert [tuple(r) for r in arrivals.latest_counts(spark, result).collect()] == [("d", None, None, files, 2 * files)]


def test_each_part_of_the_counts_has_its_own_task(spark, tmp_path):
    result, stream = scratch_path(spark, "counts"), arrivals.object_stream(spark, inventory_in_parts(spark, tmp_path), "binary_files.parquet")
    query = arrivals.directory_counts(stream, [ScanTarget("s3a://b", "d")], result, scratch_path(spark, "counts-ckpt"))
    status = spark.sparkContext.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup(str(query.runId)) for stage in status.getJobInfo(job).stageIds}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in {info.numTasks for info in map(status.getStageInfo, stages) if info}
    assert len([*Path(result.removeprefix("file:"), "batch=0").glob("part-*")]) == 1


def test_counts_of_objects_outside_the_directories_are_empty(spark, tmp_path):
    result, stream = scratch_path(spark, "counts"), arrivals.object_stream(spark, inventory_in_parts(spark, tmp_path), "binary_files.parquet")
    arrivals.directory_counts(stream, [ScanTarget("s3a://b", "other")], result, scratch_path(spark, "counts-ckpt"))
    assert arrivals.latest_counts(spark, result).collect() == []


def test_counts_of_repeated_and_missing_values(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("s3a://b/d/a", at, 2, b"ab")] * 2 + [("s3a://b/d/c", None, 3, None), (None, at, 4, b"abcd"), ("s3a://b/d/e", at, None, b"ab"), ("s3a://b/d/f", at, 0, b"")]
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{tmp_path}/objects.parquet")
    result = scratch_path(spark, "counts")
    arrivals.directory_counts(arrivals.object_stream(spark, str(tmp_path)), [ScanTarget("s3a://b", "d")], result, scratch_path(spark, "counts-ckpt"))
    assert [tuple(r) for r in arrivals.latest_counts(spark, result).collect()] == [("d", None, None, 3, 4)]


def inventory_in_parts(spark, tmp_path):
    """Made-up objects in a table that is a folder of several files, as Spark writes one."""
    rows = [(f"s3a://b/d/f{i}.exe", dt.datetime(2026, 3, 1, i, tzinfo=dt.timezone.utc), 10, b"no program") for i in range(9)]
    objects = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    objects.repartition(3).write.parquet(f"{tmp_path}/binary_files.parquet")
    spark.createDataFrame([(1, "s3a://b", "d")], "position int, bucket string, directory string").write.parquet(f"{tmp_path}/scan_dirs.parquet")
    return str(tmp_path)


def test_alerts_come_from_every_part_of_a_table(spark, tmp_path):
    alerts = stream_jobs.stream_corrupt_file_alerts(spark, inventory_in_parts(spark, tmp_path)).collect()
    assert sorted(tuple(r) for r in alerts) == [(f"s3a://b/d/f{i}.exe", "d", 10) for i in range(9)]


def test_directory_counts_cover_every_part_of_a_table(spark, tmp_path):
    counts = stream_jobs.stream_directory_counts(spark, inventory_in_parts(spark, tmp_path)).collect()
    assert [tuple(r) for r in counts] == [("d", None, None, 9, 90)]


def test_hourly_arrivals_cover_every_part_of_a_table(spark, tmp_path):
    hours = stream_jobs.stream_hourly_arrivals(spark, inventory_in_parts(spark, tmp_path)).collect()
    # The newest file came at 8:00, so with two hours of lateness the hours up to 6:00 are closed.
    assert sorted((r["hour_start"].hour, r["files"], r["bytes"]) for r in hours) == [(i, 1, 10) for i in range(6)]


def assert_nothing_from_a_table_without_files(spark, tmp_path, job):
    (tmp_path / "binary_files.parquet").mkdir()
    spark.createDataFrame([(1, "s3a://b", "d")], "position int, bucket string, directory string").write.parquet(f"{tmp_path}/scan_dirs.parquet")
    nothing = job(spark, str(tmp_path))
    assert nothing.collect() == []
    assert nothing.schema == job(spark, inventory_in_parts(spark, tmp_path / "whole")).schema


def test_directory_counts_of_a_table_without_files_are_empty(spark, tmp_path):
    assert_nothing_from_a_table_without_files(spark, tmp_path, stream_jobs.stream_directory_counts)


@pytest.mark.parametrize("job", [stream_jobs.stream_hourly_arrivals, stream_jobs.stream_corrupt_file_alerts])
def test_hours_and_alerts_of_a_table_without_files_are_empty(spark, tmp_path, job):
    assert_nothing_from_a_table_without_files(spark, tmp_path, job)
