"""Runs that stop and start again, and runs that write to one catalogue at the same time."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pe_builder import build_pe
from pyspark.sql import functions as F
from test_ingest import T0, fresh_catalog, plain_new_files, source_and_targets

from bincatalog.operators.extract import extract_metadata
from bincatalog.plans import runs as plans
from bincatalog.plans.ingest import ScheduledRun
from bincatalog.sources.runs import FINISHED, REJECTED, RunLog
from bincatalog.work import reserve_numbers, scratch_path


@pytest.fixture
def log(spark):
    return RunLog(spark, scratch_path(spark, "runs"))


def contents(rows):
    return sorted(tuple(r)[1:] for r in rows.collect())


def test_a_repeated_append_adds_nothing(spark, log):
    cat = fresh_catalog(spark, "sf0.001")
    old = sorted(tuple(r) for r in cat.read().collect())
    files = spark.createDataFrame([("a", build_pe()), ("b", b"no program"), ("c", None)], "path string, content binary")
    for _ in range(2):
        result = plans.append_metadata_once(cat, log, "by hand", extract_metadata(files), None)
        assert sorted(tuple(r)[1:] for r in result.appended.collect()) == [("a", 0x1000, "DLL", "x64", 1, 1, None), ("b", 0, None, None, 0, 0, None), ("c", 0, None, None, 0, 0, None)]
        assert result.corrupt_files == 2
    rows = sorted(tuple(r) for r in cat.read().collect())
    assert rows[: len(old)] == old and len(rows) == len(old) + 3
    assert [tuple(r)[:2] for r in log.table().collect()] == [("by hand", FINISHED)]


def test_writers_at_the_same_time_share_no_id_and_lose_no_row(spark):
    cat = fresh_catalog(spark, "sf0.001")
    before = cat.max_id()

    def write(writer):
        records = spark.range(50).select(F.format_string(f"{writer}/%d", "id").alias("file_path"), F.lit(1).alias("size"))
        return cat.insert(plans.conform_catalog_schema(records)).count()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(write, range(12))) == [50] * 12
    rows = cat.read().where(F.col("id") > before).collect()
    assert len(rows) == len({r["id"] for r in rows}) == len({r["file_path"] for r in rows}) == 600


def test_a_writer_that_stops_while_it_reserves_is_passed_over(spark):
    from bincatalog.work import claim

    folder = scratch_path(spark, "ids")
    assert reserve_numbers(spark, folder, 5, 100) == 100
    assert claim(spark, f"{folder}/2")  # it claimed its place and never said how many numbers it takes
    assert reserve_numbers(spark, folder, 5, 0, patience=0.1) == 105
    assert reserve_numbers(spark, folder, 1, 0) == 110


class Stop(Exception):
    """Made up for the tests: the run ends here."""


def stopping(owner, name, monkeypatch, after):
    """Make a method fail once, before or after it did its work."""
    work, calls = getattr(owner, name), []

    def once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            if after:
                work(*args, **kwargs)
            raise Stop
        return work(*args, **kwargs)

    monkeypatch.setattr(owner, name, once)


@pytest.mark.parametrize("step, after", [("record", False), ("record", True), ("append", False), ("append", True)])
def test_a_run_stopped_at_any_step_gives_the_same_rows(spark, log, monkeypatch, step, after):
    source, targets = source_and_targets(spark, "sf0.001")
    cat, whole = fresh_catalog(spark, "sf0.001"), fresh_catalog(spark, "sf0.001")
    want = contents(plans.ingest_once(source, targets, whole, RunLog(spark, scratch_path(spark, "runs")), "r", 60, T0).appended)
    stopping(log if step == "record" else cat, step, monkeypatch, after)
    with pytest.raises(Stop):
        plans.ingest_once(source, targets, cat, log, "r", 60, T0)
    for _ in range(2):
        assert contents(plans.ingest_once(source, targets, cat, log, "r", 60, T0).appended) == want
    assert contents(cat.read()) == contents(whole.read()) and len(want) > 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_records_get_the_missing_time_and_one_batch_is_inserted_once(spark, log, zone):
    cat, own = fresh_catalog(spark, "sf0.001", empty=True), dt.datetime(2020, 5, 4, 3, 2, 1)
    # Records made up for the test: one is repeated, two break the catalogue's contract.
    rows = [("x ", "dll", "", 5, None, 1, None), ("x ", "dll", "", 5, None, 1, None), ("y", None, None, -1, 0, 0, own), (None, "", "", 1, 1, 1, None), ("z", "", "", 2**31, 1, 1, None)]
    schema = "file_path string, file_type string, architecture string, size long, imports int, exports int, created_at timestamp_ntz"
    want = [("x ", 5, "dll", "", None, 1, T0)] * 2 + [("y", -1, None, None, 0, 0, own)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for batch in (rows, rows[::-1]):
            assert contents(plans.insert_records(cat, log, spark.createDataFrame(batch, schema), T0).appended) == want
        assert contents(cat.read()) == want
        plans.insert_records(cat, log, spark.createDataFrame(rows[:1], schema), T0)
        assert cat.read().count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("budgets", [[40, -1, 0, 100], [40, None, -3, 20]])
def test_runs_started_together_share_the_lowest_paths(spark, log, monkeypatch, budgets):
    source, targets = source_and_targets(spark, "sf0.01")
    cat = fresh_catalog(spark, "sf0.01")
    new, dirs = plain_new_files(spark, "sf0.01")
    scheduled = [ScheduledRun(i, T0 + dt.timedelta(hours=i), n, headers_only=i == 0) for i, n in enumerate(budgets)]
    limit = None if None in budgets else sum(max(n, 0) // dirs for n in budgets)
    before = cat.max_id()
    stopping(cat, "append", monkeypatch, after=True)
    with pytest.raises(RuntimeError, match="run "):
        plans.catch_up_runs(source, targets, cat, log, scheduled)
    for _ in range(2):
        rows = plans.catch_up_runs(source, targets, cat, log, scheduled).collect()
        want = {m[0]: m for own in new.values() for m in own[:limit]}
        assert sorted(r["file_path"] for r in rows) == sorted(want)
        for r in rows:
            path, kind, architecture, size, imports, exports = want[r["file_path"]]
            counts = (0, 0) if r["run_no"] == 0 else (imports, exports)
            assert (r["file_type"], r["architecture"], r["size"], r["imports"], r["exports"]) == (kind, architecture, size, *counts)
            assert r["created_at"] == T0 + dt.timedelta(hours=r["run_no"])
        assert len({r["id"] for r in rows}) == len(rows) and min(r["id"] for r in rows) > before
        assert cat.read().where(F.col("id") > before).count() == len(rows)
    for i, n in enumerate(budgets):
        if n is not None:
            per_directory = [sum(r["run_no"] == i and f"/{d}/" in r["file_path"] for r in rows) for d in new]
            assert max(per_directory) <= max(n, 0) // dirs
    assert {r["run"] for r in log.table().collect() if r["state"] == REJECTED} == {f"run {i}" for i, n in enumerate(budgets) if n is not None and n < 0}
