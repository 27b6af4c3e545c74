"""Runs that can stop at any step and start again, and several runs at once, without a repeated or lost row.

A run first stores the rows that it will append, with reserved ids, and is then ``planned``. It appends those
whose ids the catalogue lacks, and is then ``finished``. Started again, it goes on after the last of these
steps: nothing is chosen or decoded twice, and a finished run appends nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bincatalog.functions.times import wall_clock
from bincatalog.operators.records import conform_catalog_schema
from bincatalog.plans.ingest import RunResult, ScheduledRun, batch_metadata, decoded_files, ranked_new_files, run_records, run_spans
from bincatalog.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, METADATA_COLUMNS
from bincatalog.sources.catalog import Catalog, number_rows
from bincatalog.sources.objects import ObjectSource, ScanTarget
from bincatalog.sources.runs import FINISHED, PLANNED, REJECTED, RunChange, RunLog

log = logging.getLogger(__name__)

#: Runs that append at the same time when several are started together.
RUNS_AT_ONCE = 8
#: Rows of runs that were planned together.
SHARED_SCHEMA = T.StructType([*CATALOG_SCHEMA.fields, T.StructField("run", T.StringType())])


def _of_run(rows: DataFrame, run: RunChange) -> DataFrame:
    return rows.where((F.col("id") > run.after) & (F.col("id") <= run.after + run.rows))


def _finish(catalog: Catalog, runs: RunLog, run: RunChange, batch: DataFrame) -> None:
    """Append the rows of ``batch`` that the catalogue lacks, and record the run as finished."""
    missing = batch.select(*CATALOG_COLUMNS).join(_of_run(catalog.read(), run).select("id"), "id", "left_anti")
    if count := missing.count():
        catalog.append(missing, count)
    runs.record([replace(run, state=FINISHED)])


def append_once(catalog: Catalog, runs: RunLog, run: str, records: Callable[[], DataFrame]) -> RunResult:
    """Append the rows of ``records()``, which has every catalogue column but ``id``, once for the key ``run``.

    ``records`` is not called again once the run is planned. Returns what the run appended, whenever it did.
    """
    known = runs.last([run]).get(run)
    if known is None:
        batch = number_rows(records(), catalog.reserve_ids)
        known = RunChange(run, PLANNED, runs.new_batch(), batch.after, batch.count, batch.sentinels)
        batch.rows.write.parquet(known.batch)
        runs.record([known])
    if known.state == PLANNED:
        _finish(catalog, runs, known, catalog.spark.read.schema(CATALOG_SCHEMA).parquet(known.batch))
    return RunResult(_of_run(catalog.read(), known), known.rows, known.sentinels, known.after + known.rows)


def append_metadata_once(catalog: Catalog, runs: RunLog, run: str, metadata: DataFrame, run_ts: dt.datetime | None) -> RunResult:
    """Append a batch of extracted metadata under the key ``run``; ``created_at`` is ``run_ts``, or NULL without one."""
    return append_once(catalog, runs, run, lambda: run_records(metadata, run_ts))


def ingest_once(
    source: ObjectSource,
    scan_targets: Sequence[ScanTarget],
    catalog: Catalog,
    runs: RunLog,
    run: str,
    max_files: int | None,
    run_ts: dt.datetime,
    headers_only: bool = False,
) -> RunResult:
    """One incremental run under the key ``run``; started again, it finishes the batch that it chose at first."""
    return append_once(catalog, runs, run, lambda: run_records(batch_metadata(source, scan_targets, catalog, max_files, headers_only), run_ts))


def batch_key(records: DataFrame) -> str:
    """A key that equal batches share, whatever the order of their rows: their number and the sum of their hashes."""
    columns = sorted(records.columns)
    marked = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    rows, total = records.agg(F.count("*"), F.sum(marked)).first()
    return f"records-{rows}-{total or 0}"


def insert_records(catalog: Catalog, runs: RunLog, records: DataFrame, run_ts: dt.datetime, key: str | None = None) -> RunResult:
    """Insert records supplied by hand: each gets a new id, and ``run_ts`` where it has no ``created_at``.

    Records that the catalogue's contract refuses are left out, repeated ones are all inserted. A batch that was
    inserted before adds nothing; it is known by ``key``, or by its rows.
    """

    def accepted() -> DataFrame:
        return conform_catalog_schema(records).withColumn("created_at", F.coalesce("created_at", wall_clock(run_ts)))

    return append_once(catalog, runs, key or batch_key(records), accepted)


def catch_up_runs(source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, runs: RunLog, scheduled: Sequence[ScheduledRun]) -> DataFrame:
    """Start scheduled runs together on one catalogue; returns the rows that they appended, with ``run_no``.

    The runs are planned in one step, which gives each its own files and ids: per directory, they take the lowest
    paths that their budgets allow together. Then they append at the same time. A negative budget rejects its run
    and no other. Called again with the same table of runs, it finishes what is left and appends nothing twice.
    """
    keys = {f"run {r.run_no}": r for r in scheduled}
    known = runs.last(list(keys))
    if new := [r for key, r in keys.items() if key not in known]:
        _plan_together(source, scan_targets, catalog, runs, new)
        known = runs.last(list(keys))

    def finish(key: str) -> None:
        shared = catalog.spark.read.schema(SHARED_SCHEMA).parquet(known[key].batch)
        _finish(catalog, runs, known[key], shared.where(F.col("run") == key))

    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        started = {key: pool.submit(finish, key) for key, run in known.items() if run.state == PLANNED}
    failed = {key: error for key, work in started.items() if (error := work.exception())}
    if failed:
        raise RuntimeError(f"runs to be started again: {', '.join(sorted(failed))}") from next(iter(failed.values()))

    appended = catalog.spark.createDataFrame([], "id long, run_no long")
    for batch in {run.batch for run in known.values() if run.batch}:
        shared = catalog.spark.read.schema(SHARED_SCHEMA).parquet(batch)
        appended = appended.unionByName(shared.select("id", F.regexp_extract("run", r"(-?\d+)$", 1).cast("long").alias("run_no")))
    return catalog.read().join(appended, "id")


def _plan_together(source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, runs: RunLog, scheduled: Sequence[ScheduledRun]) -> None:
    """Share the new files out among runs, decode each once, and store all rows before any run is planned."""
    ranked, most = ranked_new_files(source, scan_targets, catalog)
    spans, rejected = run_spans(scheduled, len(scan_targets), most)
    changes = [RunChange(f"run {r.run_no}", REJECTED) for r in rejected]
    if spans:
        decoded = decoded_files(source, scan_targets, ranked, spans[-1][2])
        ends = F.array(*[F.lit(high).cast("long") for _, _, high in spans])
        order = F.size(F.filter(ends, lambda end: end < F.col("rank")))
        own = catalog.spark.createDataFrame([(i, f"run {r.run_no}", r.run_ts, r.headers_only) for i, (r, _, _) in enumerate(spans)], "_order int, run string, created_at timestamp_ntz, _bare boolean")
        shared = decoded.withColumn("_order", order).join(F.broadcast(own), "_order")
        counts = [F.when(F.col("_bare"), F.lit(0)).otherwise(F.col(c)).alias(c) for c in ("imports", "exports")]
        records = shared.select(*[c for c in METADATA_COLUMNS if c not in ("imports", "exports")], *counts, "created_at", "run")
        typed = records.withColumn("size", F.col("size").cast("int"))
        batch, folder = number_rows(typed, catalog.reserve_ids, keep=["run"]), runs.new_batch()
        batch.rows.write.partitionBy("run").parquet(folder)
        changes += [RunChange(f"run {r.run_no}", PLANNED, folder, batch.after, batch.count) for r, _, _ in spans]
    runs.record(changes)
