"""Incremental ingest: pick uncatalogued files, extract their metadata, append it.

One run is::

    listing of the configured directories (no bytes)
      - left anti join with the catalogued paths   (exact path identity)
      - the q lowest paths per directory, q = floor(N / directories)
      - fetch the bytes of the chosen files only   (in the scan's own tasks)
      - decode with column expressions, sentinel rows for corrupt files
      - conform to the catalogue contract, number, append

A run without a budget (a backfill) works the same way. Fetching sends the chosen
paths to the scan in bounded blocks, so bytes never cross a shuffle and files
that are catalogued already are not decoded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bincatalog.functions.times import wall_clock
from bincatalog.operators.extract import with_metadata
from bincatalog.operators.records import conform_catalog_schema
from bincatalog.operators.selection import (
    limit_per_directory,
    quota,
    rank_within_groups,
    skip_processed_files,
)
from bincatalog.schema import CATALOG_COLUMNS, METADATA_COLUMNS
from bincatalog.sources.catalog import Catalog, Numbered, number_rows
from bincatalog.sources.objects import ObjectSource, ScanTarget
from bincatalog.work import materialize

log = logging.getLogger(__name__)

SELECTED_COLUMNS = ["path", "source_dir", "modificationTime", "length", "content"]


@dataclass
class RunResult:
    """What one run appended (read back from the catalogue) and how many files were corrupt."""

    appended: DataFrame
    rows: int
    corrupt_files: int
    last_id: int


def new_files(source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog) -> DataFrame:
    """Listing of the configured directories minus every catalogued path (no bytes read)."""
    return skip_processed_files(source.listing(scan_targets), catalog.paths([t.uri for t in scan_targets]))


def select_new_files(
    source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, max_files: int | None
) -> DataFrame:
    """The next balanced batch of uncatalogued files, with their bytes.

    Paths are chosen on the listing; only the chosen files are then read.
    """
    chosen = limit_per_directory(new_files(source, scan_targets, catalog), quota(max_files, len(scan_targets)))
    return source.fetch(chosen, scan_targets).select(*SELECTED_COLUMNS)


def run_records(metadata: DataFrame, run_ts: dt.datetime | None, keep: Sequence[str] = ()) -> DataFrame:
    created = wall_clock(run_ts) if run_ts is not None else F.lit(None).cast("timestamp_ntz")
    return conform_catalog_schema(metadata.select(*METADATA_COLUMNS, created.alias("created_at"), *keep), on_invalid="fail", keep=keep)


def append_run(catalog: Catalog, metadata: DataFrame, run_ts: dt.datetime | None) -> RunResult:
    """Conform, number and append one batch of metadata; read back what was added."""
    batch = number_rows(run_records(metadata, run_ts), catalog.reserve_ids)
    if batch.count:
        catalog.append(batch.rows, batch.count)
    if batch.sentinels:
        log.warning("catalogued %d corrupt files as sentinel rows", batch.sentinels)
    return _result(catalog, batch)


def _result(catalog: Catalog, batch: Numbered) -> RunResult:
    """The rows of an appended batch, read back from the catalogue."""
    end = batch.after + batch.count
    appended = catalog.read().where((F.col("id") > F.lit(batch.after)) & (F.col("id") <= F.lit(end)))
    return RunResult(appended, batch.count, batch.sentinels, end)


def ingest_files(
    source: ObjectSource,
    scan_targets: Sequence[ScanTarget],
    catalog: Catalog,
    max_files: int | None,
    run_ts: dt.datetime,
    headers_only: bool = False,
) -> RunResult:
    """One incremental run with file budget ``max_files``.

    The budget is required: a missing or negative one is refused.  To take
    every new file at once, use ``backfill_catalog``.
    """
    if max_files is None:
        raise ValueError("an ingest run needs a file budget; backfill_catalog takes every new file")
    return append_run(catalog, batch_metadata(source, scan_targets, catalog, max_files, headers_only), run_ts)


def batch_metadata(
    source: ObjectSource,
    scan_targets: Sequence[ScanTarget],
    catalog: Catalog,
    max_files: int | None,
    headers_only: bool,
) -> DataFrame:
    """Metadata of the batch a run with this budget takes; only its files are read."""
    return with_metadata(select_new_files(source, scan_targets, catalog, max_files), headers_only=headers_only)


def backfill_catalog(
    source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, run_ts: dt.datetime
) -> RunResult:
    """Catalogue every uncatalogued file in one job; bytes held at once stay one split per task."""
    return append_run(catalog, batch_metadata(source, scan_targets, catalog, None, False), run_ts)


def container_start_ingest(
    source: ObjectSource,
    scan_targets: Sequence[ScanTarget],
    catalog: Catalog,
    run_ts: dt.datetime,
    max_files: int = 10,
) -> DataFrame:
    """Start-up entry point: create the catalogue when missing, then always run one ingest."""
    if catalog.create_if_missing():
        log.info("created the catalogue table")
    ingest_files(source, scan_targets, catalog, max_files, run_ts)
    return catalog.read()


@dataclass
class ScheduledRun:
    run_no: int
    run_ts: dt.datetime
    max_files: int | None
    headers_only: bool = False


def ranked_new_files(source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog) -> tuple[DataFrame, int]:
    """The listing of new files with their rank per directory, and the most files that wait in one."""
    ranked = materialize(rank_within_groups(new_files(source, scan_targets, catalog), "source_dir", "path"))
    return ranked, ranked.agg(F.max("rank")).first()[0] or 0


def decoded_files(source: ObjectSource, scan_targets: Sequence[ScanTarget], ranked: DataFrame, last_rank: int) -> DataFrame:
    """Metadata of the files up to a rank, each read and decoded once."""
    taken = ranked.where(F.col("rank") <= last_rank)
    ranks = taken.select(F.col("path").alias("_path"), "rank")
    decoded = with_metadata(source.fetch(taken, scan_targets))
    return materialize(decoded.join(ranks, F.col("file_path") == F.col("_path")).drop("_path"))


def run_spans(runs: Sequence[ScheduledRun], directories: int, most: int) -> tuple[list[tuple[ScheduledRun, int, int]], list[ScheduledRun]]:
    """The ranks that each run takes in every directory, after ``low`` and up to ``high``, and the rejected runs.

    Run k takes the ranks right after those that earlier runs took: the lowest paths still uncatalogued.
    ``most`` is the highest rank. A negative budget is reported and rejected.
    """
    taken, spans, rejected = 0, [], []
    for run in sorted(runs, key=lambda r: r.run_no):
        try:
            q = quota(run.max_files, directories)
        except ValueError as exc:
            log.error("run %s rejected: %s", run.run_no, exc)
            rejected.append(run)
            continue
        upper = most if q is None else min(most, taken + q)
        spans.append((run, taken, upper))
        taken = upper
    return spans, rejected


def replay_ingest_runs(
    source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, runs: Sequence[ScheduledRun]
) -> DataFrame:
    """Apply scheduled runs in order, each over the catalogue the earlier ones left.

    The listing of new files is ranked once, and the files that some run takes are decoded once.  A
    negative budget is reported and skipped; later runs go on.  Returns the appended rows with ``run_no``.
    """
    ranked, most = ranked_new_files(source, scan_targets, catalog)
    spans, _ = run_spans(runs, len(scan_targets), most)
    taken = spans[-1][2] if spans else 0
    decoded, start, appended = decoded_files(source, scan_targets, ranked, taken), catalog.max_id(), []
    for run, low, high in spans:
        meta = decoded.where((F.col("rank") > low) & (F.col("rank") <= high)).select(*METADATA_COLUMNS)
        if run.headers_only:
            meta = meta.withColumn("imports", F.lit(0)).withColumn("exports", F.lit(0))
        appended.append((run.run_no, append_run(catalog, meta, run.run_ts).last_id))
    return _appended_by_run(catalog, start, appended, "long")


def drain_catalog(
    source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: Catalog, max_files: int, run_ts: dt.datetime
) -> DataFrame:
    """Repeat runs with one budget until none would append anything; every new file lands once.

    The new files are ranked, decoded and numbered once, and one job writes the rows of all runs. Each run then
    only moves its own file into the catalogue, so thousands of runs take little longer than one.
    """
    ranked, most = ranked_new_files(source, scan_targets, catalog)
    q = quota(max_files, len(scan_targets))
    q = most if q is None else q
    decoded = decoded_files(source, scan_targets, ranked, most if q else 0)
    by_run = decoded.withColumn("run_no", F.ceil(F.col("rank") / max(q, 1)).cast("int"))
    # A run's rows are in one partition, and runs follow each other, so ids grow from run to run.
    parts = int(catalog.spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = run_records(by_run, run_ts, ["run_no"]).repartitionByRange(parts, "run_no").sortWithinPartitions("run_no")
    batch = number_rows(ordered, catalog.reserve_ids, keep=["run_no"])
    if batch.count:
        catalog.append_in_turn(batch.rows, "run_no", -(-most // q))
    if batch.sentinels:
        log.warning("catalogued %d corrupt files as sentinel rows", batch.sentinels)
    return _result(catalog, batch).appended.join(batch.rows.select("id", "run_no"), "id")


def _appended_by_run(catalog: Catalog, start: int, runs: list[tuple[int, int]], kind: str) -> DataFrame:
    """Rows after id ``start`` with the number of the run that appended them, given each run's last id.

    The catalogue is read once, however many runs there were.
    """
    so_far = list(accumulate((end for _, end in runs), max, initial=start))  # a run without rows has no last id
    last = so_far[-1]
    ends = F.array(*[F.lit(end).cast("long") for end in so_far[1:]]).cast("array<bigint>")
    numbers = F.array(*[F.lit(no).cast(kind) for no, _ in runs]).cast(f"array<{'bigint' if kind == 'long' else kind}>")
    rows = catalog.read().where((F.col("id") > start) & (F.col("id") <= last))
    return rows.withColumn("run_no", F.get(numbers, F.size(F.filter(ends, lambda end: end < F.col("id")))))


# -- resumable runs -----------------------------------------------------------


def plan_run(
    source: ObjectSource,
    scan_targets: Sequence[ScanTarget],
    catalog: Catalog,
    max_files: int | None,
    manifest_path: str,
    run_ts: dt.datetime,
    headers_only: bool = False,
) -> DataFrame:
    """Fix a run's batch before writing anything: its metadata rows go to ``manifest_path``.

    A run that stops after appending part of its batch is finished with
    ``resume_run`` from the same manifest.
    """
    metadata = batch_metadata(source, scan_targets, catalog, max_files, headers_only)
    run_records(metadata, run_ts).write.mode("errorifexists").parquet(manifest_path)
    return metadata.sparkSession.read.parquet(manifest_path)


def resume_run(catalog: Catalog, manifest_path: str) -> RunResult:
    """Append the manifest rows whose path is not catalogued yet; safe to repeat."""
    manifest = catalog.spark.read.parquet(manifest_path)
    remaining = manifest.join(catalog.paths().select(F.col("file_path").alias("_p")), F.col("file_path") == F.col("_p"), "left_anti")
    batch = number_rows(remaining.select(*[c for c in CATALOG_COLUMNS if c != "id"]), catalog.reserve_ids)
    if batch.count:
        catalog.append(batch.rows, batch.count)
    return _result(catalog, batch)
