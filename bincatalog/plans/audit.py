"""Catalogue audits and maintenance: what the catalogue holds, where it is wrong, and repairs.

Every audit takes the catalogue rows (and, where needed, the object
inventory) as DataFrames.  Repairs rewrite the catalogue through
``Catalog.replace``, so readers see either the old or the new table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bincatalog.functions.times import utc_wall_clock, wall_clock
from bincatalog.operators.extract import with_metadata
from bincatalog.operators.selection import skip_processed_files
from bincatalog.schema import ARCHITECTURES, CATALOG_COLUMNS, FILE_TYPES, RECORD_COLUMNS, VALUE_COLUMNS
from bincatalog.sources.catalog import Catalog, with_ids
from bincatalog.sources.objects import InventorySource, ScanTarget
from bincatalog.work import materialize


def _eq_null_safe_all(left: str, right: str, cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def catalog_summary_by_type_arch(catalog: DataFrame) -> DataFrame:
    """Rows, distinct paths, bytes and table counts per (file_type, architecture), NULLs grouped."""
    return catalog.groupBy("file_type", "architecture").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_path").alias("paths"),
        F.sum(F.col("size").cast("long")).alias("total_size"),
        F.sum(F.col("imports").cast("long")).alias("sum_imports"),
        F.sum(F.col("exports").cast("long")).alias("sum_exports"),
    )


def catalog_label_audit(catalog: DataFrame) -> DataFrame:
    """Rows whose labels are free text outside what the extractor writes (exact comparison)."""
    bad_type = F.col("file_type").isNotNull() & ~F.col("file_type").isin(*FILE_TYPES)
    bad_arch = F.col("architecture").isNotNull() & ~F.col("architecture").isin(*ARCHITECTURES)
    return catalog.select(
        "id", "file_path", "file_type", "architecture", bad_type.alias("bad_type"), bad_arch.alias("bad_arch")
    ).where(F.col("bad_type") | F.col("bad_arch"))


def catalog_duplicate_paths(catalog: DataFrame) -> DataFrame:
    """Paths held by two or more rows, with their id range and whether all copies agree."""
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        catalog.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.countDistinct(values).alias("_variants"),
        )
        .where(F.col("copies") >= 2)
        .select("file_path", "copies", "first_id", "last_id", (F.col("_variants") == 1).alias("same_values"))
    )


def earliest_row_per_path(catalog: DataFrame) -> DataFrame:
    """For each path, its row with the smallest id (partial aggregation, no window)."""
    others = [c for c in CATALOG_COLUMNS if c != "file_path"]
    return (
        catalog.groupBy("file_path")
        .agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col("id")).alias("r"))
        .select(*[F.col("file_path") if c == "file_path" else F.col(f"r.{c}").alias(c) for c in CATALOG_COLUMNS])
    )


def dedupe_catalog(catalog: Catalog) -> DataFrame:
    """Rewrite the catalogue so each path keeps only its earliest row; idempotent."""
    kept = materialize(earliest_row_per_path(catalog.read()))
    catalog.replace(kept)
    return catalog.read()


def catalog_orphans(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Catalogue rows whose path names no stored object (exact comparison)."""
    paths = objects.select(F.col("path").alias("_p"))
    return catalog.join(paths, catalog["file_path"] == paths["_p"], "left_anti").select("id", "file_path", "created_at")


def modified_since_catalogued(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Catalogue rows older than their object's last write; NULL creation times are left out."""
    objs = objects.select(F.col("path").alias("_p"), "modificationTime")
    return (
        catalog.where(F.col("created_at").isNotNull())
        .join(objs, F.col("file_path") == F.col("_p"))
        .where(F.col("created_at") < utc_wall_clock(F.col("modificationTime")))
        .select("id", "file_path", "created_at", "modificationTime")
    )


def catalog_growth_by_month(catalog: DataFrame) -> DataFrame:
    """Rows and distinct paths added per month with a running total; the NULL month comes first."""
    monthly = catalog.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_path").alias("distinct_paths")
    )
    # One row per month: the running total runs over a handful of rows.
    w = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "rows", "distinct_paths", F.sum("rows").over(w).alias("cumulative_rows"))


def ingest_run_history(catalog: DataFrame) -> DataFrame:
    """Past ingest runs, told apart by more than an hour without an insert; rows without a time are left out.

    Times within one clock hour are never that far apart, so rows are first summed up by hour, and only one
    row per hour is put in order.
    """
    timed = catalog.where(F.col("created_at").isNotNull()).withColumns({"day": F.to_date("created_at"), "hour": F.hour("created_at")})
    hours = timed.groupBy("day", "hour").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    in_order = Window.orderBy("day", "hour")
    pause = F.col("first") > F.lag("last").over(in_order) + F.expr("INTERVAL 1 HOUR")
    begins = hours.select("day", "hour", F.coalesce(pause, F.lit(True)).cast("long").alias("begins"))
    runs = begins.select("day", "hour", F.sum("begins").over(in_order).alias("run_no"))
    corrupt = F.col("file_type").isNull() & F.col("architecture").isNull() & (F.col("size") == 0) & (F.col("imports") == 0) & (F.col("exports") == 0)
    return timed.join(runs, ["day", "hour"]).groupBy("run_no").agg(
        F.min("created_at").alias("started"),
        F.max("created_at").alias("ended"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_path").alias("paths"),
        F.count(F.when(corrupt, 1)).alias("corrupt"),
        F.sum(F.col("size").cast("long")).alias("bytes"),
    )


def catalog_as_of(catalog: DataFrame, as_of: dt.datetime, folder: str) -> DataFrame:
    """Write the catalogue as it stood at ``as_of`` to a Parquet folder and read it back.

    Rows with no creation time come from the earliest runs and are included.
    """
    cut = wall_clock(as_of)
    catalog.where(F.col("created_at").isNull() | (F.col("created_at") <= cut)).write.mode("errorifexists").parquet(
        folder
    )
    return catalog.sparkSession.read.parquet(folder)


def lookup_catalogued_files(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct supplied path: is it catalogued, how many rows, and the latest id."""
    wanted = probes.select("file_path").where(F.col("file_path").isNotNull()).distinct()
    asked = catalog.join(wanted, "file_path", "left_semi")
    per_path = asked.groupBy(F.col("file_path").alias("_p")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("id").alias("last_id")
    )
    return wanted.join(per_path, wanted["file_path"] == per_path["_p"], "left").select(
        "file_path",
        F.col("_p").isNotNull().alias("catalogued"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "last_id",
    )


def fresh_metadata(objects: DataFrame, headers_only: bool = False) -> DataFrame:
    """Current metadata of every object, decoded in one narrow pass (bytes never shuffled)."""
    return with_metadata(objects, keep=["modificationTime"], headers_only=headers_only)


def catalog_extraction_diff(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Catalogue rows whose recorded values disagree with a fresh extraction of the bytes."""
    fresh = fresh_metadata(objects).select(
        F.col("file_path").alias("_p"), *[F.col(c).alias(f"f_{c}") for c in VALUE_COLUMNS]
    )
    paired = catalog.join(fresh, catalog["file_path"] == fresh["_p"])
    diffs = []
    for c in VALUE_COLUMNS:
        left = F.col(c).cast("long") if c in ("size", "imports", "exports") else F.col(c)
        right = F.col(f"f_{c}").cast("long") if c in ("size", "imports", "exports") else F.col(f"f_{c}")
        diffs.append(F.when(~left.eqNullSafe(right), F.lit(c)))
    differs = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return paired.select("id", "file_path", differs.alias("differs")).where(F.size("differs") > 0)


def _rewrite(catalog: Catalog, rows: DataFrame) -> None:
    catalog.replace(materialize(rows))


def recatalog_changed_files(catalog: Catalog, objects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge: every path overwritten since it was catalogued gets one fresh row (new id, time ``run_ts``).

    Rows of unchanged paths stay as they are.  Returns the catalogue after the merge.
    """
    current = materialize(catalog.read())
    objs = objects.select(F.col("path").alias("_p"), "modificationTime")
    changed = (
        current.where(F.col("created_at").isNotNull())
        .join(objs, F.col("file_path") == F.col("_p"))
        .where(F.col("created_at") < utc_wall_clock(F.col("modificationTime")))
        .select(F.col("file_path").alias("_c"))
        .distinct()
    )
    fresh = with_metadata(InventorySource(objects).fetch(changed.withColumnRenamed("_c", "path")))
    records = fresh.select(
        F.col("file_path"),
        F.col("size").cast("int").alias("size"),
        "file_type",
        "architecture",
        "imports",
        "exports",
        wall_clock(run_ts).alias("created_at"),
    ).select(*RECORD_COLUMNS)
    start = current.agg(F.max("id")).collect()[0][0] or 0
    numbered = with_ids(records, start)
    kept = current.join(changed, current["file_path"] == changed["_c"], "left_anti")
    _rewrite(catalog, kept.select(*CATALOG_COLUMNS).unionByName(numbered.select(*CATALOG_COLUMNS)))
    return catalog.read()


def sync_catalog_with_bucket(catalog: Catalog, objects: DataFrame, scan_targets: Sequence[ScanTarget], run_ts: dt.datetime) -> DataFrame:
    """Make the catalogue mirror the bucket, each path once, and report what happened to every path.

    New files of the configured directories are added, and catalogued files that were overwritten are
    extracted again, both with time ``run_ts``; no other file's bytes are read. Rows of vanished files go.
    Any other path keeps its earliest row. Readers see the old table or the new one.
    """
    current = materialize(catalog.read())
    stored = objects.where(F.col("path").isNotNull()).groupBy("path").agg(utc_wall_clock(F.max("modificationTime")).alias("written"))
    known = current.groupBy("file_path").agg(F.min("created_at").alias("oldest"))
    action = F.when(F.col("path").isNull(), "removed").when(F.col("oldest") < F.col("written"), "refreshed").otherwise("kept")
    old = known.join(stored, F.col("file_path") == F.col("path"), "left").select("file_path", action.alias("action"))
    source = InventorySource(objects)
    new = skip_processed_files(source.listing(scan_targets), current).select(F.col("path").alias("file_path"), F.lit("added").alias("action")).distinct()
    actions = materialize(old.unionByName(new))

    wanted = actions.where(F.col("action").isin("added", "refreshed")).select(F.col("file_path").alias("path"))
    fresh = with_metadata(source.fetch(wanted)).dropDuplicates(["file_path"]).withColumn("created_at", wall_clock(run_ts))
    numbered = with_ids(fresh.withColumn("size", F.col("size").cast("int")).select(*RECORD_COLUMNS), current.agg(F.max("id")).collect()[0][0] or 0)
    kept = earliest_row_per_path(current).join(actions.where(F.col("action") == "kept"), "file_path", "left_semi")
    catalog.replace(kept.select(*CATALOG_COLUMNS).unionByName(numbered.select(*CATALOG_COLUMNS)))
    return actions.join(catalog.read(), "file_path", "left").select("file_path", "action", "file_type", "architecture", "size", "imports", "exports")


def _update_in_place(catalog: Catalog, current: DataFrame, updates: DataFrame, cols: list[str]) -> None:
    """Replace ``cols`` of the rows whose id appears in ``updates``; everything else unchanged."""
    u = updates.select(F.col("id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in cols])
    joined = current.join(u, current["id"] == u["_uid"], "left")
    out = joined.select(
        *[
            F.when(F.col("_uid").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )
    _rewrite(catalog, out)


def _fresh_metadata_of(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Current metadata of the valid PE files that catalogue rows name; no other object is decoded."""
    paths = rows.select(F.col("file_path").alias("path")).distinct()
    return with_metadata(InventorySource(objects).fetch(paths)).where(F.col("size") > 0)  # a valid PE never has size 0


def refresh_header_only_counts(catalog: Catalog, objects: DataFrame) -> DataFrame:
    """Give rows written by headers-only runs the real import and export counts; ids are kept."""
    current = materialize(catalog.read())
    targets = current.where(F.col("created_at").isNull() & (F.col("imports") == 0) & (F.col("exports") == 0))
    fresh = _fresh_metadata_of(targets, objects)
    updates = materialize(
        targets.join(fresh.select(F.col("file_path").alias("_p"), "imports", "exports").withColumnsRenamed(
            {"imports": "n_imports", "exports": "n_exports"}
        ), F.col("file_path") == F.col("_p")).select(
            "id", "file_path", F.col("n_imports").alias("imports"), F.col("n_exports").alias("exports")
        )
    )
    _update_in_place(catalog, current, updates, ["imports", "exports"])
    return updates


def retry_corrupt_entries(catalog: Catalog, objects: DataFrame) -> DataFrame:
    """Replace sentinel rows whose object now decodes as a valid PE with its fresh values."""
    current = materialize(catalog.read())
    sentinel = (
        F.col("file_type").isNull()
        & F.col("architecture").isNull()
        & (F.col("size") == 0)
        & (F.col("imports") == 0)
        & (F.col("exports") == 0)
    )
    fresh = _fresh_metadata_of(current.where(sentinel), objects)
    f = fresh.select(F.col("file_path").alias("_p"), *[F.col(c).alias(f"n_{c}") for c in VALUE_COLUMNS])
    updates = materialize(
        current.where(sentinel)
        .join(f, F.col("file_path") == F.col("_p"))
        .select(
            "id",
            "file_path",
            F.col("n_file_type").alias("file_type"),
            F.col("n_architecture").alias("architecture"),
            F.col("n_size").cast("int").alias("size"),
            F.col("n_imports").alias("imports"),
            F.col("n_exports").alias("exports"),
        )
    )
    _update_in_place(catalog, current, updates, VALUE_COLUMNS)
    return updates
