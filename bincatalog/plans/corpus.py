"""Corpus profiles: what the bucket holds, per directory, per architecture, per content.

Every profile decodes bytes in the scan stage and shuffles only small
derived rows (hashes, labels, counts), with partial aggregation before each
shuffle so a hot directory or a heavily copied runtime DLL never lands in one
task whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from bincatalog.functions.paths import directory_of, extension_of, name_of, rest_of
from bincatalog.functions.pe import corrupt_reason, file_type_of_characteristics, pe_counts_from_header, pe_info
from bincatalog.functions.pe_tables import pe_import_hash, pe_imported_modules, pe_sections
from bincatalog.functions.times import utc_wall_clock
from bincatalog.operators.extract import with_metadata
from bincatalog.operators.selection import SALT_BUCKETS, quota, top_per_group
from bincatalog.sources.objects import ObjectSource, ScanTarget
from bincatalog.work import ship_by_value

# Python helpers of this module run in tasks; ship them without needing the package there.
ship_by_value(__name__)

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# log2 of the registers of the per-directory sketch: its error is about 0.8 %, and it is exact for few values.
DISTINCT_LG_K = 14
# percentile_approx accuracy: the rank error is at most files / accuracy.
QUANTILE_ACCURACY = 10_000


def _valid_metadata(objects: DataFrame) -> DataFrame:
    m = with_metadata(objects, keep=["length"])
    return m.where(~F.col("_corrupt")).drop("_corrupt")


def approx_distinct_contents_per_directory(source: ObjectSource, scan_targets: Sequence[ScanTarget]) -> DataFrame:
    """Files and a HyperLogLog estimate of distinct byte contents per configured directory."""
    return source.scanned(scan_targets).groupBy("source_dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.hll_sketch_estimate(F.hll_sketch_agg("content", F.lit(DISTINCT_LG_K))).cast("long").alias("distinct_contents"),
    )


def size_quantiles_by_architecture(objects: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 size of valid PE files per architecture (NULL its own group)."""
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _valid_metadata(objects)
        .groupBy("architecture")
        .agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
        .select(
            "architecture",
            "files",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def corpus_profile_by_directory(source: ObjectSource, scan_targets: Sequence[ScanTarget]) -> DataFrame:
    """Per configured directory: files, corrupt ones, DLL/EXE, x64/x32, bytes, import and export sums."""
    m = with_metadata(source.scanned(scan_targets), keep=["source_dir", "content"])

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return m.groupBy("source_dir").agg(
        F.count(F.lit(1)).alias("files"),
        n(F.col("_corrupt")).alias("corrupt"),
        n(F.col("file_type") == "DLL").alias("dll"),
        n(F.col("file_type") == "EXE").alias("exe"),
        n(F.col("architecture") == "x64").alias("x64"),
        n(F.col("architecture") == "x32").alias("x32"),
        F.coalesce(F.sum(F.octet_length("content").cast("long")), F.lit(0)).alias("bytes"),
        F.sum(F.col("imports").cast("long")).alias("imports"),
        F.sum(F.col("exports").cast("long")).alias("exports"),
    )


def bucket_directory(path_col):
    """First segment after ``scheme://authority/`` (or after a leading '/' for plain paths)."""
    after_root = F.regexp_extract(path_col, r"^(?:[^:/]+://[^/]*|[^:/]+:)?/+(.*)$", 1)
    return F.substring_index(after_root, "/", 1)


def content_duplicate_groups(objects: DataFrame) -> DataFrame:
    """Contents held by two or more objects: SHA-256, copies, length, first path, directories.

    The hash is computed where the bytes are read; only (hash, path, length,
    directory) rows are shuffled, pre-aggregated per partition.
    """
    hashed = objects.where(F.col("content").isNotNull() & (F.octet_length("content") > 0)).select(
        F.sha2(F.col("content"), 256).alias("sha256"),
        "path",
        F.octet_length("content").cast("long").alias("length"),
        bucket_directory(F.col("path")).alias("_dir"),
    )
    return (
        hashed.groupBy("sha256")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("length").alias("length"),
            F.min("path").alias("first_path"),
            F.countDistinct("_dir").alias("directories"),
        )
        .where(F.col("copies") >= 2)
    )


def top_exporting_dlls(objects: DataFrame, top_n: int = 100) -> DataFrame:
    """The DLLs with the most exports (ties by path); a per-partition top-n, then one merge."""
    m = with_metadata(objects).where(F.col("file_type") == "DLL")
    top = m.orderBy(F.col("exports").desc(), F.col("file_path").asc()).limit(top_n)
    # At most top_n rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("exports").desc(), F.col("file_path").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), F.col("file_path").alias("path"), "exports", "architecture"
    )


def largest_files_per_directory(source: ObjectSource, scan_targets: Sequence[ScanTarget], top_n: int = 10) -> DataFrame:
    """The ``top_n`` largest objects per configured directory (by listed length, then path)."""
    listing = source.listing(scan_targets)
    ranked = top_per_group(listing, ["source_dir"], [F.col("length").desc(), F.col("path").asc()], top_n)
    return ranked.select("source_dir", F.col("rank").cast("int").alias("rank"), "path", "length")


def import_count_distribution(objects: DataFrame) -> DataFrame:
    """Valid PE files per (architecture, import count) and their share within the architecture."""
    counts = _valid_metadata(objects).groupBy("architecture", "imports").agg(F.count(F.lit(1)).alias("files"))
    # Aggregated rows only: a handful per architecture.
    w = Window.partitionBy("architecture")
    return counts.select(
        "architecture", "imports", "files", (F.col("files") / F.sum("files").over(w)).cast("double").alias("share")
    )


@F.pandas_udf(T.StringType())
def nfc(paths: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in for it)."""
    return paths.map(lambda p: unicodedata.normalize("NFC", p) if isinstance(p, str) else p)


def path_collisions(objects: DataFrame) -> DataFrame:
    """Pairs of distinct paths equal after lower-casing ('case') or NFC normalisation ('nfc').

    Keys with a single path are dropped by an aggregation first, so only
    colliding paths reach the pairing join; the pairs are the answer itself.
    The pairs of a large group are made by several tasks, each with a part of it.
    """
    paths = objects.select("path").where(F.col("path").isNotNull()).distinct()
    # NFC leaves pure ASCII unchanged, so only the other paths go through Python.
    ascii_only = ~F.col("path").rlike("[^\\x00-\\x7F]")
    nfc_keyed = paths.where(ascii_only).select("path", F.col("path").alias("_k")).unionByName(
        paths.where(~ascii_only).select("path", nfc(F.col("path")).alias("_k"))
    )
    frames = []
    for kind, keyed in (("case", paths.select("path", F.lower(F.col("path")).alias("_k"))), ("nfc", nfc_keyed)):
        colliding = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_k")
        members = keyed.join(colliding, "_k", "left_semi")
        a = members.withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(SALT_BUCKETS)).cast("int")).alias("a")
        b = members.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))).alias("b")
        pairs = a.join(b, (F.col("a._k") == F.col("b._k")) & (F.col("a._part") == F.col("b._part")) & (F.col("a.path") < F.col("b.path"))).select(
            F.col("a.path").alias("path_a"), F.col("b.path").alias("path_b"), F.lit(kind).alias("kind")
        )
        frames.append(pairs)
    return frames[0].unionByName(frames[1])


def validate_scan_config(source: ObjectSource, scan_dirs: DataFrame) -> DataFrame:
    """One row per configuration entry: files it would scan and ok / duplicate / no_files.

    Directory names are compared as text ('7' and '07' differ).  An empty
    configuration raises instead of returning nothing.
    """
    from bincatalog.sources.objects import configured_directories

    scan_targets = configured_directories(scan_dirs)  # raises on an empty configuration
    files = source.listing(scan_targets).groupBy("source_dir").agg(F.count(F.lit(1)).alias("files"))
    # The configuration is a short list; the window runs over it alone.
    w = Window.partitionBy(F.col("directory").cast("string")).orderBy("position")
    entries = scan_dirs.select(
        F.col("position").cast("int").alias("position"),
        F.col("directory").cast("string").alias("directory"),
        (F.row_number().over(w) > 1).alias("_dup"),
    )
    joined = entries.join(files, entries["directory"] == files["source_dir"], "left")
    n = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    status = F.when(F.col("_dup"), "duplicate").when(n == 0, "no_files").otherwise("ok")
    return joined.select("position", "directory", n.alias("files"), status.alias("status"))


def unscanned_objects(objects: DataFrame, scan_targets: Sequence[ScanTarget]) -> DataFrame:
    """Objects no ingest run will ever see, with the first reason: unconfigured, nested, hidden, empty."""
    directories: dict[str, list[str]] = {}
    for t in scan_targets:
        directories.setdefault(t.root, []).append(t.directory)
    roots = sorted(directories)
    d = F.coalesce(*[directory_of(F.col("path"), F.lit(r)) for r in roots])
    rest = F.coalesce(*[rest_of(F.col("path"), F.lit(r)) for r in roots])
    root_of = F.coalesce(*[F.when(F.col("path").startswith(r + "/"), F.lit(r)) for r in roots])
    is_configured = F.coalesce(*[F.when(root_of == r, d.isin(directories[r])) for r in roots])
    name = name_of(F.col("path"))
    reason = (
        F.when(~F.coalesce(is_configured, F.lit(False)), "unconfigured")
        .when(rest.contains("/"), "nested")
        .when(name.startswith("_") | name.startswith("."), "hidden")
        .when(F.col("length") == 0, "empty")
    )
    return objects.select("path", d.alias("directory"), reason.alias("reason"), "length").where(
        F.col("reason").isNotNull()
    ).select("path", "directory", "reason")


def backlog_per_directory(
    source: ObjectSource, scan_targets: Sequence[ScanTarget], catalog: DataFrame, max_files: int = 100
) -> DataFrame:
    """Per configured directory: files, catalogued, pending, and runs of budget ``max_files`` to drain."""
    q = quota(max_files, len(scan_targets))
    listing = source.listing(scan_targets).select("source_dir", "path")
    known = catalog.select(F.col("file_path").alias("_p")).distinct()
    flagged = listing.join(known, listing["path"] == known["_p"], "left")
    per_dir = flagged.groupBy("source_dir").agg(
        F.count(F.lit(1)).alias("files"), F.count("_p").alias("catalogued")
    )
    spark = listing.sparkSession
    dirs = spark.createDataFrame([(t.directory,) for t in scan_targets], "source_dir string")
    out = dirs.join(per_dir, "source_dir", "left").select(
        "source_dir",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("catalogued"), F.lit(0)).cast("long").alias("catalogued"),
    )
    pending = F.col("files") - F.col("catalogued")
    runs = (
        F.when(pending == 0, F.lit(0))
        .when(F.lit(q) == 0, F.lit(None))
        .otherwise(F.ceil(pending / F.lit(q if q else 1)))
        .cast("long")
    )
    return out.select("source_dir", "files", "catalogued", pending.alias("pending"), runs.alias("runs_needed"))


def corrupt_reason_breakdown(objects: DataFrame) -> DataFrame:
    """Every object that is not a valid PE with the first reason it failed: path, reason, length."""
    return objects.select("path", corrupt_reason(F.col("content")).alias("reason"), "length").where(
        F.col("reason").isNotNull()
    )


def corrupt_reason_counts(objects: DataFrame) -> DataFrame:
    """How many objects fail to decode for each reason."""
    return corrupt_reason_breakdown(objects).groupBy("reason").agg(F.count(F.lit(1)).alias("files"))


def extension_type_mismatch(objects: DataFrame) -> DataFrame:
    """Valid PE files named ``.exe`` that are DLLs, or named ``.dll`` that are executables."""
    m = with_metadata(objects, keep=[]).where(~F.col("_corrupt"))
    ext = extension_of(F.col("file_path"))
    return m.select(F.col("file_path").alias("path"), ext.alias("extension"), "file_type").where(
        ((F.col("extension") == "exe") & (F.col("file_type") == "DLL"))
        | ((F.col("extension") == "dll") & (F.col("file_type") == "EXE"))
    )


def cluster_files_by_header_profile(objects: DataFrame) -> DataFrame:
    """Families of valid PE files sharing a header profile, for triage.

    Profile: machine, file type, size class (power of two), exact import
    count and export class (0, 1-9, 10-99, ...).  One row per family with its
    size, an example path, the bytes it holds and an estimate of how many
    distinct contents it has.
    """
    # Header first: the filter on validity is pushed below the table walk.
    header = objects.select("path", "content", pe_info(F.col("content"), tables=False).alias("hdr"))
    valid = header.where(F.col("hdr.valid"))
    decoded = valid.select(
        "path", "hdr", F.xxhash64("content").alias("_h"), pe_counts_from_header(F.col("content"), F.col("hdr")).alias("cnt")
    )
    size = F.col("hdr.size")
    exports = F.col("cnt.exports")
    profiled = decoded.select(
        "path",
        F.lower(F.lpad(F.hex(F.col("hdr.machine")), 4, "0")).alias("machine"),
        file_type_of_characteristics(F.col("hdr.characteristics")).alias("file_type"),
        F.floor(F.log2(size)).cast("int").alias("size_class"),
        F.col("cnt.imports").alias("imports"),
        F.when(exports == 0, F.lit(0)).otherwise(F.floor(F.log10(exports)).cast("int") + 1).alias("export_class"),
        size.alias("size"),
        "_h",
    )
    keys = ["machine", "file_type", "size_class", "imports", "export_class"]
    families = profiled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.min("path").alias("example_path"),
        F.approx_count_distinct("_h", rsd=DISTINCT_RSD).alias("distinct_contents"),
    )
    family_id = F.lower(F.hex(F.xxhash64(*[F.col(k) for k in keys])))
    return families.select(
        family_id.alias("family_id"),
        *keys,
        F.pow(F.lit(2), F.col("size_class")).cast("long").alias("min_size"),
        "files",
        "bytes",
        "distinct_contents",
        "example_path",
    )


def catalog_content_copies(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued paths whose current bytes equal those of another catalogued path.

    One row per such path: its content hash, how many catalogued paths hold
    the same bytes, and the lowest of them (the copy a content-level dedup
    would keep).  Hashes are computed where the bytes are read; only
    (path, hash) rows are shuffled, and per-hash counts are pre-aggregated so a
    runtime DLL copied everywhere stays cheap.
    """
    known = catalog.select(F.col("file_path").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    hashed = objects.where(F.col("content").isNotNull() & (F.octet_length("content") > 0)).select(
        "path", F.sha2(F.col("content"), 256).alias("sha256")
    )
    catalogued = hashed.join(known, hashed["path"] == known["_p"], "left_semi")
    groups = (
        catalogued.groupBy("sha256")
        .agg(F.countDistinct("path").alias("copies"), F.min("path").alias("first_path"))
        .where(F.col("copies") >= 2)
    )
    return catalogued.join(groups, "sha256").select(
        F.col("path").alias("file_path"), "sha256", "copies", "first_path"
    ).distinct()


def directory_arrivals_by_month(source: ObjectSource, scan_targets: Sequence[ScanTarget]) -> DataFrame:
    """Objects and bytes per configured directory and calendar month (UTC) of last modification."""
    listing = source.listing(scan_targets)
    return listing.groupBy("source_dir", F.trunc(F.to_date(utc_wall_clock(F.col("modificationTime"))), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def _valid_images(objects: DataFrame) -> DataFrame:
    """``path``, ``content`` and decoded header of the valid PE files."""
    header = objects.select("path", "content", pe_info(F.col("content"), tables=False).alias("header"))
    return header.where(F.col("header.valid"))


def _usage(rows: DataFrame, key: str) -> DataFrame:
    """Files, distinct contents and lowest path for each value of ``key``."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("sha256").alias("distinct_contents"), F.min("path").alias("first_path")
    )


def imported_module_usage(objects: DataFrame) -> DataFrame:
    """Every imported module (lower case) with the files and distinct contents that import it."""
    modules = pe_imported_modules(F.col("content"), F.col("header"))
    found = _valid_images(objects).select("path", F.sha2("content", 256).alias("sha256"), modules.alias("modules"))
    return _usage(found.select("path", "sha256", F.explode("modules").alias("module")), "module")


def import_hash_families(objects: DataFrame) -> DataFrame:
    """Different binaries that import the same functions in the same order.

    Only hashes and paths are shuffled. Files without imports belong to no family.
    """
    hashed = _valid_images(objects).select(
        "path", F.sha2("content", 256).alias("sha256"), pe_import_hash(F.col("content"), F.col("header")).alias("import_hash")
    )
    return _usage(hashed.where(F.col("import_hash").isNotNull()), "import_hash").where(F.col("distinct_contents") > 1)


def section_entropy_profile(objects: DataFrame) -> DataFrame:
    """Every section of each valid PE file with its entropy: packed or encrypted code comes close to 8 bits per byte."""
    sections = pe_sections(F.col("content"), F.col("header"))
    return _valid_images(objects).select("path", sections.alias("sections")).select("path", F.inline("sections"))
