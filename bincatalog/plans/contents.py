"""Jobs that look at binaries by their bytes: equal bytes under several paths are one binary.

All of them hash every object once, without moving its bytes, and then read one object of each binary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bincatalog.operators.extract import with_metadata
from bincatalog.schema import METADATA_COLUMNS
from bincatalog.sources.objects import InventorySource
from bincatalog.work import materialize

#: Bytes of a block whose content counts as new or known.
BLOCK_BYTES = 512
#: Fewest characters of a string that is indexed.
SHORTEST_STRING = 6


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def located_binaries(locations: DataFrame) -> DataFrame:
    """One row per binary of ``locations`` (``path, sha256, modificationTime``): how many paths hold it, the first
    of them, and its first and last time."""
    return locations.groupBy("sha256").agg(
        F.count("*").alias("paths"),
        F.min("path").alias("first_path"),
        F.min("modificationTime").alias("first_seen"),
        F.max("modificationTime").alias("last_seen"),
    )


def _hashed(objects: DataFrame) -> DataFrame:
    """Path, digest, time and length of every object whose bytes are known."""
    return objects.where(F.col("content").isNotNull()).select("path", _digest(F.col("content")).alias("sha256"), "modificationTime", "length")


def _one_of_each(objects: DataFrame, binaries: DataFrame) -> DataFrame:
    """``sha256`` and ``content`` of the first object of each binary."""
    found = InventorySource(objects).fetch(binaries.select(F.col("first_path").alias("path")))
    return found.select("path", _digest(F.col("content")).alias("sha256"), "content")


# -- a catalogue by content --------------------------------------------------


def _stored(objects: DataFrame, path: str) -> DataFrame | None:
    """A table that an earlier run left, if there is one."""
    try:
        return objects.sparkSession.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def catalog_distinct_binaries(objects: DataFrame, catalogued_paths: DataFrame, target: str, earlier: str | None = None) -> DataFrame:
    """Write the metadata of each binary once, and where it is stored, to the new folder ``target``.

    ``target/binaries`` has a row per binary, ``target/locations`` one per path with bytes. ``earlier`` is the
    folder of an earlier run: objects with the time and length that they had then are not read again, and only
    binaries that it does not know are parsed. The tables are the same as without it. Returns the binaries.
    """
    spark = objects.sparkSession
    old_places = _stored(objects, f"{earlier}/locations") if earlier else None
    old_binaries = _stored(objects, f"{earlier}/binaries") if earlier else None
    if old_places is None or old_binaries is None:
        places = _hashed(objects)
    else:
        same = ["path", "modificationTime", "length"]
        listed = materialize(objects.select(*same).join(old_places, same, "left"))
        changed = InventorySource(objects).fetch(listed.where(F.col("sha256").isNull()))
        places = listed.where(F.col("sha256").isNotNull()).select("path", "sha256", "modificationTime", "length").unionByName(_hashed(changed))
    places.write.parquet(f"{target}/locations")
    places = spark.read.parquet(f"{target}/locations")

    binaries = located_binaries(places)
    values = [c for c in METADATA_COLUMNS if c != "file_path"]
    new = binaries if old_binaries is None else binaries.join(old_binaries, "sha256", "left_anti")
    parsed = with_metadata(_one_of_each(objects, new), keep=["sha256"]).select("sha256", *values)
    if old_binaries is not None:
        parsed = parsed.unionByName(old_binaries.select("sha256", *values))
    known = places.join(catalogued_paths.select(F.col("file_path").alias("path")), "path", "left_semi").groupBy("sha256").agg(F.count("*").alias("catalogued_paths"))
    whole = binaries.join(parsed, "sha256").join(known, "sha256", "left").fillna(0, ["catalogued_paths"])
    whole.select("sha256", *values, "paths", "catalogued_paths", "first_path", "first_seen", "last_seen").write.parquet(f"{target}/binaries")
    return spark.read.parquet(f"{target}/binaries")


# -- new content -------------------------------------------------------------


def _blocks(content: Column) -> Column:
    """Digests of the different blocks of a binary, without those that repeat one byte."""

    def cut(bound: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.octet_length(bound) - 1) / BLOCK_BYTES).cast("int"))
        blocks = F.transform(numbers, lambda i: F.substring(bound, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
        # All bytes of a block are equal if it is the same one byte further on.
        mixed = F.filter(blocks, lambda b: F.substring(b, F.lit(2), F.lit(BLOCK_BYTES)) != F.substring(b, F.lit(1), F.octet_length(b) - 1))
        return F.array_distinct(F.transform(mixed, lambda b: F.unhex(F.md5(b))))

    return F.transform(F.array(content), cut)[0]


def new_content_per_binary(objects: DataFrame) -> DataFrame:
    """How many 512-byte blocks each non-empty binary has, and how many of them no earlier binary holds.

    The earlier of two binaries is the one first seen earlier, or the one with the smaller digest. Only digests
    of blocks are shuffled, and those that many binaries share are combined before.
    """
    binaries = materialize(located_binaries(_hashed(objects.where(F.octet_length("content") > 0))))
    cut = _one_of_each(objects, binaries).select("sha256", _blocks(F.col("content")).alias("blocks"))
    cut = materialize(cut.join(binaries.select("sha256", "first_seen"), "sha256"))
    owners = cut.select(F.struct("first_seen", "sha256").alias("binary"), F.explode("blocks").alias("block")).groupBy("block").agg(F.min("binary").alias("first"))
    new = owners.groupBy(F.col("first.sha256").alias("sha256")).agg(F.count("*").alias("new_blocks"))
    counted = cut.select("sha256", F.size("blocks").cast("long").alias("blocks")).join(new, "sha256", "left").fillna(0, ["new_blocks"])
    return binaries.join(counted, "sha256").select("sha256", "first_path", "first_seen", "blocks", "new_blocks")


# -- text inside binaries ----------------------------------------------------


def readable_strings(content: Column) -> Column:
    """The different runs of printable ASCII in some bytes, stored with one byte per character or as UTF-16LE."""
    text = F.decode(content, "ISO-8859-1")
    single = F.regexp_extract_all(text, F.lit(rf"[\x20-\x7E]{{{SHORTEST_STRING},}}+"), F.lit(0))
    wide = F.regexp_extract_all(text, F.lit(rf"(?:[\x20-\x7E]\x00){{{SHORTEST_STRING},}}+"), F.lit(0))
    return F.array_distinct(F.concat(single, F.transform(wide, lambda s: F.replace(s, F.lit("\0"), F.lit("")))))


def index_binary_strings(objects: DataFrame, target: str) -> DataFrame:
    """Write an index of the readable text in all objects to the new folder ``target``, and return it.

    One row per string: how many files hold it, how many different contents these have, and the first of their
    paths. Strings are found once per binary, so copies cost nothing.
    """
    binaries = materialize(located_binaries(_hashed(objects)))
    found = _one_of_each(objects, binaries).select("sha256", readable_strings(F.col("content")).alias("strings"))
    each = found.join(binaries, "sha256").select(F.explode("strings").alias("string"), "paths", "first_path")
    index = each.groupBy("string").agg(F.sum("paths").alias("files"), F.count("*").alias("distinct_contents"), F.min("first_path").alias("first_path"))
    index.write.parquet(target)
    return objects.sparkSession.read.parquet(target)
