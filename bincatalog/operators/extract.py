"""Per-file metadata extraction: six values per file, never failing on bad bytes.

The built-in extractor is a single projection of column expressions (no
Python worker).  A file that is not a valid PE, or whose bytes could not be
fetched, yields the corrupt sentinel ``(path, NULL, NULL, 0, 0, 0)`` and the
job goes on; an ``Observation`` receives the number of such files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bincatalog.functions.pe import (
    architecture_of_machine,
    file_type_of_characteristics,
    pe_counts_from_header,
    pe_info,
)
from bincatalog.schema import METADATA_COLUMNS, METADATA_SCHEMA
from bincatalog.work import ship_by_value

# Python helpers of this module run in tasks; ship them without needing the package there.
ship_by_value(__name__)

CORRUPT_METRIC = "corrupt_files"


def metadata_columns(header: Column, counts: Column | None, path: Column) -> list[Column]:
    """The six metadata columns from a decoded header struct and (optionally) table counts.

    ``counts`` None reproduces a headers-only parse: type, architecture and
    size as usual, imports and exports reported as 0.
    """
    valid = header["valid"]
    zero = F.lit(0).cast("int")
    imports = zero if counts is None else F.coalesce(counts["imports"], zero)
    exports = zero if counts is None else F.coalesce(counts["exports"], zero)
    return [
        path.alias("file_path"),
        F.when(valid, file_type_of_characteristics(header["characteristics"])).alias("file_type"),
        F.when(valid, architecture_of_machine(header["machine"])).alias("architecture"),
        F.when(valid, header["size"]).otherwise(F.lit(0)).cast("long").alias("size"),
        imports.cast("int").alias("imports"),
        exports.cast("int").alias("exports"),
    ]


def with_metadata(
    files: DataFrame, keep: list[str] | None = None, headers_only: bool = False, path_col: str = "path"
) -> DataFrame:
    """``files`` (with ``path`` and ``content``) to the six columns, plus the ``keep`` columns and
    a ``_corrupt`` flag.

    Decoding is staged: the cheap header struct first, then the table counts
    only for valid files.  A later filter on the labels or on ``_corrupt`` is
    pushed below the table walk, so filtered-out files never pay for it.
    """
    keep = list(keep or [])
    carry = [c for c in keep if c != "content"]
    header = files.select(
        *carry, F.col(path_col).alias("_path"), "content", pe_info(F.col("content"), tables=False).alias("_hdr")
    )
    if headers_only:
        counted = header.select(*carry, "_path", "content", "_hdr", F.lit(None).alias("_cnt"))
    else:
        counts = pe_counts_from_header(F.col("content"), F.col("_hdr"))
        counted = header.select(*carry, "_path", "content", "_hdr", counts.alias("_cnt"))
    hdr = F.col("_hdr")
    cnt = None if headers_only else F.col("_cnt")
    out = [*metadata_columns(hdr, cnt, F.col("_path")), (~hdr["valid"]).alias("_corrupt")]
    if "content" in keep:
        out.append(F.col("content"))
    return counted.select(*carry, *out)


def extract_metadata(files: DataFrame, headers_only: bool = False, observation: Observation | None = None) -> DataFrame:
    """One metadata row per input row; all other input columns are dropped.

    When ``observation`` is given, it receives ``corrupt_files`` (and
    ``files``) once an action has run over the result.
    """
    out = observe_corrupt(with_metadata(files, headers_only=headers_only), observation)
    return out.select(*METADATA_COLUMNS)


def observe_corrupt(df: DataFrame, observation: Observation | None) -> DataFrame:
    """Attach the corrupt-file counter, if one is wanted, to a frame that has a ``_corrupt`` flag."""
    if observation is None:
        return df
    metrics = (
        F.sum(F.col("_corrupt").cast("long")).alias(CORRUPT_METRIC),
        F.count(F.lit(1)).alias("files"),
    )
    return df.observe(observation, *metrics)


def corrupt_file_fallback(files: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The sentinel row of every input file that is not a valid PE (valid files give no row)."""
    flagged = with_metadata(files, headers_only=True)
    flagged = observe_corrupt(flagged, observation)
    return flagged.where(F.col("_corrupt")).select(*METADATA_COLUMNS)


def raw_bytes_extractor(path: str, content: bytes | None):
    """An example extractor for ``apply_custom_extractor``: records only the byte length.

    Useful to catalogue objects that are not executables at all.
    """
    return (path, "RAW", None, len(content) if content is not None else 0, 0, 0)


def apply_custom_extractor(
    files: DataFrame, extractor: Callable[[str, bytes | None], tuple], use_arrow: bool = True
) -> DataFrame:
    """Run a caller-supplied ``(path, content) -> 6-tuple`` function over every file.

    The tuple fills the six metadata columns by position.  This is the plug-in
    point for a full third-party PE parser; it runs in Python workers with
    Arrow-batched transfer, so prefer the built-in extractor where it suffices.
    """
    udf = F.udf(extractor, METADATA_SCHEMA, useArrow=use_arrow)
    return files.select(udf(F.col("path"), F.col("content")).alias("m")).select(
        *[F.col(f"m.{f.name}").cast(f.dataType).alias(f.name) for f in METADATA_SCHEMA.fields]
    )
