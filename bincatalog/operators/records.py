"""The catalogue's table contract, applied before anything is written.

Columns by name in catalogue order, ``size`` as a 32-bit integer, and
``file_path`` and ``size`` never NULL.  Rows that break the contract are
diverted with a reason (or fail the job) - a size is never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bincatalog.schema import CATALOG_SCHEMA, INT32_MAX, INT32_MIN, RECORD_COLUMNS

_TYPES = {f.name: f.dataType for f in CATALOG_SCHEMA.fields}


def refusal_reason(df: DataFrame):
    """First broken rule of each row: null_path, null_size, size_out_of_range; NULL when fine."""
    size = F.col("size").cast("long")
    return (
        F.when(F.col("file_path").isNull(), F.lit("null_path"))
        .when(F.col("size").isNull(), F.lit("null_size"))
        .when((size < INT32_MIN) | (size > INT32_MAX), F.lit("size_out_of_range"))
    )


def _conformed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    cols = []
    for name in RECORD_COLUMNS:
        c = F.col(name) if name in df.columns else F.lit(None)
        cols.append(c.cast(_TYPES[name]).alias(name))
    return df.select(*cols, *keep)


def quarantine_invalid_records(records: DataFrame) -> DataFrame:
    """Refused records with their reason: file_path, size (as given, bigint), reason."""
    return (
        records.withColumn("reason", refusal_reason(records))
        .where(F.col("reason").isNotNull())
        .select("file_path", F.col("size").cast("long").alias("size"), "reason")
    )


def conform_catalog_schema(records: DataFrame, on_invalid: str = "divert", keep: Sequence[str] = ()) -> DataFrame:
    """Records cast to the catalogue columns (all but ``id``), in catalogue order.

    ``on_invalid='divert'`` leaves refused rows out (see
    ``quarantine_invalid_records`` for them); ``'fail'`` makes the job fail on
    the first refused row instead.  Values are never trimmed or re-cased.
    Columns in ``keep`` stay, after the others.
    """
    reason = refusal_reason(records)
    if on_invalid == "divert":
        return _conformed(records.where(reason.isNull()), keep)
    if on_invalid == "fail":
        checked = records.withColumn(
            "file_path",
            F.when(reason.isNull(), F.col("file_path")).otherwise(
                F.raise_error(F.concat(F.lit("record refused by the catalogue contract: "), reason))
            ),
        )
        return _conformed(checked, keep)
    raise ValueError("on_invalid must be 'divert' or 'fail'")
