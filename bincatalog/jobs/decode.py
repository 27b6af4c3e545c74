"""Per-file decoding jobs over every object of the inventory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bincatalog.functions import pe
from bincatalog.operators import extract
from bincatalog.sources import tables
from bincatalog.work import materialize

log = logging.getLogger(__name__)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.objects(spark, folder).select("path", "content")


def extract_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Type, architecture, size, import and export counts of every object; corrupt files as sentinels."""
    return extract.extract_metadata(_files(spark, folder))


def extract_metadata_headers_only(spark: SparkSession, folder: str) -> DataFrame:
    """Headers-only mode: imports and exports reported as 0 for every file, as a header-only parse gives."""
    return extract.extract_metadata(_files(spark, folder), headers_only=True)


def is_valid_pe(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.is_valid_pe(F.col("content")).alias("is_valid"))


def corrupt_file_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The sentinel row of every object that is not a valid PE; their number is logged."""
    seen = Observation()
    rows = materialize(extract.corrupt_file_fallback(_files(spark, folder), seen))
    log.warning("%s of %s files are corrupt", seen.get[extract.CORRUPT_METRIC], seen.get["files"])
    return rows


def pe_architecture(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.pe_architecture(F.col("content")).alias("architecture"))


def pe_file_type(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.pe_file_type(F.col("content")).alias("file_type"))


def file_size(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.file_size(F.col("content")).alias("size"))


def pe_import_count(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.pe_import_count(F.col("content")).alias("imports"))


def pe_export_count(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("path", pe.pe_export_count(F.col("content")).alias("exports"))


def apply_custom_extractor(spark: SparkSession, folder: str, extractor=extract.raw_bytes_extractor) -> DataFrame:
    """Run a caller-supplied ``(path, content) -> 6-tuple`` extractor (default: byte length only)."""
    return extract.apply_custom_extractor(_files(spark, folder), extractor)


def corrupt_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    from bincatalog.plans.corpus import corrupt_reason_breakdown as breakdown

    return breakdown(tables.objects(spark, folder))


def corrupt_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many objects fail to decode for each first failing reason."""
    from bincatalog.plans.corpus import corrupt_reason_counts as counts

    return counts(tables.objects(spark, folder))
