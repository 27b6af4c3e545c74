"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from bincatalog.sources import tables
from bincatalog.sources.objects import InventorySource, ScanTarget, configured_directories


def inventory(spark: SparkSession, folder: str) -> InventorySource:
    return InventorySource(tables.objects(spark, folder))


def scan_targets(spark: SparkSession, folder: str) -> list[ScanTarget]:
    return configured_directories(tables.scan_dirs(spark, folder))


def bucket_root(spark: SparkSession, folder: str) -> str:
    """The bucket root of the configuration (the first entry's)."""
    return scan_targets(spark, folder)[0].root
