"""Edge cases: empty configuration, start-up on a missing catalogue, ingest into a JDBC catalogue."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from conftest import data_dir

from bincatalog.plans import corpus, ingest
from bincatalog.sources import tables
from bincatalog.sources.catalog import JdbcCatalog, TableCatalog
from bincatalog.sources.objects import InventorySource, configured_directories, targets
from bincatalog.work import scratch_path

T0 = dt.datetime(2026, 12, 2)


def test_an_empty_configuration_is_an_error(spark):
    empty = tables.scan_dirs(spark, data_dir("sf0.01")).limit(0)
    with pytest.raises(ValueError):
        configured_directories(empty)
    with pytest.raises(ValueError):
        corpus.validate_scan_config(InventorySource(tables.objects(spark, data_dir("sf0.01"))), empty)
    with pytest.raises(ValueError):
        targets("s3a://bucket", [])


def test_a_directory_listed_twice_is_scanned_once(spark):
    d = data_dir("sf0.01")
    cfg = configured_directories(tables.scan_dirs(spark, d))
    assert len(cfg) == len({(t.root, t.directory) for t in cfg}) == 17
    source = InventorySource(tables.objects(spark, d))
    twice = targets(cfg[0].root, ["drivers", "drivers"])
    assert source.listing(twice).count() == source.listing(targets(cfg[0].root, ["drivers"])).count()


def test_start_up_creates_a_missing_catalogue_then_ingests(spark):
    d = data_dir("sf0.01")
    source = InventorySource(tables.objects(spark, d))
    scan = configured_directories(tables.scan_dirs(spark, d))
    name = f"m_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name))
    assert not cat.exists()
    out = ingest.container_start_ingest(source, scan, cat, T0, max_files=170)
    assert cat.exists()
    rows = out.collect()
    assert len(rows) > 0 and all(r["created_at"] == T0 for r in rows)
    again = ingest.container_start_ingest(source, scan, cat, T0, max_files=170).collect()
    assert len(again) > len(rows) and len({r["file_path"] for r in again}) == len(again)


def test_ingest_into_a_jdbc_catalogue(spark):
    d = data_dir("sf0.01")
    source = InventorySource(tables.objects(spark, d))
    scan = configured_directories(tables.scan_dirs(spark, d))
    url = f"jdbc:derby:memory:ing{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}
    cat = JdbcCatalog(spark, url, "FILE_METADATA", props)
    cat.create_if_missing()
    first = ingest.ingest_files(source, scan, cat, 170, T0)
    second = ingest.ingest_files(source, scan, cat, 170, T0)
    paths = [r["file_path"] for r in cat.read().collect()]
    assert first.rows > 0 and second.rows > 0 and len(paths) == len(set(paths)) == first.rows + second.rows
    ids = [r["id"] for r in cat.read().collect()]
    assert len(set(ids)) == len(ids)
