"""The binaryFile source on real directories: scan rules, and no bytes read before choosing."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import uuid

import pyarrow as pa
from pe_builder import build_pe
from pyspark.sql import functions as F

from bincatalog.plans import ingest
from bincatalog.sources.catalog import TableCatalog
from bincatalog.sources.objects import StorageSource, targets
from bincatalog.work import scratch_path

T0 = dt.datetime(2026, 12, 2)


def write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def make_tree(root):
    # Made-up objects: small PE images, text, a hidden name, a nested file and an empty file.
    write(root, "a/x1.exe", build_pe())
    write(root, "a/x2 [1] %20.dll", build_pe(characteristics=0x2002))
    write(root, "a/big.dll", build_pe(length=0x4000))
    write(root, "a/_hidden.exe", build_pe())
    write(root, "a/.dot.exe", build_pe())
    write(root, "a/sub1/nested.exe", build_pe())
    write(root, "a/empty.bin", b"")
    write(root, "b/readme.txt", b"plain text, not a PE")
    write(root, "7/y.exe", build_pe(machine=0x14C, plus=False))


def test_directory_scan_follows_the_reader_defaults(spark, tmp_path):
    root = "file:" + str(tmp_path)
    make_tree(str(tmp_path))
    source = StorageSource(spark)
    listing = source.listing(targets(root, ["a", "b", 7, "missing"]))
    names = sorted((r["source_dir"], r["path"].rsplit("/", 1)[-1]) for r in listing.collect())
    assert names == [("7", "y.exe"), ("a", "big.dll"), ("a", "x1.exe"), ("a", "x2 [1] %20.dll"), ("b", "readme.txt")]


def test_catalogued_files_are_never_read(spark, tmp_path):
    root = "file:" + str(tmp_path)
    make_tree(str(tmp_path))
    source = StorageSource(spark)
    scan = targets(root, ["a", "b", "7"])
    name = f"s_{uuid.uuid4().hex[:10]}"
    cat = TableCatalog(spark, name, scratch_path(spark, name))
    cat.create_if_missing()
    big = [r["path"] for r in source.listing(scan).collect() if r["path"].endswith("big.dll")]
    seed = spark.createDataFrame([(big[0], 0)], "file_path string, size int").select(
        "file_path", "size",
        *[F.lit(None).cast(t).alias(c) for c, t in (("file_type", "string"), ("architecture", "string"))],
        F.lit(0).alias("imports"), F.lit(0).alias("exports"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    cat.insert(seed)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", str(0x2000))  # big.dll is 0x4000 bytes
    try:
        result = ingest.ingest_files(source, scan, cat, 30, T0)
        got = sorted((r["file_path"].rsplit("/", 1)[-1], r["file_type"], r["architecture"]) for r in result.appended.collect())
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert got == [("readme.txt", None, None), ("x1.exe", "DLL", "x64"), ("x2 [1] %20.dll", "DLL", "x64"), ("y.exe", "DLL", "x32")]


def test_tasks_open_the_chosen_files_and_bytes_stay_there(spark, tmp_path):
    root = "file:" + str(tmp_path)
    make_tree(str(tmp_path))
    source = StorageSource(spark)
    scan = targets(root, ["a", "7"])
    listing = source.listing(scan)
    programs = listing.where(F.col("path").endswith(".exe"))
    fetched = source.fetch(programs, scan)
    assert sorted((r["path"].rsplit("/", 1)[-1], r["source_dir"], len(r["content"])) for r in fetched.collect()) == [("x1.exe", "a", 0x1000), ("y.exe", "7", 0x1000)]

    def steps(df):
        return [re.sub(r"#\d+|\d+", "", line.split("[")[0]) for line in df._jdf.queryExecution().executedPlan().toString().split("\n")]

    # However many files are chosen, the plan has one reader, and no exchange carries bytes or names them one by one.
    assert steps(source.fetch(programs, scan)) == steps(source.fetch(listing, scan))
    plan = source.fetch(programs, scan)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and ".exe" not in plan and "Broadcast" not in plan
    assert not [line for line in plan.split("\n") if "Exchange" in line and "content" in line]


def test_files_are_read_with_the_given_opener_in_batches_of_bounded_bytes(spark, tmp_path, monkeypatch):
    from bincatalog.sources import objects

    monkeypatch.setattr(objects, "BATCH_BYTES", 0x2000)
    root = "file:" + str(tmp_path)
    make_tree(str(tmp_path))
    # An opener made up for the test: it returns the name in place of the bytes.
    source = StorageSource(spark, open_file=lambda uri: io.BytesIO(uri.rsplit("/", 1)[-1].encode()))
    listing = source.listing(targets(root, ["a"]))
    assert sorted(bytes(r["content"]) for r in source.fetch(listing).collect()) == [b"big.dll", b"x1.exe", b"x2%20%5B1%5D%20%2520.dll"]
    sizes = {r["path"].rsplit("/", 1)[-1]: len(r["content"]) for r in StorageSource(spark).fetch(listing).collect()}
    assert sizes == {"big.dll": 0x4000, "x1.exe": 0x1000, "x2 [1] %20.dll": 0x1000}
    assert source.fetch(listing.where("false")).collect() == []


def test_tasks_list_directories_and_take_many_small_files_each(spark, tmp_path):
    root = "file:" + str(tmp_path)
    make_tree(str(tmp_path))
    for i in range(300):  # more small files than Spark's reader gives to a task
        write(str(tmp_path), f"many/{i:03d}.bin", b"no program")
    source, scan = StorageSource(spark), targets(root, ["many", "a", "missing"])
    for found in (source.listing(scan), source.scanned(scan)):
        assert "binaryFile" not in found._jdf.queryExecution().executedPlan().toString()  # that reader lists in the driver
        assert found.count() == 303
    assert source.scanned(scan).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    # The rows are those of Spark's reader.
    for directory in scan[:2]:
        want = spark.read.format("binaryFile").load(directory.uri)
        assert sorted(map(tuple, source.scan(directory).collect())) == sorted(map(tuple, want.collect()))


def test_reading_a_file_asks_for_its_listed_size_and_takes_it_whole_if_it_grew():
    from bincatalog.sources import objects

    asked = []

    class Counting(io.BytesIO):
        def read(self, size=-1):
            asked.append(size)
            return super().read(size)

    # Made-up files with their listed sizes; the last one grew after it was listed.
    files = {"a": (b"x" * 10, 10), "b": (b"y" * 3000, 3000), "c": (b"z" * 50, 20)}
    listed = pa.RecordBatch.from_pylist([{"length": size, "_file": name} for name, (_, size) in files.items()])
    read = objects.read_files(iter([listed]), lambda name: Counting(files[name][0]), 2**31 - 1)
    assert [row["content"] for batch in read for row in batch.to_pylist()] == [content for content, _ in files.values()]
    assert asked[:3] == [11, 3001, 21]
