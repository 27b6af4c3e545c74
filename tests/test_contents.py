"""Jobs on binaries by content, against plain Python over the same objects."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import brute_pe
import pytest
from conftest import data_dir
from pe_builder import build_pe
from pyspark.sql import functions as F

from bincatalog.jobs import corpus
from bincatalog.plans import contents
from bincatalog.sources import tables
from bincatalog.work import scratch_path


def stored(objects):
    """Path, time and bytes of the objects with bytes, by digest."""
    found = defaultdict(list)
    for r in objects.collect():
        if r["content"] is not None:
            found[hashlib.sha256(r["content"]).hexdigest()].append((r["path"], r["modificationTime"], bytes(r["content"])))
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected_binaries(objects, catalogued):
    want = []
    for sha, own in stored(objects).items():
        paths, times = [p for p, _, _ in own], [t for _, t, _ in own]
        want.append((sha, *brute_pe.metadata("", own[0][2])[1:], len(own), sum(p in catalogued for p in paths), min(paths, key=str.encode), min(times), max(times)))
    return sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_binary_is_catalogued_once(spark, folder):
    d = data_dir(folder)
    catalogued = {r["file_path"] for r in tables.catalog_rows(spark, d).collect()}
    assert rows(corpus.catalog_distinct_binaries(spark, d)) == expected_binaries(tables.objects(spark, d), catalogued)


def test_a_later_run_parses_only_new_binaries(spark, monkeypatch):
    d, first, second = data_dir("sf0.001"), scratch_path(spark, "first"), scratch_path(spark, "second")
    objects, catalog = tables.objects(spark, d), tables.catalog_rows(spark, d)
    contents.catalog_distinct_binaries(objects, catalog, first)
    # Made-up changes: some objects vanish, some are overwritten, and a copy and a new program arrive.
    length = F.octet_length("path") % 5
    program, later = build_pe(imports=2, length=0x900), F.col("modificationTime") + F.expr("interval 1 day")
    kept = objects.where(length > 1).unionByName(objects.where(length == 1).withColumn("content", F.lit(bytearray(program))).withColumn("length", F.lit(len(program)).cast("long")).withColumn("modificationTime", later))
    copies = objects.where(length == 2).withColumn("path", F.concat("path", F.lit(".copy")))
    changed = scratch_path(spark, "changed")
    kept.unionByName(copies).write.parquet(changed)
    now = spark.read.parquet(changed)
    parsed = []
    work = contents.with_metadata
    monkeypatch.setattr(contents, "with_metadata", lambda files, **kw: parsed.append(files.count()) or work(files, **kw))
    found = contents.catalog_distinct_binaries(now, catalog, second, first)
    assert parsed == [1]
    assert rows(found) == expected_binaries(now, {r["file_path"] for r in catalog.collect()})
    places = spark.read.parquet(f"{second}/locations").select("path", "sha256")
    assert rows(places) == sorted((p, sha) for sha, own in stored(now).items() for p, _, _ in own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_blocks_are_those_of_no_earlier_binary(spark, folder):
    binaries = []
    for sha, own in stored(tables.objects(spark, data_dir(folder))).items():
        data = own[0][2]
        blocks = {data[i : i + 512] for i in range(0, len(data), 512)}
        if data:
            binaries.append((min(t for _, t, _ in own), sha, min((p for p, _, _ in own), key=str.encode), {b for b in blocks if len(set(b)) > 1}))
    seen, want = set(), []
    for time, sha, path, blocks in sorted(binaries, key=lambda b: b[:2]):
        want.append((sha, path, time, len(blocks), len(blocks - seen)))
        seen |= blocks
    got = corpus.new_content_per_binary(spark, data_dir(folder))
    assert rows(got) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_string_leads_to_its_files(spark, folder):
    files = defaultdict(list)
    for sha, own in stored(tables.objects(spark, data_dir(folder))).items():
        data = own[0][2]
        found = {m.decode() for m in re.findall(rb"[\x20-\x7E]{6,}", data)} | {m.replace(b"\0", b"").decode() for m in re.findall(rb"(?:[\x20-\x7E]\x00){6,}", data)}
        for s in found:
            files[s].append((sha, [p for p, _, _ in own]))
    want = [(s, sum(len(p) for _, p in own), len(own), min((p for _, ps in own for p in ps), key=str.encode)) for s, own in files.items()]
    assert rows(corpus.binary_string_index(spark, data_dir(folder))) == sorted(want, key=repr)


def test_strings_of_both_forms_at_any_offset(spark):
    wide = "Wide text".encode("utf-16-le")
    # Bytes made up for the test.
    data = b"\0" + wide + b"\xff" + b"short\0" + b"single text \x7e\x7f" + wide[:-1] + b"\x01" + b"x" * 100_000
    (found,) = spark.createDataFrame([(bytearray(data),)], "content binary").select(contents.readable_strings(F.col("content"))).first()
    assert sorted(found) == sorted(["Wide text", "single text ~", "Wide tex", "x" * 100_000])
