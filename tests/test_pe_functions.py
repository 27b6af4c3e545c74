"""Column functions on hand-built images, hostile bytes and fuzzed inputs."""

from __future__ import annotations

import struct

import brute_pe
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pe_builder import build_pe
from pyspark.sql import functions as F

from bincatalog.functions import pe
from bincatalog.operators.extract import extract_metadata

SCHEMA = "path string, content binary"


def decode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["file_path"]: tuple(r)[1:] for r in extract_metadata(df).collect()}


def test_x64_dll_named_exe(spark):
    out = decode(spark, [("library_named_as_program.exe", build_pe())])
    assert out["library_named_as_program.exe"] == ("DLL", "x64", 0x1000, 1, 1)


def test_no_imports_and_no_exports(spark):
    out = decode(spark, [("a", build_pe(imports=0)), ("b", build_pe(exports=0))])
    assert out["a"][3] == 0 and out["a"][4] == 1
    assert out["b"][3] == 1 and out["b"][4] == 0


def test_unknown_machine_and_arm_give_null_architecture(spark):
    out = decode(spark, [("u", build_pe(machine=0x1234)), ("arm", build_pe(machine=0xAA64)), ("x32", build_pe(machine=0x14C, plus=False))])
    assert out["u"][1] is None and out["arm"][1] is None
    assert out["x32"][1] == "x32"


def test_file_type_bits(spark):
    out = decode(
        spark,
        [("both", build_pe(characteristics=0x2002)), ("exe", build_pe(characteristics=0x0102)), ("none", build_pe(characteristics=0x0100))],
    )
    assert out["both"][0] == "DLL" and out["exe"][0] == "EXE" and out["none"][0] is None


def test_aliases_count_and_empty_slots_do_not(spark):
    out = decode(spark, [("x", build_pe(exports=3, extra_names_to_slot0=2, empty_slots=2))])
    # slot 0 named twice (2) + live slots 1 and 2 unnamed (2); two empty slots ignored
    assert out["x"][4] == 4


def test_corrupt_inputs_give_the_sentinel(spark):
    good = build_pe()
    bad_offset = bytearray(good)
    struct.pack_into("<I", bad_offset, 0x3C, 0xFFFFFFFF)
    ne = bytearray(good)
    ne[0x40:0x42] = b"NE"
    rows = [
        ("null", None),
        ("empty", b""),
        ("short", good[:40]),
        ("zm", b"ZM" + good[2:]),
        ("offset", bytes(bad_offset)),
        ("ne", bytes(ne)),
        ("text", b"Dear all, minutes attached."),  # invented text, not a PE
        ("cut", good[: 0x40 + 100]),
    ]
    out = decode(spark, rows)
    for name, _ in rows:
        assert out[name] == (None, None, 0, 0, 0), name
    reasons = {
        r["path"]: r["reason"]
        for r in spark.createDataFrame(rows, SCHEMA).select("path", pe.corrupt_reason(F.col("content")).alias("reason")).collect()
    }
    assert reasons == {
        "null": "no_content", "empty": "too_short", "short": "too_short", "zm": "bad_magic",
        "offset": "bad_offset", "ne": "bad_signature", "text": "too_short", "cut": "truncated",
    }


def test_hostile_tables_count_zero_or_capped(spark):
    img = bytearray(build_pe(imports=2, exports=2))
    # export slot count of 0xFFFFFFFF: capped by the bytes that remain
    struct.pack_into("<I", img, 0x400 + 20, 0xFFFFFFFF)
    no_term = bytearray(build_pe(imports=1, exports=0, length=0x830))
    struct.pack_into("<IIIII", no_term, 0x800 + 20, 1, 1, 1, 1, 1)
    outside = bytearray(build_pe(imports=1, exports=0))
    struct.pack_into("<I", outside, 0x40 + 136 + 8, 0x7FFF0000)
    rows = [("slots", bytes(img)), ("noterm", bytes(no_term)), ("outside", bytes(outside))]
    out = decode(spark, rows)
    for name, b in rows:
        assert out[name][3:] == (brute_pe.imports(b), brute_pe.exports(b)), name
    assert out["noterm"][3] == 2 and out["outside"][3] == 0


def test_headers_only_mode_reports_zero_counts(spark):
    df = spark.createDataFrame([("a", build_pe(imports=3, exports=5))], SCHEMA)
    (row,) = extract_metadata(df, headers_only=True).collect()
    assert tuple(row) == ("a", "DLL", "x64", 0x1000, 0, 0)


def test_plan_has_no_python_and_no_exchange(spark):
    df = spark.createDataFrame([("a", build_pe())], SCHEMA)
    plan = extract_metadata(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


@settings(max_examples=25, deadline=None)
@given(
    cuts=st.lists(st.integers(min_value=0, max_value=0x1000), min_size=1, max_size=8),
    flips=st.lists(st.tuples(st.integers(min_value=0, max_value=0xFFF), st.integers(min_value=0, max_value=255)), max_size=12),
)
def test_fuzzed_bytes_never_fail_and_match_the_plain_decoder(spark, cuts, flips):
    base = bytearray(build_pe(imports=2, exports=3, extra_names_to_slot0=1))
    for pos, val in flips:
        base[pos] = val
    rows = [(f"f{i}", bytes(base[:c])) for i, c in enumerate(cuts)]
    out = decode(spark, rows)
    assert len(out) == len(rows)
    for name, b in rows:
        assert (name, *out[name]) == brute_pe.metadata(name, b)


def test_extractions_can_be_stacked_and_counted(spark):
    from pyspark.sql import Observation

    files = spark.createDataFrame([("a", build_pe()), ("b", b"no program"), ("c", None)], SCHEMA)
    assert extract_metadata(files).unionByName(extract_metadata(files)).count() == 6
    seen = Observation()
    assert extract_metadata(files, observation=seen).count() == 3
    assert seen.get == {"corrupt_files": 2, "files": 3}


def test_each_value_on_its_own(spark):
    from pyspark.sql import functions as F

    from bincatalog.functions import pe

    files = spark.createDataFrame([("a", build_pe()), ("b", build_pe(imports=0, exports=0)), ("c", b"no program")], SCHEMA)
    content = F.col("content")
    got = files.select("path", pe.pe_architecture(content), pe.pe_file_type(content), pe.file_size(content), pe.pe_import_count(content), pe.pe_export_count(content))
    rows = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert rows["a"] == ("x64", "DLL", 0x1000, 1, 1)
    assert rows["b"] == ("x64", "DLL", 0x1000, 0, 0)
    assert rows["c"][:3] == (None, None, 10)


@pytest.mark.parametrize("zero_share", [0.0, 0.5, 1.0])
def test_tables_that_fill_a_file_are_counted_in_full(spark, zero_share):
    """Millions of declared slots and names, every ordinal among them, and an import list without an end."""
    chance = np.random.default_rng(4)
    img = bytearray(build_pe(length=0x100000))
    slots = chance.integers(1, 1 << 32, 100_000, dtype=np.uint32) * (chance.random(100_000) >= zero_share).astype(np.uint32)
    names = np.concatenate([np.arange(1 << 16), chance.integers(0, 1 << 16, 80_001)]).astype("<u2")
    img[0x1000 : 0x1000 + slots.nbytes] = slots.tobytes()
    img[0x80000 : 0x80000 + names.nbytes] = names.tobytes()
    struct.pack_into("<IIII", img, 0x40 + 24 + 240 + 8, 0x200000, 0x1000, 0x200000, 0x400)
    struct.pack_into("<IIIII", img, 0x400 + 20, len(slots), len(names), 0x1000 + 0xC00, 0x1200, 0x1000 + 0x7FC00)
    endless = bytearray(img)
    endless[0x800:] = b"\1" * (len(img) - 0x800)
    ended = bytearray(endless)
    ended[0x800 + 20 * 700 : 0x800 + 20 * 701] = bytes(20)
    ended[0x800 + 20 * 300 + 7 : 0x800 + 20 * 301 + 7] = bytes(20)  # zeros across two descriptors end nothing
    rows = [("exports", bytes(img)), ("endless", bytes(endless)), ("ended", bytes(ended))]
    out = decode(spark, rows)
    for name, b in rows:
        assert out[name][3:] == (brute_pe.imports(b), brute_pe.exports(b)), name
    assert out["ended"][3] == 700
