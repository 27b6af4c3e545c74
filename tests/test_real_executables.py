"""Real Windows executables (pip's bundled launchers), read in place, and the custom-extractor hook."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bincatalog.operators.extract import apply_custom_extractor, extract_metadata, raw_bytes_extractor
from bincatalog.schema import METADATA_SCHEMA
from bincatalog.sources.objects import StorageSource, targets

# Machine type and import count of each launcher (sizes depend on the pip release).
LAUNCHERS = {
    "t32.exe": ("EXE", "x32", 2),
    "w32.exe": ("EXE", "x32", 3),
    "t64.exe": ("EXE", "x64", 2),
    "w64.exe": ("EXE", "x64", 3),
    "t64-arm.exe": ("EXE", None, 2),
    "w64-arm.exe": ("EXE", None, 3),
}


def launcher_dir():
    try:
        import pip
    except ImportError:
        return None
    d = os.path.join(os.path.dirname(pip.__file__), "_vendor", "distlib")
    return d if all(os.path.exists(os.path.join(d, f)) for f in LAUNCHERS) else None


@pytest.mark.skipif(launcher_dir() is None, reason="pip's Windows launchers are not installed")
def test_real_launchers_decode(spark):
    d = launcher_dir()
    root, leaf = ("file:" + d).rsplit("/", 1)
    files = StorageSource(spark, {"pathGlobFilter": "*.exe"}).scan(targets(root, [leaf])[0])
    got = {r["file_path"].rsplit("/", 1)[-1]: tuple(r)[1:] for r in extract_metadata(files).collect()}
    assert set(got) == set(LAUNCHERS)
    for name, (ftype, arch, imports) in LAUNCHERS.items():
        size = os.path.getsize(os.path.join(d, name))
        assert got[name] == (ftype, arch, size, imports, 0), name
    plan = extract_metadata(files)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_custom_extractor_fills_the_six_columns_and_sees_null_content(spark):
    df = spark.createDataFrame(
        [("a.exe", bytearray(b"MZ" + bytes(100))), ("null.bin", None), ("empty.bin", bytearray())],
        "path string, content binary",
    )
    out = apply_custom_extractor(df, raw_bytes_extractor)
    assert out.schema == METADATA_SCHEMA
    rows = {r["file_path"]: tuple(r)[1:] for r in out.collect()}
    assert rows == {"a.exe": ("RAW", None, 102, 0, 0), "null.bin": ("RAW", None, 0, 0, 0), "empty.bin": ("RAW", None, 0, 0, 0)}

    def tag_null_content(path, content):
        return (path, "SEEN_NULL" if content is None else "BYTES", None, 0, 0, 0)

    kinds = {r["file_path"]: r["file_type"] for r in apply_custom_extractor(df, tag_null_content).collect()}
    assert kinds["null.bin"] == "SEEN_NULL" and kinds["a.exe"] == "BYTES"
    assert out.where(F.col("file_path").isNull()).count() == 0
