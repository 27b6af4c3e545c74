"""Names and sections inside PE files, compared with plain loops over the same bytes."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import struct
from collections import Counter

import brute_pe
import pytest
from conftest import data_dir
from pe_builder import build_pe

from bincatalog.plans import corpus
from bincatalog.schema import BINARY_FILE_SCHEMA
from bincatalog.sources import tables

WHEN = dt.datetime(2026, 1, 1)


def image_with_imports(modules: list[bytes], functions: list[int | bytes], plus: bool = True) -> bytes:
    """A made-up image whose modules all import the same functions, by name or by number."""
    b = bytearray(build_pe(imports=len(modules), exports=0, plus=plus))
    for i, name in enumerate(modules):
        b[0xA00 + 16 * i : 0xA00 + 16 * i + len(name)] = name
    width, kind, top = (8, "<Q", 1 << 63) if plus else (4, "<I", 1 << 31)
    for i, f in enumerate(functions):
        struct.pack_into(kind, b, 0x900 + width * i, f | top if isinstance(f, int) else 0x1700 + 16 * i)
        if isinstance(f, bytes):
            b[0xB02 + 16 * i : 0xB02 + 16 * i + len(f)] = f
    return bytes(b)


def objects(spark, contents: dict[str, bytes | None]):
    rows = [(path, WHEN, len(c or b""), bytearray(c) if c is not None else None) for path, c in contents.items()]
    return spark.createDataFrame(rows, BINARY_FILE_SCHEMA)


@pytest.fixture(scope="module")
def made_up(spark):
    one = image_with_imports([b"KERNEL32.dll", b"ws2_32.DLL", b"kernel32.DLL"], [b"Sleep", 7])
    narrow = image_with_imports([b"kernel32.dll", b"WS2_32.dll", b"Kernel32.sys"], [b"sleep", 7], plus=False)
    odd = image_with_imports([b"b\xe9d.dll", b"my lib.drv"], [])
    return objects(spark, {"s3://b/1": one, "s3://b/2": one, "s3://b/3": narrow, "s3://b/4": odd, "s3://b/5": None, "s3://b/6": b"MZ"})


def test_module_usage(made_up):
    got = {tuple(r) for r in corpus.imported_module_usage(made_up).collect()}
    assert got == {
        ("kernel32.dll", 3, 2, "s3://b/1"),
        ("ws2_32.dll", 3, 2, "s3://b/1"),
        ("kernel32.sys", 1, 1, "s3://b/3"),
        ("my lib.drv", 1, 1, "s3://b/4"),
    }


def test_import_hash_families(made_up):
    names = "kernel32.sleep,kernel32.ord7,ws2_32.sleep,ws2_32.ord7,kernel32.sleep,kernel32.ord7"
    got = [tuple(r) for r in corpus.import_hash_families(made_up).collect()]
    assert got == [(hashlib.md5(names.encode()).hexdigest(), 3, 2, "s3://b/1")]


def test_hostile_sections_are_measured(spark):
    b = bytearray(build_pe())
    struct.pack_into("<H", b, 0x40 + 6, 0xFFFF)  # more headers than fit: other bytes are read as headers
    rows = corpus.section_entropy_profile(objects(spark, {"s3://b/x": bytes(b)})).collect()
    assert len(rows) == (len(b) - 0x40 - 24 - 240) // 40 and all(0 <= r["entropy"] <= 8 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sections_match_a_plain_count(spark, folder):
    table, want = tables.objects(spark, data_dir(folder)), []
    for r in table.collect():
        data = bytes(r["content"]) if r["content"] is not None else None
        h = brute_pe.header(data)
        if h is None:
            continue
        count, size = struct.unpack_from("<H", data, h["e"] + 6)[0], struct.unpack_from("<H", data, h["e"] + 20)[0]
        for i in range(count):
            head = data[h["e"] + 24 + size + 40 * i :][:40]
            if len(head) < 40:
                break
            virtual, _, raw, pointer = struct.unpack_from("<4I", head, 8)
            held = data[pointer : pointer + raw]
            entropy = sum(-n / len(held) * math.log2(n / len(held)) for n in Counter(held).values())
            want.append((r["path"], i + 1, head[:8].split(b"\0")[0].decode("latin-1"), virtual, raw, round(entropy, 9) + 0.0))
    got = [(*r[:5], round(r[5], 9)) for r in corpus.section_entropy_profile(table).collect()]
    assert sorted(got) == sorted(want) and want
