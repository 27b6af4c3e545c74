"""Builds small PE images for tests; every byte string here is made up for the tests."""

from __future__ import annotations

import struct


def build_pe(
    machine: int = 0x8664,
    characteristics: int = 0x2022,
    imports: int = 1,
    exports: int = 1,
    plus: bool = True,
    extra_names_to_slot0: int = 0,
    empty_slots: int = 0,
    length: int = 0x1000,
) -> bytes:
    """A PE image with one section mapping RVA 0x1000 to file offset 0x400."""
    b = bytearray(length)
    b[0:2] = b"MZ"
    e = 0x40
    struct.pack_into("<I", b, 0x3C, e)
    b[e : e + 4] = b"PE\0\0"
    so = 240 if plus else 224
    struct.pack_into("<HH", b, e + 4, machine, 1)
    struct.pack_into("<HHH", b, e + 20, so, characteristics, 0x20B if plus else 0x10B)
    dd = e + (136 if plus else 120)
    struct.pack_into("<I", b, dd - 4, 16)
    sec = e + 24 + so
    struct.pack_into("<IIII", b, sec + 8, 0xC00, 0x1000, 0xC00, 0x400)
    if exports:
        struct.pack_into("<II", b, dd, 0x1000, 40)  # export dir at file 0x400
        slots = exports + empty_slots
        names = extra_names_to_slot0
        struct.pack_into("<IIIIII", b, 0x400 + 16, 1, slots, names, 0x1100, 0x1200, 0x1300)
        for i in range(exports):
            struct.pack_into("<I", b, 0x500 + 4 * i, 0x2000 + 4 * i)
        # ordinal table at file 0x700 stays zero: every name points at slot 0
    if imports:
        struct.pack_into("<II", b, dd + 8, 0x1400, 20 * (imports + 1))  # import table at file 0x800
        for i in range(imports):
            struct.pack_into("<IIIII", b, 0x800 + 20 * i, 0x1500, 0, 0, 0x1600 + 16 * i, 0x1500)
    return bytes(b)
