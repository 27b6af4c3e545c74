"""A deliberately plain, loop-based PE decoder used only as a test oracle.

It follows the same byte-layout rules as ``bincatalog.functions.pe`` but is
written independently with ``struct`` so the two share no code.
"""

from __future__ import annotations

import struct


def _u16(b: bytes, o: int):
    return struct.unpack_from("<H", b, o)[0] if 0 <= o and o + 2 <= len(b) else None


def _u32(b: bytes, o: int):
    return struct.unpack_from("<I", b, o)[0] if 0 <= o and o + 4 <= len(b) else None


def header(b):
    """Return a dict of header facts, or None when the bytes are not a valid PE."""
    if b is None:
        return None
    n = len(b)
    if n < 64 or b[:2] != b"MZ":
        return None
    e = _u32(b, 0x3C)
    if e + 4 > n or b[e : e + 4] != b"PE\0\0":
        return None
    magic = _u16(b, e + 24)
    dd = e + (136 if magic == 0x20B else 120)
    if n < dd:
        return None
    return {"e": e, "dd": dd, "n": n}


def reason(b):
    if b is None:
        return "no_content"
    n = len(b)
    if n < 64:
        return "too_short"
    if b[:2] != b"MZ":
        return "bad_magic"
    e = _u32(b, 0x3C)
    if e + 4 > n:
        return "bad_offset"
    if b[e : e + 4] != b"PE\0\0":
        return "bad_signature"
    magic = _u16(b, e + 24)
    dd = e + (136 if magic == 0x20B else 120)
    if n < dd:
        return "truncated"
    return None


def _sections(b, h):
    e, n = h["e"], h["n"]
    count = _u16(b, e + 6) or 0
    start = e + 24 + (_u16(b, e + 20) or 0)
    out = []
    for i in range(count):
        o = start + 40 * i
        if o + 40 > n:
            break
        out.append((_u32(b, o + 12), _u32(b, o + 8), _u32(b, o + 16), _u32(b, o + 20)))
    return out


def _map(rva, secs, n):
    if not rva:
        return None
    for va, vs, rs, rp in secs:
        if va <= rva < va + max(vs, rs):
            return rp + rva - va
    if rva < n and (not secs or rva < min(s[0] for s in secs)):
        return rva
    return None


def _directory(b, h, index):
    count = _u32(b, h["dd"] - 4) or 0
    if count <= index:
        return None
    return _u32(b, h["dd"] + 8 * index)


def imports(b):
    h = header(b)
    if h is None:
        return 0
    n = h["n"]
    off = _map(_directory(b, h, 1), _sections(b, h), n)
    if off is None or off < 0 or off >= n:
        return 0
    count = 0
    while off + 20 * (count + 1) <= n:
        if b[off + 20 * count : off + 20 * (count + 1)] == bytes(20):
            break
        count += 1
    return count


def exports(b):
    h = header(b)
    if h is None:
        return 0
    n = h["n"]
    secs = _sections(b, h)
    eo = _map(_directory(b, h, 0), secs, n)
    if eo is None:
        return 0
    nf, nn = _u32(b, eo + 20), _u32(b, eo + 24)
    at, ot = _u32(b, eo + 28), _u32(b, eo + 36)
    if nf is None or nn is None:
        return 0
    ao = _map(at, secs, n)
    oo = _map(ot, secs, n)
    if ao is None or (nn and oo is None):
        return 0
    nf = min(nf, max((n - ao) // 4, 0))
    if nf <= 0:
        return 0
    live = {i for i in range(nf) if b[ao + 4 * i : ao + 4 * i + 4] != bytes(4)}
    if nn:
        nn = min(nn, max((n - oo) // 2, 0))
    ordinals = [_u16(b, oo + 2 * j) for j in range(nn)] if nn else []
    named = sum(1 for o in ordinals if o in live)
    return named + len(live - set(ordinals))


def metadata(path, b, headers_only=False):
    """The six catalogue values for one file, or the corrupt sentinel."""
    h = header(b)
    if h is None:
        return (path, None, None, 0, 0, 0)
    e = h["e"]
    machine = _u16(b, e + 4)
    ch = _u16(b, e + 22)
    ftype = "DLL" if ch & 0x2000 else ("EXE" if ch & 0x0002 else None)
    arch = {0x8664: "x64", 0x014C: "x32"}.get(machine)
    if headers_only:
        return (path, ftype, arch, len(b), 0, 0)
    return (path, ftype, arch, len(b), imports(b), exports(b))
