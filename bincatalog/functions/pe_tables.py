"""Names and byte statistics inside valid PE files: sections, imported modules, imported functions.

These walk linked tables of names, so they run as Arrow functions in the scan's own tasks. Each takes the
``content`` column and the header that ``pe_info`` decoded, and gives NULL for a file that is not valid.
Broken tables give fewer entries, never an error. Addresses map to file offsets as in ``bincatalog.functions.pe``.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bincatalog.functions.pe import IMPORT_DESCRIPTOR_SIZE, PE32_PLUS_DATA_DIRECTORY_OFFSET, SECTION_HEADER_SIZE
from bincatalog.work import ship_by_value

ship_by_value(__name__)

#: A printable name and the zero byte that ends it.
NAME = re.compile(rb"([\x20-\x7E]+)\x00")
#: Name endings that an import hash leaves out.
MODULE_ENDINGS = (".dll", ".sys", ".ocx")
#: Sections measured in one pass over a file, and bytes counted at a time.
SECTIONS_PER_PASS = 4096
COUNT_BYTES = 1 << 20
SECTION_ROWS = "array<struct<section_no:int,name:string,virtual_size:bigint,raw_size:bigint,entropy:double>>"


class Image:
    """A valid PE file whose PE header starts at ``header`` and its data directories at ``directories``."""

    def __init__(self, data: bytes, header: int, directories: int):
        self.data, self.directories = data, directories
        self.wide = directories - header == PE32_PLUS_DATA_DIRECTORY_OFFSET
        first = header + 24 + struct.unpack_from("<H", data, header + 20)[0]
        declared = struct.unpack_from("<H", data, header + 6)[0]
        count = min(declared, max(0, len(data) - first) // SECTION_HEADER_SIZE)
        #: Raw name, virtual size, virtual address, raw size and raw pointer of each section header.
        self.sections = [struct.unpack_from("<8s4I", data, first + i * SECTION_HEADER_SIZE) for i in range(count)]
        self.lowest = min((s[2] for s in self.sections), default=len(data))

    def offset(self, address: int) -> int | None:
        """Where an address lies in the file, if anywhere."""
        if address == 0:
            return None
        for _, virtual_size, start, raw_size, pointer in self.sections:
            if start <= address < start + max(virtual_size, raw_size):
                return pointer + address - start
        return address if address < min(self.lowest, len(self.data)) else None

    def name(self, address: int, skip: int = 0) -> str | None:
        """The lower-cased name ``skip`` bytes after an address; None if it is not a whole printable name."""
        at = self.offset(address)
        found = NAME.match(self.data, at + skip) if at is not None else None
        return found[1].decode("ascii").lower() if found else None

    def imports(self) -> Iterator[tuple[str, int]]:
        """Module name and address of the function list of each import descriptor that names a module."""
        data, at = self.data, None
        if self.directories + 12 <= len(data) and struct.unpack_from("<I", data, self.directories - 4)[0] > 1:
            at = self.offset(struct.unpack_from("<I", data, self.directories + 8)[0])
        while at is not None and at + IMPORT_DESCRIPTOR_SIZE <= len(data):
            lookup, stamp, chain, module, bound = struct.unpack_from("<5I", data, at)
            if not (lookup or stamp or chain or module or bound):
                break
            if name := self.name(module):
                yield name, lookup or bound
            at += IMPORT_DESCRIPTOR_SIZE

    def functions(self, address: int) -> Iterator[str]:
        """Imported names of a function list, and ``ord<number>`` for functions imported by number."""
        at, kind, top = self.offset(address), "<Q" if self.wide else "<I", 63 if self.wide else 31
        while at is not None and at + (top + 1) // 8 <= len(self.data):
            entry = struct.unpack_from(kind, self.data, at)[0]
            if not entry:
                break
            if entry >> top:
                yield f"ord{entry & 0xFFFF}"
            elif name := self.name(entry & 0x7FFFFFFF, skip=2):
                yield name
            at += (top + 1) // 8


def imported_modules(image: Image) -> list[str]:
    return sorted({module for module, _ in image.imports()})


def import_hash(image: Image) -> str | None:
    """MD5 of all ``module.function`` in file order, comma-joined; None without any."""
    digest, joint = hashlib.md5(usedforsecurity=False), ""
    for module, functions in image.imports():
        stem = module[:-4] if module.endswith(MODULE_ENDINGS) else module
        for function in image.functions(functions):
            digest.update(f"{joint}{stem}.{function}".encode("ascii"))
            joint = ","
    return digest.hexdigest() if joint else None


def entropies(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shannon entropy in bits per byte of each span; 0 for an empty one.

    Byte counts are summed up from edge to edge, so overlapping spans cost one pass together.
    """
    edges = np.unique(np.concatenate([starts, ends, np.arange(starts.min(), ends.max(), COUNT_BYTES)]))
    counts = np.zeros((len(edges), 256), np.int64)
    for k in range(1, len(edges)):
        counts[k] = counts[k - 1] + np.bincount(data[edges[k - 1] : edges[k]], minlength=256)
    spans = counts[np.searchsorted(edges, ends)] - counts[np.searchsorted(edges, starts)]
    share = spans / np.maximum(1, ends - starts)[:, None]
    return np.abs((share * np.log2(np.where(share > 0, share, 1))).sum(axis=1))


def section_rows(image: Image) -> list[dict]:
    data, rows = np.frombuffer(image.data, np.uint8), []
    for first in range(0, len(image.sections), SECTIONS_PER_PASS):
        part = image.sections[first : first + SECTIONS_PER_PASS]
        starts = np.array([min(s[4], len(data)) for s in part], np.int64)
        ends = np.array([min(s[4] + s[3], len(data)) for s in part], np.int64)
        for i, (s, entropy) in enumerate(zip(part, entropies(data, starts, ends).tolist(), strict=True), first + 1):
            rows.append({"section_no": i, "name": s[0].split(b"\0")[0].decode("latin-1"), "virtual_size": s[1], "raw_size": s[3], "entropy": entropy})
    return rows


SECTION = pa.struct([("section_no", pa.int32()), ("name", pa.string()), ("virtual_size", pa.int64()), ("raw_size", pa.int64()), ("entropy", pa.float64())])


def _of_each_image(read: Callable, content: Column, info: Column, kind: pa.DataType, returns: str) -> Column:
    """``read`` applied to the image of each valid file."""

    @F.arrow_udf(returns)
    def apply(contents: pa.Array, headers: pa.Array, directories: pa.Array) -> pa.Array:
        rows = zip(contents, headers.to_pylist(), directories.to_pylist(), strict=True)
        return pa.array([None if at is None else read(Image(data.as_py(), at, tables)) for data, at, tables in rows], kind)

    # So marked, it runs once per file: Spark does not repeat it in a filter when its result is exploded.
    return apply.asNondeterministic()(content, info["pe_offset"], info["directory_offset"])


def pe_imported_modules(content: Column, info: Column) -> Column:
    """Names of the modules that a file imports, in lower case, each once."""
    return _of_each_image(imported_modules, content, info, pa.list_(pa.string()), "array<string>")


def pe_import_hash(content: Column, info: Column) -> Column:
    """Hash of all imported functions in file order; NULL without any."""
    return _of_each_image(import_hash, content, info, pa.string(), "string")


def pe_sections(content: Column, info: Column) -> Column:
    """Number, name, sizes and entropy of each section whose header lies within the file."""
    return _of_each_image(section_rows, content, info, pa.list_(SECTION), SECTION_ROWS)
