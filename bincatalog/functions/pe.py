"""Portable Executable decoding as Spark column expressions.

Every function here maps a binary ``content`` column to a Column.  Nothing
runs in Python: header fields are read with ``substring``/``hex``/``conv`` and
the import and export tables are walked with higher-order functions, so the
decoder stays inside the JVM, is pruned when its value is not selected, and
never fails on hostile bytes.

Byte layout (offsets 0-based, integers little-endian):

* DOS magic ``MZ`` at 0; the file needs at least 64 bytes.
* ``e`` = u32 at 0x3C; the four bytes at ``e`` are ``PE\\0\\0``.
* machine = u16 at e+4, section count = u16 at e+6,
  optional-header size = u16 at e+20, characteristics = u16 at e+22,
  optional magic = u16 at e+24 (0x20B is PE32+, anything else PE32).
* data directories start at ``dd`` = e+136 (PE32+) or e+120 (PE32); their
  count is u32 at dd-4.  Directory 0 is the export table, directory 1 the
  import table; each entry is (RVA u32, size u32).
* a file is a valid PE when the magic and signature match and it holds at
  least ``dd`` bytes.  Broken tables never make a file invalid; they count 0.
* section ``i`` sits at e+24+optional-size+40*i: virtual size +8, virtual
  address +12, raw size +16, raw pointer +20.  An RVA maps through the first
  section with ``va <= rva < va + max(virtual size, raw size)``; an RVA below
  every section (inside the headers) and inside the file maps to itself.
* imports: 20-byte descriptors from the mapped import RVA up to the first
  all-zero one or the end of the bytes.
* exports: the export directory holds the slot count (+20), the name count
  (+24), the address-table RVA (+28, u32 slots) and the ordinal-table RVA
  (+36, one u16 slot index per name).  Counts are capped by the entries that
  fit in the bytes.  The count is the names whose ordinal points at a
  non-zero slot plus the non-zero slots no name points at.

Implementation note: each stage binds the values it computed to a lambda
variable (``_let``) before the next stage uses them.  Re-using a Python
Column object several times would otherwise copy its whole expression tree
at every use, and a higher-order function re-evaluates outer expressions for
every element it visits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signature and magic values from the PE/COFF specification.
DOS_MAGIC = bytes.fromhex("4D5A")  # "MZ"
PE_SIGNATURE = bytes.fromhex("50450000")  # "PE\0\0"
PE32_PLUS_MAGIC = 0x20B
MACHINE_AMD64 = 0x8664
MACHINE_I386 = 0x014C
CHARACTERISTICS_DLL = 0x2000
CHARACTERISTICS_EXECUTABLE = 0x0002
PE32_DATA_DIRECTORY_OFFSET = 120
PE32_PLUS_DATA_DIRECTORY_OFFSET = 136
IMPORT_DESCRIPTOR_SIZE = 20
SECTION_HEADER_SIZE = 40
MIN_DOS_HEADER = 64
# Table entries read at a time.
DESCRIPTORS_PER_BLOCK = 256
NAMES_PER_BLOCK = 65_536
# Values that an export ordinal can have.
ORDINALS = 65_536

# Reasons a file is not a valid PE, in the order they are tested.
CORRUPT_REASONS = ("no_content", "too_short", "bad_magic", "bad_offset", "bad_signature", "truncated")

_MAX_POS = 2**31 - 2
_SECTION_TYPE = "struct<va:bigint,vs:bigint,rs:bigint,rp:bigint>"


def _bin(value: bytes) -> Column:
    return F.lit(bytearray(value))


def _let(body, **values: Column) -> Column:
    """Evaluate ``body(x)`` once with the named ``values`` bound as fields of ``x``."""
    bound = F.struct(*[v.alias(k) for k, v in values.items()])
    return F.try_element_at(F.transform(F.array(bound), body), F.lit(1))


def _pos(off: Column) -> Column:
    """1-based int position for ``substring``, clamped so the cast never overflows."""
    return (F.least(F.greatest(off, F.lit(0)), F.lit(_MAX_POS)) + 1).cast("int")


def _len(length: Column) -> Column:
    return F.least(F.greatest(length, F.lit(0)), F.lit(_MAX_POS)).cast("int")


def _le_hex(h: Column, width: int) -> Column:
    """Little-endian hex text of ``width`` (2 or 4) bytes to an unsigned integer.

    One ``conv`` reads the big-endian value; the bytes are then swapped with
    integer arithmetic, which is far cheaper than re-ordering the text.
    """
    v = F.conv(h, 16, 10).cast("long")
    if width == 2:
        return F.shiftleft(v.bitwiseAND(0xFF), 8).bitwiseOR(F.shiftright(v, 8).bitwiseAND(0xFF))
    return (
        F.shiftleft(v.bitwiseAND(0xFF), 24)
        .bitwiseOR(F.shiftleft(v.bitwiseAND(0xFF00), 8))
        .bitwiseOR(F.shiftright(v, 8).bitwiseAND(0xFF00))
        .bitwiseOR(F.shiftright(v, 24).bitwiseAND(0xFF))
    )


def _uint(b: Column, n: Column, off: Column, width: int) -> Column:
    """Unsigned integer of ``width`` bytes at ``off``; NULL when any byte is outside.

    ``b``, ``n`` and ``off`` must be cheap (lambda variables or small arithmetic).
    """
    inside = off.isNotNull() & (off >= 0) & (off + width <= n)
    return F.when(inside, _le_hex(F.hex(F.substring(b, _pos(off), F.lit(width))), width))


def _slice(b: Column, off: Column, length: Column) -> Column:
    return F.substring(b, _pos(off), _len(length))


def _map_rva(rva: Column, secs: Column, n: Column) -> Column:
    """File offset of an RVA through the section table; NULL when it maps nowhere."""

    def body(x: Column) -> Column:
        r = x["r"]
        mapped = F.try_element_at(
            F.transform(
                F.filter(secs, lambda s: (s["va"] <= r) & (r < s["va"] + F.greatest(s["vs"], s["rs"]))),
                lambda s: s["rp"] + r - s["va"],
            ),
            F.lit(1),
        )
        lowest = F.array_min(F.transform(secs, lambda s: s["va"]))
        in_headers = (r < n) & (lowest.isNull() | (r < lowest))
        return F.when(r.isNull() | (r == 0), F.lit(None).cast("long")).otherwise(
            F.coalesce(mapped, F.when(in_headers, r))
        )

    return _let(body, r=rva.cast("long"))


def _sections(b: Column, n: Column, start: Column, declared: Column) -> Column:
    """Section headers (va, vs, rs, rp) that fit in the bytes."""
    fit = F.greatest(F.floor((n - start) / SECTION_HEADER_SIZE), F.lit(0))

    def body(x: Column) -> Column:
        s, count = x["s"], x["k"]

        def field(i: Column, at: int) -> Column:
            return _le_hex(F.hex(F.substring(s, (i * SECTION_HEADER_SIZE + at + 1).cast("int"), F.lit(4))), 4)

        arr = F.transform(
            F.sequence(F.lit(0).cast("long"), count - 1),
            lambda i: F.struct(
                field(i, 12).alias("va"), field(i, 8).alias("vs"), field(i, 16).alias("rs"), field(i, 20).alias("rp")
            ),
        )
        empty = F.array_compact(F.array(F.lit(None).cast(_SECTION_TYPE)))
        return F.when(count > 0, arr).otherwise(empty)

    count = F.least(F.coalesce(declared, F.lit(0)), fit).cast("long")
    return _let(body, k=count, s=_slice(b, start, count * SECTION_HEADER_SIZE))


def _import_count(b: Column, n: Column, off: Column) -> Column:
    """Descriptors before the first all-zero one, or all whole ones up to the end of the bytes.

    One search from block to block: blocks after the first empty descriptor are not read.
    """
    size, block = IMPORT_DESCRIPTOR_SIZE, IMPORT_DESCRIPTOR_SIZE * DESCRIPTORS_PER_BLOCK
    filled = f"^(?:(?!0{{{2 * size}}}).{{{2 * size}}})*+"

    def body(x: Column) -> Column:
        o = x["o"]

        def search(found: Column, i: Column) -> Column:
            at = F.regexp_extract(F.hex(_slice(b, o + i * block, F.lit(block))), filled, 0)
            return F.when(found == i * DESCRIPTORS_PER_BLOCK, found + F.floor(F.length(at) / (2 * size))).otherwise(found)

        blocks = F.sequence(F.lit(0).cast("long"), F.floor((n - o - 1) / block))
        inside = o.isNotNull() & (o >= 0) & (o < n)
        return F.when(inside, F.aggregate(blocks, F.lit(0).cast("long"), search)).otherwise(F.lit(0))

    return _let(body, o=off)


def _ordinal_characters(hex_text: Column) -> Column:
    """One character per ordinal, from hex text of its digits abcd written as 000ab0cd: so none is a surrogate."""
    return F.decode(F.unhex(hex_text), "UTF-32")


def _without(text: Column, characters: Column) -> Column:
    return F.call_function("translate", text, characters, F.lit(""))


def _export_count(b: Column, n: Column, eo: Column, secs: Column) -> Column:
    """Names that point at a live slot, plus live slots that no name points at.

    The ordinals of live slots form a set of characters, at most 65,536. Names are read as characters too,
    block by block: each takes its ordinal out of the set, and those that are in the whole set are counted.
    """

    def count(x: Column) -> Column:
        slots, ords, nf, nn = x["s"], x["o"], x["nf"], x["nn"]
        # Zero slots, counted natively: runs of other words are cut out, from one aligned place to the next.
        zero_words = F.length(F.regexp_replace(F.hex(slots), r"\G((?:0{8})*+)(?:(?!0{8}).{8})++", "$1")) / 8
        nonzero = (nf - zero_words).cast("long")
        numbers = F.sequence(F.lit(0).cast("long"), F.least(nf, F.lit(ORDINALS)) - 1)
        live = F.filter(numbers, lambda i: F.substring(slots, (i * 4 + 1).cast("int"), F.lit(4)) != _bin(bytes(4)))
        digits = F.array_join(F.transform(live, lambda i: F.hex(i + ORDINALS)), "")
        live = _ordinal_characters(F.regexp_replace(digits, "1(..)(..)", "000$10$2"))

        def with_live(y: Column) -> Column:
            def block(i: Column) -> Column:
                return F.hex(_slice(ords, i * 2 * NAMES_PER_BLOCK, F.lit(2 * NAMES_PER_BLOCK)))

            def merge(found: Column, i: Column) -> Column:
                names = _ordinal_characters(F.regexp_replace(block(i), "(..)(..)", "000$20$1"))
                return _let(
                    lambda z: F.struct(
                        (found["named"] + F.length(z["names"]) - F.length(_without(z["names"], y["live"]))).alias("named"),
                        F.when(found["unnamed"] != "", _without(found["unnamed"], z["names"])).otherwise("").alias("unnamed"),
                    ),
                    names=names,
                )

            blocks = F.sequence(F.lit(0).cast("long"), F.floor((nn - 1) / NAMES_PER_BLOCK))
            start = F.struct(F.lit(0).alias("named"), y["live"].alias("unnamed"))
            return F.aggregate(blocks, start, merge, lambda found: nonzero + found["named"] + F.length(found["unnamed"]) - F.length(y["live"]))

        return F.when(nf <= 0, F.lit(0)).when(nn > 0, _let(with_live, live=live)).otherwise(nonzero)

    def tables(x: Column) -> Column:
        ao, oo, slots_n, names_n = x["ao"], x["oo"], x["nf"], x["nn"]
        nf = F.least(slots_n, F.greatest(F.floor((n - ao) / 4), F.lit(0))).cast("long")
        nn = F.least(names_n, F.greatest(F.floor((n - oo) / 2), F.lit(0))).cast("long")
        # The ordinal table is only needed when names are declared.
        tables_map = ao.isNotNull() & slots_n.isNotNull() & names_n.isNotNull() & ((names_n == 0) | oo.isNotNull())
        counted = _let(count, nf=nf, nn=nn, s=_slice(b, ao, nf * 4), o=_slice(b, oo, nn * 2))
        return F.when(tables_map, counted).otherwise(F.lit(0))

    def directory(x: Column) -> Column:
        d = x["d"]
        return _let(
            tables,
            nf=_uint(b, n, d + 20, 4),
            nn=_uint(b, n, d + 24, 4),
            ao=_map_rva(_uint(b, n, d + 28, 4), secs, n),
            oo=_map_rva(_uint(b, n, d + 36, 4), secs, n),
        )

    return F.when(eo.isNull(), F.lit(0)).otherwise(_let(directory, d=eo))


_BUILT: dict[tuple, Column] = {}


def pe_info(content: Column, tables: bool = True) -> Column:
    """Decode one content column into a struct of PE facts.

    The expression has a few thousand nodes and each node costs one call into
    the JVM to build, so it is built once per Spark application and input
    column and then reused (Columns are immutable, unresolved expressions).

    See ``build_pe_info`` for the fields.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (id(sc), sc.applicationId if sc is not None else None, str(content), tables)
    built = _BUILT.get(key)
    if built is None:
        built = _BUILT[key] = build_pe_info(content, tables)
    return built


def _table_counts(b: Column, n: Column, e: Column, dd: Column) -> Column:
    """Struct (imports, exports) of a valid image whose PE header is at ``e``, directories at ``dd``."""
    ndir = F.coalesce(_uint(b, n, dd - 4, 4), F.lit(0))
    secs = _sections(b, n, e + 24 + F.coalesce(_uint(b, n, e + 20, 2), F.lit(0)), _uint(b, n, e + 6, 2))

    def with_sections(y: Column) -> Column:
        s = y["secs"]
        imp = _import_count(b, n, _map_rva(F.when(ndir > 1, _uint(b, n, dd + 8, 4)), s, n))
        exp = _export_count(b, n, _map_rva(F.when(ndir > 0, _uint(b, n, dd, 4)), s, n), s)
        return F.struct(imp.cast("int").alias("imports"), exp.cast("int").alias("exports"))

    return _let(with_sections, secs=secs)


def pe_counts_from_header(content: Column, header: Column) -> Column:
    """Struct (imports, exports) reusing the offsets of an already decoded ``pe_info`` header.

    NULL for an invalid file; the header is not decoded a second time.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (id(sc), sc.applicationId if sc is not None else None, str(content), str(header), "counts")
    built = _BUILT.get(key)
    if built is None:
        counts = _let(
            lambda x: _table_counts(x["b"], x["n"], x["e"], x["dd"]),
            b=content,
            n=header["size"],
            e=header["pe_offset"],
            dd=header["directory_offset"],
        )
        built = _BUILT[key] = F.when(header["valid"], counts)
    return built


def build_pe_info(content: Column, tables: bool = True) -> Column:
    """Decode one content column into a struct of PE facts.

    Fields: ``valid`` (never NULL), ``reason`` (first corrupt reason or NULL),
    ``size`` (byte length, NULL for NULL content), ``machine`` and
    ``characteristics`` (NULL unless valid), ``pe_offset`` and
    ``directory_offset`` (where the PE header and data directories start,
    NULL unless valid), and with ``tables`` also
    ``imports`` and ``exports`` (0 unless valid).  Select several fields of one
    ``pe_info`` call and Spark evaluates it once per row.
    """

    def with_header(x: Column) -> Column:
        b, n, e, dd = x["b"], x["n"], x["e"], x["dd"]
        valid = x["reason"].isNull()
        fields = [
            valid.alias("valid"),
            x["reason"].alias("reason"),
            n.alias("size"),
            F.when(valid, _uint(b, n, e + 4, 2)).alias("machine"),
            F.when(valid, _uint(b, n, e + 22, 2)).alias("characteristics"),
            F.when(valid, e).alias("pe_offset"),
            F.when(valid, dd).alias("directory_offset"),
        ]
        if tables:
            counts = F.when(valid, _table_counts(b, n, e, dd))

            def with_counts(c: Column) -> Column:
                return F.struct(
                    *fields,
                    F.coalesce(c["cnt"]["imports"], F.lit(0)).alias("imports"),
                    F.coalesce(c["cnt"]["exports"], F.lit(0)).alias("exports"),
                )

            return _let(with_counts, cnt=counts)
        return F.struct(*fields)

    def with_offset(x: Column) -> Column:
        b, n, e = x["b"], x["n"], x["e"]
        sig_ok = (e + 4 <= n) & (F.substring(b, _pos(e), F.lit(4)) == _bin(PE_SIGNATURE))
        magic = _uint(b, n, e + 24, 2)
        dd = F.when(magic == PE32_PLUS_MAGIC, e + PE32_PLUS_DATA_DIRECTORY_OFFSET).otherwise(
            e + PE32_DATA_DIRECTORY_OFFSET
        )

        def with_dd(y: Column) -> Column:
            reason = (
                F.when(b.isNull(), F.lit("no_content"))
                .when(n < MIN_DOS_HEADER, F.lit("too_short"))
                .when(F.substring(b, 1, 2) != _bin(DOS_MAGIC), F.lit("bad_magic"))
                .when(e.isNull() | (e + 4 > n), F.lit("bad_offset"))
                .when(~sig_ok, F.lit("bad_signature"))
                .when(n < y["dd"], F.lit("truncated"))
            )
            return _let(with_header, b=b, n=n, e=e, dd=y["dd"], reason=reason)

        return _let(with_dd, dd=dd)

    def with_length(x: Column) -> Column:
        b, n = x["b"], x["n"]
        return _let(with_offset, b=b, n=n, e=_uint(b, n, F.lit(0x3C).cast("long"), 4))

    return _let(with_length, b=content, n=F.octet_length(content).cast("long"))


# -- public column functions ---------------------------------------------


def file_size(content: Column) -> Column:
    """Byte length of the content (NULL for NULL content); header fields are not consulted."""
    return F.octet_length(content).cast("long")


def is_valid_pe(content: Column) -> Column:
    """True when the bytes parse as a PE image; never NULL and never an error."""
    return pe_info(content, tables=False)["valid"]


def corrupt_reason(content: Column) -> Column:
    """First reason the bytes are not a valid PE (see ``CORRUPT_REASONS``), NULL when valid."""
    return pe_info(content, tables=False)["reason"]


def architecture_of_machine(machine: Column) -> Column:
    """x64 for AMD64, x32 for i386 (not "x86"), NULL for everything else, ARM included."""
    return F.when(machine == MACHINE_AMD64, F.lit("x64")).when(machine == MACHINE_I386, F.lit("x32"))


def file_type_of_characteristics(characteristics: Column) -> Column:
    """DLL when the DLL bit is set (it wins), else EXE for the executable bit, else NULL."""
    return F.when(characteristics.bitwiseAND(CHARACTERISTICS_DLL) != 0, F.lit("DLL")).when(
        characteristics.bitwiseAND(CHARACTERISTICS_EXECUTABLE) != 0, F.lit("EXE")
    )


def pe_architecture(content: Column) -> Column:
    """Architecture label of a valid PE; NULL for anything else."""
    return architecture_of_machine(pe_info(content, tables=False)["machine"])


def pe_file_type(content: Column) -> Column:
    """DLL/EXE label of a valid PE from its characteristics; the file name is ignored."""
    return file_type_of_characteristics(pe_info(content, tables=False)["characteristics"])


def pe_import_count(content: Column) -> Column:
    """Imported modules of a valid PE; 0 when invalid, absent or unmappable."""
    return pe_info(content)["imports"]


def pe_export_count(content: Column) -> Column:
    """Exported symbols of a valid PE; 0 when invalid, absent or unmappable."""
    return pe_info(content)["exports"]
