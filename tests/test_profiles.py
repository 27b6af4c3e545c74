"""Corpus profiles and catalogue audits against plain Python over the same rows."""

from __future__ import annotations

import collections
import hashlib
import math
import unicodedata

import brute_pe
import pytest
from conftest import data_dir

from bincatalog.jobs import catalog as catalog_jobs
from bincatalog.jobs import corpus as corpus_jobs
from bincatalog.jobs import decode as decode_jobs
from bincatalog.sources import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def plain(spark):
    """Per folder: object rows with decoded metadata, config and catalogue, all in Python."""
    out = {}
    for folder in FOLDERS:
        d = data_dir(folder)
        objs = []
        for r in tables.objects(spark, d).collect():
            b = bytes(r["content"]) if r["content"] is not None else None
            objs.append((r["path"], r["length"], b, brute_pe.metadata(r["path"], b), brute_pe.header(b) is not None))
        cfg = sorted({(r["bucket"], r["directory"]) for r in tables.scan_dirs(spark, d).collect()})
        cat = [r.asDict() for r in tables.catalog_rows(spark, d).collect()]
        out[folder] = (objs, cfg, cat)
    return out


def scannable(objs, cfg):
    for bucket, directory in cfg:
        prefix = f"{bucket}/{directory}/"
        for o in objs:
            if o[0].startswith(prefix):
                rest = o[0][len(prefix):]
                if "/" not in rest and not rest.startswith(("_", ".")) and o[1] > 0:
                    yield directory, o


@pytest.mark.parametrize("folder", FOLDERS)
def test_corpus_profile_by_directory(spark, plain, folder):
    objs, cfg, _ = plain[folder]
    want = collections.defaultdict(lambda: [0] * 9)
    for d, (path, length, b, m, valid) in scannable(objs, cfg):
        w = want[d]
        w[0] += 1
        w[1] += not valid
        w[2] += m[1] == "DLL"
        w[3] += m[1] == "EXE"
        w[4] += m[2] == "x64"
        w[5] += m[2] == "x32"
        w[6] += len(b) if b is not None else 0
        w[7] += m[4]
        w[8] += m[5]
    got = {r[0]: list(r[1:]) for r in corpus_jobs.corpus_profile_by_directory(spark, data_dir(folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, plain, folder):
    objs, cfg, _ = plain[folder]
    exact = collections.defaultdict(set)
    files = collections.Counter()
    for d, o in scannable(objs, cfg):
        files[d] += 1
        if o[2] is not None:
            exact[d].add(o[2])
    for r in corpus_jobs.approx_distinct_contents_per_directory(spark, data_dir(folder)).collect():
        assert r["files"] == files[r["source_dir"]]
        assert abs(r["distinct_contents"] - len(exact[r["source_dir"]])) <= 0.05 * len(exact[r["source_dir"]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles_rank_within_one_percent(spark, plain, folder):
    objs, _, _ = plain[folder]
    sizes = collections.defaultdict(list)
    for o in objs:
        if o[4]:
            sizes[o[3][2]].append(o[3][3])
    for r in corpus_jobs.size_quantiles_by_architecture(spark, data_dir(folder)).collect():
        s = sorted(sizes[r["architecture"]])
        assert r["files"] == len(s)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(p * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(s), 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_exporting_dlls(spark, plain, folder):
    objs, _, _ = plain[folder]
    dlls = sorted((m for *_, m, valid in objs if m[1] == "DLL"), key=lambda m: (-m[5], m[0].encode()))
    want = [(i + 1, m[0], m[5], m[2]) for i, m in enumerate(dlls[:100])]
    assert [tuple(r) for r in corpus_jobs.top_exporting_dlls(spark, data_dir(folder)).orderBy("rank").collect()] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_count_distribution(spark, plain, folder):
    objs, _, _ = plain[folder]
    c = collections.Counter((m[2], m[4]) for *_, m, valid in objs if valid)
    per_arch = collections.Counter()
    for (a, _), n in c.items():
        per_arch[a] += n
    want = {(a, i): (n, n / per_arch[a]) for (a, i), n in c.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in corpus_jobs.import_count_distribution(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_path_collisions(spark, plain, folder):
    objs, _, _ = plain[folder]
    paths = sorted({o[0] for o in objs}, key=lambda p: p.encode())
    want = set()
    for kind, key in (("case", str.lower), ("nfc", lambda p: unicodedata.normalize("NFC", p))):
        groups = collections.defaultdict(list)
        for p in paths:
            groups[key(p)].append(p)
        for g in groups.values():
            for i in range(len(g)):
                for j in range(i + 1, len(g)):
                    want.add((g[i], g[j], kind))
    assert {tuple(r) for r in corpus_jobs.path_collisions(spark, data_dir(folder)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_extension_mismatch_and_content_groups(spark, plain, folder):
    objs, _, _ = plain[folder]
    want = set()
    for path, _, _, m, valid in objs:
        name = path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else None
        if valid and ((ext == "exe" and m[1] == "DLL") or (ext == "dll" and m[1] == "EXE")):
            want.add((path, ext, m[1]))
    assert {tuple(r) for r in corpus_jobs.extension_type_mismatch(spark, data_dir(folder)).collect()} == want
    by_hash = collections.defaultdict(list)
    for path, _, b, _, _ in objs:
        if b:
            by_hash[hashlib.sha256(b).hexdigest()].append(path)
    groups = {h: len(p) for h, p in by_hash.items() if len(p) > 1}
    got = {r["sha256"]: r["copies"] for r in corpus_jobs.content_duplicate_groups(spark, data_dir(folder)).collect()}
    assert got == groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_extraction_diff_and_decode_jobs(spark, plain, folder):
    objs, _, cat = plain[folder]
    fresh = {}
    for path, _, _, m, _ in objs:
        fresh[path] = m
    want = set()
    names = ["size", "file_type", "architecture", "imports", "exports"]
    for row in cat:
        if row["file_path"] in fresh:
            m = fresh[row["file_path"]]
            now = {"size": m[3], "file_type": m[1], "architecture": m[2], "imports": m[4], "exports": m[5]}
            diffs = tuple(c for c in names if row[c] != now[c])
            if diffs:
                want.add((row["id"], row["file_path"], diffs))
    got = {(r[0], r[1], tuple(r[2])) for r in catalog_jobs.catalog_extraction_diff(spark, data_dir(folder)).collect()}
    assert got == want
    valid = {r["path"]: r["is_valid"] for r in decode_jobs.is_valid_pe(spark, data_dir(folder)).collect()}
    assert valid == {o[0]: o[4] for o in objs}


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_profile_families(spark, plain, folder):
    import struct

    objs, _, _ = plain[folder]
    want = collections.Counter()
    for path, _, b, m, valid in objs:
        if not valid:
            continue
        machine = struct.unpack_from("<H", b, brute_pe.header(b)["e"] + 4)[0]
        ex = m[5]
        key = (f"{machine:04x}", m[1], int(math.floor(math.log2(len(b)))), m[4], 0 if ex == 0 else int(math.floor(math.log10(ex))) + 1)
        want[key] += 1
    got = {
        (r["machine"], r["file_type"], r["size_class"], r["imports"], r["export_class"]): r["files"]
        for r in corpus_jobs.cluster_files_by_header_profile(spark, data_dir(folder)).collect()
    }
    assert got == dict(want)
