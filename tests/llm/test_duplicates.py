"""Near duplicates, repeated passages and benchmark leaks against brute force on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from bincatalog.llm.components import connected_components
from bincatalog.llm.decontamination import benchmark_overlaps, contaminated_documents, leading_seeds, tiles, words_of
from bincatalog.llm.line_chunks import chunk_lines, remove_repeated_passages
from bincatalog.llm.near_duplicates import fingerprint_keys, fingerprint_links, near_duplicate_groups, spanning_links


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def components(nodes: list, links: set) -> dict:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_keys_meet_for_every_pattern_of_differences():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    right = left.copy()
    for i in range(len(left)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            right[i] ^= np.uint64(1) << np.uint64(bit)
    (a, rows_a), (b, rows_b) = fingerprint_keys(left), fingerprint_keys(right)
    met = {r for k, r in zip(b.tolist(), rows_b.tolist(), strict=True)} & {r for _, r in set(zip(a.tolist(), rows_a.tolist(), strict=True)) & set(zip(b.tolist(), rows_b.tolist(), strict=True))}
    assert met == set(range(len(left)))


def test_links_join_what_all_pairs_would_join(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(set(prints))
    want = components(prints, {(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4})
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    for block in (4000, 7):  # with small blocks, groups are cut
        found = {(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(table, 4, block).collect()}
        assert all((a ^ b).bit_count() <= 4 for a, b in found)
        assert components(prints, found) == want


def test_spanning_links_are_fewer_than_members():
    prints = np.array([1 << b for b in range(50)], np.uint64)
    assert len(spanning_links(np.zeros(50, np.int64), prints, 4)[0]) == 49


def test_near_duplicate_groups(make_documents, odd_texts):
    rng = random.Random(9)
    base = words(rng, 400)
    texts = [*odd_texts, base, base.upper(), base + " more", words(rng, 300), "a b c", "a  b\nc"]
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(make_documents(texts)).collect()}
    assert len(rows) == len(texts)

    def plain(text: str | None) -> int:
        parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    links = {(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4}
    low = components(list(range(len(texts))), links)
    assert rows == {i: (f"{p:016x}", low[i]) for i, p in enumerate(prints)}
    assert near_duplicate_groups(make_documents(["x"]).where("false")).count() == 0


def test_connected_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, n) for n in range(200, 260)] + [(7, 7), (3, 2), (2, 3), (3, 2)]
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    want = {n: 100 for n in range(100, 161)} | {n: 5 for n in [5, *range(200, 260)]} | {2: 2, 3: 2}
    assert got == want


def test_chunks_do_not_depend_on_what_comes_before():
    rng = random.Random(1)
    passage = [words(rng, 6) for _ in range(30)]
    cut = lambda before: {tuple((before + passage)[a : a + n]) for a, n in chunk_lines(before + passage)}
    shared = cut([words(rng, 6) for _ in range(7)]) & cut([words(rng, 6)])
    assert sum(len(c) for c in shared) >= 24
    lines = passage + [""]
    assert [i for a, n in chunk_lines(lines) for i in range(a, a + n)] == list(range(31))


def test_repeated_passages_stay_once(make_documents, odd_texts):
    rng = random.Random(2)
    own = [words(rng, 9) for _ in range(12)]
    long_line, common = words(rng, 60), words(rng, 5)
    copy = "\n".join(own[:4])
    texts = [copy, copy, f"{own[4]}\n{long_line}\n{own[5]}", f"{own[6]}\n{long_line}", f"{own[7]}\n{common}", f"{own[8]}\n{common}", *odd_texts]
    documents = make_documents(texts)
    cleaned = remove_repeated_passages(documents)
    assert cleaned.columns == documents.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got[0] == copy and got[1] == ""
    assert got[2] == texts[2] and got[3] == own[6]
    assert (got[4], got[5]) == (texts[4], texts[5])  # one short line is no passage
    assert [got[6 + i] for i in range(len(odd_texts))][:6] == odd_texts[:6]
    assert remove_repeated_passages(documents.where("false")).count() == 0


def test_short_passages_between_differing_lines_are_removed(make_documents):
    rng = random.Random(12)
    texts, want = [], []
    for n in (2, 3) * 20:
        passage = [words(rng, 30) for _ in range(n)]
        if n == 3 and len(texts) % 4:
            passage.insert(1, "")
        for copy in range(3):
            before, after = words(rng, 6), words(rng, 6)
            texts.append("\n".join([before, *passage, after]))
            want.append(f"{before}\n{after}" if copy else texts[-1])
    got = {r.doc_id: r.text for r in remove_repeated_passages(make_documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_and_missing_ids_change_nothing_for_others(spark):
    rng = random.Random(13)
    passage, own = "\n".join(words(rng, 20) for _ in range(3)), [words(rng, 9) for _ in range(5)]
    imports = "import os\nimport sys"
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{own[1]}\n{passage}"), (2, own[2]), (None, own[3]), (3, f"{passage}\n{own[4]}"), (4, f"{imports}\n{own[0]}"), (5, f"{imports}\n{own[1]}")]
    want = [rows[0], (2, own[1]), (2, own[2]), (None, own[3]), (3, own[4]), *rows[5:]]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    unnamed = remove_repeated_passages(spark.createDataFrame([(None, rows[0][1]), *rows[1:3]], "doc_id long, text string"))
    assert sorted(map(tuple, unnamed.collect()), key=repr) == sorted([(None, rows[0][1]), (2, own[1]), (2, own[2])], key=repr)


def test_long_passages_without_spaces_are_removed(make_documents):
    rng = random.Random(14)
    sentence = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    shared, own = sentence(60), [sentence(20) for _ in range(2)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(make_documents([f"{o}\n{shared}" for o in own])).collect()}
    assert got == {0: f"{own[0]}\n{shared}", 1: own[1]}


def test_tiles_find_reordered_passages():
    item = words(random.Random(3), 30).split()
    text = ["x", *item[20:], "y", "z", *item[:20], "x"]
    found = tiles(item, text)
    assert [(n, item[a : a + n] == text[b : b + n]) for a, b, n in found] == [(20, True), (10, True)]
    assert tiles(item, item[:4] * 3) == [] and tiles([], item) == [] and tiles(["a"] * 9, ["a"] * 20) == [(0, 0, 9)]


def test_contaminated_documents(spark, make_documents, odd_texts):
    rng = random.Random(6)
    items = [words(rng, 30) for _ in range(4)]
    part = items[1].split()
    texts = [
        f"{words(rng, 50)} {items[0].upper()}. {words(rng, 20)}",
        " ".join([*part[15:], words(rng, 9), *part[:15]]),
        " ".join([words(rng, 40), *part[:8]]),
        f"{items[2]} {items[3]}",
        *odd_texts,
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (10, items[3])], "item_id long, text string")
    found = {r.doc_id: r.asDict() for r in contaminated_documents(make_documents(texts), benchmark).collect()}
    assert {k: v["items"] for k, v in found.items()} == {0: [0], 1: [1], 3: [2, 3, 10]}
    part_of = {(r.doc_id, r.item_id): r.coverage for r in benchmark_overlaps(make_documents(texts), benchmark).collect()}
    assert part_of[2, 1] == 8 / 30
    assert contaminated_documents(make_documents(texts), benchmark.where("false")).count() == 0
    assert contaminated_documents(make_documents(texts).where("false"), benchmark).count() == 0


def test_items_without_spaces_or_ids_are_found(spark, make_documents):
    rng = random.Random(15)
    chinese, unnamed, kana = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40)), words(rng, 30), "".join(chr(rng.randrange(0x3041, 0x3090)) for _ in range(30))
    benchmark = spark.createDataFrame([(1, chinese), (None, unnamed), (2, kana), (2, words(rng, 30))], "item_id long, text string")
    texts = [f"前文{chinese}后文", f"{words(rng, 9)} {unnamed}", f"{kana}。", chinese[:12], words(rng, 60)]
    found = {r.doc_id: r["items"] for r in contaminated_documents(make_documents(texts), benchmark).collect()}
    assert found == {0: [1], 1: [], 2: [2]}


def test_contamination_matches_tiling_every_pair(spark, make_documents):
    rng = random.Random(16)
    opening, letters = words(rng, 12), [words(rng, 1) for _ in range(12)]
    items = [f"{opening} {words(rng, 20)}" for _ in range(12)] + [" ".join(rng.choices(letters, k=rng.randint(3, 30))) for _ in range(12)]
    texts = [f"{opening} {words(rng, 30)}" for _ in range(12)]
    for _ in range(40):
        item = rng.choice(items).split()
        a, b = sorted(rng.choices(range(len(item) + 1), k=2))
        texts.append(" ".join([*item[b:], words(rng, 3), *item[a:b], *rng.choices(letters, k=9)]))
    want = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            share = sum(n for _, _, n in tiles(words_of(item), words_of(text))) / len(words_of(item))
            if share >= 0.6:
                want.setdefault(i, []).append(k)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {r.doc_id: r["items"] for r in contaminated_documents(make_documents(texts), benchmark).collect()} == want


def test_common_openings_make_no_pairs():
    found = [{"seed": i, "at": i, "common": 90_000 if i < 8 else 1} for i in range(28)]
    assert not set(range(8)) & set(leading_seeds(found, 0.6))
    assert leading_seeds(found, 0.0) == list(range(28)) and leading_seeds([], 0.6) == []
