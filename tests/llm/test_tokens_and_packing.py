"""Token tables and packed sequences against plain encoding of every text."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from bincatalog.llm import packing
from bincatalog.llm.token_files import AddressableIds, encode_levels, read_token_table, token_digests, write_token_table
from bincatalog.llm.tokens import default_tokenizer, word_encoder


@pytest.fixture(scope="module")
def encode():
    tokenizer = word_encoder(default_tokenizer()).tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


TRICKY = ["don't, 'Tis ,'s a.'s", "a<|startoftext|>b, c <|endoftext|>.", "<|ENDOFTEXT|> Ab", "İ Å\t x\x1cy , . ,. .", "12,5 12.5.. , a!. b"]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_single_ids_and_runs_are_read_in_place():
    rng = np.random.default_rng(3)
    ids = (rng.integers(0, 2**32, 5000) >> rng.choice([0, 8, 16, 24, 31], 5000)).astype(np.uint32)
    coded = AddressableIds(encode_levels(ids))
    assert [coded[i] for i in (0, 7, 511, 512, 513, 4999)] == ids[[0, 7, 511, 512, 513, 4999]].tolist()
    for a, b in ((0, 5000), (511, 1030), (4999, 5000), (77, 77)):
        assert coded.run(a, b).tolist() == ids[a:b].tolist()
    assert AddressableIds(encode_levels(ids[:0])).run(0, 0).tolist() == []


def test_token_table_round_trip(spark, make_documents, odd_texts, encode, tmp_path):
    texts = odd_texts + TRICKY
    path = str(tmp_path / "tokens")
    write_token_table(make_documents(texts).orderBy("text"), path)
    got = sorted(tuple(r) for r in token_digests(read_token_table(spark, path)).collect())
    want, before = [], 0
    for i, text in enumerate(texts):
        ids = [*encode(text), 2]
        want.append((i, before, len(ids), crc(ids)))
        before += len(ids)
    assert got == want


def test_packed_sequences_hold_every_token_once(make_documents, odd_texts, encode):
    texts = odd_texts + TRICKY
    rows = packing.pack_documents(make_documents(texts)).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    want = []
    for i, text in enumerate(texts):
        ids = [*encode(text), 1]
        want += [(i, k // 4096, k, len(ids[k : k + 4096]), crc(ids[k : k + 4096])) for k in range(0, len(ids), 4096)]
    assert got == want
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_many_groups_waste_little(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 60) for _ in range(3000)] + [100] * 20
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    packed = packing.pack(pieces, size=100, group_pieces=300).collect()
    assert len(packed) == len(lengths)
    assert len({r.sequence_id for r in packed}) <= 1.02 * -(-sum(lengths) // 100)


def test_evolution_improves_on_best_fit():
    lengths, size = [6, 5, 5, 4, 4, 3, 3], 10  # best fit needs four bins, three hold everything
    start = packing.best_fit([], list(range(len(lengths))), lengths, size)
    best = packing.evolve(start, lengths, size, random.Random(1))
    assert sorted(i for b in best for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in best) <= size
    assert len(best) <= len(start)


def test_crossover_keeps_every_document_once():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(60)]
    first, second = packing.first_population(lengths, 100, 2, rng)
    child = packing.crossover(first, second, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(60))
    assert max(sum(lengths[i] for i in b) for b in child) <= 100


def test_empty_tables(spark, make_documents, tmp_path):
    nothing = make_documents(["x"]).where("false")
    assert packing.pack_documents(nothing).count() == 0
    write_token_table(nothing, str(tmp_path / "none"))
    assert token_digests(read_token_table(spark, str(tmp_path / "none"))).count() == 0
