from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bincatalog.llm.token_counts import count_tokens, pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_those_of_whole_texts(spark, make_documents, odd_texts, tokenizer):
    texts = [*odd_texts, "a<|endoftext|> b", "it's  9 o'clock\n\n\tnow ", "日本語、" * 40_000, "x" * 70_000, "word\n" * 50_000]
    found = {r["doc_id"]: r for r in count_tokens(make_documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 1024)


def test_an_empty_table_and_repeated_ids(spark, make_documents):
    assert count_tokens(make_documents([])).collect() == []
    twice = make_documents(["one two"]).unionByName(make_documents(["three"]))
    assert sorted(r["n_bytes"] for r in count_tokens(twice).collect()) == [5, 7]


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="ab1é日' .\n\t _<|endoftext|>", max_size=60), size=st.integers(1, 12))
def test_pieces_have_the_tokens_of_the_whole(tokenizer, text, size):
    cut = list(pieces(text, size))
    assert "".join(cut) == text
    assert sum(len(tokenizer.encode(p, add_special_tokens=False)) for p in cut) == len(tokenizer.encode(text, add_special_tokens=False))
