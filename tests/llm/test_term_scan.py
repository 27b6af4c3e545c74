from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bincatalog.llm import term_scan
from bincatalog.llm.term_scan import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, best=50):
    """The same ranking, worked out for every pair of an item and a document."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_all = sum(bool(own) for _, own in held)
    total = sum(sum(own.values()) for _, own in held)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    found = []
    for item_id, asked in wanted.items():
        scores = []
        for doc_id, own in held:
            score = 0
            for t in asked & set(own):
                w = math.floor(1000 * math.log((2 * n_all + 2) / (2 * sum(t in o for _, o in held) + 1)))
                m = 100 - 50 + 50 * sum(own.values()) * n_all // total
                score += w * (1000000000 * own[t] // (1000 * own[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:best], 1)]
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=[None, 40], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(term_scan, "BLOCK_BYTES", request.param)


def test_ranks_like_a_comparison_of_all_pairs(spark, make_documents, odd_texts, blocks):
    chance = random.Random(5)
    words = ["the", "The", "theta", "a", "é", "É", "日本", "x1", "1", "é", "end", "st", "straße"]
    texts = [*odd_texts, *["".join(chance.choice(words) + chance.choice([" ", ". ", "-", "\n", "_"]) for _ in range(chance.randint(0, 30))) for _ in range(300)]]
    items = [(1, "The end, the END"), (2, "日本 é x1"), (2, "straße"), (None, "a a 1"), (4, None), (5, "--"), (6, "nowhere to be found"), (7, "one long text")]
    found = rank_documents(make_documents(texts), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == sorted(ranked(list(enumerate(texts)), items, 20), key=repr)


def test_ties_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(term_scan, "KEPT_SCORES", 3)
    documents = [(3, "cat"), (1, "cat"), (1, "cat"), (None, "cat"), (2, "cat dog"), (9, None)]
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").coalesce(1), spark.createDataFrame([(1, "cat")], "item_id long, text string"), 3)
    assert rows(found) == sorted(ranked(documents, [(1, "cat")], 3), key=repr)


def test_empty_tables(spark, make_documents):
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert rank_documents(make_documents([]), items).collect() == []
    assert rank_documents(make_documents(["cat"]), items.where("false")).collect() == []
