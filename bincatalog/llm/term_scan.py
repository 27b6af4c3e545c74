"""Ranked lexical search for a set of items, by scanning the texts themselves instead of an index of them.

All terms of the items form one Aho-Corasick automaton, each term guarded by a blank on either side, so that
only whole terms match. Every task runs its texts through the automaton twice: the first scan counts the
documents that hold each term, the second one scores each document for the items that share a term with it
and keeps the best per item. Nothing is stored per document, and only the best are shuffled.

Items reach the tasks in blocks of bounded size; a larger set of items takes more scans.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import bound_batches, read_table, stored, text_column, text_slices
from bincatalog.operators.selection import top_per_group
from bincatalog.work import ship_by_value

ship_by_value(__name__)

#: Documents returned for each item.
BEST = 50
#: Bytes of terms in a block of items. One item with more terms is a block of its own.
BLOCK_BYTES = 4 << 20
#: Scores (documents times items) that a task works out at a time.
SCORES_AT_ONCE = 1 << 21
#: Scores that a task keeps before it drops those that cannot be among the best.
KEPT_SCORES = 1 << 20
#: Saturation and length normalisation of a term's frequency: share of the length that counts, and its weight, in hundredths.
LENGTH_SHARE = 50
FREQUENCY_WEIGHT = 20
#: Bytes of UTF-8 text to bytes of terms: A-Z in lower case, other ASCII letters, digits and bytes beyond ASCII as they are, the rest blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_terms(text: str) -> bytes:
    """The terms of a text, in order, with blanks around each."""
    return b" " + text.encode().translate(TERM_BYTES) + b" "


@dataclass
class Block:
    """Some items with their distinct terms; item i holds the terms ``term_of[item_of == i]``."""

    item_ids: list
    terms: list[str]
    item_of: np.ndarray
    term_of: np.ndarray


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id, term``. Rows with an ``item_id`` in common, NULL included, are one item."""

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({t.decode() for t in plain_terms(text or "").split()}) for text in texts.to_pylist()], pa.list_(pa.string()))

    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def item_blocks(items: DataFrame) -> Iterator[Block]:
    """The items in blocks of at most BLOCK_BYTES of terms each, or of one larger item."""
    terms = stored(_item_terms(items), "item-terms")
    sizes = terms.groupBy("item_id").agg(F.sum(F.octet_length("term")).alias("bytes"))
    blocks = 1
    while True:
        block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
        if not sizes.groupBy(block).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("items")).where((F.col("bytes") > BLOCK_BYTES) & (F.col("items") > 1)).take(1):
            break
        blocks *= 2
    for b in range(blocks):
        rows = terms.where(block == b).collect()
        ids, words = {r["item_id"]: None for r in rows}, {r["term"]: None for r in rows}
        at, of = ({x: i for i, x in enumerate(known)} for known in (ids, words))
        if rows:
            yield Block(list(ids), list(words), np.array([at[r["item_id"]] for r in rows]), np.array([of[r["term"]] for r in rows]))


def _automaton(terms: list[str]):
    """Matches every whole term in text from ``plain_terms``; its values are places in ``terms``."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term} ", i)
    found.make_automaton()
    return found


def _scanned(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[tuple[pa.RecordBatch, list[int], list[Counter]]]:
    """Rows with how many terms each text has, and how often each of the ``terms``."""
    automaton, value = _automaton(terms), itemgetter(1)
    for batch in text_slices(batches, "text"):
        sizes, hits = [], []
        for text in text_column(batch, "text").to_pylist():
            plain = plain_terms(text)
            filled = np.frombuffer(plain, np.uint8) != 32
            sizes.append(int(np.count_nonzero(filled[1:] & ~filled[:-1])))
            hits.append(Counter(map(value, automaton.iter(plain.decode()))))
        yield batch, sizes, hits


def term_statistics(documents: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term of any kind, all their terms, and the documents that hold each of ``terms``."""
    n = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n + 2, np.int64)
        for _, sizes, hits in _scanned(batches, terms):
            for own in hits:
                found[list(own)] += 1
            found[n:] += np.count_nonzero(sizes), sum(sizes)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    found = np.zeros(n + 2, np.int64)
    for row in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return int(found[n]), int(found[n + 1]), found[:n]


class _Best:
    """The best documents of each item among those that a task has seen."""

    def __init__(self, items: int, best: int):
        self.best, self.least = best, np.ones(items, np.int64)
        self.kept = [np.zeros(0, np.int64)] * 4

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, known: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item; ``known`` tells which ids are not NULL."""
        doc, item = np.nonzero(scores >= self.least)
        self.kept = [np.concatenate(pair) for pair in zip(self.kept, (item, scores[doc, item], known[doc], doc_ids[doc]), strict=True)]
        if len(self.kept[0]) > KEPT_SCORES:
            self.prune()

    def prune(self) -> None:
        item, score, known, doc_id = self.kept
        order = np.lexsort((doc_id, known, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.kept = [column[order][place < self.best] for column in self.kept]
        last = place == self.best - 1
        self.least[item[last]] = score[order][last]


def _scores(hits: list[Counter], lengths: list[int], weights: np.ndarray, starts: np.ndarray, items: np.ndarray, n_items: int) -> np.ndarray:
    """Scores of some documents (rows) for all items (columns); ``items[starts[t] : starts[t + 1]]`` hold term t."""
    doc = np.repeat(np.arange(len(hits)), [len(own) for own in hits])
    term = np.array([t for own in hits for t in own], np.int64)
    tf = np.array([n for own in hits for n in own.values()], np.int64)
    part = weights[term] * (1_000_000_000 * tf // (1000 * tf + FREQUENCY_WEIGHT * np.array(lengths, np.int64)[doc]))
    holders = starts[term + 1] - starts[term]
    ends = np.cumsum(holders)
    which = np.repeat(starts[term] - ends + holders, holders) + np.arange(ends[-1] if len(ends) else 0)
    scores = np.zeros(len(hits) * n_items, np.int64)
    np.add.at(scores, np.repeat(doc, holders) * n_items + items[which], np.repeat(part, holders))
    return scores.reshape(len(hits), n_items)


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``best`` documents of each item, highest score first.

    ``documents`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    not read. A term is a longest run of ASCII letters and digits and of characters beyond ASCII; only A-Z
    match in either case. The weight of a term falls with the documents that hold it, and its frequency in a
    document counts less the longer that is. Equal scores go by ``doc_id``, NULL first. Documents that share no
    term with an item are not returned for it, so NULL and blank texts never are. Repeated documents are
    ranked one by one; item rows with the same ``item_id`` are one item.
    """
    bound_batches(documents.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema, found = f"item_id {id_type}, doc_id long, score long", None
    for block in item_blocks(items):
        ranked = _block_scores(documents, block, schema, best)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = documents.sparkSession.createDataFrame([], schema)
    return top_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], best).select("item_id", "rank", "doc_id", "score")


def _block_scores(documents: DataFrame, block: Block, schema: str, best: int) -> DataFrame:
    """The best documents of each task for the items of a block."""
    held, total, having = term_statistics(documents, block.terms)
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    order = np.argsort(block.term_of, kind="stable")
    items, starts = block.item_of[order], np.searchsorted(block.term_of[order], np.arange(len(block.terms) + 1))
    terms, item_ids, n_items = block.terms, block.item_ids, len(block.item_ids)
    at_once = max(1, SCORES_AT_ONCE // n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, names = _Best(n_items, best), None
        for batch, sizes, hits in _scanned(batches, terms):
            ids = batch.column("doc_id")
            known, ids = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), pc.fill_null(ids, 0).to_numpy()
            lengths = [100 - LENGTH_SHARE + LENGTH_SHARE * n * held // max(total, 1) for n in sizes]
            for i in range(0, len(hits), at_once):
                part = slice(i, i + at_once)
                kept.add(_scores(hits[part], lengths[part], weights, starts, items, n_items), ids[part], known[part])
        kept.prune()
        item, scores, known, doc_id = kept.kept
        names = pa.array(item_ids).take(pa.array(item))
        yield pa.RecordBatch.from_arrays([names, pa.array(doc_id, mask=known == 0), pa.array(scores)], ["item_id", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 ``documents`` that are lexically closest to each ``benchmark`` item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
