"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines decides where a chunk ends, so the same passage is
cut alike wherever it stands in a document, whatever comes before it. A line as long as a passage is a
chunk of its own. At the edges of a passage a chunk may also hold lines that differ, so every two
neighbouring lines with words are compared too: they carry a match to the passage's first and last line,
and find passages that are too short to hold a whole chunk. Chunks and pairs that occur more than once, and
are equal byte by byte, stay where they come first and are removed elsewhere, if side by side they have
enough words for a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import count_words, read_table, stored, text_column, text_slices
from bincatalog.work import ship_by_value

ship_by_value(__name__)

#: One line in so many ends a chunk, on average.
CHUNK_LINES = 2
#: Words that make a single line a passage.
PASSAGE_WORDS = 50
#: Words that make several lines a passage. Fewer are common to texts that have nothing to do with each other.
LINES_WORDS = 25
MASK = (1 << 64) - 1
#: Multiplier of the rolling hash.
ROLL = 0x9E3779B97F4A7C15


def chunk_lines(lines: list[str], passage_words: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """First line and number of lines of each chunk, in order. Together they hold every line."""
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    long = [(line.count(" ") + 1 if line.isascii() else count_words(line)) >= passage_words for line in lines]
    chunks, start = [], 0
    for i in range(len(lines)):
        rolled = ((hashes[i - 1] if i > start else 0) * ROLL + hashes[i]) * ROLL & MASK
        if i + 1 == len(lines) or long[i] or long[i + 1] or (rolled >> 32) % CHUNK_LINES == 0:
            chunks.append((start, i + 1 - start))
            start = i + 1
    return chunks


def line_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """First line and number of lines of every two neighbouring lines with words, with the blank lines between them."""
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    return [(a, b + 1 - a) for a, b in pairwise(filled)]


def cut_passages(text: str, repeated: list[dict[str, int]], passage_words: int = PASSAGE_WORDS) -> str:
    """The text without its runs of repeated lines that make up a passage."""
    lines = text.split("\n")
    keep, run = [True] * len(lines), []
    marked = {i for c in repeated for i in range(c["first"], c["first"] + c["lines"])}
    for i in range(len(lines) + 1):
        if i in marked:
            run.append(i)
            continue
        words = [count_words(lines[j]) for j in run]
        if sum(words) >= (LINES_WORDS if sum(n > 0 for n in words) > 1 else passage_words):
            for j in run:
                keep[j] = False
        run = []
    return "\n".join(line for line, stays in zip(lines, keep, strict=True) if stays)


def _document() -> F.Column:
    """What tells documents apart: the id, which may repeat or be NULL, and a hash of the text."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))


def _chunks(documents: DataFrame) -> DataFrame:
    """``id, first, lines, hash`` of every chunk, and of every pair of lines that is no chunk."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows, of = [], []
            for row, text in enumerate(text_column(batch, "text").to_pylist()):
                lines = text.split("\n")
                for first, n in sorted({*chunk_lines(lines), *line_pairs(lines)}):
                    digest = xxhash.xxh3_64_intdigest("\n".join(lines[first : first + n]))
                    of.append(row)
                    rows.append((first, n, digest - (1 << 64) if digest >> 63 else digest))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))], ["id", "first", "lines", "hash"])

    return documents.select(_document().alias("id"), "text").mapInArrow(chunks, "id struct<doc_id: long, version: long>, first long, lines long, hash long")


def _without_repeats(documents: DataFrame) -> DataFrame:
    """``row`` (the document as a struct), and ``text`` without repeated passages."""
    chunks = stored(_chunks(documents), "line-chunks")
    place = F.struct("id", "first")
    repeated = chunks.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    marked = stored(chunks.join(repeated.select("hash", "kept"), "hash").withColumn("copy", place != F.col("kept")).drop("kept"), "repeated-chunks")

    rows = documents.select(_document().alias("id"), F.struct("*").alias("row"))

    def of_document(part: DataFrame) -> DataFrame:
        return part.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("first", "lines", "hash"))).alias("chunks"))

    # Compare bytes: all chunks with one hash are equal if the least and the greatest are.
    span = F.slice(F.split("row.text", "\n", -1), F.col("c.first").cast("int") + 1, F.col("c.lines").cast("int"))
    texts = rows.join(of_document(marked), "id").select("row", F.explode("chunks").alias("c")).select("c.hash", F.array_join(span, "\n").alias("chunk"))
    differ = texts.groupBy("hash").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b")).where("a <> b").select("hash")
    copies = of_document(marked.where("copy").join(differ, "hash", "left_anti"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        return pa.array([t if c is None or t is None else cut_passages(t, c) for t, c in zip(texts.to_pylist(), chunks.to_pylist(), strict=True)], pa.string())

    return rows.join(copies, "id", "left").select("row", cut("row.text", "chunks").alias("text"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with ``text`` cut where it repeats a passage of an earlier document.

    The first occurrence of each line by ``doc_id`` and place stays. A text that held nothing else becomes empty; NULL
    stays NULL. Rows are told apart by id and text, so ids may repeat or be NULL (NULL comes first); rows equal in both count as one document and stay alike. Other columns are kept as they are,
    whatever their names.
    """
    cleaned = _without_repeats(documents)
    return cleaned.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with their cleaned text and the number of characters that were removed."""
    cleaned = _without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.coalesce(F.length("row.text") - F.length("text"), F.lit(0)).cast("long")
    return cleaned.select("row.doc_id", "text", removed.alias("removed_chars"))
