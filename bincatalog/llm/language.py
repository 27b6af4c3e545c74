"""Language identification with error-correcting output codes.

Every learned language gets a codeword of bits, and one binary n-gram classifier per bit predicts it for
a text. A text's language is the one whose codeword loses least against the predicted bits, where each
bit counts by how reliable its classifier was for that language. Some wrong bits therefore do no harm,
and a text for which two codewords come out nearly equal is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, string_bytes, text_column, text_slices
from bincatalog.work import ship_by_value

ship_by_value(__name__)

UNDETERMINED = "und"
#: Hashed slots of byte trigrams that the classifiers weigh.
SLOTS = 1 << 15
#: Added to each slot's count, so that unseen trigrams have a weight.
SMOOTHING = 0.5
#: Below this share of the decision, a text is ambiguous.
CLEAR = 0.6
#: Up to so many languages, the code holds every way to split them in two.
EXHAUSTIVE = 6
RESULT = "struct<lang: string, score: double, ambiguous: boolean>"

#: What a byte counts as: A-Z as a-z, other ASCII but letters as a space.
FOLD = np.array([b | 32 if chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bit, slot]`` of the classifiers, and ``code`` (+1, -1) and ``trust`` per language and bit."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    trust: np.ndarray


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language, any two rows far apart."""
    if count <= EXHAUSTIVE:
        splits = [[s >> k & 1 for k in range(count)] for s in range(1, 1 << max(0, count - 1))]
        return np.array(splits, np.int64).reshape(len(splits), count).T * 2 - 1
    rng, length = np.random.default_rng(count), 15 * math.ceil(math.log2(count))
    draws = [rng.choice([-1, 1], (count, length)) for _ in range(20)]
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * length * np.eye(count)))


def trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the byte trigrams of each text with a space at both ends, and the n + 1 offsets of the texts."""
    raw, bounds = string_bytes(pc.binary_join_element_wise(" ", texts, "  ", ""))
    folded = FOLD[raw].astype(np.uint32)
    slots = ((folded[:-2] * 961 + folded[1:-1]) * 31 + folded[2:]) * np.uint32(2654435761) >> np.uint32(32 - SLOTS.bit_length() + 1)
    inside = np.ones(len(slots), bool)  # trigrams over the end of a text belong to none
    for back in (1, 2):
        inside[bounds[1:-1] - back] = False
    return slots[inside], bounds - 2 * np.arange(len(bounds))


def margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """What each classifier says of each text: above zero for a set bit."""
    slots, bounds = trigram_slots(texts)
    return np.stack([np.add.reduceat(w[slots], bounds[:-1], dtype=np.float64) for w in weights], axis=1) if len(weights) else np.zeros((len(texts), 0))


def _language_counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts per language over all rows: as many numbers as languages times slots."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            coded = batch.column("lang").cast(pa.string()).dictionary_encode()
            slots, bounds = trigram_slots(text_column(batch, "text"))
            of = np.repeat(coded.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
            found = np.bincount(of * SLOTS + slots, minlength=len(coded.dictionary) * SLOTS).reshape(-1, SLOTS)
            for lang, n in zip(coded.dictionary.to_pylist(), found, strict=True):
                totals[lang] = totals.get(lang, 0) + n
        for lang, n in totals.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots.astype(np.int32)), pa.array(n[slots])], ["lang", "slot", "n"])

    sums = labelled.mapInArrow(counts, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    out = {}
    for row in sums.groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("counts")).toLocalIterator():
        out[row["lang"]] = np.zeros(SLOTS)
        out[row["lang"]][row["slots"]] = row["counts"]
    return dict(sorted(out.items()))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is NULL, or the text has no letter, teach nothing.

    All rows are used. The languages' counts and the classifiers' hit rates are sums made by Spark, so
    only the model itself reaches the driver.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = _language_counts(labelled)
    languages, code = list(counts), codewords(len(counts))
    shares = np.array([(n + SMOOTHING) / (n + SMOOTHING).sum() for n in counts.values()])
    weights = [np.log(shares[bits > 0].mean(axis=0)) - np.log(shares[bits < 0].mean(axis=0)) for bits in code.T]
    weights = np.array(weights, np.float32).reshape(-1, SLOTS)
    if not len(weights):
        return LanguageModel(languages, weights, code.reshape(len(languages), 0), np.ones((len(languages), 0)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(code.shape), np.zeros(len(languages))
        for batch in text_slices(batches, "text"):
            of = pc.index_in(batch.column("lang").cast(pa.string()), pa.array(languages)).to_numpy()
            np.add.at(right, of, margins(text_column(batch, "text"), weights) * code[of] > 0)
            np.add.at(seen, of, 1)
        language, bit = np.indices(code.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bit), pa.array(right.ravel()), pa.array(seen[language])], ["language", "bit", "hits", "seen"])

    trust = np.zeros(code.shape)
    rates = labelled.mapInArrow(hits, "language long, bit long, hits double, seen double").groupBy("language", "bit")
    for row in rates.agg((F.sum("hits") / F.sum("seen")).alias("rate")).collect():
        trust[row["language"], row["bit"]] = row["rate"]
    return LanguageModel(languages, weights, code, trust / trust.mean(axis=1, keepdims=True))


def decode(said: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language with the least weighted logistic loss for each row of margins, and its share of the decision."""
    losses = np.stack([(np.logaddexp(0, -said * bits) * trust).sum(axis=1) for bits, trust in zip(model.code, model.trust, strict=True)], axis=1)
    shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return losses.argmin(axis=1), 1 / shares.sum(axis=1)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """``lang, score, ambiguous`` of each whole text, as a struct column.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if no language was
    learned. Equal losses go to the language that is first by name.
    """

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        out = []
        for part in text_slices(iter([rows]), "text"):
            whole = text_column(part, "text")
            known = pc.match_substring_regex(whole, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = decode(margins(whole, model.weights), model) if model.languages else (np.zeros(len(whole), int), np.zeros(len(whole)))
            names = np.array([*model.languages, UNDETERMINED], object)[np.where(known, best, len(model.languages))]
            score = np.where(known, score, 0.0)
            out.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(known & (score < CLEAR))], ["lang", "score", "ambiguous"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    return identify(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a third of them, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents`` with a model learned from those that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out("doc_id")))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous"))
