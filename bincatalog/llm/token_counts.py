"""How many tokens each text has, without keeping a token: texts are encoded in batches of bounded bytes.

A long text is handled in pieces, cut where a letter or digit is followed by a space or a line break.
Byte-level vocabularies never join text across such a place, nor across the edges of a word with the space
before it, so counts of the parts add up exactly. A worker encodes a word only when it first meets it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, text_column, text_slices, worker_state
from bincatalog.work import ship_by_value

ship_by_value(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a document may have before it counts as over the limit.
TOKEN_LIMIT = 1024
#: Characters of a text that are encoded at a time, up to the next safe place.
PIECE_CHARS = 1 << 16
SAFE_PLACE = re.compile(r"[^\W_](?=[ \n])")
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with one space before it, or white space up to there.
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words that a worker remembers before it starts anew, and their greatest length, which bound its memory.
KNOWN_WORDS = 500_000
WORD_CHARS = 64


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places into pieces of about ``size`` characters; one piece if it has no such place."""
    start = 0
    while len(text) - start > size and (place := SAFE_PLACE.search(text, start + size - 1)):
        yield text[start : place.end()]
        start = place.end()
    yield text[start:]


class TokenCounter:
    """Counts the tokens of texts with a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Tokens of a text of moderate length."""
        if any(token in text for token in self.special):  # white space beside a special token stands alone
            return self._encoded([text])[0]
        words = WORD.findall(text)
        new = list({w for w in words if w not in self.known})
        found = dict(zip(new, self._encoded(new), strict=True))
        if len(self.known) > KNOWN_WORDS:
            found = {w: self.known[w] if w in self.known else found[w] for w in words}
            self.known = {}
        self.known.update(found)
        total = sum(map(self.known.__getitem__, words))
        for w in new:
            if len(w) > WORD_CHARS:
                del self.known[w]
        return total


def _counter(path: str) -> TokenCounter:
    """This worker's counter for a tokenizer file."""
    known = worker_state("token_counters")
    if path not in known:
        known[path] = TokenCounter(path)
    return known[path]


def token_count(text: Column | str, tokenizer: str | None = None) -> Column:
    """Number of tokens (long) of each whole text, without tokens that a tokenizer puts around it.

    ``tokenizer`` is a byte-level ``tokenizers`` file; by default the one in the folder that TOKENIZER_DIR
    names. A NULL or empty text has no token. Strings of special tokens inside a text count as these tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        rows, found = pa.RecordBatch.from_arrays([texts], ["text"]), []
        for part in text_slices(iter([rows]), "text", keeps="token_counters"):
            counter = _counter(path)
            found += [sum(map(counter.count, pieces(whole))) for whole in text_column(part, "text").to_pylist()]
        return pa.array(found, pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``documents`` (``doc_id``, ``text``).

    Rows are counted one by one: repeated and NULL ids stay as they are, other columns are not read, and an
    empty table gives no rows. A NULL text counts as empty.
    """
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count("text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, to plan budgets before anything is encoded for training."""
    return count_tokens(read_table(spark, folder, "documents"))
