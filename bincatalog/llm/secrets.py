"""Secrets in texts: known key formats, and values in credential contexts that are hard to guess.

Three patterns find assignments, access keys and hex strings. Beyond them, any value that a text ties to
a credential word ("the passphrase is ...", "pwd: ...") is judged by how many guesses an attacker who
knows people's habits would need: the value is cut into common words, dates, repeats, keyboard walks and
brute-force characters so that the product of their guesses is least. Only values that stay expensive
are reported, so placeholders such as "password1" or "qwerty2020" are not.

The words are those of the scanned texts, by frequency, besides a short list of common ones. So ordinary
sentences such as "the password is required" hold no secret, in any language of the texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, text_column, text_slices
from bincatalog.work import ship_by_value

ship_by_value(__name__)

#: Kind, pattern, group to measure and the least length of that group.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["guess"]
#: A credential word and its value: up to the closing quote if it is quoted, else up to white space or a markup tag.
CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)|pwd|secret|credentials?|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth[ _-]?token|token|bearer)["']?"""
    r"""(?:\s{0,4}[^\S\r\n]*+(?:[:=]|->|\bis\b|\bwas\b)|(?<=bearer)\s)\s{0,4}[^\S\r\n]*+"""
    r"""(?:(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote)(?!\w))[^\\\r\n]){1,10000}+)(?P=quote)|["'`]?(?P<plain>(?:(?!</?[a-z][^\s<>]*>)\S)+))""",
    re.I | re.A,
)
#: Every credential word of these patterns has one of these in it.
CREDENTIAL_PARTS = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "credential", "key", "token", "bearer")
#: What may follow an unquoted value in a sentence or a list.
AFTER_VALUE = ".,;:!?)]}>\"'`"
#: Values that need at least ten to this power of guesses are secrets.
HARD_TO_GUESS = 10.0
SHORTEST = 8

#: Frequent words in passwords, most frequent first.
COMMON_WORDS = (
    "password pass admin welcome love monkey dragon master letmein login hello secret shadow sunshine princess football baseball superman batman "
    "iloveyou trustno access flower summer winter spring autumn test guest user root default changeme example sample private public server system "
    "computer internet google apple orange banana cookie coffee cheese pepper ginger tiger lion eagle horse wolf angel michael jordan daniel thomas "
    "robert charlie jessica ashley andrew george soccer hockey killer hunter ranger buster freedom whatever starwars pokemon matrix ninja money magic "
    "happy lucky blue green red black white silver gold star moon fire water earth house family friend forever baby girl boy king queen prince "
    "january february march april may june july august september october november december monday friday sunday correct battery staple"
).split()
#: Words that often follow a credential word in a sentence.
SENTENCE_WORDS = (
    "required incorrect invalid correct expired changed missing optional encrypted protected stored generated accepted rejected disabled enabled "
    "different something everything nothing probably actually usually already available important necessary recommended sensitive insensitive case "
    "mandatory unknown forgotten compromised published requested returned received created provided supplied specified configured validated verified "
    "confirmed refreshed revoked randomly automatically correctly currently temporarily permanently written included contained displayed transmitted "
    "simplicity patience practice persistence consistency preparation happiness knowledge education experience communication honesty discipline "
    "dedication hard work understanding listening curiosity confidence kindness moderation between together yesterday tomorrow impossible difficult "
    "essential confidential revealed discovered keeping finally hidden somewhere supposed considered determined associated therefore well non self "
    "known long short strong weak wrong right based only never always still being empty blank valid secure insecure leaked shared stolen unique"
).split()
WORD_COST = {word: math.log10(rank + 2) for rank, word in reversed([*enumerate([*COMMON_WORDS, *SENTENCE_WORDS])])}
#: Words of the texts that are told from chance: of this many letters and in this many documents at least.
WORD = re.compile(r"(?<!\w)[^\W\d_]++(?:[-'’][^\W\d_]+)*(?!\w)")
WORD_LETTERS, LONGEST_WORD = 5, 24
WORD_DOCUMENTS = 5
#: The most frequent words that are kept, and the words that a task counts at a time.
KNOWN_WORDS = 50_000
COUNTED_WORDS = 200_000
LEET = str.maketrans("013457@$!", "oieastasi")
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)")
#: Tries for the kind of each segment, and for a day within 120 years or a year alone.
KIND_COST, DAY_COST, YEAR_COST = math.log10(5), math.log10(365 * 120), math.log10(120)
LONGEST_REPEAT = 4


def _neighbours() -> dict[str, set[str]]:
    """Keys next to each key: in its row, and above or below at the usual offset."""
    near: dict[str, set[str]] = {key: set() for row in KEYBOARD_ROWS for key in row}
    for r, row in enumerate(KEYBOARD_ROWS):
        for c, key in enumerate(row):
            below = KEYBOARD_ROWS[r + 1] if r + 1 < len(KEYBOARD_ROWS) else ""
            for other in (*row[c + 1 : c + 2], *below[max(0, c - 1) : c + 1]):
                near[key].add(other)
                near[other].add(key)
    return near


NEAR_KEYS = _neighbours()


def character_cost(c: str) -> float:
    """log10 of the characters of its class."""
    return 1.0 if c.isdigit() else math.log10(26) if c.isascii() and c.isalpha() else math.log10(33) if c.isascii() else 2.0


def guesses(value: str, words: Mapping[str, float] = WORD_COST) -> float:
    """log10 of the guesses for the cheapest cut of a value into segments; ``words`` has those of known words.

    ``best[i]`` is the least cost of the first i characters. Each segment costs its guesses and a choice
    of kind. Repeats and keyboard walks start where their run starts, so the work is linear in the length.
    """
    lower = value.lower()
    plain, n = lower.translate(LEET), len(value)
    single = [character_cost(c) for c in value]
    dates: dict[int, list[tuple[int, float]]] = {}
    for start in range(n):
        if value[start].isdigit() and (date := DATE.match(value, start)):
            dates.setdefault(date.end(), []).append((start, YEAR_COST if date.end() - start == 4 else DAY_COST))
    best, brute = [0.0] + [math.inf] * n, [math.inf] * (n + 1)
    walk, repeat = 0, [0] * (LONGEST_REPEAT + 1)
    for end in range(1, n + 1):
        i = end - 1
        brute[end] = min(brute[i], best[i] + KIND_COST) + single[i]
        costs = [brute[end]]
        for size in range(3, min(LONGEST_WORD, end) + 1):
            for text, extra in ((lower, 0.0), (plain, 0.3)):
                if (cost := words.get(text[end - size : end])) is not None:
                    changed = value[end - size : end] != lower[end - size : end]
                    costs.append(best[end - size] + KIND_COST + cost + extra + 0.3 * changed)
        costs += [best[start] + KIND_COST + cost for start, cost in dates.get(end, ())]
        if i and lower[i] not in NEAR_KEYS.get(lower[i - 1], ()):
            walk = i
        if end - walk >= 3:
            costs.append(best[walk] + KIND_COST + math.log10(len(NEAR_KEYS)) + 0.3 * (end - walk))
        for period in range(1, LONGEST_REPEAT + 1):
            if i < period or value[i] != value[i - period]:
                repeat[period] = max(0, end - period)
            if end - repeat[period] >= max(3, 2 * period):
                start = repeat[period]
                costs.append(best[start] + KIND_COST + sum(single[start : start + period]) + math.log10((end - start) / period))
        best[end] = min(costs)
    return best[n]


def may_name_credentials(text: str) -> bool:
    """False if a text has no credential word. Most have none, and this is much quicker than to search for values."""
    lower = text.lower()
    return any(part in lower for part in CREDENTIAL_PARTS)


def secret_spans(text: str, words: Mapping[str, float] = WORD_COST) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, guesses)`` by start, then kind; offsets are in code points.

    ``guesses`` (log10) is there for values in credential contexts. A value that a pattern has found
    whole is not reported again as ``guess``.
    """
    spans, named = [], may_name_credentials(text)
    for kind, pattern, group, least in PATTERNS:
        for m in pattern.finditer(text) if named or kind != "assign" else ():
            if m.end(group) - m.start(group) >= least:
                spans.append((kind, m.start(), m.end(), guesses(m[group], words) if kind == "assign" else None))
    covered = sorted((start, end) for _, start, end, _ in spans)
    reach = list(accumulate((end for _, end in covered), max))
    for m in CONTEXT.finditer(text) if named else ():
        group = "quoted" if m["quote"] else "plain"
        start, value = m.start(group), m[group] if m["quote"] else m[group].rstrip(AFTER_VALUE)
        end = start + len(value)
        found = (k := bisect_left(covered, (start + 1,))) and reach[k - 1] >= end
        if len(value) >= SHORTEST and not found and (cost := guesses(value, words)) >= HARD_TO_GUESS:
            spans.append(("guess", start, end, cost))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def word_costs(documents: DataFrame) -> dict[str, float]:
    """``WORD_COST`` and the costs of the most frequent words in ``text``.

    Values of credentials are not counted, so a password that many documents repeat does not become a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in text_slices(batches, "text"):
            for text in text_column(batch, "text").to_pylist():
                rest = CONTEXT.sub(" ", text) if may_name_credentials(text) else text
                counts.update({w for w in set(WORD.findall(rest.lower())) if WORD_LETTERS <= len(w) <= LONGEST_WORD})
            if len(counts) > COUNTED_WORDS:
                yield counted()
        yield counted()

    words = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= WORD_DOCUMENTS)
    found = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    return {row["word"]: math.log10(rank + 2) for rank, row in enumerate(found)} | WORD_COST


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets`` of every document, each secret with ``kind, start, end, guesses``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read. NULL and empty texts have
    no secrets. Repeated rows are scanned each. The texts are read twice, first for their words.
    """
    words = documents.sparkSession.sparkContext.broadcast(word_costs(documents))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "guesses"), s, strict=True)) for s in secret_spans(t, words.value)] for t in text_column(batch, "text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long, guesses: double>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a checksum of the pattern spans, and all spans of secrets in all ``documents``."""

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    found = find_secrets(read_table(spark, folder, "documents"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("guess").alias("n_guess"),
    )
