"""Repairs damaged conversations at the least cost, so that their roles follow the chat grammar again.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn::

    conversation -> (nothing) | answered        asked -> "u" | system "u" | answered "u"
    answered     -> asked "a"                   system -> "s"

A generalised LR parse follows every repair at once: it may keep, rerole or delete each turn and insert empty
ones anywhere. With this grammar every stack is a single symbol, so stacks with equal tops are equal, and the
graph-structured stack merges them into the one with the least (cost, audit). At most four stacks are left
after each turn, linked to those before it; the links give the repair once the conversation ends.

Turns pass through the tasks in order and one at a time. What a task keeps of a conversation are its links,
which are about as large as the audit that it returns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bincatalog.llm.batches import bound_batches, stored
from bincatalog.work import ship_by_value

ship_by_value(__name__)

#: Role initials that may follow each stack top: nothing yet, a system turn, a question, an answer.
SHIFTS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
#: Tops with which a conversation may end.
ACCEPTS = ("", "a")
#: Roles that the parse may write itself.
WRITABLE = {"u": "user", "a": "assistant"}
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: More inserted turns in a row than this lead back to a top that fewer would reach.
MOST_INSERTED = 2
SPACE = r"[\x20\x09-\x0D]"
FAULTS = ("blank", "duplicate", "truncated")
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _inserted(top: str) -> Iterator[tuple[str, str]]:
    """The tops after none, one or more inserted turns, with the edits."""
    for n in range(MOST_INSERTED + 1):
        yield "I" * n, top
        top = next(role for role in SHIFTS[top] if role in WRITABLE)


@lru_cache(maxsize=None)
def advance(stacks: tuple[tuple[str, int], ...], initial: str, fault: str | None) -> tuple[tuple, int, dict[str, tuple[str, str]]]:
    """The stacks after one more turn, what they cost at least, and the (edits, earlier top) behind each.

    ``stacks`` are (top, cost above the least) in ascending order of their audits. Every audit ends with the
    edit of the last turn, so none is the start of another, and audits compare like (order, new edits).
    """
    found: dict[str, tuple[tuple[int, int, str], str]] = {}
    for order, (start, cost) in enumerate(stacks):
        for edits, top in _inserted(start):
            before = cost + INSERT_COST * len(edits)
            ways = [("D", top, DELETE_COST)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                ways += [("K", role, extra) for role in SHIFTS[top] if role == initial]
                ways += [("R", role, extra + RETYPE_COST) for role in SHIFTS[top] if role in WRITABLE]
            for edit, reached, more in ways:
                key = (before + more, order, edits + edit)
                if reached not in found or key < found[reached][0]:
                    found[reached] = key, start
    least = min(key[0] for key, _ in found.values())
    tops = sorted(found, key=lambda top: found[top][0][1:])
    return tuple((top, found[top][0][0] - least) for top in tops), least, {top: (key[2], start) for top, (key, start) in found.items()}


class Repair:
    """The parse of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.stacks: tuple[tuple[str, int], ...] = (("", 0),)
        self.cost = 0
        self.links: list[dict[str, tuple[str, str]]] = []

    def add(self, initial: str, fault: str | None) -> None:
        self.stacks, more, links = advance(self.stacks, initial, fault)
        self.cost += more
        self.links.append(links)

    def result(self) -> tuple[int, str]:
        """The least cost and, of the repairs that have it, the first audit in ASCII order."""
        ends = [(cost + INSERT_COST * len(tail), order, tail, start) for order, (start, cost) in enumerate(self.stacks) for tail, top in _inserted(start) if top in ACCEPTS]
        more, _, tail, top = min(ends)
        edits = [tail]
        for links in reversed(self.links):
            own, top = links[top]
            edits.append(own)
        return self.cost + more, "".join(reversed(edits))


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with NULL and empty values read as one space, and a digest of what was said."""
    filled = [F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(" ")).otherwise(F.col(c)).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).withColumn("said", F.sha2("text", 256))


def _faults(turns: DataFrame) -> DataFrame:
    """The turns without their texts, but with the first fault of each; of equal turns, the first one is no repetition."""
    blank, cut = ~F.col("text").rlike(f"[^{SPACE[1:]}"), ~F.col("text").rlike(rf"[.!?]{SPACE}*\z")
    light = turns.select("conv_id", "turn", "role", "said", blank.alias("blank"), cut.alias("cut"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), FAULTS[0]).when(F.col("again"), FAULTS[1]).when(F.col("cut"), FAULTS[2])
    return light.withColumn("again", again).select("conv_id", "turn", "role", "said", "again", fault.alias("fault"))


def _in_order(turns: DataFrame, *first: str, last: tuple[str, ...] = ()) -> DataFrame:
    """Each conversation in one partition, its turns in order; turns with the same number go by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "said", *last)


def _report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``: the counts of its faults, and the cost and audit of its repair."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        repair, counts, numbers, before = None, None, None, None

        def ended() -> None:
            first, last, distinct = numbers
            cost, audit = repair.result()
            found.append([last - first + 1 - distinct if distinct else 0, *(counts[f] for f in FAULTS), counts["illegal"], cost, audit])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if repair is None or conv_id != ids[-1]:
                    if repair is not None:
                        ended()
                    ids.append(conv_id)
                    repair, counts, numbers, before = Repair(), dict.fromkeys([*FAULTS, None, "illegal"], 0), (0, 0, 0), None
                repair.add(initial, fault)
                counts[fault] += 1
                counts["illegal"] += before is not None and initial not in SHIFTS.get(before, ())
                before = initial
                if turn is not None and (not numbers[2] or turn != numbers[1]):
                    numbers = (numbers[0] if numbers[2] else turn, turn, numbers[2] + 1)
            if len(ids) > 1:
                yield packed(ids[:-1], found, kind)
                ids, found = ids[-1:], []
        if repair is not None:
            ended()
            yield packed(ids, found, kind)

    def packed(ids: list, found: list[list], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, zip(*found, strict=True))], names)

    names = ["conv_id", *(field.split()[0] for field in REPORT.split(", "))]
    light = _in_order(_faults(turns), last=("again",)).select("conv_id", "turn", F.substring("role", 1, 1), "fault")
    return light.mapInArrow(parse, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of ``conversations`` (``conv_id, turn, role, text``), and a report per conversation.

    Turns are ``conv_id, place, role, text, edit``, with ``place`` from 0 and ``edit`` K (kept), R (new role) or
    I (inserted, with empty text). They lie in order of ``conv_id`` and ``place`` within one partition. The
    report has ``conv_id``, missing turn numbers (``gaps``), turns by first fault (``blank``, ``duplicate``,
    ``truncated``), neighbours that the grammar forbids (``illegal``), the ``cost`` and the ``audit``: an initial
    for each edit, D for a deleted turn. Blank and repeated turns are always deleted.

    Turns are taken by ``turn``, NULL first, and those with the same number by role and text. A NULL or empty
    role or text counts as one space. A NULL ``conv_id`` is a conversation like any other. Extra columns are not
    read, and an empty table gives empty results.
    """
    bound_batches(conversations.sparkSession)
    turns = _turns(conversations)
    report = stored(_report(turns), "conversation-repairs")
    audits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit("").alias("said"), F.lit(0).alias("part"))
    both = audits.unionByName(turns.select("conv_id", "turn", "role", "text", "said", F.lit(1).alias("part")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, top = "", 0, 0, ""
        for batch in batches:
            out = []

            def put(conv_id, role: str, text: str, edit: str) -> None:
                nonlocal place, top
                out.append((conv_id, place, role, text, edit))
                place, top = place + 1, role[:1]

            def insert(conv_id) -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    put(conv_id, next(WRITABLE[r] for r in SHIFTS[top] if r in WRITABLE), "", "I")
                    at += 1

            for conv_id, role, text, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part == 0:
                    audit, at, place, top = text, 0, 0, ""
                    insert(conv_id)
                    continue
                edit = audit[at]
                at += 1
                if edit != "D":
                    put(conv_id, role if edit == "K" else next(WRITABLE[r] for r in SHIFTS[top] if r in WRITABLE), text, edit)
                insert(conv_id)
            if out:
                ids, *others = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), *map(pa.array, others)], ["conv_id", "place", "role", "text", "edit"])

    ordered = _in_order(both, "part").select("conv_id", "role", "text", "part")
    repaired = ordered.mapInArrow(apply, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string, edit string")
    return repaired, report


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the SHA-256 of each conversation's ``role:text`` lines.

    ``repaired`` are turns as ``repair_conversations`` returns them. They are hashed as they pass, so a long
    conversation is never held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, state = [], [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if state is not None:
                        found.append(state.hexdigest())
                    ids.append(conv_id)
                    state = hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], kind), pa.array(found)], ["conv_id", "repaired_sha256"])
                ids, found = ids[-1:], []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with the digest of each repaired conversation."""
    repaired, report = repair_conversations(conversations)
    nothing_left = F.sha2(F.lit("").cast("binary"), 256)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_conv_id")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    return joined.select(*report.columns, F.coalesce("repaired_sha256", nothing_left).alias("repaired_sha256"))
