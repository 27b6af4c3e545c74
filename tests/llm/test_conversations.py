from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from bincatalog.llm.conversations import Repair, conversation_repairs, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")
COLUMNS = "conv_id long, turn long, role string, text string, place string, edit string"


def cheapest(turns, most_inserted=2):
    """The best of all edits of (initial, fault) turns: least cost, then first audit, with the roles left."""
    runs = [list(r) for n in range(most_inserted + 1) for r in product("ua", repeat=n)]
    states = {("", ""): 0}  # (roles, audit) -> cost
    for i in range(len(turns) + 1):
        states = {(roles + "".join(r), audit + "I" * len(r)): cost + 2 * len(r) for (roles, audit), cost in states.items() for r in runs if BEGINNING.fullmatch(roles + "".join(r))}
        if i < len(turns):
            initial, fault = turns[i]
            extra, after = int(fault == "truncated"), {}
            for (roles, audit), cost in states.items():
                after[roles, audit + "D"] = cost + 3
                if fault not in ("blank", "duplicate"):
                    after[roles + initial, audit + "K"] = cost + extra
                    after |= {(roles + r, audit + "R"): cost + extra + 2 for r in "ua"}
            states = after
    return min((cost, audit, roles) for (roles, audit), cost in states.items() if SOUND.fullmatch(roles))


def test_the_parse_finds_the_cheapest_of_all_repairs():
    chance = random.Random(3)
    for _ in range(250):
        turns = [(chance.choice("suuaat"), chance.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(chance.randint(0, 4))]
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.result() == cheapest(turns)[:2], turns


def expected(rows):
    """Reports and repaired conversations, with plain loops."""
    grouped, found = defaultdict(list), {}
    for conv_id, turn, role, text, *_ in rows:
        grouped[conv_id].append((turn, role or " ", text or " "))
    for conv_id, own in grouped.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))
        seen, turns = set(), []
        for _, role, text in own:
            body = text.strip(" \t\n\v\f\r")
            turns.append((role[0], "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None))
            seen.add((role, text))
        cost, audit, roles = cheapest(turns)
        left, lines, out = iter(own), [], iter(roles)
        for edit in audit:
            role = {"u": "user", "a": "assistant"}.get(next(out)) if edit in "IR" else None
            if edit == "I":
                lines.append(f"{role}:")
                continue
            _, old, text = next(left)
            if edit != "D":
                lines.append(f"{role or old}:{text}")
                if edit == "K":
                    next(out)
        numbers = {t for t, _, _ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        found[conv_id] = (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def test_reports_and_digests_match_plain_loops(spark):
    chance, rows = random.Random(8), []
    # Turns made up for the test, many of them damaged on purpose.
    texts = ["Hello there.", "Why?", "cut off in the", "", None, " \n", "Yes!  ", "é 日本."]
    for conv_id in [None, *range(150)]:
        for _ in range(chance.randint(1, 4)):
            rows.append((conv_id, chance.choice([None, 0, 1, 2, 3, 7]), chance.choice(["user", "assistant", "system", "tool", None]), chance.choice(texts), "x", "y"))
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repairs(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == expected(rows)


def test_a_long_conversation_and_an_empty_table(spark):
    # A made-up conversation in which the user asks and nobody answers.
    rows = [(1, n, "user", f"Question {n}?", None, None) for n in range(30_000)]
    repaired, report = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    assert report.select("cost", "audit").first() == (30_000, "KR" * 15_000)
    assert repaired.where("edit = 'R' and role = 'assistant' and text = concat('Question ', place, '?') and place % 2 = 1").count() == 15_000
    assert conversation_repairs(spark.createDataFrame([], COLUMNS)).collect() == []
