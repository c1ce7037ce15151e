from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from driftlens.llm import turn_repair
from driftlens.llm.turn_repair import repair_plans, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """All edits tried on (role, fault) rows: least cost, then least letters, then the repaired turns."""
    best = {(0, ""): (0, "", [])}   # (rows passed, roles) -> cost, letters, turns; insertions never exceed two in a row
    found = []
    stack = [(0, 0, "", "", ())]
    limit = 3 * len(rows) + 1
    while stack:
        i, cost, letters, roles, turns = stack.pop()
        if cost > limit or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, letters, turns))
        if not letters.endswith("III"):
            for role in ("user", "assistant"):
                stack.append((i, cost + 2, letters + "I", roles + role[0], (*turns, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            stack.append((i + 1, cost + 3, letters + "D", roles, turns))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] in ("s", "u", "a"):
                    stack.append((i + 1, cost + extra, letters + "K", roles + role[0], (*turns, (role, text))))
                for other in ("user", "assistant"):
                    stack.append((i + 1, cost + 2 + extra, letters + "R", roles + other[0], (*turns, (other, text))))
    return min(found)


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in conversations.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "sound" if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, repaired = cheapest([(t[2], t[3], f) for t, f in zip(turns, faults)])
        known = {t[1] for t in turns if t[0]}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
    return out


# Chat turns made up for this test.
ODD = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello"), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
       (2, None, "user", None), (2, 3, None, "who."), (3, 0, "assistant", "  \t"), (4, None, "user", "a?"), (4, None, "assistant", "b."),
       (4, 7, "tool", "x"), (5, 0, "user", "u. \n"), (5, 1, "user", "v."), (5, 2, "user", "w"), (5, 2, "system", "s."), (6, 0, "", "no role."),
       (None, 0, "user", "long " * 50_000 + "."), (None, 1, "assistant", "é\U0001f600.")]


def reports(df):
    return {r.conv_id: tuple(r)[1:] for r in df.collect()}


def test_edits_are_the_cheapest(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ODD], TURNS)
    ids = spark.createDataFrame([(9,), (1,), (1,)], "conv_id long")
    got = reports(repair_report(turns, ids))
    assert got.pop(9) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected(ODD)


@pytest.mark.parametrize("ranges", [1, 7])
def test_random_conversations_over_many_ranges(spark, ranges):
    import random
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["system", "user", "user", "assistant", "x"]), rng.choice(["a.", "b", "", "c!", f"{t}."]))
            for c in range(40) for t in range(rng.randrange(6))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges * 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
        assert reports(repair_report(turns, turns)) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_runs_are_crossed_at_once(spark, monkeypatch):
    """A conversation of 5,000 user turns over many ranges: each gets an answer or every other one changes its role."""
    turns = spark.range(5000).selectExpr("1L conv_id", "id turn", "'user' role", "concat(id, '.') text", "'x' audit")
    plan = repair_plans(turns).first()
    assert plan.cost == 5000 and len(plan.audit) == 5000 and {*plan.audit} == {"K", "R"}
    short, state = turn_repair.edits([("u", 0, 3000)], turn_repair.CLOSE, 0)
    monkeypatch.setattr(turn_repair, "STRETCH", 7)
    assert turn_repair.edits([("u", 0, 3000)], turn_repair.CLOSE, 0) == (short, state)


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ODD], TURNS)
    rows = repaired_turns(turns, repair_plans(turns)).where("conv_id = 5").orderBy("place").collect()
    assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows))


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_report(turns, turns).count() == 0
