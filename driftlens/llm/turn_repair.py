"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  Every turn is kept (K), given the other role (R) or deleted
(D), and turns with an empty text may be inserted (I).  :data:`COSTS` says what
that costs; blank and repeated turns must go.

Turns that share role and fault behave alike.  A conversation is therefore read
as runs of equal symbols, and a run of any length is crossed with a few min-plus
products, as the powers of each symbol's cost matrix are remembered.  The costs
to the end are computed backwards; the edits are then read off forwards.

Turns are dealt out in sorted ranges.  Of a conversation that spans several, each
range adds its own cost matrix, and only those matrices meet.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.llm.common import WORD_SPACE, saved

#: What an edit costs.  A truncated turn that stays adds ``truncated``.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2, "truncated": 1}

#: What came last in the repaired conversation.
START, SYSTEM, USER, ASSISTANT = range(4)

#: Where a user or assistant turn leads that may be chosen freely.
NEXT = (USER, USER, ASSISTANT, USER)

#: Where a turn leads that keeps its role, by the role's initial.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: Fault of a turn.  The first that applies counts.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

#: Cost of closing the conversation from each state.
CLOSE = np.array([0, 2 * COSTS["I"], COSTS["I"], 0])

#: Most turns of a run whose costs are kept one by one.
STRETCH = 1024


@functools.cache
def choices(initial: str, fault: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn, least letter first: ``letter, cost, turns passed, next state``."""
    found = [("D", COSTS["D"], 1, state), ("I", COSTS["I"], 0, NEXT[state])]
    if fault <= TRUNCATED:
        stays = COSTS["truncated"] * (fault == TRUNCATED)
        if state in KEPT.get(initial, {}):
            found.append(("K", COSTS["K"] + stays, 1, KEPT[initial][state]))
        found.append(("R", COSTS["R"] + stays, 1, NEXT[state]))
    return found


@functools.cache
def crossing(symbol: tuple[str, int], power: int) -> np.ndarray:
    """Least costs of passing ``2 ** power`` turns of one symbol, from state to state."""
    if power:
        half = crossing(symbol, power - 1)
        return joined(half, half)
    costs = np.full((4, 4), 1 << 40)
    for start in range(4):
        state, spent = start, 0
        for _ in range(4):   # more insertions at one place only lead round in a circle
            for _, cost, passed, after in choices(*symbol, state):
                if passed:
                    costs[start, after] = min(costs[start, after], spent + cost)
            state, spent = NEXT[state], spent + COSTS["I"]
    return costs


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Min-plus product: the costs of two stretches one after the other."""
    return (first[:, :, None] + second[None]).min(1)


def before(symbol: tuple[str, int], length: int, rest: np.ndarray) -> np.ndarray:
    """Costs to the end before a run, from the costs ``rest`` after it (a vector or a matrix)."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            costs = crossing(symbol, power)
            rest = joined(costs, rest) if rest.ndim == 2 else (costs + rest).min(1)
    return rest


def edits(runs: list[tuple[str, int, int]], rest: np.ndarray, state: int) -> tuple[str, int]:
    """The cheapest edits of ``runs`` (initial, fault, length), the least text of several, and the state after them."""
    runs = [(run[:2], min(STRETCH, run[2] - at)) for run in runs for at in range(0, run[2], STRETCH)]
    after = [rest]
    for symbol, length in reversed(runs):
        after.append(before(symbol, length, after[-1]))
    letters = []
    for (symbol, left), rest in zip(runs, after[-2::-1]):
        costs = [rest]
        for _ in range(left):
            costs.append(before(symbol, 1, costs[-1]))
        while left:
            letter, _, passed, state = next(c for c in choices(*symbol, state) if c[1] + costs[left - c[2]][c[3]] == costs[left][state])
            left -= passed
            letters.append(letter)
    return "".join(letters), state


def closing(state: int) -> str:
    """Insertions that end the conversation."""
    return "I" * int(CLOSE[state] // COSTS["I"])


FACTS = "blank long, duplicate long, truncated long, illegal long, turns long, low long, high long"
PIECE = f"conv_id long, part int, {FACTS}, cost long, audit string, first string, last string, runs array<struct<initial:string,fault:int,length:long>>, costs array<long>"


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns used, with those that settle the order of turns with the same number."""
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    return turns.select("conv_id", "turn", filled("role"), filled("text")).withColumns({
        "head": F.left("text", F.lit(32)), "digest": F.sha2("text", 256)})


ORDER = ["turn", "role", "head", "digest"]


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its role's initial and its fault."""
    last = F.right(F.rtrim("text", F.lit(WORD_SPACE)), F.lit(1))
    slim = _ordered(turns).withColumn("last", last).drop("text")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("last") == "", BLANK).when(nth > 1, DUPLICATE) \
        .when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return slim.select("conv_id", *ORDER, F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted range, with its edits if all of it is here.

    The first and the last conversation may go on in a neighbouring range.
    Their runs and cost matrix are returned instead.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), *((n, pa.int64()) for n in (
        "blank", "duplicate", "truncated", "illegal", "turns", "low", "high", "cost")), ("audit", pa.string()),
        ("first", pa.string()), ("last", pa.string()),
        ("runs", pa.list_(pa.struct([("initial", pa.string()), ("fault", pa.int32()), ("length", pa.int64())]))),
        ("costs", pa.list_(pa.int64()))])
    rows, open_piece = [], None

    def closed(piece: dict, edge: bool) -> dict:
        runs = piece["runs"]
        if edge:
            costs = np.where(np.eye(4, dtype=bool), 0, 1 << 40)
            for initial, fault, length in reversed(runs):
                costs = before((initial, fault), length, costs)
            return piece | {"costs": costs.ravel().tolist(), "runs": [dict(zip(("initial", "fault", "length"), r)) for r in runs]}
        audit, state = edits(runs, CLOSE, START)
        cost = CLOSE
        for initial, fault, length in reversed(runs):
            cost = before((initial, fault), length, cost)
        return piece | {"audit": audit + closing(state), "cost": int(cost[START]), "runs": None}

    first = True
    for batch in batches:
        for part, conv, turn, initial, fault in zip(*(batch.column(n).to_pylist() for n in ("part", "conv_id", "turn", "initial", "fault"))):
            if open_piece is None or conv != open_piece["conv_id"]:
                if open_piece is not None:
                    rows.append(closed(open_piece, first))
                    first = False
                open_piece = dict.fromkeys(schema.names) | dict(
                    conv_id=conv, part=part, blank=0, duplicate=0, truncated=0, illegal=0, turns=0, first=initial, last=None, runs=[])
            piece = open_piece
            if fault:
                piece[("truncated", "duplicate", "blank")[fault - 1]] += 1
            if piece["last"] is not None and piece["last"] + initial not in ("su", "ua", "au"):
                piece["illegal"] += 1
            if turn is not None and turn != piece["high"]:
                piece["low"] = turn if piece["low"] is None else piece["low"]
                piece["high"], piece["turns"] = turn, piece["turns"] + 1
            runs, piece["last"] = piece["runs"], initial
            if runs and runs[-1][:2] == (initial, fault):
                runs[-1] = (initial, fault, runs[-1][2] + 1)
            else:
                runs.append((initial, fault, 1))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if open_piece is not None:
        yield pa.RecordBatch.from_pylist([*rows, closed(open_piece, True)], schema)


def _rests(pieces):
    """Costs to the end after each of a conversation's pieces, in order."""
    rest, rests = CLOSE, []
    for piece in reversed(pieces):
        rests.append((piece.part, rest.tolist()))
        rest = (np.array(piece.costs).reshape(4, 4) + rest).min(1)
    illegal = sum(a.last + b.first not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
    return int(rest[START]), illegal, rests


def _edits_from_each_state(runs, rest):
    return [edits([tuple(r) for r in runs], np.array(rest), state) for state in range(4)]


def _audit(pieces):
    """The edits of a whole conversation: each piece continues from the state that the one before it reached."""
    state, letters = START, []
    for piece in pieces:
        letters.append(piece.ways[state].audit)
        state = piece.ways[state].state
    return "".join(letters) + closing(state)


def _gathered(rows: DataFrame, *columns: str) -> DataFrame:
    """The pieces of each conversation in order, at most one for each range."""
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", *columns))).alias("pieces"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Output: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    ``audit`` has the letters of the edits in order; of equally cheap ones the
    least text wins.  ``gaps`` counts numbers missing between the first and the
    last turn, ``illegal`` neighbouring turns whose roles do not follow each other.

    Turns are ordered by ``turn`` (NULL first), then role, then text, whose first
    32 characters and digest decide.  NULL roles and texts count as one blank.
    Repeated rows are repeated turns, other columns are ignored, and an empty
    table gives an empty result.  Texts of any length are reduced to a digest
    before they are shuffled; one task holds a sorted range of turns.
    """
    ranges = saved(_marked(turns), "turn-faults").repartitionByRange("conv_id", "turn") \
        .sortWithinPartitions("conv_id", *ORDER)
    pieces = saved(ranges.select(F.spark_partition_id().alias("part"), "conv_id", "turn", "initial", "fault")
                   .mapInArrow(_pieces, PIECE), "turn-repairs")
    cut = pieces.where("audit is null")
    rests_of = F.udf(_rests, "struct<cost:long,illegal:long,rests:array<struct<part:int,rest:array<long>>>>")
    ways_of, audit_of = F.udf(_edits_from_each_state, "array<struct<audit:string,state:int>>"), F.udf(_audit, "string")
    whole = _gathered(cut, "costs", "first", "last").select("conv_id", rests_of("pieces").alias("found"))
    rests = whole.select(F.col("conv_id").alias("whole_id"), F.inline("found.rests").alias("place", "rest"))
    same = F.col("conv_id").eqNullSafe(F.col("whole_id")) & (F.col("part") == F.col("place"))
    ways = cut.join(rests, same).select("conv_id", "part", ways_of("runs", "rest").alias("ways"))
    audits = _gathered(ways, "ways").select("conv_id", audit_of("pieces").alias("audit"))
    parts = pieces.drop("part", "first", "last", "runs", "costs") \
        .unionByName(whole.select("conv_id", "found.cost", "found.illegal"), allowMissingColumns=True) \
        .unionByName(audits, allowMissingColumns=True)
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "turns")]
    facts = parts.groupBy("conv_id").agg(*counts, F.min("low").alias("low"), F.max("high").alias("high"),
                                         F.max("cost").alias("cost"), F.max("audit").alias("audit"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    return facts.select("conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, edit, role, text``, places from 0.

    ``plans`` comes from :func:`repair_plans` on the same turns.  The rows of
    a conversation follow each other in one partition and in order; its texts pass through
    one by one.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, conv, state, place, out = iter(""), None, START, 0, []

        def add(letter: str, role: str, text: str) -> None:
            nonlocal state, place
            if letter == "K":
                state = KEPT[role[:1]][state]
            else:
                state = NEXT[state]
                role = "user" if state == USER else "assistant"
            out.append(dict(conv_id=conv, place=place, edit=letter, role=role, text=text))
            place += 1

        for batch in batches:
            for number, role, text, audit in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    for letter in letters:
                        add(letter, "", "")
                    letters, conv, state, place = iter(audit), number, START, 0
                    continue
                while (letter := next(letters)) == "I":
                    add(letter, "", "")
                if letter != "D":
                    add(letter, role, text)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        for letter in letters:
            add(letter, "", "")
        yield pa.RecordBatch.from_pylist(out, schema)

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(replay, "conv_id long, place long, edit string, role string, text string")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, which arrive in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    conv, digest = None, None
    for batch in batches:
        done = []
        for number, place, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append(dict(conv_id=conv, repaired_sha256=digest.hexdigest()))
                conv, digest = number, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([dict(conv_id=conv, repaired_sha256=digest.hexdigest())], schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` for every ``conv_id`` in ``conversations``, with a digest of the repaired turns.

    A conversation without turns needs no edits; its counts are 0.
    """
    plans = saved(repair_plans(turns), "repair-plans")
    digests = repaired_turns(turns, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    rows = conversations.select("conv_id").distinct().unionByName(plans, allowMissingColumns=True) \
        .unionByName(digests, allowMissingColumns=True)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return rows.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
