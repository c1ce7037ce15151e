from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from driftlens.llm import exact_dedup
from driftlens.llm.hash_filter import hash_filter, holds
from tests.llm.helpers import documents

SPACES = {ord(c): None for c in " \t\n\x0b\f\r"}


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(SPACES)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for text, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(m[3], best[3], len(members), m == best, digest) for m in members]
    return sorted(out, key=repr)


def test_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n\x0b\f\r", None), (4, "a b", "x"), (5, "ab", "x"), (6, "A b", "x"),
            (7, "a\u00a0b", "x"), (8, "ab ", "y"), (9, "long " * 50_000, "y"), (10, "long" * 50_000, "y"),
            (None, "ab\u00e9", "z"), (12, "ab\u00e9", "z")]
    got = sorted(map(tuple, exact_dedup.exact_groups(documents(spark, rows)).collect()), key=repr)
    assert got == expected(rows)


def test_repeated_rows_leave_one(spark):
    rows = [(1, "same", "a")] * 40 + [(2, "other", "b")]
    docs = documents(spark, rows).repartition(5)
    got = exact_dedup.exact_groups(docs).collect()
    assert len(got) == 41
    assert sum(r.kept for r in got) == 2
    assert exact_dedup.drop_exact_copies(docs).count() == 2


def test_dropping_copies_keeps_columns_of_any_name(spark):
    rows = [(1, "a b", 1, "p"), (2, "ab", 2, "q"), (3, "c", 3, "r")]
    docs = documents(spark, rows, "hash int, digest string").repartition(3)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_dropping_copies_runs_one_python_step_for_each_kind_of_rows(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "ab", "x"), (3, "c", "y")])
    plan = exact_dedup.drop_exact_copies(docs)._jdf.queryExecution().sparkPlan().toString()
    unique, repeated = 1, 1
    assert plan.count("ArrowEvalPython ") == unique + repeated, plan


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_groups(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0


def test_full_filter_changes_nothing(spark):
    rows = [(i, f"text {i % 700}", "s") for i in range(3000)]
    docs = documents(spark, rows)
    got = sorted(map(tuple, exact_dedup.exact_groups(docs, max_filter_bytes=64).collect()), key=repr)
    assert got == expected(rows)


def test_filter_holds_every_repeated_hash_and_few_others(spark):
    import numpy as np
    single, double = range(0, 40_000, 2), range(1, 4_000, 2)
    values = [v * 0x9E3779B97F4A7C1 % (1 << 62) for v in [*single, *double, *double]]
    df = spark.createDataFrame([(v,) for v in values], "h long").repartition(7)
    packed = hash_filter(df, "h", repeated=True)
    found = holds(packed, np.array(values, np.uint64))
    assert found[len(single):].all()
    assert found[:len(single)].mean() < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_plain_grouping(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, exact_dedup.exact_duplicate_groups(spark, root).collect()), key=repr)
    assert got == expected(rows)
