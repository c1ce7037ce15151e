from __future__ import annotations

import random

from pyspark.sql import functions as F

from driftlens.llm import secret_scan
from tests.llm.helpers import documents

# All keys and tokens here are random strings made up for these tests.


def lines(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        digits = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        kind = rng.randrange(4)
        rows.append((i, (f'api token = "{digits}" used', f'file checksum = "{digits}" ok',
                         'api token = "your_secret_token_here_please" used', f'token: {digits}')[kind],
                     ("app/main.py", "app/main.py", "docs/readme.md", "tests/data.py")[kind], int(kind == 0)))
    return rows


def test_candidates_and_neighbours(spark):
    a, b, c = "A" * 20, "b1_" * 8, "x" * 19
    rows = [(1, f"{a}", "p"), (2, f'set Token = "{a}",{b}! next', "p"), (3, c, "p"), (4, None, "p"), (5, "", None),
            (6, "é" + b + " " + "z" * 200_000, None), (7, a + " " + b, "p"), (7, a + " " + b, "p")]
    docs = documents(spark, rows).withColumn("value", F.lit("clash"))
    got = sorted((r.doc_id, r.place, r.value, r.before[:2], r.after) for r in secret_scan.candidates(docs).collect())
    assert [g[:3] for g in got] == [(1, 0, a), (2, 0, a), (2, 1, b), (6, 0, b), (6, 1, "z" * 200_000),
                                    (7, 0, a), (7, 0, a), (7, 1, b), (7, 1, b)]
    assert got[1][3:] == (["=", "token"], "")
    assert got[2][3][0] == a.lower() and got[2][4] == "next"
    assert got[7][3][0] == a.lower()


def test_false_positives_are_removed(spark):
    def found(seed, count):
        docs = documents(spark, lines(seed, count), "source string, label int")
        return secret_scan.candidates(docs).join(docs.select("doc_id", "label"), "doc_id")

    model = secret_scan.train(found(1, 600))
    rows = model.judge(found(2, 400)).collect()
    assert len(rows) == 400
    assert sum(r.secret == bool(r.label) for r in rows) >= 392


def test_without_labels_or_rows(spark):
    docs = documents(spark, lines(3, 5), "source string, label int")
    none = secret_scan.candidates(docs).withColumn("label", F.lit(None).cast("int"))
    assert {r.score for r in secret_scan.scan(docs, none).collect()} == {0.5}
    assert secret_scan.scan(docs.limit(0), none).count() == 0


def test_main_path_has_no_python(spark):
    docs = documents(spark, lines(4, 40), "source string, label int")
    labelled = secret_scan.candidates(docs).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    plan = secret_scan.scan(docs, labelled)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
