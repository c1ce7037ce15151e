"""Evaluation jobs: labelled rows, exact AUC against reference SQL and brute force."""

from __future__ import annotations

from itertools import product

from driftlens.operators.evaluation import roc_auc
from driftlens.plans import evaluation_jobs as ev
from driftlens.plans.oracles import reference_sql
from tests.helpers import assert_same_rows, duckdb_result


def brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg))
    return round(wins / (len(pos) * len(neg)), 6)


def test_daily_coupon_auc_matches_reference(spark, sf001):
    got = ev.daily_coupon_auc(spark, sf001)
    assert_same_rows(got, duckdb_result(sf001, reference_sql("coupon_auc")))


def test_auc_small_case_and_ties(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = roc_auc(df).collect()[0]
    assert (got.positives, got.negatives, got.auc) == (2, 2, 0.875)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5)], "label int, score double")
    assert roc_auc(df).collect()[0].auc is None


def test_auc_buckets_match_brute_force_per_group(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", None):
        for _ in range(300):
            s = round(rnd.random() ** 3, 2)  # skewed scores with many ties
            rows.append((g, int(rnd.random() < s), s))
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r.auc for r in roc_auc(df, by=["g"], buckets=7).collect()}
    for g in ("a", "b", None):
        expect = brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert abs(got[g] - expect) < 1e-9


def test_flipping_labels_gives_one_minus_auc(spark):
    df = spark.createDataFrame([(1, 0.3), (0, 0.2), (1, 0.8), (0, 0.9), (0, 0.3)],
                               "label int, score double")
    a = roc_auc(df).collect()[0].auc
    b = roc_auc(df.selectExpr("1 - label AS label", "score")).collect()[0].auc
    assert abs(a + b - 1.0) < 1e-6


def test_auc_scores_of_any_scale_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    odd = [0.0, -0.0, 1.0, -1.0, 1e-300, -1e-300, 5e-324, 1e300, -1e300,
           float("inf"), float("-inf"), 0.999999, 4096.0, 2.5, -2.5]
    rows = []
    for g in ("a", "b"):
        for _ in range(200):
            s = rnd.choice(odd) if rnd.random() < 0.4 else rnd.gauss(0, 1000)
            rows.append((g, int(rnd.random() < 0.5), s))
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r.auc for r in roc_auc(df, by=["g"], buckets=3).collect()}
    for g in ("a", "b"):
        expect = brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert abs(got[g] - expect) < 1e-9
