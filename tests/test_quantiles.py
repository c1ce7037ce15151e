"""Approximate quantiles stay within their stated rank error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from driftlens.plans import feature_jobs as fj
from driftlens.plans import profile_jobs as pj


def _within(values, p, got, e):
    n = len(values)
    lo, hi = math.floor((p - e) * n), math.ceil((p + e) * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_serving_quantiles_within_rank_error(spark, sf001):
    cur = spark.read.parquet(f"{sf001}/online_profile.parquet")
    got = pj.approx_quantiles(spark, sf001).collect()
    assert len(got) == 9
    for r in got:
        values = [float(x[0]) for x in cur.select(r.column).collect()
                  if x[0] is not None and not math.isnan(x[0])]
        assert _within(values, r.p, r.value, 0.01), (r.column, r.p, r.value)


def test_feature_quantiles_within_rank_error(spark, sf001):
    values = fj.day_feature_values(spark, sf001)
    present = values.where(F.col("value").isNotNull() & (F.col("value") != F.col("sentinel")))
    by_key = {}
    for r in present.collect():
        by_key.setdefault((r.dt, r.feature), []).append(r.value)
    got = fj.approx_feature_quartiles(spark, sf001).collect()
    assert len(got) == 3 * len(by_key)
    for r in got:
        assert _within(by_key[(r.dt, r.feature)], r.p, r.value, 0.001), (r.dt, r.feature, r.p)


def test_exact_profile_matches_brute_force(spark):
    import math
    import random

    import numpy as np

    from driftlens.operators.profile import numeric_profile

    rnd = random.Random(5)
    odd = [None, float("nan"), 0.0, -0.0, -3.5, 1e12, -1e12, 0.25, 0.25, 7.0]
    rows = []
    for g in ("many", "ties", "one", "empty", None):
        size = {"many": 500, "ties": 60, "one": 1, "empty": 4}.get(g, 30)
        for _ in range(size):
            if g == "empty":
                v = rnd.choice([None, float("nan")])
            elif g == "one":
                v = 42.5
            elif g == "ties":
                v = float(rnd.randint(0, 3))
            else:
                v = rnd.choice(odd) if rnd.random() < 0.3 else rnd.gauss(50, 20)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: r for r in numeric_profile(df, ["g"], stddev_places=None).collect()}
    assert set(got) == {"many", "ties", "one", "empty", None}
    for g in got:
        vals = np.array([v for gg, v in rows if gg == g and v is not None and not math.isnan(v)])
        r = got[g]
        if len(vals) == 0:
            assert (r.mean, r.stddev, r.p25, r.p50, r.p75) == (None,) * 5
            continue
        # Sums over values near +-1e12 cancel; allow the rounding of any summation order.
        slack = 1e-15 * float(np.abs(vals).max()) * len(vals)
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9, abs_tol=max(1e-9, slack))
        if len(vals) > 1:
            assert math.isclose(r.stddev, vals.std(ddof=1), rel_tol=1e-9)
        else:
            assert r.stddev is None
        for p, q in ((25, r.p25), (50, r.p50), (75, r.p75)):
            assert math.isclose(q, np.percentile(vals, p), rel_tol=1e-9, abs_tol=1e-6)


def test_discrete_quantiles_match_spark_percentile_disc(spark):
    import random

    from driftlens.operators.profile import discrete_quantiles

    rnd = random.Random(3)
    ps = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    rows = [tuple(float(rnd.randint(-5, 5)) if rnd.random() < 0.9 else None for _ in range(3))
            for _ in range(13)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for n in (1, 2, 3, 5, 8, 13):
        part = df.limit(n)
        got = {(r.column, r.p): r.value for r in discrete_quantiles(part, ["a", "b", "c"], ps).collect()}
        for col in ("a", "b", "c"):
            exprs = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})").alias(f"q{i}")
                     for i, p in enumerate(ps)]
            want = part.agg(*exprs).collect()[0]
            for i, p in enumerate(ps):
                assert got[(col, p)] == want[f"q{i}"], (n, col, p)


def test_numeric_profile_gathers_no_column_into_one_buffer(spark, sf0001):
    profile = pj.auto_numeric_profile(spark, sf0001)
    assert profile.columns == ["attribute", "q1", "q2", "q3", "mean", "stddev"]
    assert "percentile" not in profile._jdf.queryExecution().optimizedPlan().toString().lower()
