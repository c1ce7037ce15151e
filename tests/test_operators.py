"""Operators on small tables built in the tests, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftlens.functions.decode import (
    char_code_at,
    packed_number,
    packed_value,
    score_at,
    score_vector,
    to_int32,
)
from driftlens.functions.measures import (
    percent_text,
    point_diff,
    relative_change,
    round_half_even,
    symmetric_diff,
)
from driftlens.functions.sql import register_sql_functions
from driftlens.operators.drift import category_shares, categorical_drift, numeric_drift
from driftlens.operators.ordering import first_rows, number_rows
from driftlens.operators.profile import (
    discrete_quantiles,
    feature_profile,
    numeric_profile,
    share_of_total,
)
from driftlens.operators.text import tokenize, top_k, word_count
from driftlens.sources.tables import day_condition, partition_date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_packed_values_by_position(spark):
    df = spark.createDataFrame([("a:1,b:2", 1), ("a:1:9", 0), ("a:1", 3), ("a", 0), ("x:,y:2", 0),
                                (None, 0)], "s string, i int")
    got = [r.v for r in df.select(packed_value("s", F.col("i")).alias("v")).collect()]
    assert got == ["2", "1", None, None, "", None]
    nums = [r.v for r in df.select(packed_number("s", F.col("i")).alias("v")).collect()]
    assert nums == [2.0, 1.0, None, None, None, None]


def test_strict_numbers(spark):
    df = spark.createDataFrame([("1.0d",), ("NaN",), (" 29",), ("-1",), ("1e3",), ("abc",)], "s string")
    got = [r.v for r in df.select(packed_number(F.concat(F.lit("x:"), "s"), 0).alias("v")).collect()]
    assert got == [None, None, 29.0, -1.0, 1000.0, None]


def test_score_vector_decoding(spark):
    df = spark.createDataFrame([('{"concatenate":[0.1,"0.2"]}',), ('{"concatenate":[0.1,',),
                                ('{"model":"m"}',), (None,), ('{"concatenate":[null,"x",3]}',)],
                               "s string")
    vecs = [r.v for r in df.select(score_vector("s").alias("v")).collect()]
    assert vecs == [[0.1, 0.2], None, None, None, [None, None, 3.0]]
    one_vec = df.limit(1).select(score_vector("s").alias("v"))
    picks = one_vec.select(score_at("v", 1).alias("a"), score_at("v", 2).alias("b"),
                           score_at("v", -1).alias("c"),
                           score_at("v", F.lit(None).cast("int")).alias("d")).collect()[0]
    assert (picks.a, picks.b, picks.c, picks.d) == (0.2, None, None, None)


def test_char_code_at(spark):
    df = spark.createDataFrame([("ab€",), ("a",), (None,)], "s string")
    got = [r.c for r in df.select(char_code_at("s", 2).alias("c")).collect()]
    assert got == [8364.0, None, None]


def test_int32_parsing(spark):
    df = spark.createDataFrame([("7",), ("+7",), ("-7",), (" 7",), ("7.0",), ("3000000000",),
                                ("n/a",), ("",), (None,)], "s string")
    got = [r.v for r in df.select(to_int32("s").alias("v")).collect()]
    assert got == [7, 7, -7, None, None, None, None, None, None]


def test_tokens_follow_single_space_splitting(spark):
    lines = spark.createDataFrame([("a  b ",), ("",), ("  ",), ("x\ty, z",)], "value string")
    toks = [(r.pos, r.token) for r in tokenize(lines).collect()]
    assert toks == [(0, "a"), (1, ""), (2, "b"), (0, ""), (0, "x\ty,"), (1, "z")]
    counts = {r.word: r["count"] for r in word_count(lines).collect()}
    assert counts == {"a": 1, "": 2, "b": 1, "x\ty,": 1, "z": 1}


def test_top_k_keeps_duplicates(spark):
    df = spark.createDataFrame([(9,), (9,), (7,), (None,)], "v int")
    assert [(r.rank, r.value) for r in top_k(df, "v", 5).collect()] == [(1, 9), (2, 9), (3, 7)]


def test_measures_and_zero_denominators(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, -5.0), (25.0, 40.0), (None, 3.0)], "b double, c double")
    got = df.select(symmetric_diff("b", "c").alias("s"), point_diff("b", "c").alias("g"),
                    relative_change("b", "c").alias("r")).collect()
    assert got[0].s is None and got[1].s is None
    assert abs(got[2].s - 46.153846153846) < 1e-9
    assert got[3].g == 3.0 and got[3].r is None and got[0].r is None
    assert abs(got[2].r - 60.0) < 1e-12


def test_rounding_and_percent_text(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (None,)], "x double")
    got = df.select(percent_text("x").alias("t"), round_half_even(F.lit(1.0 / 256 * 100), 5).alias("s")).collect()
    assert [r.t for r in got] == ["1.01%", "0.13%", None]
    assert got[0].s == 0.39062


def test_numeric_profile_and_drift(spark):
    base = spark.createDataFrame([("f", 10.0), ("f", 20.0), ("f", 30.0), ("f", 40.0)], "k string, value double")
    cur = spark.createDataFrame([("f", 20.0), ("f", 40.0), ("f", 60.0), ("f", None)], "k string, value double")
    bp, cp = numeric_profile(base, ["k"]), numeric_profile(cur, ["k"])
    b = one(bp)
    assert (b.mean, b.stddev, b.p25, b.p50, b.p75) == (25.0, 12.909944, 17.5, 25.0, 32.5)
    c = one(cp)
    assert (c.mean, c.stddev, c.p25, c.p50, c.p75) == (40.0, 20.0, 30.0, 40.0, 50.0)
    diffs = {r.statistic: round(r.diff_pct, 6) for r in numeric_drift(bp, cp, ["k"]).collect()}
    assert diffs == {"mean": 46.153846, "stddev": 43.087621, "p25": 52.631579,
                     "p50": 46.153846, "p75": 42.424242}
    dq = {r.p: r.value for r in discrete_quantiles(base.withColumnRenamed("value", "v"), ["v"]).collect()}
    assert dq == {0.25: 10.0, 0.5: 20.0, 0.75: 30.0}


def _values(spark, rows):
    return spark.createDataFrame(rows, "dt string, feature string, sentinel double, value double")


def test_sentinels_are_missing_not_statistics(spark):
    prof = one(feature_profile(_values(spark, [("d", "f", -1.0, -1.0), ("d", "f", -1.0, 10.0),
                                                 ("d", "f", -1.0, 20.0), ("d", "f", -1.0, None)]),
                               ["dt"]))
    assert prof.n == 4 and prof.missing_pct == 25.0 and prof.mean == 15.0


def test_category_shares_null_safe(spark):
    base = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "b"), ("x", None)], "feature string, category string")
    cur = spark.createDataFrame([("x", "a"), ("x", "c"), ("x", "c"), ("x", None)], "feature string, category string")
    shares = category_shares(base, cur, F.lit(4), F.lit(4))
    got = {r.category: (r.base_pct, r.cur_pct, r.diff_points)
           for r in categorical_drift(shares).collect()}
    assert got == {"a": (50.0, 25.0, 25.0), "b": (25.0, None, 25.0), "c": (None, 50.0, 50.0),
                   None: (25.0, 25.0, 0.0)}


def test_share_of_total_sums_to_100(spark):
    df = spark.createDataFrame([(c,) for c in "aaabbc"] + [(None,)], "c string")
    rows = share_of_total(df, "c").collect()
    assert abs(sum(r.share_pct for r in rows) - 100.0) < 1e-3
    assert {r.c: r["count"] for r in rows}[None] == 1


def test_number_rows_is_global_and_exact(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    numbered = number_rows(df.repartition(5), [F.col("v").desc(), F.col("id")], partitions=4)
    got = [(r.position, r.v) for r in numbered.orderBy("position").collect()]
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted((v for _, v in got), reverse=True)
    firsts = first_rows(df, [F.col("v"), F.col("id")], 3).collect()
    assert [(r.position, r.v) for r in firsts] == [(1, 0), (2, 1), (3, 2)]


def test_day_filter_with_text_or_integer_partitions(spark):
    text = spark.createDataFrame([("2024", "01", "02", 1), ("2024", "01", "03", 2)],
                                 "year string, month string, day string, x int")
    ints = text.select(*[F.col(c).cast("int").alias(c) for c in ("year", "month", "day")], "x")
    for df in (text, ints):
        assert [r.x for r in df.where(day_condition(df, "2024-01-02")).collect()] == [1]
        assert [r.d for r in df.select(partition_date().alias("d")).collect()] == ["2024-01-02", "2024-01-03"]


def test_sql_functions_are_inlined(spark):
    register_sql_functions(spark)
    df = spark.sql("SELECT packed_value('a:1,b:2', 1) AS v, "
                   "score_at('{\"concatenate\":[0.5,\"0.25\"]}', 1) AS s")
    assert tuple(one(df)) == ("2", 0.25)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_drift_plan_prunes_days_and_stays_in_the_jvm(spark, sf001):
    from driftlens.plans.feature_jobs import feature_drift_alerts

    plan = feature_drift_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(day,07)" in plan and "EqualTo(day,08)" in plan
