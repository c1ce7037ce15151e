"""Replaced and quiet days, strict parsing, and numbering and bucketing of uneven values."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from driftlens.functions.decode import score_vector, to_double, to_int32
from driftlens.functions.measures import order_bucket
from driftlens.functions.sql import register_sql_functions
from driftlens.operators.drift import category_shares
from driftlens.operators.ordering import number_rows
from driftlens.operators.profile import feature_profile
from driftlens.operators.text import tokenize
from driftlens.plans import feature_jobs as fj

PAIR_DAYS = ("2024-03-07", "2024-03-08")


def test_rerun_without_alerts_leaves_none(spark, sf001, tmp_path):
    out = str(tmp_path / "alerts")
    assert fj.daily_feature_drift_alerts(spark, sf001, *PAIR_DAYS, 0, 0, output=out).count() > 0
    calm = fj.daily_feature_drift_alerts(spark, sf001, *PAIR_DAYS, 1e9, 1e9, output=out)
    assert calm.count() == 0


def test_day_against_itself_has_no_alerts(spark, sf001, tmp_path):
    same = fj.daily_feature_drift_alerts(spark, sf001, PAIR_DAYS[0], PAIR_DAYS[0], output=str(tmp_path / "same"))
    assert same.count() == 0


def test_quiet_days_count_as_done_and_chosen_days_are_replaced(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "all")
    computed = []
    alerts = fj.all_pair_alerts

    def quiet(spark, root, days, *rest):
        computed.append(list(days))
        return alerts(spark, root, days).where("false")

    monkeypatch.setattr(fj, "all_pair_alerts", quiet)
    assert fj.drift_alerts_backfill(spark, sf001, output=out).count() == 0
    assert fj.drift_alerts_backfill(spark, sf001, output=out).count() == 0
    assert len(computed) == 1
    monkeypatch.setattr(fj, "all_pair_alerts", alerts)
    found = fj.drift_alerts_backfill(spark, sf001, output=out, rerun=[PAIR_DAYS[1]])
    assert {r.dt for r in found.collect()} == {PAIR_DAYS[1]}


def test_line_endings_and_suffixes_are_not_numbers(spark):
    rows = [("12", 12, 12.0), ("12\r", None, 12.0), ("12\n", None, 12.0), ("-3", -3, -3.0), ("1d", None, None),
            ("NaN", None, None), ("", None, None), ("1.5", None, 1.5)]
    got = spark.createDataFrame(rows, "t string, i int, d double").select("t", "i", to_int32("t"), "d", to_double("t"))
    for text, whole, as_int, number, as_double in got.collect():
        assert (as_int, as_double) == (whole, number), repr(text)


def test_lines_of_spaces_only_are_skipped(spark):
    lines = spark.createDataFrame([("  ",), ("  \r",), ("a b",), ("  \n",)], "value string")
    assert sorted(r.token for r in tokenize(lines).collect()) == sorted(["", "", "\r", "a", "b", "", "", "\n"])


def test_scores_must_be_numbers_in_valid_json(spark):
    rows = [('{"concatenate":[0.1,"0.2",null,"1d","NaN"]}', [0.1, 0.2, None, None, None]),
            ('{"concatenate":[0.1]} x', None), ('{"concatenate":[0.1]},{"concatenate":[0.2]}', None),
            ('{"concatenate":[0.1', None), ("", None), (None, None), ('{"other":1}', None)]
    df = spark.createDataFrame(rows, "t string, want array<double>")
    for r in df.select("t", "want", score_vector("t").alias("got")).collect():
        assert r.got == r.want, r.t
    register_sql_functions(spark)
    df.createOrReplaceTempView("score_rows")
    for r in spark.sql("select t, want, score_at(t, 1) a, score_at(t, 3) b from score_rows").collect():
        assert (r.a, r.b) == ((r.want[1], r.want[3]) if r.want else (None, None)), r.t


def test_positions_are_complete_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(400_000).select(F.rand(1).alias("x"), "id", F.repeat(F.lit("pad"), 5).alias("other"))
        got = number_rows(df, [F.col("x"), F.col("id")], partitions=40)
        low, high, distinct = got.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (low, high, distinct) == (1, 400_000, 400_000)


def test_buckets_keep_order_and_spread_values_of_any_scale(spark):
    values = [v * s for s in (1.0, -1.0) for v in (0.0, 5e-324, 1e-5, 0.25, 1.0, 3.0, 8.0, 64.5, 1e300, float("inf"))]
    for low, high in ((64.0, 128.0), (1e-6, 1e-4)):
        spread = [low + (high - low) * i / 5000 for i in range(5000)]
        buckets = [r[0] for r in spark.createDataFrame([(v,) for v in spread], "v double")
                   .select(order_bucket(F.col("v"), 4096)).collect()]
        assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 100
    rows = spark.createDataFrame([(v,) for v in values], "v double").orderBy("v").select(order_bucket(F.col("v"), 4096)).collect()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_sentinels_can_enter_the_statistics(spark):
    values = spark.createDataFrame([("f", -1.0, v) for v in (-1.0, 1.0, 3.0)], "feature string, sentinel double, value double")
    without, plain = (feature_profile(values, [], exclude_sentinel=flag).first() for flag in (True, False))
    assert (without["mean"], plain["mean"]) == (2.0, 1.0)
    assert without.missing_pct == plain.missing_pct == 33.333333


def test_missing_categories_can_stay_apart(spark):
    base = spark.createDataFrame([("f", None), ("f", "a")], "feature string, category string")
    cur = spark.createDataFrame([("f", None), ("f", "a")], "feature string, category string")

    def shares(null_safe):
        found = category_shares(base, cur, F.lit(2), F.lit(2), null_safe=null_safe)
        return sorted(((r.category, r.base_pct, r.cur_pct) for r in found.collect()), key=repr)

    assert shares(True) == [("a", 50.0, 50.0), (None, 50.0, 50.0)]
    assert shares(False) == [("a", 50.0, 50.0), (None, 50.0, None), (None, None, 50.0)]
