"""The as-of join and the jobs built on it, on small tables made here and against reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from driftlens.operators.asof import latest_earlier
from driftlens.plans.consistency_jobs import scored_vs_served_features
from driftlens.plans.oracles import reference_sql
from tests.helpers import assert_same_rows, duckdb_result


def test_matches_come_from_any_earlier_stretch(spark):
    rng = random.Random(1)
    left = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(60)])) for i in range(300)]
    right = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(0, 60, 7)]), n) for n in range(40)]
    asked = spark.createDataFrame(left, "id int, k int, at int")
    known = spark.createDataFrame(right, "k int, at int, n int")
    got = latest_earlier(asked, known, ["k"], "at", tie=["n"], stretch=lambda at: F.floor(at / 10)).collect()
    assert len(got) == len(left)
    for r in got:
        fits = [(at, n) for k, at, n in right if k == r.k and None not in (at, r.at) and at <= r.at]
        assert (r.found and (r.found.at, r.found.n)) == max(fits, default=None)


def test_busy_user_is_spread_over_stretches(spark):
    """One user with all requests of a month: no window partition holds more than an hour of them."""
    start = dt.datetime(2024, 3, 1)
    asked = spark.range(30 * 24 * 4).select(F.lit(7).alias("k"), (F.lit(start) + F.make_dt_interval(mins=F.col("id") * 15)).alias("at"))
    known = spark.createDataFrame([(7, start + dt.timedelta(minutes=5), "a")], "k int, at timestamp, v string")
    got = latest_earlier(asked, known, ["k"], "at")
    assert got.where("found.v = 'a'").count() == 30 * 24 * 4 - 1
    assert "_stretch" in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_served_features_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(scored_vs_served_features(spark, root), duckdb_result(root, reference_sql("served_feature_mismatches")))


def test_missing_values_and_repeats(spark, tmp_path):
    """Sentinel, empty text and NaN are missing; a repeated request counts once; a later serving row does not."""
    t = dt.datetime(2024, 3, 1, 12)
    texts = ["age:30,order_num:-1,avg_amount:2.5", "age:,order_num:4,avg_amount:2.5", "age:31,order_num:4,avg_amount:1", "age:1,order_num:1,avg_amount:1"]
    log = [(i, user, t, {"predict_value_feature": text}) for i, (user, text) in enumerate(zip([1, 1, 1, 2], texts))]
    spark.createDataFrame([*log, log[0]], "log_id long, user_id long, logged_at timestamp, param map<string,string>").write.parquet(f"{tmp_path}/model_log.parquet")
    served = [(1, 1, 30, 9, 2.5, t - dt.timedelta(days=9)), (3, 1, 30, 4, float("nan"), t), (2, 1, 30, 5, 2.5, t), (4, 1, 0, 0, 0.0, t + dt.timedelta(seconds=1))]
    spark.createDataFrame(served, "serve_id long, uid long, user_age long, orders_cnt long, avg_amt double, served_at timestamp") \
        .write.parquet(f"{tmp_path}/online_profile.parquet")
    slots = [(i, f, -1.0, True) for i, f in enumerate(["age", "order_num", "avg_amount"])]
    spark.createDataFrame(slots, "slot int, feature string, sentinel double, monitored boolean").write.parquet(f"{tmp_path}/feature_slots.parquet")
    got = {r.feature: tuple(r)[2:] for r in scored_vs_served_features(spark, str(tmp_path)).collect()}
    assert got == {"age": (4, 1, 1, 1), "order_num": (4, 1, 1, 0), "avg_amount": (4, 1, 3, 0)}
