"""Restartable jobs: partial runs resume, finished days are skipped, streams resume."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from driftlens.plans import evaluation_jobs as ev
from driftlens.plans import feature_jobs as fj
from driftlens.plans.io import write_partitions, written_values
from driftlens.plans.oracles import reference_sql
from driftlens.operators.evaluation import auc_per_key
from driftlens.streaming import jobs as sj
from tests.helpers import assert_same_rows, duckdb_result


def _files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_auc_backfill_resumes_after_a_partial_run(spark, sf001, tmp_path):
    out = str(tmp_path / "auc")
    first = ["2024-03-01", "2024-03-02", "2024-03-03"]
    # A run stopped after committing its first group of days.
    rows = ev.all_days_labelled_scores(spark, sf001, first)
    expected = spark.createDataFrame([(d,) for d in first], "dt string")
    write_partitions(auc_per_key(expected, rows, ["dt"]), out, ["dt"])
    assert written_values(spark, out, "dt") == set(first)
    before = _files(out)
    got = ev.daily_auc_backfill(spark, sf001, output=out, days_per_run=10)
    assert_same_rows(got, duckdb_result(sf001, reference_sql("daily_coupon_auc_all_days")))
    after = _files(out)
    kept = [p for p in before if "dt=2024-03-01" in p]
    assert kept and all(after.get(p) == before[p] for p in kept)


def test_backfill_day_equals_single_pair_job(spark, sf001, tmp_path):
    pair = fj.daily_feature_drift_alerts(spark, sf001, "2024-03-07", "2024-03-08",
                                         output=str(tmp_path / "pair"))
    day = fj.drift_alerts_backfill(spark, sf001, output=str(tmp_path / "all")) \
        .where(F.col("dt") == "2024-03-08").drop("dt")
    assert sorted(map(tuple, pair.collect())) == sorted(map(tuple, day.collect()))


def test_stream_restart_keeps_results(spark, sf001, tmp_path):
    out = str(tmp_path / "labels")
    first = sorted(map(tuple, sj.label_join_stream(spark, sf001, output=out).collect()))
    second = sorted(map(tuple, sj.label_join_stream(spark, sf001, output=out).collect()))
    assert first == second
    assert_same_rows(sj.label_join_stream(spark, sf001, output=out),
                     duckdb_result(sf001, reference_sql("offer_label_counts")))


def test_stream_profile_matches_batch_profile(spark, sf001, tmp_path):
    streamed = sj.feature_profile_stream(spark, sf001, output=str(tmp_path / "prof"),
                                         max_files_per_trigger=1)
    assert_same_rows(streamed, duckdb_result(sf001, reference_sql("streamed_feature_profile")))
