"""Daily AUC at the close of a day and after late outcomes."""

from __future__ import annotations

import os

import pytest

from driftlens.functions.decode import score_vector
from driftlens.plans import evaluation_jobs
from driftlens.plans.evaluation_jobs import auc_revisions_after_late_outcomes
from driftlens.plans.oracles import reference_sql
from tests.helpers import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_and_final_figures(spark, data_dir, tmp_path, folder):
    root, out = f"{data_dir}/{folder}", f"{tmp_path}/out"
    got = auc_revisions_after_late_outcomes(spark, root, output=out)
    final = reference_sql("daily_coupon_auc_all_days")
    known = "FROM redemptions WHERE fin = 1"
    assert known in final
    first = final.replace(known, known + " AND CAST(recorded_at AS DATE) <= CAST(dt AS DATE)")
    assert_same_rows(got.selectExpr("dt", "final_positives positives", "final_auc auc"), duckdb_result(root, final).drop(columns="negatives"))
    assert_same_rows(got.selectExpr("dt", "first_positives positives", "first_auc auc"), duckdb_result(root, first).drop(columns="negatives"))
    rows = got.collect()
    assert all(r.revised == (r.final_positives > r.first_positives) for r in rows) and any(r.revised for r in rows)
    files = {f: os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(out) for f in names if f.endswith(".parquet")}
    again = auc_revisions_after_late_outcomes(spark, root, output=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert files == {f: os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(out) for f in names if f.endswith(".parquet")}


def test_log_is_decoded_once(spark, data_dir, tmp_path, monkeypatch):
    read, scored = [], evaluation_jobs.all_days_labelled_scores
    monkeypatch.setattr(evaluation_jobs, "all_days_labelled_scores", lambda *a, **k: read.append(a) or scored(*a, **k))
    got = auc_revisions_after_late_outcomes(spark, f"{data_dir}/sf0.01", output=f"{tmp_path}/out")
    assert any(r.revised for r in got.collect()) and len(read) == 1
    texts = spark.createDataFrame([('{"concatenate":[0.5,"0.25"]}',), ('{"concatenate":[0.5]} x',)], "text string")
    vectors = texts.select(score_vector("text").alias("scores"))
    assert [r.scores for r in vectors.collect()] == [[0.5, 0.25], None]
    assert vectors._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
