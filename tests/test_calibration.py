"""Isotonic correction against its closed form: the greatest, over starts, of the least mean over ends."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.operators.calibration import corrected, isotonic_blocks
from driftlens.plans.evaluation_jobs import all_days_labelled_scores, score_recalibration


def fitted(pairs):
    """Scores and fitted values of (score, label) pairs."""
    scores = np.unique([p[0] for p in pairs])
    at = np.searchsorted(scores, [p[0] for p in pairs])
    n = np.cumsum(np.r_[0, np.bincount(at)])
    total = np.cumsum(np.r_[0, np.bincount(at, [p[1] for p in pairs])])
    best = np.full(len(scores), -1.0)
    for start in range(len(scores)):
        means = (total[start + 1:] - total[start]) / (n[start + 1:] - n[start])
        least = np.minimum.accumulate(means[::-1])[::-1]
        best[start:] = np.maximum(best[start:], least)
    return scores, best


def by_model(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.model].append((r.score, r.label))
    return found


def test_fit_over_many_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", None]), round(s := rng.random(), 2), int(rng.random() < s)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "model string, score double, label int")
    counts = df.groupBy("model", "score").agg(F.sum("label").alias("total"), F.count("*").alias("n"))
    asked = [("a", -5.0), ("a", 0.123), ("a", 0.5), ("a", 7.0), (None, 0.0), (None, 0.777), ("b", 0.5)]
    got = corrected(spark.createDataFrame(asked, "model string, score double"), isotonic_blocks(counts, ["model"]), ["model"]).collect()
    want = {m: fitted(p) for m, p in by_model(df.collect()).items()}
    assert len(got) == len(asked)
    for r in got:
        assert r.corrected == (pytest.approx(np.interp(r.score, *want[r.model])) if r.model in want else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_errors_on_later_days(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    rows = [r for r in all_days_labelled_scores(spark, root, groups=["model"]).collect() if r.score is not None]
    curves = {m: fitted(p) for m, p in by_model(r for r in rows if r.dt <= "2024-03-21").items()}
    want = {}
    for model, pairs in by_model(r for r in rows if r.dt > "2024-03-21").items():
        score, label = np.array(pairs).T
        errors = [np.mean((v - label) ** 2) for v in (score, np.interp(score, *curves[model]))]
        want[model] = (len(pairs), *map(pytest.approx, errors))
    got = {r.model: tuple(r)[1:] for r in score_recalibration(spark, root, output=f"{tmp_path}/curves").collect()}
    assert got == want
    curve = spark.read.parquet(f"{tmp_path}/curves").orderBy("score").collect()
    for model in curves:
        points = [(r.score, r.value) for r in curve if r.model == model]
        assert np.interp(curves[model][0], *zip(*points)) == pytest.approx(curves[model][1])
