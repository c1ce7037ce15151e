"""The daily AUC stream: scores decoded once, late outcomes, days without users, stores begun before."""

from __future__ import annotations

import datetime

import pytest

from driftlens.streaming import jobs

AT = datetime.datetime(2024, 3, 1)


def _log(spark, root, rows):
    """Made-up requests of ``day, user, scores``."""
    made = [(i, AT, {"id": user, "predict_value": scores, "model": "m"}, "2024", "03", day) for i, (day, user, scores) in enumerate(rows)]
    spark.createDataFrame(made, "log_id long, logged_at timestamp, param map<string,string>, year string, month string, day string") \
        .coalesce(1).write.mode("append").parquet(f"{root}/model_log.parquet")


def _outcomes(spark, root, rows):
    spark.createDataFrame([(*row, AT) for row in rows], "id long, fin long, dt string, recorded_at timestamp") \
        .coalesce(1).write.mode("append").parquet(f"{root}/redemptions.parquet")


@pytest.fixture()
def root(spark, tmp_path):
    """Two days of offers; nobody on the second day of the log is a known user."""
    root = str(tmp_path / "tables")
    offers = [(1, 10, "2024-03-01"), (2, 10, "2024-03-01"), (1, 10, "2024-03-02"), (None, 10, "2024-03-01")]
    spark.createDataFrame([(*o, AT, "push") for o in offers], "id long, coupon int, dt string, offered_at timestamp, channel string") \
        .coalesce(1).write.parquet(f"{root}/coupon_offers.parquet")
    _log(spark, root, [("01", "1", '{"concatenate": [0.9]}'), ("01", "2", '{"concatenate": ["0.1"]}'), ("01", "2", "{broken"),
                       ("01", "2", '{"concatenate": ["0.1"]}'), ("02", "nobody", '{"concatenate": [0.5]}')])
    _outcomes(spark, root, [(2, 1, "2024-03-01"), (2, 1, "2024-03-04")])
    return root


def _rows(found):
    return sorted(map(tuple, found.collect()))


def test_late_outcome_revises_a_day_without_decoding_its_log_again(spark, root, tmp_path):
    out = str(tmp_path / "out")
    unknown = ("2024-03-02", 0, 0, None)
    assert _rows(jobs.daily_auc_stream(spark, root, output=out)) == [("2024-03-01", 1, 1, 0.0), unknown]
    _outcomes(spark, root, [(1, 1, "2024-03-01"), (2, 0, "2024-03-02")])
    assert _rows(jobs.daily_auc_stream(spark, root, output=out)) == [("2024-03-01", 2, 0, None), unknown]
    # The revision read these rows: they hold scores and no text to decode.
    stored = spark.read.parquet(f"{out}/store").where("source = 'prediction'")
    assert stored.where("scores is not null").count() == 4 and stored.where("param is not null").isEmpty()


def test_store_with_undecoded_log_rows_stays_in_use(spark, root, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    monkeypatch.setattr(jobs, "_decoded", lambda events: events.selectExpr("*", "cast(null as array<double>) as scores"))
    before = _rows(jobs.daily_auc_stream(spark, root, output=out))
    monkeypatch.undo()
    _log(spark, root, [("01", "1", '{"concatenate": [0.05]}')])
    assert before[0] == ("2024-03-01", 1, 1, 0.0)
    assert _rows(jobs.daily_auc_stream(spark, root, output=out)) == [("2024-03-01", 1, 2, 0.5), before[1]]
