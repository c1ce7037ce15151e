"""The hourly missing-rate stream: late and repeated rows, a stop in the middle of a batch, a restart."""

from __future__ import annotations

import shutil

import pytest

from driftlens.plans.oracles import reference_sql
from driftlens.streaming import jobs
from tests.helpers import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log_matches_reference_sql(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(jobs.hourly_missing_rate_alerts(spark, root, output=f"{tmp_path}/out"),
                     duckdb_result(root, reference_sql("hourly_missing_rates")))


def test_restart_after_a_stop_and_late_rows(spark, data_dir, tmp_path, monkeypatch):
    """Deliveries overlap and go back in time; the second batch stops after it wrote its hours."""
    source = f"{data_dir}/sf0.001"
    shutil.copy(f"{source}/feature_slots.parquet", tmp_path)
    log = spark.read.parquet(f"{source}/model_log.parquet")
    table, out = f"{tmp_path}/model_log.parquet", f"{tmp_path}/out"
    for condition in ("log_id % 4 = 3", "log_id % 4 in (2, 3)"):
        log.where(condition).coalesce(1).write.mode("append").parquet(table)
    write, calls = jobs.write_partitions, []

    def stops(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_partitions", stops)
    with pytest.raises(Exception, match="stopped"):
        jobs.hourly_missing_rate_alerts(spark, str(tmp_path), output=out, max_files_per_trigger=1)
    monkeypatch.setattr(jobs, "write_partitions", write)
    jobs.hourly_missing_rate_alerts(spark, str(tmp_path), output=out, max_files_per_trigger=1)
    log.where("log_id % 4 < 3").coalesce(1).write.mode("append").parquet(table)
    got = jobs.hourly_missing_rate_alerts(spark, str(tmp_path), output=out)
    assert_same_rows(got, duckdb_result(source, reference_sql("hourly_missing_rates")))
