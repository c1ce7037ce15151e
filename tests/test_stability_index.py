"""The stability index against reference SQL, and its cuts on small groups made here."""

from __future__ import annotations

import pytest

from driftlens.operators.profile import equal_share_cuts
from driftlens.plans.feature_jobs import feature_stability_index
from driftlens.plans.oracles import reference_sql
from tests.helpers import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = feature_stability_index(spark, root)
    assert_same_rows(got, duckdb_result(root, reference_sql("stability_index")))
    assert got.where("psi < 0 or psi is null").count() == 0


def test_cuts_are_observed_values_and_merge(spark):
    rows = [("a", float(v), 1) for v in range(1, 21)] + [("b", 5.0, 95), ("b", 7.0, 5), ("b", None, 900), ("c", None, 3), ("d", 1.0, 1)]
    cuts = equal_share_cuts(spark.createDataFrame(rows, "g string, value double, count long"), ["g"]).collect()
    assert {r.g: r.cuts for r in cuts} == {"a": [2.0 * k for k in range(1, 10)], "b": [5.0], "d": [1.0]}
