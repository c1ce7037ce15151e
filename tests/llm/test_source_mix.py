from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.llm import source_mix
from tests.llm.helpers import WORD, documents


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight; cap what is above and share the excess again until nothing is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        each = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        above = {s: most * sizes[s] for s in free if each * weight[s] > most * sizes[s]}
        if not above:
            return {**capped, **{s: each * weight[s] for s in free}}
        capped.update(above)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 5000, 3000)
    chances = np.full(3000, 0.37)
    flown = source_mix.balanced_flight(sizes, chances, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(chances.sum())
    assert (flown * sizes).sum() == pytest.approx((chances * sizes).sum())
    landed = source_mix.balanced_flight(sizes, chances, rng, land=True)
    assert {*landed} <= {0.0, 1.0}
    assert (landed * sizes).sum() == pytest.approx((chances * sizes).sum(), rel=1e-3)


def test_every_document_is_taken_equally_often():
    sizes = np.array([5, 7, 7, 30, 31, 90, 2, 2, 14, 60] * 6)
    taken = sum(source_mix.balanced_flight(sizes, np.full(60, 0.4), np.random.default_rng(i)) for i in range(800))
    assert np.abs(taken / 800 - 0.4).max() < 0.12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_meet_their_targets(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    sizes = defaultdict(int)
    for d in docs:
        sizes[d.source] += len(WORD.findall(d.text or ""))
    targets = plain_targets(sizes)
    got = {r.doc_id: r for r in source_mix.mixed_sizes(spark, root).collect()}
    taken = defaultdict(int)
    for d in docs:
        row = got[d.doc_id]
        assert row.size == len(WORD.findall(d.text or "")) and row.source_size == sizes[d.source]
        assert row.target == pytest.approx(targets[d.source])
        assert row.taken in (0, row.size, 2 * row.size)
        taken[d.source] += row.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=30)
    assert got == {r.doc_id: r for r in source_mix.mixed_sizes(spark, root).collect()}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "x y", None), (None, "x", "b"), (5, "x", "b"), (5, "x", "b"), (6, "w " * 90_000, "c")]
    docs = documents(spark, rows, "source string").withColumn("size", F.lit("name clash")).withColumn("row", F.lit(1))
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert all(r.size == "name clash" for r in mixed.collect())
    assert source_mix.mix_documents(documents(spark, [])).count() == 0


def test_large_sources_fly_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 40)
    docs = documents(spark, [(i, "w " * (i * 37 % 211), f"s{i % 2 * (i % 3)}") for i in range(3000)])
    rows = source_mix.mix_counts(docs.withColumn("row", F.col("doc_id"))).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(rows) == 3000
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.002)
