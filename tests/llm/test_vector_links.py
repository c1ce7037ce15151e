from __future__ import annotations

import numpy as np
import pytest

from driftlens.llm import vector_links
from driftlens.llm.vector_links import CoverTree, block_links
from tests.llm.helpers import least_reachable


def expected(rows, cosine=0.9):
    """Links and smallest reachable id by comparing every pair."""
    good = [(i, np.asarray(v, float)) for i, v in rows
            if v and None not in v and np.isfinite(np.asarray(v, float)).all() and np.any(v)]
    links = {i: 0 for i, _ in rows}
    pairs = []
    for at, (i, v) in enumerate(good):
        for j, w in good[at + 1:]:
            if len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                pairs.append((i, j))
                links[i] += 1
                links[j] += 1
    return {i: (links[i], c, c == i) for i, c in least_reachable(links, pairs).items()}


def computed(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def clouds(seed, groups=6, size=30, width=8):
    """Groups of vectors whose cosines lie on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    return [v.tolist() for c in centres for v in c + rng.normal(size=(size, width)) * rng.uniform(0.05, 0.5)]


def test_nodes_cover_their_members_and_halve():
    vectors = vector_links.unit_vectors(clouds(1))
    tree = CoverTree.build(vectors, 0.1)
    assert sorted(tree.order) == [*range(len(vectors))]
    for (centre, low, high, first, end), radius in zip(tree.nodes, tree.radius):
        assert vector_links.distance(vectors[tree.order[low:high]] @ vectors[centre]).max() <= radius + 1e-7
        if end:
            assert tree.nodes[first, 1] == low and tree.nodes[end - 1, 2] == high


def test_two_trees_find_all_links():
    a, b = (vector_links.unit_vectors(clouds(1)[part::2]) for part in (0, 1))
    counts_a, counts_b, _ = block_links(CoverTree.build(a, 0.1), CoverTree.build(b, 0.1), 0.9)
    linked = a @ b.T >= 0.9
    assert counts_a.tolist() == linked.sum(axis=1).tolist() and counts_b.tolist() == linked.sum(axis=0).tolist()


@pytest.mark.parametrize("seed", range(2))
def test_small_blocks_match_brute_force(spark, seed):
    rows = [(1000 - i, v) for i, v in enumerate(clouds(seed, groups=10, size=40))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, row string").repartition(6)
    assert computed(vector_links.vector_groups(df, block_rows=50)) == expected(rows)


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0, 0.0]), (8, [2e150, 0.0]), (9, [1e-200, 0.0]), (10, [1.0, 0.0, 0.0]), (11, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = expected([r for r in rows if r[0] not in (8, 9)])
    assert computed(vector_links.vector_groups(df)) == want | {
        7: (2, 7, True), 8: (2, 7, False), 9: (2, 7, False)}
    repeated = spark.createDataFrame([(5, [1.0, 2.0])] * 3 + [(None, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_links.vector_groups(repeated).collect()), key=repr) == \
        [(5, 3, 5, True)] * 3 + [(None, 3, 5, False)]
    assert vector_links.vector_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = vector_links.near_duplicate_vectors(spark, root)
    if len({r[0] for r in rows}) == len(rows):
        assert computed(got) == expected(rows)
    else:
        assert got.count() == len(rows)


def test_trees_meet_once_and_are_not_copied(spark, tmp_path):
    blocks = [(2, 0, 0), (2, 0, 1), (2, 1, 0), (3, 0, 0)]
    rows = [(b, [1.0] + [0.0] * (b[0] - 1), 0.5, bytes([i])) for i, b in enumerate(blocks)]
    far = ((2, 2, 0), [-1.0, 0.0], 0.1, bytes([4]))
    spark.createDataFrame([*rows, far], "block struct<width: int, centre: int, split: long>, centre array<double>, "
                                        "radius double, tree binary").write.parquet(str(tmp_path / "trees"))
    pairs = vector_links.tree_pairs(spark.read.parquet(str(tmp_path / "trees")), 0.9)
    assert sorted((r.tree[0], r.other[0], r.same) for r in pairs.collect()) == [
        (0, 0, True), (0, 1, False), (0, 2, False), (1, 1, True), (1, 2, False), (2, 2, True), (3, 3, True), (4, 4, True)]
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
