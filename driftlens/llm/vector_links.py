"""Near-duplicate vectors by exact cosine threshold, found with cover trees.

On the unit sphere a cosine of at least ``t`` is a distance of at most
``sqrt(2 - 2t)``, so balls around tree nodes bound what their members can be
linked with.

Vectors are dealt to blocks around a bounded number of centres; a block that
draws too many is split.  Every block builds one cover tree: nested levels whose
radii halve, each node holding the vectors near its centre.  Pairs of trees are
then walked down together, by tasks that read the trees where they were
written.  Two nodes too far apart are dropped, two nodes so close that all their
members must be linked are counted without looking inside, and only the others
are opened.  A large group of copies thus costs a few
node pairs, and pairs of vectors are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm.common import saved
from driftlens.llm.components import connected_components
from driftlens.sources.tables import read_table

#: Vectors for which a block is made, and the most blocks there are centres for.
BLOCK_ROWS, CENTRES = 2048, 2048

#: Slack of bounds for rounding; what lies within it is compared vector by vector.
SLACK = 1e-9


class CoverTree:
    """Nodes over unit vectors, in an order in which every node's members are neighbours.

    ``nodes`` has a row for each node: centre, first member, end of members,
    first child, end of children.  ``radius`` is the distance to its farthest member.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray, nodes: np.ndarray, radius: np.ndarray):
        self.vectors, self.order, self.nodes, self.radius = vectors, order, nodes, radius

    @classmethod
    def build(cls, vectors: np.ndarray, least: float) -> CoverTree:
        """Split nodes at half the radius each level until it is under ``least``; then into single vectors."""
        order, nodes, radii = np.arange(len(vectors)), [], []

        def add(centre: int, low: int, high: int) -> None:
            members = vectors[order[low:high]]
            radius = distance(members @ vectors[centre]).max() if high - low > 1 else 0.0
            nodes.append([centre, low, high, 0, 0])
            radii.append(radius)

        add(order[0], 0, len(order))
        at, reach = 0, radii[0] / 2
        while at < len(nodes):
            level_end = len(nodes)
            for node in range(at, level_end):
                low, high = nodes[node][1:3]
                if high - low == 1:
                    continue
                nodes[node][3] = len(nodes)
                rest = order[low:high].copy()
                while len(rest):
                    near = distance(vectors[rest] @ vectors[rest[0]]) <= reach if reach >= least else np.zeros(len(rest), bool)
                    near[0] = True
                    group, rest = rest[near], rest[~near]
                    order[low:low + len(group)] = group
                    add(group[0], low, low + len(group))
                    low += len(group)
                nodes[node][4] = len(nodes)
            at, reach = level_end, reach / 2
        return cls(vectors, order, np.array(nodes), np.array(radii))

    def opened(self, node: int) -> np.ndarray:
        """The node's children, or the node itself if it is a single vector."""
        first, end = self.nodes[node, 3:]
        return np.arange(first, end) if end else np.array([node])


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def near_pairs(a: np.ndarray, b: np.ndarray, wide_a: np.ndarray, wide_b: np.ndarray,
               reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of balls (centres and radii) that may hold vectors within ``reach`` of each other.

    One product in single precision settles nearly all; few balls have a
    radius, so their wider bounds are applied to their rows and columns only.
    """
    rough = a.astype(np.float32) @ b.astype(np.float32).T

    def least(radii) -> np.ndarray:
        return (1 - np.minimum(reach + radii, 2.0) ** 2 / 2 - 1e-5).astype(np.float32)

    near = rough >= least(np.zeros(()))
    for i in np.flatnonzero(wide_a):
        near[i] = rough[i] >= least(wide_a[i] + wide_b)
    for j in np.flatnonzero(wide_b):
        near[:, j] = rough[:, j] >= least(wide_a + wide_b[j])
    some = np.flatnonzero(near.any(axis=1))   # few rows have any, and searching them all takes long
    i, j = np.nonzero(near[some])
    return some[i], j


def linked_nodes(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes whose members are all linked; every linked pair of vectors is in exactly one."""
    reach = float(distance(np.float64(cosine)))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    waiting = [(np.array([0]), np.array([0]))]
    while waiting:
        own, other = waiting.pop()
        own_centres, other_centres = a.vectors[a.nodes[own, 0]], b.vectors[b.nodes[other, 0]]
        i, j = near_pairs(own_centres, other_centres, a.radius[own], b.radius[other], reach)
        cosines = np.einsum("ij,ij->i", own_centres[i], other_centres[j])
        i, j = own[i], other[j]
        radii = a.radius[i] + b.radius[j]
        single = (a.nodes[i, 4] == 0) & (b.nodes[j, 4] == 0)
        linked = np.where(single, cosines >= cosine, distance(cosines) + radii <= reach - SLACK)
        left.append(i[linked])
        right.append(j[linked])
        i, j = i[~linked & ~single], j[~linked & ~single]
        for node in np.unique(i):
            waiting.append((a.opened(node), np.concatenate([b.opened(n) for n in j[i == node]])))
    return np.concatenate(left), np.concatenate(right)


def least_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest number that the links ``a``-``b`` lead to, for the numbers under ``size``."""
    label = np.arange(size)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (a, b):
            np.minimum.at(label, before[end], least)
            np.minimum.at(label, end, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def block_links(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of links of each vector of ``a`` and of ``b``, and a label per connected group over both.

    If both are the same tree, only the first counts hold, each with one link to itself.
    """
    left, right = linked_nodes(a, b, cosine)
    counts, edges = [], []
    for tree, own, other, others, shift in ((a, left, b, right, 0), (b, right, a, left, len(a.order))):
        steps = np.zeros(len(tree.order) + 1, np.int64)
        sizes = other.nodes[others, 2] - other.nodes[others, 1]
        np.add.at(steps, tree.nodes[own, 1], sizes)
        np.subtract.at(steps, tree.nodes[own, 2], sizes)
        found = np.zeros(len(tree.order), np.int64)
        found[tree.order] = np.cumsum(steps[:-1])
        counts.append(found)
        # All members of a linked node share a link, so they are one group.
        for node in np.unique(own):
            centre, low, high = tree.nodes[node, :3]
            if high - low > 1:
                edges.append(np.stack([tree.order[low:high], np.full(high - low, centre)]) + shift)
    edges.append(np.stack([a.nodes[left, 0], b.nodes[right, 0] + len(a.order)]))
    return *counts, least_labels(*np.concatenate(edges, axis=1), len(a.order) + len(b.order))


def unit_vectors(raw: Iterator) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    vectors = np.stack([np.asarray(v, np.float64) for v in raw])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)   # very large or small values keep their direction
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_tree(rows: pd.Series, tree: CoverTree) -> dict:
    return {"rows": rows.to_numpy(np.int64).tobytes(), "vectors": tree.vectors.tobytes(),
            "places": tree.order.astype(np.int64).tobytes(), "nodes": tree.nodes.astype(np.int64).tobytes(),
            "radii": tree.radius.tobytes()}


def _unpack_tree(packed) -> tuple[np.ndarray, CoverTree]:
    rows = np.frombuffer(packed["rows"], np.int64)
    return rows, CoverTree(np.frombuffer(packed["vectors"]).reshape(len(rows), -1), np.frombuffer(packed["places"], np.int64),
                           np.frombuffer(packed["nodes"], np.int64).reshape(-1, 5), np.frombuffer(packed["radii"]))


def _usable(vector: F.Column) -> F.Column:
    """Is the vector given, not all zero, and without missing or non-finite components?"""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_groups(vectors: DataFrame, cosine: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (which must be above 0).  ``component_id`` is the smallest ``vec_id`` that links lead to.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components have no links, and neither have vectors of different lengths.
    Repeated rows are vectors of their own and linked with each other; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                 .withColumn("vector", F.when(_usable(F.col("vector")), F.col("vector")))
                 .withColumn("row", F.monotonically_increasing_id()), "vector-links")
    usable = rows.where("vector is not null").select("row", "vector", F.size("vector").alias("width"))
    count = usable.count()
    wanted = min(CENTRES, -(-count // block_rows))
    # At most CENTRES vectors; which ones they are affects the work only.
    centres = usable.orderBy(F.xxhash64("row")).limit(wanted).select("width", "vector").collect()
    by_width = {w: unit_vectors(c.vector for c in centres if c.width == w) for w in {c.width for c in centres}}
    shared = spark.sparkContext.broadcast(by_width)

    @F.pandas_udf("int")
    def nearest(batch: pd.Series) -> pd.Series:
        out = np.zeros(len(batch), np.int32)
        widths = batch.map(len).to_numpy()
        for width in np.unique(widths):
            some = np.flatnonzero(widths == width)
            if width in shared.value:
                out[some] = (unit_vectors(batch.iloc[some]) @ shared.value[width].T).argmax(axis=1)
        return pd.Series(out)

    dealt = saved(usable.withColumn("centre", nearest("vector")), "vector-links")
    sizes = dealt.groupBy("width", "centre").agg(F.ceil(F.count("*") / (2 * block_rows)).alias("splits"))
    blocks = dealt.join(F.broadcast(sizes), ["width", "centre"]) \
        .withColumn("split", F.pmod(F.xxhash64("row"), F.col("splits")))
    least = float(distance(np.float64(cosine))) / 4

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree.build(unit_vectors(frame["vector"]), least)
        return pd.DataFrame([{"block": dict(zip(("width", "centre", "split"), key)),
                              "centre": tree.vectors[tree.nodes[0, 0]], "radius": tree.radius[0],
                              "tree": _pack_tree(frame["row"], tree)}])

    trees = saved(blocks.groupBy("width", "centre", "split").applyInPandas(
        build, "block struct<width: int, centre: int, split: long>, centre array<double>, radius double, "
               "tree struct<rows: binary, vectors: binary, places: binary, nodes: binary, radii: binary>"), "vector-links")
    return _linked(rows, trees, cosine)


def tree_pairs(trees: DataFrame, cosine: float) -> DataFrame:
    """``same, tree, other``: every two trees whose outer balls are near enough for links, and every tree with itself.

    Every task reads two portions of the written trees, so no tree is copied for each tree that it meets.
    """
    a, b = trees.alias("a"), trees.alias("b")
    cosines = F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    near = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosines)) \
        <= F.col("a.radius") + F.col("b.radius") + float(distance(np.float64(cosine))) + SLACK
    met = a.join(b.hint("shuffle_replicate_nl"), (F.col("a.block") <= F.col("b.block"))
                 & (F.col("a.block.width") == F.col("b.block.width")) & near)
    return met.select((F.col("a.block") == F.col("b.block")).alias("same"), "a.tree", F.col("b.tree").alias("other"))


def _linked(rows: DataFrame, trees: DataFrame, cosine: float) -> DataFrame:
    """Walk down all pairs of trees that may hold links, and gather these."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same, left, right in batch.itertuples(index=False, name=None):
                (ids_a, a), (ids_b, b) = _unpack_tree(left), _unpack_tree(right)
                if same:
                    b = a
                links_a, links_b, label = block_links(a, b, cosine)
                if same:
                    ids, links = ids_a, links_a - 1
                    label = np.minimum(label[:len(ids)], label[len(ids):])
                    label = np.where(label >= len(ids), label - len(ids), label)
                else:
                    ids, links = np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b])
                some = links > 0
                yield pd.DataFrame({"row": ids[some], "links": links[some], "head": ids[label[some]]})

    met = saved(tree_pairs(trees, cosine).mapInPandas(meet, "row long, links long, head long"), "vector-links")
    links = met.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(met.select(F.col("row").alias("a"), F.col("head").alias("b"))).toDF("row", "group")
    found = saved(rows.select("vec_id", "row").join(links, "row", "left").join(groups, "row", "left").select(
        "vec_id", "row", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "row").alias("group")),
        "vector-links")
    firsts = found.where("n_links > 0").groupBy("group").agg(F.min("vec_id").alias("least"))
    return found.join(firsts, "group", "left").select(
        "vec_id", "n_links", F.coalesce("least", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings in folder ``root``."""
    return vector_groups(read_table(spark, root, "embeddings"))
