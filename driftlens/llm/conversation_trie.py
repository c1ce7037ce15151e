"""The trie of turn sequences that conversations share, with totals for every node.

A node is a sequence of turns that some conversation begins with.  To name the nodes,
the sequences are cut at half their greatest depth.  The upper half of a conversation that reaches
beyond the cut gets one name, which then stands for all of it in the lower half.
Both halves are cut again in the same way, all parts at one level in one step, until parts of
:data:`LEAST` turns are left.  The number of steps thus grows with the logarithm of the depth.

Totals of subtrees climb in steps of 1, 2, 4 ... turns: after each, a node has the totals of all
nodes below it to twice the depth.  Nodes of a single conversation need none of that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.llm.common import saved, text_or_empty
from driftlens.operators.ordering import number_rows

#: Parts of this many turns are named turn by turn.
LEAST = 16

#: A node with more than this share of all rows is joined by broadcast; there are fewer than ``1 / BUSY`` of them.
BUSY = 1 / 2000


def _name(*parts: Column) -> Column:
    """A 128-bit name for a combination of names of one length."""
    return F.left(F.sha2(F.concat(*parts), 256), F.lit(32))


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn_name, size`` with places from 0, without the texts."""
    role, text = text_or_empty("role"), text_or_empty("text")
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"),
        _name(F.char_length(role).cast("string"), F.lit(":"), role, text).alias("turn_name"), F.char_length(text).alias("size"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("turn_name")]
    rows = number_rows(slim, order)
    first = rows.groupBy("conv_id").agg(F.min("position").alias("first"))
    return rows.join(first, "conv_id").select("conv_id", (F.col("position") - F.col("first")).alias("place"), "turn_name", "size")


def _starts(parts: DataFrame) -> DataFrame:
    """A name for all that comes before each part of a conversation: ``conv_id, part, before``."""
    whole = saved(parts.where(F.size("turns") == LEAST).select(
        "conv_id", "part", _name(F.array_join("turns.turn_name", "")).alias("name")), "trie-parts")
    halves, reach = [], (parts.agg(F.max("part")).first()[0] or 0) + 1
    while reach > 1:
        halves.append(whole)
        reach = (reach + 1) // 2
        if reach > 1:
            pair = F.array_sort(F.collect_list(F.struct("part", "name")))
            whole = saved(whole.groupBy("conv_id", F.shiftright("part", 1).alias("part")).agg(pair.alias("pair"))
                          .where("size(pair) = 2").select("conv_id", "part", _name(F.array_join("pair.name", "")).alias("name")), "trie-parts")
    starts = parts.groupBy("conv_id").agg(F.max("part").alias("last")).select("conv_id", "last", F.lit(0).cast("long").alias("part"), F.lit("").alias("before"))
    for level in range(len(halves) - 1, -1, -1):
        upper = starts.withColumn("part", F.col("part") * 2)
        lower = upper.where((F.col("part") + 1) * (1 << level) <= F.col("last")).join(halves[level], ["conv_id", "part"]) \
            .select("conv_id", "last", (F.col("part") + 1).alias("part"), _name("before", "name").alias("before"))
        starts = saved(upper.unionByName(lower), "trie-starts")
    return starts.drop("last")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The named nodes on every conversation's way: ``conv_id, depth, name, size, ends``; depth 0 is the root."""
    numbered = _numbered(turns)
    entry = F.struct("place", "turn_name", "size")
    parts = saved(numbered.groupBy("conv_id", F.floor(F.col("place") / LEAST).alias("part"))
                  .agg(F.array_sort(F.collect_list(entry)).alias("turns")), "trie-turns")
    joined = parts.join(_starts(parts), ["conv_id", "part"])
    nodes = F.transform("turns", lambda turn, i: F.struct(
        (turn["place"] + 1).alias("depth"), _name("before", F.array_join(F.slice("turns.turn_name", F.lit(1), i + 1), "")).alias("name"),
        turn["size"].alias("size")))
    lengths = parts.groupBy("conv_id").agg(F.max(F.element_at("turns", -1)["place"] + 1).alias("length"))
    known = conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left")
    roots = known.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("name"), F.lit(0).alias("size"),
                         F.col("length").isNull().alias("ends"))
    return joined.select("conv_id", F.inline(nodes)).join(lengths, "conv_id") \
        .select("conv_id", "depth", "name", "size", (F.col("depth") == F.col("length")).alias("ends")).unionByName(roots)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``member`` ids that end at each node ``conv_id, depth``.

    Sorted ranges of members are joined to text first, so that the many members of one node
    reach the task that computes its digest as a few long texts.
    """
    keys = [("conv_id", pa.int64()), ("depth", pa.int64())]
    text_schema = pa.schema([*keys, ("least", pa.int64()), ("text", pa.string())])
    digest_schema = pa.schema([*keys, ("ends_sha256", pa.string())])

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for conv, depth, member in zip(*(column.to_pylist() for column in batch.columns)):
                found.setdefault((conv, depth), []).append(member)
            yield pa.RecordBatch.from_pylist([dict(conv_id=c, depth=d, least=m[0], text=",".join(map(str, m))) for (c, d), m in found.items()], text_schema)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append(dict(conv_id=node[0], depth=node[1], ends_sha256=digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_pylist(done, digest_schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(conv_id=node[0], depth=node[1], ends_sha256=digest.hexdigest())], digest_schema)

    order = ["conv_id", "depth", "member"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(texts, "conv_id long, depth long, least long, text string")
    return joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "least") \
        .select("conv_id", "depth", "text").mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")


def _subtree_totals(shared: DataFrame, ways: DataFrame) -> DataFrame:
    """Add up ``n_leaves`` and ``saved_tokens`` over the subtree of each node ``conv_id, depth``.

    ``ways`` names the node at every depth of a conversation: ``member, depth, conv_id``.
    """
    deepest, step = shared.agg(F.max("depth")).first()[0] or 0, 1
    while step <= deepest:
        below = shared.select(F.col("conv_id").alias("member"), (F.col("depth") - step).alias("depth"), "n_leaves", "saved_tokens") \
            .where("depth >= 0 and (n_leaves > 0 or saved_tokens > 0)")
        lifted = below.join(ways, ["member", "depth"]).select("conv_id", "depth", "n_leaves", "saved_tokens")
        shared = saved(shared.unionByName(lifted).groupBy("conv_id", "depth").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), "trie-totals")
        step *= 2
    return shared


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each step of the paths with its node, those of busy nodes without a shuffle."""
    busy = F.col("n_convs") > F.lit(paths.count() * BUSY)
    known, key = F.broadcast(nodes.where(busy)), ["depth", "name"]
    return paths.join(known, key).unionByName(paths.join(known, key, "left_anti").join(nodes.where(~busy), key))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie over ``turns`` (``conv_id, turn, role, text``), the root at depth 0 included.

    A node is known by its ``depth`` and the smallest ``conv_id`` of its members, the
    conversations that begin with it.  Output: ``conv_id, depth, parent_conv_id, n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` and ``ends_sha256``.
    ``saved_tokens`` counts the characters that need not be processed again when
    members share their beginning: for each node of the subtree, its last text once for every member but
    one.  ``ends_sha256`` is the digest of the members that end at the node.

    ``conversations`` lists all ``conv_id``; one without turns ends at the root.
    Turns are ordered by ``turn`` (NULL first), then role, then text, whose first 32
    characters and digest decide.  NULL roles and texts are empty, repeated rows
    are repeated turns, rows without a ``conv_id`` are left out, and other columns are ignored.  An empty table has no
    nodes.  Texts of any length are reduced to a digest before they are shuffled.
    """
    paths = saved(_paths(turns, conversations), "trie-paths")
    nodes = paths.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"))
    ways = saved(_with_nodes(paths, saved(nodes, "trie-members")).drop("name"), "trie-ways")
    parents = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    tree = saved(ways.where("conv_id = node").join(parents, ["conv_id", "depth"], "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "size"), "trie-nodes")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    # Below a node of one conversation lies one leaf and nothing shared.
    many = tree.where("n_convs > 1").join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("n_children").isNull(), 1).otherwise(F.col("single")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = _subtree_totals(saved(many, "trie-totals"), ways.where("n_convs > 1").select(
        F.col("conv_id").alias("member"), "depth", F.col("node").alias("conv_id")))
    ends = _end_digests(ways.where("ends").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member")))
    facts = tree.drop("size")
    for more in (children.drop("single"), totals, ends):
        facts = facts.unionByName(more, allowMissingColumns=True)

    def known(column: str, otherwise: Column) -> Column:
        return F.coalesce(F.max(column), otherwise).alias(column)

    return facts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), known("n_children", F.lit(0).cast("long")),
        known("n_leaves", F.lit(1).cast("long")), known("saved_tokens", F.lit(0).cast("long")), known("ends_sha256", F.sha2(F.lit(""), 256)))
