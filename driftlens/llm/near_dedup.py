"""Exact Jaccard join of whole texts on word shingles, by crowds of similar documents.

Documents with a min-hash in common are first gathered in crowds; a table of
tokens by crowd then holds the union of every crowd's tokens.  How many of a
document's tokens are in a crowd's union bounds its overlap with every member,
so only crowds that reach the bound are opened and compared member by member.

Steps, all of them over sets of shingles (documents with equal sets are one
set):

1. Sets that share a min-hash meet in small parties, whose members are compared
   with each other; the links found this way make up groups, inside which
   nothing is left to compare.
2. Every set lists the first tokens of its sorted shingles, so many that two
   sets of the wanted similarity have a tenth of them in common.  Tokens held
   by one group only are dropped; the rest form the table.
3. Sets are counted against the unions of crowds.  Where one reaches the bound,
   it visits the crowd: visitors and members meet in bounded blocks, whose
   overlaps are one matrix product.  Pairs that may be similar are compared exactly.

Shingles that very many documents share sort last.  They are then hardly ever
among the listed tokens, except in documents that consist of them.  The order
affects the work only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlens.llm.common import portions, saved, text_or_empty
from driftlens.llm.components import connected_components
from driftlens.llm.hash_filter import filter_of, hash_filter, holds
from driftlens.llm.shingles import SHINGLE_WORDS, mixed, set_hash, shingle_sets
from driftlens.sources.tables import read_table

#: Shingles that sort last: this many of the most frequent ones.
FREQUENT_SHINGLES = 1 << 18

#: Bytes of text whose shingles a task holds at a time.
SLICE_TEXT = 4 << 20

#: Independent min-hashes by which a set finds others.
MIN_HASHES = 4

#: More sets than this with one min-hash are dealt into parties of about this size.
PARTY_SETS = 12

#: How often a set is dealt among those with its most widely held min-hash, and with the next one.
DEALS = 2, 1

#: Tokens in one part of the token table while it is built.
PART_TOKENS = 1 << 20

#: Sets and tokens on either side of a block of sets that are compared at a time, and the tokens of one matrix product.
BLOCK_SETS, BLOCK_TOKENS, PRODUCT_TOKENS = 1024, 1 << 18, 4096

FREQUENT_BIT = 1 << 62


def _distinct_sets(texts: pa.Array, words: int) -> dict[int, np.ndarray]:
    """The batch's non-empty shingle sets by their hash."""
    return {set_hash(s): s for s in shingle_sets(texts, words) if len(s)}


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """A filter that holds the most frequent shingles of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", SLICE_TEXT):
            sets = _distinct_sets(batch.column(0), words)
            if sets:
                found, times = np.unique(np.concatenate([*sets.values()]), return_counts=True)
                often = times >= max(3, len(sets) // 2000)
                yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(times[often])],
                                      ["shingle", "times"])

    top = (texts.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toPandas())
    return filter_of(top["shingle"].to_numpy(np.int64).view(np.uint64))


def tokens_shared(size: Column) -> Column:
    """How many listed tokens two similar sets have in common at least; ``size`` is that of the smaller one."""
    return F.floor(size / 10) + 1


def tokens_listed(size: int, percent: int) -> int:
    """How many of its first tokens a set must list for :func:`tokens_shared` to hold."""
    return min(size, size - -(-percent * size // 100) + size // 10 + 1)


def tokens_needed(a, b, percent: int, ceil=F.ceil, floor=F.floor, least=F.least):
    """How many listed tokens two similar sets of the sizes ``a`` and ``b`` have in common at least, if any.

    Similar sets share so many shingles that few of either are missing in the other, and those few may all be listed.
    Sizes are columns, or arrays if the functions are those of numpy.
    """
    def listed(size):
        return least(size, size - ceil(size * percent / 100) + floor(size / 10) + 1)

    return least(listed(a) - a, listed(b) - b) + ceil((a + b) * percent / (100 + percent))


def similar_in_block(visitors: pd.DataFrame, members: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the visitors and members of different groups that may be similar, by the ``tokens`` they list."""
    sides = [(np.concatenate([*side["tokens"]]), np.repeat(np.arange(len(side)), side["tokens"].map(len)))
             for side in (visitors, members)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlap = np.zeros((len(visitors), len(members)), np.float32)
    for at in range(0, len(common), PRODUCT_TOKENS):
        some = common[at:at + PRODUCT_TOKENS]
        held = []
        for side, (tokens, rows) in zip((visitors, members), sides):
            place = np.minimum(np.searchsorted(some, tokens), len(some) - 1)
            found = some[place] == tokens
            held.append(np.zeros((len(side), len(some)), np.float32))
            held[-1][rows[found], place[found]] = 1
        overlap += held[0] @ held[1].T
    a, b = visitors["size"].to_numpy()[:, None], members["size"].to_numpy()[None, :]
    return np.nonzero((overlap > 0) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
                      & (overlap >= tokens_needed(a, b, percent, np.ceil, np.floor, np.minimum))
                      & (visitors["group"].to_numpy()[:, None] != members["group"].to_numpy()[None, :]))


def similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Is the Jaccard similarity of two sorted sets at least ``percent`` per cent?"""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class JaccardJoin:
    """The join over one table of documents; ``percent`` is the least similarity that links."""

    def __init__(self, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 75):
        self.docs, self.words, self.percent = docs, words, percent
        self.texts = docs.select(text_or_empty(docs["text"]).alias("text"))

    def sizes_fit(self, a: Column, b: Column) -> Column:
        return F.lit(100) * F.least(a, b) >= F.lit(self.percent) * F.greatest(a, b)

    def signatures(self) -> DataFrame:
        """``doc_id, set_id, size, key0..``: every document's set and its min-hashes."""
        words = self.words
        kind = self.docs.schema["doc_id"].dataType
        schema = T.StructType([T.StructField("doc_id", kind), T.StructField("set_id", T.LongType()),
                               T.StructField("size", T.LongType())]
                              + [T.StructField(f"key{k}", T.LongType()) for k in range(MIN_HASHES)])

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, "text", SLICE_TEXT):
                rows = []
                for s in shingle_sets(batch.column(1), words):
                    keys = [mixed(s + np.uint64(k)).min().view(np.int64) for k in range(MIN_HASHES)] if len(s) else \
                        [None] * MIN_HASHES
                    rows.append((set_hash(s) if len(s) else None, len(s), *keys))
                columns = zip(*rows) if rows else [[]] * (2 + MIN_HASHES)
                yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], schema.names)

        return saved(self.docs.select("doc_id", text_or_empty(self.docs["text"]).alias("text")).mapInArrow(sign, schema),
                     "near-dedup")

    def min_hashes(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each set's min-hashes, and those that several sets have with the number of these and their leader."""
        keys = sets.select("set_id", "size", F.posexplode(F.array(*[f"key{k}" for k in range(MIN_HASHES)]))
                           .alias("k", "value"))
        leaders = keys.groupBy("k", "value").agg(
            F.min(F.struct("set_id", "size")).alias("leader"), F.count("*").alias("held")).where("held > 1")
        return keys, leaders

    def crowds(self, sets: DataFrame) -> DataFrame:
        """``set_id, size, crowd``: the most widely held min-hash of every set that shares one."""
        keys, leaders = self.min_hashes(sets)
        return saved(keys.join(leaders, ["k", "value"]).groupBy("set_id", "size")
                     .agg(F.max(F.struct("held", "k", "value")).alias("crowd")), "near-dedup")

    def parties(self, sets: DataFrame) -> DataFrame:
        """``node, party``: the few small parties in which every set meets others that it shares min-hashes with."""
        keys, leaders = self.min_hashes(sets)
        shared = keys.join(leaders, ["k", "value"])
        met = (shared.where(F.col("held") <= PARTY_SETS)
               .where((F.col("leader.set_id") != F.col("set_id")) & self.sizes_fit(F.col("size"), F.col("leader.size")))
               .groupBy("set_id", F.col("leader.set_id").alias("leader")).agg(F.count("*").alias("times")))
        # A set joins the leader that it shares most min-hashes with.
        nearest = met.groupBy("set_id").agg(F.max(F.struct("times", "leader")).alias("best")).select(
            F.explode(F.array("set_id", "best.leader")).alias("node"), F.xxhash64("best.leader").alias("party"))
        # Large crowds are dealt into parties, each time anew, so that links lead through all of a crowd.  The next
        # min-hash does the same for those that an edit has robbed of the first.
        crowds = shared.where(F.col("held") > PARTY_SETS).groupBy("set_id").agg(
            F.sort_array(F.collect_list(F.struct("held", "k", "value")), asc=False).alias("crowds"))
        dealt = crowds.select("set_id", F.posexplode(F.slice("crowds", 1, len(DEALS))).alias("nth", "crowd")).select(
            "set_id", "crowd", F.explode(F.sequence(F.lit(1), F.element_at(F.array(*map(F.lit, DEALS)), F.col("nth") + 1))).alias("deal"))
        part = F.pmod(F.xxhash64("set_id", "crowd.k", "deal"), F.ceil(F.col("crowd.held") / PARTY_SETS))
        return nearest.unionByName(dealt.select(
            F.col("set_id").alias("node"), F.xxhash64("crowd.k", "crowd.value", "deal", part).alias("party"))).distinct()

    def party_links(self, parties: DataFrame, parts: int) -> DataFrame:
        """``a, b``: links that connect all members of a party which links between its members connect."""
        percent = self.percent
        parties = saved(parties, "near-dedup")

        def connect(frame: pd.DataFrame) -> pd.DataFrame:
            found = []
            for _, party in frame.groupby("party", sort=False):
                names = party["node"].to_list()
                sets = [np.frombuffer(s, np.uint64) for s in party["shingles"]]
                group = [*range(len(sets))]
                for i, j in combinations(range(len(sets)), 2):
                    if group[i] != group[j] and similar_sets(sets[i], sets[j], percent):
                        found.append((names[i], names[j]))
                        group = [group[i] if g == group[j] else g for g in group]
            return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

        return saved(self.shingles_of(parties.select("node").distinct()).join(parties, "node")
                     .select("node", "shingles", "party", F.pmod("party", F.lit(parts)).alias("part"))
                     .groupBy("part").applyInPandas(connect, "a long, b long"), "near-dedup")

    def shingles_of(self, wanted: DataFrame) -> DataFrame:
        """``node, shingles`` of the sets in the column ``node``."""
        words = self.words
        wanted = saved(wanted, "near-dedup")
        shared = self.docs.sparkSession.sparkContext.broadcast(hash_filter(wanted, "node", repeated=False))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, "text", SLICE_TEXT):
                sets = _distinct_sets(batch.column(0), words)
                names = np.fromiter(sets, np.int64, len(sets))
                names = names[holds(shared.value, names.view(np.uint64))]
                yield pa.record_batch([pa.array(names), pa.array([sets[n].tobytes() for n in names], pa.binary())],
                                      ["node", "shingles"])

        return (self.texts.mapInArrow(pick, "node long, shingles binary").join(wanted, "node", "left_semi")
                .groupBy("node").agg(F.any_value("shingles").alias("shingles")))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs of sets ``a, b`` whose similarity, computed on all shingles, is large enough."""
        percent = self.percent
        pairs = saved(pairs, "near-dedup")
        if pairs.isEmpty():
            return pairs
        sets = saved(self.shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "near-dedup")

        @F.pandas_udf("boolean")
        def similar(left: pd.Series, right: pd.Series) -> pd.Series:
            return pd.Series([similar_sets(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                              for a, b in zip(left, right)], dtype=bool)

        return saved(pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
                     .where(similar("left", "right")).select("a", "b"), "near-dedup")

    def token_table(self, parts: int) -> DataFrame:
        """``token, set_id``: the listed tokens that more than one set may hold."""
        words, percent = self.words, self.percent
        frequent = self.docs.sparkSession.sparkContext.broadcast(frequent_shingles(self.texts, words))

        def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, "text", SLICE_TEXT):
                tokens, names = [], []
                for name, s in _distinct_sets(batch.column(0), words).items():
                    often = holds(frequent.value, s)
                    order = s.view(np.int64) >> 2 & (FREQUENT_BIT - 1)
                    first = np.concatenate([order[~often], order[often] | FREQUENT_BIT])[:tokens_listed(len(s), percent)]
                    tokens.append(first)
                    names.append(np.full(len(first), name))
                if not tokens:
                    continue
                tokens, names = np.concatenate(tokens), np.concatenate(names)
                # A frequent token is known to be shared, so its rows may go to any part.
                part = np.where(tokens & FREQUENT_BIT, names, tokens) % parts
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch([
                    pa.array(filled, pa.int32()),
                    *(pa.array([v[order[cuts[p]:cuts[p + 1]]].tobytes() for p in filled], pa.binary())
                      for v in (tokens, names))], ["part", "tokens", "sets"])

        def shared_tokens(frame: pd.DataFrame) -> pd.DataFrame:
            tokens, names = (np.frombuffer(b"".join(frame[c]), np.int64) for c in ("tokens", "sets"))
            order = np.lexsort((names, tokens))
            tokens, names = tokens[order], names[order]
            new = np.ones(len(tokens), bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (names[1:] != names[:-1])
            tokens, names = tokens[new], names[new]
            same = tokens[1:] == tokens[:-1]
            kept = (tokens & FREQUENT_BIT) != 0
            kept[1:] |= same
            kept[:-1] |= same
            return pd.DataFrame({"token": tokens[kept], "set_id": names[kept]})

        return (self.texts.mapInArrow(list_tokens, "part int, tokens binary, sets binary")
                .groupBy("part").applyInPandas(shared_tokens, "token long, set_id long"))

    def pairs_across_groups(self, sets: DataFrame, crowds: DataFrame, groups: DataFrame, total: int) -> DataFrame:
        """``a, b``: sets of different groups that may be similar; ``total`` is the size of all sets."""
        parts = int(max(8, total * 35 // 100 // PART_TOKENS + 1))
        crowd = crowds.select("set_id", F.xxhash64("crowd.k", "crowd.value").alias("crowd"))
        placed = sets.select("set_id", "size").join(groups, "set_id", "left").join(crowd, "set_id", "left").select(
            "set_id", "size", F.coalesce("group", "set_id").alias("group"), F.coalesce("crowd", "set_id").alias("crowd"))
        held = saved(self.token_table(parts).join(placed.select("set_id", "group"), "set_id").select("token", "set_id", "group"),
                     "near-dedup")
        apart = held.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
            .where("low <> high").select("token")
        # What is known of a set joins its list of tokens, not each token, as every token is sent to others of its kind.
        listed = saved(held.select("token", "set_id").join(apart, "token").groupBy("set_id")
                       .agg(F.collect_list("token").alias("tokens")).join(placed, "set_id")
                       .select("set_id", "size", "group", "crowd", "tokens"), "near-dedup")
        table = listed.withColumn("token", F.explode("tokens")).drop("tokens")

        # The smaller of two similar sets has at least this share of the larger one's size.
        least = tokens_shared(F.ceil(F.col("size") * F.lit(self.percent) / 100))
        single = listed.groupBy(F.col("crowd").alias("other")).agg(
            F.count("*").alias("members"), F.min("set_id").alias("member"), F.min("size").alias("member_size"))
        unions = table.groupBy("token", F.col("crowd").alias("other")).agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest"), F.min("group").alias("low"), F.max("group").alias("high"))
        # Of two crowds, the sets of one visit the other.  Tokens that only a set's own group holds there do not count.
        met = saved(
            table.join(unions, "token")
            .where((F.col("crowd") <= F.col("other")) & ((F.col("low") != F.col("group")) | (F.col("high") != F.col("group")))
                   & (F.lit(100) * F.col("largest") >= F.lit(self.percent) * F.col("size"))
                   & (F.lit(100) * F.col("size") >= F.lit(self.percent) * F.col("smallest")))
            .groupBy("set_id", "size", "other").agg(F.count("*").alias("overlap"))
            .where(F.col("overlap") >= least).join(single, "other")
            .where((F.col("members") > 1) | self.sizes_fit(F.col("size"), F.col("member_size"))
                   & (F.col("overlap") >= tokens_needed(F.col("size"), F.col("member_size"), self.percent))), "near-dedup")
        # The union of a crowd of one is that set itself, so there is nothing left to open.
        alone = met.where("members = 1").select("set_id", "member")
        return alone.unionByName(self.pairs_in_crowds(listed, met.where("members > 1").select("set_id", "other"), parts)).select(
            F.least("set_id", "member").alias("a"), F.greatest("set_id", "member").alias("b")).distinct()

    def pairs_in_crowds(self, listed: DataFrame, visits: DataFrame, parts: int) -> DataFrame:
        """``set_id, member``: visitors with the members of the crowd ``other`` that may be similar to them."""
        percent = self.percent
        sides = {"visitor": listed.drop("crowd").join(visits, "set_id"),
                 "member": listed.withColumnRenamed("crowd", "other").join(visits.select("other").distinct(), "other")}
        blocks = [side.groupBy("other").agg(F.ceil(F.greatest(
            F.count("*") / BLOCK_SETS, F.sum(F.size("tokens")) / BLOCK_TOKENS)).alias(f"{name}_blocks"))
            for name, side in sides.items()]
        blocks = saved(blocks[0].join(blocks[1], "other"), "near-dedup")

        def placed(name: str, facing: str) -> DataFrame:
            return sides[name].join(blocks, "other").select(
                "set_id", "size", "group", "tokens", "other", F.lit(name == "member").alias("is_member"),
                F.pmod(F.xxhash64("set_id"), f"{name}_blocks").alias(name),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{facing}_blocks") - 1)).alias(facing))

        def compare(frame: pd.DataFrame) -> pd.DataFrame:
            found = [np.empty((2, 0), np.int64)]
            for _, block in frame.groupby("block", sort=False):
                visitors, members = block[~block["is_member"]], block[block["is_member"]]
                if len(visitors) and len(members):
                    a, b = similar_in_block(visitors, members, percent)
                    found.append(np.stack([visitors["set_id"].to_numpy()[a], members["set_id"].to_numpy()[b]]))
            return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["set_id", "member"])

        block = F.xxhash64("other", "visitor", "member")
        return (placed("visitor", "member").unionByName(placed("member", "visitor"))
                .select("set_id", "size", "group", "tokens", "is_member", block.alias("block"), F.pmod(block, F.lit(8 * parts)).alias("part"))
                .groupBy("part").applyInPandas(compare, "set_id long, member long"))

    def components(self) -> DataFrame:
        """See :func:`near_duplicate_groups`."""
        signed = self.signatures()
        sets = saved(signed.where("size > 0").groupBy("set_id").agg(
            F.max("size").alias("size"), *[F.max(f"key{k}").alias(f"key{k}") for k in range(MIN_HASHES)]),
            "near-dedup")
        crowds = self.crowds(sets)
        total = sets.agg(F.sum("size")).first()[0] or 0
        # A set is in few parties, so this bounds what one part holds, however many of the sets meet others.
        links = self.party_links(self.parties(sets), int(max(8, (sum(DEALS) + 2) * total // PART_TOKENS + 1)))
        groups = connected_components(links).toDF("set_id", "group")
        more = self.links(self.pairs_across_groups(sets, crowds, groups, total))
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more)).toDF("set_id", "group")
        found = saved(signed.select("doc_id", "set_id", "size").join(groups, "set_id", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("group", "set_id").alias("group")), "near-dedup")
        firsts = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
        return (found.where("group is not null").join(firsts, "group").select("doc_id", "n_shingles", "component_id")
                .unionByName(found.where("group is null").select(
                    "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more; ``component_id`` is
    the smallest ``doc_id`` that links lead to, the document's own included.

    Texts with fewer words have all of them as one shingle.  NULL texts and
    texts without words have no shingles and no links.  Repeated rows are
    linked copies.  A NULL ``doc_id`` is never a ``component_id`` unless all
    of a group have none.  Other columns are ignored.
    """
    return JaccardJoin(docs, words, percent).components()


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of every document in folder ``root``."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """One document of each group of near duplicates, the first in the table; columns stay as they are.

    Texts without words are in no group and all stay.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near-dedup")
    found = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), words, percent)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
