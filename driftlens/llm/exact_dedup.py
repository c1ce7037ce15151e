"""Exact de-duplication that shuffles only texts which may have a copy.

Two texts are equal when they are identical after removing all white space.
A first pass over the hashes fills a Bloom filter that remembers, for every
bit, whether one or several hashes have set it.  A hash that occurs twice has
set all of its bits twice, so the second pass can tell every *possibly*
repeated hash from those that are certainly unique.  Only the former are
shuffled and grouped; the rest pass straight through.

The filter has a fixed largest size.  Beyond the number of rows that it
serves well, more unique rows take the way through the shuffle, where exact
grouping settles them: the result does not depend on the filter's size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlens.llm.common import WORD_SPACE, saved, text_or_empty
from driftlens.llm.hash_filter import hash_filter, holds, may_hold
from driftlens.sources.tables import read_table


def _digests(texts: pd.Series) -> pd.Series:
    space = WORD_SPACE.encode()
    return texts.map(lambda text: hashlib.sha256(text.translate(None, space)).hexdigest()).astype("object")


def _first_bits(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(bytes.fromhex("".join(d[:16] for d in digests)), np.uint64)


@F.pandas_udf(T.StringType())
def digest_without_space(texts: pd.Series) -> pd.Series:
    """SHA-256 (lowercase hex) of UTF-8 texts with the white space removed."""
    return _digests(texts)


@F.pandas_udf(T.LongType())
def hash_without_space(texts: pd.Series) -> pd.Series:
    """The first 64 bits of :func:`digest_without_space`."""
    return pd.Series(_first_bits(_digests(texts)).view(np.int64))


def digest_if_repeated(spark: SparkSession, packed: np.ndarray):
    """A column function: the digest of a text whose hash may be in the filter, else NULL."""
    shared = spark.sparkContext.broadcast(packed)

    @F.pandas_udf(T.StringType())
    def digest(texts: pd.Series) -> pd.Series:
        found = _digests(texts)
        return found.where(holds(shared.value, _first_bits(found)), None)

    # Spark then computes it once, not again for rows that a filter on it has passed.
    return digest.asNondeterministic()


def text_digest(column: Column | str = "text") -> Column:
    """Digest of the text without white space; NULL counts as empty."""
    return digest_without_space(text_or_empty(column).cast("binary"))


def exact_groups(docs: DataFrame, max_filter_bytes: int = 1 << 23) -> DataFrame:
    """For every document, the group of equal texts it is in and whether it stays.

    Of equal texts the row with the most code points stays, then the one with
    the smallest ``doc_id`` (NULL last); of rows that agree in both, one stays.

    NULL texts are empty texts and equal each other and texts of white space
    only.  Columns other than ``doc_id`` and ``text`` are ignored.  An empty
    table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    spark = docs.sparkSession
    keys = saved(docs.select(
        "doc_id", F.char_length(text_or_empty()).alias("length"), text_digest().alias("text_sha256"))
        .withColumn("hash", F.xxhash64("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()), "exact-dedup")
    repeated = may_hold(spark, hash_filter(keys, "hash", repeated=True, max_bytes=max_filter_bytes))
    flagged = saved(keys.withColumn("maybe", repeated("hash")), "exact-dedup")

    unique = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    candidates = flagged.where("maybe")
    order = F.struct((-F.col("length")).alias("a"), F.col("doc_id").isNull().alias("b"),
                     F.col("doc_id").alias("c"), F.col("row").alias("d"))
    groups = candidates.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.min(order).alias("best"))
    grouped = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("best.c").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.d")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, max_filter_bytes: int = 1 << 23) -> DataFrame:
    """The documents without exact copies; the columns stay as they are.

    Chooses the same rows as :func:`exact_groups`.  Rows whose text is
    certainly unique never leave their task; the others are reduced to the
    best row per text before and after the shuffle.

    No stage has two Python steps, as each of them keeps a process of its own
    on the executor, whose memory later steps fill as well.
    """
    text = text_or_empty(docs["text"])
    hashes = saved(docs.select(hash_without_space(text.cast("binary")).alias("hash")), "exact-dedup")
    repeated = digest_if_repeated(docs.sparkSession, hash_filter(hashes, "hash", repeated=True, max_bytes=max_filter_bytes))
    flagged = docs.select(F.struct("*").alias("doc"), repeated(text.cast("binary")).alias("digest"),
                          F.char_length(text).alias("length"))
    best = F.struct((-F.col("length")).alias("a"), F.col("doc.doc_id").isNull().alias("b"),
                    F.col("doc.doc_id").alias("c"))
    chosen = flagged.where("digest is not null").groupBy("digest").agg(F.min_by("doc", best).alias("doc"))
    return flagged.where("digest is null").select("doc").unionByName(chosen.select("doc")).select("doc.*")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of every document in folder ``root``."""
    return exact_groups(read_table(spark, root, "documents"))
