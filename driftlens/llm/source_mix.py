"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a share of words by weight.  The documents of a source are
all taken ``floor(rate)`` times; which of them are taken once more is sampled
with equal probabilities, so that both the words and the number of documents
taken meet their expectation.

The cube method starts from the vector of probabilities and moves it along
directions that change neither total until one document after another is in
or out.  Two totals stop the flight when two documents are left; those of all
blocks fly on together until the small landing problem of one block remains.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlens.llm.common import saved, text_or_empty
from driftlens.sources.tables import read_table

#: Documents that fly together in one task.
BLOCK_ROWS = 20_000

#: Documents of a source that the last flight leaves for the landing.
LANDING_ROWS = 12


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words in a UTF-8 text; on bytes, only the six ASCII white-space characters separate."""
    return texts.map(lambda text: len(text.split())).astype("int64")


def balanced_flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator,
                    land: bool = False) -> np.ndarray:
    """Move the chances to 0 or 1, keeping the sum of chances and of chance times size.

    All but two at most are decided.  With ``land`` the flight leaves a few
    documents of all sizes for the landing, where the choice among them that
    comes nearest to both sums settles the rest.
    """
    result = chances.astype(float)
    open_rows = [i for i in np.argsort(-sizes, kind="stable").tolist() if 0 < result[i] < 1]
    spare = {*open_rows[::max(1, -(-len(open_rows) // LANDING_ROWS))]} if land else set()
    waiting = [i for i in reversed(open_rows) if i not in spare]
    draws = rng.random(len(sizes) + 1)
    active: list[int] = []
    for draw in draws:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (float(sizes[i]) for i in active)
        step = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        # How far the chances can move forwards and backwards before one is 0 or 1.
        now = [result[i] for i in active]
        ahead = min((1 - p) / u if u > 0 else -p / u for p, u in zip(now, step) if u)
        back = min(p / u if u > 0 else (p - 1) / u for p, u in zip(now, step) if u)
        by = ahead if draw * (ahead + back) < back else -back
        left = []
        for i, p, u in zip(active, now, step):
            p += by * u
            result[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
            if 0 < result[i] < 1:
                left.append(i)
        active = left
    if land:
        rest = [*active, *spare, *waiting]
        choices = (np.arange(1 << len(rest))[:, None] >> np.arange(len(rest))) & 1
        missed = choices - result[rest]
        weight = sizes[rest] / max(1.0, float(sizes[rest].sum()))
        result[rest] = choices[np.argmin(np.abs(missed @ weight) + 1e-3 * np.abs(missed.sum(axis=1)))]
    return result


def _block_flight(seed: int, level: int):
    """The flight of one block of rows; its random numbers depend on the block's name only."""

    def fly(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "key", "row"], ascending=[False, True, True], kind="stable")
        name = f"{seed}/{level}/{frame['source'].iloc[0]}/{frame['block'].iloc[0]}"
        frame["chance"] = balanced_flight(frame["size"].to_numpy(), frame["chance"].to_numpy(),
                                          np.random.default_rng(zlib.crc32(name.encode())),
                                          land=bool(frame["last"].iloc[0]))
        return frame

    return fly


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    split ``share`` of all words by them.  No target exceeds ``most`` times
    its source's size; what is above goes to the other sources by weight.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.get(cycle, place % len(weights)))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Caps bind in the order of cap by weight; `level` is what one unit of weight gets if all before are capped.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = ranked.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target"))


def mix_counts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
               seed: int = 0) -> DataFrame:
    """How often the mix takes each row: ``row, doc_id, source, size, source_size, target, copies``.

    ``docs`` has ``doc_id``, ``source``, ``text`` and a unique long ``row``.
    ``size`` is the number of words; a NULL text has none.  NULL is a source
    of its own.  A source without words takes nothing.
    """
    units = saved(docs.select("row", "doc_id", "source", word_count(text_or_empty(docs["text"]).cast("binary"))
                              .alias("size")), "source-mix")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = saved(source_targets(sizes.drop("rows"), weights, share, most).join(
        sizes.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("rate") + F.lit(1e-12))), "source-mix")
    rated = units.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    flying = rated.select("row", "source", "size", F.coalesce("doc_id", "row").alias("key"), "rows",
                          F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")).alias("chance")).where("chance > 0")
    decided = []
    for level in range(99):
        blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
        flying = flying.withColumn("block", F.pmod(F.xxhash64("key", "size", F.lit(level)), blocks)) \
            .withColumn("last", F.col("rows") <= BLOCK_ROWS)

        flown = saved(flying.groupBy("source", "block").applyInPandas(_block_flight(seed, level), flying.schema), "source-mix")
        decided.append(flown.where("chance = 1").select("row"))
        flying = flown.where("chance > 0 and chance < 1").drop("block", "last", "rows")
        if flying.isEmpty():
            break
        left = flying.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("rows"))
        flying = flying.join(left, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    return rated.join(extra.withColumn("extra", F.lit(1)), "row", "left").select(
        "row", "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed table: every document as often as the mix takes it, columns as they are."""
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "source-mix")
    counts = mix_counts(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), **settings)
    taken = rows.join(counts.where("copies > 0").select("row", "copies"), "row")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document in folder ``root``."""
    docs = read_table(spark, root, "documents").withColumn("row", F.monotonically_increasing_id())
    return mix_counts(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"))
