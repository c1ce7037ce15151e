"""Drift comparisons between a base side and a current side.

* numeric drift   -- per statistic, ``symmetric_diff(base, cur)``
* category drift  -- per category, share of rows on each side and the gap
* missing drift   -- missing rates and their relative change

Sides are compared after aggregating, never by joining raw rows: the
category comparison unions both sides and groups once, which also makes
NULL categories match each other without a null-safe join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.measures import (
    percent_of,
    point_diff,
    relative_change,
    round_half_even,
    symmetric_diff,
)
from driftlens.operators.profile import STATISTICS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statistic_diffs(statistics: Sequence[str] = STATISTICS,
                    base_prefix: str = "b_", cur_prefix: str = "c_") -> Column:
    """``array<struct<statistic, base, cur, diff>>`` from prefixed profile columns."""
    return F.array(*[
        F.struct(F.lit(s).alias("statistic"),
                 F.col(base_prefix + s).alias("base"),
                 F.col(cur_prefix + s).alias("cur"),
                 symmetric_diff(F.col(base_prefix + s), F.col(cur_prefix + s)).alias("diff"))
        for s in statistics
    ])


def prefixed(profile: DataFrame, keys: Sequence[str], prefix: str,
             columns: Sequence[str] = STATISTICS) -> DataFrame:
    """Profile columns renamed with a side prefix, keys unchanged."""
    return profile.select(*keys, *[F.col(c).alias(prefix + c) for c in columns])


def numeric_drift(base: DataFrame, cur: DataFrame, keys: Sequence[str],
                  threshold: float | None = None) -> DataFrame:
    """Compare two wide profiles statistic by statistic.

    ``base`` and ``cur`` hold ``keys..., mean, stddev, p25, p50, p75``.
    Output: ``keys..., statistic, base, cur, diff_pct``; with a threshold,
    only rows whose difference is strictly above it (NULL never passes).
    """
    joined = prefixed(base, keys, "b_").join(prefixed(cur, keys, "c_"), list(keys))
    out = joined.select(*keys, F.inline(statistic_diffs())) \
        .withColumnRenamed("diff", "diff_pct")
    if threshold is not None:
        out = out.where(F.col("diff_pct") > F.lit(float(threshold)))
    return out


def category_shares(base: DataFrame, cur: DataFrame, base_total: Column,
                    cur_total: Column, keys: Sequence[str] = ("feature",),
                    category: str = "category", places: int | None = 5,
                    null_safe: bool = True) -> DataFrame:
    """Share of rows per category on each side, aligned by category.

    ``base`` and ``cur`` are long tables with one row per input row and
    field (``keys..., category``).  Both sides are tagged, unioned and
    grouped once; NULL is one category that matches NULL on the other side,
    or, without ``null_safe``, one category on each side that matches nothing.
    A category seen on one side only has a NULL share on the other.
    Shares are ``100 * rows / total``, rounded half to even when
    ``places`` is given.
    """
    tagged = (base.select(*keys, F.col(category).alias("category"), F.lit(True).alias("_base"))
              .unionByName(cur.select(*keys, F.col(category).alias("category"),
                                      F.lit(False).alias("_base"))))
    apart = F.when(F.col("category").isNull() & F.lit(not null_safe), F.col("_base"))
    counts = tagged.groupBy(*keys, "category", apart.alias("_apart")).agg(
        F.count_if(F.col("_base")).alias("base_n"),
        F.count_if(~F.col("_base")).alias("cur_n"))

    def share(n: str, total: Column) -> Column:
        pct = percent_of(n, total)
        if places is not None:
            pct = round_half_even(pct, places)
        return F.when(F.col(n) > 0, pct)

    return counts.select(*keys, "category",
                         share("base_n", base_total).alias("base_pct"),
                         share("cur_n", cur_total).alias("cur_pct"))


def categorical_drift(shares: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add ``diff_points = abs(base_pct - cur_pct)``, an absent share counting 0."""
    out = shares.withColumn("diff_points", point_diff("base_pct", "cur_pct"))
    if threshold is not None:
        out = out.where(F.col("diff_points") > F.lit(float(threshold)))
    return out


def missing_drift(base: DataFrame, cur: DataFrame, keys: Sequence[str],
                  expected: DataFrame, rate: str = "missing_pct") -> DataFrame:
    """Missing rates of both sides and their relative change.

    ``expected`` lists the ``keys`` to report; a key absent from a side
    (an empty day) has a NULL rate there.  ``change_pct`` is NULL when the
    base rate is 0 or NULL.
    """
    b = base.select(*keys, F.col(rate).alias("base_pct"))
    c = cur.select(*keys, F.col(rate).alias("cur_pct"))
    out = expected.join(b, list(keys), "left").join(c, list(keys), "left")
    return out.select(*keys, "base_pct", "cur_pct",
                      relative_change("base_pct", "cur_pct").alias("change_pct"))
