"""As-of join: to each row the latest row of another table that is not later.

Spark has no such join, and a window over each key would send all rows of one busy key
through one task.  The time line is therefore cut into stretches.  A window finds the match
within a row's own stretch; where there is none, it comes from a table with one row
per key and stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hours(at: Column) -> Column:
    """Stretches of an hour for a timestamp."""
    return F.floor(F.unix_micros(at) / F.lit(3_600_000_000))


def latest_earlier(left: DataFrame, right: DataFrame, on: Sequence[str], at: str, tie: Sequence[str] = (),
                   stretch: Callable[[Column], Column] = hours, name: str = "found") -> DataFrame:
    """``left`` with the ``right`` row of equal ``on`` and the greatest ``at`` not above its own, as struct ``name``.

    Both tables have the columns ``on`` and ``at``.  Of rows with the same ``at``,
    the one with the greatest ``tie`` columns wins.  ``stretch`` maps ``at`` to numbers that
    never fall as it grows; the rows of one key and stretch meet in one task.  NULL
    keys are equal to each other.  A NULL ``at`` matches nothing, and
    every row of ``left`` stays once, with NULL if nothing matches.
    """
    keys = [*on, "_stretch"]
    matched = F.struct(*right.columns)
    events = left.select(*on, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct(*left.columns).alias("_row")).unionByName(
        right.where(F.col(at).isNotNull()).select(*on, F.col(at).alias("_at"), F.lit(0).alias("_asks"), matched.alias("_found"),
                                                  F.struct(F.col(at), *tie).alias("_order")),
        allowMissingColumns=True).withColumn("_stretch", stretch(F.col("_at")))
    upto = Window.unboundedPreceding
    within = Window.partitionBy(*keys).orderBy("_at", "_asks", "_order").rowsBetween(upto, Window.currentRow)
    rows = events.withColumn("_own", F.last("_found", ignorenulls=True).over(within)).where("_asks = 1").select(*keys, "_row", "_own")
    before = Window.partitionBy(*on).orderBy("_stretch").rowsBetween(upto, -1)
    ends = events.groupBy(*keys).agg(F.max_by("_found", "_order").alias("_last"))
    ends = ends.withColumn("_last", F.last("_last", ignorenulls=True).over(before)).select(*[F.col(k).alias(f"_b{k}") for k in keys], "_last")
    same = [F.col(k).eqNullSafe(F.col(f"_b{k}")) for k in keys]
    found = F.when(F.col("_stretch").isNotNull(), F.coalesce("_own", "_last"))
    return rows.join(ends, same).select("_row.*", found.alias(name))
