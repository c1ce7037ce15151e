"""Ordering: row numbers over whole tables, first rows, positional pairing.

``number_rows`` numbers a whole table in a total order without sending it
through one task: rows are range-partitioned and sorted on the order
keys and written once, so that their partitions are fixed; a per-partition
offset (one row per partition, broadcast) then makes each task's own numbers
global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.session import fresh_folder


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order``, which must be a total order.

    Equal order keys would get numbers in an arbitrary order, so callers
    add a unique tie-breaker.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled anew by every job, so rows and offsets must come from one written table.
    folder = fresh_folder(spark, "numbered-rows")
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    placed.write.parquet(folder)
    local = spark.read.schema(placed.schema).parquet(folder)
    sizes = local.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0))
                           .alias("_offset"))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position within the partition in the lower 33.
    position = F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1
    # ``offsets`` has one row per shuffle partition: a fixed, small size.
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, position).drop("_part", "_mid", "_offset")


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1 to ``n``.

    The limit is a per-task top-n merged on one task; numbering then runs
    over at most ``n`` rows.
    """
    kept = df.orderBy(*order).limit(n)
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def pair_by_position(left: DataFrame, right: DataFrame, position: str = "position") -> DataFrame:
    """Full outer join of two numbered tables on their position."""
    return left.join(right, position, "full")
