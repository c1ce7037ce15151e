"""Correct scores by isotonic regression, one monotone curve per group.

The curve with the least squares comes from pooling neighbours whose means fall.  The order of
pooling does not matter, so every task first pools a sorted range of scores, and the few
blocks that are left, far fewer than scores, are pooled once more per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.measures import order_bucket
from driftlens.operators.asof import latest_earlier

LOWEST = -1.7976931348623157e308


def _pooled(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool the blocks ``by..., low, high, n, total`` of each partition, which must be sorted by group and ``low``."""
    schema = blocks.schema

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, stack, layout = None, [], None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(by, group)) | dict(zip(("low", "high", "n", "total"), b)) for b in stack], layout)

        for batch in batches:
            layout = batch.schema
            keys = zip(*(batch.column(k).to_pylist() for k in by))
            for key, low, high, n, total in zip(keys, *(batch.column(c).to_pylist() for c in ("low", "high", "n", "total"))):
                if key != group:
                    if stack:
                        yield finished()
                    group, stack = key, []
                # Means are compared as fractions, which is exact.
                while stack and stack[-1][3] * n >= total * stack[-1][2]:
                    low, _, more, sum_before = stack.pop()
                    n, total = n + more, total + sum_before
                stack.append((low, high, n, total))
        if stack:
            yield finished()

    return blocks.select(*by, "low", "high", "n", "total").mapInArrow(pool, schema)


def isotonic_blocks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The best non-decreasing steps per group: ``by..., low, high, n, total, value``.

    ``counts`` holds ``by..., score, n, total``: how many rows have a score, and the (whole) sum of what
    was observed for them.  Between ``low`` and ``high``, both of them scores, the fitted ``value`` is the same.
    ``counts`` is read twice; give a written table.  At least one column of ``by`` is needed; NULL is a group.
    """
    by = list(by)
    blocks = counts.select(*by, F.col("score").alias("low"), F.col("score").alias("high"), F.col("n").cast("long").alias("n"),
                           F.col("total").cast("long").alias("total"))
    blocks = _pooled(blocks.repartitionByRange(*by, "low").sortWithinPartitions(*by, "low"), by)
    blocks = _pooled(blocks.repartition(*by).sortWithinPartitions(*by, "low"), by)
    return blocks.withColumn("value", F.col("total") / F.col("n"))


def curve_points(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """The corners of each fitted curve: ``by..., score, value``."""
    ends = F.array_distinct(F.array("low", "high"))
    return blocks.select(*by, F.explode(ends).alias("score"), "value")


def corrected(rows: DataFrame, blocks: DataFrame, by: Sequence[str], score: str = "score", name: str = "corrected") -> DataFrame:
    """``rows`` with the corrected score: linear between blocks, the nearest block's value outside all; NULL without blocks."""
    by = list(by)
    order = Window.partitionBy(*by).orderBy("low")
    upper = F.struct("low", "value")
    steps = blocks.select(*by, F.when(F.row_number().over(order) == 1, F.lit(LOWEST)).otherwise(F.col("low")).alias(score),
                          "high", "value", F.lead(upper).over(order).alias("upper"))
    found = latest_earlier(rows, steps, by, score, stretch=lambda s: order_bucket(s, 4096), name="_step")

    def step(field: str) -> Column:
        return F.col("_step").getField(field)

    after = step("upper")
    share = (F.col(score) - step("high")) / (after["low"] - step("high"))
    between = step("value") + share * (after["value"] - step("value"))
    return found.withColumn(name, F.when((F.col(score) <= step("high")) | after.isNull(), step("value")).otherwise(between)).drop("_step")
