"""Text jobs: tokens, word counts and top-k of a delimited field.

Lines are split at every single U+0020 space after trailing spaces are
removed, so leading and doubled spaces give empty tokens and an empty
line gives one empty token; lines made only of spaces give none.  Tabs and
punctuation stay inside tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.decode import nonblank, to_int32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of tokens of a line (see module doc); NULL for space-only lines."""
    line = _col(line)
    return F.when(~line.rlike(r"^ +\z"), F.split(F.rtrim(line), " ", -1))


def tokenize(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep..., pos, token`` with ``pos`` from 0."""
    return lines.select(*keep, F.posexplode(tokens(value)).alias("pos", "token"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Case- and accent-sensitive token counts: ``word, count``.

    Counting is a grouped aggregate with map-side combining, so frequent
    words are pre-counted in every task before the shuffle.
    """
    words = lines.select(F.explode(tokens(value)).alias("word"))
    return words.groupBy("word").count()


def delimited_field(line: Column | str, i: int, sep: str = ",") -> Column:
    """Zero-based field of a delimited line, no quoting; NULL if too few fields."""
    return F.get(F.split(_col(line), sep, -1), i)


def nonblank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with at least one character above U+0020."""
    return lines.where(nonblank(value))


def int_field(lines: DataFrame, i: int, value: str = "value", sep: str = ",") -> DataFrame:
    """The ``i``-th field of each line as a 32-bit integer, as ``field`` and ``amount``."""
    field = delimited_field(value, i, sep)
    return lines.withColumn("field", field).withColumn("amount", to_int32("field"))


def top_k(values: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` largest non-NULL values, duplicates kept: ``rank, value``.

    ``orderBy().limit()`` runs as a per-task top-k merged on one task, so
    no full sort happens; numbering then runs over the ``k`` kept rows.
    """
    kept = values.where(F.col(column).isNotNull()).select(F.col(column).alias("value")) \
        .orderBy(F.col("value").desc()).limit(k)
    order = Window.orderBy(F.col("value").desc())
    return kept.select(F.row_number().over(order).cast("int").alias("rank"), "value")
