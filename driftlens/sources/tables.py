"""Table inputs: parquet tables, day partitions and session views.

Log tables are filed by day in ``year``, ``month`` and ``day`` partition
columns; daily tables (offers, outcomes) carry a ``dt`` text column.  Day
filters are written as equality on the stored columns so that Spark prunes
partitions (or skips row groups) instead of scanning the whole table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read parquet table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def as_date(day: str | _dt.date) -> _dt.date:
    """Accept a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(day)


def _part_literal(df: DataFrame, column: str, value: int, width: int) -> Column:
    """Literal for a partition column, matching how the column is stored.

    Partition values read as text are zero-padded (``03``); read as
    integers they are plain numbers.  Comparing with the literal of the
    stored type keeps the filter pushable.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.lit(str(value).zfill(width))
    return F.lit(value).cast(dtype)


def day_condition(df: DataFrame, day: str | _dt.date,
                  year: str = "year", month: str = "month", dom: str = "day") -> Column:
    """Predicate selecting one ``year``/``month``/``day`` partition."""
    d = as_date(day)
    return ((F.col(year) == _part_literal(df, year, d.year, 4))
            & (F.col(month) == _part_literal(df, month, d.month, 2))
            & (F.col(dom) == _part_literal(df, dom, d.day, 2)))


def scan_day(df: DataFrame, day: str | _dt.date) -> DataFrame:
    """Rows of a log table filed under one day partition."""
    return df.where(day_condition(df, day))


def scan_days(df: DataFrame, days: list[str | _dt.date]) -> DataFrame:
    """Rows of a log table filed under any of the given day partitions."""
    cond = F.lit(False)
    for d in days:
        cond = cond | day_condition(df, d)
    return df.where(cond)


def partition_date(year: str = "year", month: str = "month", dom: str = "day") -> Column:
    """The ``yyyy-MM-dd`` text of a row's day partition.

    Works whether the partition columns were read as text or as integers.
    """
    return F.date_format(
        F.make_date(F.col(year).cast("int"), F.col(month).cast("int"), F.col(dom).cast("int")),
        "yyyy-MM-dd")


def scan_dt(df: DataFrame, day: str | _dt.date, column: str = "dt") -> DataFrame:
    """Rows of a daily table whose ``dt`` text equals the day."""
    return df.where(F.col(column) == F.lit(as_date(day).isoformat()))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as session temp views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_source(spark: SparkSession, query: str, views: Mapping[str, DataFrame],
               args: Mapping[str, Any] | None = None) -> DataFrame:
    """Use a caller's SQL query as an input table.

    ``views`` are registered first; ``args`` are bound as named parameters
    (``:day``), so values are never pasted into the SQL text.
    """
    register_views(views)
    return spark.sql(query, args=dict(args or {}))


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A typed table with no rows, e.g. the start of a union."""
    return spark.createDataFrame([], schema)


def append_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``base`` by position in one union.

    Spark widens compatible types (an integer column appended to a double
    column becomes double); the result keeps ``base``'s column names.
    """
    return base.union(rows)
