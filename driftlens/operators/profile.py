"""Column profiles: statistics, quantiles, missing rates and category shares.

Profiles are computed as grouped aggregates over a *long* table (one row
per group and value), so one aggregate serves any number of columns.
Exact statistics start from counts per group and distinct value, which
are spread over tasks by value; running counts over those values are cut
into order-preserving buckets (a window within each bucket, and one over
the small table of bucket totals), so no group, however large or however
many distinct values it has, is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.measures import order_bucket, percent_of, round_half_even, round_half_up

STATISTICS = ("mean", "stddev", "p25", "p50", "p75")
QUARTILES = (0.25, 0.5, 0.75)


def present(value: Column | str) -> Column:
    """The value, with NaN turned into NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value), value)


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  name: str = "column", value: str = "value", dtype: str = "double") -> DataFrame:
    """Wide to long: one row per input row and column, cast to one type."""
    entries = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(dtype).alias(value)) for c in columns
    ])
    return df.select(*keep, F.inline(entries))


def _ranked_values(counts: DataFrame, keys: Sequence[str], value: str, count: str,
                   present_value: Column, buckets: int) -> DataFrame:
    """Each counted value with ``_first``, the number of present values below it.

    Also carries ``_raw`` (the value), ``_v`` (its present value), ``_c``
    (its count), ``_pc`` (the count if present, else 0), and per group
    ``_n`` (present values) and ``_mean``.  Running counts are a window
    within each ``order_bucket`` plus the offsets of the bucket table.
    """
    keys = list(keys)
    rows = counts.select(*keys, F.col(value).alias("_raw"), present_value.cast("double").alias("_v"),
                         F.col(count).cast("bigint").alias("_c"))
    rows = rows.withColumn("_pc", F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(F.lit(0)))
    rows = rows.withColumn("_b", F.when(F.col("_v").isNotNull(), order_bucket(F.col("_v"), buckets)))
    upto = Window.unboundedPreceding
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(upto, -1)
    rows = rows.withColumn("_in", F.coalesce(F.sum("_pc").over(within), F.lit(0)))
    per_bucket = rows.groupBy(*keys, "_b").agg(
        F.sum("_pc").alias("_bn"), F.sum(F.col("_pc") * F.col("_v")).alias("_bs"))
    group = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(upto, -1)
    offsets = per_bucket.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_b").alias("_o_b"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.sum("_bn").over(group).alias("_n"),
        F.try_divide(F.sum("_bs").over(group), F.sum("_bn").over(group)).alias("_mean"))
    on = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + \
        [F.col("_b").eqNullSafe(F.col("_o_b"))]
    return rows.join(offsets, on).withColumn("_first", F.col("_off") + F.col("_in"))


def counted_profile(counts: DataFrame, keys: Sequence[str], value: str = "value",
                    count: str = "count", present_value: Column | None = None,
                    extra: Sequence[Column] = (), stddev_places: int | None = 6,
                    buckets: int = 4096) -> DataFrame:
    """Exact statistics per group from counts per distinct value.

    ``counts`` holds one row per group and distinct value with the number
    of rows having it in ``count``.  ``present_value`` (default: the value
    with NaN as NULL) is what enters the statistics; values for which it is
    NULL still count in the ``extra`` aggregates, which may use the columns
    ``_raw`` (the value), ``_c`` (its count) and the keys.  Output:
    ``keys..., extra..., mean, stddev, p25, p50, p75`` with the sample
    standard deviation (two-pass, NULL for fewer than two values) and
    quartiles interpolated between the neighbouring ranks, as Spark's
    ``percentile`` does.  Every group of ``counts`` gets a row.
    """
    keys = list(keys)
    pv = present(value) if present_value is None else present_value
    joined = _ranked_values(counts, keys, value, count, pv, buckets)
    first = F.col("_first")
    last_rank = F.col("_n") - 1

    def at_rank(r: Column) -> Column:
        hit = F.col("_v").isNotNull() & (first <= r) & (r < first + F.col("_pc"))
        return F.max(F.when(hit, F.col("_v")))

    aggs = [*extra, F.max("_n").alias("_np"), F.max("_mean").alias("mean"),
            F.sum(F.col("_pc") * F.pow(F.col("_v") - F.col("_mean"), 2)).alias("_m2")]
    for i, p in enumerate(QUARTILES):
        pos = last_rank * F.lit(float(p))
        aggs += [at_rank(F.floor(pos)).alias(f"_lo{i}"), at_rank(F.ceil(pos)).alias(f"_hi{i}")]
    agg = joined.groupBy(*keys).agg(*aggs)
    sd = F.when(F.col("_np") > 1, F.sqrt(F.col("_m2") / (F.col("_np") - 1)))
    if stddev_places is not None:
        sd = F.round(sd, stddev_places)
    quartiles = []
    for i, p in enumerate(QUARTILES):
        pos = (F.col("_np") - 1) * F.lit(float(p))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        mixed = (F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi
        quartiles.append(F.when(F.col("_np") > 0, F.when((F.ceil(pos) == F.floor(pos)) | (lo == hi), lo)
                                .otherwise(mixed)).alias(f"p{int(p * 100)}"))
    extra_names = [c for c in agg.columns if c not in keys and not c.startswith("_") and c != "mean"]
    return agg.select(*keys, *extra_names, F.when(F.col("_np") > 0, F.col("mean")).alias("mean"),
                      sd.alias("stddev"), *quartiles)


def numeric_profile(long: DataFrame, keys: Sequence[str], value: str = "value",
                    stddev_places: int | None = 6) -> DataFrame:
    """Wide profile per group: ``keys..., mean, stddev, p25, p50, p75``.

    ``long`` holds one row per value; NULL and NaN values are ignored.
    """
    counts = long.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    return counted_profile(counts, keys, "_value", "_count", stddev_places=stddev_places)


def to_long_statistics(profile: DataFrame, keys: Sequence[str],
                       statistics: Sequence[str] = STATISTICS) -> DataFrame:
    """Wide profile to ``keys..., statistic, value`` rows."""
    return profile.unpivot(list(keys), list(statistics), "statistic", "value")


def feature_profile(values: DataFrame, keys: Sequence[str], stddev_places: int | None = 6,
                    exclude_sentinel: bool = True) -> DataFrame:
    """Per group and feature: rows, missing rate and statistics of present values.

    ``values`` is the long feature table (``feature``, ``sentinel``,
    ``value``, plus ``keys``).  A value equal to its sentinel is missing;
    NULL values count only as rows.  Output columns: ``keys..., feature, n,
    missing_pct, mean, stddev, p25, p50, p75`` with the missing rate
    ``100 * sentinel rows / rows`` rounded to 6 places.  Without
    ``exclude_sentinel`` the sentinels enter the statistics as plain values.
    """
    groups = [*keys, "feature", "sentinel"]
    counts = values.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("_count"))
    v = F.col("value")
    is_sentinel = F.coalesce(v == F.col("sentinel"), F.lit(False)) & F.lit(exclude_sentinel)
    clean = F.when(~is_sentinel & ~F.isnan(v), v)
    raw_sentinel = F.coalesce(F.col("_raw") == F.col("sentinel"), F.lit(False))
    extra = [F.sum("_c").alias("n"),
             F.sum(F.when(raw_sentinel, F.col("_c")).otherwise(F.lit(0))).alias("sentinel_n")]
    prof = counted_profile(counts, groups, "value", "_count", present_value=clean, extra=extra,
                           stddev_places=stddev_places)
    prof = prof.withColumn("missing_pct", F.round(percent_of("sentinel_n", "n"), 6))
    return prof.select(*keys, "feature", "n", "missing_pct", *STATISTICS)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, as doubles.

    One row per column: ``column, count, mean, stddev, min, max``.
    """
    long = stack_columns(df, columns)
    v = F.col("value")
    return long.groupBy("column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def discrete_quantiles(df: DataFrame, columns: Sequence[str],
                       ps: Sequence[float] = QUARTILES, buckets: int = 4096) -> DataFrame:
    """Exact discrete quantiles: observed values, one row per column and p.

    The p-quantile is the smallest value whose share of values less than or
    equal to it is at least p: rank ``ceil(p * n)`` (from 1) of the
    column's ``n`` sorted values.  NULL and NaN are ignored; a column without values gives
    NULL.  Values are counted per column and distinct value first, and
    ranks come from bucketed running counts, so no column is gathered into
    one task.
    """
    long = stack_columns(df, columns)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_count"))
    ranked = _ranked_values(counts, ["column"], "value", "_count", present("value"), buckets)
    aggs = [F.max("_n").alias("_np")]
    for i, p in enumerate(ps):
        r = F.greatest(F.ceil(F.col("_n") * F.lit(float(p))) - 1, F.lit(0))
        hit = F.col("_v").isNotNull() & (F.col("_first") <= r) & (r < F.col("_first") + F.col("_pc"))
        aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"q{i}"))
    wide = ranked.groupBy("column").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").alias("value"))
                        for i, p in enumerate(ps)])
    return wide.select("column", F.inline(entries))


def equal_share_cuts(counts: DataFrame, keys: Sequence[str], parts: int = 10, value: str = "value",
                     count: str = "count", buckets: int = 4096) -> DataFrame:
    """Observed values that cut each group into ``parts`` of equal share: ``keys..., cuts`` in ascending order.

    ``counts`` has the number of rows per group and distinct value.  The k-th cut is the smallest value with at least
    ``k / parts`` of the values at or below it; equal cuts are one.  NULL and NaN are ignored, and a group
    without other values has no row.
    """
    ranked = _ranked_values(counts, keys, value, count, present(value), buckets)
    below, upto = F.col("_first") * parts, (F.col("_first") + F.col("_pc")) * parts
    reached = F.exists(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: (below < k * F.col("_n")) & (k * F.col("_n") <= upto))
    return ranked.where(F.col("_v").isNotNull() & reached).groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias("cuts"))


def approx_quantiles(long: DataFrame, keys: Sequence[str], value: str = "value",
                     ps: Sequence[float] = QUARTILES, rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles within a relative rank error, one row per group and p.

    Uses Spark's mergeable quantile sketch, whose memory is bounded by the
    accuracy rather than the data.  Returned values are observed values.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    agg = long.groupBy(*keys).agg(
        F.percentile_approx(present(value), list(ps), accuracy).alias("_q"))
    entries = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                           F.col("_q").alias("value"))
    return agg.select(*keys, F.inline(entries))


def null_rates(df: DataFrame, columns: Sequence[str] | None = None,
               nan_is_null: bool = False, places: int = 2) -> DataFrame:
    """Percentage of NULL rows per column, in column order, in one pass.

    With ``nan_is_null`` a NaN in a floating column also counts as missing.
    One row per column: ``column, null_pct``.
    """
    columns = list(columns or df.columns)
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def missing(c: str) -> Column:
        col = F.col(c)
        if nan_is_null and fields[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(columns)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"),
                 round_half_up(percent_of(f"_m{i}", "_n"), places).alias("null_pct"))
        for i, c in enumerate(columns)
    ])
    return agg.select(F.inline(entries)).select("column", "null_pct")


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).count()


def share_of_total(df: DataFrame, key: str, places: int = 5) -> DataFrame:
    """Each group's row count and share of all rows in percent.

    The total is a scalar subquery, so no window gathers the groups into
    one task.  Shares are rounded half to even.
    """
    counts = df.groupBy(key).count()
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(key, "count",
                         round_half_even(percent_of("count", total), places).alias("share_pct"))
