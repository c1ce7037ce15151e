"""Jobs over the model log's packed features: decoding, profiles and day-over-day drift.

All jobs read the log once, filtered to the days they need (the filter
reaches the scan as partition equality), decode features with built-in
expressions and aggregate per day and feature.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlens.functions.measures import array_text, fixed_text, flatten_text, percent_of, relative_change
from driftlens.operators.alerts import (
    compare_paired,
    drift_alerts,
    pair_sides,
    report_lines,
    running_features,
)
from driftlens.operators.features import (
    expand_features,
    feature_values,
    load_slots,
    monitored,
    packed_column,
)
from driftlens.operators.profile import (
    QUARTILES,
    STATISTICS,
    approx_quantiles,
    equal_share_cuts,
    feature_profile,
    to_long_statistics,
)
from driftlens.functions.decode import packed_value
from driftlens.plans.io import read_written, with_markers, write_partitions, written_once
from driftlens.session import job_folder
from driftlens.sources.tables import as_date, partition_date, read_table, scan_day, scan_days

BASE_DAY = "2024-03-07"
CUR_DAY = "2024-03-08"
THRESHOLD = 10.0
ALERT_TABLE_SCHEMA = ("rank int, feature string, missing_change_pct double, severity double, "
                      "detail string, base_dt string, cur_dt string")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_log")


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_slots")


def day_feature_values(spark: SparkSession, root: str, days: list[str] | None = None,
                       features: list[str] | None = None, only_monitored: bool = True) -> DataFrame:
    """Long feature values ``dt, feature, sentinel, value`` of the chosen days (all by default)."""
    layout = load_slots(_slots(spark, root))
    chosen = monitored(layout, features) if only_monitored else layout
    log = _log(spark, root)
    if days is not None:
        log = scan_days(log, days)
    return feature_values(log, chosen, keep=[partition_date().alias("dt")])


def expected_features(spark: SparkSession, root: str, features: list[str] | None = None) -> DataFrame:
    """The monitored features to report, read from the slot table."""
    slots = _slots(spark, root).where(F.col("monitored"))
    if features is not None:
        monitored(load_slots(_slots(spark, root)), features)
        slots = slots.where(F.col("feature").isin(features))
    return slots.select("feature")


def day_profiles(spark: SparkSession, root: str, days: list[str] | None = None,
                 features: list[str] | None = None, exclude_sentinel: bool = True) -> DataFrame:
    """Feature profile per partition day (``dt``) and monitored feature."""
    values = day_feature_values(spark, root, days, features)
    return feature_profile(values, ["dt"], exclude_sentinel=exclude_sentinel)


def _paired_days(spark: SparkSession, root: str, base_day: str, cur_day: str,
                 features: list[str] | None, exclude_sentinel: bool = True) -> DataFrame:
    """Both days' profiles side by side, from one scan and one profile aggregate."""
    base_day, cur_day = as_date(base_day).isoformat(), as_date(cur_day).isoformat()
    prof = day_profiles(spark, root, [base_day, cur_day], features, exclude_sentinel)
    # A day compared with itself is both sides.
    sides = F.filter(F.array(F.when(F.col("dt") == base_day, "base"), F.when(F.col("dt") == cur_day, "cur")),
                     lambda side: side.isNotNull())
    return pair_sides(prof.withColumn("side", F.explode(sides)))


def compare_days(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                 cur_day: str = CUR_DAY, features: list[str] | None = None,
                 exclude_sentinel: bool = True) -> DataFrame:
    """Missing rates and statistic differences of two log days, per feature."""
    paired = _paired_days(spark, root, base_day, cur_day, features, exclude_sentinel)
    return compare_paired(expected_features(spark, root, features), paired)


def feature_drift_alerts(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                         cur_day: str = CUR_DAY, missing_threshold: float = THRESHOLD,
                         stat_threshold: float = THRESHOLD, features: list[str] | None = None,
                         severity: str = "max", exclude_sentinel: bool = True) -> DataFrame:
    """Ranked drift alerts of ``cur_day`` against ``base_day`` (with the breach list)."""
    compared = compare_days(spark, root, base_day, cur_day, features, exclude_sentinel)
    return drift_alerts(compared, [], missing_threshold, stat_threshold, severity)


def daily_feature_drift_alerts(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                               cur_day: str = CUR_DAY, missing_threshold: float = THRESHOLD,
                               stat_threshold: float = THRESHOLD,
                               features: list[str] | None = None, severity: str = "max",
                               output: str | None = None, exclude_sentinel: bool = True) -> DataFrame:
    """Day-over-day drift job: write the day pair's alert table and return it.

    Output: ``rank, feature, missing_change_pct, severity, detail``.  The
    table is partitioned by ``base_dt`` and ``cur_dt``; rerunning a pair
    replaces it.
    """
    alerts = feature_drift_alerts(spark, root, base_day, cur_day, missing_threshold,
                                  stat_threshold, features, severity, exclude_sentinel)
    path = output or job_folder(spark, "feature_drift_alerts", root)
    b, c = as_date(base_day).isoformat(), as_date(cur_day).isoformat()
    table = alerts.drop("breaches").withColumn("base_dt", F.lit(b)).withColumn("cur_dt", F.lit(c))
    parts = ["base_dt", "cur_dt"]
    write_partitions(with_markers(table, [(b, c)], parts).coalesce(1), path, parts)
    written = read_written(spark, path, ALERT_TABLE_SCHEMA) \
        .where((F.col("base_dt") == b) & (F.col("cur_dt") == c) & F.col("rank").isNotNull())
    return written.select(F.col("rank").cast("int"), "feature", "missing_change_pct",
                          "severity", "detail")


def drift_alert_report_lines(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                             cur_day: str = CUR_DAY, missing_threshold: float = THRESHOLD,
                             stat_threshold: float = THRESHOLD) -> DataFrame:
    """One ranked report line per alert of the day-over-day job."""
    alerts = feature_drift_alerts(spark, root, base_day, cur_day, missing_threshold, stat_threshold)
    return report_lines(alerts, missing_threshold)


def running_feature_lists(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                          cur_day: str = CUR_DAY) -> DataFrame:
    """Cumulative list of alerting features, most severe first, ties sharing a frame."""
    return running_features(feature_drift_alerts(spark, root, base_day, cur_day))


def breach_detail_lists(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                        cur_day: str = CUR_DAY, threshold: float = THRESHOLD) -> DataFrame:
    """Per feature with a breach: ``(statistic, diff)`` structs in ascending order of diff."""
    from driftlens.operators.alerts import breaches

    compared = compare_days(spark, root, base_day, cur_day)
    out = compared.select("feature", breaches("diffs", threshold).alias("breaches"))
    return out.where(F.size("breaches") > 0)


def breach_counts(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                  cur_day: str = CUR_DAY, threshold: float = THRESHOLD) -> DataFrame:
    """Per monitored feature, how many statistics moved by more than ``threshold``."""
    compared = compare_days(spark, root, base_day, cur_day)
    n = F.size(F.filter("diffs", lambda d: d["diff"] > F.lit(float(threshold))))
    return compared.select("feature", n.cast("bigint").alias("breaches"))


def breach_text_join(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                     cur_day: str = CUR_DAY, threshold: float = THRESHOLD) -> DataFrame:
    """Breach lists rendered as text: ``[name,name]`` and ``d.dd,d.dd``."""
    lists = breach_detail_lists(spark, root, base_day, cur_day, threshold)
    names = array_text(F.transform("breaches", lambda b: b["statistic"]), ",", "[", "]")
    nested = F.transform("breaches", lambda b: F.array(fixed_text(b["diff"], 2)))
    return lists.select("feature", names.alias("names"), flatten_text(nested, ",").alias("diffs"))


def daily_missing_rate_drift(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                             cur_day: str = CUR_DAY) -> DataFrame:
    """Sentinel missing rate of each monitored feature on both days, and its change."""
    base_day, cur_day = as_date(base_day).isoformat(), as_date(cur_day).isoformat()
    missing = F.coalesce(F.col("value") == F.col("sentinel"), F.lit(False))

    def rate(day: str) -> Column:
        rows = F.count_if(F.col("dt") == day)
        return F.round(percent_of(F.count_if((F.col("dt") == day) & missing), rows), 6)

    rates = day_feature_values(spark, root, sorted({base_day, cur_day})).groupBy("feature").agg(
        rate(base_day).alias("base_pct"), rate(cur_day).alias("cur_pct"))
    return expected_features(spark, root).join(rates, "feature", "left").select(
        "feature", "base_pct", "cur_pct", relative_change("base_pct", "cur_pct").alias("change_pct"))


def numeric_feature_profile(spark: SparkSession, root: str, day: str = BASE_DAY) -> DataFrame:
    """Long profile ``feature, statistic, value`` of one log day."""
    prof = day_profiles(spark, root, [as_date(day).isoformat()])
    wide = expected_features(spark, root).join(prof.drop("dt"), "feature", "left")
    return to_long_statistics(wide.select("feature", *STATISTICS), ["feature"])


def union_side_profiles(spark: SparkSession, root: str, base_day: str = BASE_DAY,
                        cur_day: str = CUR_DAY) -> DataFrame:
    """Both days' long profiles stacked and tagged ``base`` / ``cur``."""
    base = numeric_feature_profile(spark, root, base_day).select(F.lit("base").alias("side"), "*")
    cur = numeric_feature_profile(spark, root, cur_day).select(F.lit("cur").alias("side"), "*")
    return base.union(cur)


def pivot_statistics(spark: SparkSession, root: str, day: str = BASE_DAY) -> DataFrame:
    """The long profile pivoted back to one column per statistic."""
    long = numeric_feature_profile(spark, root, day)
    return long.groupBy("feature").pivot("statistic", list(STATISTICS)).agg(F.first("value"))


def quartile_columns(spark: SparkSession, root: str, day: str = BASE_DAY) -> DataFrame:
    """Each feature's quartile array spread into ``q1, q2, q3``."""
    long = numeric_feature_profile(spark, root, day)
    arrays = (long.where(F.col("statistic").isin("p25", "p50", "p75"))
              .groupBy("feature")
              .agg(F.sort_array(F.collect_list(F.struct("statistic", "value"))).alias("_q")))
    quartiles = F.transform("_q", lambda s: s["value"])
    return arrays.select("feature", *[F.get(quartiles, i).alias(f"q{i + 1}") for i in range(3)])


def feature_trend_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate, mean, stddev and median of every monitored feature for every day."""
    prof = day_profiles(spark, root)
    return prof.select("dt", "feature", "missing_pct", "mean", "stddev", F.col("p50"))


def sentinel_rates_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of sentinel-valued features per day, over every slot."""
    values = day_feature_values(spark, root, only_monitored=False)
    prof = values.groupBy("dt", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("value") == F.col("sentinel"), F.lit(False))).alias("s"))
    return prof.select("dt", "feature",
                       F.round(F.col("s") * 100.0 / F.col("n"), 6).alias("sentinel_pct"))


def approx_feature_quartiles(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of present values per day and monitored feature."""
    values = day_feature_values(spark, root)
    present = values.where(F.col("value").isNotNull() & (F.col("value") != F.col("sentinel")))
    return approx_quantiles(present, ["dt", "feature"], "value", QUARTILES, rank_error) \
        .select("dt", "feature", "p", "value")


def expand_packed_features(spark: SparkSession, root: str) -> DataFrame:
    """Every log row with one double column per slot, named by feature."""
    layout = load_slots(_slots(spark, root))
    return expand_features(_log(spark, root), layout, keep=["log_id"])


def packed_value_at(spark: SparkSession, root: str) -> DataFrame:
    """Raw value text of each slot's pair, per distinct log row."""
    layout = load_slots(_slots(spark, root))
    log = _log(spark, root).select("log_id", packed_column().alias("_packed")) \
        .dropDuplicates(["log_id"])
    entries = F.array(*[F.struct(F.lit(s.slot).alias("slot"),
                                 packed_value(F.col("_packed"), s.slot).alias("value"))
                        for s in layout])
    return log.select("log_id", F.inline(entries))


def select_log_day(spark: SparkSession, root: str, day: str | _dt.date = BASE_DAY) -> DataFrame:
    """One day partition of the model log, partition columns dropped."""
    log = scan_day(_log(spark, root), as_date(day))
    return log.select("log_id", "user_id", "logged_at", "param")


BACKFILL_SCHEMA = ("rank int, feature string, missing_change_pct double, severity double, "
                   "detail string, dt string")


def all_pair_alerts(spark: SparkSession, root: str, days: list[str],
                    missing_threshold: float = THRESHOLD,
                    stat_threshold: float = THRESHOLD) -> DataFrame:
    """Alerts of every day ``d`` of ``days`` against ``d - 1`` in one plan.

    Only the partitions of the days and their previous days are read, and
    each day's profile is computed once: it serves as the current side of
    its own pair and as the base side of the next.  A day whose previous
    day has no rows gets the ``no data`` alerts.  Output: ``dt, rank,
    feature, missing_change_pct, severity, detail, breaches``.
    """
    previous = [(as_date(d) - _dt.timedelta(days=1)).isoformat() for d in days]
    needed = sorted(set(days) | set(previous))
    layout = monitored(load_slots(_slots(spark, root)))
    names = F.array(*[F.lit(s.feature) for s in layout])
    expected = spark.createDataFrame([(d,) for d in days], "dt string") \
        .select("dt", F.explode(names).alias("feature"))
    prof = day_profiles(spark, root, needed)
    # Each day's profile is the current side of its own day and the base
    # side of the next day; one pairing aggregate replaces a self-join.
    next_day = F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd")
    roles = F.array(F.struct(F.col("dt").alias("_dt"), F.lit("cur").alias("_side")),
                    F.struct(next_day.alias("_dt"), F.lit("base").alias("_side")))
    sided = prof.select("*", F.inline(roles)).drop("dt") \
        .withColumnRenamed("_dt", "dt").withColumnRenamed("_side", "side")
    compared = compare_paired(expected, pair_sides(sided, ["dt"]), ["dt"])
    return drift_alerts(compared, ["dt"], missing_threshold, stat_threshold)


def drift_alerts_backfill(spark: SparkSession, root: str, output: str | None = None,
                          days_per_run: int | None = None, rerun: Sequence[str] = ()) -> DataFrame:
    """Day-over-day alerts for every consecutive pair of log days, restartable.

    Days already computed, with or without alerts, are skipped unless
    ``rerun`` names them; then their alerts are replaced.  The rest are computed
    by one plan and one atomic commit of their ``dt`` partitions, or
    ``days_per_run`` at a time.  Returns the whole alert table.
    """
    from driftlens.plans.io import written_values
    from driftlens.sources.tables import read_table as _read

    path = output or job_folder(spark, "feature_drift_backfill", root)
    done = written_values(spark, path, "dt")
    all_days = sorted(r.dt for r in _read(spark, root, "model_log")
                      .select("year", "month", "day").distinct()
                      .select(partition_date().alias("dt")).collect())
    todo = [d for d in all_days[1:] if d not in done or d in rerun]
    step = days_per_run or max(1, len(todo))
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        alerts = with_markers(all_pair_alerts(spark, root, chunk).drop("breaches"), [(d,) for d in chunk], ["dt"])
        write_partitions(alerts.repartition("dt"), path, ["dt"])
    if not (todo or done):
        return spark.createDataFrame([], BACKFILL_SCHEMA).select(
            "dt", "rank", "feature", "missing_change_pct", "severity", "detail")
    return read_written(spark, path, BACKFILL_SCHEMA).where("rank is not null").select(
        "dt", "rank", "feature", "missing_change_pct", "severity", "detail")


def log_day_list(spark: SparkSession, root: str) -> list[str]:
    """The log's partition days in order, as ``yyyy-MM-dd`` text (one per day)."""
    return sorted(r.dt for r in _log(spark, root).select("year", "month", "day").distinct()
                  .select(partition_date().alias("dt")).collect())


def all_pair_alerts_of_log(spark: SparkSession, root: str) -> DataFrame:
    """``all_pair_alerts`` for every log day after the first (without breach lists)."""
    days = log_day_list(spark, root)
    return all_pair_alerts(spark, root, days[1:]).select(
        "dt", "rank", "feature", "missing_change_pct", "severity", "detail")


TREND_SCHEMA = ("dt string, feature string, alerting boolean, severity double, "
                "missing_change_pct double, alert_streak bigint")


def feature_drift_severity_trend(spark: SparkSession, root: str,
                                 missing_threshold: float = THRESHOLD,
                                 stat_threshold: float = THRESHOLD) -> DataFrame:
    """Day-by-day drift state of every monitored feature, for trend dashboards.

    One row per log day after the first and monitored feature: whether the
    feature alerted against the previous day, the alert's severity and
    missing-rate change (NULL without an alert), and ``alert_streak``, the
    number of consecutive log days up to and including this one on which
    the feature alerted (0 when it did not).  The alerts of all days come
    from one plan (``all_pair_alerts``); the trend windows run over the
    small table of features by days.
    """
    days = log_day_list(spark, root)[1:]
    if not days:
        return spark.createDataFrame([], TREND_SCHEMA)
    alerts = all_pair_alerts(spark, root, days, missing_threshold, stat_threshold) \
        .select("dt", "feature", "severity", "missing_change_pct", F.lit(True).alias("_hit"))
    names = F.array(*[F.lit(s.feature) for s in monitored(load_slots(_slots(spark, root)))])
    grid = spark.createDataFrame([(d,) for d in days], "dt string") \
        .select("dt", F.explode(names).alias("feature"))
    marked = grid.join(alerts, ["dt", "feature"], "left") \
        .withColumn("alerting", F.coalesce(F.col("_hit"), F.lit(False)))
    upto = Window.unboundedPreceding, Window.currentRow
    calm_days = F.sum(F.when(F.col("alerting"), 0).otherwise(1)).over(
        Window.partitionBy("feature").orderBy("dt").rowsBetween(*upto))
    marked = marked.withColumn("_run", calm_days)
    streak = F.count_if(F.col("alerting")).over(
        Window.partitionBy("feature", "_run").orderBy("dt").rowsBetween(*upto))
    return marked.select("dt", "feature", "alerting", "severity", "missing_change_pct",
                         streak.cast("bigint").alias("alert_streak"))


def feature_stability_index(spark: SparkSession, root: str, base_days: int = 7, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each monitored feature and day against the first ``base_days`` log days.

    The base's deciles cut the values into fixed bins; missing values (sentinel or NULL) are one more.  The index adds up
    ``(cur - base) * ln(cur / base)`` over the bins' shares of rows, none taken as less than ``least_share``.  It stays near
    0 while a day looks like the base, and high if a shift lasts.  Output: ``dt, feature, psi`` for every later day.
    """
    days = log_day_list(spark, root)
    value = F.when(~F.coalesce(F.col("value") == F.col("sentinel"), F.lit(False)), F.col("value"))
    counts = written_once(day_feature_values(spark, root).groupBy("dt", "feature", value.alias("value")).agg(
        F.count(F.lit(1)).alias("count")), "feature-value-counts")
    # The base is one period without a day.
    period = F.when(~F.col("dt").isin(days[:base_days]), F.col("dt")).alias("dt")
    base = counts.where(period.isNull()).groupBy("feature", "value").agg(F.sum("count").alias("count"))
    cuts = expected_features(spark, root).join(equal_share_cuts(base, ["feature"]), "feature", "left") \
        .select("feature", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts"))
    place = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    rows = counts.join(cuts, "feature").groupBy(period, "feature", place.alias("bin")).agg(F.sum("count").alias("count"))
    # From here on there are at most a dozen rows per feature and day.
    filled = rows.groupBy("dt", "feature").agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"), F.sum("count").alias("total"))
    first = filled.where("dt is null").select("feature", F.col("bins").alias("base_bins"), F.col("total").alias("base_total"))
    later = filled.where("dt is not null").join(first, "feature").join(cuts, "feature")

    def share(bins: str, total: str, at: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(bins, at), F.lit(0)) / F.col(total), F.lit(least_share))

    def part(at: Column) -> Column:
        cur, old = share("bins", "total", at), share("base_bins", "base_total", at)
        return (cur - old) * F.ln(cur / old)

    psi = F.aggregate(F.transform(F.sequence(F.lit(-1), F.size("cuts")), part), F.lit(0.0), lambda total, x: total + x)
    return later.select("dt", "feature", psi.alias("psi"))
