"""Jobs over the offline snapshot and the online serving table.

Offline/online skew checks driven by the rule table, column profiles of
either table, and the row-level helpers (flags, fills, filters, joins,
orderings) that the skew and drift reports are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.measures import (
    percent_text,
    point_diff,
    relative_change,
    symmetric_diff,
)
from driftlens.operators.ordering import first_rows, number_rows, pair_by_position
from driftlens.operators.profile import (
    QUARTILES,
    approx_quantiles as approx_quantiles_of,
    describe_columns,
    discrete_quantiles,
    null_rates as null_rates_of,
    present,
    share_of_total,
    stack_columns,
)
from driftlens.operators.skew import (
    alert_messages,
    load_rules,
    pair_category_shares,
    pair_null_rates,
    pair_numeric_drift,
    pairs_of,
    skew_alerts,
    validate_rules,
)
from driftlens.plans.io import read_written
from driftlens.session import job_folder
from driftlens.sources.tables import empty_table, read_table, utc_date

SERVING_NUMBERS = ["user_age", "orders_cnt", "avg_amt"]
OFFLINE_NUMBERS = ["age", "order_num", "avg_amount"]


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "offline_profile"), read_table(spark, root, "online_profile")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drift_rules")


def _checked_pairs(spark: SparkSession, root: str, categorical: bool | None):
    base, cur = _sides(spark, root)
    rules = load_rules(_rules(spark, root))
    validate_rules(rules, base, cur)
    return base, cur, pairs_of(rules, categorical)


def offline_online_skew_alerts(spark: SparkSession, root: str,
                               output: str | None = None) -> DataFrame:
    """Rule-driven skew job: validate the rules, write the alert table and return it."""
    base, cur = _sides(spark, root)
    alerts = skew_alerts(base, cur, _rules(spark, root))
    path = output or job_folder(spark, "skew_alerts", root)
    alerts.coalesce(1).write.mode("overwrite").parquet(path)
    return read_written(spark, path, SKEW_TABLE_SCHEMA)


def skew_alerts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The rule-driven skew check of the offline snapshot against each serving day.

    Serving rows are grouped by the UTC day of ``served_at`` (rows without
    a time belong to no day); each day's rows are compared with the whole
    offline snapshot, so the output shows when serving began to diverge
    from training.  Output: ``dt`` then the columns of the skew alerts.
    """
    base, cur = _sides(spark, root)
    cur = cur.where(F.col("served_at").isNotNull()) \
        .withColumn("dt", F.date_format(utc_date("served_at"), "yyyy-MM-dd"))
    return skew_alerts(base, cur, _rules(spark, root), by=["dt"])


SKEW_TABLE_SCHEMA = ("rule_id int, base_field string, cur_field string, kind string, "
                     "threshold double, base_null_pct double, cur_null_pct double, detail string")


def skew_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Notification texts for the skew alerts."""
    base, cur = _sides(spark, root)
    return alert_messages(skew_alerts(base, cur, _rules(spark, root)))


def categorical_share_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of every categorical rule's fields on both sides."""
    base, cur, pairs = _checked_pairs(spark, root, True)
    shares = pair_category_shares(base, cur, pairs)
    return shares.select(F.col("base_field").alias("feature"), "category", "base_pct",
                         "cur_pct", "diff_points")


def numeric_profile_drift(spark: SparkSession, root: str,
                          threshold: float | None = None) -> DataFrame:
    """Per numeric rule field pair and statistic: both values and their difference."""
    base, cur, pairs = _checked_pairs(spark, root, False)
    drift = pair_numeric_drift(base, cur, pairs)
    if threshold is not None:
        drift = drift.where(F.col("diff_pct") > F.lit(float(threshold)))
    return drift.select(F.col("base_field").alias("feature"), "statistic", "base", "cur",
                        "diff_pct")


def numeric_drift_breaches_only(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Numeric statistics whose offline/online difference is above ``threshold``."""
    return numeric_profile_drift(spark, root, threshold)


def skew_null_rate_compare(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate of each rule field pair on both sides and the gap."""
    base, cur, pairs = _checked_pairs(spark, root, None)
    rates = pair_null_rates(base, cur, pairs)
    return rates.withColumn("gap", F.abs(F.col("base_null_pct") - F.col("cur_null_pct")))


def drift_measures(spark: SparkSession, root: str) -> DataFrame:
    """The three drift measures on the device shares of both sides."""
    base, cur = _sides(spark, root)
    shares = pair_category_shares(base, cur, [("device", "device_type")], places=None)
    return shares.select(
        F.col("category").alias("device"),
        symmetric_diff("base_pct", "cur_pct").alias("sym"),
        point_diff("base_pct", "cur_pct").alias("gap"),
        relative_change("base_pct", "cur_pct").alias("change"),
        percent_text("cur_pct").alias("pct_text"))


def auto_numeric_profile(spark: SparkSession, root: str, table: str = "offline_profile") -> DataFrame:
    """Discrete quartiles, mean and stddev of every numeric column in the table's schema."""
    df = read_table(spark, root, table)
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("byte", "short", "integer", "long", "float",
                                            "double") or f.dataType.typeName().startswith("decimal")]
    if not numeric:
        return empty_table(spark, "attribute string, q1 double, q2 double, q3 double, "
                                  "mean double, stddev double")
    long = stack_columns(df, numeric, name="attribute").withColumn("value", present("value"))
    moments = long.groupBy("attribute").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    quartiles = discrete_quantiles(df, numeric).groupBy(F.col("column").alias("attribute")).agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(f"q{i + 1}") for i, p in enumerate(QUARTILES)])
    return quartiles.join(moments, "attribute")


def describe_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min and max of the serving table's numeric columns."""
    return describe_columns(_sides(spark, root)[1], SERVING_NUMBERS)


def unpivot_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The describe table, wide by attribute, unpivoted to ``summary, attribute, value``."""
    desc = describe_numeric_columns(spark, root)
    # Wide table: one row per statistic, one column per attribute.
    stats = ["count", "mean", "stddev", "min", "max"]
    long = desc.select("column", F.inline(F.array(*[
        F.struct(F.lit(s).alias("summary"), F.col(s).cast("double").alias("v")) for s in stats])))
    wide = long.groupBy("summary").pivot("column", SERVING_NUMBERS).agg(F.first("v"))
    return wide.unpivot(["summary"], SERVING_NUMBERS, "attribute", "value")


def discrete_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete quartiles of the offline numeric columns."""
    return discrete_quantiles(_sides(spark, root)[0], OFFLINE_NUMBERS)


def approx_quantiles(spark: SparkSession, root: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of the serving numeric columns within ``rank_error``."""
    long = stack_columns(_sides(spark, root)[1], SERVING_NUMBERS)
    return approx_quantiles_of(long, ["column"], "value", rank_error=rank_error)


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    """NULL percentage of every serving column, in schema order."""
    return null_rates_of(_sides(spark, root)[1])


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows per city, NULL city as its own group."""
    return _sides(spark, root)[1].groupBy("city_name").count()


def city_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each serving city's rows and share of all rows."""
    return share_of_total(_sides(spark, root)[1], "city_name")


def missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """1/0 presence flags of the serving table's nullable fields."""
    cur = _sides(spark, root)[1]

    def flag(c: str):
        return F.col(c).isNotNull().cast("int")

    return cur.select("serve_id", flag("gender").alias("has_gender"), flag("user_age").alias("has_age"),
                      flag("city_name").alias("has_city"), flag("avg_amt").alias("has_amount"))


def filter_heavy_buyers(spark: SparkSession, root: str, t: int = 10) -> DataFrame:
    """Serving rows with more than ``t`` orders."""
    cur = _sides(spark, root)[1]
    return cur.where(F.col("orders_cnt") > t).select("serve_id", "uid", "orders_cnt")


def replace_nan_amounts(spark: SparkSession, root: str, default: float = 0.0) -> DataFrame:
    """Offline amounts with NaN replaced by ``default``; NULL stays NULL."""
    base = _sides(spark, root)[0]
    return base.select("user_id", F.nanvl("avg_amount", F.lit(default)).alias("avg_amount"))


def adult_flag_with_null_column(spark: SparkSession, root: str, t: int = 18) -> DataFrame:
    """Adult flag (age at least ``t``) and a typed all-NULL placeholder column."""
    base = _sides(spark, root)[0]
    return base.select("user_id", (F.col("age") >= t).alias("adult"),
                       F.lit(None).cast("double").alias("placeholder"))


def join_profile_using_user(spark: SparkSession, root: str) -> DataFrame:
    """Offline and online rows of the same user, joined on a shared ``user_id``."""
    base, cur = _sides(spark, root)
    online = cur.select(F.col("uid").alias("user_id"), "serve_id", "user_age")
    return base.select("user_id", "age").join(online, "user_id") \
        .select("user_id", "serve_id", "age", "user_age")


def profile_serving_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of offline users and serving rows on user id.

    The offline table has one row per user, so the full join is written as
    serving rows left-joined to their user plus offline users with no
    serving row.  Both parts are joins that Spark can split when one user
    holds a large share of the serving rows; a sort-merge full outer join
    would buffer that user's rows in one task.
    """
    base, cur = _sides(spark, root)
    users = base.select("user_id", "age")
    served = cur.select("uid", "serve_id", "user_age")
    matched = served.join(users, served["uid"] == users["user_id"], "left") \
        .select("user_id", "serve_id", "age", "user_age")
    unserved = users.join(served.select("uid").distinct(), users["user_id"] == F.col("uid"), "left_anti") \
        .select("user_id", F.lit(None).cast("bigint").alias("serve_id"), "age",
                F.lit(None).cast("bigint").alias("user_age"))
    return matched.unionByName(unserved)


def rank_servings_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """All serving rows numbered by amount, largest first, ties by serve id."""
    cur = _sides(spark, root)[1].select("serve_id", "avg_amt")
    numbered = number_rows(cur, [F.col("avg_amt").desc_nulls_last(), F.col("serve_id").asc()])
    return numbered.select("position", "serve_id", "avg_amt")


def first_servings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` serving rows by time, then serve id, numbered by position."""
    cur = _sides(spark, root)[1].select("serve_id", "served_at")
    return first_rows(cur, [F.col("served_at"), F.col("serve_id")], n)


def pair_ranked_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """The n-th most common offline city next to the n-th most common online city."""
    base, cur = _sides(spark, root)

    def ranked(df: DataFrame, col: str, side: str) -> DataFrame:
        counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
        numbered = number_rows(counts, [F.col("count").desc(), F.col(col).asc()])
        return numbered.select(F.col("position").cast("int"), F.col(col).alias(f"{side}_city"),
                               F.col("count").alias(f"{side}_count"))

    paired = pair_by_position(ranked(base, "city", "base"), ranked(cur, "city_name", "cur"))
    return paired.select("position", "base_city", "base_count", "cur_city", "cur_count")
