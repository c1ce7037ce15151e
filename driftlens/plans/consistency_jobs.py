"""Jobs that compare what was logged with what was served, request by request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.operators.asof import latest_earlier
from driftlens.operators.features import expand_features, load_slots
from driftlens.operators.profile import present
from driftlens.sources.tables import read_table, utc_date

#: Logged feature and the serving column that it was taken from.
SERVED_AS = {"age": "user_age", "order_num": "orders_cnt", "avg_amount": "avg_amt"}


def scored_vs_served_features(spark: SparkSession, root: str, served_as: Mapping[str, str] = SERVED_AS) -> DataFrame:
    """Whether models scored with the features that were last served, per UTC day and feature.

    Each request, counted once however often it was delivered, is matched with its user's latest
    serving row that is not later.  Output: ``dt, feature, requests, unserved`` (without a serving
    row), ``one_missing`` (the value is missing on exactly one side) and ``differing`` (both sides
    have a value, but not the same).
    """
    slots = [s for s in load_slots(read_table(spark, root, "feature_slots")) if s.feature in served_as]
    if unknown := {*served_as} - {s.feature for s in slots}:
        raise ValueError(f"features without a slot: {sorted(unknown)}")
    log = expand_features(read_table(spark, root, "model_log"), slots, keep=["log_id", "user_id", F.col("logged_at").alias("at")])
    logged = [F.when(~F.coalesce(F.col(s.feature) == F.lit(s.sentinel), F.lit(False)), present(s.feature)).alias(s.feature) for s in slots]
    requests = log.dropDuplicates(["log_id"]).select("user_id", "at", *logged)
    served = read_table(spark, root, "online_profile").select(
        F.col("uid").alias("user_id"), F.col("served_at").alias("at"), "serve_id",
        *[present(F.col(c).cast("double")).alias(c) for c in dict.fromkeys(served_as.values())])
    matched = latest_earlier(requests, served, ["user_id"], "at", tie=["serve_id"], name="served")
    has_row = F.col("served").isNotNull()

    def counts(feature: str) -> Column:
        ours, theirs = F.col(feature), F.col("served").getField(served_as[feature])
        return F.struct(F.lit(feature).alias("feature"), F.count_if(has_row & (ours.isNull() != theirs.isNull())).alias("one_missing"),
                        F.count_if(has_row & (ours != theirs)).alias("differing"))

    days = matched.groupBy(F.date_format(utc_date("at"), "yyyy-MM-dd").alias("dt")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~has_row).alias("unserved"), F.array(*[counts(s.feature) for s in slots]).alias("features"))
    return days.select("dt", "requests", "unserved", F.inline("features")).select("dt", "feature", "requests", "unserved", "one_missing", "differing")
