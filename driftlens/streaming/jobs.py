"""Streaming versions of the daily jobs (Structured Streaming).

* ``feature_profile_stream`` keeps per-day feature statistics as a
  streaming aggregation; each micro-batch rewrites only the days it
  changed.
* ``hourly_missing_rate_alerts`` counts missing features by hour of the
  request.  Spark keeps the ids seen and the counts as state, so repeats
  count once and a late row revises its hour whenever it arrives.
* ``label_join_stream`` and ``daily_auc_stream`` read offers, outcomes and
  (for AUC) the model log as one unioned stream.  Every micro-batch is
  stored by source and day, then the days it touched are recomputed from
  the stored rows with the batch operators, so a late outcome revises its
  day whenever it arrives.  The stored rows are the job's state: they
  survive restarts, and a replayed micro-batch overwrites its own files.
  Logged scores are decoded before they are stored, so a revised day does
  not decode its log again.

All queries run with a checkpoint below the shared folder and
``availableNow``, processing what has arrived and stopping; scheduled
again, they resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.measures import percent_of, relative_change
from driftlens.operators.evaluation import auc_per_key, labelled_scores, predictions
from driftlens.operators.evaluation import with_outcome_flag
from driftlens.operators.features import feature_number, feature_values, load_slots, monitored
from driftlens.plans.io import partition_values, read_written, write_partitions
from driftlens.session import job_folder
from driftlens.sources.files import read_stream_table
from driftlens.sources.tables import partition_date, read_table, table_path

PROFILE_SCHEMA = ("dt string, feature string, n bigint, sentinel_n bigint, mean double, "
                  "stddev double")
HOUR_SCHEMA = "feature string, requests bigint, missing bigint, hour bigint"
COUNTS_SCHEMA = "dt string, positives bigint, negatives bigint"
AUC_SCHEMA = "dt string, positives bigint, negatives bigint, auc double"


def _stream(spark: SparkSession, root: str, name: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return read_stream_table(spark, table_path(root, name), schema, max_files_per_trigger)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def feature_profile_stream(spark: SparkSession, root: str, output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day profiles of monitored features, maintained from a log stream.

    Output: ``dt, feature, n, missing_pct, mean, stddev`` where ``n`` counts
    the day's rows and the statistics cover values neither NULL nor
    sentinel.
    """
    folder = output or job_folder(spark, "feature_profile_stream", root)
    layout = monitored(load_slots(read_table(spark, root, "feature_slots")))
    log = _stream(spark, root, "model_log", max_files_per_trigger)
    values = feature_values(log, layout, keep=[partition_date().alias("dt")])
    v = F.col("value")
    is_sentinel = F.coalesce(v == F.col("sentinel"), F.lit(False))
    clean = F.when(~is_sentinel & ~F.isnan(v), v)
    agg = values.groupBy("dt", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_sentinel).alias("sentinel_n"),
        F.avg(clean).alias("mean"), F.stddev_samp(clean).alias("stddev"))
    table = f"{folder}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Update mode hands over every feature of each changed day, so
        # replacing those day partitions keeps the table complete.
        write_partitions(batch.select("feature", "n", "sentinel_n", "mean", "stddev", "dt"),
                         table, ["dt"])

    _run(agg.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")
    prof = read_written(spark, table, PROFILE_SCHEMA)
    return prof.select("dt", "feature", "n",
                       F.round(F.col("sentinel_n") * 100.0 / F.col("n"), 6).alias("missing_pct"),
                       "mean", "stddev")


def hourly_missing_rate_alerts(spark: SparkSession, root: str, output: str | None = None, threshold: float = 45.0,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing rate of each monitored feature per hour against the day before, kept current from the log stream.

    Hours are those of ``logged_at`` in UTC.  A request counts once, however often it is delivered, and
    none is too late.  Output: ``hour, feature, requests, missing_pct, base_pct, alert`` for every hour with
    requests.  ``base_pct`` is the rate of the whole previous day.  ``alert`` says whether the hour's rate differs
    from it by ``threshold`` percent or more, or has risen from zero; both are NULL without requests on that day.

    The ids seen stay in the state store for good, spread over the shuffle partitions.  For a large log, choose
    the RocksDB store (``spark.sql.streaming.stateStore.providerClass``), which keeps them on disk.
    """
    folder = output or job_folder(spark, "hourly_missing_rates", root)
    layout = monitored(load_slots(read_table(spark, root, "feature_slots")))
    hour = F.floor(F.unix_micros("logged_at") / F.lit(3_600_000_000)).alias("hour")
    log = _stream(spark, root, "model_log", max_files_per_trigger)
    missing = [F.struct(F.lit(s.feature).alias("feature"), F.coalesce(feature_number(s) == F.lit(s.sentinel), F.lit(False)).alias("missing"))
               for s in layout]
    requests = log.select("log_id", hour, F.array(*missing).alias("features")).dropDuplicates(["log_id"])
    counts = requests.select("hour", F.inline("features")).groupBy("hour", "feature").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("missing").alias("missing"))
    table = f"{folder}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        # A changed hour arrives with all its features, so its partition is replaced as a whole.
        write_partitions(batch.select("feature", "requests", "missing", "hour").repartition("hour"), table, ["hour"])

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")
    hours = read_written(spark, table, HOUR_SCHEMA).withColumn("day", F.floor(F.col("hour") / 24))
    rate = F.round(percent_of(F.sum("missing"), F.sum("requests")), 6)
    before = hours.groupBy((F.col("day") + 1).alias("day"), "feature").agg(rate.alias("base_pct"))
    compared = hours.withColumn("missing_pct", F.round(percent_of("missing", "requests"), 6)).join(before, ["day", "feature"], "left")
    differs = F.coalesce(F.abs(relative_change("base_pct", "missing_pct")) >= F.lit(float(threshold)), F.col("missing_pct") > 0)
    return compared.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "feature", "requests", "missing_pct", "base_pct",
                           F.when(F.col("base_pct").isNotNull(), differs).alias("alert"))


def _coupon_events(spark: SparkSession, root: str, with_log: bool,
                   max_files_per_trigger: int | None) -> DataFrame:
    offers = _stream(spark, root, "coupon_offers", max_files_per_trigger) \
        .select(F.lit("offer").alias("source"), "dt", "id", "coupon", "offered_at")
    outcomes = _stream(spark, root, "redemptions", max_files_per_trigger) \
        .select(F.lit("outcome").alias("source"), "dt", "id", "fin", "recorded_at")
    events = offers.unionByName(outcomes, allowMissingColumns=True)
    if with_log:
        log = _stream(spark, root, "model_log", max_files_per_trigger) \
            .select(F.lit("log").alias("source"), partition_date().alias("dt"), "log_id",
                    F.map_filter("param", lambda key, _: key.isin("id", "predict_value")).alias("param"))
        events = events.unionByName(log, allowMissingColumns=True)
    return events


def _decoded(events: DataFrame) -> DataFrame:
    """The events with log rows as ``prediction`` rows, which hold a user id and a score vector instead of ``param``."""
    source = F.when(F.col("source") == "log", "prediction").otherwise(F.col("source")).alias("source")
    others = [c for c in events.columns if c not in ("source", "id", "param")]
    rows = predictions(events, keep=[source, *others, F.col("id").alias("event_id")], known_users=False)
    # ``param`` stays a column, as stores begun before log rows were decoded have it.
    return rows.withColumns({"id": F.coalesce("event_id", "id"), "param": F.lit(None).cast(events.schema["param"].dataType)}) \
        .drop("event_id")


def _store_and_recompute(spark: SparkSession, events: DataFrame, folder: str,
                         recompute: Callable[[DataFrame, list[str]], DataFrame]) -> str:
    """Store each micro-batch by source and day, then rewrite the touched days."""
    store, results = f"{folder}/store", f"{folder}/results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        days = Observation()
        write_partitions(batch.observe(days, F.collect_set("dt").alias("touched")), store, ["source", "dt", "batch"])
        touched = sorted(days.get["touched"])
        if touched:
            stored = spark.read.schema(batch.schema).parquet(store).where(F.col("dt").isin(touched))
            write_partitions(recompute(stored, touched), results, ["dt"])

    _run(events.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    return results


def _stored(stored: DataFrame, source: str, columns: list[str]) -> DataFrame:
    return stored.where(F.col("source") == source).select(*columns)


def label_join_stream(spark: SparkSession, root: str, output: str | None = None,
                      lo: int = 4, hi: int = 10,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per offer day, offers in range with and without a redeemed outcome.

    Output: ``dt, positives, negatives``; every in-range offer row counts
    once, and repeated outcome rows do not multiply offers.  A day whose
    offers are all out of range has zero counts.
    """
    folder = output or job_folder(spark, "label_join_stream", root)

    def recompute(stored: DataFrame, days: list[str]) -> DataFrame:
        offers = _stored(stored, "offer", ["dt", "id", "coupon"])
        outcomes = _stored(stored, "outcome", ["dt", "id", "fin"])
        flagged = with_outcome_flag(offers, outcomes, ["dt", "id"], "fin")
        counted = F.coalesce(F.col("coupon").between(lo, hi), F.lit(False))
        return flagged.groupBy("dt").agg(
            F.count_if(counted & (F.col("fin") == 1)).alias("positives"),
            F.count_if(counted & (F.col("fin") == 0)).alias("negatives")) \
            .select("positives", "negatives", "dt")

    results = _store_and_recompute(
        spark, _coupon_events(spark, root, False, max_files_per_trigger), folder, recompute)
    return read_written(spark, results, COUNTS_SCHEMA).select("dt", "positives", "negatives")


def daily_auc_stream(spark: SparkSession, root: str, output: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per log day, positives, negatives and exact AUC kept current from streams.

    Output: ``dt, positives, negatives, auc`` for every day that has log
    rows; a day whose join is empty has zero counts and NULL AUC.
    """
    folder = output or job_folder(spark, "daily_auc_stream", root)

    def recompute(stored: DataFrame, days: list[str]) -> DataFrame:
        undecoded = _stored(stored, "log", ["dt", "log_id", "param"])
        preds = _stored(stored, "prediction", ["dt", "id", "scores"]).unionByName(predictions(undecoded, keep=["dt"]))
        offers = _stored(stored, "offer", ["dt", "id", "coupon"])
        outcomes = _stored(stored, "outcome", ["dt", "id", "fin"])
        rows = labelled_scores(preds, offers, outcomes, keys=["dt"])
        # The stored files tell which days have log rows, so the log is not read for that.
        logged = partition_values((f for f in stored.inputFiles() if "/source=prediction/" in f or "/source=log/" in f), "dt")
        expected = spark.createDataFrame([(day,) for day in days if day in logged], "dt string")
        return auc_per_key(expected, rows, ["dt"]).select("positives", "negatives", "auc", "dt")

    results = _store_and_recompute(
        spark, _decoded(_coupon_events(spark, root, True, max_files_per_trigger)), folder, recompute)
    return read_written(spark, results, AUC_SCHEMA).select("dt", "positives", "negatives", "auc")
