"""Model-evaluation jobs: logged predictions, labelled coupon offers and daily AUC.

A day's evaluation reads only that day's partition of the log and that
``dt`` of offers and outcomes.  The all-days jobs run the same plan
grouped by day in one pass instead of one job per day.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.decode import char_code_at as char_code, score_texts, score_vector, to_double
from driftlens.operators.evaluation import (
    auc_per_key,
    labelled_scores,
    offers_in_range,
    predictions,
    roc_auc,
    with_outcome_flag,
)
from driftlens.operators.calibration import corrected, curve_points, isotonic_blocks
from driftlens.plans.io import read_written, write_partitions, written_once, written_values
from driftlens.session import job_folder
from driftlens.sources.tables import as_date, partition_date, read_table, scan_day, scan_dt, utc_date

DAY = "2024-03-10"
LEVELS = (4, 10)
AUC_SCHEMA = "dt string, positives bigint, negatives bigint, auc double"


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "model_log"), read_table(spark, root, "coupon_offers"),
            read_table(spark, root, "redemptions"))


def day_predictions(spark: SparkSession, root: str, day: str = DAY,
                    keep: tuple = ()) -> DataFrame:
    """Valid-id predictions of one log day: ``dt, keep..., id, scores``."""
    log = scan_day(read_table(spark, root, "model_log"), as_date(day))
    return predictions(log, keep=[F.lit(as_date(day).isoformat()).alias("dt"), *keep])


def day_labelled_scores(spark: SparkSession, root: str, day: str = DAY,
                        groups: tuple = ()) -> DataFrame:
    """Distinct labelled ``(dt, groups..., id, label, level, scores, score)`` rows of one day."""
    d = as_date(day).isoformat()
    _, offers, outcomes = _tables(spark, root)
    keep = [F.col("param").getItem("model").alias("model")] if "model" in groups else []
    preds = day_predictions(spark, root, d, tuple(keep))
    return labelled_scores(preds, scan_dt(offers, d), scan_dt(outcomes, d),
                           keys=["dt"], groups=list(groups), lo=LEVELS[0], hi=LEVELS[1])


def coupon_auc(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Positives, negatives and exact AUC of one day: ``dt, positives, negatives, auc``."""
    d = as_date(day).isoformat()
    rows = day_labelled_scores(spark, root, d)
    expected = spark.range(1).select(F.lit(d).alias("dt"))
    return auc_per_key(expected, rows, ["dt"])


def daily_coupon_auc(spark: SparkSession, root: str, day: str = DAY,
                     output: str | None = None) -> DataFrame:
    """Daily evaluation job: write the day's AUC row (partition ``dt``) and return it."""
    d = as_date(day).isoformat()
    path = output or job_folder(spark, "coupon_auc", root)
    write_partitions(coupon_auc(spark, root, d).coalesce(1), path, ["dt"])
    return read_written(spark, path, AUC_SCHEMA).where(F.col("dt") == d) \
        .select("dt", "positives", "negatives", "auc")


def label_coupon_predictions(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Distinct labelled rows of one day, NULL scores kept: ``id, level, label, score``."""
    return day_labelled_scores(spark, root, day).select("id", "level", "label", "score")


def auc_by_model_version(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """One day's AUC per model version (NULL model is a group of its own)."""
    rows = day_labelled_scores(spark, root, day, groups=("model",))
    return roc_auc(rows, by=["model"])


def _late() -> Column:
    """Was an outcome recorded after its day had closed?"""
    return utc_date("recorded_at") > F.to_date("dt")


def all_days_labelled_scores(spark: SparkSession, root: str, days: list[str] | None = None,
                             groups: Sequence[str] = ()) -> DataFrame:
    """Labelled rows of every log day (or of ``days``) at once, keyed by ``dt`` and by ``groups`` (keys of ``param``)."""
    from driftlens.sources.tables import scan_days

    log, offers, outcomes = _tables(spark, root)
    if days is not None:
        log = scan_days(log, days)
        offers = offers.where(F.col("dt").isin(days))
        outcomes = outcomes.where(F.col("dt").isin(days))
    preds = predictions(log, keep=[partition_date().alias("dt"), *[F.col("param").getItem(g).alias(g) for g in groups]])
    return labelled_scores(preds, offers, outcomes, keys=["dt"], groups=groups, lo=LEVELS[0], hi=LEVELS[1])


def log_days(spark: SparkSession, root: str) -> DataFrame:
    """The distinct partition days of the model log, as ``dt`` text."""
    log = read_table(spark, root, "model_log")
    return log.select("year", "month", "day").distinct().select(partition_date().alias("dt"))


def daily_auc_backfill(spark: SparkSession, root: str, output: str | None = None,
                       days_per_run: int | None = None, rerun: Sequence[str] = ()) -> DataFrame:
    """AUC of every log day, written per day and restartable.

    Days already present in the output are skipped unless ``rerun`` names
    them; then they are computed anew and replaced.  All days are computed by
    one plan and committed together, or ``days_per_run`` at a time, so that a
    stopped run loses the group in flight only.  Returns the whole written table.
    """
    path = output or job_folder(spark, "coupon_auc_backfill", root)
    done = written_values(spark, path, "dt")
    days = sorted(r.dt for r in log_days(spark, root).collect())
    todo = [d for d in days if d not in done or d in rerun]
    step = days_per_run or max(1, len(todo))
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        expected = spark.createDataFrame([(d,) for d in chunk], "dt string")
        rows = all_days_labelled_scores(spark, root, chunk)
        write_partitions(auc_per_key(expected, rows, ["dt"]), path, ["dt"])
    if not (todo or done):
        return spark.createDataFrame([], AUC_SCHEMA)
    return read_written(spark, path, AUC_SCHEMA).select("dt", "positives", "negatives", "auc")


def extract_day_predictions(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """One day's log rows with the id text as stored and the decoded score vector."""
    log = scan_day(read_table(spark, root, "model_log"), as_date(day))
    return log.select("log_id", F.col("param").getItem("id").alias("id"),
                      score_vector(F.col("param").getItem("predict_value")).alias("scores"))


def decode_score_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each distinct log row's score vector: ``log_id, idx, score``."""
    log = read_table(spark, root, "model_log")
    vec = log.select("log_id", score_texts(F.col("param").getItem("predict_value")).alias("_t")) \
        .dropDuplicates(["log_id"])
    return vec.select("log_id", F.posexplode("_t").alias("idx", "_e")).select(
        "log_id", F.col("idx").cast("int"), to_double("_e").alias("score"))


def select_offers_in_range(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """One day's offers with a coupon level in the inclusive range."""
    offers = scan_dt(read_table(spark, root, "coupon_offers"), as_date(day))
    return offers_in_range(offers, *LEVELS)


def offers_with_predictions(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Every pair of an in-range offer and a same-day log row of that user."""
    return _offer_log_pairs(spark, root, day).select("id", "coupon", "log_id")


def _offer_log_pairs(spark: SparkSession, root: str, day: str) -> DataFrame:
    d = as_date(day).isoformat()
    offers = select_offers_in_range(spark, root, d).select("id", "coupon")
    preds = day_predictions(spark, root, d, keep=("log_id",)).select("id", "log_id", "scores")
    return offers.join(preds, "id")


def score_for_coupon_level(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """The offer/log pairs with the score meant for the offer's level."""
    from driftlens.functions.decode import score_for_level

    pairs = _offer_log_pairs(spark, root, day)
    return pairs.select("id", "coupon", "log_id", score_for_level("scores", "coupon").alias("score"))


def offers_with_outcomes(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Every offer of the day with ``fin`` 1 when a redeemed outcome exists, else 0."""
    d = as_date(day).isoformat()
    offers = scan_dt(read_table(spark, root, "coupon_offers"), d)
    outcomes = scan_dt(read_table(spark, root, "redemptions"), d)
    flagged = with_outcome_flag(offers, outcomes, ["dt", "id"], "fin")
    return flagged.select("id", "coupon", "offered_at", "fin")


def distinct_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows with exact repeats removed."""
    return read_table(spark, root, "redemptions").distinct()


def fill_missing_labels(spark: SparkSession, root: str, default: int = 0) -> DataFrame:
    """Outcome rows with a NULL ``fin`` replaced by ``default``."""
    out = read_table(spark, root, "redemptions")
    return out.select("id", F.coalesce("fin", F.lit(default).cast("bigint")).alias("fin"),
                      "dt", "recorded_at")


# Caller's query for ``sql_view_source``: offers and redeemed distinct ids per channel.
CHANNEL_REDEMPTION_SQL = """
SELECT o.channel,
       COUNT(*) AS offers,
       COUNT(DISTINCT CASE WHEN r.id IS NOT NULL THEN o.id END) AS redeemed_ids
FROM offers o
LEFT JOIN (SELECT DISTINCT id, dt FROM outcomes WHERE fin = 1 AND dt = :day) r
  ON o.id = r.id AND o.dt = r.dt
WHERE o.dt = :day
GROUP BY o.channel
"""


def sql_view_source(spark: SparkSession, root: str, day: str = DAY,
                    query: str = CHANNEL_REDEMPTION_SQL) -> DataFrame:
    """Register ``offers`` and ``outcomes`` views and run a parameterised query."""
    from driftlens.sources.tables import sql_source

    views = {"offers": read_table(spark, root, "coupon_offers"),
             "outcomes": read_table(spark, root, "redemptions")}
    return sql_source(spark, query, views, {"day": as_date(day).isoformat()})


def param_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``model`` and ``trace`` map values per distinct log row, as stored."""
    log = read_table(spark, root, "model_log")
    p = F.col("param")
    return log.select("log_id", p.getItem("id").alias("id"), p.getItem("model").alias("model"),
                      p.getItem("trace").alias("trace")).dropDuplicates(["log_id"])


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Characters (code points) of the score and trace texts per distinct log row."""
    log = read_table(spark, root, "model_log")
    p = F.col("param")
    return log.select("log_id", F.length(p.getItem("predict_value")).alias("predict_len"),
                      F.length(p.getItem("trace")).alias("trace_len")).dropDuplicates(["log_id"])


def char_code_at(spark: SparkSession, root: str, i: int = 18) -> DataFrame:
    """Code point of the score text's character at zero-based position ``i``."""
    log = read_table(spark, root, "model_log")
    return log.select("log_id", char_code(F.col("param").getItem("predict_value"), i)
                      .alias("code")).dropDuplicates(["log_id"])


def partition_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition day, and how many were logged on an earlier UTC date."""
    log = read_table(spark, root, "model_log")
    dt = partition_date()
    staged = log.select(dt.alias("dt"), utc_date("logged_at").alias("_logged"))
    return staged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_logged") < F.to_date("dt")).alias("late"))


def sql_callable_feature_decoder(spark: SparkSession, root: str) -> DataFrame:
    """Decode slot 0 and score element 0 through the registered SQL functions."""
    from driftlens.functions.sql import register_sql_functions

    register_sql_functions(spark)
    read_table(spark, root, "model_log").createOrReplaceTempView("model_log")
    return spark.sql("""
        SELECT log_id,
               packed_value(param['predict_value_feature'], 0) AS age_text,
               score_at(param['predict_value'], 0) AS score0
        FROM model_log
    """).dropDuplicates(["log_id"])


def select_day(day: str | _dt.date) -> str:
    """Normalise a day argument to ``yyyy-MM-dd``."""
    return as_date(day).isoformat()


def coupon_level_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted score against observed redemption rate per day and coupon level.

    Built from the same distinct labelled rows as the AUC (rows without a
    score are left out), so a well-calibrated model has ``mean_score`` close
    to ``redemption_rate`` at every level.  Output: ``dt, level, rows,
    positives, mean_score, redemption_rate``.
    """
    rows = all_days_labelled_scores(spark, root)
    scored = rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return scored.groupBy("dt", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("redemption_rate"))


def score_recalibration(spark: SparkSession, root: str, last_fit_day: str = "2024-03-21", output: str | None = None) -> DataFrame:
    """Whether a monotone correction, fitted per model version, lowers the error of its scores on later days.

    The correction is the isotonic regression of redemption on score over the evaluation rows up to
    ``last_fit_day``.  Its curves are written to ``output`` as ``model, score, value``.  Output, for each
    model with later rows: ``model, test_rows, raw_error, fitted_error``, the mean squared differences
    from the outcome; ``fitted_error`` is NULL for a model that has no rows to fit.
    """
    rows = all_days_labelled_scores(spark, root, groups=["model"]).where("score is not null and not isnan(score)")
    fit = F.col("dt") <= as_date(last_fit_day).isoformat()
    counts = written_once(rows.groupBy(fit.alias("fit"), "model", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("total")), "score-counts")
    blocks = written_once(isotonic_blocks(counts.where("fit"), ["model"]), "score-blocks")
    curve_points(blocks, ["model"]).write.mode("overwrite").parquet(output or job_folder(spark, "score_curves", root))
    tested = corrected(counts.where("not fit"), blocks, ["model"])

    def error(value: str) -> Column:
        squares = F.col("total") * F.pow(F.col(value) - 1, 2) + (F.col("n") - F.col("total")) * F.pow(F.col(value), 2)
        return F.sum(squares) / F.sum("n")

    return tested.groupBy("model").agg(F.sum("n").alias("test_rows"), error("score").alias("raw_error"), error("corrected").alias("fitted_error"))


REVISION_SCHEMA = ("first_positives bigint, final_positives bigint, first_auc double, final_auc double, "
                   "revised boolean, dt string")


def auc_revisions_after_late_outcomes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each log day's AUC as known when the day closed, and after the outcomes that arrived later.

    A day's first evaluation is stored once.  Days with a late redemption are then evaluated again, and the
    stored row of those that have more positives now is replaced; all other days stay untouched.  Output: ``dt,
    first_positives, final_positives, first_auc, final_auc, revised``.
    """
    path = output or job_folder(spark, "auc_revisions", root)
    done = written_values(spark, path, "dt")
    days = sorted(r.dt for r in log_days(spark, root).collect())
    if not days:
        return spark.createDataFrame([], REVISION_SCHEMA).select("dt", *REVISION_COLUMNS)
    outcomes = read_table(spark, root, "redemptions")
    late = outcomes.where((F.col("fin") == 1) & _late()).select("dt").distinct()
    new, touched = [d for d in days if d not in done], sorted({r.dt for r in late.collect()} & {*days})
    if new or touched:
        # Both evaluations of a day use the same scores, so the log is read and decoded once for them.
        scored = all_days_labelled_scores(spark, root, sorted({*new, *touched})).where("score is not null and not isnan(score)")
        scored = written_once(with_outcome_flag(scored, outcomes.where(~_late()), name="label_at_close")
                              .select("dt", "score", "label", "label_at_close"), "scored-offers")

    def evaluated(chosen: list[str], label: str) -> DataFrame:
        expected = spark.createDataFrame([(d,) for d in chosen], "dt string")
        return auc_per_key(expected, scored.where(F.col("dt").isin(chosen)), ["dt"], label=label)

    if new:
        first = evaluated(new, "label_at_close")
        write_partitions(first.select(F.col("positives").alias("first_positives"), F.col("positives").alias("final_positives"),
                                      F.col("auc").alias("first_auc"), F.col("auc").alias("final_auc"), F.lit(False).alias("revised"), "dt"),
                         path, ["dt"])
    if touched:
        stored = read_written(spark, path, REVISION_SCHEMA).select("dt", "first_positives", "first_auc", F.col("final_positives").alias("known"))
        changed = evaluated(touched, "label").join(stored, "dt").where("positives > known").select(
            "first_positives", F.col("positives").alias("final_positives"), "first_auc", F.col("auc").alias("final_auc"), F.lit(True).alias("revised"), "dt")
        # Written apart first, as the rows to replace are read for it.
        write_partitions(written_once(changed, "changed-auc"), path, ["dt"])
    return read_written(spark, path, REVISION_SCHEMA).select("dt", *REVISION_COLUMNS)


REVISION_COLUMNS = ("first_positives", "final_positives", "first_auc", "final_auc", "revised")


LIMIT_SCHEMA = "dt string, auc double, top_user bigint, top_user_pct double, auc_without_top_user double"


def auc_limit_alerts(spark: SparkSession, root: str, limit: float = 0.65, output: str | None = None) -> DataFrame:
    """Days whose AUC is below ``limit`` or unknown, and whether a single busy user explains it.

    Output: ``dt, auc, top_user`` (the user with the most scored rows of the day, the smallest id of several),
    ``top_user_pct`` (their share of the rows) and ``auc_without_top_user``.  A day without scored rows alerts
    as well, with NULLs.  The table is also written to ``output``.
    """
    rows = written_once(all_days_labelled_scores(spark, root).where("score is not null and not isnan(score)")
                        .select("dt", "id", "label", "score"), "scored-offers")
    alerts = auc_per_key(log_days(spark, root), rows, ["dt"]).where(F.col("auc").isNull() | (F.col("auc") < limit)).select("dt", "auc")
    users = rows.join(alerts, "dt", "left_semi").groupBy("dt", "id").agg(F.count(F.lit(1)).alias("n"))
    top = users.groupBy("dt").agg(F.max(F.struct("n", (-F.col("id")).alias("minus_id"))).alias("top"), F.sum("n").alias("all"))
    top = written_once(top.select("dt", (-F.col("top.minus_id")).alias("top_user"), F.round(F.col("top.n") * 100.0 / F.col("all"), 2).alias("top_user_pct")), "top-users")
    others = rows.join(top, "dt").where("id <> top_user")
    found = alerts.join(top, "dt", "left").join(roc_auc(others, ["dt"]).select("dt", F.col("auc").alias("auc_without_top_user")), "dt", "left")
    path = output or job_folder(spark, "auc_limit_alerts", root)
    found.write.mode("overwrite").parquet(path)
    return read_written(spark, path, LIMIT_SCHEMA)
