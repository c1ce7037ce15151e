"""Model evaluation: labelled coupon scores and exact ROC AUC.

The labelled rows pair each offered coupon level with the score the model
logged for it, and label the pair 1 when the user redeemed that day.
Every input is reduced to distinct keys before joining, so a user with
many offers and many logged requests never multiplies into a large
intermediate join: the join emits exactly the distinct evaluation rows.

AUC is exact (ties count one half) and distributed: scores are counted
per distinct value, cut into order-preserving buckets of bounded
number, cumulated within each bucket, and offset by the running totals
of the bucket table, which has a bounded number of rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.decode import INTEGER_PATTERN, score_for_level, score_vector
from driftlens.functions.measures import order_bucket

ID_KEY = "id"
SCORE_KEY = "predict_value"


def user_id(param: str = "param", key: str = ID_KEY) -> Column:
    """The logged user id: trimmed text as bigint, NULL when not an integer."""
    text = F.trim(F.col(param).getItem(key))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def predictions(log: DataFrame, keep: Sequence[str | Column] = (), param: str = "param", known_users: bool = True) -> DataFrame:
    """Logged score vectors with their user ids; rows without a valid id are dropped if ``known_users`` is set.

    Output: ``keep..., id, scores``.
    """
    out = log.select(*keep, user_id(param).alias("id"),
                     score_vector(F.col(param).getItem(SCORE_KEY)).alias("scores"))
    return out.where(F.col("id").isNotNull()) if known_users else out


def offers_in_range(offers: DataFrame, lo: int = 4, hi: int = 10,
                    level: str = "coupon") -> DataFrame:
    """Offers whose level lies in ``[lo, hi]``; a NULL level never passes."""
    return offers.where(F.col(level).between(lo, hi))


def positive_outcomes(outcomes: DataFrame, keys: Sequence[str] = ("dt", "id")) -> DataFrame:
    """Distinct keys with a redeemed outcome (``fin = 1``)."""
    return outcomes.where(F.col("fin") == 1).select(*keys).distinct()


def with_outcome_flag(rows: DataFrame, outcomes: DataFrame,
                      keys: Sequence[str] = ("dt", "id"), name: str = "fin") -> DataFrame:
    """Attach 1 when a redeemed outcome exists for the row's keys, else 0.

    Outcomes are reduced to distinct keys first, so repeated outcome rows
    never multiply the left rows.
    """
    pos = positive_outcomes(outcomes, keys).withColumn("_pos", F.lit(1))
    return (rows.join(pos, list(keys), "left")
            .withColumn(name, F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint"))
            .drop("_pos"))


def labelled_scores(preds: DataFrame, offers: DataFrame, outcomes: DataFrame,
                    keys: Sequence[str] = ("dt",), groups: Sequence[str] = (),
                    lo: int = 4, hi: int = 10, top: int = 10) -> DataFrame:
    """Distinct ``(keys, groups, id, label, level, scores)`` rows with their score.

    ``preds`` holds ``keys..., groups..., id, scores``; ``offers`` holds
    ``keys..., id, coupon``; ``outcomes`` holds ``keys..., id, fin``.  The
    score is element ``top - level`` of the vector, NULL when absent.
    """
    on = [*keys, "id"]
    levels = offers_in_range(offers, lo, hi).select(*on, F.col("coupon").alias("level")).distinct()
    vectors = preds.select(*on, *groups, "scores").distinct()
    # The label depends on the user and day alone, so it is attached to the
    # distinct offers before they meet the (much larger) score vectors.
    labelled = with_outcome_flag(levels, outcomes, on, "label").join(vectors, on)
    return labelled.select(*keys, *groups, "id", F.col("label").cast("int").alias("label"),
                           F.col("level").cast("int").alias("level"), "scores",
                           score_for_level("scores", "level", top).alias("score"))


def roc_auc(df: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score",
            buckets: int = 4096, places: int = 6) -> DataFrame:
    """Exact area under the ROC curve per group: ``by..., positives, negatives, auc``.

    AUC is the probability that a random positive outscores a random
    negative, ties counting one half, rounded to ``places``; NULL when a
    class is empty.  Rows with a NULL or NaN score are ignored.  Group keys
    may be NULL (a group of its own).

    The input is reduced once to counts per distinct score.  A running sum
    within each score bucket credits the pairs inside the bucket; the
    bucket totals, a table with a bounded number of rows per group (see
    ``order_bucket``), credit the pairs across buckets through a running
    sum of their own.  There is no join, so the input is read once.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    by = list(by)
    whole = not by
    if whole:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = rows.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"))
    placed = counts.withColumn("_b", order_bucket(F.col("_s"), buckets))
    within = (Window.partitionBy(*by, "_b").orderBy("_s")
              .rowsBetween(Window.unboundedPreceding, -1))
    big = "decimal(38,0)"
    neg_in = F.coalesce(F.sum("_neg").over(within), F.lit(0)).cast(big)
    placed = placed.withColumn(
        "_credit", F.col("_pos").cast(big) * (neg_in * 2 + F.col("_neg").cast(big)))
    per_bucket = placed.groupBy(*by, "_b").agg(
        F.sum("_credit").alias("_credit"),
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    neg_off = F.coalesce(F.sum("_neg").over(before), F.lit(0)).cast(big)
    per_bucket = per_bucket.withColumn(
        "_credit", F.col("_credit") + F.col("_pos").cast(big) * neg_off * 2)
    summed = per_bucket.groupBy(*by).agg(
        F.sum("_credit").alias("_credit"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.round(F.col("_credit").cast("double") / pairs, places))
    keys = [] if whole else by
    return summed.select(*keys, F.col("positives").cast("bigint").alias("positives"),
                         F.col("negatives").cast("bigint").alias("negatives"),
                         auc.alias("auc"))


def auc_per_key(expected: DataFrame, scores: DataFrame, keys: Sequence[str],
                **kwargs) -> DataFrame:
    """``roc_auc`` for every expected key, zero counts and NULL AUC when empty."""
    auc = roc_auc(scores, by=keys, **kwargs)
    out = expected.join(auc, list(keys), "left")
    return out.select(*keys,
                      F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
                      "auc")
