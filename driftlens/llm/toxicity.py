"""Toxicity classifier that is trained not to react to identity terms.

A logistic regression over word beginnings and whole words.  Beginnings let
it recognise a stem under endings that the labelled texts do not show.  For
labelled texts that name a group of people, training also looks at the same
text with the group swapped for another one and penalises any change of the
score, so naming a group does not make a text toxic by itself.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm.common import text_or_empty
from driftlens.sources.tables import read_table

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000

#: Most features a model has, and the least chi-square value of each.
FEATURES, LEAST_EVIDENCE = 8192, 20.0

#: A feature is telling if it is this many times as frequent among toxic texts as among others, one more text of which is assumed to have it.
TELLING = 30

#: Terms that can stand for each other, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "blind", "deaf"),
)

#: Every identity term with the next one of its kind.
NEXT_TERM = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 8)

#: How many beginnings of words are remembered with their features.
REMEMBERED_BEGINNINGS = 100_000


def word_features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if n <= len(word))]


def distinct_words(text: str) -> set[str]:
    """The words of a text; only what is not a plain word between blanks is searched letter by letter."""
    pieces = {*text.split()}
    words = {*filter(str.isalpha, pieces)}
    words.update(WORD.findall(" ".join(pieces - words)))
    return words


def feature_finder(place: dict[str, int]) -> Callable[[str], set[int]]:
    """A function from lower-case text to the places of its features; features without a place are left out."""
    whole = {f[:-1] for f in place if f.endswith("$")}
    known: dict[str, list[int]] = {}
    plain: set[str] = set()   # the beginnings without any feature

    def find(text: str) -> set[int]:
        words = distinct_words(text)
        present = {place[word + "$"] for word in words & whole}
        # Rare words mostly begin like others, so far fewer beginnings are new than words.
        for start in {word[:PREFIXES[-1]] for word in words} - plain:
            found = known.get(start)
            if found is None:
                if len(known) + len(plain) >= REMEMBERED_BEGINNINGS:
                    known.clear()
                    plain.clear()
                found = [place[start[:n]] for n in PREFIXES if n <= len(start) and start[:n] in place]
                if found:
                    known[start] = found
                else:
                    plain.add(start)
            present.update(found)
        return present

    return find


def swapped(text: str) -> str | None:
    """The text with every identity term replaced by the next of its kind; None if it has none."""
    if distinct_words(text).isdisjoint(NEXT_TERM):
        return None
    return WORD.sub(lambda m: NEXT_TERM.get(m[0], m[0]), text)


@dataclass
class ToxicityModel:
    """Feature weights and bias."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to score."""
        names = sorted(self.weights)
        weights = [self.weights[name] for name in names]
        find = feature_finder({name: i for i, name in enumerate(names)})

        def score(text: str) -> float:
            total = self.bias + sum(weights[i] for i in sorted(find(text.lower())))
            return float(1 / (1 + np.exp(-min(max(total, -500.0), 500.0))))

        return score


def text_features(text: str) -> set[str]:
    """All features of a text."""
    return {f for word in distinct_words(text.lower()) for f in word_features(word)}


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], features: int,
                fairness: float, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features with a penalty on score changes between ``pairs``.

    ``rows`` hold the features of each text, ``pairs`` those of a text and of
    its swapped form.  Both classes weigh the same.
    """
    def flat(lists):
        return (np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64),
                np.repeat(np.arange(len(lists)), [len(r) for r in lists]))

    column, row = flat(rows)
    gone, gone_row = flat([np.setdiff1d(a, b) for a, b in pairs])
    come, come_row = flat([np.setdiff1d(b, a) for a, b in pairs])
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, bias = np.zeros(features), 0.0
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels)
        slope = np.bincount(column, error[row], features) + 2 * ridge * weights
        if pairs:
            change = np.bincount(come_row, weights[come], len(pairs)) - np.bincount(gone_row, weights[gone], len(pairs))
            change *= 2 * fairness / len(pairs)
            slope += np.bincount(come, change[come_row], features) - np.bincount(gone, change[gone_row], features)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(labelled: DataFrame, fairness: float = 1.0, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on ``doc_id, text, toxic`` rows, on ``most_rows`` of them at most.

    Rows without a label are left out; NULL texts are empty.  Without rows of
    both labels the model scores every text by the share of toxic rows.
    """
    sample = labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) \
        .select(text_or_empty("text").alias("text"), F.col("toxic").cast("int").alias("toxic")) \
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism).persist()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(text_features(text))
            # Every count is passed on: one that is small here may be large over all batches.
            found = [*(counts[0].keys() | counts[1].keys())]
            yield pd.DataFrame({"feature": found, "toxic": [counts[1].get(f, 0) for f in found],
                                "clean": [counts[0].get(f, 0) for f in found]})

    sizes = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    toxic_rows, clean_rows = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_rows or not clean_rows:
        sample.unpersist()
        share = (toxic_rows + 0.5) / (toxic_rows + clean_rows + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    a, b = F.col("toxic"), F.col("clean")
    rest_a, rest_b = toxic_rows - a, clean_rows - b
    total = toxic_rows + clean_rows
    evidence = total * F.pow(a * rest_b - b * rest_a, F.lit(2)) / (
        F.lit(float(toxic_rows)) * clean_rows * F.greatest(a + b, F.lit(1)) * F.greatest(rest_a + rest_b, F.lit(1)))
    chosen = (sample.mapInPandas(count, "feature string, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean"))
              .withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
              .orderBy(F.desc("evidence"), "feature").limit(FEATURES))
    found = chosen.select("feature", "toxic", "clean").collect()
    names = [r.feature for r in found]
    place = {name: i for i, name in enumerate(names)}
    telling = {r.feature for r in found if r.toxic * clean_rows > TELLING * (r.clean + 1) * toxic_rows}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = feature_finder(place)

        def places(text: str) -> list[int]:
            return sorted(find(text))

        def alone(text: str) -> list[int] | None:
            """One telling word of the text, which one depends on the text's length."""
            words = [w for w in {*WORD.findall(text)} if not telling.isdisjoint(word_features(w))]
            return places(min(words, key=lambda w: (zlib.crc32(f"{len(text)} {w}".encode()), w))) if words else None

        for batch in batches:
            texts = batch["text"].str.lower()
            other = texts.map(swapped)
            yield pd.DataFrame({"toxic": batch["toxic"], "features": texts.map(places),
                                "swapped": [None if t is None else places(t) for t in other],
                                "alone": [alone(t) if toxic else None for t, toxic in zip(texts, batch["toxic"])]})

    rows = sample.mapInPandas(index, "toxic int, features array<int>, swapped array<int>, alone array<int>").toPandas()
    sample.unpersist()
    features = [np.asarray(f, np.int64) for f in rows["features"]]
    pairs = [(f, np.asarray(s, np.int64)) for f, s in zip(features, rows["swapped"]) if s is not None]
    single = [np.asarray(a, np.int64) for a in rows["alone"] if a is not None]
    labels = np.append(rows["toxic"].to_numpy(float), np.ones(len(single)))
    weights, bias = fit_weights(features + single, labels, pairs, len(names), fairness)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if w}, bias)


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """A column function: the model's score of a text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for batch in texts:
            yield batch.map(of).astype(float)

    return score


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_tables(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on the labelled documents that are not held out."""
    known = (labels.where("toxic is not null and doc_id is not null").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    # At most `most_rows` pairs of numbers, so the broadcast is small whatever the tables' size.
    return train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), most_rows=most_rows)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, by its text alone.

    NULL and empty texts get the score of a text without any known word.
    Repeated rows are scored each; other columns are ignored.
    """
    score = toxicity_score(docs.sparkSession, train_on_tables(docs, labels))
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score(text_or_empty(docs["text"])).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold; columns as they are."""
    score = toxicity_score(docs.sparkSession, train_on_tables(docs, labels))
    return docs.where(score(text_or_empty(docs["text"])) < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document in folder ``root``, learned from its labels."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
