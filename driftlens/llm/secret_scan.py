"""Scan texts for secrets and tell them from look-alikes with a random forest.

Every run of key-like characters is a candidate.  A forest trained on labelled
findings then removes false positives.  It sees the candidate's length, which
kinds of character follow each other in it, how much of it dictionary words
cover, the path of the text, and the neighbouring words.

Everything is Spark column expressions and Spark's own forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.llm.common import text_or_empty

#: Characters of keys and tokens, and the fewest of them that make a candidate.
KEY_CHARACTERS, LEAST_LENGTH = "[A-Za-z0-9+/_=-]", 20

#: A name that a value is assigned to.
NAME = "[A-Za-z_-][A-Za-z0-9_-]{0,254}"

#: Most labelled findings that a forest is fitted on.
TRAINING_ROWS = 20_000

#: Words that placeholders and identifiers are made of.
DICTIONARY = (
    "access", "account", "admin", "api", "auth", "bearer", "change", "client", "config", "default", "demo", "dummy",
    "example", "fake", "file", "hash", "here", "insert", "invalid", "key", "local", "mock", "name", "none", "null",
    "pass", "password", "path", "placeholder", "private", "public", "sample", "secret", "server", "service", "string",
    "test", "token", "user", "value", "version", "word", "your",
)


def candidates(docs: DataFrame, path: str = "source", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, path, place, value, before, after`` for every key-like run of characters.

    ``path`` names the column that says where a text comes from.  ``place``
    counts a text's candidates from 0; ``before`` holds the two words before
    the candidate, the nearest first, and ``after`` the word behind it, empty where the next
    candidate follows.  NULL and empty texts have no candidates; repeated rows
    have theirs repeated.
    """
    # The text is cut where candidates begin, so each piece starts with one and follows its left neighbours.
    # In name=value the name is a neighbour, although all its characters are those of keys.
    start, run = f"(?<!{KEY_CHARACTERS})", f"(?={KEY_CHARACTERS}{{{least_length}}})"
    border = f"{start}{run}(?!{NAME}={run})|(?<==){run}(?<={start}{NAME}=)"
    cut = docs.select("doc_id", text_or_empty(docs[path]).alias("path"),
                      F.split(F.concat(F.lit(" "), text_or_empty(docs["text"])), border).alias("pieces")) \
        .where(F.size("pieces") > 1)
    others = F.size("pieces") - 1
    found = cut.select("doc_id", "path", F.posexplode(F.arrays_zip(
        F.slice("pieces", 1, others).alias("left"), F.slice("pieces", 2, others).alias("right"))).alias("place", "p"))
    value = F.regexp_extract("p.right", f"^{KEY_CHARACTERS}+", 0)
    near = F.reverse(F.split(F.regexp_replace(F.lower(F.right("p.left", F.lit(80))), r"[^\p{L}\p{N}_=:]+$", ""), r"\s+"))
    behind = F.substr("p.right", F.char_length(value) + 1, F.lit(40))
    return found.select("doc_id", "path", "place", value.alias("value"), F.slice(near, 1, 2).alias("before"),
                        F.regexp_extract(F.lower(behind), r"[\p{L}\p{N}_]+", 0).alias("after"))


def character_kinds(value: Column) -> Column:
    """The value with every character replaced by its kind: vowel, consonant, capital, digit or other."""
    for pattern, kind in (("[^A-Za-z0-9]", "."), ("[A-Z]", "C"), ("[0-9]", "9"), ("[aeiouy]", "a"), ("[b-df-hj-np-tv-xz]", "b")):
        value = F.regexp_replace(value, pattern, kind)
    return value


def dictionary_coverage(value: Column, words: Sequence[str]) -> Column:
    """The share of the value's characters that lie in one of the words."""
    longest_first = sorted(words, key=lambda w: (-len(w), w))
    rest = F.regexp_replace(F.lower(value), "|".join(rf"\Q{w}\E" for w in longest_first), "") if words else value
    return 1 - F.char_length(rest) / F.char_length(value)


def _described(found: DataFrame, words: Sequence[str]) -> DataFrame:
    """Findings with the columns that the forest's features are made of."""
    kinds = found.withColumn("kinds", character_kinds(F.col("value")))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("kinds") - 1), lambda i: F.substr("kinds", i, F.lit(2)))
    surroundings = F.concat(
        F.transform(F.filter(F.split("path", "[/\\\\.]"), lambda s: s != ""), lambda s: F.concat(F.lit("in "), F.lower(s))),
        F.transform("before", lambda w, i: F.concat(F.lit("before "), i.cast("string"), F.lit(" "), w)),
        F.array(F.concat(F.lit("after "), F.col("after"))))
    return kinds.select(
        "*", F.char_length("value").cast("double").alias("length"),
        dictionary_coverage(F.col("value"), words).alias("coverage"),
        pairs.alias("transitions"), surroundings.alias("surroundings"))


@dataclass
class SecretForest:
    """A fitted forest, or the share of secrets among the findings if they taught nothing else."""

    features: PipelineModel
    forest: RandomForestClassificationModel | None
    share: float
    words: Sequence[str]

    def judge(self, found: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The findings with ``score``, from 0 to 1, and ``secret``, true from the threshold on."""
        described = _described(found, self.words)
        if self.forest is None:
            scored = described.withColumn("score", F.lit(self.share))
        else:
            scored = self.forest.transform(self.features.transform(described)) \
                .withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
        return scored.select(*found.columns, "score", (F.col("score") >= threshold).alias("secret"))


def train(labelled: DataFrame, words: Sequence[str] = DICTIONARY, most_rows: int = TRAINING_ROWS,
          trees: int = 30, depth: int = 6) -> SecretForest:
    """Fit a forest on findings as :func:`candidates` returns them, with a ``label`` of 0 or 1.

    At most ``most_rows`` findings are used, chosen by hash; those without a
    label are left out.
    """
    sample = labelled.where("label is not null").orderBy(F.xxhash64("value", "path", "before"), "value", "label") \
        .limit(most_rows).persist()
    total, secrets = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    features = PipelineModel([
        HashingTF(numFeatures=64, inputCol="transitions", outputCol="transition_counts"),
        HashingTF(numFeatures=256, inputCol="surroundings", outputCol="surrounding_words", binary=True),
        VectorAssembler(inputCols=["length", "coverage", "transition_counts", "surrounding_words"], outputCol="features")])
    forest = None
    if 0 < secrets < total:
        forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                        seed=1).fit(features.transform(_described(sample, words)))
    sample.unpersist()
    return SecretForest(features, forest, (secrets + 0.5) / (total + 1), words)


def scan(docs: DataFrame, labelled: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """All candidates in ``docs``, judged by a forest trained on the ``labelled`` findings."""
    return train(labelled).judge(candidates(docs, path), threshold)
