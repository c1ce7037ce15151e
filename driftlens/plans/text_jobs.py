"""Text jobs over raw lines: tokens, word counts and amounts of exported lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.operators.text import int_field, nonblank_lines as keep_nonblank, tokenize, top_k
from driftlens.operators.text import word_count as count_words
from driftlens.sources.tables import empty_table, read_table


def word_count(spark: SparkSession, root: str, table: str = "text_lines") -> DataFrame:
    """Count of every token over all lines: ``word, count``."""
    return count_words(read_table(spark, root, table))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered token rows of every line: ``file_name, line_no, pos, token``."""
    lines = read_table(spark, root, "text_lines")
    return tokenize(lines, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", F.col("pos").cast("int"), "token")


def nonblank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exported lines with a character above U+0020."""
    return keep_nonblank(read_table(spark, root, "delimited_lines")) \
        .select("file_name", "line_no", "value")


def parse_amount_field(spark: SparkSession, root: str) -> DataFrame:
    """Third comma-separated field of every exported line, and its 32-bit integer value."""
    lines = read_table(spark, root, "delimited_lines")
    return int_field(lines, 2).select("file_name", "line_no", "field", "amount")


def top_k_amounts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` largest integer amounts of the exported lines: ``rank, value``."""
    lines = keep_nonblank(read_table(spark, root, "delimited_lines"))
    return top_k(int_field(lines, 2), "amount", k)


ALERT_SCHEMA = "feature string, severity double, detail string"


def alert_table_with_literal_rows(spark: SparkSession, root: str) -> DataFrame:
    """An empty typed alert table with one literal row per feature slot appended.

    The slot number is an integer and is widened to the double ``severity``
    column by the union.
    """
    slots = read_table(spark, root, "feature_slots")
    rows = slots.select("feature", "slot", F.lit("literal").alias("detail"))
    return empty_table(spark, ALERT_SCHEMA).union(rows)
