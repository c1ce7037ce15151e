"""Chat conversations as one training text each, with a loss mask.

Turns are sorted, neighbouring turns of the same role are merged into one
block, and the blocks are joined into::

    <|im_start|>user
    first text<|im_part|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Control strings inside a text are escaped by one backslash after ``<`` (one
more if there are some already), so a text can never open or close a turn and
:func:`read_back` restores every turn exactly.  Role names are written
url-encoded, which leaves plain words as they are.  Everything is a Spark column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm.common import text_or_empty
from driftlens.sources.tables import read_table

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """The text with a backslash added between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merged_blocks(turns: Column) -> Column:
    """Neighbouring turns of one role as ``struct<role, texts>``."""
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    opens = F.filter(places, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    bounds = F.concat(opens, F.array(F.size(turns)))
    return F.transform(opens, lambda at, k: F.struct(
        F.get(turns, at)["role"].alias("role"),
        F.transform(F.slice(turns, at + 1, F.get(bounds, k + 1) - at), lambda t: t["text"]).alias("texts")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``segments`` is the formatted text cut into ``struct<text, loss>``; the
    texts of ``trained_role`` are under the loss mask, everything else is
    not.  ``formatted`` is all segments joined.

    Turns are sorted by ``turn`` (NULL first), then role, then text, so ties
    have one order; repeated rows are repeated turns.  NULL texts and roles
    are empty, rows with a NULL ``conv_id`` form one conversation, and other
    columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.url_encode(text_or_empty("role")).alias("role"), escaped(text_or_empty("text")).alias("text")).alias("t"))
    blocks = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
              .select("conv_id", _merged_blocks(F.col("turns")).alias("blocks")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(block: Column) -> Column:
        trained = block["role"] == F.url_encode(F.lit(trained_role))
        parts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            segment(F.when(i == 0, F.lit("")).otherwise(F.lit(PART)), F.lit(False)), segment(text, trained))))
        head = segment(F.concat(F.lit(START), block["role"], F.lit("\n")), F.lit(False))
        return F.concat(F.array(head), parts, F.array(segment(F.lit(END), F.lit(False))))

    segments = F.filter(F.flatten(F.transform("blocks", rendered)), lambda s: (s["text"] != "") | s["loss"])
    return (blocks.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    def literal(mark: str) -> str:
        return r"\Q" + mark + r"\E"

    blocks = F.filter(F.split(formatted, literal(START)), lambda b: b != "")

    def turns(block: Column) -> Column:
        cut = F.locate("\n", block)
        role = F.url_decode(F.substring_index(block, "\n", 1))
        body = F.substr(block, cut + 1, F.char_length(block) - cut - F.lit(len(END)))
        return F.transform(F.split(body, literal(PART)), lambda text: F.struct(
            role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output."""
    read = formatted.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Format every conversation in folder ``root`` and return its digests."""
    return conversation_digests(format_conversations(read_table(spark, root, "conversations")))
