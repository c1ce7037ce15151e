"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.session import fresh_folder

#: The characters that separate words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD_SPACE = " \t\n\x0b\f\r"


#: Bytes of text that a task works on at a time.
PORTION_BYTES = 12 << 20


def portions(batches: Iterator[pa.RecordBatch], column: str, most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut after about ``most`` bytes of the text ``column``, which has no NULLs."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size // most)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder once and return the written table.

    Later steps read the files, so a lost executor costs one file read, not
    the lineage before it, and values such as generated row ids stay fixed.
    """
    spark: SparkSession = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def text_or_empty(column: Column | str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))
