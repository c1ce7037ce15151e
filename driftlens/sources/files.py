"""File inputs: JSON lines, plain text and streaming parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str,
                    columns: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines files, inferring the schema from the whole input.

    With ``columns`` the inferred table is projected onto those columns in
    that order, casting each to the requested type; a column that never
    appears in the files (every value was NULL when written) comes back as
    a typed NULL column instead of failing the read.
    """
    df = spark.read.json(path)
    if columns is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in columns.fields
    ])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file below ``path``.

    Only ``\\n`` ends a line, so carriage returns and other blanks inside
    a line are kept as they are.
    """
    return spark.read.option("lineSep", "\n").text(path).select("value")


def read_stream_table(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table as a stream of its files.

    ``path`` is the table's folder; a single parquet file is streamed from
    its folder with a file-name filter, since streaming sources watch
    folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
