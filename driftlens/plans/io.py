"""Writing job results: per-day partitions replaced atomically."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from driftlens.session import fresh_folder


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``, leaving the others.

    Dynamic partition overwrite stages the new files and swaps each
    partition in at job commit, so a failed run leaves earlier partitions
    as they were and a rerun of a day replaces it whole.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and return the written table, for steps that read it more than once."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_markers(df: DataFrame, computed: Sequence[tuple], partition_by: Sequence[str]) -> DataFrame:
    """``df`` plus one row for each ``computed`` partition, with NULL in all other columns.

    A partition without results is then written too: it replaces what an
    earlier run left there, and a restart knows that it is done.
    """
    schema = ", ".join(f"`{c}` string" for c in partition_by)
    markers = df.sparkSession.createDataFrame([*computed], schema)
    return df.unionByName(markers, allowMissingColumns=True)


def written_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Partition values already committed below ``path`` (from the file listing)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as err:  # no table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise
    return partition_values(files, column)


def partition_values(files: Iterable[str], column: str) -> set[str]:
    """Values of a partition column in the paths of written files."""
    prefix = f"{column}="
    found = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith(prefix):
                found.add(part[len(prefix):])
    return found


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``write_partitions`` with its declared schema.

    Declaring the schema keeps partition values as written (``dt`` stays
    text) instead of letting Spark infer dates or numbers from the paths.
    """
    return spark.read.schema(schema).parquet(path)
