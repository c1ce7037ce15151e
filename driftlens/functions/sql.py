"""Decoders callable by name from SQL.

The functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``),
so Spark inlines their bodies into the query plan: calling them from SQL
costs the same as writing the expressions out, with no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from driftlens.functions.decode import NUMBER_PATTERN, SCORE_SCHEMA, STRICT_JSON

SQL_NUMBER = NUMBER_PATTERN.replace("\\", "\\\\")

SQL_OPTIONS = ", ".join(f"'{k}', '{v}'" for k, v in STRICT_JSON.items())
SQL_SCORES = f"from_json(concat('[', json, ',{{\"end\":', crc32(cast(json AS BINARY)), '}}]'), '{SCORE_SCHEMA}', map({SQL_OPTIONS}))"

# Name -> SQL function definition.
SQL_FUNCTIONS = {
    "packed_value": (
        "CREATE OR REPLACE TEMPORARY FUNCTION packed_value(packed STRING, i INT) "
        "RETURNS STRING "
        "RETURN get(split(get(split(packed, ','), i), ':'), 1)"
    ),
    "packed_number": (
        "CREATE OR REPLACE TEMPORARY FUNCTION packed_number(packed STRING, i INT) "
        "RETURNS DOUBLE "
        "RETURN CASE WHEN get(split(get(split(packed, ','), i), ':'), 1) RLIKE '{pattern}' "
        "THEN try_cast(get(split(get(split(packed, ','), i), ':'), 1) AS DOUBLE) END"
    ).replace("{pattern}", SQL_NUMBER),
    "score_at": (
        "CREATE OR REPLACE TEMPORARY FUNCTION score_at(json STRING, i INT) "
        "RETURNS DOUBLE "
        f"RETURN get(transform(CASE WHEN size({SQL_SCORES}) = 2 AND get({SQL_SCORES}, 1).end = crc32(cast(json AS BINARY)) "
        f"THEN get({SQL_SCORES}, 0).concatenate END, "
        f"x -> CASE WHEN x RLIKE '{SQL_NUMBER}' THEN try_cast(x AS DOUBLE) END), i)"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the decoders for SQL in this session; returns their names."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)
