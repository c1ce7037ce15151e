"""Column functions: decoders, drift measures, formatting and SQL functions."""

from driftlens.functions.decode import (
    char_code_at,
    nonblank,
    packed_number,
    packed_value,
    score_at,
    score_for_level,
    score_vector,
    to_double,
    to_int32,
)
from driftlens.functions.measures import (
    array_text,
    fixed_text,
    flatten_text,
    percent_of,
    percent_text,
    point_diff,
    relative_change,
    round_half_even,
    round_half_up,
    symmetric_diff,
)
from driftlens.functions.sql import register_sql_functions

__all__ = [
    "array_text", "char_code_at", "fixed_text", "flatten_text", "nonblank",
    "packed_number", "packed_value", "percent_of", "percent_text", "point_diff",
    "register_sql_functions", "relative_change", "round_half_even", "round_half_up",
    "score_at", "score_for_level", "score_vector", "symmetric_diff", "to_double",
    "to_int32",
]
