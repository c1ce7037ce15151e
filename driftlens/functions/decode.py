"""Column decoders for the model log's packed texts.

* Packed features: ``name:value,name:value,...`` in a fixed slot order.
  Pairs are found by position; the name part is ignored and only the text
  between the first and any second ``:`` is the value (``a:1:9`` gives
  ``1``).
* Score vectors: JSON text ``{"concatenate": [s0, ..., s6], ...}``.  Elements
  may be numbers, quoted numbers or ``null``; broken JSON gives NULL.

Every decoder is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python worker.  Malformed input and
out-of-range positions give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional
# fraction, optional exponent, optional surrounding blanks.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# An optional sign followed by decimal digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Schema of the score-vector JSON; elements are read as text first because
# quoted numbers must count as numbers.
# The text is read as the first of two elements of an array.  The second one holds the text's
# checksum, so that JSON followed by other text is invalid instead of being cut off.
SCORE_SCHEMA = "array<struct<concatenate:array<string>,end:bigint>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _index(i: Column | int) -> Column:
    return i if isinstance(i, Column) else F.lit(i)


def to_double(text: Column | str) -> Column:
    """Number text as a double; anything but plain decimal notation is NULL."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_int32(text: Column | str) -> Column:
    """Sign-and-digits text as a 32-bit integer; blanks, decimals, words and overflow give NULL."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def packed_pairs(packed: Column | str) -> Column:
    """The comma-separated pairs of a packed feature string."""
    return F.split(_col(packed), ",")


def pair_value(pair: Column) -> Column:
    """Value text of one ``name:value`` pair; NULL when it has no ``:``."""
    return F.get(F.split(pair, ":"), 1)


def packed_value(packed: Column | str, i: Column | int) -> Column:
    """Text value of the ``i``-th (zero-based) pair of a packed string."""
    return pair_value(F.get(packed_pairs(packed), _index(i)))


def packed_number(packed: Column | str, i: Column | int) -> Column:
    """Value of the ``i``-th pair as a double; empty or non-numeric is NULL."""
    return to_double(packed_value(packed, i))


def score_texts(json_text: Column | str) -> Column:
    """Elements of the ``concatenate`` array as text, NULL if unreadable."""
    text = _col(json_text)
    end = F.crc32(text.cast("binary"))
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":'), end.cast("string"), F.lit("}]")), SCORE_SCHEMA, STRICT_JSON)

    def checked(read: Column) -> Column:
        whole = (F.size(read.found) == 2) & (F.get(read.found, F.lit(1)).getField("end") == read.end)
        return F.when(whole, F.get(read.found, F.lit(0)).getField("concatenate"))

    # As the element of an array, the parsed text has a name, so it is parsed once for all its uses.
    return F.get(F.transform(F.array(F.struct(found.alias("found"), end.alias("end"))), checked), F.lit(0))


def score_vector(json_text: Column | str) -> Column:
    """The ``concatenate`` array as ``array<double>``.

    Quoted numbers count as numbers; ``null`` and non-numeric elements are
    NULL.  The whole vector is NULL when the text is absent, invalid JSON or
    has no such array.
    """
    return F.transform(score_texts(json_text), to_double)


def score_at(vector: Column | str, i: Column | int) -> Column:
    """Zero-based element of a score vector; negative or too large gives NULL."""
    return F.get(_col(vector), _index(i))


def score_for_level(vector: Column | str, level: Column | str, top: int = 10) -> Column:
    """The score meant for coupon ``level``: element ``top - level``."""
    return score_at(vector, F.lit(top) - _col(level))


def char_code_at(text: Column | str, i: Column | int) -> Column:
    """Code point, as a double, of the character at zero-based position ``i``.

    NULL when the text is NULL or shorter than ``i + 1`` characters.
    """
    ch = F.substring(_col(text), _index(i) + 1, 1) if isinstance(i, Column) \
        else F.substring(_col(text), i + 1, 1)
    return F.when(F.length(ch) == 1, F.ascii(ch).cast("double"))


def nonblank(text: Column | str) -> Column:
    """True when the text has a character above U+0020."""
    return _col(text).rlike(r"[^\u0000- ]")
