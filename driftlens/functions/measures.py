"""Drift measures and number formatting.

Three different "percent" measures are used by the drift jobs:

* ``symmetric_diff``  -- statistics: ``abs(2 (cur - base) / (cur + base)) * 100``
* ``point_diff``      -- category shares: ``abs(base - cur)``, absent side as 0
* ``relative_change`` -- missing rates: ``(cur - base) * 100 / base``

Division by zero gives NULL rather than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symmetric_diff(base: Column | str, cur: Column | str, scale: float = 100.0) -> Column:
    """Absolute difference relative to the pair's mean, times ``scale``.

    NULL when either side is NULL or the two sides sum to zero.  Values of
    opposite sign can exceed ``2 * scale``.
    """
    base, cur = _col(base), _col(cur)
    ratio = F.try_divide((cur - base) * F.lit(2.0), cur + base)
    return F.abs(ratio) * F.lit(scale)


def point_diff(base: Column | str, cur: Column | str) -> Column:
    """Gap in percentage points; a NULL side counts as 0."""
    return F.abs(F.coalesce(_col(base), F.lit(0.0)) - F.coalesce(_col(cur), F.lit(0.0)))


def relative_change(base: Column | str, cur: Column | str) -> Column:
    """Signed percentage change from ``base``; NULL when ``base`` is 0 or NULL."""
    base, cur = _col(base), _col(cur)
    return F.try_divide((cur - base) * F.lit(100.0), base)


def order_bucket(value: Column, buckets: int) -> Column:
    """Order-preserving bucket number of a number.

    Every range between two powers of two is cut into ``buckets`` equal
    steps, for small and large values and on both sides of zero alike.  The
    number never decreases as the value grows, so a bucket holds a
    contiguous range, and values that spread over a range of any scale
    spread over many buckets.  Running totals over a group's values can thus
    be cut into a window within each bucket and a window over the table of
    bucket totals.
    """
    size = F.abs(value)
    exponent = F.greatest(F.least(F.floor(F.log2(size)), F.lit(1023)), F.lit(-1022))
    step = F.floor((size / F.pow(F.lit(2.0), exponent) - 1) * F.lit(float(buckets)))
    place = (exponent + 1023) * F.lit(buckets) + F.greatest(F.lit(0), F.least(step, F.lit(buckets - 1)))
    return F.when(value > 0, place).when(value < 0, -place).otherwise(F.lit(0)).cast("int")


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero, as double.

    Spark rounds the shortest decimal text of a double, so ``1.005`` rounds
    to ``1.01`` as written rather than as its nearest binary value.
    """
    return F.round(_col(c).cast("double"), places)


def round_half_even(c: Column | str, places: int) -> Column:
    """Banker's rounding (half to even), as double."""
    return F.bround(_col(c).cast("double"), places)


def fixed_text(c: Column | str, places: int = 2) -> Column:
    """Number as fixed-point text with ``places`` decimals; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(),
                  F.format_string(f"%.{places}f", F.round(c.cast("double"), places)))


def percent_text(c: Column | str) -> Column:
    """Round half up to 2 places and append ``%``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(round_half_up(c, 2).cast("string"), F.lit("%")))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as double; NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole))


def array_text(values: Column | str, sep: str = ",", prefix: str = "", suffix: str = "") -> Column:
    """Join array elements as text, optionally wrapped in a prefix and suffix."""
    return F.concat(F.lit(prefix), F.array_join(_col(values), sep), F.lit(suffix))


def flatten_text(nested: Column | str, sep: str = ",") -> Column:
    """Flatten an array of arrays, then join its elements as text."""
    return F.array_join(F.flatten(_col(nested)), sep)
