"""Packed-feature layout and decoding of the model log.

The slot table (``slot``, ``feature``, ``sentinel``, ``monitored``) says
which feature sits at which position of ``param['predict_value_feature']``.
It is configuration: a handful of rows that the job reads once to build
one projection, so adding a feature never adds a scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.decode import packed_number, packed_pairs, pair_value, to_double

FEATURE_KEY = "predict_value_feature"


@dataclass(frozen=True)
class Slot:
    """One position of the packed feature string."""

    slot: int
    feature: str
    sentinel: float | None
    monitored: bool


def load_slots(slots: DataFrame) -> list[Slot]:
    """The slot layout, ordered by slot."""
    rows = slots.select("slot", "feature", "sentinel", "monitored").collect()
    out = [Slot(int(r.slot), r.feature, None if r.sentinel is None else float(r.sentinel),
                bool(r.monitored)) for r in rows]
    return sorted(out, key=lambda s: s.slot)


def monitored(slots: list[Slot], features: list[str] | None = None) -> list[Slot]:
    """The monitored slots, optionally restricted to named features.

    Raises ``ValueError`` for a requested feature the slot table lacks or
    does not monitor.
    """
    chosen = [s for s in slots if s.monitored]
    if features is None:
        return chosen
    by_name = {s.feature: s for s in chosen}
    unknown = [f for f in features if f not in by_name]
    if unknown:
        raise ValueError(f"features not monitored by the slot table: {unknown}")
    return [by_name[f] for f in features]


def packed_column(param: str = "param", key: str = FEATURE_KEY) -> Column:
    """The packed feature text of each log row."""
    return F.col(param).getItem(key)


def expand_features(log: DataFrame, slots: list[Slot], keep: list | None = None,
                    param: str = "param") -> DataFrame:
    """One double column per slot, named by feature, decoded by position.

    The packed text is split once per row; sentinel values are kept.
    """
    pairs = packed_pairs(packed_column(param))
    staged = log.select(*(keep or []), pairs.alias("_pairs"))
    kept = [c for c in staged.columns if c != "_pairs"]
    return staged.select(*kept, *[
        to_double(pair_value(F.get(F.col("_pairs"), s.slot))).alias(s.feature) for s in slots
    ])


def feature_values(log: DataFrame, slots: list[Slot], keep: list | None = None,
                   param: str = "param") -> DataFrame:
    """Long form: one row per log row and slot with ``feature``, ``sentinel``, ``value``.

    Each log row yields exactly one row per slot, so a count per feature is
    the number of log rows.
    """
    pairs = packed_pairs(packed_column(param))
    staged = log.select(*(keep or []), pairs.alias("_pairs"))
    entries = F.array(*[
        F.struct(F.lit(s.feature).alias("feature"),
                 F.lit(s.sentinel).cast("double").alias("sentinel"),
                 to_double(pair_value(F.get(F.col("_pairs"), s.slot))).alias("value"))
        for s in slots
    ])
    kept = [c for c in staged.columns if c != "_pairs"]
    return staged.select(*kept, F.inline(entries))


def feature_number(slot: Slot, param: str = "param") -> Column:
    """Decoded value of one slot as a double column."""
    return packed_number(packed_column(param), slot.slot)
