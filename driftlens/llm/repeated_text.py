"""Removal of byte strings that occur more than once in a collection of texts.

A byte goes when it lies in a string of ``length`` bytes that also starts at
another place, in the same text or in another one.

The strings are found by sorting suffixes.  Two suffixes are compared by
hashes of their prefixes: a binary search over the prefix length finds their
common extension in a logarithmic number of steps, so a merge sort never reads
long common prefixes.  Neighbours in the sorted order whose common extension
has the full length are repeated, and their bytes are compared once to rule out
equal hashes of different strings.

No task needs all suffixes.  Every string is dealt by its *anchor*, the short
piece in it whose hash is smallest.  Equal strings have equal anchors, and
neighbouring strings mostly share one, so they travel together as one stretch of
text.  Stretches whose anchor occurs only once stay where they are, and equal
stretches are counted before they are sent, so a passage that many texts share
is sent once per portion of texts.

Where a common passage begins or ends, every text adds a stretch of its own with
the same anchor.  The strings of such a crowded anchor travel one by one, as
digests dealt by their own value, so they spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm.common import portions, saved, text_or_empty
from driftlens.llm.hash_filter import hash_filter, holds
from driftlens.llm.shingles import mixed
from driftlens.sources.tables import read_table

#: Bytes of a string that counts as repeated.
LENGTH = 200

#: Bytes of an anchor.
ANCHOR = 48

#: Bytes of text looked at together; a longer text is looked at alone.
SLICE_BYTES = 1 << 18

#: Most bytes of stretches that are sorted together, on average.
PART_BYTES = 1 << 21

#: One in so many different stretches is counted to find crowded anchors.
COUNTED = 16

#: Bytes that a string sent as a digest takes in its part.
DIGEST_BYTES = 48

_BASE = 0x9E3779B97F4A7C15
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class PrefixHashes:
    """Polynomial hashes of all substrings of some bytes, from the hashes of its prefixes."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray):
        self.data = data
        up, self.down = self._tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse modulo 2**64; the usual size is kept."""
        room = max(size, SLICE_BYTES * 2)
        if room not in cls._powers:
            tables = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(room, base, np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            if room > SLICE_BYTES * 2:
                return tuple(tables)
            cls._powers[room] = tuple(tables)
        return cls._powers[room]

    def every(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        count = max(0, len(self.data) - length + 1)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * self.down[:count])

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        sums_a, sums_b, down_a, down_b = self.sums[a], self.sums[b], self.down[a], self.down[b]
        for _ in range(most.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.sums[a + middle] - sums_a) * down_a == (self.sums[b + middle] - sums_b) * down_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Does the suffix at ``a`` sort before the one at ``b``, looking at ``most`` bytes?"""
        common = self.common(a, b, most)
        open_end = common < most
        at = np.minimum(common, most - 1)
        return open_end & (self.data[a + at] < self.data[b + at])


def sorted_suffixes(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """Order of the suffixes at ``starts`` by group and then by their first ``most`` bytes.

    A merge sort of all groups at once: an element's place in a merged run is
    its place in its own run plus the number of smaller ones in the other run.
    """
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    firsts = np.concatenate([[0], cuts]).astype(np.int64)
    sizes = np.diff(np.concatenate([firsts, [len(order)]]))
    first, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
    width = 1
    while width < (sizes.max() if len(sizes) else 0):
        active = np.flatnonzero(size > width)
        place = active - first[active]
        run = place // width
        low = first[active] + np.minimum((run ^ 1) * width, size[active])
        other, high = low.copy(), first[active] + np.minimum(((run ^ 1) + 1) * width, size[active])
        right = (run & 1) == 1
        mine = starts[order[active]]
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) >> 1
            theirs, own, is_right = starts[order[middle]], mine[searching], right[searching]
            # Of equal suffixes those of the left run come first.
            before = np.where(is_right, own, theirs)
            after = np.where(is_right, theirs, own)
            smaller = hashes.less(before, after, most) ^ is_right
            low[searching] = np.where(smaller, middle + 1, low[searching])
            high[searching] = np.where(smaller, high[searching], middle)
            searching = searching[low[searching] < high[searching]]
        merged = order.copy()
        merged[first[active] + (run >> 1) * 2 * width + place % width + low - other] = order[active]
        order, width = merged, width * 2
    return order


def repeated_starts(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal another one of their group."""
    order = sorted_suffixes(hashes, starts, groups, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(groups[a] == groups[b])
    near = near[hashes.common(starts[a[near]], starts[b[near]], length) == length]
    found = np.zeros(len(starts), bool)
    strings = np.lib.stride_tricks.sliding_window_view(hashes.data, length) if len(starts) else None
    for some in np.array_split(near, len(near) // 20_000 + 1):
        left, right = a[some], b[some]
        same = (strings[starts[left]] == strings[starts[right]]).all(axis=1)
        found[left[same]] = found[right[same]] = True
        for group in np.unique(groups[left[~same]]):   # different strings with one hash: compare the bytes themselves
            members = np.flatnonzero(groups == group)
            _, which, times = np.unique(strings[starts[members]], axis=0, return_inverse=True, return_counts=True)
            found[members] = times[which] > 1
    return found


def anchored_stretches(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int):
    """Runs of strings that share their anchor: ``first, last`` start, place of the anchor and its hash.

    ``bounds`` are the borders of the texts in ``data``; no string crosses one.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, np.empty(0, np.uint64)
    pieces = PrefixHashes(data).every(anchor)
    bits = max(24, len(data).bit_length())
    # The place in the low bits: the smallest value names the first of the smallest pieces.
    least = (pieces >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(pieces), dtype=np.uint64)
    span, width = length - anchor + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    places = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(places)] == text[length - 1:]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1]) | ~inside[:-1]
    firsts = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside)
    return firsts, ends, places[firsts], pieces[places[firsts]]


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, bytes, and borders of the texts in each slice."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


class _Stretches:
    """The stretches of a batch of texts whose anchor may occur elsewhere.

    Those of a ``crowded`` anchor are cut into single strings, without their bytes.
    """

    def __init__(self, texts: pa.Array, repeated: np.ndarray, crowded: np.ndarray, length: int, anchor: int):
        self.pieces: list[bytes] = []
        digests, found = [], []
        for at, data, bounds in _slices(texts):
            first, last, place, key = anchored_stretches(data, bounds, length, anchor)
            some = holds(repeated, key)
            first, last, place, key = first[some], last[some], place[some], key[some].view(np.int64)
            single = np.isin(key, crowded)
            strings = np.where(single, last - first + 1, 1)
            offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            first, last, place, key, single = (np.repeat(x, strings) for x in (first, last, place, key, single))
            first = first + offset
            last = np.where(single, first, last)
            text = np.searchsorted(bounds, first, "right") - 1
            raw = data.tobytes()
            for a, b, alone in zip(first.tolist(), last.tolist(), single.tolist()):
                piece = raw[a:b + length]
                digests.append(hashlib.blake2b(piece, digest_size=8).digest())
                self.pieces.append(b"" if alone else piece)
            found.append(np.stack([text + at, first - bounds[text], place - first, key, single]))
        self.text, self.start, self.place, self.anchor, self.single = np.concatenate(
            [*found, np.empty((5, 0), np.int64)], axis=1)
        self.digest = np.frombuffer(b"".join(digests), np.int64)


def _sort_part(length: int):
    """Sort the suffixes of one part's stretches; return the runs of repeated strings in each."""

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        times = frame.groupby(["anchor", "digest"])["times"].transform("sum")
        frame = frame.assign(times=times).drop_duplicates(["anchor", "digest"])
        single = frame["bytes"].map(len) == 0
        alone = frame.loc[single & (frame["times"] > 1), ["anchor", "digest"]].assign(low=0, high=0)
        frame = frame[~single]
        if frame.empty:
            return alone
        sizes = frame["bytes"].map(len).to_numpy(np.int64)
        hashes = PrefixHashes(np.frombuffer(b"".join(frame["bytes"]), np.uint8))
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(frame)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
        # Equal strings have their anchor at the same distance.
        key = frame["anchor"].to_numpy(np.int64).view(np.uint64)[row]
        groups = mixed(key + (frame["place"].to_numpy(np.int64)[row] - offset).astype(np.uint64))
        found = repeated_starts(hashes, starts, groups, length) | (frame["times"].to_numpy()[row] > 1)
        # A run of repeated strings ends with its stretch.
        new = np.diff(row, prepend=-1) != 0
        opens = np.flatnonzero(found & (new | ~np.roll(found, 1)))
        closes = np.flatnonzero(found & (np.roll(new, -1) | ~np.roll(found, -1)))
        rows = row[opens]
        runs = pd.DataFrame({"anchor": frame["anchor"].to_numpy()[rows], "digest": frame["digest"].to_numpy()[rows],
                             "low": offset[opens], "high": offset[closes]})
        return pd.concat([runs, alone])

    return find


def crowded_anchors(seen: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Anchors whose different stretches alone would fill a part, and about how many stretches they have.

    The count is an estimate; it decides only how strings travel, not which are found.
    """
    counts = seen.where("stretch is not null").distinct().groupBy("anchor").count() \
        .where(F.col("count") * COUNTED * 2 * length > PART_BYTES).collect()
    return np.array([r["anchor"] for r in counts], np.int64), sum(r["count"] for r in counts) * COUNTED


def dealt_stretches(texts: DataFrame, length: int, anchor: int) -> tuple[DataFrame, DataFrame]:
    """The different stretches of ``texts``, each with the ``part`` it is compared in, and the places of all."""
    spark = texts.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in _slices(batch.column(0)):
                first, last, _, key = anchored_stretches(data, bounds, length, anchor)
                hashes = PrefixHashes(data)
                stretch = mixed((hashes.sums[last + length] - hashes.sums[first]) * hashes.down[first])
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(
                    stretch.view(np.int64), mask=stretch % np.uint64(COUNTED) != 0)], ["anchor", "stretch"])

    seen = saved(texts.select("text").mapInArrow(anchors, "anchor long, stretch long"), "repeated-text")
    repeated = spark.sparkContext.broadcast(hash_filter(seen.select("anchor"), "anchor", repeated=True))
    hot, stretches = crowded_anchors(seen, length)
    crowded = spark.sparkContext.broadcast(hot)
    parts = (seen.count() * 2 * length + stretches * (length - anchor + 1) * DIGEST_BYTES) // PART_BYTES + 1

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal stretches of a portion are sent once, with their number."""
        for batch in portions(batches, "text"):
            found = _Stretches(batch.column("text"), repeated.value, crowded.value, length, anchor)
            _, first, times = np.unique(np.stack([found.anchor, found.digest]), axis=1, return_index=True, return_counts=True)
            part = np.where(found.single == 1, found.digest, found.anchor)[first] % parts
            yield pa.record_batch([
                pa.array(part), pa.array(found.anchor[first]), pa.array(found.digest[first]),
                pa.array(times), pa.array(found.place[first]), pa.array([found.pieces[i] for i in first], pa.binary())],
                ["part", "anchor", "digest", "times", "place", "bytes"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = _Stretches(batch.column("text"), repeated.value, crowded.value, length, anchor)
            yield pa.record_batch([
                *(batch.column(c).take(pa.array(found.text)) for c in ("doc_id", "text_digest")),
                pa.array(found.start), pa.array(found.anchor), pa.array(found.digest)],
                ["doc_id", "text_digest", "start", "anchor", "digest"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.select("text").mapInArrow(
                distinct, "part long, anchor long, digest long, times long, place long, bytes binary"),
            texts.mapInArrow(places, f"doc_id {kind}, text_digest long, start long, anchor long, digest long"))


def repeated_stretches(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, text_digest, low, high``: the strings starting at ``low`` to ``high`` are repeated.

    ``text_digest`` is the hash of the text, so repeated rows share their result.
    """
    texts = docs.select("doc_id", text_or_empty(docs["text"]).cast("binary").alias("text")) \
        .withColumn("text_digest", F.xxhash64("text")).where(F.octet_length("text") >= length)
    stretches, places = dealt_stretches(texts, length, anchor)
    runs = stretches.groupBy("part").applyInPandas(_sort_part(length), "anchor long, digest long, low long, high long")
    return places.join(runs, ["anchor", "digest"]).select(
        "doc_id", "text_digest", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def merged_spans(runs, length: int) -> list[list[int]]:
    """Maximal stretches of bytes that the strings starting in ``runs`` cover."""
    spans: list[list[int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in runs):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high + length)
        else:
            spans.append([low, high + length])
    return spans


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every document.

    ``spans`` are the removed stretches as ``struct<start, end>`` in bytes of
    the UTF-8 text, ``kept`` the remaining bytes in order.  Whether a string
    is repeated is judged on the texts as they came.

    A NULL text is empty; texts shorter than ``length`` stay whole.  Repeated
    rows repeat each other's text.  Other columns are ignored.
    """
    runs = repeated_stretches(docs, length, anchor).groupBy("doc_id", "text_digest").agg(
        F.collect_set(F.struct("low", "high")).alias("runs")) \
        .select(F.col("doc_id").alias("d"), F.col("text_digest").alias("h"), "runs")
    texts = docs.select("doc_id", text_or_empty(docs["text"]).cast("binary").alias("text")) \
        .withColumn("digest", F.xxhash64("text"))

    @F.pandas_udf("spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, found):
            spans = merged_spans(runs, length) if runs is not None else []
            at, kept = 0, []
            for low, high in spans:
                kept.append(text[at:low])
                at = high
            out.append(([{"start": a, "end": b} for a, b in spans], b"".join([*kept, text[at:]])))
        return pd.DataFrame(out, columns=["spans", "kept"])

    return texts.join(runs, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("h")), "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("found")).select(
        "doc_id", "n_bytes", "found.*")


def removal_digests(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated text from every document in folder ``root``; return sizes and digests."""

    @F.pandas_udf("string")
    def digest(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: hashlib.sha256(data).hexdigest()).astype("object")

    return remove_repeated_text(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), digest("kept").alias("kept_sha256"))
