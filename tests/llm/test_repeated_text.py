from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.llm import repeated_text
from driftlens.llm.repeated_text import PrefixHashes, repeated_starts, sorted_suffixes
from tests.llm.helpers import documents


def expected(texts, length):
    """Kept bytes and number of removed runs of every text, by counting all strings."""
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i] += 1
                gone[i + length if i + length <= len(t) else len(t)] -= 1
        removed = np.cumsum(gone)[:len(t)] > 0
        runs = int((np.diff(np.concatenate([[0], removed.astype(int)])) == 1).sum())
        out.append((bytes(np.frombuffer(t, np.uint8)[~removed]), runs))
    return out


def test_suffixes_sort_by_their_bytes():
    rng = random.Random(4)
    data = bytes(rng.choice(b"ab") for _ in range(3000)) + b"ab" * 400
    starts = np.array(rng.sample(range(len(data) - 50), 1500))
    groups = np.array([rng.choice([3, 7, 7, 7, 9]) for _ in starts], np.uint64)
    order = sorted_suffixes(PrefixHashes(np.frombuffer(data, np.uint8)), starts, groups, 50)
    keys = [(int(groups[i]), data[starts[i]:starts[i] + 50]) for i in order]
    assert keys == sorted(keys)
    assert sorted(order) == [*range(1500)]


def test_equal_hashes_of_different_strings_are_told_apart(monkeypatch):
    data = np.frombuffer(b"abcdeXabcdfYabcde", np.uint8)
    hashes = PrefixHashes(data)
    monkeypatch.setattr(hashes, "common", lambda a, b, most: np.full(len(a), most))   # every comparison collides
    found = repeated_starts(hashes, np.array([0, 6, 12]), np.zeros(3, np.uint64), 5)
    assert found.tolist() == [True, False, True]


@pytest.mark.parametrize("seed", range(3))
def test_short_strings_match_counting(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcd é") for _ in range(rng.randint(5, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.3 else rng.choice("abcdefgh ") * rng.randint(1, 3)
                        for _ in range(rng.randint(0, 60))), "s") for i in range(60)]
    rows += [(100, None, "s"), (101, "", "s"), (102, "a" * 500, "s"), (None, "no id " * 2, "s"), (103, "no id " * 2, "s")]
    docs = documents(spark, rows + rows[:2], "spans string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in
           repeated_text.remove_repeated_text(docs, length=12, anchor=5).collect()}
    texts = [(r[1] or "").encode() for r in rows + rows[:2]]
    assert got == dict(zip([r[0] for r in rows + rows[:2]], expected(texts, 12)))


def test_edges_of_a_common_passage_spread_over_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_BYTES", 20_000)
    rng = random.Random(8)

    def some(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    passage = some(120)
    docs = documents(spark, [(i, some(60) + passage + some(60), "s") for i in range(1500)]).repartition(5)
    texts = docs.selectExpr("doc_id", "cast(text as binary) text", "xxhash64(text) text_digest")
    stretches, _ = repeated_text.dealt_stretches(texts, 40, 10)
    sizes = [r.size for r in stretches.groupBy("part").agg(F.sum(F.octet_length("bytes") + 48).alias("size")).collect()]
    assert max(sizes) < 4 * 20_000
    rows = docs.collect()
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in
           repeated_text.remove_repeated_text(docs, length=40, anchor=10).collect()}
    assert got == dict(zip([r.doc_id for r in rows], expected([r.text.encode() for r in rows], 40)))


def test_empty_table(spark):
    assert repeated_text.remove_repeated_text(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_counting(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    want = Counter((r.doc_id, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest())
                   for r, t, (kept, runs) in zip(rows, texts, expected(texts, 200)))
    assert Counter(map(tuple, repeated_text.removal_digests(spark, root).collect())) == want
