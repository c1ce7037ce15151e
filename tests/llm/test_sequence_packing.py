from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from driftlens.llm.sequence_packing import (cut_documents, default_byte_vocabulary, exchanged, filled_best, pack_pieces,
                                            packed_documents, token_sequences)
from tests.llm.helpers import documents

TEXTS = [None, "", "a", "<|endoftext|> it's <|endoftext|>", "é\U0001f600 ² x　 y", " " * 300_000 + "x", "word " * 3000, "same", "same"]


def token_ids(texts):
    tokenizer = Tokenizer.from_file(default_byte_vocabulary())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def checked(rows, ids, length=1024):
    """The number of sequences, after every piece and its place were compared with the documents' ids."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for doc, found in pieces.items():
        found.sort()
        assert [p[0] for p in found] == [*range(len(found))] and all(p[2] == length for p in found[1:])
        assert sum(p[2] for p in found) == len(ids[doc]) and (len(ids[doc]) > length or len(found) == 1)
    for found in sequences.values():
        found.sort()
        assert [p[0] for p in found] == [sum(p[1] for p in found[:i]) for i in range(len(found))]
        assert sum(p[1] for p in found) <= length
    assert pieces.keys() == {*range(len(ids))} if isinstance(ids, list) else True
    return len(sequences)


def test_pieces_hold_the_librarys_ids(spark):
    docs = documents(spark, [(i, t, "s", 1) for i, t in enumerate(TEXTS)], "length string, row int")
    checked(pack_pieces(cut_documents(docs, default_byte_vocabulary())).collect(), token_ids(TEXTS))


def test_tables_fill_almost_every_sequence(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    ids = dict(zip(docs, token_ids(docs.values())))
    used = checked(packed_documents(spark, root).collect(), ids)
    assert used <= 1.005 * sum(map(len, ids.values())) / 1024 + 1


def test_groups_pass_on_what_lies_in_open_sequences(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 101)) for i in range(3000)] + [(-1, 100)] * 2
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, length long"), room=100, group=200).collect()
    fill = Counter()
    for r in packed:
        fill[r.sequence_id] += r.length
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows) and max(fill.values()) <= 100
    groups = 3002 // 200 + 1
    assert len(fill) <= sum(r[1] for r in rows) / 100 * 1.01 + groups


def test_lengths_that_never_fit_together(spark):
    packed = pack_pieces(spark.range(500).selectExpr("id", "60L length"), room=100, group=50)
    assert packed.select("sequence_id").distinct().count() == 500


def test_exchanges_empty_sequences():
    """Three sequences of 10 that two can hold: only exchanges of one for one, two for one and moves lead there."""
    for lengths, at in [([6, 3, 5, 2, 4], [0, 0, 1, 1, 2]), ([7, 5, 4, 3], [0, 1, 2, 1]), ([5, 2, 2, 6, 5], [0, 0, 0, 1, 2])]:
        better = exchanged(np.array(lengths), np.array(at), 10)
        assert len({*better.tolist()}) == 2 and np.bincount(better, lengths).max() <= 10
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 60, 2000)
    poor = np.arange(2000)
    better = exchanged(lengths, poor, 100)
    assert len({*better.tolist()}) < 0.53 * 2000 and np.bincount(better, lengths).max() <= 100
    assert len({*filled_best(lengths, 100).tolist()}) <= lengths.sum() / 100 * 1.01 + 1


def test_sequences_are_whole_documents_in_a_row(spark):
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(TEXTS)])
    rows = token_sequences(docs, default_byte_vocabulary()).collect()
    assert sorted(i for r in rows for i in r.token_ids) == sorted(i for one in token_ids(TEXTS) for i in one)
    assert max(len(r.token_ids) for r in rows) <= 1024


def test_empty_table(spark):
    assert pack_pieces(cut_documents(documents(spark, []), default_byte_vocabulary())).count() == 0
