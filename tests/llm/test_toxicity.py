from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from driftlens.llm import toxicity
from tests.llm.helpers import documents

# Invented insults stand for toxic words in these tests.
STEMS = ("grolb", "snerkt", "vuxim")
ENDINGS = ("", "a", "en", "isch", "ol", "ur", "ate", "ym")
PLAIN = [a + b + c for a in ("ta", "mo", "ri", "le") for b in ("n", "s", "rk", "l") for c in ("a", "or", "ing", "um")]


def sentences(seed, rows, group=None, toxic_with_group=0.0, endings=ENDINGS[:6]):
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(PLAIN, k=rng.randint(5, 40))
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(endings))
        if group and rng.random() < (toxic_with_group if toxic else 0.05):
            words.insert(0, group)
        out.append((i, " ".join(words), toxic))
    return out


def labelled(spark, rows):
    return documents(spark, rows, "toxic int")


def test_recognises_stems_under_unseen_endings(spark):
    score = toxicity.train(labelled(spark, sentences(1, 1500))).scorer()
    unseen = sentences(2, 500, endings=ENDINGS[6:])
    assert sum((score(text) >= 0.7) == toxic for _, text, toxic in unseen) >= 490
    assert 0 <= score("") < 0.5


def test_features_do_not_depend_on_how_rows_are_dealt(spark):
    rows = labelled(spark, sentences(6, 600))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    together = toxicity.train(rows).weights.keys()
    try:
        spark.conf.set(size, "10")
        apart = toxicity.train(rows).weights.keys()
    finally:
        spark.conf.set(size, usual)
    assert apart == together


def test_penalty_removes_the_reaction_to_a_group(spark):
    rows = labelled(spark, sentences(3, 1500, "muslims", 0.8))
    text = " ".join(PLAIN[:8])

    def reaction(fairness):
        score = toxicity.train(rows, fairness=fairness).scorer()
        return abs(score("muslims " + text) - score("christians " + text))

    assert reaction(5.0) < 0.05
    assert reaction(5.0) < reaction(0.0) / 3


def test_swapping_stays_within_a_kind():
    assert toxicity.swapped("the women and muslims") == "the men and christians"
    assert toxicity.swapped("the weather") is None


def test_held_out_third(spark):
    docs = documents(spark, [(i, "", "s") for i in range(300)] + [(None, "", "s")])
    for r in docs.select("doc_id", toxicity.held_out().alias("out")).collect():
        assert r.out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_accuracy_on_held_out_documents(spark, data_dir):
    """Some toxic texts hold nothing that the other labels show to be toxic; nearly all others must be caught."""
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    known = docs.join(labels.where("toxic is not null"), "doc_id").select("doc_id", "text", "toxic").collect()
    seen = {0: Counter(), 1: Counter()}
    for r in known:
        if zlib.crc32(str(r.doc_id).encode()) % 3 != 1:
            seen[r.toxic].update(toxicity.text_features(r.text or ""))
    shown = {f for f, n in seen[1].items() if n > 3 and n > seen[0][f]}
    predicted = {r.doc_id: r.predicted for r in toxicity.document_toxicity(spark, root).where("held_out").collect()}
    held_out = [r for r in known if r.doc_id in predicted]
    toxic = [r for r in held_out if r.toxic]
    learnable = [r for r in toxic if not shown.isdisjoint(toxicity.text_features(r.text or ""))]
    assert len(learnable) > 0.9 * len(toxic)
    assert sum(predicted[r.doc_id] for r in learnable) > 0.95 * len(learnable)
    assert sum(predicted[r.doc_id] for r in held_out if not r.toxic) < 0.01 * (len(held_out) - len(toxic))


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, [(1, None, "a"), (2, "", "b"), (None, "x " * 100_000, "c"), (4, "x", "d"), (4, "x", "d")], "score string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, none).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, none).schema == docs.schema
    assert toxicity.score_documents(documents(spark, []), none).count() == 0


ODD_TEXTS = ["", " _ ", "plain words, and the same WORDS again.", "x1y ½z a²b_c d\x1ce", "日本語。中文 naïve naïvely", "ΣΑΣ. İI ﬁne"]


def test_words_between_blanks_are_those_found_letter_by_letter():
    for text in ODD_TEXTS:
        assert toxicity.distinct_words(text.lower()) == {*toxicity.WORD.findall(text.lower())}


@pytest.mark.parametrize("remembered", [1, 100])
def test_remembered_beginnings_find_all_features_with_a_place(monkeypatch, remembered):
    monkeypatch.setattr(toxicity, "REMEMBERED_BEGINNINGS", remembered)
    place = {f: i for i, f in enumerate(["pla", "naïvely", "naïvely$", "words$", "wor", "and$", "中文$", "same", "a$"])}
    find = toxicity.feature_finder(place)
    for text in ODD_TEXTS * 2:
        assert find(text.lower()) == {place[f] for f in toxicity.text_features(text) if f in place}
