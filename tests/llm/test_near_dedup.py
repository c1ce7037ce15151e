from __future__ import annotations

import random
from itertools import combinations

import pytest

from driftlens.llm import near_dedup
from driftlens.llm.components import connected_components
from tests.llm.helpers import documents, least_reachable, shingles


def expected(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    holders = {}
    for doc_id, found in sets.items():
        for s in found:
            holders.setdefault(s, []).append(doc_id)
    pairs = {p for ids in holders.values() for p in combinations(ids, 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), c) for d, c in least_reachable(sets, links).items()}


def computed(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_threshold_short_and_empty_texts(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words), "a"), (2, " ".join(words[:31]), "a"), (3, " ".join(words[:30]), "a"),
            (4, None, "a"), (5, "", "a"), (6, " \n", "b"), (7, "One two", "b"), (8, "one  TWO", "b"), (9, "two one", "b"),
            (10, "word " * 30_000, "c"), (11, "word " * 6, "c"), (12, "\u00c9t\u00e9 x", "c"), (13, "\u00e9t\u00e9 x", "c")]
    assert computed(near_dedup.near_duplicate_groups(documents(spark, rows))) == expected(rows)


def test_links_across_groups_that_share_a_passage(spark):
    """Chains of edits around the threshold, all holding one common passage."""
    passage = [f"p{i}" for i in range(12)]
    rows = []
    for family in range(12):
        text = [f"f{family}w{i}" for i in range(60)] + passage
        for step in range(8):
            rows.append((len(rows), " ".join(text), "s"))
            text = text[:step * 7] + [f"n{family}x{step}"] + text[step * 7 + 1:]
            text = text[step // 3:]
    assert computed(near_dedup.near_duplicate_groups(documents(spark, rows).repartition(4))) == expected(rows)


def test_large_family_of_texts_that_are_mostly_not_linked(spark, monkeypatch):
    """Edited copies of one text form few crowds, which are compared in several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 16)
    monkeypatch.setattr(near_dedup, "PRODUCT_TOKENS", 50)
    draw = random.Random(5)
    rows = []
    for doc_id in range(150):
        text = [f"w{i}" for i in range(120)]
        for _ in range(draw.choice([1, 3, 5])):
            text[draw.randrange(120)] = f"n{draw.randrange(10_000)}"
        rows.append((doc_id, " ".join(text), "s"))
    docs = documents(spark, rows)
    assert computed(near_dedup.near_duplicate_groups(docs)) == expected(rows)
    join = near_dedup.JaccardJoin(docs)
    crowds = join.crowds(join.signatures())
    assert crowds.select("crowd").distinct().count() <= 15


def test_large_family_of_near_copies_is_linked_in_few_parties(spark):
    """Nearly equal texts become one group although each of them is compared with few others."""
    text = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(text[:i % 190] + [f"n{i}"] + text[i % 190 + 1:]), "s") for i in range(400)]
    join = near_dedup.JaccardJoin(documents(spark, rows))
    parties = join.parties(join.signatures())
    assert parties.count() <= 4 * len(rows)
    links = join.party_links(parties, 8)
    assert links.count() <= parties.count()
    groups = connected_components(links)
    assert (groups.count(), groups.select("component").distinct().count()) == (len(rows), 1)


def test_empty_table(spark):
    assert near_dedup.near_duplicate_groups(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g h i j k l m n o p q r s t u v w x y z", "a")] * 3 + \
        [(1, "a b c d e f g h i j k l m n o p q r s t u v w x y zz", "b"), (2, None, "c"), (5, "", "c"), (None, "q r", "d")]
    docs = documents(spark, rows, "group string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    got = [r.doc_id for r in kept.collect()]
    assert len(got) == 4 and {2, 5, None} < {*got}


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(50)] + [(900, i) for i in range(100, 160)] + [(7, 7), (60, 61), (61, 60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    nodes = {n for e in edges for n in e}
    assert got == least_reachable(nodes, edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert computed(near_dedup.near_duplicates(spark, root)) == expected(rows)


def test_rows_of_one_token_carry_only_the_set_and_its_group(spark, monkeypatch):
    """There is a row for every token of a set, so what else is known of the set joins its whole list."""
    written, save = [], near_dedup.saved
    monkeypatch.setattr(near_dedup, "saved", lambda df, name: written.append(df.columns) or save(df, name))
    shared = " ".join(f"p{i}" for i in range(12))
    rows = [(i, f"{shared} " + " ".join(f"d{i}w{k}" for k in range(20)), "s") for i in range(4)]
    assert computed(near_dedup.near_duplicate_groups(documents(spark, rows))) == expected(rows)
    assert [c for c in written if "token" in c] == [["token", "set_id", "group"]]
