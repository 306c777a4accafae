import random

import pytest

from strata.llm.components import connected_components
from strata.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, n_shingles string"


def word_set(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k: k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    """Every pair compared, groups merged until nothing changes."""
    sets = {i: word_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a != b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_rows():
    """Invented texts: chains of ever further edits, exact copies, and unrelated texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    rows = []
    for _ in range(6):
        text = rng.choices(words, k=150)
        for _ in range(12):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [None, "", " \n\t ", "One", "one", "two words", "TWO  words", "É é", "é é", " ".join(["long"] * 30_000)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    got = near_duplicate_groups(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, size, percent)


def test_blocks_of_a_large_cluster_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.near_duplicates.BLOCK_DOCUMENTS", 4)
    rows = made_up_rows()
    got = near_duplicate_groups(spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, 3, 85)


def test_odd_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f", ""), (4, "a b c d e f", ""), (4, "a b c d e f", ""), (3, "a b c d e f", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (3, 3, True), (4, 3, False), (4, 3, False)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_paths_and_stars(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)]
    got = connected_components(spark.createDataFrame(path + star + [(1, 1), (3, 2)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}, 2: 2, 3: 2}
