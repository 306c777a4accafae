import random

from strata.llm.vector_search import exact_top_k

SCHEMA = "vec_id long, components array<long>"


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.vector_search.VECTORS_AT_ONCE", 50)
    monkeypatch.setattr("strata.llm.vector_search.QUERIES_AT_ONCE", 7)
    rng = random.Random(1)
    rows = [(k, [rng.randint(-3, 3) for _ in range(4)]) for k in range(300)] + [(k, [rng.randint(-9999, 9999)] * 4) for k in range(300, 320)]
    rows += [(900, [1, 2]), (901, [2, 2]), (902, []), (903, None), (None, [1, 1, 1, 1])]
    queries = [r for r in rows if r[0] is not None and r[0] % 20 == 0]
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(queries, SCHEMA), 5).collect()
    expected = []
    for q, x in queries:
        scores = [(-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i not in (None, q) and y and len(y) == len(x)]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_empty_tables(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1])], SCHEMA)
    assert exact_top_k(empty, some, 5).collect() == exact_top_k(some, empty, 5).collect() == exact_top_k(some, some, 5).collect() == []
