"""Vector codes against a plain version that compares every entry; all vectors are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.vector_codes import assign, compress_vectors, distances


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and (codes, errors) by id, with Python integers."""
    size = len(next(iter(vectors.values()))) // parts
    cut = {k: [v[p * size: (p + 1) * size] for p in range(parts)] for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for v in cut.values():
            for p, x in enumerate(v):
                groups[p][nearest(p, x)[1]].append(x)
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else old for old, g in zip(book, own)] for book, own in zip(books, groups)]
    return books, {k: tuple(zip(*(nearest(p, x) for p, x in enumerate(v)))) for k, v in cut.items()}


def test_codes_equal_a_plain_version(spark, tmp_path):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-1, 1]) * draw.randrange(5) / 64 for _ in range(16)], draw.choice([0, 1, None])) for k in range(400)]
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [0.5] * 15 + [None], 1), (903, [float("inf")] + [0.0] * 15, 0), (904, [], 0)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, code string, error string").repartition(5)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in queries.coded_vectors(spark, str(tmp_path)).collect()}
    books, codes = plain_codes({k: [int(4096 * x // 1) for x in v] for k, v, _ in rows}, 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    label = {k: name for k, _, name in rows}
    assert got.keys() == codes.keys()
    for k, (errors, own) in codes.items():
        assert (got[k].code, got[k].error, got[k].codebooks_sha256) == ("".join(f"{c:02x}" for c in own), sum(errors), digest)
        assert got[k].label_error == sum(sum(e) for j, (e, _) in codes.items() if label[j] == label[k])


def test_few_repeated_and_no_vectors(spark):
    rows = [(2, [5, 5, 9, 9]), (1, [1, 1, 2, 2]), (1, [1, 1, 2, 2]), (3, [1, 2]), (None, [1, 1, 1, 1])]
    coded = compress_vectors(spark.createDataFrame(rows, "id long, components array<long>"), parts=2, entries=8)
    assert coded.codebooks.tolist() == [[[1, 1], [1, 1], [5, 5]], [[2, 2], [2, 2], [9, 9]]]
    assert sorted((r.row.id, r.codes, r.errors) for r in coded.vectors.collect()) == [(1, [0, 0], [0, 0])] * 2 + [(2, [2, 2], [0, 0])]
    assert compress_vectors(spark.createDataFrame([], "id long, components array<long>")).vectors.collect() == []
    with pytest.raises(ValueError, match="3 equal parts"):
        compress_vectors(spark.createDataFrame(rows, "id long, components array<long>"), parts=3)


def test_only_moved_entries_are_compared_where_the_assigned_one_stayed():
    draw = np.random.default_rng(5)
    vectors, entries = draw.integers(-4, 5, (500, 3)), draw.integers(-4, 5, (12, 3))
    codes, errors = np.zeros(500, np.int64), np.zeros(500, np.int64)
    moved = np.ones(12, bool)
    for _ in range(20):
        assign(vectors, entries, moved, codes, errors)
        full = ((vectors[:, None, :] - entries) ** 2).sum(axis=2)
        assert (codes == full.argmin(axis=1)).all() and (errors == full.min(axis=1)).all()
        moved = draw.random(12) < 0.3
        entries = np.where(moved[:, None], draw.integers(-4, 5, (12, 3)), entries)


def test_distances_of_large_components_are_exact():
    far = np.array([[2**28, -(2**28), 3]])
    assert distances(far, -far).tolist() == [[4 * (2**57 + 9)]]
