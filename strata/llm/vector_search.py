"""Exact nearest vectors by inner product, with quantised cells that spare most exact comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries sent to the tasks at a time; a larger query set takes more passes over the vectors.
QUERIES_AT_ONCE = 16_384
VECTORS_AT_ONCE = 4_096
CELLS = 128


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of each dimension in a batch of (id, components), a slice at a time."""
    for first in range(0, len(batch), VECTORS_AT_ONCE):
        part = batch.slice(first, VECTORS_AT_ONCE)
        ids, sizes = part.column(0).to_numpy(), np.array(part.column(1).value_lengths())
        flat, starts = part.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == size)
            yield ids[own], flat[starts[own][:, None] + np.arange(size)]


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, scores) of the vectors that can be among the ``k`` best of each query.

    Components are cut into ``CELLS`` cells of equal width; the cells' lower edges alone bound every
    score from above.  Exact vectors are read in falling order of the bound, ``k`` more each time, until
    the bound is below the kth score found, or below ``floor``, the kth score of earlier blocks.
    """
    low = vectors.min()
    width = max(1, -(-(int(vectors.max()) - int(low) + 1) // CELLS))
    cells = ((vectors - low) // width).astype(np.uint8)
    edges = cells.astype(np.float64) * width + low
    bound = queries @ edges.T + (width - 1) * np.maximum(queries, 0).sum(axis=1, dtype=np.float64)[:, None]
    bound += np.abs(bound) * 1e-12
    for q in np.flatnonzero(bound.max(axis=1) >= floor):
        near = np.flatnonzero(bound[q] >= floor[q])
        near = near[ids[near] != query_ids[q]]
        near = near[np.argsort(-bound[q, near], kind="stable")]
        scores, done = np.zeros(0, np.int64), 0
        while done < len(near) and (done < k or bound[q, near[done]] >= np.partition(scores, -k)[-k]):
            more = near[done: 2 * done + k]
            scores, done = np.concatenate([scores, vectors[more] @ queries[q]]), done + len(more)
        if done:
            best = np.lexsort((ids[near[:done]], -scores))[:k]
            yield q, ids[near[best]], scores[best]


def _search(query_ids: np.ndarray, by_size: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """For mapInArrow: the ``k`` best vectors of a task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        floor = np.full(len(query_ids), -np.inf)
        for batch in batches:
            for ids, vectors in _matrices(batch):
                if vectors.shape[1] not in by_size:
                    continue
                number, queries = by_size[vectors.shape[1]]
                for q, found, scores in best_of_block(query_ids[number], queries, ids, vectors, k, floor[number]):
                    q = int(number[q])
                    if q in best:
                        found, scores = np.concatenate([best[q][0], found]), np.concatenate([best[q][1], scores])
                    order = np.lexsort((found, -scores))[:k]
                    best[q] = found[order], scores[order]
                    if len(order) == k:
                        floor[q] = scores[order[-1]]
        for q, (found, scores) in best.items():
            yield pa.record_batch([pa.array(np.full(len(found), query_ids[q])), pa.array(found), pa.array(scores)],
                                  ["query_id", "id", "score"])

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, other than the query's own id.

    Both tables hold (id long, components array<long>).  Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates gets them all.  Each task
    keeps ``k`` candidates per query, which are then ranked per query.  Queries go out in blocks of
    bounded size.  Vectors meet queries of their own length only; empty or NULL ones take no part, nor do
    rows without an id.
    """
    vectors, queries = (df.toDF("id", "components").where("id IS NOT NULL AND size(components) > 0") for df in (vectors, queries))
    blocks = -(-queries.count() // QUERIES_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        ids, sizes = own["id"].to_numpy(), np.array([len(x) for x in own["components"]], np.int64)
        by_size = {int(n): (np.flatnonzero(sizes == n), np.array(own["components"].take(np.flatnonzero(sizes == n)).to_pylist(), np.int64))
                   for n in np.unique(sizes)}
        part = vectors.mapInArrow(_search(ids, by_size, k), "query_id long, id long, score long")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
