"""Groups of near-identical documents, by fast similarity sketches, banding and an exact check."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.rows import send_fewer_rows
from strata.llm.scratch import join_stored, store
from strata.llm.words import NOT_SPACE, distinct_shingles, mix, word_slices

BANDS = 64
MISSED = 1e-6
# A task compares two blocks of a cluster; a block holds about this many documents and shingles.
BLOCK_DOCUMENTS = 2_048
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int) -> int:
    """Coordinates per band so that two sets just similar enough share no band with a chance below ``MISSED``."""
    return max(1, int(math.log(1 - MISSED ** (1 / BANDS)) / math.log(min(percent, 99) / 100)))


def sketch(elements: np.ndarray, row: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """A similarity sketch of ``bins`` coordinates for each row's set of 64-bit elements.

    In round r every element goes to one bin with a value r + u, 0 <= u < 1, and a bin keeps its smallest.
    In the first ``bins`` rounds a hash picks the bin; in round bins + i it is bin i, so that no bin of a
    non-empty set stays open.  A row leaves as soon as its bins are full: later values could not win.
    """
    out = np.full(rows * bins, _EMPTY, np.uint64)
    r = 0
    while r < 2 * bins and len(elements):
        at = np.arange(r, min(2 * bins, r + max(1, 65_536 // len(elements))), dtype=np.uint64)
        hashed = mix(elements[:, None] ^ mix(at + np.uint64(1))[None, :])
        place = np.where(at < bins, (hashed >> np.uint64(32)) % np.uint64(bins), at - np.uint64(bins))
        value = (at << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, (row[:, None] * bins + place.astype(np.int64)).ravel(), value.ravel())
        open_rows = (out.reshape(rows, bins) == _EMPTY).any(axis=1)[row]
        elements, row, r = elements[open_rows], row[open_rows], r + len(at)
    return out.reshape(rows, bins)


def _signatures(words: int, rows_per_band: int):
    """For mapInArrow: (id, text) to (id, set size, set fingerprint, one key per band)."""
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in word_slices(batch.column(1), NOT_SPACE):
                sets = distinct_shingles(part, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                elements = np.concatenate(sets)
                row = np.repeat(np.arange(len(sets)), sizes)
                bins = sketch(elements, row, len(sets), BANDS * rows_per_band).reshape(-1, BANDS, rows_per_band)
                keys = np.tile(salt, (len(sets), 1))
                for k in range(rows_per_band):
                    keys = mix(keys * np.uint64(31) + bins[:, :, k])
                prints = [s.sum(dtype=np.uint64).tobytes() + mix(s ^ salt[0]).sum(dtype=np.uint64).tobytes() for s in sets]
                filled = pa.array(sizes > 0)
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sets)),
                    pa.array(sizes),
                    pa.array(prints, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32),
                                             keys.view(np.int64).ravel()),
                    filled,
                ], ["id", "n_shingles", "fingerprint", "bands", "filled"])

    return run


def _shingle_sets(words: int):
    """For mapInArrow: (id, cluster, blocks, text) to (id, cluster, blocks, the set's hashes as bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in word_slices(batch.column(3), NOT_SPACE):
                sets = [s.tobytes() for s in distinct_shingles(part, words)]
                yield pa.record_batch([*(batch.column(k).slice(first, len(sets)) for k in range(3)),
                                       pa.array(sets, pa.binary())], ["id", "cluster", "blocks", "shingles"])

    return run


def similar_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """A group number for each set; sets are in one group if links lead from one to the other.

    Two sets link if they are on different sides, or all are on one side, and their intersection holds
    ``percent`` of their union.  Intersections are counted over lists of the sets that hold a shingle.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(n), sizes)[np.argsort(number, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(count)])
    mine = np.split(number, np.cumsum(sizes)[:-1])
    group, one_side = np.arange(n), side.min() == side.max()
    for i in range(n):
        shared = mine[i][count[mine[i]] > 1]
        if not len(shared):
            continue
        length = count[shared]
        at = np.arange(length.sum()) + np.repeat(begins[shared] - np.cumsum(length) + length, length)
        common = np.bincount(holder[at], minlength=n)
        linked = (100 * common >= percent * (sizes + sizes[i] - common)) & (one_side | (side != side[i]))
        others = np.unique(group[linked])
        if len(others):
            group[np.isin(group, others) | (group == group[i])] = min(others[0], group[i])
    return group


def _compare(percent: int):
    """For applyInArrow on the documents of one or two blocks: each linked document beside the first of its group."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        ids = table["id"].to_numpy()[order]
        sets = [np.frombuffer(table["shingles"][int(k)].as_buffer(), np.uint64) for k in order]
        group = similar_groups(sets, table["block"].to_numpy()[order], percent)
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return run


def near_duplicate_groups(docs: DataFrame, *, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word shingles overlap by ``percent`` of their union or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (whether that is the row itself).

    1. Each text gets a similarity sketch, cut into bands, and a fingerprint of its whole set.
    2. Equal sets are collapsed by fingerprint, however many copies there are.
    3. Sets that share a band fall into one cluster; a similar pair misses all bands once in a million.
    4. Inside a cluster all sets are compared exactly.  A large cluster is cut into blocks and each pair
       of blocks is a task of its own; a task returns one link per document, never all pairs.

    Words are runs without white space, A-Z lower-cased.  A text of fewer words is one shingle.  Texts
    without words, and NULL texts, are linked with nothing.  Rows with a NULL id take no part in links:
    their ``component_id`` is NULL and they are kept.  Rows that share an id count as one document.
    Other columns are ignored.
    """
    send_fewer_rows(docs)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = store(docs.mapInArrow(_signatures(words, band_rows(percent)), "id long, n_shingles long, "
                                   "fingerprint binary, bands array<long>, filled boolean"), "signatures")
    usable = signed.where("filled AND id IS NOT NULL")
    sets = store(usable.groupBy("fingerprint").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                                   F.first("bands").alias("bands")), "sets")
    keys = sets.select("id", F.explode("bands").alias("band"))
    first = keys.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(keys.join(first, "band").where("id <> first")
                                .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    links = connected_components(_exact_links(docs, sets, near, words, percent))

    linked = (sets.join(links, sets.id == links.node, "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component")))
    out = signed.join(linked, "fingerprint", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _exact_links(docs: DataFrame, sets: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    members = near.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = store(members.join(blocks, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster"),
                                                             "blocks"), "clusters")
    texts = join_stored(docs, members, "id", "inner").select("id", "cluster", "blocks", "text")
    found = texts.mapInArrow(_shingle_sets(words), "id long, cluster long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (found.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "block", "shingles", "cluster", F.least("block", "other").alias("one"),
                      F.greatest("block", "other").alias("two")))
    return paired.groupBy("cluster", "one", "two").applyInArrow(_compare(percent), "a long, b long")
