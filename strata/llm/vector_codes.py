"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.scratch import remove_table, write_table

VECTORS_AT_ONCE = 8_192
# Squared distances of larger components might not fit a 64-bit integer.
LARGEST = 2**28


class Coded(NamedTuple):
    """``codebooks[part, entry]`` are integer vectors; ``vectors`` holds (row, codes, errors)."""

    codebooks: np.ndarray
    vectors: DataFrame


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to entries, a column per entry."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are much faster, and exact as long as every sum stays below 2**53.
    if 4 * vectors.shape[1] * int(largest) ** 2 < 2**53:
        vectors, entries = vectors.astype(np.float64), entries.astype(np.float64)
    out = (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ entries.T) + (entries**2).sum(axis=1)
    return out.astype(np.int64)


def assign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Bring ``codes`` and ``errors`` (squared distances) of one part up to date after ``moved`` entries changed.

    Where the assigned entry stayed fixed, the stored distance still holds and no other fixed entry can
    beat it, so only the moved entries are compared.  Where it moved, all entries are.  Ties go to the
    lower index.
    """
    changed = np.flatnonzero(moved)
    if not len(changed):
        return
    rescan = moved[codes]
    for own, compared in ((np.flatnonzero(~rescan), changed), (np.flatnonzero(rescan), np.arange(len(entries)))):
        if not len(own):
            continue
        found = distances(vectors[own], entries[compared])
        best = found.argmin(axis=1)
        error, code = found[np.arange(len(own)), best], compared[best]
        if compared is changed:
            better = (error < errors[own]) | ((error == errors[own]) & (code < codes[own]))
            own, error, code = own[better], error[better], code[better]
        codes[own], errors[own] = code, error


def _round(books: np.ndarray, moved: np.ndarray):
    """For mapInArrow: vectors with their state after one more assignment, and last the sums of a task's vectors.

    ``sums`` holds, by part and entry, the sum of each component and the number of vectors assigned.
    """
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        sums = np.zeros((parts * entries, size + 1), np.int64)
        for whole in batches:
            schema = pa.schema([("row", whole.schema.types[0]), *((name, pa.list_(pa.int64())) for name in ("vector", "codes", "errors", "sums"))])
            for first in range(0, len(whole), VECTORS_AT_ONCE):
                batch = whole.slice(first, VECTORS_AT_ONCE)
                vectors, codes, errors = (batch.column(k).flatten().to_numpy().reshape(len(batch), parts, -1).copy() for k in (1, 2, 3))
                if np.abs(vectors).max(initial=0) > LARGEST:
                    raise OverflowError(f"a vector has a component beyond {LARGEST}")
                for p in range(parts):
                    assign(vectors[:, p], books[p], moved[p], codes[:, p, 0], errors[:, p, 0])
                place = codes[:, :, 0] + np.arange(parts) * entries
                ones = np.ones((len(batch), parts, 1), np.int64)
                np.add.at(sums, place.ravel(), np.concatenate([vectors, ones], axis=2).reshape(-1, size + 1))
                state = [_lists(codes[:, :, 0]), _lists(errors[:, :, 0])]
                columns = [batch.column(0), _lists(vectors.reshape(len(batch), -1)), *state, pa.nulls(len(batch), schema.types[4])]
                yield pa.record_batch(columns, schema)
        if schema:
            yield pa.record_batch([*(pa.nulls(1, kind) for kind in schema.types[:4]), _lists(sums.reshape(1, -1))], schema)

    return run


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def compress_vectors(vectors: DataFrame, *, parts: int = 8, entries: int = 16, rounds: int = 6, id_column: str = "id",
                     vector_column: str = "components") -> Coded:
    """Learn ``entries`` codebook vectors for each of ``parts`` equal parts of integer vectors, and code all vectors.

    Codebooks start as the parts of the vectors with the smallest ids.  In each round every part is assigned
    to its nearest entry, and each entry becomes the mean of its parts, rounded down; an entry without parts
    stays.  Last, all parts are assigned again.  All arithmetic is exact, so the result does not depend on
    the order of rows or on the number of tasks.

    A round is one pass over a stored table of vectors with their state, without a shuffle: each task adds
    one row with its sums.  The table of the round before is then removed.

    ``vectors`` of the result has one row per vector: ``row`` (a struct of the input's columns, except the
    vector), ``codes`` (an entry's index per part) and ``errors`` (the squared distance per part).  NULL and
    empty vectors, those holding a NULL, and those of another length than the vector with the smallest id
    are left out.  Of rows that share an id, each counts.  With fewer vectors than ``entries``, codebooks are
    smaller.  Components beyond ``LARGEST`` are an error.
    """
    vector = F.col(vector_column).cast("array<long>")
    table = vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    others = [c for c in vectors.columns if c != vector_column]
    first = [r.v for r in table.select(vector.alias("v"), id_column).orderBy(id_column, "v").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    nothing = F.array_repeat(F.lit(0).cast("long"), parts)
    table = table.where(F.size(vector) == length).select(
        F.struct(*others).alias("row"), vector.alias("vector"), nothing.alias("codes"), nothing.alias("errors"))
    # A row holds either a vector with its state or a task's sums.
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in table.schema), T.StructField("sums", T.ArrayType(T.LongType()))])
    moved, path = np.ones(books.shape[:2], bool), None
    for number in range(rounds + 1):
        before, path = path, write_table(table.mapInArrow(_round(books, moved), schema), f"codes-{number}")
        if before:
            remove_table(vectors.sparkSession, before)
        done = vectors.sparkSession.read.schema(schema).parquet(path)
        table = done.where("sums IS NULL").drop("sums")
        if number < rounds and books.size:
            updated = _means(done, books)
            moved, books = (updated != books).any(axis=2), updated
    return Coded(books, table.select("row", "codes", "errors"))


def _means(done: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries' new values from the tasks' sums; their number depends on the codebooks alone."""
    total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
    for place, value in done.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        total[place] = value
    total = total.reshape(*books.shape[:2], -1)
    sums, count = total[:, :, :-1], total[:, :, -1:]
    return np.where(count > 0, sums // np.maximum(count, 1), books)
