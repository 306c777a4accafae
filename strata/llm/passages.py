"""Remove passages that occurred before, by hashing runs of words of all documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import map_text
from strata.llm.scratch import join_stored, store
from strata.llm.words import ALPHANUMERIC, Words, shingles, word_slices


class Anchors(NamedTuple):
    """The shorter runs of some rows (row, place in the row, hash), and which of them anchors each full run."""

    row: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    of_run: np.ndarray


def _places(row: np.ndarray) -> np.ndarray:
    """Place of each run among those of its row; rows ascend."""
    return np.arange(len(row)) - np.searchsorted(row, row)


def anchors(words: Words, size: int, run_row: np.ndarray) -> Anchors:
    """The anchor of a run of ``size`` words is the run of half its size with the least hash in it.

    Equal runs have equal anchors, and neighbouring runs mostly share theirs, so anchors are few.
    """
    half = (size + 1) // 2
    hashed, row = shingles(words, half)
    begins = np.searchsorted(row, np.arange(words.rows + 1))
    inside = (begins[run_row] + _places(run_row))[:, None] + np.arange(size - half + 1)
    inside = np.minimum(inside, begins[run_row + 1][:, None] - 1)
    least = hashed[inside].argmin(axis=1) if len(run_row) else np.zeros(0, np.int64)
    return Anchors(row, _places(row), hashed, inside[np.arange(len(run_row)), least])


def _anchor_hashes(size: int):
    """For mapInArrow: (id, text) to (hash, id, place) of the anchors of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, words in word_slices(batch.column(1), ALPHANUMERIC):
                found = anchors(words, size, shingles(words, size)[1])
                used = np.unique(found.of_run)
                yield pa.record_batch([pa.array(found.hash[used].view(np.int64)), pa.array(ids[first + found.row[used]]),
                                       pa.array(found.place[used].astype(np.int32))], ["hash", "id", "place"])

    return run


def _run_hashes(size: int):
    """For mapInArrow: (id, copy, places of anchors, text) to (hash, id, copy, place) of the runs with these anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            for first, words in word_slices(batch.column(3), ALPHANUMERIC):
                hashed, row = shingles(words, size)
                found = anchors(words, size, row)
                wanted = batch.column(2).slice(first, words.rows)
                wanted_row = np.repeat(np.arange(words.rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                key = (wanted_row << 32) + wanted.flatten().to_numpy(zero_copy_only=False)
                at = np.flatnonzero(np.isin((row << 32) + found.place[found.of_run], key))
                yield pa.record_batch([pa.array(hashed[at].view(np.int64)), pa.array(ids[first + row[at]]),
                                       pa.array(copies[first + row[at]]), pa.array(_places(row)[at].astype(np.int32))],
                                      ["hash", "id", "copy", "place"])

    return run


def _cut(size: int):
    """For mapInArrow over (row with ``repeated`` places, text): cut the runs of words at these places out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column(0).field("repeated")
            for first, words in word_slices(batch.column(1), ALPHANUMERIC):
                begins = words.bounds()
                texts, spans = [], []
                for k in range(words.rows):
                    text, places = batch.column(1)[first + k].as_py(), repeated[first + k]
                    if places.is_valid:
                        raw, origin = text.encode(), int(words.offsets[k])
                        removed = _spans(words.start[begins[k]: begins[k + 1]] - origin, len(raw), places.values.to_numpy(), size)
                        kept, at, old = [], 0, 0
                        for a, b in [*removed, (len(raw), len(raw))]:
                            piece = raw[at:a].decode()
                            start = old
                            old += len(piece) + len(raw[a:b].decode())
                            if piece:
                                kept.append((start, piece))
                            at = b
                        texts.append("".join(p for _, p in kept))
                        spans.append([{"start": s, "length": len(p)} for s, p in kept])
                    else:
                        texts.append(text)
                        spans.append([{"start": 0, "length": len(text)}] if text else [])
                yield pa.record_batch([
                    batch.column(0).slice(first, words.rows), pa.array(texts, pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                ], ["row", "text", "kept"])

    return run


def _spans(starts: np.ndarray, text_end: int, places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Byte spans that runs of ``size`` words at ``places`` cover, each up to the next word; ``starts`` are the words'."""
    places = np.sort(places)
    new = np.flatnonzero(np.diff(places, prepend=-size - 1) > size)
    first, last = places[new], places[np.append(new[1:], len(places)) - 1] + size
    edges = np.append(starts, text_end)
    edges[0] = 0
    return [(int(edges[a]), int(edges[min(b, len(starts))])) for a, b in zip(first, last)]


def drop_repeated_passages(docs: DataFrame, *, min_words: int = 20, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Remove passages that occur earlier in the corpus: in a document with a smaller id, or further up.

    A passage is a run of ``min_words`` words or more, wherever it begins and ends, or the whole of a shorter
    text.  Case, punctuation and spaces do not count.  Its earliest occurrence stays; later ones go up to
    the next word.  Shorter repeats, such as formulas, leave a longer document as it is.

    1. Every run of ``min_words`` words has an anchor, a shorter run in it; anchors that occur once rule out
       most of the corpus.
    2. The runs around the other anchors are compared by hash, one by one.

    Returns one row per input row: ``row`` (a struct of its columns), ``text`` (what is left) and ``kept``
    (start and length in characters of the parts of the original text it consists of).

    A NULL text stays NULL.  Rows with a NULL id rank last.  Different texts that share an id rank in a fixed
    order; rows that share both count as one, and what is first in them stays in each.
    """
    text = F.col(text_column).cast("string")
    rank = [F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.hash(text).alias("copy")]
    texts = docs.select(*rank, text.alias("text"))

    found = texts.select("id", "text").mapInArrow(_anchor_hashes(min_words), "hash long, id long, place int")
    common = found.groupBy("hash").count().where("count > 1").select("hash")
    places = store(found.join(common, "hash").groupBy("id").agg(F.collect_set("place").alias("anchors")), "anchors")

    near = join_stored(texts, places, "id", "inner").select("id", "copy", "anchors", "text")
    runs = store(near.mapInArrow(_run_hashes(min_words), "hash long, id long, copy int, place int"), "runs")
    first = runs.groupBy("hash").agg(F.min(F.struct("id", "copy", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # In one text, a run that overlaps its first occurrence is part of it.
    apart = (F.struct("id", "copy") != F.struct("first.id", "first.copy")) | (F.col("place") >= F.col("first.place") + min_words)
    later = runs.join(first, "hash").where(apart)
    repeated = store(later.groupBy("id", "copy").agg(F.collect_set("place").alias("repeated")), "repeated")

    marked = join_stored(docs.select(*rank, F.struct("*").alias("row")), repeated, ["id", "copy"], "left")
    marked = marked.select("row", "repeated", F.col(f"row.`{text_column}`").cast("string").alias("text"))
    out = map_text(marked, "text", _cut(min_words), "text string, kept array<struct<start: int, length: int>>")
    return out.select("row.row", "text", "kept")
