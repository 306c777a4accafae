"""Find and remove benchmark passages in documents, by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import map_text
from strata.llm.scratch import store
from strata.llm.words import ALPHANUMERIC, Words, word_slices

# Benchmark words that one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000

RESULTS = "n_words long, hits array<struct<start: long, size: int>>, items array<long>"


class WordSet:
    """Sorted word hashes with a bit table that turns most other words away."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mask = np.uint64((1 << max(16, int(len(values)).bit_length() + 5)) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their place in it."""
        at = np.flatnonzero(self.table[hashes & self.mask])
        place = np.searchsorted(self.values, hashes[at])
        place[place == len(self.values)] = 0
        there = self.values[place] == hashes[at] if len(self.values) else np.zeros(len(at), bool)
        return at[there], place[there]


class Windows(NamedTuple):
    """Distinct windows of item words, sorted by the word each is looked up by."""

    rare: WordSet
    begins: np.ndarray
    position: np.ndarray
    words: np.ndarray
    size: np.ndarray
    items: list[np.ndarray]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in word_slices(batch.column(1), ALPHANUMERIC):
            bounds = part.bounds()
            yield pa.record_batch([batch.column(0).slice(first, part.rows),
                                   pa.array([part.hash[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                                   pa.array(np.diff(bounds))], ["item", "words", "n"])


def _count_words(vocabulary: WordSet):
    """For mapInArrow: how often each benchmark word occurs in the texts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.values), np.int64)
        for batch in batches:
            for _, part in word_slices(batch.column(0), ALPHANUMERIC):
                total += np.bincount(vocabulary.find(part.hash)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    return run


def _windows(items: list, size: int, vocabulary: np.ndarray, frequency: np.ndarray) -> Windows:
    """The windows of the items, each to be looked up by its rarest word."""
    found: dict[bytes, set[int]] = {}
    for item, words, n in items:
        for k in range(max(1, n - size + 1)):
            found.setdefault(bytes(words[8 * k: 8 * min(k + size, n)]), set()).add(item)
    sizes = np.array([len(w) // 8 for w in found], np.int64)
    words = np.zeros((len(found), size), np.uint64)
    words[np.arange(size) < sizes[:, None]] = np.frombuffer(b"".join(found), np.uint64)
    often = frequency[np.searchsorted(vocabulary, words).clip(0, len(vocabulary) - 1)]
    position = np.where(np.arange(size) < sizes[:, None], often, np.iinfo(np.int64).max).argmin(axis=1)
    order = np.argsort(words[np.arange(len(words)), position], kind="stable")
    rare, begins = np.unique(words[order, position[order]], return_index=True)
    holders = [np.array(sorted(s), np.int64) for s in found.values()]
    return Windows(WordSet(rare), np.append(begins, len(words)), position[order], words[order], sizes[order],
                   [holders[k] for k in order])


def match(part: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, window) of every occurrence of a window in the rows."""
    at, place = windows.rare.find(part.hash)
    count = windows.begins[place + 1] - windows.begins[place]
    window = np.arange(count.sum()) + np.repeat(windows.begins[place] - np.cumsum(count) + count, count)
    at = np.repeat(at, count)
    row, bounds = part.row[at], part.bounds()
    begin = at - windows.position[window]
    fits = (begin >= bounds[row]) & (begin + windows.size[window] <= bounds[row + 1])
    row, begin, window = row[fits], begin[fits], window[fits]
    for k in range(windows.words.shape[1]):
        beyond = windows.size[window] <= k
        same = beyond | (part.hash[np.minimum(begin + k, len(part.hash) - 1)] == windows.words[window, k])
        row, begin, window = row[same], begin[same], window[same]
    return row, begin, window


def _find(windows: Windows):
    """For mapInArrow over (row, text): add the word count, the hit runs of words and the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in word_slices(batch.column(1), ALPHANUMERIC):
                row, begin, window = match(part, windows)
                change = np.zeros(len(part.hash) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + windows.size[window], -1)
                hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                bounds = part.bounds()
                results = [[[], []] for _ in range(part.rows)]
                for r in np.unique(row):
                    own = hit[bounds[r]: bounds[r + 1] + 2].copy()
                    own[0] = own[-1] = False
                    turns = np.flatnonzero(own[1:] != own[:-1])
                    results[r][0] = [{"start": a, "size": b - a} for a, b in zip(turns[::2], turns[1::2])]
                    results[r][1] = np.unique(np.concatenate([windows.items[w] for w in np.unique(window[row == r])]))
                yield pa.record_batch([
                    batch.column(0).slice(first, part.rows), pa.array(np.diff(bounds)),
                    pa.array([x[0] for x in results], pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32())]))),
                    pa.array([x[1] for x in results], pa.list_(pa.int64())),
                ], ["row", "n_words", "hits", "items"])

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, *, window: int = 10, text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find every run of ``window`` consecutive item words in whole documents.

    Returns one row per document: ``row`` (a struct of its columns), ``n_words``, ``hits`` (maximal runs of
    words that lie in occurrences: first word from 0, and number of words) and ``items`` (ids of the items
    found).  An item of fewer words is looked for whole.

    The words of the benchmark are ranked by how often they occur in the documents.  A window can only
    occur where its rarest word does, so documents are joined with the windows on that one word; windows
    that would reach over an end of the document are dropped and the others compared word by word.

    Words are runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased.  NULL or empty texts
    have no words; items without words or id find nothing; repeated items count once.
    """
    items = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    words = store(items.where("item IS NOT NULL").mapInArrow(_item_words, "item long, words binary, n long")
                  .where("n > 0"), "items")
    blocks = -(-(words.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS) or 1
    out = map_text(docs, text_column, _find(_block(docs, text_column, words, 0, blocks, window)), RESULTS)
    for k in range(1, blocks):
        out = _merged(store(out, "hits"), text_column, _block(docs, text_column, words, k, blocks, window))
    return out


def _block(docs: DataFrame, text_column: str, words: DataFrame, k: int, blocks: int, window: int) -> Windows:
    items = [(r.item, r.words, r.n) for r in words.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).collect()]
    vocabulary = np.unique(np.frombuffer(b"".join(words for _, words, _ in items), np.uint64))
    frequency = np.zeros(max(1, len(vocabulary)), np.int64)
    counted = docs.select(F.col(text_column).cast("string")).mapInArrow(_count_words(WordSet(vocabulary)), "word long, n long")
    for r in counted.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        frequency[r.word] = r.n
    return _windows(items, window, vocabulary, frequency)


def _merged(found: DataFrame, text_column: str, windows: Windows) -> DataFrame:
    """Add the hits of one more block of items to those found before."""
    more = map_text(found.withColumn("text", F.col(f"row.`{text_column}`")), "text", _find(windows), RESULTS)
    more = more.select(F.col("row").alias("before"), F.col("hits").alias("new_hits"), F.col("items").alias("new_items"))
    words = F.flatten(F.transform(F.concat("before.hits", "new_hits"), lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))
    hit = F.array_sort(F.array_distinct(words))
    starts = F.filter(hit, lambda w: ~F.array_contains(hit, w - 1))
    ends = F.filter(hit, lambda w: ~F.array_contains(hit, w + 1))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a + 1).cast("int").alias("size")))
    items = F.array_distinct(F.concat("before.items", "new_items"))
    return more.select("before.row", "before.n_words", runs.alias("hits"), items.alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, with their own columns, in which ``benchmark_hits`` finds nothing."""
    return benchmark_hits(docs, items, **options).where("size(items) = 0").select("row.*")
