"""Phrases whose words occur together more often than apart, from exact counts over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.rows import send_fewer_rows
from strata.llm.scratch import store
from strata.llm.words import Words, mix, word_slices

# Bytes of text whose phrases meet in one summary, phrases that a task gathers before it sends them there,
# and bits of the filter that the summaries' survivors make up together, whatever the corpus holds.
SUMMARY_BYTES = 1 << 24
GATHERED = 1 << 22
FILTER_BITS = 1 << 27

_CODES = np.arange(256)
_PIECE_END = np.isin(_CODES, [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~_PIECE_END & ~np.isin(_CODES, list(b" \t"))
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _seeds(languages: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    coded = languages.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(name) for name in coded.dictionary.to_pylist()] or [0], np.uint64)
    return hashes[coded.indices.to_numpy()]


def phrase_hashes(words: Words, seeds: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(hash, place of the first word) of all phrases of 1, 2, ... ``longest`` words that lie in one piece of a text."""
    piece = np.concatenate([[0], np.cumsum(_PIECE_END[words.text])])[words.start] + words.row
    out, total = [], seeds[words.row]
    for size in range(1, longest + 1):
        count = max(0, len(words.hash) - size + 1)
        total = mix(total[:count] * _FACTOR + words.hash[size - 1:])
        whole = np.flatnonzero(piece[:count] == piece[size - 1:])
        out.append((total[whole], whole))
    return out


def _place(hashes: np.ndarray, summaries: int) -> tuple[np.ndarray, np.ndarray]:
    """The summary that a phrase belongs to, and its 32-bit key there; both ascend with the hash."""
    spare = summaries.bit_length()
    scaled = (hashes >> np.uint64(spare)) * np.uint64(summaries)
    return scaled >> np.uint64(64 - spare), (scaled >> np.uint64(32 - spare)) & np.uint64(0xFFFFFFFF)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending 32-bit keys as the bytes of their differences: all lowest bytes first, so that the zeros above compress."""
    return np.diff(keys, prepend=keys.dtype.type(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    differences = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(differences, dtype=np.uint32)


def _counted(longest: int, summaries: int):
    """For mapInArrow: (language, text) to (summary, occurrences, keys, counts) of the phrases gathered at a time."""

    def packed(hashes: np.ndarray) -> pa.RecordBatch:
        hashes, counts = np.unique(hashes, return_counts=True)
        place, keys = _place(hashes, summaries)
        bounds = np.searchsorted(place, np.arange(summaries + 1))
        filled = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[k], bounds[k + 1]) for k in filled]
        keys, counts = keys.astype("<u4"), counts.astype("<u4")
        return pa.record_batch([pa.array(filled), pa.array([int(counts[p].sum()) for p in parts], pa.int64()),
                                pa.array([pack_keys(keys[p]) for p in parts], pa.binary()),
                                pa.array([counts[p].tobytes() for p in parts], pa.binary())], ["summary", "mass", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            seeds = _seeds(batch.column(0))
            for first, words in word_slices(batch.column(1), _WORD):
                found = [hashes for hashes, _ in phrase_hashes(words, seeds[first: first + words.rows], longest)]
                gathered, size = gathered + found, size + sum(map(len, found))
                if size >= GATHERED:
                    yield packed(np.concatenate(gathered))
                    gathered, size = [], 0
        if size:
            yield packed(np.concatenate(gathered))

    return run


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, none of them more than ``lost`` too low.

    Whatever occurs more than mass / capacity times keeps a counter, however summaries are merged.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, number = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(number, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            left = self.counts > least
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - least, self.lost + least

    def frequent(self, times: int) -> np.ndarray:
        """Keys that may have occurred ``times`` times; none that did is missing."""
        return self.keys[self.counts + self.lost >= times]


def _survivors(times: int, bits: int):
    """For applyInArrow on the parts of one summary: the bits that its frequent keys set in the filter."""

    def run(table: pa.Table) -> pa.Table:
        summary = Summary(sum(table["mass"].to_pylist()) // times + 1)
        waiting, size = [], 0
        for keys, counts in zip(table["keys"], table["counts"]):
            waiting.append((unpack_keys(keys.as_buffer()), np.frombuffer(counts.as_buffer(), "<u4")))
            size += len(waiting[-1][0])
            if size >= summary.capacity:
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        filled = np.zeros(bits, bool)
        filled[summary.frequent(times) % bits] = True
        return pa.table({"summary": [table["summary"][0].as_py()], "bits": pa.array([np.packbits(filled).tobytes()], pa.binary())})

    return run


def _phrases(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The texts from word ``first`` to word ``last``, with one space between words."""
    text = np.append(words.text, np.uint8(0x20))
    chosen = _WORD[text]
    gap = words.end[~chosen[words.end]]
    text[gap], chosen[gap] = 0x20, True
    moved = np.concatenate([[0], np.cumsum(chosen)])
    text, begin, end = text[chosen], moved[words.start[first]], moved[words.end[last]]
    length = end - begin
    offsets = np.concatenate([[0], np.cumsum(length)])
    own = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[own])])


def _exact(longest: int, summaries: int, bits: int, filled: np.ndarray):
    """For mapInArrow: (language, text) to (language, size, phrase, n) of phrases that pass the filter, and all words' number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, seeds = batch.column(0), _seeds(batch.column(0))
            for first_row, words in word_slices(batch.column(1), _WORD):
                sizes, found, counts = [], [], []
                for size, (hashes, first) in enumerate(phrase_hashes(words, seeds[first_row: first_row + words.rows], longest), 1):
                    place, keys = _place(hashes, summaries)
                    bit = place * np.uint64(bits) + keys % np.uint64(bits)
                    passed = (filled[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0
                    _, at, n = np.unique(hashes[passed], return_index=True, return_counts=True)
                    sizes.append(np.full(len(at), size, np.int32))
                    found.append(first[passed][at])
                    counts.append(n)
                first, size = np.concatenate(found), np.concatenate(sizes)
                rows = pa.array(words.row[first] + first_row)
                yield pa.record_batch([languages.take(rows), pa.array(size), _phrases(words, first, first + size - 1).cast(pa.string()),
                                       pa.array(np.concatenate(counts))], ["language", "size", "phrase", "n"])
                every = np.flatnonzero(words.counts())
                yield pa.record_batch([languages.take(pa.array(every + first_row)), pa.array(np.zeros(len(every), np.int32)),
                                       pa.array([""] * len(every), pa.string()), pa.array(words.counts()[every])],
                                      ["language", "size", "phrase", "n"])

    return run


def frequent_phrases(docs: DataFrame, times: int, longest: int, text_column: str, language_column: str) -> DataFrame:
    """(language, size, phrase, n) of all phrases of up to ``longest`` words found ``times`` times or more in a language.

    A row of size 0 gives the number of all words of a language.  The result is a stored table.

    1. Phrases are dealt by hash to summaries, each with more counters than a ``times``th of what it gets.
       Every frequent phrase keeps its counter; the counters that stay set bits in a filter of fixed size.
    2. Phrases that pass the filter are counted by their text, and the rare ones among them dropped.
    """
    send_fewer_rows(docs)
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("language"),
                        F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    summaries = 1 + size // SUMMARY_BYTES
    bits = max(8, FILTER_BITS // summaries // 8 * 8)
    counted = texts.mapInArrow(_counted(longest, summaries), "summary long, mass long, keys binary, counts binary")
    filled = np.zeros(summaries * bits // 8, np.uint8)
    for row in counted.groupBy("summary").applyInArrow(_survivors(times, bits), "summary long, bits binary").collect():
        filled[row.summary * bits // 8: (row.summary + 1) * bits // 8] = np.frombuffer(row.bits, np.uint8)
    exact = texts.mapInArrow(_exact(longest, summaries, bits, filled), "language string, size int, phrase string, n long")
    return store(exact.groupBy("language", "size", "phrase").agg(F.sum("n").alias("n")).where(f"size = 0 OR n >= {times}"), "phrases")


def _within(size: str, phrase: str) -> str:
    """SQL for the phrases of two words or more inside a longer one."""
    return (f"flatten(transform(sequence(2, {size} - 1), s -> transform(sequence(1, {size} - s + 1), "
            f"i -> array_join(slice(split({phrase}, ' '), i, s), ' '))))")


def collocations(docs: DataFrame, *, times: int = 10, longest: int = 3, most: int = 2000, covered_percent: int = 50,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    A phrase is 2 to ``longest`` words in a row, A-Z lower-cased, without a punctuation mark or line break
    between them, found ``times`` times or more.  It is cut in two after each of its words in turn, and
    scored by a million times its squared count over the product of the parts' counts, rounded down; the
    cut with the lowest score counts, the first of equals.  A phrase is left out if a longer frequent one
    holds it in ``covered_percent`` of its places or more.

    Returns ``language``, ``rank`` (from 1), ``phrase``, its count ``a``, those of its parts ``l`` and ``r``,
    the language's number of words ``n``, and ``score``.  Ties go to the more frequent phrase, then to the
    smaller in byte order.  A NULL language is ``und``; NULL texts hold nothing; repeated rows count each.
    """
    found = frequent_phrases(docs, times, longest, text_column, language_column)
    phrases = found.where("size > 1").withColumnRenamed("n", "a")
    parts = found.where("size > 0").select("language", "phrase", "n")
    cuts = phrases.select("language", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.toDF("language", side, count), ["language", side])
    # Products of counts may pass 64 bits.
    wide = {c: f"cast({c} AS decimal(16, 0))" for c in "alr"}
    score = F.expr(f"1000000 * ({wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    longer = (phrases.where("size > 2").select("language", F.explode(F.expr(_within("size", "phrase"))).alias("phrase"), "a")
              .groupBy("language", "phrase").agg(F.max("a").alias("covered")))
    alone = scored.join(longer, ["language", "phrase"], "left").where(f"covered IS NULL OR 100 * covered < {covered_percent} * a")
    order = Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    top = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = found.where("size = 0").select("language", "n")
    return top.join(words, "language").select("language", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
