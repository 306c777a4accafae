"""Language identification by unigram models over word pieces, summed over all ways to cut a word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import map_text, send_fewer_rows
from strata.llm.scratch import store
from strata.llm.words import LETTERS, word_slices

UNKNOWN = "und"
ROUNDS = 2
SMOOTHING = 0.5
# Longer words are scored in parts of this many characters, so that probabilities stay within a double's range.
PART_CHARS = 30
CACHED_WORDS = 100_000
START = "▁"
CHARACTER_BITS = 21


def read_pieces(model_path: str) -> list[str]:
    """The lower-case pieces of a SentencePiece vocabulary; U+2581 in front marks the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usable = (i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p for p in map(model.id_to_piece, usable) if p == p.lower()]


class Lattice(NamedTuple):
    """All pieces found in some words; ``piece`` is one past the last for unknown characters."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    length: np.ndarray

    def forward(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """Summed probability [word, position, ...] of all cuts before (or after) each position.

        ``chance`` holds each found piece's probability, with one column per language or none.
        """
        total = np.zeros((len(self.length), int(self.length.max(initial=0)) + 1, *chance.shape[1:]))
        if backward:
            total[np.arange(len(self.length)), self.length] = 1
        else:
            total[:, 0] = 1
        source, target = (self.end, self.start) if backward else (self.start, self.end)
        order = np.lexsort((self.word, target))
        bounds = np.searchsorted(target[order], np.arange(total.shape[1] + 1))
        for k in reversed(range(total.shape[1] - 1)) if backward else range(1, total.shape[1]):
            own = order[bounds[k]: bounds[k + 1]]
            if len(own):
                word = self.word[own]
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                total[word[first], k] += np.add.reduceat(total[word, source[own]] * chance[own], first)
        return total


class Trie(NamedTuple):
    """Pieces by their beginnings, shortest first; node k + 1 is reached by ``step[k]``, its parent and last character."""

    step: np.ndarray
    piece: np.ndarray


def trie(pieces: dict[str, int]) -> Trie:
    """The beginnings of ``pieces``; those that are no piece themselves have piece -1."""
    beginnings = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda b: (len(b), b))
    node = {"": 0} | {b: k for k, b in enumerate(beginnings, 1)}
    step = [node[b[:-1]] << CHARACTER_BITS | ord(b[-1]) for b in beginnings]
    return Trie(np.array([*step, np.iinfo(np.int64).max]), np.array([*(pieces.get(b, -1) for b in beginnings), -1]))


def lattice(words: list[str], pieces: Trie, unknown: int) -> Lattice:
    """Every piece at every position of the words, found one character further at a time for all positions together."""
    length = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word, end = np.repeat(np.arange(len(words)), length), np.repeat(np.cumsum(length), length)
    at, node, size = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
    found = []
    while len(at):
        step = node << CHARACTER_BITS | codes[at + size]
        place = np.searchsorted(pieces.step, step)
        known, size = pieces.step[place] == step, size + 1
        piece = np.where(known, pieces.piece[place], -1)
        if size == 1:
            piece[piece < 0] = unknown
        found.append((at[piece >= 0], np.full(np.count_nonzero(piece >= 0), size), piece[piece >= 0]))
        further = known & (at + size < end[at])
        at, node = at[further], place[further] + 1
    at, size, piece = (np.concatenate(part) for part in zip(*found)) if found else np.zeros((3, 0), np.int64)
    start = at - (end - length[word])[at]
    return Lattice(word[at], start, start + size, piece, length)


def _parts(word: str) -> list[str]:
    word = START + word
    return [word[k: k + PART_CHARS] for k in range(0, len(word), PART_CHARS)]


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: (language, text) to (language, word part, count)."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        keys = list(counts)
        return pa.record_batch([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                pa.array([counts[k] for k in keys], pa.int64())], ["language", "part", "n"])

    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, words in word_slices(_lower(batch.column(1)), LETTERS):
            names, number = np.unique(languages[first: first + words.rows], return_inverse=True)
            key = words.hash ^ (number[words.row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            for k, count in zip(at.tolist(), n.tolist()):
                word = words.text[words.start[k]: words.end[k]].tobytes().decode()
                for part in _parts(word):
                    counts[str(names[number[words.row[k]]]), part] += count
            if len(counts) > CACHED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


class LanguageModel(NamedTuple):
    """Per-language probabilities of word pieces: ``chance`` [piece, language], the last row for unknown characters."""

    languages: list[str]
    pieces: dict[str, int]
    chance: np.ndarray


def _expected(model: LanguageModel):
    """For mapInArrow: word part counts to how often each piece is expected in them, over all cuts."""
    pieces = trie(model.pieces)
    place = {name: k for k, name in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.chance.size)
        for batch in batches:
            for first in range(0, len(batch), 5_000):
                rows = batch.slice(first, 5_000)
                cuts = lattice(rows.column(1).to_pylist(), pieces, len(model.pieces))
                language = np.array([place[x] for x in rows.column(0).to_pylist()])[cuts.word]
                chance = model.chance[cuts.piece, language]
                before, after = cuts.forward(chance), cuts.forward(chance, backward=True)
                share = before[cuts.word, cuts.start] * chance * after[cuts.word, cuts.end] / after[cuts.word, 0]
                weight = share * rows.column(2).to_numpy()[cuts.word]
                total += np.bincount(cuts.piece * len(place) + language, weight, len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    return run


def train(docs: DataFrame, pieces: list[str], *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn the piece probabilities of each language in ``docs`` by expectation-maximisation.

    Words are counted per language over all rows with a language; the table of distinct words then gives
    the expected use of each piece in every round.  The driver holds one number per piece and language.
    """
    send_fewer_rows(docs)
    labelled = docs.select(F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text"))
    counted = labelled.where("language IS NOT NULL").mapInArrow(_count_parts, "language string, part string, n long")
    parts = store(counted.groupBy("language", "part").agg(F.sum("n").alias("n")), "parts")
    languages = sorted(r.language for r in parts.select("language").distinct().collect())
    number = {p: k for k, p in enumerate(pieces)}
    chance = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(ROUNDS if languages else 0):
        expected = parts.mapInArrow(_expected(LanguageModel(languages, number, chance)), "cell long, n double")
        count = np.full(chance.size, SMOOTHING)
        for r in expected.groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
            count[r.cell] += r.n
        count = count.reshape(chance.shape)
        chance = count / count.sum(axis=0)
    return LanguageModel(languages, number, chance)


def _predict(model: LanguageModel):
    """For mapInArrow over (row, text): add the likeliest language and its probability."""
    pieces = trie(model.pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for first, words in word_slices(_lower(batch.column(1)), LETTERS):
                hashes, at, number = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(known) > CACHED_WORDS:
                    known, scores = {}, scores[:0]
                new = [k for k, h in enumerate(hashes.tolist()) if h not in known]
                texts = [words.text[words.start[k]: words.end[k]].tobytes().decode() for k in at[new]]
                known.update(zip(hashes[new].tolist(), range(len(scores), len(scores) + len(new))))
                scores = np.concatenate([scores, _scores(model, texts, pieces)])
                each = scores[[known[h] for h in hashes.tolist()]][number]
                total = np.stack([np.bincount(words.row, each[:, k], words.rows) for k in range(len(model.languages))], 1) \
                    if model.languages else np.zeros((words.rows, 0))
                has_letter = _with_letters(words, texts=batch.column(1).slice(first, words.rows))
                names, chances = [], []
                for likely, letters in zip(total, has_letter):
                    if letters and len(likely):
                        share = np.exp(likely - likely.max())
                        names.append(model.languages[int(share.argmax())])
                        chances.append(float(share.max() / share.sum()))
                    else:
                        names.append(UNKNOWN)
                        chances.append(0.0)
                yield pa.record_batch([batch.column(0).slice(first, words.rows), pa.array(names, pa.string()),
                                       pa.array(chances, pa.float64())], ["row", "language", "score"])

    return run


def _with_letters(words, texts: pa.Array) -> np.ndarray:
    """Which rows hold a letter; only texts without an ASCII letter are looked at character by character."""
    ascii_letter = np.zeros(words.rows, bool)
    ascii_letter[words.row[words.text[words.start] < 0x80]] = True
    for k in np.flatnonzero(~ascii_letter & (words.counts() > 0)):
        ascii_letter[k] = any(c.isalpha() for c in texts[int(k)].as_py())
    return ascii_letter


def _scores(model: LanguageModel, texts: list[str], pieces: Trie) -> np.ndarray:
    """Log probability [word, language] of each word."""
    parts = [_parts(t) for t in texts]
    cuts = lattice([p for own in parts for p in own], pieces, len(model.pieces))
    total = cuts.forward(model.chance[cuts.piece])
    logs = np.log(total[np.arange(len(cuts.length)), cuts.length])
    sizes = np.array([len(own) for own in parts], np.int64)
    return np.add.reduceat(logs, np.cumsum(sizes) - sizes) if len(texts) else logs


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_column: str = "text") -> DataFrame:
    """The likeliest language of each whole text: ``row`` (a struct of its columns), ``language`` and ``score``.

    ``score`` is the language's share of the likelihood of all (0 to 1).  Texts that are NULL or hold no
    letter, and all texts if the model knows no language, get ``und`` and 0.
    """
    return map_text(docs, text_column, _predict(model), "language string, score double")
