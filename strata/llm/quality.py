"""Text quality without labels: rough rules vote, their accuracies are estimated, and a scorer learns from them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grams import FEATURES, by_row, distinct_grams
from strata.llm.linear import Scorer, fit, log_count_ratios, sigmoid
from strata.llm.rows import map_text
from strata.llm.words import ALPHANUMERIC, Words, word_slices

# What each rule measures in a text, with the values from which on it votes "poor" and "good"; in between, or
# where a rule names no good value, it abstains.
RULES = {
    "repeated_words": (0.55, 0.4),
    "upper_case": (0.2, None),
    "symbols": (0.08, None),
    "repeated_neighbours": (0.1, None),
    "words_without_stop": (0.98, 0.95),
    "words_before_symbols": (0.3, None),
}
ABSTAIN, POOR, GOOD = 0, 1, 2
ROUNDS = 50
TRAINING_ROWS = 6_000
SHAPE_BYTES = 5

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_SYMBOL = (_CODES > 32) & (_CODES < 128) & ~ALPHANUMERIC & ~_UPPER
_STOP = np.isin(_CODES, [ord(c) for c in ".!?"])
# The shape of a text: letters by case, digits, white space, and symbols as they are.
_SHAPE = np.select([_UPPER, (_CODES >= 48) & (_CODES <= 57), ALPHANUMERIC, _CODES <= 32], [65, 48, 97, 32], _CODES).astype(np.uint8)


def measures(words: Words) -> np.ndarray:
    """[row, rule] measures of some texts, all from 0 to 1."""
    counts, bounds = words.counts(), words.bounds()
    n, size = np.maximum(counts, 1), np.maximum(np.diff(words.offsets), 1)

    def share(byte_class: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(byte_class[words.raw])])
        return np.diff(total[words.offsets])

    neighbours = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    followed = _SYMBOL[words.raw[np.minimum(words.end + 1, len(words.raw) - 1)]] if len(words.end) else np.zeros(0, bool)
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    return np.stack([1 - distinct / n, share(_UPPER) / size, share(_SYMBOL) / size,
                     np.bincount(words.row[1:][neighbours], minlength=words.rows) / n, 1 - np.minimum(share(_STOP) / n, 1),
                     np.bincount(words.row[followed], minlength=words.rows) / n], axis=1)


def votes(words: Words) -> np.ndarray:
    """[row, rule] votes; a text without words is poor by every rule."""
    measured = measures(words)
    out = np.full(measured.shape, ABSTAIN)
    for k, (poor, good) in enumerate(RULES.values()):
        out[measured[:, k] >= poor, k] = POOR
        if good is not None:
            out[measured[:, k] <= good, k] = GOOD
    out[words.counts() == 0] = POOR
    return out


class Voters(NamedTuple):
    """Share of good texts, and how each rule votes on poor and good ones: ``chance`` [quality, rule, vote]."""

    good: float
    chance: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance that texts with these votes are good."""
        logs = np.log(self.chance[:, np.arange(votes.shape[1]), votes]).sum(axis=2)
        return sigmoid(logs[1] - logs[0] + np.log(self.good / (1 - self.good)))


def estimate_voters(patterns: np.ndarray, counts: np.ndarray) -> Voters:
    """Expectation-maximisation over distinct vote patterns and their counts.

    It starts from the guess that one vote for poor suffices.  Rules are taken to err independently, given
    the quality.  One vote of each kind is added to every count.
    """
    good = np.where((patterns == POOR).any(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        weight = np.stack([(1 - good) * counts, good * counts])
        chance = np.ones((2, patterns.shape[1], 3))
        for vote in range(3):
            chance[:, :, vote] += weight @ (patterns == vote)
        voters = Voters((weight[1].sum() + 1) / (counts.sum() + 2), chance / chance.sum(axis=2, keepdims=True))
        good = voters.posterior(patterns)
    return voters


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (feature, row): distinct runs of the text's shape, and each measure's level."""
    shapes, row = distinct_grams(_SHAPE[words.raw], words.offsets, SHAPE_BYTES)
    levels = (measures(words) * 20).astype(np.int64) + np.arange(len(RULES)) * 64
    row = np.concatenate([row, np.repeat(np.arange(words.rows), len(RULES))])
    order = np.argsort(row, kind="stable")
    return np.concatenate([shapes, levels.ravel()])[order], row[order]


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: texts to vote patterns (as numbers of base 3) and their counts."""
    total = np.zeros(3 ** len(RULES), np.int64)
    for batch in batches:
        for _, words in word_slices(batch.column(0), ALPHANUMERIC):
            total += np.bincount(votes(words) @ 3 ** np.arange(len(RULES)), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])


def _examples(voters: Voters):
    """For mapInArrow: texts to (chance to be good, features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in word_slices(batch.column(0), ALPHANUMERIC):
                found = [f.astype(np.int32).tobytes() for f in by_row(*_features(words), words.rows)]
                yield pa.record_batch([pa.array(voters.posterior(votes(words))), pa.array(found, pa.binary())], ["good", "features"])

    return run


def train(docs: DataFrame, *, text_column: str = "text", training_rows: int = TRAINING_ROWS) -> tuple[Voters, Scorer]:
    """Estimate the rules' accuracies over all texts, then fit the scorer to the posteriors of a sample.

    The sample is up to ``training_rows`` different texts: those with the smallest hashes.  Only hashes are
    ranked, so that the texts which move are those of the sample.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_votes, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    patterns = counted["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(len(RULES)) % 3
    voters = estimate_voters(patterns, counted["n"].to_numpy(float))
    rank = F.xxhash64("text")
    last = texts.select(rank.alias("rank")).distinct().orderBy("rank").limit(training_rows).agg(F.max("rank")).first()[0]
    sample = texts.where(rank <= last).distinct().orderBy(rank)
    table = sample.mapInArrow(_examples(voters), "good double, features binary").toArrow()
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in table["features"]]
    good = table["good"].to_numpy()
    return voters, fit(features, good, log_count_ratios(features, good, FEATURES), 0.5)


def _score(scorer: Scorer):
    """For mapInArrow over (row, text): add the score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_slices(batch.column(1), ALPHANUMERIC):
                score = np.where(words.counts() > 0, sigmoid(scorer.log_odds(*_features(words), words.rows)), 0.0)
                yield pa.record_batch([batch.column(0).slice(first, words.rows), pa.array(score)], ["row", "score"])

    return run


def score_quality(docs: DataFrame, scorer: Scorer, *, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of a document's columns) and ``score``: the chance from 0 to 1 that its text is good.

    Whole texts are read.  A text without words, or NULL, scores 0.
    """
    return map_text(docs, text_column, _score(scorer), "score double")
