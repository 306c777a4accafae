"""Quality rules on whole texts, checked in the order that rejects most for the time it takes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.rows import map_text
from strata.llm.words import AS_IS, LETTERS, LOWER, NOT_SPACE, Words, mix, split, word_slices

# A task measures every rule on its first slice of about half a megabyte and on one in so many after it.
SAMPLE_EVERY = 32
# Sampled slices that the order rests on; older ones are forgotten, so the order follows the texts.
SAMPLES_KEPT = 8

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_FIRST_BYTE = (_CODES & 0xC0) != 0x80
_IN_LINE = _CODES != 0x0A
_UPPER = (_CODES >= 0x41) & (_CODES <= 0x5A)
_ASCII_LETTER = _UPPER | ((_CODES >= 0x61) & (_CODES <= 0x7A))


class Rule(NamedTuple):
    """A text passes if its ``count`` lies from ``least`` to ``most``, both times its count ``per`` if one is named."""

    name: str
    count: str
    per: str | None
    least: float
    most: float

    @property
    def counts(self) -> tuple[str, ...]:
        return (self.count, self.per) if self.per else (self.count,)


# Limits as published for web text in several languages, where such limits exist.
RULES = (
    Rule("number of words", "n_words", None, 50, 100_000),
    Rule("length of words", "word_chars", "n_words", 3, 10),
    Rule("symbols", "n_symbols", "n_words", 0, 0.1),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0, 0.3),
    Rule("repeated phrases", "n_repeat_words", "n_words", 0, 0.5),
    Rule("words with a letter", "n_letter_words", "n_words", 0.8, 1),
    Rule("capitals", "n_capitals", "n_letters", 0, 0.5),
    Rule("repeated passages", "n_repeat_passage_words", "n_words", 0, 0.3),
)


def _per_text(mask: np.ndarray, words: Words) -> np.ndarray:
    """How many of the texts' bytes are in ``mask``."""
    return np.diff(np.concatenate([[0], np.cumsum(mask[words.raw])])[words.offsets])


def _per_word(mask: np.ndarray, words: Words) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(mask[words.raw])])
    return total[words.end] - total[words.start]


def _sum_words(values: np.ndarray, words: Words) -> np.ndarray:
    return np.bincount(words.row, values, words.rows).astype(np.int64)


def _lines(words: Words) -> Words:
    """The lines that hold a word."""
    lines = split(words.raw, words.offsets, _IN_LINE, AS_IS)
    own = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    return lines._replace(row=lines.row[own], hash=lines.hash[own])


def _repeated_lines(words: Words) -> np.ndarray:
    lines = _lines(words)
    first = np.unique(mix(lines.hash ^ mix(lines.row.astype(np.uint64))), return_index=True)[1]
    return np.bincount(lines.row, minlength=words.rows) - np.bincount(lines.row[first], minlength=words.rows)


def _repeated_words(size: int) -> Callable[[Words], np.ndarray]:
    """Words in windows of ``size`` words that the text has twice or more, the first time included."""

    def count(words: Words) -> np.ndarray:
        n = max(0, len(words.hash) - size + 1)
        key = mix(words.row[:n].astype(np.uint64))
        for k in range(size):
            key = key * np.uint64(0xD6E8FEB86659FD93) + words.hash[k: k + n]
        whole = np.flatnonzero(words.row[:n] == words.row[size - 1:])
        _, number, times = np.unique(mix(key[whole]), return_inverse=True, return_counts=True)
        covered = np.zeros(len(words.hash) + 1, np.int64)
        again = whole[times[number] > 1]
        covered[again] += 1
        np.subtract.at(covered, again + size, 1)
        return _sum_words(np.cumsum(covered[:-1]) > 0, words)

    return count


COUNTS: dict[str, Callable[[Words], np.ndarray]] = {
    "n_words": Words.counts,
    "word_chars": lambda words: _sum_words(_per_word(_FIRST_BYTE, words), words),
    "n_symbols": lambda words: _per_text(_SYMBOL, words),
    "n_lines": lambda words: np.bincount(_lines(words).row, minlength=words.rows),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words(3),
    "n_repeat_passage_words": _repeated_words(10),
    "n_letter_words": lambda words: _sum_words(_per_word(LETTERS[LOWER], words) > 0, words),
    "n_capitals": lambda words: _per_text(_UPPER, words),
    "n_letters": lambda words: _per_text(_ASCII_LETTER, words),
}


class Texts:
    """Texts still in question, with the counts taken of them so far."""

    def __init__(self, words: Words, known: dict[str, np.ndarray] | None = None):
        self.words, self.known = words, known or {}

    def count(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = COUNTS[name](self.words)
        return self.known[name]

    def passes(self, rule: Rule) -> np.ndarray:
        per = self.count(rule.per) if rule.per else 1
        return (self.count(rule.count) >= rule.least * per) & (self.count(rule.count) <= rule.most * per)

    def only(self, chosen: np.ndarray) -> Texts:
        if chosen.all():
            return self
        w, length = self.words, np.diff(self.words.offsets)
        begins = np.concatenate([[0], np.cumsum(length * chosen)])
        own, byte = chosen[w.row], np.repeat(chosen, length)
        row = w.row[own]
        moved = (w.offsets[:-1] - begins[:-1])[row]
        words = Words(w.raw[byte], w.text[byte], w.start[own] - moved, w.end[own] - moved, (np.cumsum(chosen) - 1)[row],
                      w.hash[own], np.concatenate([[0], np.cumsum(length[chosen])]))
        return Texts(words, {name: values[chosen] for name, values in self.known.items()})


def best_order(rules: tuple[Rule, ...], seconds: dict[str, float], rejected: np.ndarray) -> list[int]:
    """Rules by what they reject for their cost, each judged on the sampled texts that those before it let pass.

    ``seconds`` holds the cost of each count that is not known anyway, ``rejected`` a row per rule and a
    column per sampled text.  A count costs nothing to the rules after the first that needs it.
    """
    left, seconds, order = np.ones(rejected.shape[1], bool), dict(seconds), []
    while len(order) < len(rules):
        def worth(k: int) -> float:
            return (rejected[k] & left).sum() / (1e-9 + sum(seconds.get(name, 0) for name in rules[k].counts))

        chosen = max((k for k in range(len(rules)) if k not in order), key=worth)
        order.append(chosen)
        left &= ~rejected[chosen]
        for name in rules[chosen].counts:
            seconds.pop(name, None)
    return order


class Cascade:
    """The rules in a task's current order."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules, self.order = rules, list(range(len(rules)))
        self.samples: list[tuple[dict[str, float], np.ndarray]] = []
        self.slices = 0

    def passes(self, texts: Texts) -> np.ndarray:
        """Which texts pass every rule; a text that fails one is not looked at again."""
        self.slices += 1
        if self.slices % SAMPLE_EVERY == 1:
            return self._sample(texts)
        passed, left = np.zeros(texts.words.rows, bool), np.arange(texts.words.rows)
        for k in self.order:
            if not len(left):
                return passed
            good = texts.passes(self.rules[k])
            left, texts = left[good], texts.only(good)
        passed[left] = True
        return passed

    def _sample(self, texts: Texts) -> np.ndarray:
        seconds = {}
        for name in {name for rule in self.rules for name in rule.counts} - set(texts.known):
            begin = perf_counter()
            texts.count(name)
            seconds[name] = perf_counter() - begin
        rejected = np.array([~texts.passes(rule) for rule in self.rules]).reshape(len(self.rules), -1)
        self.samples = [*self.samples, (seconds, rejected)][-SAMPLES_KEPT:]
        total = {name: sum(cost.get(name, 0) for cost, _ in self.samples) for name in seconds}
        self.order = best_order(self.rules, total, np.concatenate([r for _, r in self.samples], axis=1))
        return ~rejected.any(axis=0)


def _judge(rules: tuple[Rule, ...], report: tuple[str, ...], explain: bool):
    """For mapInArrow over (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            for first, words in word_slices(batch.column(1), NOT_SPACE, AS_IS):
                texts = Texts(words)
                counts = [pa.array(texts.count(name)) for name in report]
                if explain:
                    good = np.array([texts.passes(rule) for rule in rules]).reshape(len(rules), -1)
                    verdict = pa.array([[r.name for r, ok in zip(rules, own) if not ok] for own in good.T], pa.list_(pa.string()))
                else:
                    verdict = pa.array(cascade.passes(texts))
                yield pa.record_batch([batch.column(0).slice(first, words.rows), *counts, verdict],
                                      ["row", *report, "failed" if explain else "kept"])

    return run


def check_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, report: tuple[str, ...] = (),
                text_column: str = "text") -> DataFrame:
    """Judge every text by all ``rules``; a text is kept if it passes each.

    Rules that need counts of their own are checked one after the other, and a text leaves with the first
    that it fails.  Each task times the counts and notes what the rules reject on a sample of its own
    texts, spread over all it reads, and orders the rules by rejections per second.  The order changes the
    time taken, never the verdict, so a task that runs again gives the same rows.

    Returns one row per input row: ``row`` (a struct of its columns), the counts named in ``report``, taken
    of every text, and ``kept``.  A word is a run without white space.  A NULL text has no words.
    """
    results = ", ".join([*(f"{name} long" for name in report), "kept boolean"])
    return map_text(docs, text_column, _judge(tuple(rules), tuple(report), False), results)


def failed_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, text_column: str = "text") -> DataFrame:
    """The names of all rules that each text fails: ``row`` and ``failed``.  Every rule is checked on every text."""
    return map_text(docs, text_column, _judge(tuple(rules), (), True), "failed array<string>")
