"""Allow and block pages by host and path rules, looked up in a sorted, memory-mapped array of digests."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from strata.llm.rows import map_text

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

RESULTS = "host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    """Applies to a host and its subdomains where the page's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


class RuleIndex:
    """Sorted digests of rules and the rules' own text beside them, in files that tasks map into memory."""

    def __init__(self, folder: str, name: str):
        self.digests, self.offsets, self.text = (np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r")
                                                 for part in ("digests", "offsets", "text"))

    @staticmethod
    def write(rules: Iterable[Rule], folder: str, name: str) -> list[str]:
        rules = sorted({r.text: r for r in rules}.values(), key=lambda r: xxhash.xxh64_intdigest(r.text))
        texts = [f"{r.verdict} {r.text}".encode() for r in rules]
        parts = {"digests": np.array([xxhash.xxh64_intdigest(r.text) for r in rules], np.uint64),
                 "offsets": np.cumsum([0, *map(len, texts)]), "text": np.frombuffer(b"".join(texts) or b" ", np.uint8)}
        for part, values in parts.items():
            np.save(f"{folder}/{name}-{part}.npy", values)
        return [f"{folder}/{name}-{part}.npy" for part in parts]

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of the rule with exactly each key's text, or None."""
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        place = np.searchsorted(self.digests, digests)
        out: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(place < len(self.digests)):
            at = place[k]
            while at < len(self.digests) and self.digests[at] == digests[k]:
                verdict, text = bytes(self.text[self.offsets[at]: self.offsets[at + 1]]).decode().split(" ", 1)
                if text == keys[k]:
                    out[k] = verdict
                at += 1
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty without a ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")


def _judge(name: str, path_lengths: list[int], default: str):
    """For mapInArrow over (row, url): add host, path, rule and verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.getRootDirectory(), name)
        for batch in batches:
            pages = [split_url(url) for url in batch.column(1).to_pylist()]
            keys: dict[str, str | None] = {}
            candidates = []
            for host, path in pages:
                labels = host.split(".")
                hosts = [".".join(labels[k:]) for k in range(len(labels))] if host else []
                own = [h + path[:n] for h in hosts for n in path_lengths if n <= len(path)]
                candidates.append(sorted(own, key=len, reverse=True))
                keys.update(dict.fromkeys(own))
            keys.update(zip(list(keys), index.find(list(keys))))
            rules = [next((k for k in own if keys[k]), None) for own in candidates]
            columns = [[h for h, _ in pages], [p for _, p in pages], rules, [keys[r] if r else default for r in rules]]
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                  ["row", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: Iterable[Rule], *, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Judge each page by the longest rule that fits its url.

    Returns one row per page: ``row`` (a struct of its columns), ``host``, ``path``, ``rule`` (the rule's
    host and path, or NULL) and ``verdict`` (the rule's, or ``default`` for a url in no rule).

    Spark sends the rules to each node once, as files: xxhash64 digests in order, probed by binary search,
    and the rules' text, which decides when digests collide.  For every url all its parent domains are
    looked up, each with the path cut to the lengths that rules have.

    A NULL url, or one without ``://``, has an empty host and path and fits no rule.  Of rules with the
    same host and path the last counts.
    """
    rules, name = list(rules), f"rules-{uuid.uuid4().hex[:12]}"
    with tempfile.TemporaryDirectory(delete=False) as folder:
        for file in RuleIndex.write(rules, folder, name):
            pages.sparkSession.sparkContext.addFile(str(Path(file)))
    return map_text(pages, url_column, _judge(name, sorted({len(r.path) for r in rules}), default), RESULTS)
