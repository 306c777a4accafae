"""Toxicity scores from character n-grams, scaled by how much likelier they are in toxic texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grams import FEATURES, by_row, distinct_grams
from strata.llm.linear import Scorer, fit, log_count_ratios, sigmoid
from strata.llm.rows import map_text
from strata.llm.words import LETTERS, word_slices

GRAM_BYTES, GRAM_TIMES = 6, 3
PRIOR = 0.1
# Labelled rows of each class that the classifier is fitted on at most.
ROWS_PER_CLASS = 2_000


def grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, feature, row) of the distinct n-grams of whole texts, in slices.

    N-grams are runs of bytes of the lower-case text, in which all but letters is one kind of space.  One
    that comes again in a text is a feature of its own, up to ``GRAM_TIMES``.
    """
    for first, words in word_slices(pc.utf8_lower(column.cast(pa.large_string())), LETTERS):
        letters = np.where(LETTERS[words.text], words.text, 0x20)
        yield first, words.rows, *distinct_grams(letters, words.offsets, GRAM_BYTES, GRAM_TIMES)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: (label, text) to (label, its features)."""
    for batch in batches:
        for first, count, feature, row in grams(batch.column(1)):
            found = [own.astype(np.int32).tobytes() for own in by_row(feature, row, count)]
            yield pa.record_batch([batch.column(0).slice(first, count), pa.array(found, pa.binary())], ["label", "features"])


def train(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
          rows_per_class: int = ROWS_PER_CLASS) -> Scorer:
    """Fit on up to ``rows_per_class`` texts of each label (1 toxic, 0 not), chosen by a hash of the id.

    Only the chosen ids meet the documents, so no text is shuffled.

    A feature's scale is the logarithm of its share among toxic rows over that among others.  Rows without
    a label are ignored.
    """
    rows = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("label"))
    sampled = None
    for label in (0, 1):
        own = rows.where(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(rows_per_class)
        sampled = own if sampled is None else sampled.unionByName(own)
    chosen = docs.select(id_column, F.col(text_column).cast("string").alias("text")).join(F.broadcast(sampled), id_column)
    table = chosen.select("label", "text").mapInArrow(_features, "label int, features binary").toArrow()
    target = table["label"].to_numpy().astype(float)
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in table["features"]]
    return fit(features, target, log_count_ratios(features, target, FEATURES), PRIOR)


def _score(model: Scorer):
    """For mapInArrow over (row, text): add the score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, feature, row in grams(batch.column(1)):
                score = sigmoid(model.log_odds(feature, row, count))
                yield pa.record_batch([batch.column(0).slice(first, count), pa.array(score)], ["row", "score"])

    return run


def score_toxicity(docs: DataFrame, model: Scorer, *, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of a document's columns) and ``score``: the chance from 0 to 1 that its text is toxic.

    Whole texts are read.  NULL and empty texts get the score of a text without features.
    """
    return map_text(docs, text_column, _score(model), "score double")
