"""Evaluate a projection once per row, whatever refers to its results later.

Catalyst may push a filter below a projection and inline each projected expression into the
predicate, once per reference; for parsing expressions (CSV cell splits, JSON parsing, typing and
rescue) that repeats the parse many times per row.  Passing the projection through a one-element
``inline`` generator makes its outputs generator attributes: filters on them stay above the
generator and projections are not merged across it, so each row is parsed exactly once.  It adds
no shuffle and works in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)``, each column computed once per row (named columns required)."""
    return df.select(F.inline(F.array(F.struct(*cols))))
