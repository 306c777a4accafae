"""Carry whole rows through a Python stage untouched, whatever their columns are called."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_fewer_rows(docs: DataFrame) -> None:
    """Have Spark send texts to Python tasks 2000 at a time, unless the session already asks for fewer.

    By default it sends 10,000, and each batch of long texts then lies in memory several times over.
    """
    conf = docs.sparkSession.conf
    if int(conf.get(ROWS_AT_ONCE)) > 2_000:
        conf.set(ROWS_AT_ONCE, "2000")


def map_text(docs: DataFrame, text_column: str, run: Callable, results: str) -> DataFrame:
    """Run ``run`` (for mapInArrow) over (row, text); it returns row and the columns of the DDL ``results``.

    ``row`` is a struct of all columns of ``docs``, so names in ``results`` never clash with them.
    """
    send_fewer_rows(docs)
    schema = T.StructType([T.StructField("row", docs.schema), *T.StructType.fromDDL(results).fields])
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    return packed.mapInArrow(run, schema)
