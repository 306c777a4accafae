"""Loading a JSON-lines feed that declares no schema.

The first run infers a schema from the files available then (Spark's JSON inference, sampled by
``sampling_ratio``) and saves it as JSON text beside the table's checkpoint.  Every run, the first
included, streams with that saved schema, so types never drift between runs: later files whose
values do not fit, or which bring new fields, land in the rescue column instead.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rescue import apply_schema
from strata.sinks.lakehouse import Lakehouse
from strata.sources.landing import _text_reader
from strata.sources.raw import json_raw
from strata.streaming import flows


def saved_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(rows[0].value)) if rows else None


def infer_schema(spark: SparkSession, folder: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Spark's inferred schema of the JSON lines under ``folder``, as text-compatible types."""
    inferred = (spark.read.option("recursiveFileLookup", "true").option("samplingRatio", str(sampling_ratio))
                .option("mode", "DROPMALFORMED").json(folder).schema)
    # Nested values are kept as their JSON text.
    fields = [T.StructField(f.name, f.dataType if isinstance(f.dataType, T.AtomicType) else T.StringType())
              for f in inferred.fields if not f.name.startswith("_corrupt")]
    return T.StructType(fields)


def load_inferred(spark: SparkSession, lake: Lakehouse, folder: str, database: str, table: str,
                  rescue_column: str = "_rescued_data", sampling_ratio: float = 1.0) -> DataFrame:
    """Stream the folder into the table with the saved (or, on the first run, inferred) schema."""
    schema_path = lake.checkpoint(database, table, "schema")
    schema = saved_schema(spark, schema_path)
    if schema is None:
        schema = infer_schema(spark, folder, sampling_ratio)
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(schema_path)
    lines = _text_reader(spark, True, False, None).load(folder)
    raw = json_raw(lines.select("value", F.col("_metadata.file_name").alias("file_name")), "value", schema,
                   ["file_name"])
    typed = apply_schema(raw, schema, rescue_column, keep=["file_name"])
    lake.create_table(database, table, typed.schema)
    flows.run_append(typed, lake, database, table)
    return lake.read(database, table)

