"""Readers for landing folders: JSON-lines and headed CSV files, as batches or incremental streams.

Both readers return typed rows (declared schema, never inferred), the rescue column and a ``_file``
struct of file metadata (path, name, size, modification time) taken from the scan's hidden
``_metadata`` column, so lineage costs no extra pass.

* JSON lines are read line by line with the text source, so large files split across tasks.
* CSV files bind cells to declared fields by each file's own header.  A file is read whole (one
  row per file, ``wholetext``), split into lines and exploded; the header is the first line.  This
  keeps the read a stateless projection, so it streams into an exactly-once file sink with no
  join or aggregation.  Landing CSV files are expected to be well below the 2 GB row limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rescue import apply_schema
from strata.sources.raw import csv_raw, json_raw

FILE = "_file"


def file_struct() -> Column:
    """The file metadata struct of the current scan row."""
    meta = F.col("_metadata")
    return F.struct(
        meta["file_path"].alias("file_path"),
        meta["file_name"].alias("file_name"),
        meta["file_size"].alias("file_size"),
        meta["file_modification_time"].alias("file_modification_time"),
    )


def _text_reader(spark: SparkSession, stream: bool, wholetext: bool,
                 max_files_per_trigger: int | None):
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", "true")
    if stream:
        # A file is new because it was not seen before, however old its modification time is.
        reader = reader.option("maxFileAge", "36500d")
    if wholetext:
        reader = reader.option("wholetext", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType,
                    rescue_column: str | None = "_rescued_data", stream: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of every line of the JSON-lines files under ``folder``."""
    lines = _text_reader(spark, stream, False, max_files_per_trigger).load(folder)
    raw = json_raw(lines.select("value", file_struct().alias(FILE)), "value", schema, [FILE])
    return apply_schema(raw, schema, rescue_column, keep=[FILE])


def read_headed_csv(spark: SparkSession, folder: str, schema: T.StructType,
                    rescue_column: str | None = "_rescued_data", stream: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of every data line of the headed CSV files under ``folder``."""
    files = _text_reader(spark, stream, True, max_files_per_trigger).load(folder)
    # The header is taken once per file, before the explode; an expression over the file text
    # placed beside the generator would be evaluated again for every line.
    split = files.select(
        F.split(F.col("value"), r"\r?\n").alias("__lines"),
        F.split(F.col("value"), r"\r?\n", 2)[0].alias("header"),
        file_struct().alias(FILE),
    )
    lines = split.select(
        F.posexplode(F.col("__lines")).alias("line_no", "line"), F.col("header"), F.col(FILE),
    ).where((F.col("line_no") > 0) & (F.col("line") != ""))
    raw = csv_raw(lines.withColumn("__path", F.col(FILE)["file_path"]), "line", "header", schema, "__path", [FILE])
    return apply_schema(raw, schema, rescue_column, keep=[FILE])


def read_landing(spark: SparkSession, folder: str, source_format: str, schema: T.StructType,
                 rescue_column: str | None = "_rescued_data", stream: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of a landing folder in ``source_format`` ``json`` or ``csv``."""
    if source_format == "json":
        return read_json_lines(spark, folder, schema, rescue_column, stream, max_files_per_trigger)
    if source_format == "csv":
        return read_headed_csv(spark, folder, schema, rescue_column, stream, max_files_per_trigger)
    raise ValueError(f"unsupported landing format {source_format!r}")
