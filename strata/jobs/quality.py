"""Batch jobs over the record tables: typing, rescue and quality rules.

Each job takes a session and the folder holding the source tables and returns a DataFrame.
Rule sets and transformations are read from the ``rule_sets`` and ``silver_transforms`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds, session
from strata.functions.typing import parse_schema
from strata.operators import expectations as ex
from strata.operators.transform import load_transformation
from strata.operators.transform import select_drop_columns as keep_columns
from strata.tables import SourceTables

ORDER_COLS = feeds.ORDER_COLUMNS


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    session.prepare(spark)
    return SourceTables(spark, folder)


def _typed_orders(t: SourceTables) -> DataFrame:
    return feeds.typed_orders(t.order_records)


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every order record typed by the declared schema of the orders flows; misfits become NULL."""
    t = _tables(spark, folder)
    ddls = [r.schema_ddl for r in t.flow_specs.where(F.col("feed") == "orders")
            .select("schema_ddl").distinct().collect()]
    if len(ddls) != 1:
        raise ValueError(f"orders flows declare {len(ddls)} different schemas")
    schema = parse_schema(ddls[0])
    typed = feeds.typed_orders(t.order_records, schema)
    return typed.select("file_id", *[f.name for f in schema.fields])


def rescue_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per order record: raw order id and what did not fit the declared schema."""
    t = _tables(spark, folder)
    # order_id is declared as text, so its typed value is the raw text.
    return _typed_orders(t).select("file_id", "order_id", feeds.RESCUE)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared order field: typed values that are NULL, out of all rows."""
    t = _tables(spark, folder)
    typed = _typed_orders(t)
    counts = typed.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in ORDER_COLS])
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("nulls")) for c in ORDER_COLS])
    return counts.select(F.explode(entries).alias("e"), "rows").select(
        "e.field", F.col("e.nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows"))


def expect_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-only order rules: failures per rule; every row is kept."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "orders_warn")
    warn = ex.RuleSet(rules.name, tuple(rules.of(ex.WARN)))
    metrics = ex.rule_metrics(_typed_orders(t), warn)
    return metrics.select("rule_name", "failed", (F.col("passed") + F.col("failed")).alias("kept_rows"))


def expect_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders passing every drop rule of the bronze order rules."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "orders_bronze")
    return ex.expect_or_drop(_typed_orders(t), rules).select("file_id", *ORDER_COLS, feeds.RESCUE)


def quarantine_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders a bad-row rule marks, with whether they also reach bronze."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "orders_bronze")
    return (ex.quarantine_rows(_typed_orders(t), rules)
            .select("file_id", *ORDER_COLS, feeds.RESCUE, rules.passes_drop().alias("in_bronze")))


def quarantine_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders flagged unless every good-row rule of the split set is TRUE."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "orders_split")
    return ex.flag_quarantine(_typed_orders(t).select("file_id", *ORDER_COLS, feeds.RESCUE), rules)


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed order once, labelled with the one table it goes to: bronze or quarantine."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "orders_split")
    valid, bad = ex.split_quarantine(_typed_orders(t).select("file_id", *ORDER_COLS, feeds.RESCUE), rules)
    return valid.withColumn("target", F.lit("bronze")).unionByName(
        bad.withColumn("target", F.lit("quarantine")))


def select_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders with exactly the silver order columns; the file id is removed."""
    t = _tables(spark, folder)
    return keep_columns(_typed_orders(t), [*ORDER_COLS, feeds.RESCUE], drop=["file_id"])


def typed_customers(t: SourceTables) -> DataFrame:
    return feeds.typed_customers(t.customer_records)


def select_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers projected by the customers silver selects."""
    t = _tables(spark, folder)
    return load_transformation(t.silver_transforms, "customers_silver_a1").apply(typed_customers(t))


def where_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers projected and filtered by the filtered-customers silver target."""
    t = _tables(spark, folder)
    return load_transformation(t.silver_transforms, "customers_silver_b1").apply(typed_customers(t))


def filter_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers where every good-row rule of the customer split set is TRUE."""
    t = _tables(spark, folder)
    rules = ex.load_rule_set(t.rule_sets, "customers_split")
    return typed_customers(t).drop("file_id").where(~rules.is_quarantined())
