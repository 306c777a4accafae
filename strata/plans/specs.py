"""Onboarding: flow definitions, rule sets and silver transformations into spec tables.

The flow table holds one row per data flow with environment-suffixed columns (``_dev``,
``_prod``).  Onboarding resolves one environment and writes two spec tables:

* ``bronze_dataflowspec``: one row per flow -- source, schema, target, rules, quarantine;
* ``silver_dataflowspec``: one row per flow with a silver table -- source bronze table,
  ordered select list, filters, rules and change-capture settings.

Rules and transformations are attached with joins and ``collect_list`` on the cluster; only the
spec rows themselves (a few per flow) are ever collected, by the runner.  Appending (``overwrite``
false) replaces rows of flow ids re-added for an environment and keeps the rest, so onboarding can be repeated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cdc import CdcSpec
from strata.operators.expectations import ACTIONS, Rule, RuleSet
from strata.operators.transform import Transformation
from strata.sinks.lakehouse import Lakehouse

BRONZE_SPEC_TABLE = "bronze_dataflowspec"
SILVER_SPEC_TABLE = "silver_dataflowspec"
LINEAGE = "array<struct<name: string, expression: string>>"
SUMMARY_COLUMNS = ["data_flow_id", "layer", "data_flow_group", "feed", "target_database", "target_table",
                   "rule_count", "select_exp", "where_clause", "version", "import_author"]


def _rules_by_set(rule_sets: DataFrame) -> DataFrame:
    rules = rule_sets.select("rule_set", "action", "rule_name", "predicate").distinct()
    return rules.groupBy("rule_set").agg(
        F.array_sort(F.collect_list(F.struct("action", "rule_name", "predicate"))).alias("rules"))


def _transforms_by_target(transforms: DataFrame) -> DataFrame:
    t = transforms.select("target_table", "position", "kind", "expression").distinct()
    # collect_list skips the NULLs of the other kind; sorting (position, expression) orders by position.
    return t.groupBy("target_table").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "select",
                                                         F.struct("position", "expression")))),
                    lambda e: e["expression"]).alias("select_exp"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "where",
                                                         F.struct("position", "expression")))),
                    lambda e: e["expression"]).alias("where_clause"),
    )


def check_rule_sets(flows: DataFrame, rule_sets: DataFrame) -> None:
    """Fail when a flow names a rule set the rule table does not hold, or a rule is malformed."""
    named = (flows.select(F.explode(F.array("bronze_rule_set", "silver_rule_set")).alias("rule_set"))
             .where(F.col("rule_set").isNotNull()).distinct())
    missing = [r.rule_set for r in named.join(rule_sets.select("rule_set").distinct(), "rule_set",
                                               "left_anti").collect()]
    if missing:
        raise KeyError(f"unknown rule sets: {sorted(missing)}")
    bad = [r.action for r in rule_sets.select("action").distinct().collect() if r.action not in ACTIONS]
    if bad:
        raise ValueError(f"unreadable rule actions: {sorted(bad)}")


def check_transforms(flows: DataFrame, transforms: DataFrame) -> None:
    """Fail when a flow's silver transformation names no target; it would silently select every column."""
    named = flows.where("silver_table IS NOT NULL AND silver_transform IS NOT NULL").select(
        F.col("silver_transform").alias("target_table")).distinct()
    missing = [r.target_table for r in named.join(transforms, "target_table", "left_anti").collect()]
    if missing:
        raise KeyError(f"unknown silver transformations: {sorted(missing)}")


def build_specs(flows: DataFrame, rule_sets: DataFrame, transforms: DataFrame, env: str = "prod",
                version: str | None = None, author: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(bronze spec rows, silver spec rows) for environment ``env``."""
    check_rule_sets(flows, rule_sets)
    check_transforms(flows, transforms)
    rules = _rules_by_set(rule_sets)
    stamp = [F.coalesce(F.lit(version), F.col("spec_version")).alias("version"),
             F.coalesce(F.lit(author), F.col("import_author")).alias("import_author")]
    lineage = F.col("f.lineage_columns") if "lineage_columns" in flows.columns else F.lit(None).cast(LINEAGE)
    b = flows.alias("f").join(rules.alias("r"), F.col("f.bronze_rule_set") == F.col("r.rule_set"), "left")
    bronze = b.select(
        "f.data_flow_id", F.lit("bronze").alias("layer"), "f.data_flow_group", "f.feed", "f.source_system",
        "f.source_format", F.col(f"f.source_path_{env}").alias("source_path"), "f.schema_ddl",
        "f.rescue_column", "f.header", "f.metadata_column", lineage.alias("lineage_columns"),
        F.col(f"f.bronze_database_{env}").alias("target_database"),
        F.col("f.bronze_table").alias("target_table"), F.col("f.bronze_comment").alias("table_comment"),
        F.col("f.bronze_cluster_by").alias("cluster_by"), F.col("f.bronze_rule_set").alias("rule_set"),
        F.col("r.rules"), F.when(F.col("r.rules").isNull(), F.lit(0)).otherwise(F.size("r.rules")).cast("int").alias("rule_count"),
        F.when(F.col("f.quarantine_table") != "", F.col("f.quarantine_table")).alias("quarantine_table"),
        F.col("f.quarantine_cluster_by"),
        F.lit(None).cast("array<string>").alias("select_exp"),
        F.lit(None).cast("array<string>").alias("where_clause"),
        F.lit(env).alias("env"), *stamp)
    t = _transforms_by_target(transforms)
    s = (flows.where(F.col("silver_table").isNotNull()).alias("f")
         .join(rules.alias("r"), F.col("f.silver_rule_set") == F.col("r.rule_set"), "left")
         .join(t.alias("t"), F.col("f.silver_transform") == F.col("t.target_table"), "left"))
    silver = s.select(
        "f.data_flow_id", F.lit("silver").alias("layer"), "f.data_flow_group", "f.feed",
        F.col(f"f.bronze_database_{env}").alias("source_database"), F.col("f.bronze_table").alias("source_table"),
        F.col(f"f.silver_database_{env}").alias("target_database"), F.col("f.silver_table").alias("target_table"),
        F.col("f.silver_transform").alias("transform"), F.col("f.silver_cluster_by").alias("cluster_by"),
        F.col("f.silver_rule_set").alias("rule_set"), F.col("r.rules"),
        F.when(F.col("r.rules").isNull(), F.lit(0)).otherwise(F.size("r.rules")).cast("int").alias("rule_count"),
        F.coalesce("t.select_exp", F.array().cast("array<string>")).alias("select_exp"),
        F.coalesce("t.where_clause", F.array().cast("array<string>")).alias("where_clause"),
        "f.cdc_keys", "f.cdc_sequence_by", "f.cdc_scd_type", "f.cdc_apply_as_deletes", "f.cdc_except_columns",
        F.lit(env).alias("env"), *stamp)
    return bronze, silver


def _stage_and_replace(lake: Lakehouse, database: str, table: str, rows: DataFrame) -> None:
    """Write ``rows`` to a fresh staged folder, then overwrite the spec table from it.

    Staging cuts the lineage to the current table, so appending may read the table it replaces.
    """
    spark = lake.spark
    staged = lake.scratch("specs", f"{table}-{uuid.uuid4().hex[:12]}")
    rows.write.mode("overwrite").parquet(staged)
    lake.ensure_database(database)
    spark.read.parquet(staged).write.mode("overwrite").option("path", lake.table_path(database, table)) \
        .saveAsTable(f"{lake.database(database)}.{table}")


def onboard(spark: SparkSession, lake: Lakehouse, flows: DataFrame, rule_sets: DataFrame,
            transforms: DataFrame, env: str = "prod", database: str = "meta", overwrite: bool = True,
            version: str | None = None, author: str | None = None) -> None:
    """Write (or append to) the bronze and silver spec tables of ``database``."""
    bronze, silver = build_specs(flows, rule_sets, transforms, env, version, author)
    for table, rows in ((BRONZE_SPEC_TABLE, bronze), (SILVER_SPEC_TABLE, silver)):
        if not overwrite and lake.exists(database, table):
            current = lake.read(database, table)
            kept = current.join(rows.select("data_flow_id", "env"), ["data_flow_id", "env"], "left_anti").select(current.columns)
            rows = kept.unionByName(rows, allowMissingColumns=True)
        _stage_and_replace(lake, database, table, rows)


def spec_summary(lake: Lakehouse, database: str = "meta") -> DataFrame:
    """Both spec tables in one table of the summary columns."""
    b = lake.read(database, BRONZE_SPEC_TABLE).select(*SUMMARY_COLUMNS)
    s = lake.read(database, SILVER_SPEC_TABLE).select(*SUMMARY_COLUMNS)
    return b.unionByName(s)


def spec_details(lake: Lakehouse, database: str = "meta") -> DataFrame:
    """One row per environment, flow and layer: where it reads and writes, and what it does on the way.

    Declared fields and lineage columns are named in order; both are NULL for silver, as is the source path.
    """
    fields = F.regexp_extract_all("schema_ddl", F.lit(r"(?:^|,)\s*`?([^`:,()]+?)`?\s*:"), 1)
    lineage = F.coalesce(F.transform("lineage_columns", lambda c: c["name"]), F.array().cast("array<string>"))
    rules = F.transform(F.coalesce("rules", F.array().cast("array<struct<action: string, rule_name: string, predicate: string>>")),
                        lambda r: F.concat(r["action"], F.lit(":"), r["rule_name"]))
    shared = [F.col("env").alias("environment"), "data_flow_id", "layer", "target_database", "target_table"]
    done = [F.array_sort(rules).alias("rules"), "select_exp", "where_clause"]
    bronze = lake.read(database, BRONZE_SPEC_TABLE).select(
        *shared, "source_path", fields.alias("source_fields"), lineage.alias("lineage_columns"), *done)
    silver = lake.read(database, SILVER_SPEC_TABLE).select(
        *shared, F.lit(None).cast("string").alias("source_path"), *[F.lit(None).cast("array<string>").alias(c)
                                                                   for c in ("source_fields", "lineage_columns")], *done)
    return bronze.unionByName(silver)


# Spec rows as objects for the runner ------------------------------------------------------------
def _rule_set(row) -> RuleSet:
    rules = tuple(Rule(r["action"], r["rule_name"], r["predicate"]) for r in (row.rules or []))
    return RuleSet(row.rule_set, rules)


@dataclass(frozen=True)
class BronzeSpec:
    data_flow_id: str
    group: str
    feed: str
    source_format: str
    source_path: str
    schema_ddl: str
    rescue_column: str | None
    metadata_column: str | None
    database: str
    table: str | None
    comment: str | None
    cluster_by: tuple[str, ...]
    rules: RuleSet
    quarantine_table: str | None
    quarantine_cluster_by: tuple[str, ...]
    lineage_columns: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_row(cls, row) -> "BronzeSpec":
        return cls(row.data_flow_id, row.data_flow_group, row.feed, row.source_format, row.source_path,
                   row.schema_ddl, row.rescue_column, row.metadata_column, row.target_database,
                   row.target_table, row.table_comment, tuple(row.cluster_by or ()), _rule_set(row),
                   row.quarantine_table, tuple(row.quarantine_cluster_by or ()),
                   tuple((c.name, c.expression) for c in row.lineage_columns or ()))


@dataclass(frozen=True)
class SilverSpec:
    data_flow_id: str
    group: str
    feed: str
    source_database: str
    source_table: str | None
    database: str
    table: str
    transformation: Transformation
    cluster_by: tuple[str, ...]
    rules: RuleSet
    cdc: CdcSpec | None

    @classmethod
    def from_row(cls, row) -> "SilverSpec":
        change = None
        if row.cdc_keys:
            change = CdcSpec(tuple(row.cdc_keys), row.cdc_sequence_by, row.cdc_apply_as_deletes,
                             tuple(row.cdc_except_columns or ()), str(row.cdc_scd_type or "2"))
        return cls(row.data_flow_id, row.data_flow_group, row.feed, row.source_database, row.source_table,
                   row.target_database, row.target_table,
                   Transformation(row.transform or row.target_table, tuple(row.select_exp or ()),
                                  tuple(row.where_clause or ())),
                   tuple(row.cluster_by or ()), _rule_set(row), change)


def load_specs(lake: Lakehouse, database: str = "meta", group: str | None = None,
               flow_ids: list[str] | None = None, env: str = "prod") -> tuple[list[BronzeSpec], list[SilverSpec]]:
    """Spec rows of one environment and group (or all groups), as objects; spec tables are metadata, so collected."""
    out = []
    for table, kind in ((BRONZE_SPEC_TABLE, BronzeSpec), (SILVER_SPEC_TABLE, SilverSpec)):
        df = lake.read(database, table).where(F.col("env") == env)
        if group:
            df = df.where(F.col("data_flow_group") == group)
        if flow_ids:
            df = df.where(F.col("data_flow_id").isin(*flow_ids))
        out.append([kind.from_row(r) for r in df.orderBy("data_flow_id").collect()])
    return out[0], out[1]
