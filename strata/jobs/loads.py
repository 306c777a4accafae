"""File-based jobs: onboarding, spec-driven loads and their reports.

Each job takes the session, the folder of source tables (flow, rule and transformation tables),
the landing root the flows' source paths are relative to, and a :class:`Lakehouse` to write into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import feeds, session
from strata.operators import expectations as ex
from strata.operators.enrich import latest_per_key
from strata.plans import specs as spec_tables
from strata.plans.runner import Runner, SilverLayerMissing
from strata.plans.specs import SilverSpec
from strata.sinks.lakehouse import Lakehouse
from strata.sources.landing import FILE, read_landing
from strata.streaming import flows
from strata.streaming.cdc_sink import CdcTable
from strata.tables import SourceTables

BRONZE_ORDER_COLUMNS = [*feeds.ORDER_COLUMNS, feeds.RESCUE, "file_name"]


def onboard_group(spark: SparkSession, folder: str, lake: Lakehouse, group: str | list[str] | None = None,
                  env: str = "prod", overwrite: bool = True, database: str = "meta") -> None:
    """Onboard the flows of one group (or several, or all) into the spec tables."""
    t = SourceTables(spark, folder)
    flows_df = t.flow_specs
    if group:
        groups = [group] if isinstance(group, str) else list(group)
        flows_df = flows_df.where(F.col("data_flow_group").isin(*groups))
    spec_tables.onboard(spark, lake, flows_df, t.rule_sets, t.silver_transforms, env, database, overwrite)


# Ingestion ------------------------------------------------------------------------------------
def ingest_feed(spark: SparkSession, lake: Lakehouse, folder: str, source_format: str, ddl: str,
                database: str, table: str, comment: str | None = None,
                lineage_columns: dict[str, str] | None = None) -> DataFrame:
    """Stream a landing folder into a table (declared schema, rescue, file lineage); return it."""
    session.prepare(spark)
    from strata.functions.typing import parse_schema
    typed = read_landing(spark, folder, source_format, parse_schema(ddl))
    extra = {"file_name": f"{FILE}.file_name", **(lineage_columns or {})}
    out = typed
    for name, expr in extra.items():
        out = out.withColumn(name, F.expr(expr))
    out = out.drop(FILE)
    lake.create_table(database, table, out.schema, comment)
    flows.run_append(out, lake, database, table)
    return lake.read(database, table)


# Spec-driven loads ------------------------------------------------------------------------------
def bronze_load(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse, group: str,
                env: str = "prod", **runner_kw) -> Runner:
    onboard_group(spark, folder, lake, group, env)
    r = Runner(spark, lake, landing_root, env=env, **runner_kw)
    r.load_bronze(group)
    return r


def bronze_silver_load(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse, group: str,
                       env: str = "prod", hooks=None, **runner_kw) -> Runner:
    onboard_group(spark, folder, lake, group, env)
    r = Runner(spark, lake, landing_root, env=env, **runner_kw)
    r.load_bronze_silver(group, hooks)
    return r


def latest_customer_hook(lake: Lakehouse, customers_database: str, customers_table: str,
                         target: str = "orders_enriched_e1"):
    """A silver hook enriching orders of ``target`` with the newest bronze row of each customer.

    Other targets pass through unchanged.  The customer side is read as a batch when the hook
    runs, reduced to one row per id (so an order never repeats), and left-joined on exact id.
    """
    def hook(df: DataFrame, spec: SilverSpec) -> DataFrame:
        if spec.table != target:
            return df
        customers = lake.read(customers_database, customers_table)
        newest = latest_per_key(customers, "customer_id", "updated_timestamp",
                                columns=("first_name", "last_name", "email", "country"))
        return df.join(newest, "customer_id", "left")
    return hook


def layer_row_counts(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse,
                     group: str = "A1") -> DataFrame:
    """Per feed: input lines, bronze, quarantine and silver rows after a full load of the group."""
    r = bronze_silver_load(spark, folder, landing_root, lake, group)
    bronze_specs, silver_specs = r.specs(group)
    t = SourceTables(spark, folder)
    files = feeds.prod_files(t.landed_files, "orders").unionByName(
        feeds.prod_files(t.landed_files, "customers")).unionByName(feeds.prod_files(t.landed_files, "products"))
    inputs = []
    for feed, table in (("orders", "order_records"), ("customers", "customer_records"),
                        ("products", "product_records")):
        inputs.append(t.table(table).join(files.where(F.col("feed") == feed).select("file_id"), "file_id")
                      .agg(F.count(F.lit(1)).alias("n")).select(F.lit(feed).alias("feed"), "n"))
    rows = []
    for b in bronze_specs:
        s = next((s for s in silver_specs if s.data_flow_id == b.data_flow_id), None)
        counts = [lake.read(b.database, x).count() if x and lake.exists(b.database, x) else 0
                  for x in (b.table, b.quarantine_table)]
        silver = lake.read(s.database, s.table).count() if s and lake.exists(s.database, s.table) else 0
        rows.append((b.feed, *counts, silver))
    out = spark.createDataFrame(rows, "feed string, bronze_rows bigint, quarantine_rows bigint, silver_rows bigint")
    union = inputs[0].unionByName(inputs[1]).unionByName(inputs[2])
    return union.join(out, "feed").select("feed", F.col("n").cast("bigint").alias("input_rows"),
                                          "bronze_rows", "quarantine_rows", "silver_rows")


def expect_or_fail_runs(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse,
                        flow_id: str = "0100", extra_rule: ex.Rule | None = None) -> DataFrame:
    """Load one bronze flow twice into fresh tables: as given, and with an extra fail rule."""
    onboard_group(spark, folder, lake, None)
    r = Runner(spark, lake, landing_root)
    spec = next(s for s in r.specs(flow_ids=[flow_id])[0])
    extra_rule = extra_rule or ex.Rule(ex.FAIL, "ages_plausible", "age IS NULL OR age <= 120")
    results = []
    for run, rules in (("as_given", spec.rules), ("strict", spec.rules.with_rule(extra_rule))):
        table = f"{spec.table}_{run}"
        target = spec.__class__(**{**spec.__dict__, "table": table, "quarantine_table": None})
        try:
            r.load_bronze_flow(target, rules=rules)
            results.append((run, True, lake.read(spec.database, table).count(), None))
        except Exception as err:
            failed = next((x.name for x in rules.of(ex.FAIL) if f"rule {x.name} violated" in str(err)), None)
            if failed is None:
                raise
            committed = lake.read(spec.database, table).count() if lake.exists(spec.database, table) else 0
            results.append((run, False, committed, failed))
    return spark.createDataFrame(results, "run string, succeeded boolean, rows_committed bigint, failed_rule string")


def custom_transform_counts(spark: SparkSession, folder: str, landing_root: str, lake_with: Lakehouse,
                            lake_without: Lakehouse, group: str = "E1") -> DataFrame:
    """Silver row counts per target of a group, loaded with and without the enrichment hook."""
    counts = {}
    for label, lake in (("with", lake_with), ("without", lake_without)):
        onboard_group(spark, folder, lake, group)
        r = Runner(spark, lake, landing_root)
        bronze_specs, _ = r.specs(group)
        customers = next(b for b in bronze_specs if b.feed == "customers")
        hook = latest_customer_hook(lake, customers.database, customers.table) if label == "with" else None
        r.load_bronze_silver(group, hook)
        for s in r.specs(group)[1]:
            counts.setdefault(s.table, {})[label] = lake.read(s.database, s.table).count()
    rows = [(t, c.get("with", 0), c.get("without", 0)) for t, c in sorted(counts.items())]
    return spark.createDataFrame(rows, "target_table string, rows_with_hook bigint, rows_without_hook bigint")


def quarantine_only(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse,
                    group: str = "D1") -> tuple[DataFrame, bool, str | None]:
    """Load a quarantine-only flow: (quarantine rows, bronze table exists, silver error text)."""
    r = bronze_load(spark, folder, landing_root, lake, group)
    b = r.specs(group)[0][0]
    exists = bool(b.table) and lake.exists(b.database, b.table)
    message = None
    try:
        r.load_silver(group)
    except SilverLayerMissing as err:
        message = str(err)
    return lake.read(b.database, b.quarantine_table), exists, message


def load_group_tables(spark: SparkSession, folder: str, landing_root: str, lake: Lakehouse,
                      group: str = "B1") -> DataFrame:
    """Run one group bronze then silver; one row per table written, with its row count."""
    r = bronze_silver_load(spark, folder, landing_root, lake, group)
    rows = []
    for specs in r.specs(group):
        for s in specs:
            for table in ([s.table, getattr(s, "quarantine_table", None)]):
                if table and lake.exists(s.database, table):
                    rows.append((s.database, table, lake.read(s.database, table).count()))
    return spark.createDataFrame(sorted(set(rows)), "database string, table_name string, row_count bigint")


def history_layout(runner: Runner, flow_ids: list[str]) -> DataFrame:
    """Per change-captured table and value of its first cluster column: versions, files that hold them, and runs.

    A run is an unbroken stretch of rows with the value, in stored order; with as many runs as files, a
    reader of one value skips everything else.
    """
    reports = []
    for spec in runner.specs(flow_ids=flow_ids)[1]:
        table = runner.cdc_table(spec, runner.silver_rows(spec, runner.lake.read(spec.source_database, spec.source_table)))
        rows = table.stored_rows().select(F.col(f"`{spec.cluster_by[0]}`").cast("string").alias("cluster_value"), "file", "position")
        before = F.lag(F.struct("cluster_value")).over(Window.partitionBy("file").orderBy("position"))
        rows = rows.withColumn("starts", before.isNull() | ~before["cluster_value"].eqNullSafe(F.col("cluster_value")))
        reports.append(rows.groupBy("cluster_value", "file").agg(F.count("*").alias("versions"), F.count_if("starts").alias("runs"))
                       .groupBy("cluster_value").agg(F.sum("versions").alias("versions"), F.count("*").alias("files"), F.sum("runs").alias("runs"))
                       .select(F.lit(spec.table).alias("table_name"), "cluster_value", "versions", "files", "runs"))
    return reduce(DataFrame.unionByName, reports)


def cdc_table_by_file(spark: SparkSession, lake: Lakehouse, folder: str, source_format: str, ddl: str,
                      database: str, table: str, spec, payload: list[str],
                      rules: ex.RuleSet | None = None) -> CdcTable:
    """Stream a landing folder one file per batch (arrival order) into a change-captured table."""
    from strata.functions.typing import parse_schema
    session.prepare(spark)
    typed = read_landing(spark, folder, source_format, parse_schema(ddl), max_files_per_trigger=1).drop(FILE)
    if rules is not None:
        typed = ex.expect_or_drop(typed, rules)
    target = CdcTable(lake, database, table, spec, payload)
    flows.run_foreach_batch(typed, target.apply_batch, lake.checkpoint(database, table), table)
    target.register_view()
    return target


def cdc_table_from_table(spark: SparkSession, lake: Lakehouse, source_database: str, source_table: str,
                         database: str, table: str, spec, payload: list[str]) -> CdcTable:
    """Stream the rows appended to a lake table into a change-captured table, batch by batch.

    The stream's checkpoint belongs to the target, so a later call takes only rows appended since;
    the target converges to the one-shot change capture of every row whatever the batching.
    """
    session.prepare(spark)
    source = lake.read_stream(source_database, source_table)
    target = CdcTable(lake, database, table, spec, payload)
    flows.run_foreach_batch(source, target.apply_batch, lake.checkpoint(database, table), table)
    target.register_view()
    return target
