"""Spec-driven loads: landing files to bronze (with quarantine), bronze to silver.

The runner first stages new landing files: each is read and parsed once (declared schema, rescue column, file
metadata) for all flows that share its folder.  Each bronze flow then has up to two independent exactly-once
streams over the staged rows:

* the bronze table: fail rules (abort), cluster layout, observed rule metrics, drop rules;
* the quarantine table: rows some bad-row predicate marks TRUE, regardless of the drop rules.

A rule set holding only a quarantine rule creates no bronze table.  Each silver flow streams the
rows appended to its bronze table, applies the select list and filters, an optional user hook,
the silver rules, and then either appends or maintains a change-captured table batch by batch.
Rule outcomes of every run are written to ``<spec database>.flow_metrics``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import session
from strata.functions.rescue import recover_fields
from strata.functions.typing import parse_schema
from strata.operators import expectations as ex
from strata.plans.specs import BronzeSpec, SilverSpec, load_specs
from strata.sinks.lakehouse import Lakehouse
from strata.sources.landing import FILE, read_landing
from strata.streaming import flows
from strata.streaming.cdc_sink import CdcTable

Hook = Callable[[DataFrame, SilverSpec], DataFrame]
METRICS_TABLE = "flow_metrics"
LEDGER_TABLE = "file_ledger"
STAGING = "staging"


class SilverLayerMissing(ValueError):
    """A silver load was asked for a flow that has no bronze table to read."""


@dataclass
class LoadReport:
    """Tables written by a run and the rule metrics it observed."""

    tables: list[tuple[str, str]] = field(default_factory=list)
    metrics: list[tuple] = field(default_factory=list)
    skipped: dict = field(default_factory=dict)


def _ident_of(text: str | None) -> str:
    return re.sub(r"\W", "_", text or "feed")


def lineage(df: DataFrame, metadata_column: str | None,
            extra_columns: dict[str, str] | None = None) -> DataFrame:
    """Replace the scan's file struct by ``file_name``, the file metadata struct if named, and columns of its own.

    ``extra_columns`` maps names to SQL expressions over ``_metadata``.
    """
    out = df.withColumn("file_name", F.col(FILE)["file_name"])
    if metadata_column:
        out = out.withColumn(metadata_column, F.col(FILE))
    for name, expr in (extra_columns or {}).items():
        out = out.withColumn("_metadata", F.col(FILE)).withColumn(name, F.expr(expr)).drop("_metadata")
    return out.drop(FILE)


class Runner:
    """Runs the flows of one environment in the spec tables of ``spec_database`` against one landing root."""

    def __init__(self, spark: SparkSession, lake: Lakehouse, landing_root: str, spec_database: str = "meta",
                 max_files_per_trigger: int | None = None, env: str = "prod"):
        self.spark = session.prepare(spark)
        flows.ensure_spark_streaming_defaults(spark)
        self.lake = lake
        self.landing_root = landing_root.rstrip("/")
        self.spec_database = spec_database
        self.max_files_per_trigger = max_files_per_trigger
        self.env = env

    # Bronze -----------------------------------------------------------------------------------
    def landing(self, spec: BronzeSpec, stream: bool = True) -> DataFrame:
        """Typed rows of a flow's landing folder, with the scan's file struct."""
        folder = self.landing_root + "/" + spec.source_path.lstrip("/")
        return read_landing(self.spark, folder, spec.source_format, self.staged_schema(spec), spec.rescue_column, stream,
                            self.max_files_per_trigger)

    def staged_schema(self, spec: BronzeSpec) -> T.StructType:
        """The declared schema of a flow's staged rows: that of its first load, whatever was declared since."""
        table = self.staging_table(spec)
        if not self.lake.exists(STAGING, table):
            return parse_schema(spec.schema_ddl)
        return T.StructType([f for f in self.lake.read(STAGING, table).schema.fields if f.name not in (FILE, spec.rescue_column)])

    def fields_declared_later(self, spec: BronzeSpec) -> list[T.StructField]:
        """Fields that a flow declares and its staged rows lack; their values lie in the rescue column."""
        staged = {f.name: f.dataType for f in self.staged_schema(spec).fields}
        declared = parse_schema(spec.schema_ddl).fields
        if changed := [f.name for f in declared if f.dataType != staged.get(f.name, f.dataType)]:
            raise ValueError(f"flow {spec.data_flow_id}: fields {changed} were loaded with another type")
        new = [f for f in declared if f.name not in staged]
        if new and (spec.source_format != "json" or not spec.rescue_column):
            raise ValueError(f"flow {spec.data_flow_id}: only JSON feeds with a rescue column can gain fields, not {[f.name for f in new]}")
        return new

    def staging_table(self, spec: BronzeSpec) -> str:
        """The staging table of a landing folder, shared by all flows that first read it by the same schema."""
        for table in (spec.table, spec.quarantine_table):
            if table and self.lake.exists(spec.database, table):
                staged = self.lake.properties(spec.database, table).get("strata.staged_in")
                if staged:
                    return staged
        reading = (spec.source_path.strip("/"), spec.source_format, parse_schema(spec.schema_ddl).json(), spec.rescue_column)
        return f"{_ident_of(spec.feed)}_{crc32(repr(reading).encode()):08x}"

    def stage(self, specs: list[BronzeSpec]) -> None:
        """Read and parse new landing files, each once for all tables that its rows go to."""
        for table, spec in {self.staging_table(spec): spec for spec in specs}.items():
            rows = self.landing(spec)
            self.lake.create_table(STAGING, table, rows.schema, f"typed rows of {spec.source_path}")
            flows.run_append(rows, self.lake, STAGING, table)

    def source(self, spec: BronzeSpec) -> DataFrame:
        """The stream of a flow's staged rows, with its lineage columns."""
        reader = self.spark.readStream.schema(self.lake.read(STAGING, self.staging_table(spec)).schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        rows = reader.parquet(self.lake.table_path(STAGING, self.staging_table(spec)))
        if new := self.fields_declared_later(spec):
            rows = recover_fields(rows, new, spec.rescue_column)
        return lineage(rows, spec.metadata_column, dict(spec.lineage_columns))

    def bronze_table(self, spec: BronzeSpec, source: DataFrame, rules: ex.RuleSet | None = None,
                     stream: bool = True) -> DataFrame:
        """The bronze flow's plan: fail rules, cluster layout, observed metrics, drop rules.

        Metrics are observed above the range exchange of the layout: the exchange's sampling job
        runs the plan below it a second time, and metrics observed there would count rows twice.
        """
        rules = rules or spec.rules
        laid = flows.cluster_layout(ex.expect_fail(source, rules), list(spec.cluster_by))
        observed = ex.observe_rules(laid, rules, f"bronze_{spec.data_flow_id}") if stream else laid
        return ex.expect_or_drop(observed, rules)

    def create_bronze(self, spec: BronzeSpec, table: str, schema: T.StructType, comment: str, cluster_by: list[str]) -> None:
        """Create a table of a bronze flow; one that exists gains fields declared since, earlier rows included."""
        staged = self.staging_table(spec)
        if self.lake.exists(spec.database, table):
            known = self.lake.fields(spec.database, table)
            if new := [f for f in self.fields_declared_later(spec) if f.name not in known]:
                self.lake.recover(spec.database, table, new, spec.rescue_column,
                                  lambda rows: flows.cluster_layout(rows, cluster_by))
        self.lake.create_table(spec.database, table, schema, comment, cluster_by)
        if "strata.staged_in" not in self.lake.properties(spec.database, table):
            self.lake.set_properties(spec.database, table, staged_in=staged)

    def load_bronze_flow(self, spec: BronzeSpec, report: LoadReport | None = None,
                         rules: ex.RuleSet | None = None, staged: bool = False) -> LoadReport:
        """Load one flow's tables; new landing files are staged first, unless they are ``staged`` already."""
        if not staged:
            self.stage([spec])
        report = report or LoadReport()
        rules = rules or spec.rules
        source = self.source(spec)
        for table in {spec.table, spec.quarantine_table} - {None}:
            source = self.lake.without_withdrawn(source, spec.database, table)
        main_metrics = None
        if spec.table and (rules.has_target_rules() or not rules.rules):
            plan = self.bronze_table(spec, source, rules)
            self.create_bronze(spec, spec.table, plan.schema, spec.comment, list(spec.cluster_by))
            res = flows.run_append(plan, self.lake, spec.database, spec.table)
            report.tables.append((spec.database, spec.table))
            main_metrics = res.metrics.get(f"bronze_{spec.data_flow_id}", {})
        if spec.quarantine_table and rules.has_quarantine():
            if main_metrics is None:
                # The only flow of this source: observe every row, above the layout's exchange.
                laid = flows.cluster_layout(source, list(spec.quarantine_cluster_by))
                bad = ex.observe_rules(laid, rules, f"bronze_{spec.data_flow_id}").where(rules.is_bad())
            else:
                bad = flows.cluster_layout(ex.quarantine_rows(source, rules), list(spec.quarantine_cluster_by))
            self.create_bronze(spec, spec.quarantine_table, bad.schema,
                               f"rows of {spec.table or spec.feed} that a quarantine rule marks", list(spec.quarantine_cluster_by))
            res = flows.run_append(bad, self.lake, spec.database, spec.quarantine_table)
            report.tables.append((spec.database, spec.quarantine_table))
            if main_metrics is None:
                main_metrics = res.metrics.get(f"bronze_{spec.data_flow_id}", {})
        if main_metrics is not None:
            report.metrics.extend((spec.data_flow_id, "bronze", *m) for m in ex.metrics_rows(main_metrics, rules))
        return report

    # Silver -----------------------------------------------------------------------------------
    def silver_plan(self, spec: SilverSpec, source: DataFrame, hook: Hook | None = None,
                    cluster_by: list[str] | None = None) -> DataFrame:
        """Selects and filters, hook, fail rules, cluster layout, observed metrics, drop rules."""
        projected = spec.transformation.apply(source)
        if hook is not None:
            projected = hook(projected, spec)
        checked = flows.cluster_layout(ex.expect_fail(projected, spec.rules), cluster_by)
        observed = ex.observe_rules(checked, spec.rules, f"silver_{spec.data_flow_id}")
        if spec.cdc:
            keys_seq = [*spec.cdc.keys, spec.cdc.sequence_by]
            skipped = F.count_if(F.expr(" OR ".join(f"`{c}` IS NULL" for c in keys_seq)))
            observed = observed.observe(f"cdc_{spec.data_flow_id}", skipped.alias("skipped"))
        return ex.expect_or_drop(observed, spec.rules)

    def load_silver_flow(self, spec: SilverSpec, hook: Hook | None = None,
                         report: LoadReport | None = None) -> LoadReport:
        report = report or LoadReport()
        if not spec.source_table or not self.lake.exists(spec.source_database, spec.source_table):
            raise SilverLayerMissing(
                f"flow {spec.data_flow_id}: no bronze table to refine into {spec.database}.{spec.table}")
        source = self.lake.read_stream(spec.source_database, spec.source_table)
        if spec.cdc:
            plan = self.silver_plan(spec, source, hook)
            target = self.cdc_table(spec, plan)
            res = flows.run_foreach_batch(plan, target.apply_batch,
                                          self.lake.checkpoint(spec.database, spec.table), spec.table)
            if res.batches or not self.lake.exists(spec.database, spec.table):
                target.create_if_missing(plan.schema)
                target.register_view()
            report.skipped[spec.data_flow_id] = int(res.metrics.get(f"cdc_{spec.data_flow_id}", {}).get("skipped", 0))
        else:
            plan = self.silver_plan(spec, source, hook, list(spec.cluster_by))
            self.lake.create_table(spec.database, spec.table, plan.schema, None, list(spec.cluster_by))
            res = flows.run_append(plan, self.lake, spec.database, spec.table)
        report.tables.append((spec.database, spec.table))
        observed = res.metrics.get(f"silver_{spec.data_flow_id}", {})
        report.metrics.extend((spec.data_flow_id, "silver", *m) for m in ex.metrics_rows(observed, spec.rules))
        return report

    def cdc_table(self, spec: SilverSpec, plan: DataFrame) -> CdcTable:
        """The change-captured table of a silver flow; ``plan`` gives the rows' columns."""
        return CdcTable(self.lake, spec.database, spec.table, spec.cdc, spec.cdc.payload_of(plan), list(spec.cluster_by))

    # Corrections ------------------------------------------------------------------------------
    def silver_rows(self, spec: SilverSpec, bronze: DataFrame, hook: Hook | None = None) -> DataFrame:
        """The silver rows of stored bronze rows: selects and filters, hook, rules."""
        rows = spec.transformation.apply(bronze)
        return ex.expect_or_drop(ex.expect_fail(hook(rows, spec) if hook else rows, spec.rules), spec.rules)

    def withdraw_file(self, flow_id: str, file_name: str, hook: Hook | None = None) -> None:
        """Take back a landed file: its rows leave bronze and quarantine, and silver histories are corrected.

        Silver keys that the file's rows touch are worked out again from the rows that stay in bronze, so a
        change that another file brought too keeps its effect.  The cost follows those keys.  A withdrawn
        file stays out of later loads; withdrawing it again changes nothing.  Silver tables that only append
        have no record of files, so a flow that feeds one is refused before anything is changed.
        """
        spec = next(iter(self.specs(flow_ids=[flow_id])[0]))
        fed = [s for s in self.specs()[1] if s.source_table and (s.source_database, s.source_table) == (spec.database, spec.table)
               and self.lake.exists(s.database, s.table)]
        if appended := [s.table for s in fed if not s.cdc]:
            raise ValueError(f"{file_name} can't be withdrawn from tables without change capture: {appended}")
        for table in (spec.table, spec.quarantine_table):
            if table and self.lake.exists(spec.database, table):
                self.lake.withdraw_file(spec.database, table, file_name)
        for silver in fed:
            landed = self.lake.read(spec.database, self.lake.stored(spec.database, spec.table))
            gone = self.silver_rows(silver, landed.where(F.col("file_name") == file_name), hook)
            left = self.silver_rows(silver, self.lake.read(spec.database, spec.table), hook)
            target = self.cdc_table(silver, left)
            target.replace_keys(gone.where(" AND ".join(f"`{k}` IS NOT NULL" for k in silver.cdc.keys)), left)
            target.register_view()

    # Groups -----------------------------------------------------------------------------------
    def specs(self, group: str | None = None, flow_ids: list[str] | None = None):
        return load_specs(self.lake, self.spec_database, group, flow_ids, self.env)

    def load_bronze(self, group: str | None = None, flow_ids: list[str] | None = None) -> LoadReport:
        report, specs = LoadReport(), self.specs(group, flow_ids)[0]
        self.stage(specs)
        for spec in specs:
            self.load_bronze_flow(spec, report, staged=True)
        self.write_metrics(report)
        return report

    def load_silver(self, group: str | None = None, hooks: Hook | None = None,
                    flow_ids: list[str] | None = None) -> LoadReport:
        report = LoadReport()
        for spec in self.specs(group, flow_ids)[1]:
            self.load_silver_flow(spec, hooks, report)
        self.write_metrics(report)
        return report

    def load_bronze_silver(self, group: str | None = None, hooks: Hook | None = None,
                           flow_ids: list[str] | None = None) -> LoadReport:
        """Bronze for every flow of the group, finished, then silver."""
        bronze = self.load_bronze(group, flow_ids)
        silver_specs = [s for s in self.specs(group, flow_ids)[1]
                        if s.source_table and self.lake.exists(s.source_database, s.source_table)]
        silver = LoadReport()
        for spec in silver_specs:
            self.load_silver_flow(spec, hooks, silver)
        self.write_metrics(silver)
        return LoadReport(bronze.tables + silver.tables, bronze.metrics + silver.metrics,
                          {**bronze.skipped, **silver.skipped})

    def write_metrics(self, report: LoadReport) -> None:
        if not report.metrics:
            return
        run = uuid.uuid4().hex
        rows = self.spark.createDataFrame(
            [(*m, run, self.env) for m in report.metrics], "data_flow_id string, layer string, rule_name string, action string, "
                            "passed bigint, failed bigint, run string, env string")
        self.lake.ensure_database(self.spec_database)
        rows.write.mode("append").option("path", self.lake.table_path(self.spec_database, METRICS_TABLE)) \
            .saveAsTable(f"{self.lake.database(self.spec_database)}.{METRICS_TABLE}")

    def update_ledger(self, group: str | None = None) -> DataFrame:
        """How many lines of each landed file went to each table: ``feed, file_name, table_name, lines, rows_written``.

        Files that are not in the stored ledger yet are counted in the staged rows and in the tables, so a
        repeated or interrupted run adds each file once.
        """
        name = f"{self.lake.database(self.spec_database)}.{LEDGER_TABLE}"
        schema = "feed string, file_name string, table_name string, lines bigint, rows_written bigint"
        self.lake.create_table(self.spec_database, LEDGER_TABLE, T.StructType.fromDDL(schema))
        for spec in self.specs(group)[0]:
            staged = self.lake.read(STAGING, self.staging_table(spec))
            lines = staged.groupBy(F.col(FILE)["file_name"].alias("file_name")).agg(F.count("*").alias("lines"))
            for table in (spec.table, spec.quarantine_table):
                if not table or not self.lake.exists(spec.database, table):
                    continue
                known = self.spark.table(name).where(F.col("table_name") == table).select("file_name")
                new = lines.join(known, "file_name", "left_anti")
                written = self.lake.read(spec.database, table).groupBy("file_name").agg(F.count("*").alias("rows_written"))
                (new.join(written, "file_name", "left")
                 .select(F.lit(spec.feed).alias("feed"), "file_name", F.lit(table).alias("table_name"), "lines",
                         F.coalesce("rows_written", F.lit(0).cast("long")).alias("rows_written"))
                 .write.insertInto(name))
        return self.spark.table(name)

    def metrics(self) -> DataFrame:
        """Rows passed and failed per flow, layer and rule, over all runs so far."""
        per_run = self.lake.read(self.spec_database, METRICS_TABLE).where(F.col("env") == self.env)
        return per_run.groupBy("data_flow_id", "layer", "rule_name", "action").agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))

