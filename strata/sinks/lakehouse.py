"""Named Parquet tables and their checkpoints under one shared root folder.

Tables are registered in the session catalog as ``database.table`` and stored at
``<root>/warehouse/<database>.db/<table>``; stream checkpoints live at
``<root>/checkpoints/<database>/<table>/<flow>``.  Data and checkpoints are located by qualified
table name, never by a path a spec happens to give, so two flows can never share a folder.

A three-part name's catalog, when the session has no such catalog, is folded into the database
name (``lake.raw.t`` is stored as ``lake_raw.t``); the same folding isolates separate deployments
that share one session.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rescue import recover_fields

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


LANDED = "__landed"
WITHDRAWN = "__withdrawn"
FILLED = "__filled_"
STORED_FILE = "__stored_file"


class Lakehouse:
    """Tables and checkpoints of one deployment under ``root`` (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    # Names ------------------------------------------------------------------------------------
    def database(self, database: str) -> str:
        """The physical database name: the catalog, when given, folded in."""
        parts = [p for p in database.split(".") if p]
        if self.catalog:
            parts.insert(0, self.catalog)
        return "_".join(_ident(p) for p in parts)

    def name(self, database: str, table: str) -> str:
        return f"`{self.database(database)}`.`{_ident(table)}`"

    def resolve(self, qualified: str) -> tuple[str, str]:
        """(database, table) of ``db.table`` or ``catalog.db.table`` (catalog folded in)."""
        parts = qualified.split(".")
        if len(parts) < 2:
            raise ValueError(f"expected database.table, got {qualified!r}")
        return "_".join(parts[:-1]), parts[-1]

    def table_path(self, database: str, table: str) -> str:
        return f"{self.root}/warehouse/{self.database(database)}.db/{_ident(table)}"

    def checkpoint(self, database: str, table: str, flow: str = "main") -> str:
        return f"{self.root}/checkpoints/{self.database(database)}/{_ident(table)}/{_ident(flow)}"

    def scratch(self, *parts: str) -> str:
        return "/".join([self.root, "scratch", *parts])

    # Catalog ----------------------------------------------------------------------------------
    def ensure_database(self, database: str) -> str:
        db = self.database(database)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION {_sql_text(f'{self.root}/warehouse/{db}.db')}")
        return db

    def exists(self, database: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(database)}.{table}")

    def create_table(self, database: str, table: str, schema: T.StructType, comment: str | None = None,
                     cluster_by: list[str] | None = None, partition_by: list[str] | None = None) -> str:
        """Create the table if missing, with its comment and recorded cluster columns.

        An existing table gains the columns it lacks; a column that changed its type is an error.
        """
        self.ensure_database(database)
        name = self.name(database, table)
        if self.exists(database, self.stored(database, table)):
            self._widen(self.name(database, self.stored(database, table)), schema)
            if self.stored(database, table) != table or self._recoveries(database, table):
                self._store_apart(database, table)
            return name
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"]
        props = {}
        if partition_by:
            clauses.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")")
            if cluster_by:
                props["strata.cluster_by"] = ",".join(cluster_by)
        elif cluster_by:
            clauses.append("CLUSTER BY (" + ", ".join(f"`{c}`" for c in cluster_by) + ")")
        if comment:
            clauses.append(f"COMMENT {_sql_text(comment)}")
        clauses.append(f"LOCATION {_sql_text(self.table_path(database, table))}")
        if props:
            clauses.append("TBLPROPERTIES (" + ", ".join(
                f"{_sql_text(k)} = {_sql_text(v)}" for k, v in props.items()) + ")")
        self.spark.sql(" ".join(clauses))
        return name

    def _widen(self, name: str, schema: T.StructType) -> None:
        known = {f.name: f.dataType.simpleString() for f in self.spark.table(name).schema.fields}
        changed = [f.name for f in schema.fields if known.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()]
        if changed:
            raise ValueError(f"{name}: columns {changed} are stored with another type")
        new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in known)
        if new:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new})")

    def record_cluster_columns(self, view_database: str, view: str, columns: list[str]) -> None:
        """Record the columns by which the files behind a view are laid out."""
        self.spark.sql(f"ALTER VIEW {self.name(view_database, view)} SET TBLPROPERTIES "
                       f"('strata.cluster_by' = {_sql_text(','.join(columns))})")

    def properties(self, database: str, table: str) -> dict[str, str]:
        """Properties of the table that holds the stored rows."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(database, self.stored(database, table))}").collect()
        return {r.key: r.value for r in rows}

    def set_properties(self, database: str, table: str, **values: str) -> None:
        """Set ``strata.<name>`` properties of the table that holds the stored rows."""
        pairs = ", ".join(f"'strata.{key}' = {_sql_text(value)}" for key, value in values.items())
        self.spark.sql(f"ALTER TABLE {self.name(database, self.stored(database, table))} SET TBLPROPERTIES ({pairs})")

    def cluster_columns(self, database: str, table: str) -> list[str]:
        """Cluster columns recorded for a table."""
        props = self.properties(database, table)
        if "strata.cluster_by" in props:
            return props["strata.cluster_by"].split(",")
        if "clusteringColumns" in props:
            return [".".join(c) for c in json.loads(props["clusteringColumns"])]
        return []

    def comment(self, database: str, table: str) -> str | None:
        return self.spark.catalog.getTable(f"{self.database(database)}.{table}").description

    # Data -------------------------------------------------------------------------------------
    def read(self, database: str, table: str) -> DataFrame:
        return self.spark.read.table(self.name(database, table))

    def read_stream(self, database: str, table: str) -> DataFrame:
        """Rows appended to a table, without those of withdrawn files, and with fields that were declared later."""
        rows = self.spark.readStream.table(self.name(database, self.stored(database, table)))
        columns = rows.columns
        if done := self._recoveries(database, table):
            rows = rows.withColumn(STORED_FILE, F.col("_metadata.file_name"))
            for step in done:
                files = self.read(database, step["table"]).select(STORED_FILE, F.lit(True).alias("__earlier")).distinct()
                rows = recover_fields(rows.join(files, STORED_FILE, "left"), T.StructType.fromJson(step["fields"]).fields,
                                      step["rescue_column"], F.col("__earlier")).drop("__earlier")
            rows = rows.select(columns)
        return self.without_withdrawn(rows, database, table)

    # Corrections ------------------------------------------------------------------------------
    # A streamed table's files are listed in the log of its stream and can't be rewritten.  So the table goes on
    # under another name, and its own name becomes a view without the rows of withdrawn files.  Files whose rows
    # gained fields are written anew to a table beside it, which the view reads in their place.
    def stored(self, database: str, table: str) -> str:
        """The name under which a table's rows are stored: its own, until stored rows are corrected."""
        return table + LANDED if self.exists(database, table + LANDED) else table

    def withdraw_file(self, database: str, table: str, file_name: str) -> None:
        """Take the rows with this ``file_name`` out of a table, now and whenever the file is loaded again."""
        if not self.exists(database, table + WITHDRAWN):
            self.create_table(database, table + WITHDRAWN, T.StructType([T.StructField("file_name", T.StringType())]))
        known = self.read(database, table + WITHDRAWN)
        if known.where(known.file_name == file_name).isEmpty():
            self.spark.createDataFrame([(file_name,)], "file_name string").write.insertInto(self.name(database, table + WITHDRAWN))
        self._store_apart(database, table)

    def _store_apart(self, database: str, table: str) -> None:
        if self.stored(database, table) == table:
            self.spark.sql(f"ALTER TABLE {self.name(database, table)} RENAME TO {self.name(database, table + LANDED)}")
        self._show_current(database, table)

    def _show_current(self, database: str, table: str) -> None:
        landed, gone = self.name(database, table + LANDED), self.name(database, table + WITHDRAWN)
        rows = landed
        if done := self._recoveries(database, table):
            filled = done[-1]["table"]
            again, known, columns = self.name(database, filled), self.read(database, filled).columns, self.read(database, table + LANDED).columns
            texts = ", ".join(f"`{c}`" if c in known else f"NULL AS `{c}`" for c in columns)
            rows = (f"(SELECT {', '.join(f'`{c}`' for c in columns)} FROM {landed} AS l "
                    f"LEFT ANTI JOIN (SELECT DISTINCT {STORED_FILE} FROM {again}) AS f ON l._metadata.file_name = f.{STORED_FILE} "
                    f"UNION ALL SELECT {texts} FROM {again})")
        hidden = f" LEFT ANTI JOIN {gone} AS g ON r.file_name = g.file_name" if self.exists(database, table + WITHDRAWN) else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(database, table)} AS SELECT r.* FROM {rows} AS r{hidden}")

    def _recoveries(self, database: str, table: str) -> list[dict]:
        """The fields that stored rows gained, step by step, and the table of the rows written anew in each step."""
        return json.loads(self.properties(database, table).get("strata.recovered", "[]"))

    def fields(self, database: str, table: str) -> set[str]:
        """Names of a table's columns, those of a recovery that is still to be shown included."""
        gained = {f["name"] for step in self._recoveries(database, table) for f in step["fields"]["fields"]}
        return gained | set(self.read(database, self.stored(database, table)).columns)

    def recover(self, database: str, table: str, fields: list[T.StructField], rescue_column: str,
                layout: Callable[[DataFrame], DataFrame]) -> None:
        """Take values of ``fields`` that a table lacks from the rescue column of its stored rows.

        Only files with such values are written anew, laid out by ``layout``.  Recording the step completes it:
        what a run wrote that was interrupted before is never read, and :meth:`create_table` shows the new fields.
        """
        stored = self.read(database, self.stored(database, table)).select("*", F.col("_metadata.file_name").alias(STORED_FILE))
        done = self._recoveries(database, table)
        held = F.json_object_keys(rescue_column)
        wanted = F.arrays_overlap(held, F.array(*[F.lit(f.name) for f in fields]))
        earlier = None
        if done:
            earlier = self.read(database, done[-1]["table"])
            stored = stored.join(earlier.select(STORED_FILE).distinct(), STORED_FILE, "left_anti")
        rows = stored.join(stored.where(wanted).select(STORED_FILE).distinct(), STORED_FILE, "left_semi")
        if earlier is not None:
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        filled = table + FILLED + uuid.uuid4().hex[:12]
        (layout(recover_fields(rows, fields, rescue_column)).write
         .option("path", self.table_path(database, filled)).saveAsTable(f"{self.database(database)}.{filled}"))
        step = {"table": filled, "fields": T.StructType(fields).jsonValue(), "rescue_column": rescue_column}
        self.set_properties(database, table, recovered=json.dumps([*done, step]))

    def without_withdrawn(self, rows: DataFrame, database: str, table: str) -> DataFrame:
        """``rows`` (with a ``file_name``) without those of files withdrawn from the table."""
        if not self.exists(database, table + WITHDRAWN):
            return rows
        return rows.join(self.read(database, table + WITHDRAWN), "file_name", "left_anti").select(rows.columns)

    def tables(self, database: str) -> list[str]:
        db = self.database(database)
        if not self.spark.catalog.databaseExists(db):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(db))
