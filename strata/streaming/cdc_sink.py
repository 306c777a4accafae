"""A keyed version table maintained from a stream of changes, batch by batch.

Parquet has no MERGE, and the target alone is not enough state: a late change can fall between two events
that were collapsed into one version, or precede a delete.  So the table keeps every distinct change of each
key beside its target rows, and a batch

1. is stored as it came,
2. fetches the stored changes of its own keys and merges them with its own,
3. works out the target rows of these keys, and
4. writes both as a new generation, whose keys hide their rows in earlier ones.

Only rows of the batch's keys are shuffled and written.  Once the newer generations hold a good part of what
the last whole one does, all visible rows are written as a new whole one, so that the cost of rewriting stays
in proportion to the changes, and readers join few keys.

Merging a change again alters nothing, so retried batches, late files and any order of arrival converge to
the one-shot result.  A generation counts from the moment its list of keys is written, which comes last.
Folders are used in turn: those of a generation are written over long after it was replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cdc
from strata.sinks.lakehouse import Lakehouse

GENERATION = "_generation"
DELETE = "_delete"
# Folders in turn; at most half of them are in use at a time, so that readers can finish.
SLOTS = 64
# Newer generations are merged once they hold this part of the rows of the last whole one.
MERGED_FROM = 0.25


@dataclass(frozen=True)
class Generation:
    number: int
    whole: bool
    rows: int

    @property
    def slot(self) -> int:
        return self.number % SLOTS


class CdcTable:
    """SCD1 or SCD2 target ``database.table`` driven by :meth:`apply_batch`, laid out by ``cluster_by`` columns."""

    def __init__(self, lake: Lakehouse, database: str, table: str, spec: cdc.CdcSpec, payload: list[str],
                 cluster_by: list[str] | None = None):
        self.lake = lake
        self.database = database
        self.table = table
        self.spec = spec
        self.payload = payload
        self.cluster_by = list(cluster_by or [])
        self.path = lake.table_path(database, table) + "__versions"
        self._generations: list[Generation] | None = None

    # Generations ------------------------------------------------------------------------------
    def generations(self) -> list[Generation]:
        """The last whole generation and those after it."""
        if self._generations is None:
            try:
                marks = self.lake.spark.read.parquet(f"{self.path}/keys").where("_rows IS NOT NULL")
                found = sorted((r[GENERATION], r["_whole"], r["_rows"]) for r in marks.collect())
            except AnalysisException:
                found = []
            start = max((n for n, whole, _ in found if whole), default=0)
            self._generations = [Generation(*g) for g in found if g[0] >= start]
        return self._generations

    def _write(self, rows: DataFrame, kind: str, slot: int) -> DataFrame:
        path = f"{self.path}/{kind}/slot={slot}"
        rows.write.mode("overwrite").parquet(path)
        return self.lake.spark.read.parquet(path)

    def _add(self, changes: DataFrame, keys: DataFrame | None, versions: DataFrame | None = None) -> None:
        """Write a generation: all changes of ``keys`` and their target rows; no keys stand for the whole table."""
        number = self.generations()[-1].number + 1 if self.generations() else 1
        stored = self._write(changes.withColumn(GENERATION, F.lit(number)), "changes", number % SLOTS)
        new = Generation(number, keys is None, stored.count())
        versions = self._result(stored) if versions is None else versions
        self._write(self._laid_out(versions).withColumn(GENERATION, F.lit(number)), "versions", new.slot)
        mark = self.lake.spark.range(1).select(*[F.lit(None).cast(stored.schema[k].dataType).alias(k) for k in self.spec.keys],
                                               F.lit(new.whole).alias("_whole"), F.lit(new.rows).cast("long").alias("_rows"))
        if keys is not None:
            mark = mark.unionByName(keys.select(*self.spec.keys, F.lit(False).alias("_whole"), F.lit(None).cast("long").alias("_rows")))
        self._write(mark.withColumn(GENERATION, F.lit(number)), "keys", new.slot)
        self._generations = [new] if new.whole else [*self.generations(), new]

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Rows in range-split files, sorted by the cluster columns, so that a file holds each value in one run."""
        if not self.cluster_by:
            return rows.hint("rebalance")
        columns = [F.col(f"`{c}`") for c in self.cluster_by]
        return rows.repartitionByRange(*columns, *[F.col(f"`{k}`") for k in self.spec.keys]).sortWithinPartitions(*columns)

    def _merge_if_due(self) -> None:
        whole, *newer = self.generations()
        if len(newer) >= SLOTS // 2 - 1 or sum(g.rows for g in newer) > MERGED_FROM * whole.rows:
            self._add(self._known_changes(), None, self.read())

    # Changes ----------------------------------------------------------------------------------
    def _change_columns(self) -> list[str]:
        needed = [*self.spec.keys, self.spec.sequence_by]
        return [*needed, *(c for c in self.payload if c not in needed)]

    def _changes(self, rows: DataFrame) -> DataFrame:
        """Changes with a key and a sequence, as they are stored: with the delete predicate worked out."""
        given = " AND ".join(f"`{c}` IS NOT NULL" for c in (*self.spec.keys, self.spec.sequence_by))
        flag = F.coalesce(F.expr(self.spec.apply_as_deletes), F.lit(False)) if self.spec.apply_as_deletes else F.lit(False)
        return rows.where(given).select(*self._change_columns(), flag.alias(DELETE))

    def _known_changes(self) -> DataFrame:
        return self.lake.spark.sql(self._select("changes", [*self._change_columns(), DELETE]))

    def _result(self, changes: DataFrame) -> DataFrame:
        spec = replace(self.spec, apply_as_deletes=DELETE)
        return (cdc.scd1_current if spec.scd_type == "1" else cdc.scd2_history)(changes, spec, self.payload)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of changes; applying it again changes nothing."""
        slot = (self.generations()[-1].number + 1 if self.generations() else 1) % SLOTS
        # Stored first: the stream's rows are then read once, and planned in the caller's session.
        new = self._write(self._changes(batch), "batches", slot)
        if not self.generations():
            self._add(new.distinct(), None)
        elif not new.isEmpty():
            keys = new.select(*self.spec.keys).distinct()
            known = self._known_changes().join(keys, list(self.spec.keys), "left_semi")
            self._add(known.unionByName(new).distinct(), keys)
            self._merge_if_due()

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Forget all changes of ``keys`` and take those in ``rows`` instead, such as what is left after a retraction."""
        keys = keys.select(*self.spec.keys).distinct()
        self._add(self._changes(rows).join(keys, list(self.spec.keys), "left_semi").distinct(), keys)
        self._merge_if_due()

    def restate(self, rows: DataFrame) -> None:
        """Forget all changes and take those in ``rows`` instead."""
        self._add(self._changes(rows).distinct(), None)

    def create_if_missing(self, schema: T.StructType) -> None:
        """An empty table, if no batch of changes (of this schema) has arrived yet."""
        if not self.generations():
            self.restate(self.lake.spark.createDataFrame([], schema))

    # Reading ----------------------------------------------------------------------------------
    def _select(self, kind: str, columns: list[str], lineage: str = "") -> str:
        """SQL for rows of ``kind`` that no later generation replaces."""
        slots = ", ".join(str(g.slot) for g in self.generations())
        rows = f"(SELECT *{lineage} FROM parquet.`{self.path}/{kind}` WHERE slot IN ({slots})) AS r"
        chosen = ", ".join(f"r.`{c}`" for c in columns)
        if len(self.generations()) == 1:
            return f"SELECT {chosen} FROM {rows}"
        keys = ", ".join(f"`{k}`" for k in self.spec.keys)
        same = " AND ".join(f"r.`{k}` = k.`{k}`" for k in self.spec.keys)
        later = (f"(SELECT {keys}, max({GENERATION}) AS latest FROM parquet.`{self.path}/keys` "
                 f"WHERE slot IN ({slots}) AND _rows IS NULL GROUP BY {keys}) AS k")
        return f"SELECT {chosen} FROM {rows} LEFT ANTI JOIN {later} ON {same} AND r.{GENERATION} < k.latest"

    def _columns(self) -> list[str]:
        intervals = [] if self.spec.scd_type == "1" else [cdc.VALID_FROM, cdc.VALID_TO]
        return [*self.spec.keys, *self.payload, *intervals]

    def read(self) -> DataFrame:
        """The target rows."""
        return self.lake.spark.sql(self._select("versions", self._columns()))

    def stored_rows(self) -> DataFrame:
        """The target rows with the ``file`` that holds each and its ``position`` there."""
        lineage = ", _metadata.file_path AS file, _metadata.row_index AS position"
        return self.lake.spark.sql(self._select("versions", [*self._columns(), "file", "position"], lineage))

    def register_view(self) -> str:
        """Register ``database.table`` as a catalog view over the target rows, with its cluster columns recorded."""
        self.lake.ensure_database(self.database)
        name = self.lake.name(self.database, self.table)
        self.lake.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._select('versions', self._columns())}")
        if self.cluster_by:
            self.lake.record_cluster_columns(self.database, self.table, self.cluster_by)
        return name
