"""Incremental flows: run a stream over what is available, then stop.

Every flow has a durable checkpoint per target table, so a later run takes only input the earlier
runs did not commit, a run with nothing new adds nothing, and a run stopped part-way resumes from
its last committed batch.  File sinks commit each batch atomically through their metadata log, so
no partial batch is ever visible and a retried batch is never appended twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sinks.lakehouse import Lakehouse


OPERATION_CHECK = "spark.sql.streaming.unsupportedOperationCheck"


@dataclass
class FlowResult:
    """What one run of a flow did: batches, input rows and summed observed metrics.

    ``input_rows`` sums the progress's ``numInputRows``, which counts the rows read by every job of
    a batch; a range layout's sampling job reads them too.  Row counts of a flow are therefore
    taken from observed metrics, which are placed to count each row once.
    """

    table: str
    batches: int = 0
    input_rows: int = 0
    metrics: dict = field(default_factory=dict)


def cluster_layout(df: DataFrame, cluster_by: list[str] | None, partitions: int | None = None) -> DataFrame:
    """Range-partition rows by the cluster columns so each written file covers a narrow range.

    A hash of the whole row breaks ties inside a value, so a value holding a third of the rows
    is spread over many files instead of one task.  Rows are sorted within each file; a sort within
    partitions keeps no state, so it also serves streams (see :func:`start_append`).
    """
    if not cluster_by:
        return df
    spark = df.sparkSession
    if df.isStreaming:
        check_append(df)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    columns = [F.col(f"`{c}`") for c in cluster_by]
    return df.repartitionByRange(n, *columns, tie).sortWithinPartitions(*columns)


def check_append(df: DataFrame) -> None:
    """Have Spark refuse a stream that can't be appended row by row, such as one that ranks rows per key."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.streaming.OutputMode.Append()
    jvm.org.apache.spark.sql.catalyst.analysis.UnsupportedOperationChecker.checkForStreaming(
        df._jdf.queryExecution().analyzed(), mode)


def start_append(df: DataFrame, lake: Lakehouse, database: str, table: str, flow: str = "main",
                 available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start appending a stream to an existing table through the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", lake.checkpoint(database, table, flow)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    target = f"{lake.database(database)}.{lake.stored(database, table)}"
    if not lake.cluster_columns(database, table):
        return writer.toTable(target)
    # Spark refuses every sort of a stream unless told not to check.  The layout's sort stays within a partition,
    # and the plan below it was checked when it was added.
    conf = df.sparkSession.conf
    checked = conf.get(OPERATION_CHECK)
    conf.set(OPERATION_CHECK, "false")
    try:
        return writer.toTable(target)
    finally:
        conf.set(OPERATION_CHECK, checked)


def summarize(query: StreamingQuery, table: str) -> FlowResult:
    """Batches, input rows and observed metrics summed over a finished query's progress."""
    result = FlowResult(table)
    for p in query.recentProgress:
        if p.numInputRows == 0 and not p.observedMetrics:
            continue
        result.batches += 1
        result.input_rows += int(p.numInputRows)
        for name, row in (p.observedMetrics or {}).items():
            acc = result.metrics.setdefault(name, {})
            for k, v in row.asDict().items():
                acc[k] = acc.get(k, 0) + (v or 0)
    return result


def run_append(df: DataFrame, lake: Lakehouse, database: str, table: str, flow: str = "main",
               partition_by: list[str] | None = None) -> FlowResult:
    """Append everything available to the table, wait for it, and report the run."""
    query = start_append(df, lake, database, table, flow, True, partition_by)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return summarize(query, table)


def run_foreach_batch(df: DataFrame, handler, checkpoint: str, name: str) -> FlowResult:
    """Feed every available micro-batch to ``handler(batch_df, batch_id)`` and wait.

    ``handler`` must be idempotent per batch id: a batch may be retried after a failure.
    """
    query = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return summarize(query, name)


def stop_after_commits(query: StreamingQuery, commits: int, timeout_s: float = 300.0) -> int:
    """Stop a running query once at least ``commits`` batches have committed; return the count."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = sum(1 for p in query.recentProgress if p.numInputRows > 0)
        if done >= commits or not query.isActive:
            query.stop()
            return done
        time.sleep(0.05)
    query.stop()
    raise TimeoutError(f"no {commits} committed batches within {timeout_s}s")


def ensure_spark_streaming_defaults(spark: SparkSession) -> None:
    """Keep enough progress history to sum metrics over long availableNow runs."""
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "100000")
