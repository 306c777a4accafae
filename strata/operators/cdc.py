"""Change data capture into version history (SCD2) and current state (SCD1).

Rules, per key (keys compare exactly):

1. Rows with a NULL key or sequence are skipped.  A NULL delete predicate means "not a delete".
2. Of rows equal in key and sequence one survives: a delete if any, else the greatest payload
   (columns compared in order, NULL lowest).
3. Walking survivors by ascending sequence, starting not live: a non-delete is kept when the key is
   not live or its payload differs (NULL equals NULL) from the live payload; a delete is kept
   when the key is live.  Both decisions depend only on the previous survivor, so they are one
   ``lag`` over the key's sorted events -- no state machine, no Python.
4. A kept non-delete is a version: ``valid_from`` is its sequence, ``valid_to`` the next kept
   event's sequence (half-open), NULL while current.

No key is ever handled by one task alone.  Dedupe is a partial-aggregating ``max`` per
(key, sequence).  Each key's survivors are then cut into contiguous sequence chunks (one day for
timestamp sequences, ``chunk_width`` units otherwise): ``lag`` and ``lead`` run inside
(key, chunk) windows, and the events that cross a chunk boundary -- the previous chunk's last
survivor and the next chunk's first kept event -- come from small per-(key, chunk) tables.  A key
holding a third of all changes is therefore spread over as many tasks as it has chunks.  The
result does not depend on input order or duplication, so any batching converges to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

IS_DELETE = "_is_delete"
SEQ = "_seq"
PAYLOAD = "_payload"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"


@dataclass(frozen=True)
class CdcSpec:
    """Keys, sequence column, delete predicate (SQL), and columns left out of the target."""

    keys: tuple[str, ...]
    sequence_by: str
    apply_as_deletes: str | None = None
    except_columns: tuple[str, ...] = field(default_factory=tuple)
    scd_type: str = "2"
    chunk_width: int | None = None

    def chunk_of(self, seq: Column, data_type: T.DataType) -> Column:
        """Contiguous sequence chunk: days for timestamps and dates, ``chunk_width`` for numbers."""
        if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
            width = self.chunk_width or 86_400_000_000
            micros = F.unix_micros(seq.cast("timestamp"))
            return F.floor(micros / F.lit(width))
        if isinstance(data_type, T.DateType):
            return F.floor(F.datediff(seq, F.lit("1970-01-01").cast("date")) / F.lit(self.chunk_width or 1))
        if self.chunk_width and isinstance(data_type, T.NumericType):
            return F.floor(seq / F.lit(self.chunk_width))
        return F.lit(0)

    def payload_of(self, df: DataFrame) -> list[str]:
        """Payload columns: every column but the keys, the sequence and the except list."""
        skip = set(self.keys) | {self.sequence_by} | set(self.except_columns)
        return [c for c in df.columns if c not in skip and not c.startswith("_is_")]


def _delete_flag(spec: CdcSpec) -> Column:
    if not spec.apply_as_deletes:
        return F.lit(False)
    return F.coalesce(F.expr(spec.apply_as_deletes), F.lit(False))


def kept_events(df: DataFrame, spec: CdcSpec, payload: list[str] | None = None) -> DataFrame:
    """Kept change events per key: keys, ``_seq``, ``_is_delete``, ``_payload`` struct, ``_next``.

    ``_next`` is the sequence of the key's next kept event (NULL for the last one).
    """
    payload = payload if payload is not None else spec.payload_of(df)
    keys = list(spec.keys)
    events = (
        df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
                 & F.col(spec.sequence_by).isNotNull())
        .select(*[F.col(k) for k in keys],
                F.col(spec.sequence_by).alias(SEQ),
                F.struct(_delete_flag(spec).alias(IS_DELETE),
                         F.struct(*[F.col(c) for c in payload]).alias(PAYLOAD)).alias("_event"))
    )
    # One survivor per (key, sequence): a delete wins, then the greatest payload (NULL lowest).
    survivors = (events.groupBy(*keys, SEQ).agg(F.max("_event").alias("_event"))
                 .select(*keys, SEQ, F.col("_event")[IS_DELETE].alias(IS_DELETE),
                         F.col("_event")[PAYLOAD].alias(PAYLOAD)))
    survivors = survivors.withColumn("_chunk", spec.chunk_of(F.col(SEQ), df.schema[spec.sequence_by].dataType))
    part = [*keys, "_chunk"]
    in_chunk = Window.partitionBy(*part).orderBy(SEQ)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")

    # The previous survivor: inside the chunk, else the last survivor of the previous chunk.
    last = survivors.groupBy(*part).agg(
        F.max_by(F.struct(SEQ, IS_DELETE, PAYLOAD), F.col(SEQ)).alias("_last"))
    carry = last.select(*part, F.lag("_last").over(by_chunk).alias("_carry"))
    linked = (survivors
              .withColumn("_p_seq", F.lag(SEQ).over(in_chunk))
              .withColumn("_p_del", F.lag(IS_DELETE).over(in_chunk))
              .withColumn("_p_payload", F.lag(PAYLOAD).over(in_chunk))
              .join(carry, part, "left"))
    first_in_chunk = F.col("_p_seq").isNull()
    has_prev = ~first_in_chunk | F.col("_carry").isNotNull()
    prev_delete = F.when(first_in_chunk, F.col("_carry")[IS_DELETE]).otherwise(F.col("_p_del"))
    prev_payload = F.when(first_in_chunk, F.col("_carry")[PAYLOAD]).otherwise(F.col("_p_payload"))
    keep = F.when(F.col(IS_DELETE), has_prev & ~prev_delete).otherwise(
        ~has_prev | prev_delete | ~F.col(PAYLOAD).eqNullSafe(prev_payload))
    kept = linked.where(keep).select(*part, SEQ, IS_DELETE, PAYLOAD)

    # The next kept event: inside the chunk, else the first kept event of a later chunk.
    firsts = kept.groupBy(*part).agg(F.min(SEQ).alias("_first"))
    later = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select(*part, F.min("_first").over(later).alias("_later"))
    return (kept.withColumn("_next_in", F.lead(SEQ).over(in_chunk))
            .join(following, part, "left")
            .select(*keys, SEQ, IS_DELETE, PAYLOAD, F.coalesce("_next_in", "_later").alias("_next")))


def scd2_history(df: DataFrame, spec: CdcSpec, payload: list[str] | None = None) -> DataFrame:
    """One row per version: keys, payload columns, ``valid_from``, ``valid_to``."""
    payload = payload if payload is not None else spec.payload_of(df)
    return kept_events(df, spec, payload).where(~F.col(IS_DELETE)).select(
        *spec.keys, *[F.col(PAYLOAD)[c].alias(c) for c in payload],
        F.col(SEQ).alias(VALID_FROM), F.col("_next").alias(VALID_TO))


def scd1_current(df: DataFrame, spec: CdcSpec, payload: list[str] | None = None) -> DataFrame:
    """One row per live key with the payload of its last surviving event.

    The newest survivor is found by a ``max`` of ``(sequence, is-not-delete, payload)`` per key,
    which aggregates partially before the shuffle, so a hot key costs no single-task window.
    A delete ties ahead of a non-delete at the same sequence, as in the history.
    """
    payload = payload if payload is not None else spec.payload_of(df)
    keys = list(spec.keys)
    last = (
        df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
                 & F.col(spec.sequence_by).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(spec.sequence_by).alias("s"), _delete_flag(spec).alias("d"),
                            F.struct(*[F.col(c) for c in payload]).alias("p"))).alias("_last"))
    )
    return last.where(~F.col("_last.d")).select(*keys, *[F.col("_last.p")[c].alias(c) for c in payload])


def current_from_history(history: DataFrame, since: str | None = None) -> DataFrame:
    """Open versions of a history, without interval columns (``valid_from`` kept as ``since``)."""
    cur = history.where(F.col(VALID_TO).isNull()).drop(VALID_TO)
    if since:
        return cur.withColumnRenamed(VALID_FROM, since)
    return cur.drop(VALID_FROM)


def delete_summary(df: DataFrame, spec: CdcSpec) -> DataFrame:
    """Per key with a kept delete: last delete time, number of kept deletes, live at the end."""
    events = kept_events(df, spec)
    return (events.groupBy(*spec.keys)
            .agg(F.max(F.when(F.col(IS_DELETE), F.col(SEQ))).alias("deleted_at"),
                 F.count_if(F.col(IS_DELETE)).alias("closed_versions"),
                 F.max_by(~F.col(IS_DELETE), F.col(SEQ)).alias("live_now"))
            .where(F.col("closed_versions") > 0))


def replay_summary(df: DataFrame, spec: CdcSpec) -> DataFrame:
    """Per key with suppressed rows: input rows, versions, suppressed non-delete rows.

    Suppressed rows are re-sent unchanged rows, same-payload repeats and tie losers.
    """
    keys = list(spec.keys)
    valid = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
                     & F.col(spec.sequence_by).isNotNull())
    inputs = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~_delete_flag(spec)).alias("_non_deletes"))
    versions = (kept_events(df, spec).where(~F.col(IS_DELETE))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")))
    return (inputs.join(versions, keys, "left")
            .select(*keys, "input_rows",
                    F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                    (F.col("_non_deletes") - F.coalesce("versions", F.lit(0))).cast("bigint").alias("suppressed"))
            .where(F.col("suppressed") > 0))
