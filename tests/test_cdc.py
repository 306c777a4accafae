import random
from itertools import groupby

from pyspark.sql import functions as F

from strata.operators import cdc
from strata.sinks.lakehouse import Lakehouse
from strata.streaming.cdc_sink import CdcTable

SPEC = cdc.CdcSpec(keys=("id",), sequence_by="seq", apply_as_deletes="state = 'D'", except_columns=("state",))
SCHEMA = "id string, seq int, v string, state string"


def brute_force_history(rows):
    """Reference SCD2 written as the plain per-key walk over sorted, de-tied events."""
    out = []
    valid = [r for r in rows if r[0] is not None and r[1] is not None]
    valid.sort(key=lambda r: (r[0], r[1]))
    for key, events in groupby(valid, key=lambda r: r[0]):
        survivors = []
        for seq, tied in groupby(list(events), key=lambda r: r[1]):
            tied = list(tied)
            deletes = [r for r in tied if r[3] == "D"]
            if deletes:
                survivors.append((seq, True, None))
            else:
                # Greatest payload, NULL lowest.
                best = max(tied, key=lambda r: (r[2] is not None, r[2] or ""))
                survivors.append((seq, False, best[2]))
        live, payload, kept = False, None, []
        for seq, is_delete, v in survivors:
            if is_delete:
                if live:
                    kept.append((seq, True, None))
                live = False
            else:
                if not live or v != payload:
                    kept.append((seq, False, v))
                live, payload = True, v
        for i, (seq, is_delete, v) in enumerate(kept):
            if not is_delete:
                nxt = kept[i + 1][0] if i + 1 < len(kept) else None
                out.append((key, v, seq, nxt))
    return sorted(out, key=str)


def history(spark, rows, spec=SPEC):
    df = spark.createDataFrame(rows, SCHEMA)
    got = cdc.scd2_history(df, spec, ["v"]).collect()
    return sorted(((r.id, r.v, r.valid_from, r.valid_to) for r in got), key=str)


# The golden case: batch 1 then batch 2 per key (seq:value, seq:delete).
BATCH1 = [("a", 1, "x", "A"), ("a", 5, "y", "A"), ("b", 1, "x", "A"), ("b", 4, None, "D"),
          ("c", 1, "x", "A"), ("c", 5, "x", "A"), ("d", 2, None, "D"), ("e", 1, "x", "A"), ("e", 2, None, "D")]
BATCH2 = [("a", 1, "x", "A"), ("b", 2, "z", "A"), ("c", 3, None, "A"), ("e", 3, "x", "A")]
GOLDEN = sorted([("a", "x", 1, 5), ("a", "y", 5, None), ("b", "x", 1, 2), ("b", "z", 2, 4),
                 ("c", "x", 1, 3), ("c", None, 3, 5), ("c", "x", 5, None), ("e", "x", 1, 2), ("e", "x", 3, None)],
                key=str)


def test_golden_history_and_current_state(spark):
    assert history(spark, BATCH1 + BATCH2) == GOLDEN
    for width in (1, 2):
        chunked = cdc.CdcSpec(SPEC.keys, SPEC.sequence_by, SPEC.apply_as_deletes, SPEC.except_columns,
                              chunk_width=width)
        assert history(spark, BATCH1 + BATCH2, chunked) == GOLDEN
    current = cdc.scd1_current(spark.createDataFrame(BATCH1 + BATCH2, SCHEMA), SPEC, ["v"]).collect()
    assert sorted((r.id, r.v) for r in current) == [("a", "y"), ("c", "x"), ("e", "x")]


def test_history_matches_brute_force_on_random_feeds(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        key = rng.choice(["k1", "k2", "k3", "k4", None, "k1 ", "K1"])
        seq = rng.choice([None] + list(range(1, 25)))
        state = rng.choice(["A", "A", "A", "D", "d", None])
        v = rng.choice(["p", "q", None])
        rows.append((key, seq, v, state))
    rows += rows[:50]  # repeated rows
    expected = brute_force_history(rows)
    assert history(spark, rows) == expected
    # Small chunks cut every key's events into many pieces; the result must not change.
    for width in (1, 3, 7):
        chunked = cdc.CdcSpec(SPEC.keys, SPEC.sequence_by, SPEC.apply_as_deletes, SPEC.except_columns,
                              chunk_width=width)
        assert history(spark, rows, chunked) == expected


def test_intervals_never_overlap_and_open_rows_equal_current(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.randint(1, 30), rng.choice("xyz"), rng.choice("AAD")) for _ in range(300)]
    got = history(spark, rows)
    for key, versions in groupby(got, key=lambda r: r[0]):
        spans = sorted((r[2], r[3]) for r in versions)
        for (f1, t1), (f2, _) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2
    open_rows = sorted((r[0], r[1]) for r in got if r[3] is None)
    current = cdc.scd1_current(spark.createDataFrame(rows, SCHEMA), SPEC, ["v"]).collect()
    assert sorted((r.id, r.v) for r in current) == open_rows


def test_incremental_table_converges_in_any_batch_order_and_on_retry(spark, scratch):
    for order, label in (((BATCH1, BATCH2), "fwd"), ((BATCH2, BATCH1), "rev")):
        lake = Lakehouse(spark, f"{scratch}/{label}", catalog=label)
        table = CdcTable(lake, "refined", "items", SPEC, ["v"])
        for batch_id, batch in enumerate(order):
            table.apply_batch(spark.createDataFrame(batch, SCHEMA), batch_id)
        table.apply_batch(spark.createDataFrame(order[-1], SCHEMA), len(order) - 1)  # a retried batch
        got = sorted(((r.id, r.v, r.valid_from, r.valid_to) for r in table.read().collect()), key=str)
        assert got == GOLDEN


def test_scd1_table_drops_deleted_keys_even_when_a_bucket_empties(spark, scratch):
    spec = cdc.CdcSpec(("id",), "seq", "state = 'D'", ("state",), scd_type="1")
    lake = Lakehouse(spark, scratch, catalog="s1")
    table = CdcTable(lake, "refined", "current", spec, ["v"])
    table.apply_batch(spark.createDataFrame([("a", 1, "x", "A"), ("b", 1, "y", "A")], SCHEMA), 0)
    table.apply_batch(spark.createDataFrame([("a", 2, None, "D"), ("b", 2, None, "D")], SCHEMA), 1)
    assert table.read().count() == 0
    table.register_view()
    assert spark.table(lake.name("refined", "current")).count() == 0


def test_delete_and_replay_summaries(spark):
    rows = BATCH1 + BATCH2
    df = spark.createDataFrame(rows, SCHEMA)
    deletes = {r.id: (r.deleted_at, r.closed_versions, r.live_now) for r in cdc.delete_summary(df, SPEC).collect()}
    assert deletes == {"b": (4, 1, False), "e": (2, 1, True)}
    replays = {r.id: (r.input_rows, r.versions, r.suppressed) for r in cdc.replay_summary(df, SPEC).collect()}
    assert replays == {"a": (3, 2, 1)}
