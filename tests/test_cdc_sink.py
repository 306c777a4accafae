"""The change-capture table batch by batch; all rows are made up for the test."""

import random

import pyarrow.parquet as pq
import pytest

from strata.operators import cdc
from strata.sinks.lakehouse import Lakehouse
from strata.streaming import cdc_sink
from strata.streaming.cdc_sink import CdcTable

SPEC = cdc.CdcSpec(keys=("id",), sequence_by="seq", apply_as_deletes="state = 'D'", scd_type="1")
HISTORY = cdc.CdcSpec(keys=("id",), sequence_by="seq", apply_as_deletes="state = 'D'")
ROWS = "id string, seq long, state string, value string"


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_empty_and_retried_batches_change_nothing(spark, tmp_path):
    table = CdcTable(Lakehouse(spark, str(tmp_path)), "made_up", "current", SPEC, ["value"])
    table.apply_batch(spark.createDataFrame([], ROWS), 0)
    first = spark.createDataFrame([("a", 2, "U", "new"), ("b", 1, "I", "x"), (None, 1, "I", "no key")], ROWS)
    late = spark.createDataFrame([("a", 1, "I", "old"), ("b", 3, "D", None)], ROWS)
    for batch_id, batch in ((1, first), (2, late), (2, late)):
        table.apply_batch(batch, batch_id)
    table.apply_batch(spark.createDataFrame([], ROWS), 3)
    assert [tuple(r) for r in table.read().collect()] == [("a", "new")]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batching_gives_the_one_shot_history(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(cdc_sink, "SLOTS", 6)
    draw = random.Random(seed)
    changes = [(f"k{draw.randrange(30)}", draw.randrange(8), draw.choice("IUUD"), draw.choice("xyz")) for _ in range(200)]
    lake = Lakehouse(spark, str(tmp_path), catalog=f"batched{seed}")
    sizes = [150, 2, 3, 1, 2, 20, 2, 1, 3, 16]
    for number, size in enumerate(sizes):
        # A new object each time, as in a new run: all state is read back from the files.
        table = CdcTable(lake, "refined", "items", HISTORY, ["value"], ["value"])
        start = sum(sizes[:number])
        table.apply_batch(spark.createDataFrame(changes[start: start + size], ROWS), number)
        assert len(table.generations()) <= 3
    one_shot = rows(cdc.scd2_history(spark.createDataFrame(changes, ROWS), HISTORY, ["value"]))
    assert rows(table.read()) == one_shot
    table.register_view()
    assert rows(spark.table(lake.name("refined", "items"))) == one_shot
    assert lake.cluster_columns("refined", "items") == ["value"]


def test_a_small_batch_writes_only_its_own_keys(spark, tmp_path):
    table = CdcTable(Lakehouse(spark, str(tmp_path)), "made_up", "big", HISTORY, ["value"])
    table.apply_batch(spark.createDataFrame([(f"k{k}", 1, "I", "x") for k in range(500)], ROWS), 0)
    table.apply_batch(spark.createDataFrame([("k7", 2, "U", "y")], ROWS), 1)
    first, second = table.generations()
    assert (first.rows, second.rows) == (500, 2)
    assert pq.read_table(f"{table.path}/versions/slot={second.slot}")["id"].to_pylist() == ["k7", "k7"]
    assert table.read().count() == 501


def test_replaced_keys_forget_their_changes(spark, tmp_path):
    table = CdcTable(Lakehouse(spark, str(tmp_path)), "made_up", "retracted", HISTORY, ["value"])
    kept = [("a", 1, "I", "x"), ("a", 3, "U", "x"), ("b", 1, "I", "x")]
    table.apply_batch(spark.createDataFrame([*kept, ("a", 2, "U", "wrong"), ("b", 2, "D", None), ("c", 1, "I", "wrong")], ROWS), 0)
    left = spark.createDataFrame(kept, ROWS)
    for _ in range(2):
        table.replace_keys(spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), left)
        assert rows(table.read()) == rows(cdc.scd2_history(left, HISTORY, ["value"]))
    table.restate(left.where("id = 'b'"))
    assert rows(table.read()) == rows(cdc.scd2_history(left.where("id = 'b'"), HISTORY, ["value"]))


def test_files_hold_each_cluster_value_in_one_run(spark, tmp_path):
    table = CdcTable(Lakehouse(spark, str(tmp_path)), "made_up", "laid_out", HISTORY, ["value"], ["value"])
    table.apply_batch(spark.createDataFrame([(f"k{k}", 1, "I", f"v{k * 7 % 5}") for k in range(400)], ROWS), 0)
    table.apply_batch(spark.createDataFrame([("k1", 2, "U", "v0"), ("k2", 2, "D", "v0")], ROWS), 1)
    stored = sorted((r.file, r.position, r.value) for r in table.stored_rows().collect())
    runs = [(f, v) for k, (f, _, v) in enumerate(stored) if not k or stored[k - 1][::2] != (f, v)]
    assert len(stored) == 401 and len(runs) == len(set(runs))
