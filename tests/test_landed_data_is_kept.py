"""Loads over made-up landing files: nothing that landed is skipped, shifted or dropped."""

import os
import time

import pyarrow.parquet as pq
import pytest

from strata import feeds
from strata.functions.typing import parse_schema
from strata.sinks.lakehouse import Lakehouse
from strata.sources.landing import FILE, read_headed_csv, read_json_lines
from strata.streaming import flows


EARLY = '{"b":"\\"early\\""}'


def write(path, text, days_old=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def load(spark, lake, folder, ddl, cluster_by=None):
    rows = read_json_lines(spark, folder, parse_schema(ddl)).drop(FILE)
    lake.create_table("kept", "t", rows.schema, cluster_by=cluster_by)
    flows.run_append(flows.cluster_layout(rows, cluster_by), lake, "kept", "t")
    return lake.read("kept", "t")


def test_old_files_and_new_columns_reach_the_table(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake", "a")
    write(f"{scratch}/in/1.json", '{"a": "x", "b": "early"}\n')
    assert [tuple(r) for r in load(spark, lake, f"{scratch}/in", "a: string").collect()] == [("x", EARLY)]
    write(f"{scratch}/in/2.json", '{"a": "y", "b": "late"}\n', days_old=400)
    got = load(spark, lake, f"{scratch}/in", "a: string, b: string").select("a", "b", "_rescued_data").collect()
    assert sorted(map(tuple, got)) == [("x", None, EARLY), ("y", "late", None)]
    with pytest.raises(ValueError, match="another type"):
        load(spark, lake, f"{scratch}/in", "a: int")


def test_each_file_holds_a_cluster_value_in_one_run(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake", "b")
    write(f"{scratch}/in/1.json", "".join(f'{{"a": "v{k * 7 % 5}", "b": "{k}"}}\n' for k in range(500)))
    table = load(spark, lake, f"{scratch}/in", "a: string, b: string", ["a"])
    assert table.count() == 500
    for file in table.inputFiles():
        values = pq.read_table(file.removeprefix("file:"))["a"].to_pylist()
        assert 1 + sum(x != y for x, y in zip(values, values[1:])) == len(set(values))


def test_json_lines_are_one_object_or_kept_whole(spark, scratch):
    whole = ['{"order_id":"A5"} junk', '{"order_id":"A5"}{"order_id":"A6"}', '{"order_id":"A5"},{"order_id":"A6"}', '[1]', '{"order_id":']
    write(f"{scratch}/j/1.json", "\n".join([*whole, '{"order_id":"A7","x":null}', ' {"order_id":"A8","x":[1, 2]} ']) + "\n")
    rows = read_json_lines(spark, f"{scratch}/j", feeds.orders_schema(), stream=False).collect()
    assert [r.order_id for r in rows] == [None] * 5 + ["A7", "A8"]
    assert all("_corrupt_record" in r._rescued_data for r in rows[:5])
    assert [r._rescued_data for r in rows[5:]] == [None, '{"x":"[1,2]"}']


def test_csv_lines_with_broken_quotes_are_kept_whole(spark, scratch):
    header = "customer_id,first_name,last_name,email,phone,age,country,updated_timestamp,state"
    write(f"{scratch}/c/1.csv", header + '\nC1,5" pipe,L,,,,,,I\nC2,"open\nrest",L,,,,,,I\nC3,"a ""b"", c",L,,,,,,I\n')
    rows = read_headed_csv(spark, f"{scratch}/c", feeds.customers_schema(), stream=False).collect()
    assert [(r.customer_id, r.first_name) for r in rows] == [(None, None)] * 3 + [("C3", 'a "b", c')]
    assert all("_corrupt_record" in r._rescued_data for r in rows[:3]) and rows[3]._rescued_data is None
