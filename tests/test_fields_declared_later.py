"""Fields that a flow declares after its first load.  All landing lines are made up for the tests."""

import json
import os

import pytest

from strata.functions.rescue import recover_fields
from strata.functions.typing import parse_schema
from strata.sources.landing import read_json_lines

NARROW = "id: string, at: date"
WIDE = NARROW + ", code: string, gift: boolean, grp: int, price: decimal(6,2)"
LINES = ['{"id":"1","at":"2024-01-01"}', '{"id":"2","at":"x","code":"a\\"b\\u00e9\\\\","other":"y"}',
         '{"id":"3","code":"","gift":true,"grp":7,"price":1.50}', '{"id":"4","code":null,"gift":"yes","grp":"8","price":1e3}',
         '{"id":"5","code":{"k":[1.0,"z"]},"gift":1,"grp":2.5,"price":"12345"}', '{"id":"6","code":12.0,"gift":"false","grp":"\\"9\\""}',
         '{"id":"7","code":', '{"id":"8","code":"\\"q\\""}', '{"id":"8","code":"\\"q\\""}', '{"id":"9","code":true,"grp":" 4 "}']
FIELDS = ["id", "at", "_rescued_data", "code", "gift", "grp", "price"]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_recovered_rows_equal_those_typed_by_all_fields_at_once(spark, tmp_path):
    write(f"{tmp_path}/in/a.json", "\n".join(LINES))
    narrow, wide = (read_json_lines(spark, f"{tmp_path}/in", parse_schema(ddl), stream=False) for ddl in (NARROW, WIDE))
    later = parse_schema(WIDE).fields[2:]
    expected = rows(wide, *FIELDS)
    got = recover_fields(narrow, later)
    assert rows(got, *FIELDS) == expected
    one_by_one = narrow
    for field in later:
        one_by_one = recover_fields(one_by_one, [field])
    assert rows(one_by_one, *FIELDS) == expected
    by_id = {r.id: r for r in got.collect()}
    assert by_id["2"].code == 'a"bé\\' and json.loads(by_id["2"]._rescued_data) == {"at": "x", "other": '"y"'}
    assert (by_id["3"].gift, by_id["3"].grp, by_id["3"]._rescued_data) == (True, 7, None)
    assert json.loads(by_id["4"]._rescued_data) == {"gift": "yes", "price": "1e3"}


def flow(root, schema, kind="json"):
    return write(f"{root}/config/flow.json", json.dumps({
        "data_flow_id": "1", "data_flow_group": "G", "source_format": "cloudFiles",
        "source_details": {"source_schema_path": write(f"{root}/config/orders.ddl", schema), "source_path_prod": "/in"},
        "bronze_reader_options": {"cloudFiles.format": kind, "cloudFiles.rescuedDataColumn": "_rescued_data", "header": "true"},
        "bronze_database_prod": "raw", "bronze_table": "orders", "bronze_cluster_by": ["id"],
        "silver_database_prod": "refined"}))
