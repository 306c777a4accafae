import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import feeds
from strata.functions.rescue import apply_schema
from strata.functions.typing import parse_schema, typed
from strata.sources.raw import json_raw


def values(spark, texts, dtype):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    return [r[0] for r in df.select(typed(F.col("raw"), dtype)).collect()]


def test_schema_with_uneven_spacing_and_bare_decimal(spark):
    s = parse_schema("a: string,b: int,  c: decimal, d: decimal(12,2)")
    assert [f.name for f in s.fields] == ["a", "b", "c", "d"]
    assert s["c"].dataType == T.DecimalType(10, 0)
    assert feeds.field_names(feeds.ORDERS_DDL) == [f.name for f in feeds.orders_schema().fields]


def test_integer_text(spark):
    got = values(spark, ["12", " 7 ", "+5", "-3", "12.0", "1e3", "4O", "", "99999999999", None], T.IntegerType())
    assert got == [12, 7, 5, -3, None, None, None, None, None, None]


def test_decimal_text_rounds_half_up(spark):
    got = values(spark, ["37.145", "-0.005", "54", "12,50", "1.2.3", "$15.00", "1e3", "", "12345678901.5"],
                 T.DecimalType(12, 2))
    assert got == [Decimal("37.15"), Decimal("-0.01"), Decimal("54.00"), None, None, None, None, None, None]
    assert values(spark, ["12.5"], T.DecimalType(10, 0)) == [Decimal("13")]


def test_dates_and_timestamps(spark):
    assert values(spark, ["2024-02-29", "2025-02-30", "31/12/2025", "soon", "", "2020"], T.DateType()) == [
        date(2024, 2, 29), None, None, None, None, None]
    got = values(spark, ["2024-01-01T02:39:31.454Z", "2024-01-02 15:05:50", "2025-02-30T10:00:00Z",
                         "unknown", "n/a", ""], T.TimestampType())
    assert got == [datetime(2024, 1, 1, 2, 39, 31, 454000), datetime(2024, 1, 2, 15, 5, 50), None, None, None, None]


def test_rescue_of_json_lines(spark):
    schema = parse_schema("id: string, n: int, amount: decimal(12,2), at: timestamp")
    # Made-up lines for the test: clean, misfit values, unknown fields, a broken line.
    lines = [
        '{"id":"a","n":1,"amount":12.345,"at":"2024-01-01T00:00:00Z"}',
        '{"id":"b","n":"x","amount":"12,50","at":""}',
        '{"id":"c","zeta":true,"alpha":{"k":1},"n":null}',
        '{"id":"d","n":',
        '{"id":"e","id":"f"}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    out = apply_schema(json_raw(df, "line", schema, []), schema).collect()
    assert out[0]["amount"] == Decimal("12.35") and out[0]["_rescued_data"] is None
    assert json.loads(out[1]["_rescued_data"]) == {"amount": "12,50", "at": "", "n": "x"}
    assert out[1]["_rescued_data"] == '{"amount":"12,50","at":"","n":"x"}'
    assert out[2]["_rescued_data"] == '{"alpha":"{\\"k\\":1}","zeta":"true"}'
    assert out[2]["n"] is None
    assert json.loads(out[3]["_rescued_data"]) == {"_corrupt_record": '{"id":"d","n":'}
    assert out[3]["id"] is None
    # Duplicate keys make the line unparseable.
    assert "_corrupt_record" in out[4]["_rescued_data"]


def test_json_values_are_kept_as_landed(spark):
    """Numbers keep their digits, strings of unknown fields their quotes; files and record tables agree."""
    extra = {"channel": '"app"', "tip": "1.50", "big": "99999999999.50", "e": "1e3", "neg": "-0.10", "flag": "true",
             "nested": '{"a":[1.0,"2.0",{"b":"-3 \\"x\\" 4"}]}', "text": '"a: 5, \\\\"', "empty": '""'}
    text = "{" + ", ".join(f'"{k}" : {v}' for k, v in extra.items()) + ', "gone": null}'
    line = '{"order_id": 12.50, "order_amount": 1e3, ' + text[1:]
    out = apply_schema(json_raw(spark.createDataFrame([(line,)], "line string"), "line", feeds.orders_schema(), []), feeds.orders_schema()).first()
    assert (out.order_id, out.order_amount) == ("12.50", None)
    assert json.loads(out._rescued_data) == {**extra, "order_amount": "1e3"}
    record = spark.createDataFrame([(1, "12.50", "1e3", text)], "file_id long, order_id string, order_amount string, extra_fields string")
    record = record.select("*", *[F.lit(None).cast("string").alias(c) for c in [*feeds.ORDER_COLUMNS, "raw_line"] if c not in record.columns])
    assert feeds.typed_orders(record).first()._rescued_data == out._rescued_data


def test_only_json_objects_are_parsed_and_long_ones_too(spark):
    many = '{"a":"' + "\\\\n" * 50_000 + '","b":[' + '"x",' * 50_000 + "7]}"
    lines = ['{"a":01}', '{"a":1.}', '{"a":-}', '{"a":1}{"b":2}', "5", many]
    out = json_raw(spark.createDataFrame([(x,) for x in lines], "line string"), "line", parse_schema("a: string"), []).collect()
    assert [r["_corrupt"] is None for r in out] == [False] * 5 + [True]
    assert out[5]["_extra"]["b"].endswith('"x",7]')


def test_typed_orders_from_records_match_schema(spark):
    rows = [(1, "ORD_1", "CUST_1", "2024-01-05", "10.005", "pending", "card", "", "2024-01-05T01:02:03Z",
             '{"coupon":"X"}', None),
            (1, None, None, None, None, None, None, None, None, None, '{"order_id":"ORD_2","cu')]
    rec = spark.createDataFrame(rows, "file_id bigint, order_id string, customer_id string, order_date string, "
                                      "order_amount string, order_status string, payment_method string, "
                                      "shipping_address string, updated_at string, extra_fields string, "
                                      "raw_line string")
    out = feeds.typed_orders(rec).collect()
    assert out[0]["order_amount"] == Decimal("10.01")
    assert out[0]["shipping_address"] == ""  # empty text is present for strings
    assert out[0]["_rescued_data"] == '{"coupon":"\\"X\\""}'
    assert out[1]["_rescued_data"] == json.dumps({"_corrupt_record": '{"order_id":"ORD_2","cu'}, separators=(",", ":"))
