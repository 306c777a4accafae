import os

from strata import feeds
from strata.sources.landing import FILE, read_headed_csv, read_json_lines


def write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


def test_csv_binds_cells_by_header_and_rescues(spark, scratch):
    header = "customer_id,first_name,last_name,email,phone,age,country,updated_timestamp,state"
    swapped = "customer_id,last_name,first_name,email,phone,age,country,updated_timestamp,state"
    # Made-up customers for the test.
    write(f"{scratch}/c/2024/01/01/a.csv", header + "\n"
          'C1,Ann,"Lee, Jr",ann@x.org,555,41,Spain,2024-01-01T00:00:00Z,I\n'
          "C2,Bo,Ng,,555,4O,,2024-01-01 10:00:00,U\n"
          "C3,Cy,Do,cy@x.org,555,30,Peru,2024-01-01T00:00:00Z,I,,overflow\n")
    write(f"{scratch}/c/2024/01/02/b.csv", swapped + "\nC4,Last,First,f@x.org,555,20,Chile,unknown,D\n")
    df = read_headed_csv(spark, f"{scratch}/c", feeds.customers_schema(), stream=False)
    rows = {r["customer_id"]: r for r in df.withColumn("file_name", df[FILE]["file_name"]).collect()}
    assert rows["C1"]["last_name"] == "Lee, Jr" and rows["C1"]["_rescued_data"] is None
    assert rows["C2"]["email"] is None and rows["C2"]["country"] is None
    assert rows["C2"]["_rescued_data"] == '{"age":"4O"}'
    assert rows["C3"]["_rescued_data"] == '{"_c10":"overflow","_c9":""}'
    assert rows["C4"]["first_name"] == "First" and rows["C4"]["last_name"] == "Last"
    assert rows["C4"]["_rescued_data"] == '{"updated_timestamp":"unknown"}'
    assert rows["C4"]["file_name"] == "b.csv"
    assert len(rows) == 4


def test_csv_header_without_a_declared_column_fails(spark, scratch):
    write(f"{scratch}/bad/x.csv", "customer_id,first_name\nC1,A\n")
    df = read_headed_csv(spark, f"{scratch}/bad", feeds.customers_schema(), stream=False)
    try:
        df.collect()
    except Exception as err:
        assert "header has no column last_name" in str(err)
    else:
        raise AssertionError("a header that cannot be bound must fail")


def test_json_stream_reads_each_line_once(spark, scratch):
    from strata.sinks.lakehouse import Lakehouse
    from strata.streaming import flows
    write(f"{scratch}/o/1.jsonl", '{"order_id":"O1","order_amount":5}\n{"order_id":"O1","order_amount":5}\n',
          1_700_000_000)
    lake = Lakehouse(spark, f"{scratch}/lake", catalog="t1")
    typed = read_json_lines(spark, f"{scratch}/o", feeds.orders_schema()).drop(FILE)
    lake.create_table("raw", "orders", typed.schema, "orders as landed")
    flows.run_append(typed, lake, "raw", "orders")
    flows.run_append(typed, lake, "raw", "orders")
    assert lake.read("raw", "orders").count() == 2
    write(f"{scratch}/o/2.jsonl", '{"order_id":"O2","extra":1}\n', 1_700_000_100)
    flows.run_append(typed, lake, "raw", "orders")
    rows = lake.read("raw", "orders").collect()
    assert sorted(r["order_id"] for r in rows) == ["O1", "O1", "O2"]
    assert lake.comment("raw", "orders") == "orders as landed"


def test_long_quoted_cells_split(spark):
    from pyspark.sql import functions as F
    from strata.functions.parse import csv_cells
    long_name = "Ünïcode, name " * 2000 + 'with "quotes"'
    quoted = '"' + long_name.replace('"', '""') + '"'
    df = spark.createDataFrame([(f"P1,{quoted},,x",)], "line string")
    cells = df.select(csv_cells(F.col("line")).alias("c")).first().c
    assert cells == ["P1", long_name, "", "x"]
