import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from strata import feeds
from strata.jobs import history
from strata.operators import expectations as ex
from strata.tables import read_table


def test_sales_equal_a_count_by_hand(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    prod = feeds.prod_files(read_table(spark, folder, "landed_files"), "orders").select("file_id")
    typed = feeds.typed_orders(read_table(spark, folder, "order_records")).join(prod, "file_id")
    latest = {}
    low = (False, "")
    for r in ex.expect_or_drop(typed, ex.load_rule_set(read_table(spark, folder, "rule_sets"), "orders_bronze")).collect():
        fields = (r.updated_at, r.order_status, r.order_date, r.order_amount, r.customer_id)
        rank = tuple(low if x is None else (True, x) for x in fields)
        if r.order_id not in latest or rank > latest[r.order_id][0]:
            latest[r.order_id] = (rank, r)
    expected = defaultdict(lambda: [0, Decimal(0)])
    for _, r in latest.values():
        total = expected[r.order_date and r.order_date.replace(day=1), r.order_status]
        total[0] += 1
        total[1] += r.order_amount or 0
    got = history.sales_by_country_month(spark, folder)
    per_status = got.groupBy("month", "order_status").agg(F.sum("orders"), F.sum("amount")).collect()
    assert {(r[0], r[1]): [r[2], r[3]] for r in per_status} == expected
    rows = got.collect()
    assert len({r[:3] for r in map(tuple, rows)}) == len(rows)
    countries = {r.country for r in rows}
    assert len(countries) > 2 and all(c is None or c == c.strip().upper() != "" for c in countries)
