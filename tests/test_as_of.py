import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from strata.jobs import history


def pairwise(events, versions, key, at):
    """Brute force: every event against every version of its key, interval as a filter."""
    e, v = events.alias("e"), versions.alias("v")
    cond = ((F.col(f"e.{key}") == F.col(f"v.{key}")) & (F.col("v.valid_from") <= F.col(f"e.{at}"))
            & (F.col("v.valid_to").isNull() | (F.col(f"e.{at}") < F.col("v.valid_to"))))
    return e.join(v, cond, "left")


def rows(df, ecols, vcols):
    return Counter(tuple(r) for r in df.select(*[F.col(f"e.{c}") for c in ecols],
                                               *[F.col(f"v.{c}") for c in vcols]).collect())


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_orders_as_of_customer_matches_pairwise(spark, data_dir):
    for sub in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, sub)
        if not os.path.isdir(folder):
            continue
        got = history.orders_as_of_customer(spark, folder)
        orders = history.feeds.typed_orders(spark.read.parquet(f"{folder}/order_records.parquet"))
        hist = history.scd2_history(spark, folder).select("customer_id", "email", "country", "valid_from", "valid_to")
        expected = pairwise(orders, hist, "customer_id", "updated_at").select(
            *[F.col(f"e.{c}") for c in history.feeds.order_columns()],
            F.col("v.email"), F.col("v.country"), F.col("v.valid_from"))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect())), sub
