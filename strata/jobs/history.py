"""Batch change-capture jobs over the customer and product record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.jobs.quality import _tables, typed_customers
from strata.operators import cdc
from strata.operators import expectations as ex
from strata.operators.enrich import as_of_join, group_max_dedupe as distinct_details, latest_per_key as newest
from strata.operators.transform import load_transformation

# Change capture of the customer feed: key, sequence, delete marker, control columns.
CUSTOMER_CDC = cdc.CdcSpec(keys=("customer_id",), sequence_by="updated_timestamp",
                           apply_as_deletes="state = 'D'",
                           except_columns=("state", "updated_timestamp", "_rescued_data"))
PRODUCT_CDC = cdc.CdcSpec(keys=("product_id",), sequence_by="created_timestamp",
                          apply_as_deletes="state = 'D'",
                          except_columns=("state", "created_timestamp", "_rescued_data"))
CUSTOMER_PAYLOAD = ["first_name", "last_name", "email", "phone", "age", "country"]
PRODUCT_PAYLOAD = ["product_name", "category", "price", "stock_quantity", "supplier"]


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return typed_customers(_tables(spark, folder)).drop("file_id")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.typed_products(_tables(spark, folder).product_records).drop("file_id")


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer version history with half-open validity intervals."""
    return cdc.scd2_history(_customers(spark, folder), CUSTOMER_CDC, CUSTOMER_PAYLOAD)


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every live customer."""
    return cdc.scd1_current(_customers(spark, folder), CUSTOMER_CDC, CUSTOMER_PAYLOAD)


def customer_current_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Open customer versions with the time each became current (``since``)."""
    history = cdc.scd2_history(_customers(spark, folder), CUSTOMER_CDC, CUSTOMER_PAYLOAD)
    return cdc.current_from_history(history, since="since")


def cdc_except_columns(spark: SparkSession, folder: str) -> DataFrame:
    """History of silver-projected customers; control columns are neither payload nor output."""
    t = _tables(spark, folder)
    projected = load_transformation(t.silver_transforms, "customers_silver_a1").apply(typed_customers(t))
    return cdc.scd2_history(projected, CUSTOMER_CDC)


def cdc_suppress_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: change rows that opened no version (replays, repeats, tie losers)."""
    return cdc.replay_summary(_customers(spark, folder).select(
        "customer_id", "updated_timestamp", "state", *CUSTOMER_PAYLOAD), CUSTOMER_CDC)


def cdc_apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with a kept delete: when, how many versions closed, live again now."""
    products = _products(spark, folder).select("product_id", "created_timestamp", "state", *PRODUCT_PAYLOAD)
    return cdc.delete_summary(products, PRODUCT_CDC).select(
        "product_id", "deleted_at", F.col("closed_versions").cast("bigint"), "live_now")


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Product price and stock versions, closed on delete."""
    return cdc.scd2_history(_products(spark, folder), PRODUCT_CDC, PRODUCT_PAYLOAD)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest customer row per id, delete markers ignored, deterministic ties."""
    return newest(_customers(spark, folder), "customer_id", "updated_timestamp")


def group_max_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer id, name, email and country combinations."""
    return distinct_details(_customers(spark, folder))


def orders_as_of_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each order record with the customer version valid at its update time."""
    t = _tables(spark, folder)
    orders = feeds.typed_orders(t.order_records)
    history = cdc.scd2_history(typed_customers(t).drop("file_id"), CUSTOMER_CDC, CUSTOMER_PAYLOAD)
    joined = as_of_join(orders, history.select("customer_id", "email", "country", "valid_from", "valid_to"),
                        "customer_id", "updated_at")
    return joined.select(*[F.col(f"e.{c}") for c in feeds.order_columns()],
                         F.col("v.email"), F.col("v.country"), F.col("v.valid_from"))


def customer_version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: versions, whether one is current, and how long closed versions stayed current.

    Lifetimes are in seconds from a version's ``valid_from`` to its ``valid_to``; the open version
    has no lifetime yet.  One partial aggregation per customer over the version history.
    """
    versions = scd2_history(spark, folder)
    seconds = (F.unix_micros(F.col("valid_to").cast("timestamp"))
               - F.unix_micros(F.col("valid_from").cast("timestamp"))) / F.lit(1_000_000)
    agg = versions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.avg(seconds).alias("mean_closed_seconds"),
        F.max(seconds).alias("longest_closed_seconds"),
        F.min(seconds).alias("shortest_closed_seconds"))
    return agg.select("customer_id", F.col("versions").cast("bigint"),
                      (F.col("open_versions") > 0).alias("current"),
                      "first_valid_from", "last_valid_from",
                      "mean_closed_seconds", "longest_closed_seconds", "shortest_closed_seconds")


def sales_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and sales per month, customer country and status; each order once, in its latest state.

    An order takes the country its customer had at the order's last update.  Orders without a known
    customer at that time, month or status count under NULL.
    """
    t = _tables(spark, folder)
    bronze = {}
    for feed, typed in (("orders", feeds.typed_orders(t.order_records)), ("customers", feeds.typed_customers(t.customer_records))):
        landed = typed.join(feeds.prod_files(t.landed_files, feed).select("file_id"), "file_id", "left_semi").drop("file_id")
        bronze[feed] = ex.expect_or_drop(landed, ex.load_rule_set(t.rule_sets, f"{feed}_bronze"))
    newest = F.max(F.struct("updated_at", "order_status", "order_date", "order_amount", "customer_id")).alias("o")
    orders = bronze["orders"].groupBy("order_id").agg(newest).select("order_id", "o.*")
    projected = load_transformation(t.silver_transforms, "customers_silver_a1").apply(bronze["customers"])
    changes = ex.expect_or_drop(projected, ex.load_rule_set(t.rule_sets, "customers_silver"))
    versions = cdc.scd2_history(changes, CUSTOMER_CDC).select("customer_id", "country", "valid_from", "valid_to")
    joined = as_of_join(orders, versions, "customer_id", "updated_at")
    country = F.upper(F.trim("v.country"))
    return joined.groupBy(
        F.trunc("e.order_date", "month").alias("month"), F.when(country != "", country).alias("country"),
        F.col("e.order_status").alias("order_status"),
    ).agg(F.count("*").alias("orders"), F.countDistinct("e.customer_id").alias("customers"),
          F.sum(F.coalesce("e.order_amount", F.lit(0))).cast("decimal(22,2)").alias("amount"))
