"""The shop's three feeds: declared schemas and typed views of their record tables.

Record tables keep each landed row as text (orders by JSON field, customers and products by CSV
column).  ``typed_*`` apply the declared schema with rescue, exactly as the landing readers do for
files, so batch reports over record tables and file loads agree row for row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rescue import apply_schema
from strata.functions.typing import parse_schema
from strata.sources.raw import csv_records, json_records

# Declared schemas of the feeds, as their flows declare them.
ORDERS_DDL = (
    "order_id: string, customer_id: string, order_date: date, order_amount: decimal(12,2), "
    "order_status: string, payment_method: string, shipping_address: string, updated_at: timestamp"
)
CUSTOMERS_DDL = (
    "customer_id: string, first_name: string, last_name: string, email: string, phone: string, "
    "age: int, country: string, updated_timestamp: timestamp, state: string"
)
PRODUCTS_DDL = (
    "product_id: string, product_name: string, category: string, price: decimal(12,2), "
    "stock_quantity: int, supplier: string, created_timestamp: timestamp, state: string"
)

RESCUE = "_rescued_data"


def field_names(ddl: str) -> list[str]:
    """Field names of a ``name: type, ...`` list, in order (no session needed)."""
    return re.findall(r"(?:^|,)\s*([A-Za-z_][A-Za-z0-9_]*)\s*:", ddl)


ORDER_COLUMNS = field_names(ORDERS_DDL)
CUSTOMER_COLUMNS = field_names(CUSTOMERS_DDL)
PRODUCT_COLUMNS = field_names(PRODUCTS_DDL)


def orders_schema() -> T.StructType:
    return parse_schema(ORDERS_DDL)


def customers_schema() -> T.StructType:
    return parse_schema(CUSTOMERS_DDL)


def products_schema() -> T.StructType:
    return parse_schema(PRODUCTS_DDL)


def schema_for(feed: str) -> T.StructType:
    return {"orders": orders_schema, "customers": customers_schema, "products": products_schema}[feed]()


def typed_orders(order_records: DataFrame, schema: T.StructType | None = None,
                 keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Typed orders with ``_rescued_data`` from ``order_records`` (one row per record)."""
    schema = schema or orders_schema()
    raw = json_records(order_records, schema, "extra_fields", "raw_line", list(keep))
    return apply_schema(raw, schema, RESCUE, keep=list(keep), once=False)


def typed_csv_feed(records: DataFrame, schema: T.StructType,
                   keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Typed rows with ``_rescued_data`` from a CSV record table (customers or products)."""
    raw = csv_records(records, schema, "extra_cells", list(keep))
    return apply_schema(raw, schema, RESCUE, keep=list(keep), once=False)


def typed_customers(customer_records: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    return typed_csv_feed(customer_records, customers_schema(), keep)


def typed_products(product_records: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    return typed_csv_feed(product_records, products_schema(), keep)


def order_columns() -> list[str]:
    return list(ORDER_COLUMNS)


def prod_files(landed_files: DataFrame, feed: str, env: str = "prod") -> DataFrame:
    return landed_files.where((F.col("feed") == feed) & (F.col("env") == env))
