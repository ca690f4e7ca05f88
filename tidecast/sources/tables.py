"""Readers for the raw input tables, each with a declared schema.

Every table is read with its schema stated up front: no type inference, and a
file whose columns disagree fails at read time instead of changing types
downstream. ``tables_dir`` is the folder holding one ``<name>.parquet`` per
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sales_uploads": (
        "upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
        "temperature DOUBLE, promo BOOLEAN, note STRING"
    ),
    "invoice_lines": (
        "invoice_no STRING, stock_code STRING, description STRING, quantity BIGINT, "
        "invoice_date STRING, unit_price DOUBLE, customer_id BIGINT, country STRING"
    ),
    "store_weekly": (
        "store BIGINT, dept BIGINT, date STRING, weekly_sales DOUBLE, is_holiday BOOLEAN"
    ),
    "store_features": (
        "store BIGINT, date STRING, temperature DOUBLE, fuel_price DOUBLE, "
        "markdown1 STRING, markdown2 STRING, markdown3 STRING, markdown4 STRING, "
        "markdown5 STRING, cpi STRING, unemployment STRING, is_holiday BOOLEAN"
    ),
    "market_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_customer_date STRING, order_estimated_delivery_date STRING"
    ),
    "market_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE"
    ),
    "market_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "cities": (
        "city_id BIGINT, city STRING, city_ascii STRING, lat DOUBLE, lng DOUBLE, "
        "country STRING, population BIGINT, city_rank INT"
    ),
    "weather_requests": (
        "request_id BIGINT, city_ascii STRING, start_date STRING, end_date STRING, "
        "requested_at TIMESTAMP_NTZ"
    ),
    "weather_payloads": (
        "lat DOUBLE, lng DOUBLE, date DATE, fetched_at TIMESTAMP_NTZ, payload STRING"
    ),
    "weather_history": (
        "city_id BIGINT, observed_at TIMESTAMP_NTZ, temperature DOUBLE, feels_like DOUBLE, "
        "wind_chill DOUBLE, dew_point DOUBLE, cloud_cover DOUBLE, pressure DOUBLE, "
        "ozone DOUBLE, humidity DOUBLE, wind_speed DOUBLE, wind_gusts DOUBLE, "
        "wind_angle DOUBLE, precipitation DOUBLE"
    ),
    "country_cities": "country STRING, city_id BIGINT",
    "store_cities": "store BIGINT, city_id BIGINT",
    "epoch_logs": (
        "run_id STRING, epoch INT, train_loss DOUBLE, val_error DOUBLE, "
        "logged_at TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
