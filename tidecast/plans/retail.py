"""Retail preparation jobs: raw transactions and weekly store sales turned into
daily or weekly sales series with change columns, and the store signals
cleaned and attached as model inputs.

Scale notes:

* Transactions are always aggregated (with map-side partial aggregation)
  before any window, so windows run over one row per series and day.
* Money is summed as DECIMAL, so totals, and the signs of day-to-day changes,
  do not depend on row order or partitioning; results are cast to DOUBLE.
* Marketplace payments are pre-aggregated per order before joining, so the
  "each payment once per item" rule never materializes item x payment pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import (
    calendar_columns,
    day_first_date,
    invoice_timestamp,
    iso_timestamp,
    next_friday_on_or_after,
)
from tidecast.functions.numeric import round_half_up, sign_int
from tidecast.operators.features import change_columns, lag_features
from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.series import fail_on_repeated_keys
from tidecast.operators.splits import floor_share, order_series
from tidecast.sources.sinks import export_csv, write_by_key
from tidecast.sources.tables import read_table

CHANGE_COLUMNS = ["prev_sales", "pct_change", "prev_pct_change", "movement", "prev_movement"]
SIGNALS = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4",
           "markdown5", "cpi", "unemployment"]
MARKDOWNS = [f"markdown{i}" for i in range(1, 6)]
MONEY = "decimal(18,2)"


def _money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def _sum_money(c: Column) -> Column:
    """Exact sum; a null term adds nothing and an all-null group sums to 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


# ------------------------------------------------------------- invoices


def invoice_lines_with_day(lines: DataFrame) -> DataFrame:
    """Invoice lines with their calendar ``date`` (strictly parsed) and the
    line amount ``quantity * unit_price`` as an exact decimal."""
    return lines.withColumns({
        "date": F.to_date(invoice_timestamp("invoice_date")),
        "amount": F.col("quantity").cast("decimal(20,0)") * _money("unit_price"),
    })


def daily_sales(lines: DataFrame, keys=()) -> DataFrame:
    """Sum of line amounts per series and day; days without lines stay absent."""
    return invoice_lines_with_day(lines).groupBy(*keys, "date").agg(
        _sum_money(F.col("amount")).alias("sales"))


def invoice_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shop sales from invoice lines with preparation-style change columns.
    Every line counts: repeats, cancellations and late lines alike."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    daily = daily_sales(lines)
    return change_columns(daily, [], ["date"], variant="prep").select(
        "date", "sales", *CHANGE_COLUMNS)


def run_invoice_daily_sales(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the daily invoice sales as headered CSV in date order."""
    export_csv(invoice_daily_sales(spark, tables_dir), out_path, ["date"])


def product_daily_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity and sales per stock code, with change columns per code."""
    lines = invoice_lines_with_day(read_table(spark, tables_dir, "invoice_lines"))
    daily = lines.groupBy("stock_code", "date").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum_money(F.col("amount")).alias("sales"))
    return change_columns(daily, ["stock_code"], ["date"], variant="prep").select(
        "stock_code", "date", "quantity", "sales", *CHANGE_COLUMNS)


def country_daily_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily invoices, quantity and sales per customer country, with change columns."""
    lines = invoice_lines_with_day(read_table(spark, tables_dir, "invoice_lines"))
    daily = lines.groupBy("country", "date").agg(
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum_money(F.col("amount")).alias("sales"))
    return change_columns(daily, ["country"], ["date"], variant="prep").select(
        "country", "date", "invoices", "quantity", "sales", *CHANGE_COLUMNS)


def lineitem_invoice_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in invoice lines from line items priced at their part's retail
    price, rolled up into daily sales with change columns."""
    li = read_table(spark, tables_dir, "lineitem").select("l_partkey", "l_quantity",
                                                            "l_shipdate")
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_retailprice")
    lines = (li.filter(F.col("l_shipdate").isNotNull())
             .join(part, li.l_partkey == part.p_partkey, "inner"))
    daily = lines.groupBy(F.to_date("l_shipdate").alias("date")).agg(
        _sum_money(_money("l_quantity") * _money("p_retailprice")).alias("sales"))
    return change_columns(daily, [], ["date"], variant="prep").select(
        "date", "sales", *CHANGE_COLUMNS)


# ---------------------------------------------------------- store sales


def store_weekly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly store-department rows, exact repeats counted once, day-first
    dates parsed strictly."""
    sw = read_table(spark, tables_dir, "store_weekly").dropDuplicates()
    return sw.withColumn("date", day_first_date("date"))


def store_order() -> list:
    """Week order within a store department: date, then sales (nulls first),
    then the holiday flag, which makes the order total after de-duplication."""
    return ["date", F.col("weekly_sales").asc_nulls_first(), "is_holiday"]


def store_weekly_change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation-style change columns for every store department's weekly series."""
    sw = store_weekly_rows(spark, tables_dir)
    out = change_columns(sw, ["store", "dept"], store_order(), y="weekly_sales",
                         variant="prep")
    return out.select("store", "dept", "date", F.col("weekly_sales").alias("sales"),
                      "is_holiday", *CHANGE_COLUMNS)


def run_store_weekly_change_features(spark: SparkSession, tables_dir: str,
                                     out_path: str) -> None:
    """Write one CSV folder per store, rows in date order."""
    write_by_key(store_weekly_change_features(spark, tables_dir), out_path, ["store"],
                 ["dept", "date", "sales"])


def store_total_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sales per store (departments summed) with change columns per store."""
    sw = store_weekly_rows(spark, tables_dir)
    totals = sw.groupBy("store", "date").agg(
        F.count_distinct("dept").cast("bigint").alias("departments"),
        _sum_money(_money("weekly_sales")).alias("sales"))
    return change_columns(totals, ["store"], ["date"], variant="prep").select(
        "store", "date", "departments", "sales", *CHANGE_COLUMNS)


def nation_store_weekly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in weekly store sales (orders by customer nation, weeks ending on
    Friday), written day first, parsed back and prepared per store."""
    orders = read_table(spark, tables_dir, "orders").select("o_custkey", "o_totalprice",
                                                            "o_orderdate")
    cust = read_table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    joined = (orders.filter(F.col("o_orderdate").isNotNull())
              .join(cust, orders.o_custkey == cust.c_custkey, "inner")
              .filter(F.col("c_nationkey").isNotNull()))
    week = next_friday_on_or_after(F.to_date("o_orderdate"))
    weekly = joined.groupBy(F.col("c_nationkey").cast("int").alias("store"),
                            week.alias("week")).agg(
        _sum_money(_money("o_totalprice")).alias("sales"))
    as_text = weekly.withColumn("date", F.date_format("week", "d/M/yyyy"))
    parsed = as_text.withColumn("date", day_first_date("date"))
    return change_columns(parsed, ["store"], ["date"], variant="prep").select(
        "store", "date", "sales", *CHANGE_COLUMNS)


# --------------------------------------------------------- store signals


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _decimal_text(c: str, missing: Column) -> Column:
    """Numbers written as text: ``NA`` or null give ``missing``, decimal text
    its value; any other text fails the job."""
    col = F.col(c)
    value = col.try_cast("double")
    return (F.when(col.isNull() | (col == "NA"), missing)
            .when(col.rlike(DECIMAL_TEXT), value)
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} is not a number: "), col))))


def clean_store_features(features: DataFrame) -> DataFrame:
    """Day-first dates; markdowns as numbers with NA or null as 0; cpi and
    unemployment as numbers with NA as null; the holiday flag as 1 or 0, a
    missing flag counting as a holiday."""
    return features.select(
        "store", day_first_date("date").alias("date"), "temperature", "fuel_price",
        *[_decimal_text(m, F.lit(0.0)).alias(m) for m in MARKDOWNS],
        _decimal_text("cpi", F.lit(None).cast("double")).alias("cpi"),
        _decimal_text("unemployment", F.lit(None).cast("double")).alias("unemployment"),
        F.when(F.col("is_holiday") == F.lit(False), F.lit(0)).otherwise(F.lit(1))
        .cast("int").alias("is_holiday"),
    )


def store_feature_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store signal row cleaned (repeats kept)."""
    return clean_store_features(read_table(spark, tables_dir, "store_features"))


def run_store_feature_cleaning(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_by_key(store_feature_cleaning(spark, tables_dir), out_path, ["store"], ["date"],
                 fmt="parquet")


def unique_store_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned signals with exact repeats dropped; two different rows for the
    same store and week fail the job instead of silently picking one."""
    cleaned = clean_store_features(read_table(spark, tables_dir, "store_features")
                                   .dropDuplicates())
    return fail_on_repeated_keys(cleaned, ["store", "date"],
                                 "conflicting store_features rows for one store and date")


def sales_with_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    sw = store_weekly_rows(spark, tables_dir)
    sig = unique_store_signals(spark, tables_dir).drop("is_holiday")
    joined = sw.join(sig, ["store", "date"], "left")
    return joined.select(
        "store", "dept", "date",
        F.coalesce(F.col("weekly_sales"), F.lit(0.0)).alias("sales"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SIGNALS])


def store_sales_with_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store department's weekly sales with the store's cleaned signals of
    that week as model inputs; missing numbers are 0."""
    return sales_with_regressors(spark, tables_dir)


def store_future_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's signals for the weeks after its last sales week, numbered
    1, 2, ...: the future values a forecast with regressors needs."""
    last = store_weekly_rows(spark, tables_dir).groupBy("store").agg(
        F.max("date").alias("_last"))
    sig = unique_store_signals(spark, tables_dir)
    fut = sig.join(last, "store", "inner").filter(F.col("date") > F.col("_last"))
    w = Window.partitionBy("store").orderBy("date")
    return fut.select("store", "date", F.row_number().over(w).cast("int").alias("step"),
                      *SIGNALS, "is_holiday")


PANEL_ORDER = ["date", "sales", "is_holiday"]


def dept_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = sales_with_regressors(spark, tables_dir)
    keys = ["store", "dept"]
    out = lag_features(base, keys, PANEL_ORDER, y="sales", fill=0.0)
    out = change_columns(out, keys, PANEL_ORDER, y="sales", variant="upload")
    out = out.withColumn("prev_sales", F.col("lag_1"))
    out = out.withColumns(calendar_columns("date"))
    return out.select("store", "dept", "date", "sales",
                      *[f"lag_{k}" for k in range(1, 8)], *CHANGE_COLUMNS,
                      "dayofweek", "quarter", "month", "year", "dayofyear", "is_holiday",
                      *SIGNALS)


def store_dept_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready weekly features for every store department: lags 1-7 (0 when
    missing), change columns, calendar parts and the store's outside signals."""
    return dept_feature_table(spark, tables_dir)


def run_store_dept_feature_table(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_by_key(dept_feature_table(spark, tables_dir), out_path, ["store"],
                 ["dept", "date"], fmt="parquet")


# ------------------------------------------------------------ marketplace


def _purchase_days(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.to_date(iso_timestamp("order_purchase_timestamp"))
                         .alias("date"))


def marketplace_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily marketplace sales counting each payment once per item of its order
    (the item x payment pairing of the three tables), with change columns."""
    orders = _purchase_days(read_table(spark, tables_dir, "market_orders"))
    items = read_table(spark, tables_dir, "market_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"))
    pays = read_table(spark, tables_dir, "market_payments").groupBy("order_id").agg(
        F.sum(_money("payment_value")).alias("paid"))
    per_order = orders.join(items, "order_id").join(pays, "order_id")
    daily = per_order.groupBy("date").agg(
        _sum_money(F.col("paid") * F.col("n_items").cast("decimal(20,0)")).alias("sales"))
    return change_columns(daily, [], ["date"], variant="prep").select(
        "date", "sales", *CHANGE_COLUMNS)


def run_marketplace_daily_sales(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    export_csv(marketplace_daily_sales(spark, tables_dir), out_path, ["date"])


def marketplace_true_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders and revenue, each payment counted once, over orders that
    have at least one item and one payment."""
    orders = _purchase_days(read_table(spark, tables_dir, "market_orders"))
    items = read_table(spark, tables_dir, "market_items").select("order_id")
    pays = read_table(spark, tables_dir, "market_payments").groupBy("order_id").agg(
        F.sum(_money("payment_value")).alias("paid"))
    per_order = orders.join(items, "order_id", "left_semi").join(pays, "order_id")
    return per_order.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        _sum_money(F.col("paid")).alias("revenue"))


def order_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item and payment of the same order (inner join of the three)."""
    orders = read_table(spark, tables_dir, "market_orders").select(
        "order_id", "order_status",
        iso_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"))
    items = read_table(spark, tables_dir, "market_items").select(
        "order_id", "order_item_id", "product_id", "price", "freight_value")
    pays = read_table(spark, tables_dir, "market_payments").select(
        "order_id", "payment_sequential", "payment_type", "payment_value")
    j = items.join(orders, "order_id").join(pays, "order_id")
    return j.select("order_id", "order_item_id", "payment_sequential", "order_status",
                    "order_purchase_timestamp", "product_id", "price", "freight_value",
                    "payment_type", "payment_value")


def seller_daily_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily items and sales (price plus freight) per seller, with the previous
    day's sales and the movement per seller."""
    orders = _purchase_days(read_table(spark, tables_dir, "market_orders"))
    items = read_table(spark, tables_dir, "market_items").select(
        "order_id", "seller_id", "price", "freight_value")
    daily = items.join(orders, "order_id").groupBy("seller_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        _sum_money(_money("price") + _money("freight_value")).alias("sales"))
    w = Window.partitionBy("seller_id").orderBy("date")
    prev = F.lag("sales").over(w)
    return daily.select("seller_id", "date", "items", "sales",
                        F.coalesce(prev, F.lit(0.0)).alias("prev_sales"),
                        F.coalesce(sign_int(F.col("sales") - prev), F.lit(0)).alias(
                            "movement"))


# ---------------------------------------------------- naive panel backtests


def priority_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order priority: how well yesterday's order revenue predicts today's,
    on the last 20% of days (RMSE and sign accuracy, rounded to cents)."""
    orders = read_table(spark, tables_dir, "orders").filter(
        F.col("o_orderdate").isNotNull() & F.col("o_orderpriority").isNotNull())
    daily = orders.groupBy(F.col("o_orderpriority").alias("priority"),
                           F.to_date("o_orderdate").alias("date")).agg(
        _sum_money(_money("o_totalprice")).alias("actual"))
    w = Window.partitionBy("priority").orderBy("date")
    scored = order_series(daily.withColumn(
        "prediction", F.coalesce(F.lag("actual").over(w), F.lit(0.0))), ["priority"], ["date"])
    test = scored.filter(F.col("position") > floor_share("n", 0.8))
    m = backtest_metrics(test, ["priority"], ["date"], metrics=("rmse", "acc_sign"))
    return m.select("priority", "test_rows", round_half_up("rmse", 2).alias("rmse"),
                    round_half_up("acc_sign", 2).alias("accuracy"))


def store_dept_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-week predictor per store department, scored on its last 20% of weeks."""
    sw = store_weekly_rows(spark, tables_dir).withColumn(
        "actual", F.coalesce(F.col("weekly_sales"), F.lit(0.0)))
    keys, order = ["store", "dept"], ["date", "actual", "is_holiday"]
    w = Window.partitionBy(*keys).orderBy(*order)
    scored = order_series(sw.withColumn(
        "prediction", F.coalesce(F.lag("actual").over(w), F.lit(0.0))), keys, order)
    test = scored.filter(F.col("position") > floor_share("n", 0.8))
    return backtest_metrics(test, keys, order, metrics=("rmse", "mae", "acc_sign"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the retail jobs return, over the raw tables
# registered as views under their names; the tests compare the jobs with them.


def _prep_changes_sql(source: str, keys: str, cols: str) -> str:
    """Preparation-style change columns over ``source(keys, date, sales)``
    whose sales are never null."""
    part = f"PARTITION BY {keys} " if keys else ""
    return f""",
c1 AS (SELECT *, lag(sales) OVER (  {part}ORDER BY date) AS py FROM {source}),
c2 AS (
  SELECT *, coalesce(py, 0)::DOUBLE AS prev_sales,
    (CASE WHEN py IS NULL THEN 0
          WHEN py = 0 AND sales = 0 THEN 0
          WHEN py = 0 THEN CASE WHEN sales > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
          ELSE 100.0 * (sales / py - 1) END)::DOUBLE AS pct_change,
    coalesce(sign(sales - py), 0)::INT AS movement
  FROM c1
)
SELECT {cols}, sales::DOUBLE AS sales, prev_sales, pct_change,
  coalesce(lag(pct_change) OVER ({part}ORDER BY date), 0)::DOUBLE AS prev_pct_change,
  coalesce(lag(movement) OVER ({part}ORDER BY date), 0)::INT AS prev_movement,
  movement
FROM c2"""


INVOICE_DAY_SQL = "strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE"
AMOUNT_SQL = "quantity::DECIMAL(18,0) * unit_price::DECIMAL(18,2)"

INVOICE_DAILY_SALES_SQL = f"""
WITH daily AS (
  SELECT {INVOICE_DAY_SQL} AS date, coalesce(sum({AMOUNT_SQL}), 0)::DOUBLE AS sales
  FROM invoice_lines GROUP BY 1
)""" + _prep_changes_sql("daily", "", "date")

PRODUCT_DAILY_SALES_PANEL_SQL = f"""
WITH daily AS (
  SELECT stock_code, {INVOICE_DAY_SQL} AS date, sum(quantity)::BIGINT AS quantity,
         coalesce(sum({AMOUNT_SQL}), 0)::DOUBLE AS sales
  FROM invoice_lines GROUP BY 1, 2
)""" + _prep_changes_sql("daily", "stock_code", "stock_code, date, quantity")

COUNTRY_DAILY_SALES_PANEL_SQL = f"""
WITH daily AS (
  SELECT country, {INVOICE_DAY_SQL} AS date, count(DISTINCT invoice_no)::BIGINT AS invoices,
         sum(quantity)::BIGINT AS quantity, coalesce(sum({AMOUNT_SQL}), 0)::DOUBLE AS sales
  FROM invoice_lines GROUP BY 1, 2
)""" + _prep_changes_sql("daily", "country", "country, date, invoices, quantity")

LINEITEM_INVOICE_DAILY_SALES_SQL = """
WITH daily AS (
  SELECT l_shipdate::DATE AS date,
         coalesce(sum(l_quantity::DECIMAL(18,2) * p_retailprice::DECIMAL(18,2)), 0)::DOUBLE
           AS sales
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE l_shipdate IS NOT NULL GROUP BY 1
)""" + _prep_changes_sql("daily", "", "date")

STORE_ROWS_SQL = """
sw AS (
  SELECT DISTINCT store, dept, strptime(date, '%d/%m/%Y')::DATE AS date, weekly_sales,
         is_holiday
  FROM store_weekly
)"""

STORE_TOTAL_WEEKLY_SALES_SQL = "WITH " + STORE_ROWS_SQL + """,
totals AS (
  SELECT store, date, count(DISTINCT dept)::BIGINT AS departments,
         coalesce(sum(weekly_sales::DECIMAL(18,2)), 0)::DOUBLE AS sales
  FROM sw GROUP BY 1, 2
)""" + _prep_changes_sql("totals", "store", "store, date, departments")

NATION_STORE_WEEKLY_CHANGES_SQL = """
WITH j AS (
  SELECT c_nationkey::INT AS store, o_orderdate::DATE AS d, o_totalprice
  FROM orders JOIN customer ON o_custkey = c_custkey
  WHERE o_orderdate IS NOT NULL AND c_nationkey IS NOT NULL
),
weekly AS (
  SELECT store, (d + ((5 - isodow(d) + 7) % 7)::INT) AS date,
         coalesce(sum(o_totalprice::DECIMAL(18,2)), 0)::DOUBLE AS sales
  FROM j GROUP BY 1, 2
)""" + _prep_changes_sql("weekly", "store", "store, date")

STORE_WEEKLY_CHANGE_FEATURES_SQL = "WITH " + STORE_ROWS_SQL + """,
c1 AS (
  SELECT *, lag(weekly_sales) OVER w AS py,
    last_value(weekly_sales IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND CURRENT ROW) AS f
  FROM sw
  WINDOW w AS (PARTITION BY store, dept ORDER BY date, weekly_sales NULLS FIRST, is_holiday)
),
c2 AS (
  SELECT *, lag(f) OVER (PARTITION BY store, dept
                         ORDER BY date, weekly_sales NULLS FIRST, is_holiday) AS fp
  FROM c1
),
c3 AS (
  SELECT *, coalesce(py, 0)::DOUBLE AS prev_sales,
    (CASE WHEN f IS NULL OR fp IS NULL THEN 0
          WHEN fp = 0 AND f = 0 THEN 0
          WHEN fp = 0 THEN CASE WHEN f > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
          ELSE 100.0 * (f / fp - 1) END)::DOUBLE AS pct_change,
    coalesce(sign(weekly_sales - py), 0)::INT AS movement
  FROM c2
)
SELECT store, dept, date, weekly_sales AS sales, is_holiday, prev_sales, pct_change,
  coalesce(lag(pct_change) OVER w, 0)::DOUBLE AS prev_pct_change, movement,
  coalesce(lag(movement) OVER w, 0)::INT AS prev_movement
FROM c3
WINDOW w AS (PARTITION BY store, dept ORDER BY date, weekly_sales NULLS FIRST, is_holiday)"""


def _clean_number_sql(c: str, missing: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = 'NA' THEN {missing} ELSE {c}::DOUBLE END)"


CLEAN_FEATURES_SQL = ("""
  SELECT store, strptime(date, '%d/%m/%Y')::DATE AS date, temperature, fuel_price, """
                      + ", ".join(f"{_clean_number_sql(m, '0.0')} AS {m}" for m in MARKDOWNS)
                      + f""",
    {_clean_number_sql('cpi', 'NULL')} AS cpi,
    {_clean_number_sql('unemployment', 'NULL')} AS unemployment,
    (CASE WHEN is_holiday = false THEN 0 ELSE 1 END)::INT AS is_holiday
""")

STORE_FEATURE_CLEANING_SQL = CLEAN_FEATURES_SQL + "  FROM store_features"

STORE_SALES_WITH_REGRESSORS_SQL = "WITH " + STORE_ROWS_SQL + """,
sig AS (""" + CLEAN_FEATURES_SQL + """  FROM (SELECT DISTINCT * FROM store_features))
SELECT sw.store, sw.dept, sw.date, coalesce(weekly_sales, 0)::DOUBLE AS sales,
  sw.is_holiday::INT AS is_holiday, """ + ", ".join(
    f"coalesce(sig.{c}, 0)::DOUBLE AS {c}" for c in SIGNALS) + """
FROM sw LEFT JOIN sig ON sw.store = sig.store AND sw.date = sig.date"""

STORE_FUTURE_REGRESSORS_SQL = "WITH " + STORE_ROWS_SQL + """,
sig AS (""" + CLEAN_FEATURES_SQL + """  FROM (SELECT DISTINCT * FROM store_features)),
last AS (SELECT store, max(date) AS l FROM sw GROUP BY store)
SELECT sig.store, sig.date, row_number() OVER (PARTITION BY sig.store ORDER BY sig.date)::INT
  AS step, """ + ", ".join(f"sig.{c}" for c in SIGNALS) + """, sig.is_holiday
FROM sig JOIN last ON sig.store = last.store WHERE sig.date > last.l"""

STORE_DEPT_FEATURE_TABLE_SQL = "WITH base AS (" + STORE_SALES_WITH_REGRESSORS_SQL.replace(
    "WITH ", "WITH ", 1) + """),
l AS (
  SELECT *, """ + ", ".join(
    f"coalesce(lag(sales, {k}) OVER w, 0)::DOUBLE AS lag_{k}" for k in range(1, 8)) + """
  FROM base WINDOW w AS (PARTITION BY store, dept ORDER BY date, sales, is_holiday)
),
c AS (
  SELECT *, lag_1 AS prev_sales,
    (CASE WHEN lag_1 = 0 OR row_number() OVER w = 1 THEN 0
          ELSE 100.0 * (sales / lag_1 - 1) END)::DOUBLE AS pct_change,
    sign(sales - lag_1)::INT AS movement
  FROM l WINDOW w AS (PARTITION BY store, dept ORDER BY date, sales, is_holiday)
)
SELECT store, dept, date, sales, """ + ", ".join(f"lag_{k}" for k in range(1, 8)) + """,
  prev_sales, pct_change,
  coalesce(lag(pct_change) OVER w, 0)::DOUBLE AS prev_pct_change, movement,
  coalesce(lag(movement) OVER w, 0)::INT AS prev_movement,
  (isodow(date) - 1)::INT AS dayofweek, quarter(date)::INT AS quarter,
  month(date)::INT AS month, year(date)::INT AS year, dayofyear(date)::INT AS dayofyear,
  is_holiday, """ + ", ".join(SIGNALS) + """
FROM c WINDOW w AS (PARTITION BY store, dept ORDER BY date, sales, is_holiday)"""

PURCHASE_DAY_SQL = "strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')::DATE"

MARKETPLACE_DAILY_SALES_SQL = f"""
WITH pairs AS (
  SELECT {PURCHASE_DAY_SQL} AS date, p.payment_value
  FROM market_items i JOIN market_orders o ON i.order_id = o.order_id
       JOIN market_payments p ON p.order_id = o.order_id
),
daily AS (
  SELECT date, coalesce(sum(payment_value::DECIMAL(18,2)), 0)::DOUBLE AS sales
  FROM pairs GROUP BY 1
)""" + _prep_changes_sql("daily", "", "date")

MARKETPLACE_TRUE_DAILY_REVENUE_SQL = f"""
SELECT {PURCHASE_DAY_SQL} AS date, count(DISTINCT o.order_id)::BIGINT AS orders,
  coalesce(sum(p.payment_value::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM market_orders o JOIN market_payments p ON p.order_id = o.order_id
WHERE o.order_id IN (SELECT order_id FROM market_items)
GROUP BY 1"""

ORDER_PAYMENT_ROWS_SQL = """
SELECT i.order_id, i.order_item_id, p.payment_sequential, o.order_status,
  strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
  i.product_id, i.price, i.freight_value, p.payment_type, p.payment_value
FROM market_items i JOIN market_orders o ON i.order_id = o.order_id
     JOIN market_payments p ON p.order_id = o.order_id"""

SELLER_DAILY_SALES_PANEL_SQL = f"""
WITH daily AS (
  SELECT seller_id, {PURCHASE_DAY_SQL} AS date, count(*)::BIGINT AS items,
    sum(price::DECIMAL(18,2) + freight_value::DECIMAL(18,2))::DOUBLE AS sales
  FROM market_items i JOIN market_orders o ON i.order_id = o.order_id GROUP BY 1, 2
)
SELECT seller_id, date, items, sales,
  coalesce(lag(sales) OVER w, 0)::DOUBLE AS prev_sales,
  coalesce(sign(sales - lag(sales) OVER w), 0)::INT AS movement
FROM daily WINDOW w AS (PARTITION BY seller_id ORDER BY date)"""


def _naive_backtest_sql(source: str, keys: str, order: str, select: str) -> str:
    return f""",
s AS (
  SELECT *, coalesce(lag(actual) OVER (PARTITION BY {keys} ORDER BY {order}), 0) AS prediction,
    row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS pos,
    count(*) OVER (PARTITION BY {keys}) AS n
  FROM {source}
),
t AS (
  SELECT *, lag(actual) OVER (PARTITION BY {keys} ORDER BY {order}) AS pa,
            lag(prediction) OVER (PARTITION BY {keys} ORDER BY {order}) AS pp
  FROM s WHERE pos > floor(n * 0.8)
),
m AS (
  SELECT {keys}, count(*)::BIGINT AS test_rows,
    sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    100.0 * avg(CASE WHEN coalesce(sign(actual - pa), 0) = coalesce(sign(prediction - pp), 0)
                     THEN 1.0 ELSE 0.0 END) AS acc_sign
  FROM t GROUP BY {keys}
)
SELECT {select} FROM m"""


def _round_sql(x: str) -> str:
    return f"sign({x}) * floor(abs({x}) * 100 + 0.5) / 100"


PRIORITY_NAIVE_BACKTEST_SQL = """
WITH daily AS (
  SELECT o_orderpriority AS priority, o_orderdate::DATE AS date,
         coalesce(sum(o_totalprice::DECIMAL(18,2)), 0)::DOUBLE AS actual
  FROM orders WHERE o_orderdate IS NOT NULL AND o_orderpriority IS NOT NULL
  GROUP BY 1, 2
)""" + _naive_backtest_sql("daily", "priority", "date",
                           f"priority, test_rows, {_round_sql('rmse')} AS rmse, "
                           f"{_round_sql('acc_sign')} AS accuracy")

STORE_DEPT_NAIVE_BACKTEST_SQL = "WITH " + STORE_ROWS_SQL + """,
base AS (SELECT store, dept, date, is_holiday, coalesce(weekly_sales, 0) AS actual FROM sw)
""" + _naive_backtest_sql("base", "store, dept", "date, actual, is_holiday",
                          "store, dept, test_rows, rmse, mae, acc_sign")
