"""Retail preparation jobs against their reference SQL, on the regular and the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from tidecast.plans import retail as R

CASES = [
    ("invoice_daily_sales", R.INVOICE_DAILY_SALES_SQL, ["date"]),
    ("product_daily_sales_panel", R.PRODUCT_DAILY_SALES_PANEL_SQL, ["stock_code", "date"]),
    ("country_daily_sales_panel", R.COUNTRY_DAILY_SALES_PANEL_SQL, ["country", "date"]),
    ("lineitem_invoice_daily_sales", R.LINEITEM_INVOICE_DAILY_SALES_SQL, ["date"]),
    ("store_total_weekly_sales", R.STORE_TOTAL_WEEKLY_SALES_SQL, ["store", "date"]),
    ("nation_store_weekly_changes", R.NATION_STORE_WEEKLY_CHANGES_SQL, ["store", "date"]),
    ("store_weekly_change_features", R.STORE_WEEKLY_CHANGE_FEATURES_SQL, None),
    ("store_feature_cleaning", R.STORE_FEATURE_CLEANING_SQL, None),
    ("store_sales_with_regressors", R.STORE_SALES_WITH_REGRESSORS_SQL, None),
    ("store_future_regressors", R.STORE_FUTURE_REGRESSORS_SQL, ["store", "date"]),
    ("store_dept_feature_table", R.STORE_DEPT_FEATURE_TABLE_SQL, None),
    ("marketplace_daily_sales", R.MARKETPLACE_DAILY_SALES_SQL, ["date"]),
    ("marketplace_true_daily_revenue", R.MARKETPLACE_TRUE_DAILY_REVENUE_SQL, ["date"]),
    ("order_payment_rows", R.ORDER_PAYMENT_ROWS_SQL,
     ["order_id", "order_item_id", "payment_sequential"]),
    ("seller_daily_sales_panel", R.SELLER_DAILY_SALES_PANEL_SQL, ["seller_id", "date"]),
    ("priority_naive_backtest", R.PRIORITY_NAIVE_BACKTEST_SQL, ["priority"]),
    ("store_dept_naive_backtest", R.STORE_DEPT_NAIVE_BACKTEST_SQL, ["store", "dept"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_retail_jobs_match_sql(spark, request, which, name, sql, key):
    tables = request.getfixturevalue(which)
    assert_matches(getattr(R, name)(spark, tables), duck(tables), sql, key=key)


def test_priority_backtest_published_figures(spark, small_dir):
    rows = {r.priority: r for r in R.priority_naive_backtest(spark, small_dir).collect()}
    expected = {"1-URGENT": (53, 207537.36, 45.28), "2-HIGH": (58, 201882.52, 27.59),
                "3-MEDIUM": (61, 220960.29, 42.62), "4-NOT SPECIFIED": (56, 194804.04, 23.21),
                "5-LOW": (55, 202200.23, 40.00)}
    for p, (n, rmse, acc) in expected.items():
        assert (rows[p].test_rows, rows[p].rmse, rows[p].accuracy) == (n, rmse, acc)


def test_payment_counted_once_per_item(spark, tmp_path):
    from tidecast.plans.retail import marketplace_daily_sales, marketplace_true_daily_revenue
    d = tmp_path
    spark.createDataFrame(
        [("o1", "c", "delivered", "2023-01-05 10:00:00", None, None, "2023-01-20 00:00:00")],
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_customer_date STRING, order_estimated_delivery_date STRING",
    ).write.parquet(str(d / "market_orders.parquet"))
    spark.createDataFrame(
        [("o1", 1, "p1", "s1", "x", 10.0, 1.0), ("o1", 2, "p2", "s1", "x", 20.0, 1.0)],
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE",
    ).write.parquet(str(d / "market_items.parquet"))
    spark.createDataFrame(
        [("o1", 1, "card", 1, 30.0), ("o1", 2, "voucher", 1, 20.0)],
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE",
    ).write.parquet(str(d / "market_payments.parquet"))
    assert marketplace_daily_sales(spark, str(d)).first().sales == 100.0
    assert marketplace_true_daily_revenue(spark, str(d)).first().revenue == 50.0


def test_conflicting_store_signals_fail(spark, small_dir, tmp_path):
    import shutil
    from pyspark.sql import functions as F
    d = tmp_path / "t"
    d.mkdir()
    for name in ("store_weekly",):
        shutil.copy(f"{small_dir}/{name}.parquet", d / f"{name}.parquet")
    feats = spark.read.parquet(f"{small_dir}/store_features.parquet")
    one = feats.limit(1).withColumn("temperature", F.lit(-99.0))
    feats.unionByName(one).write.parquet(str(d / "store_features.parquet"))
    with pytest.raises(Exception, match="conflicting"):
        R.store_sales_with_regressors(spark, str(d)).collect()
