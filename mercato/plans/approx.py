"""Estimates for large feeds: monthly active customers, quartiles, frequent stock codes.

Each function takes ``(spark, data_dir)``. Only the frequent-code report has an exact
definition that SQL can state; the others are checked against tolerances in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import approx as ops
from mercato.sources.tables import read_table


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_monthly_active_customers(read_table(spark, data_dir, "invoice_lines"))


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_quartiles(read_table(spark, data_dir, "order_lines"))


def approx_top_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frequent_stock_codes(read_table(spark, data_dir, "invoice_lines"))


APPROX_TOP_STOCK_CODES_SQL = """
SELECT stock_code, count(*) AS est_lines FROM invoice_lines GROUP BY stock_code
HAVING count(*) > (SELECT count(*) FROM invoice_lines) * 0.004
"""
