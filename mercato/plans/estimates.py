"""Reports that estimate: customers of any period, and how far yearly figures may vary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import estimates
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table, read_tables


def customer_reach_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of the customers of each day and category, and estimate the distinct
    customers of every period of months from the written summaries."""
    lines = read_table(spark, data_dir, "order_lines")
    written = write_tables(spark, fresh_folder(spark, "customer_reach_any_period"), {
        "daily_customers": estimates.daily_customer_summaries(lines)})
    return estimates.customer_reach(written["daily_customers"])


# The exact numbers that the estimates stand for.
CUSTOMER_REACH_EXACT_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_lines),
periods AS (SELECT a.m AS from_month, b.m AS to_month FROM months a JOIN months b ON a.m <= b.m),
customers AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m, category, customer_id
              FROM order_lines WHERE customer_id IS NOT NULL)
SELECT 'category' AS scope, category, from_month, to_month, count(DISTINCT customer_id) AS customers
FROM periods JOIN customers ON m BETWEEN from_month AND to_month GROUP BY ALL
UNION ALL
SELECT 'total', NULL, from_month, to_month, count(DISTINCT customer_id)
FROM periods JOIN customers ON m BETWEEN from_month AND to_month GROUP BY ALL
"""


def return_and_margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return rate and net profit margin with their 95% intervals."""
    orders = estimates.order_figures(*read_tables(spark, data_dir, "order_lines", "order_returns"))
    return estimates.yearly_intervals(estimates.draw_orders(orders))
