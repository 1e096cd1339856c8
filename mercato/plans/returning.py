"""Reports on customers who buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import cleaning, cohorts, returning
from mercato.plans.cohorts import ENTRY_CTE
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to buy again, by the group of their entry product."""
    merch = write_tables(spark, fresh_folder(spark, "second_purchase_curve"), {
        "merchandise_lines": cleaning.merchandise_lines(read_table(spark, data_dir, "invoice_lines"))})["merchandise_lines"]
    groups = cohorts.with_product_group(cohorts.entry_products(merch), cohorts.product_groups(merch))
    return returning.second_purchase_curve(returning.second_purchase_waits(merch, groups.select("customer_id", "product_group")))


SECOND_PURCHASE_CURVE_SQL = f"""
WITH {ENTRY_CTE},
days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM merch),
waits AS (
  SELECT customer_id, any_value(l.product_group) AS product_group, count(*) > 1 AS again,
         CASE WHEN count(*) > 1 THEN list_sort(list(day))[2] ELSE (SELECT max(day) FROM days) END - min(day) AS days
  FROM days JOIN entry e USING (customer_id) JOIN labelled l ON e.entry_product = l.description GROUP BY customer_id),
steps AS (
  SELECT w.product_group, w.days, count(*) AS bought_again,
         (SELECT count(*) FROM waits r WHERE r.product_group = w.product_group AND r.days >= w.days) AS at_risk
  FROM waits w WHERE again GROUP BY w.product_group, w.days)
SELECT product_group, CAST(days AS INTEGER) AS days, at_risk, bought_again,
       product(1 - bought_again / at_risk) OVER (PARTITION BY product_group ORDER BY days) AS still_waiting
FROM steps
"""


def next_product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least a tenth of all customers bought one after another."""
    return returning.next_product_sequences(cleaning.merchandise_purchase_lines(read_table(spark, data_dir, "invoice_lines")))
