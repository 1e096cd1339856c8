"""Reports on invoices as baskets: purchases net of cancellations, and product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import baskets, cleaning
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table


def net_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all cancellations with purchases, write the net purchases and the cancellations
    left unmatched to a new folder, and return the net purchases as written."""
    invoices = read_table(spark, data_dir, "invoice_lines")
    folder = fresh_folder(spark, "net_purchases")
    matched = write_tables(spark, folder, {
        "matched_lines": baskets.match_cancellations(cleaning.purchases(invoices), invoices)})["matched_lines"]
    return write_tables(spark, folder, {
        "net_purchases": baskets.net_purchases(matched),
        "unmatched_cancellations": baskets.unmatched_cancellations(matched),
    })["net_purchases"]


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchandise bought together on at least one in a hundred invoices."""
    return baskets.product_affinity(cleaning.merchandise_purchase_lines(read_table(spark, data_dir, "invoice_lines")))


PRODUCT_AFFINITY_SQL = f"""
WITH held AS (SELECT DISTINCT invoice_no, description AS product FROM invoice_lines
              WHERE {sq.VALID_PURCHASE} AND {sq.NOISE_FREE}),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
per AS (SELECT product, count(*) AS k FROM held GROUP BY 1),
pairs AS (SELECT a.product, b.product AS bought_with, count(*) AS invoices
          FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.product <> b.product GROUP BY 1, 2)
SELECT pairs.product, bought_with, invoices, {sq.pct('invoices', 'n')} AS support_pct, {sq.pct('invoices', 'a.k')} AS confidence_pct,
       {sq.ratio('n * invoices', 'a.k * b.k', 2, in_scale=0)} AS lift
FROM pairs JOIN per a ON pairs.product = a.product JOIN per b ON bought_with = b.product, total
WHERE 100 * invoices >= n
"""
