"""Continuous staging of the invoice feed and monthly revenue maintained from it.

The feed arrives in ``line_id`` order and repeats some lines under a new ``line_id``;
late lines still belong to the month of their invoice date. Both jobs keep exact
state (every content key seen), so a repeat arriving any time later is still
recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import sql_text as sq
from mercato.functions.expressions import MONEY, is_cancellation, is_valid_purchase, revenue
from mercato.operators.cleaning import INVOICE_COLUMNS
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import INVOICE_CONTENT, SCHEMAS
from mercato.streaming.feeds import append_files, latest_rows, read_feed, upsert_stream


def stage_invoice_feed(spark: SparkSession, feed_folder: str, out_folder: str,
                       files_per_trigger: int | None = None,
                       interval: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage the files of the feed available now: cancellation lines are appended to
    ``cancellations``; valid purchases keep one row per content, with the smallest
    ``line_id`` seen (a streaming ``min`` per content key in update mode). Returns the
    purchases and cancellations tables as they stand (with ``interval`` the two
    queries keep running in the background and the tables grow as files arrive)."""
    feed = read_feed(spark, feed_folder, "invoice_lines", files_per_trigger)
    cancels = append_files(feed.where(is_cancellation()), out_folder, "cancellations", interval)
    firsts = feed.where(is_valid_purchase()).groupBy(*INVOICE_CONTENT).agg(F.min("line_id").alias("line_id"))
    log = upsert_stream(firsts, out_folder, "purchases_log", interval)
    purchases = latest_rows(spark, log, INVOICE_CONTENT).select(*INVOICE_COLUMNS)
    return purchases, spark.read.schema(SCHEMAS["invoice_lines"]).parquet(cancels)


def invoice_feed_stream_staging(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Stage the whole invoice feed of ``data_dir`` as a stream; returns the purchases."""
    purchases, _ = stage_invoice_feed(spark, data_dir, out_folder or fresh_folder(spark, "invoice_feed_stream_staging"))
    return purchases


INVOICE_FEED_STREAM_STAGING_SQL = f"""WITH {sq.PURCHASES_CTE}
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM purchases"""


def maintain_monthly_revenue(spark: SparkSession, feed_folder: str, out_folder: str,
                             files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Keep monthly purchase revenue current: repeats are dropped with exact streaming
    de-duplication on content, then revenue is summed per 'yyyy-MM' month of the invoice
    date in update mode. Returns the table as it stands."""
    feed = read_feed(spark, feed_folder, "invoice_lines", files_per_trigger)
    unique = feed.where(is_valid_purchase()).dropDuplicates(INVOICE_CONTENT)
    monthly = unique.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"))
    log = upsert_stream(monthly, out_folder, "monthly_revenue_log", interval)
    return latest_rows(spark, log, ["month"])


def invoice_revenue_stream(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    return maintain_monthly_revenue(spark, data_dir, out_folder or fresh_folder(spark, "invoice_revenue_stream"))


INVOICE_REVENUE_STREAM_SQL = f"""WITH {sq.PURCHASES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
FROM purchases GROUP BY 1"""
