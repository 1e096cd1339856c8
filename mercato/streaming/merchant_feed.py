"""Streaming jobs over the card-transaction feed.

The feed arrives in posting order; redeliveries repeat a ``txn_id`` as exact copies,
possibly much later. By default de-duplication keeps every ``txn_id`` seen in the state
store, so a copy is recognised however late it comes.

With ``redelivery_window`` (e.g. ``"1 hour"``) the state is bounded instead: a watermark
on ``posted_ts`` trails the latest posting by that window and ``txn_id`` state is kept only
within it. Because genuine rows arrive in posting order, a row posted before the
watermark can only be a redelivery, and Spark drops it as late; copies inside the window
are caught by the state. Each transaction still counts once, with state proportional to
the window rather than to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY
from mercato.plans.merchants import DISTINCT_TXNS_CTE
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import SCHEMAS
from mercato.streaming.feeds import append_files, latest_rows, read_feed, upsert_stream


def distinct_feed(feed: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """The card feed with each ``txn_id`` once (see the module notes on the window)."""
    if redelivery_window is None:
        return feed.dropDuplicates(["txn_id"])
    # Watermarks need a zoned timestamp: the posting time read as UTC keeps its order
    # whatever the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    posted_at = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("posted_ts")))
    return (
        feed.withColumn("_posted_at", posted_at)
        .withWatermark("_posted_at", redelivery_window)
        .dropDuplicatesWithinWatermark(["txn_id"])
        .drop("_posted_at")
    )


def maintain_merchant_daily_fees(spark: SparkSession, feed_folder: str, out_folder: str,
                                 files_per_trigger: int | None = None, interval: str | None = None,
                                 redelivery_window: str | None = None) -> DataFrame:
    """Keep per-merchant daily counts, volume and fees current, counting each
    transaction once and late postings on their day of use. Returns the table."""
    feed = read_feed(spark, feed_folder, "merchant_txns", files_per_trigger)
    daily = distinct_feed(feed, redelivery_window).groupBy("merchant_id", F.to_date("txn_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("volume"),
        F.sum("interchange_fee").cast(MONEY).alias("fees"),
    )
    log = upsert_stream(daily, out_folder, "merchant_daily_fees_log", interval)
    return latest_rows(spark, log, ["merchant_id", "txn_date"])


def merchant_fee_stream(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    return maintain_merchant_daily_fees(spark, data_dir, out_folder or fresh_folder(spark, "merchant_fee_stream"))


MERCHANT_FEE_STREAM_SQL = f"""WITH {DISTINCT_TXNS_CTE}
SELECT merchant_id, CAST(txn_ts AS DATE) AS txn_date, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS volume, CAST(sum(interchange_fee) AS DECIMAL(38,2)) AS fees
FROM txns GROUP BY 1, 2"""


def write_distinct_transactions(spark: SparkSession, feed_folder: str, out_folder: str,
                                files_per_trigger: int | None = None, interval: str | None = None,
                                redelivery_window: str | None = None) -> DataFrame:
    """Append each transaction once to the ``transactions`` table. Returns the table."""
    feed = read_feed(spark, feed_folder, "merchant_txns", files_per_trigger)
    path = append_files(distinct_feed(feed, redelivery_window), out_folder, "transactions", interval)
    return spark.read.schema(SCHEMAS["merchant_txns"]).parquet(path)


def merchant_txn_dedup_stream(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    return write_distinct_transactions(spark, data_dir, out_folder or fresh_folder(spark, "merchant_txn_dedup_stream"))


MERCHANT_TXN_DEDUP_STREAM_SQL = f"""WITH {DISTINCT_TXNS_CTE}
SELECT txn_id, merchant_id, txn_ts, posted_ts, txn_category, card_type, amount, interchange_fee FROM txns"""
