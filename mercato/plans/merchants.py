"""Card-fee reports over ``merchant_txns`` and ``merchant_accounts``.

Each function takes ``(spark, data_dir)``. ``merchant_interchange_report`` is a job: it
writes the monthly trend and top-merchant tables beside its summary. ``*_SQL`` constants
state the results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import merchants as ops
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table

DISTINCT_TXNS_CTE = """txns AS (
  SELECT txn_id, any_value(merchant_id) AS merchant_id, any_value(txn_ts) AS txn_ts, any_value(posted_ts) AS posted_ts,
         any_value(txn_category) AS txn_category, any_value(card_type) AS card_type, any_value(amount) AS amount,
         any_value(interchange_fee) AS interchange_fee
  FROM merchant_txns GROUP BY txn_id
)"""


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_txns")


def _distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ops.distinct_transactions(_txns(spark, data_dir), *columns)


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_accounts")


def merchant_interchange_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions without copies to a new folder, and from them the summary, the
    monthly trend and the top-merchant table; return the summary as written."""
    folder = fresh_folder(spark, "merchant_interchange_report")
    txns = write_tables(spark, folder, {"transactions": _distinct(
        spark, data_dir, "merchant_id", "txn_ts", "amount", "interchange_fee")})["transactions"]
    written = write_tables(spark, folder, {
        "monthly_trend": ops.monthly_trend(txns),
        "top_merchants": ops.top_merchants(txns, _accounts(spark, data_dir)),
        "summary": ops.interchange_summary(txns),
    })
    return written["summary"]


MERCHANT_INTERCHANGE_REPORT_SQL = f"""
WITH {DISTINCT_TXNS_CTE},
t AS (SELECT count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_volume,
             CAST(sum(interchange_fee) AS DECIMAL(38,2)) AS fee_revenue FROM txns)
SELECT txn_count, total_volume, {sq.ratio('total_volume', 'txn_count', 2)} AS avg_ticket, fee_revenue,
       {sq.pct('fee_revenue', 'total_volume')} AS effective_fee_rate
FROM t
"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_merchants(_distinct(spark, data_dir, "merchant_id", "amount", "interchange_fee"), _accounts(spark, data_dir))


TOP_MERCHANTS_SQL = f"""
WITH {DISTINCT_TXNS_CTE},
per AS (SELECT merchant_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
               CAST(coalesce(sum(interchange_fee), 0) AS DECIMAL(38,2)) AS fee_revenue
        FROM txns WHERE merchant_id IS NOT NULL GROUP BY 1),
t AS (SELECT sum(interchange_fee) AS total FROM txns),
top AS (SELECT * FROM per ORDER BY fee_revenue DESC, merchant_id LIMIT 10)
SELECT top.merchant_id, a.merchant_name, txn_count, volume, fee_revenue, {sq.pct('fee_revenue', 'total')} AS fee_share
FROM top LEFT JOIN merchant_accounts a ON top.merchant_id = a.merchant_id, t
"""


def merchant_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_trend(_distinct(spark, data_dir, "txn_ts", "amount", "interchange_fee"))


MERCHANT_MONTHLY_TREND_SQL = f"""
WITH {DISTINCT_TXNS_CTE},
per AS (SELECT CAST(date_trunc('month', txn_ts) AS DATE) AS month, count(*) AS txn_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS volume, CAST(sum(interchange_fee) AS DECIMAL(38,2)) AS fees
        FROM txns GROUP BY 1),
l AS (SELECT *, lag(volume) OVER (ORDER BY month) AS prev FROM per)
SELECT month, txn_count, volume, fees, {sq.pct('volume - prev', 'prev')} AS volume_growth_pct FROM l
"""


def interchange_fee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.interchange_fee_profile(
        _distinct(spark, data_dir, "txn_category", "card_type", "amount", "interchange_fee"))


INTERCHANGE_FEE_PROFILE_SQL = f"""
WITH {DISTINCT_TXNS_CTE},
per AS (SELECT txn_category, card_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
               CAST(sum(interchange_fee) AS DECIMAL(38,2)) AS fees FROM txns GROUP BY 1, 2)
SELECT txn_category, card_type, txn_count, volume, fees, {sq.pct('fees', 'volume')} AS effective_rate_pct FROM per
"""


def unknown_merchant_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unknown_merchant_txns(_txns(spark, data_dir), _accounts(spark, data_dir))


UNKNOWN_MERCHANT_TXNS_SQL = f"""
WITH {DISTINCT_TXNS_CTE}
SELECT txn_id, merchant_id, amount FROM txns t
WHERE merchant_id IS NULL OR NOT EXISTS (SELECT 1 FROM merchant_accounts a WHERE a.merchant_id = t.merchant_id)
"""


def late_posted_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_posted_txns(_txns(spark, data_dir))


LATE_POSTED_TXNS_SQL = f"""
WITH {DISTINCT_TXNS_CTE}
SELECT txn_id, merchant_id, txn_ts, posted_ts,
       date_diff('microsecond', txn_ts, posted_ts) // 60000000 AS delay_minutes
FROM txns WHERE date_diff('microsecond', txn_ts, posted_ts) > 86400000000
"""


def interchange_fee_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in fee revenue, split into volume, mix and rate effects."""
    return ops.interchange_fee_bridge(
        _distinct(spark, data_dir, "txn_ts", "txn_category", "card_type", "amount", "interchange_fee"))
