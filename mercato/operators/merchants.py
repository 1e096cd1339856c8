"""Card-payment reporting for merchants: volume, interchange fees and feed health.

The feed delivers some transactions twice as exact copies. ``distinct_transactions``
keeps one row of each, and the reports that sum transactions expect its result, so that a
job can remove copies once for all of them. Refunds carry negative amounts and fees and are
summed as signed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY, pct, ratio


def distinct_transactions(txns: DataFrame, *columns: str) -> DataFrame:
    """``txn_id`` and ``columns`` (all, if none are named) once per transaction. Redeliveries
    are exact copies, so equal rows are the copies of one transaction."""
    return (txns.select("txn_id", *columns) if columns else txns).distinct()


def interchange_summary(txns: DataFrame) -> DataFrame:
    """One row: transaction count, volume, mean ticket, fee revenue and effective rate."""
    totals = txns.agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("total_volume"),
        F.sum("interchange_fee").cast(MONEY).alias("fee_revenue"),
    )
    return totals.select(
        "txn_count", "total_volume",
        ratio("total_volume", "txn_count", 2).alias("avg_ticket"),
        "fee_revenue",
        pct("fee_revenue", "total_volume").alias("effective_fee_rate"),
    )


def top_merchants(txns: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` merchants by fee revenue (ties by id) with count, volume and share of
    all fees; names are looked up for the n winners only."""
    per = txns.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("volume"),
        F.sum("interchange_fee").cast(MONEY).alias("_fees"),
    ).withColumn("fee_revenue", F.coalesce("_fees", F.lit(0).cast(MONEY)))
    total = per.select(F.sum("_fees")).scalar()
    leaders = per.where(F.col("merchant_id").isNotNull()).orderBy(
        F.col("fee_revenue").desc(), F.col("merchant_id").asc()).limit(n)
    names = accounts.select("merchant_id", "merchant_name")
    return leaders.join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "txn_count", "volume", "fee_revenue",
        pct("fee_revenue", total).alias("fee_share"),
    )


def monthly_trend(txns: DataFrame) -> DataFrame:
    """Per month of use: count, volume, fees and growth of volume over the nearest
    earlier month present (the window runs over one row per month)."""
    per = txns.groupBy(F.trunc("txn_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("volume"),
        F.sum("interchange_fee").cast(MONEY).alias("fees"),
    )
    prev = F.lag("volume").over(Window.orderBy("month"))
    return per.withColumn("_prev", prev).select(
        "month", "txn_count", "volume", "fees",
        pct(F.col("volume") - F.col("_prev"), "_prev").alias("volume_growth_pct"),
    )


def interchange_fee_profile(txns: DataFrame) -> DataFrame:
    """Effective fee rate per (transaction category, card type)."""
    per = txns.groupBy("txn_category", "card_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("volume"),
        F.sum("interchange_fee").cast(MONEY).alias("fees"),
    )
    return per.withColumn("effective_rate_pct", pct("fees", "volume"))


def unknown_merchant_txns(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions of the feed whose merchant is missing or not among the merchant accounts.
    Copies are removed from these alone."""
    known = accounts.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    return (
        txns.select("txn_id", "merchant_id", "amount").join(known, "merchant_id", "left_anti")
        .select("txn_id", "merchant_id", "amount").distinct()
    )


def late_posted_txns(txns: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Transactions of the feed posted more than ``max_delay_hours`` after use, with the delay
    in whole minutes (rounded down). Copies are removed from these alone."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("txn_ts"), F.col("posted_ts"))
    return (
        txns.where(delay_us > F.lit(max_delay_hours * 3600 * 1_000_000))
        .select("txn_id", "merchant_id", "txn_ts", "posted_ts",
                F.floor(delay_us / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"))
        .distinct()
    )


def interchange_fee_bridge(txns: DataFrame) -> DataFrame:
    """Per month of use: the fees, their change from the nearest earlier month present, and
    three effects that add up to it.

    The volume effect is what the change in volume would bring at the earlier month's overall
    fee rate; the mix effect, what the shift between (category, card type) groups adds at each
    group's earlier rate (the overall one for a group without volume then); the rate effect is
    the rest. The first month has no change and no effects, a month after one without volume
    no effects. Transactions are summed per month and group first, and the window runs over
    one row per month.
    """
    group = ["txn_category", "card_type"]
    cells = txns.groupBy(F.trunc("txn_ts", "month").alias("month"), *group).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("volume"),
        F.coalesce(F.sum("interchange_fee"), F.lit(0)).cast(MONEY).alias("fees"))
    earlier = Window.orderBy("month")
    months = cells.groupBy("month").agg(F.sum("volume").cast(MONEY).alias("volume"), F.sum("fees").cast(MONEY).alias("fees"))
    months = months.select("month", "volume", "fees", *[F.lag(c).over(earlier).alias(f"previous_{c}") for c in months.columns])
    overall = _rate("previous_fees", "previous_volume")
    before = cells.select(F.col("month").alias("previous_month"), *[F.col(c).alias(f"_{c}") for c in group],
                          _rate("fees", "volume").alias("group_rate"))
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    expected = (
        cells.select("month", *group, F.col("volume").alias("group_volume"))
        .join(months.select("month", F.col("previous_month").alias("_before"), overall.alias("overall")), "month")
        .join(before, [F.col("_before") == F.col("previous_month"), *same_group], "left")
        .groupBy("month").agg(F.sum(F.col("group_volume").cast("double") * F.coalesce("group_rate", "overall")).alias("expected"))
    )
    at_old_rate = F.col("volume").cast("double") * overall
    return months.join(expected, "month").select(
        "month", "fees", (F.col("fees") - F.col("previous_fees")).cast(MONEY).alias("fee_change"),
        ((F.col("volume") - F.col("previous_volume")).cast("double") * overall).alias("volume_effect"),
        (F.col("expected") - at_old_rate).alias("mix_effect"),
        F.when(overall.isNotNull(), F.col("fees").cast("double") - F.col("expected")).alias("rate_effect"))


def _rate(fees: str, volume: str) -> Column:
    return F.when(F.col(volume) != 0, F.col(fees).cast("double") / F.col(volume).cast("double"))
