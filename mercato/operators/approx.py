"""Cheap estimates for large feeds: distinct counts, quartiles and frequent items.

These use Spark's sketches, which merge partial states from every task instead of
sorting or holding distinct values: HyperLogLog++ for distinct counts and the
Greenwald–Khanna summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import is_valid_purchase
from mercato.operators.quality import measure_names, measure_values


def approx_monthly_active_customers(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasing customers per 'yyyy-MM' month (HyperLogLog++ with
    relative standard deviation ``rsd``; small counts are practically exact)."""
    per = invoices.where(is_valid_purchase()).groupBy(
        F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("_est"))
    return per.select("month", F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias("active_customers"))


def approx_quartiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 1.5·IQR fences of sales and profit. Each quartile is
    an actual value whose rank is within n/accuracy of the exact rank; a measure without
    values has nulls."""
    values = measure_values(lines).where(F.col("value").isNotNull())
    q = values.groupBy("measure").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return measure_names(lines).join(q, "measure", "left").select(
        "measure", q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(1.5) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(1.5) * (q3 - q1)).alias("upper_fence"),
    )


def frequent_stock_codes(invoices: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Stock codes on more than ``min_share`` of all lines, with their line counts.

    A grouped count with partial aggregation is already a one-pass, mergeable summary:
    each task ships one row per code it saw, so the counts are exact at no extra cost
    over a sketch."""
    n = invoices.select(F.count(F.lit(1))).scalar()
    per = invoices.groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_lines"))
    return per.where(F.col("est_lines") > n * F.lit(min_share))
