"""Entry-product cohorts: what a customer bought first, and whether they came back.

A product is identified by its description. A customer's *entry product* is the single
highest-value merchandise line on their first purchase day, across all invoices of that
day (ties to the smallest description). Retention means buying merchandise again in the
next **calendar** month, not within 30 days. A customer counts as cancelling when any
line with their id is on a cancellation invoice, whatever its date or description.

Everything is keyed by customer and aggregated before any join, so a customer holding
a large share of all lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY, is_cancellation, pct, ratio, revenue

TOP_PRODUCTS = "Top Products"
OTHER_PRODUCTS = "Other"


def entry_products(merch: DataFrame) -> DataFrame:
    """Per customer: the first purchase date and the entry product.

    One aggregate: ``min`` over the struct (day, −revenue, description) orders lines by
    day, then value descending, then description, so its fields are the first day and
    that day's best line. Partial aggregation keeps one struct per customer and task.
    """
    best = F.min(F.struct(
        F.to_date("invoice_date").alias("day"), (-revenue()).alias("neg_value"),
        F.col("description").alias("description"),
    ))
    return merch.groupBy("customer_id").agg(best.alias("b")).select(
        "customer_id", F.col("b.description").alias("entry_product"), F.col("b.day").alias("first_order_date"))


def description_revenue(merch: DataFrame) -> DataFrame:
    return merch.groupBy("description").agg(F.sum(revenue()).cast(MONEY).alias("revenue"))


def _top_threshold(per_description: DataFrame, top: int) -> F.Column:
    """The smallest of the ``top`` largest distinct revenue values, as a scalar."""
    leaders = per_description.select("revenue").distinct().orderBy(F.col("revenue").desc()).limit(top)
    return leaders.select(F.min("revenue")).scalar()


def product_groups(merch: DataFrame, top: int = 3) -> DataFrame:
    """Each description with its revenue and group: 'Top Products' when its revenue is
    among the ``top`` largest distinct values (ties all included), else 'Other'."""
    per = description_revenue(merch)
    threshold = _top_threshold(per, top)
    return per.withColumn(
        "product_group", F.when(F.col("revenue") >= threshold, TOP_PRODUCTS).otherwise(OTHER_PRODUCTS))


def with_product_group(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entry products labelled with their group. Only the 'Top Products' descriptions
    (a handful of rows) are joined to the customers, so the join never shuffles
    customers by a popular description."""
    top = groups.where(F.col("product_group") == TOP_PRODUCTS).select(
        F.col("description").alias("entry_product"), F.lit(True).alias("_top"))
    return entries.join(top, "entry_product", "left").withColumn(
        "product_group", F.when(F.col("_top"), TOP_PRODUCTS).otherwise(OTHER_PRODUCTS)).drop("_top")


def cancelling_customers(invoices: DataFrame) -> DataFrame:
    """Distinct customer ids with any cancellation line."""
    return invoices.where(is_cancellation() & F.col("customer_id").isNotNull()).select("customer_id").distinct()


def customer_base(merch: DataFrame, invoices: DataFrame, top: int = 3, fanout: bool = False,
                  entries: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """One row per merchandise customer: entry product and group, merchandise revenue,
    distinct merchandise invoices, last purchase date and cancelled revenue (Σ −revenue
    of every cancellation line with their id, 0 if none).

    Each side is aggregated per customer before the join, so sums are true sums. With
    ``fanout=True`` the result reproduces a line-level join of purchases to
    cancellations on customer alone, which multiplies revenue by the customer's
    cancellation line count (at least one) and cancelled revenue by their purchase line
    count; the multiplication is applied to the per-customer sums, with no pairing of
    lines. ``entries`` and ``groups`` may be passed when already computed.
    """
    entries = entries if entries is not None else entry_products(merch)
    groups = groups if groups is not None else product_groups(merch, top)
    per = merch.groupBy("customer_id").agg(
        F.sum(revenue()).cast(MONEY).alias("total_revenue"),
        F.count_distinct("invoice_no").alias("purchase_frequency"),
        F.to_date(F.max("invoice_date")).alias("last_purchase_date"),
        F.count(F.lit(1)).alias("_lines"),
    )
    cancels = invoices.where(is_cancellation() & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(-revenue()).alias("_cancelled"), F.count(F.lit(1)).alias("_cancel_lines"))
    joined = (
        with_product_group(entries.select("customer_id", "entry_product"), groups)
        .join(per, "customer_id")
        .join(cancels, "customer_id", "left")
    )
    cancelled = F.coalesce(F.col("_cancelled"), F.lit(0))
    total = F.col("total_revenue")
    if fanout:
        total = total * F.greatest(F.coalesce(F.col("_cancel_lines"), F.lit(0)), F.lit(1))
        cancelled = cancelled * F.col("_lines")
    return joined.select(
        "customer_id", "entry_product", "product_group",
        total.cast(MONEY).alias("total_revenue"), "purchase_frequency", "last_purchase_date",
        cancelled.cast(MONEY).alias("cancelled_revenue"),
    )


def customer_months(merch_lines: DataFrame) -> DataFrame:
    """Distinct (customer, month start) pairs with a merchandise line."""
    return merch_lines.select("customer_id", F.trunc("invoice_date", "month").alias("month")).distinct()


def next_month_retention(merch_lines: DataFrame) -> DataFrame:
    """Per merchandise customer: the first purchase month and ``retained`` = 1 when they
    bought merchandise in the following calendar month. A join of each customer's first
    month plus one to their distinct active months."""
    months = customer_months(merch_lines)
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    follow = months.select("customer_id", F.col("month").alias("_next"), F.lit(1).alias("_hit"))
    joined = first.join(
        follow,
        (first.customer_id == follow.customer_id) & (F.add_months(first.first_month, 1) == follow._next),
        "left",
    )
    return joined.select(
        first.customer_id, "first_month", F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("retained"))


def customer_behavior(merch: DataFrame, merch_lines: DataFrame, invoices: DataFrame, top: int = 3,
                      entries: DataFrame | None = None, groups: DataFrame | None = None,
                      retention: DataFrame | None = None, cancelling: DataFrame | None = None) -> DataFrame:
    """Per merchandise customer: first month, entry-product group, retention flag and
    ``cancelled_customers`` = 1 when any line with their id is a cancellation.
    ``entries``, ``groups``, ``retention`` and ``cancelling`` (one row per cancelling
    customer) may be passed when already computed."""
    entries = entries if entries is not None else entry_products(merch)
    groups = groups if groups is not None else product_groups(merch, top)
    retention = retention if retention is not None else next_month_retention(merch_lines)
    labelled = with_product_group(entries.select("customer_id", "entry_product"), groups)
    cancelling = cancelling if cancelling is not None else cancelling_customers(invoices)
    flags = cancelling.select("customer_id", F.lit(1).alias("_cancel"))
    return (
        retention
        .join(labelled.select("customer_id", "product_group"), "customer_id", "left")
        .join(flags, "customer_id", "left")
        .select("customer_id", "first_month", "product_group", "retained",
                F.coalesce("_cancel", F.lit(0)).cast("int").alias("cancelled_customers"))
    )


COHORT_CUTOFF = "2011-02-01"


def entry_product_cohorts(behavior: DataFrame, before: str = COHORT_CUTOFF, min_size: int = 30) -> DataFrame:
    """Per product group and first month before ``before``: customers, retained and
    cancelled counts and rates; only cells with strictly more than ``min_size``."""
    cells = behavior.where(F.col("first_month") < F.to_date(F.lit(before))).groupBy(
        "product_group", "first_month").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("retained").cast("bigint").alias("retained_customers"),
        F.sum("cancelled_customers").cast("bigint").alias("cancelled_customers"),
    )
    return cells.where(F.col("total_customers") > min_size).select(
        "product_group", "first_month", "total_customers", "retained_customers",
        pct("retained_customers", "total_customers").alias("retention_rate"),
        "cancelled_customers", pct("cancelled_customers", "total_customers").alias("cancellation_rate"),
    )


def cohort_retention_matrix(merch_lines: DataFrame) -> DataFrame:
    """Per acquisition month and month offset: active customers, cohort size and
    retention rate. Months are joined to each customer's first month on customer id;
    both sides hold at most one row per customer and month."""
    months = customer_months(merch_lines)
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohort, "customer_id").withColumn(
        "month_offset",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    cells = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        pct("active_customers", "cohort_size").alias("retention_rate"),
    )


def entry_product_value(base: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per entry product: customers, revenue per customer, retention rate and
    cancellation rate of the customers it brought in."""
    joined = base.select("customer_id", "entry_product", "total_revenue").join(
        behavior.select("customer_id", "retained", "cancelled_customers"), "customer_id")
    per = joined.groupBy("entry_product").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").alias("_revenue"),
        F.sum("retained").alias("_retained"),
        F.sum("cancelled_customers").alias("_cancelled"),
    )
    return per.select(
        "entry_product", "customers",
        ratio("_revenue", "customers", 2).alias("revenue_per_customer"),
        pct("_retained", "customers").alias("retention_rate"),
        pct("_cancelled", "customers").alias("cancellation_rate"),
    )


def customer_360(scores: DataFrame, behavior: DataFrame, cancelled_value: DataFrame) -> DataFrame:
    """One profile per scored customer: segment and monetary value, cohort month,
    entry-product group, retention and cancellation flags (null without merchandise),
    and cancelled value (0 if none)."""
    return (
        scores.select("customer_id", "segment", "monetary")
        .join(behavior.select("customer_id", "first_month", "product_group", "retained", "cancelled_customers"),
              "customer_id", "left")
        .join(cancelled_value, "customer_id", "left")
        .select("customer_id", "segment", "monetary", "first_month", "product_group", "retained",
                "cancelled_customers",
                F.coalesce("cancelled_value", F.lit(0).cast(MONEY)).cast(MONEY).alias("cancelled_value"))
    )


def entry_product_retention_matrix(merch: DataFrame, merch_lines: DataFrame, top: int = 3,
                                   entries: DataFrame | None = None,
                                   groups: DataFrame | None = None) -> DataFrame:
    """The cohort retention matrix split by entry-product group: per (group, acquisition
    month, month offset) the active customers, the size of that group's cohort and the
    retention rate. Each customer's group is joined once per customer, so every side of
    every join holds at most one row per customer and month."""
    entries = entries if entries is not None else entry_products(merch)
    groups = groups if groups is not None else product_groups(merch, top)
    labelled = with_product_group(entries.select("customer_id", "entry_product"), groups).select(
        "customer_id", "product_group")
    months = customer_months(merch_lines)
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month")).join(labelled, "customer_id")
    active = months.join(cohort, "customer_id").withColumn(
        "month_offset",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    cells = active.groupBy("product_group", "cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohort.groupBy("product_group", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, ["product_group", "cohort_month"]).select(
        "product_group", "cohort_month", "month_offset", "active_customers", "cohort_size",
        pct("active_customers", "cohort_size").alias("retention_rate"),
    )
