"""Customer behaviour on purchases: revenue, Pareto point, bands, countries, RFM and
cancellations.

RFM follows the established scoring of this analysis: each of recency, frequency and
monetary is cut into five tiles over the customers sorted **descending**, ties by
customer id. So r = 5 is the most recent customer, while f = 5 and m = 5 are the least
frequent and the lowest spending, and 'Champions' are recent, rare buyers. Use
``scoring="conventional"`` for quintiles where 5 always means best.

Global orderings (tiles, Pareto rank) use :func:`mercato.functions.ranking.with_row_number`,
never a window without partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import (MONEY, is_cancellation, is_merchandise_text, pct, ratio,
                                           revenue)
from mercato.functions.ranking import exact_quantiles, ntile, with_row_number


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month of de-duplicated purchases (postage counts)."""
    return purchases.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"))


def customer_revenue(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.sum(revenue()).cast(MONEY).alias("revenue"))


def pareto_point(purchases: DataFrame, at: float = 20.0) -> DataFrame:
    """The first customer, ranked by revenue (ties by id), whose rounded rank share
    pct(rank, n) reaches ``at`` percent, with its revenue share, the cumulative share of
    ranks 1..i and the rank share."""
    per = customer_revenue(purchases)
    ranked = with_row_number(per, [F.col("revenue").desc(), F.col("customer_id").asc()], "rank")
    n = ranked.select(F.count(F.lit(1))).scalar()
    total = ranked.select(F.sum("revenue")).scalar()
    point = ranked.where(pct("rank", n) >= F.lit(at)).orderBy("rank").limit(1)
    cutoff = point.select("rank").scalar()
    cumulative = ranked.where(F.col("rank") <= cutoff).select(F.sum("revenue")).scalar()
    return point.select(
        "customer_id", "revenue",
        pct("revenue", total).alias("percentage_cont"),
        pct(cumulative, total).alias("cumulative_perc"),
        pct("rank", n).alias("customer_perc"),
    )


def _shares(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, pct(count_col, total))


def purchase_frequency_bands(valid: DataFrame) -> DataFrame:
    """Customers by distinct purchase invoices: 1 one-time, 2–5 occasional, otherwise
    frequent; count and share of all purchasing customers."""
    per = valid.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("invoices"))
    band = (F.when(F.col("invoices") == 1, "One-time buyers")
            .when(F.col("invoices").between(2, 5), "Occasional buyers")
            .otherwise("Frequent buyers"))
    counts = per.groupBy(band.alias("buyer_band")).agg(F.count(F.lit(1)).alias("customer_count"))
    return _shares(counts, "customer_count", "customer_share")


def invoice_value_bands(purchases: DataFrame, low: int = 100, high: int = 500) -> DataFrame:
    """Purchase invoices by total: below ``low`` Low, ``low``..``high`` inclusive Medium,
    above High; count and share of all purchase invoices."""
    per = purchases.groupBy("invoice_no").agg(F.sum(revenue()).alias("total"))
    band = (F.when(F.col("total") < low, "Low")
            .when(F.col("total") <= high, "Medium")
            .otherwise("High"))
    counts = per.groupBy(band.alias("value_band")).agg(F.count(F.lit(1)).alias("invoice_count"))
    return _shares(counts, "invoice_count", "invoice_share")


def country_contribution(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries by revenue with distinct customers and both shares, which are
    taken over all countries before the cut (a customer in two countries counts twice)."""
    per = purchases.groupBy("country").agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    total_rev = per.select(F.sum("revenue")).scalar()
    total_cust = per.select(F.sum("customers")).scalar()
    shared = per.select(
        "country", "revenue", "customers",
        pct("revenue", total_rev).alias("revenue_share"),
        pct("customers", total_cust).alias("customer_share"),
    )
    return shared.orderBy(F.col("revenue").desc(), F.col("country").asc()).limit(n)


# --- recency, frequency, monetary -------------------------------------------------------

def customer_activity(purchases: DataFrame) -> DataFrame:
    """Per customer: latest purchase time, distinct invoices and revenue."""
    return purchases.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum(revenue()).cast(MONEY).alias("monetary"),
    )


def rfm_metrics(purchases: DataFrame, offset_days: int = 0) -> DataFrame:
    """Per customer: last order time, frequency, monetary and recency in calendar days
    from the last order's date to the latest purchase date overall plus ``offset_days``."""
    act = customer_activity(purchases)
    latest = purchases.select(F.to_date(F.max("invoice_date"))).scalar()
    return act.select(
        "customer_id", F.col("last_purchase").alias("last_order_date"), "frequency", "monetary",
        F.datediff(F.date_add(latest, offset_days), F.to_date("last_purchase")).cast("int").alias("recency"),
    )


def segment_label(r: str = "r", f: str = "f") -> F.Column:
    """The first matching RFM rule; m plays no part."""
    r, f = F.col(r), F.col(f)
    return (
        F.when((r == 5) & (f >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal Customers")
        .when((r == 5) & (f <= 2), "New Customers")
        .when((r >= 4) & (f <= 2), "Potential Loyalists")
        .when((r <= 2) & (f >= 4), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost Customers")
        .otherwise("Average Customers")
    )


def rfm_scores(purchases: DataFrame, scoring: str = "descending") -> DataFrame:
    """Scored customers: last purchase, frequency, monetary, recency in days from the
    day after the latest purchase, quintiles r, f, m, ``rfm_score`` = 100r + 10f + m
    and the segment.

    ``scoring="descending"`` sorts all three metrics descending (r = 5 most recent,
    f = 5 and m = 5 lowest); ``"conventional"`` sorts frequency and monetary ascending so
    that 5 is always best. Ties go by customer id in every ordering. Each quintile is
    exact: a distributed row number and the NTILE arithmetic.
    """
    if scoring not in ("descending", "conventional"):
        raise ValueError("scoring must be 'descending' or 'conventional'")
    act = customer_activity(purchases).withColumn("_last_day", F.to_date("last_purchase"))
    up = scoring == "conventional"
    cid = F.col("customer_id").asc()
    # Recency descending is the last purchase day ascending, so r needs no scalar first.
    orders = {
        "r": [F.col("_last_day").asc(), cid],
        "f": [F.col("frequency").asc() if up else F.col("frequency").desc(), cid],
        "m": [F.col("monetary").asc() if up else F.col("monetary").desc(), cid],
    }
    scored, n = act, None
    for tile, order in orders.items():
        scored = with_row_number(scored, order, f"_{tile}_rank")
        if n is None:
            n = scored.select(F.count(F.lit(1))).scalar()
            latest = scored.select(F.max("_last_day")).scalar()
            scored = scored.withColumn(
                "recency_days", F.datediff(F.date_add(latest, 1), F.col("_last_day")).cast("int"))
        scored = scored.withColumn(tile, ntile(f"_{tile}_rank", n, 5)).drop(f"_{tile}_rank")
    return scored.select(
        "customer_id", "last_purchase", "frequency", "monetary", "recency_days", "r", "f", "m",
        (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("int").alias("rfm_score"),
        segment_label().alias("segment"),
    )


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return _shares(counts, "customer_count", "customer_share")


def segment_value(scores: DataFrame) -> DataFrame:
    """Per segment: customers, revenue, share of all revenue and the exact median
    customer value (mean of the two middle values for an even count)."""
    per = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(MONEY).alias("revenue"))
    total = scores.select(F.sum("monetary")).scalar()
    medians = exact_quantiles(scores, "segment", "monetary", [0.5], prefix="median_")
    return per.join(medians, "segment", "left").select(
        "segment", "customers", "revenue", pct("revenue", total).alias("revenue_share"),
        F.col("median_50").alias("median_value"),
    )


# --- cancellations -----------------------------------------------------------------------

REVIEW_START = "2010-12-01"
REVIEW_END = "2011-02-24"


def _window(start: str, end: str) -> F.Column:
    ts = F.col("invoice_date")
    return (ts >= F.to_timestamp_ntz(F.lit(start))) & (ts < F.to_timestamp_ntz(F.lit(end)))


def cancelled_products(invoices: DataFrame) -> DataFrame:
    """Cancellation lines of known customers with negative quantity and a merchandise
    description, over the whole history."""
    return invoices.where(
        is_cancellation() & F.col("customer_id").isNotNull() & (F.col("quantity") < 0) & is_merchandise_text()
    )


def product_cancellations(invoices: DataFrame, start: str = REVIEW_START, end: str = REVIEW_END) -> DataFrame:
    """Cancelled product lines in the review window [start, end); no de-duplication."""
    return cancelled_products(invoices).where(_window(start, end))


def top_cancelled_products(cancelled: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` descriptions with the most cancelled value and their share of all of it."""
    per = cancelled.groupBy("description").agg(F.sum(-revenue()).cast(MONEY).alias("canc_rev"))
    total = cancelled.select(F.sum(-revenue())).scalar()
    return (
        per.withColumn("canc_share", pct("canc_rev", total))
        .orderBy(F.col("canc_rev").desc(), F.col("description").asc()).limit(n)
    )


def cancellation_trend(invoices: DataFrame) -> DataFrame:
    """Monthly cancelled product value, cancellation invoices and cancelling customers."""
    return cancelled_products(invoices).groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum(-revenue()).cast(MONEY).alias("cancelled_value"),
        F.count_distinct("invoice_no").alias("cancel_invoices"),
        F.count_distinct("customer_id").alias("cancel_customers"),
    )


def cancellation_impact(purchases: DataFrame, cancelled: DataFrame,
                        start: str = REVIEW_START, end: str = REVIEW_END) -> DataFrame:
    """Cancelled product value in the window against merchandise purchase revenue in
    the same window: both, their difference and the ratio in percent."""
    bought = purchases.where(_window(start, end) & is_merchandise_text()).agg(
        F.sum(revenue()).cast(MONEY).alias("purchase_revenue"))
    lost = cancelled.agg(F.sum(-revenue()).cast(MONEY).alias("cancelled_value"))
    purchase_revenue = bought.select(F.coalesce("purchase_revenue", F.lit(0).cast(MONEY))).scalar()
    cancelled_value = lost.select(F.coalesce("cancelled_value", F.lit(0).cast(MONEY))).scalar()
    one = purchases.sparkSession.range(1)
    return one.select(
        purchase_revenue.alias("purchase_revenue"),
        cancelled_value.alias("cancelled_value"),
        (purchase_revenue - cancelled_value).cast(MONEY).alias("net_revenue"),
        pct(cancelled_value, purchase_revenue).alias("cancel_ratio"),
    )


def cancellation_by_segment(cancelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Cancelled value in the window per RFM segment of the cancelling customer;
    customers without purchases are 'Unsegmented'. Aggregated to one row per customer
    before the join, so a heavy customer's lines never shuffle to one task."""
    per_customer = cancelled.groupBy("customer_id").agg(F.sum(-revenue()).alias("value"))
    labelled = per_customer.join(scores.select("customer_id", "segment"), "customer_id", "left")
    per = labelled.groupBy(F.coalesce("segment", F.lit("Unsegmented")).alias("segment")).agg(
        F.sum("value").cast(MONEY).alias("cancelled_value"),
        F.count(F.lit(1)).alias("cancel_customers"),
    )
    total = per.select(F.sum("cancelled_value")).scalar()
    return per.withColumn("value_share", pct("cancelled_value", total))


def customer_cancelled_value(invoices: DataFrame) -> DataFrame:
    """Σ −revenue of every cancellation line per customer id, repeats included."""
    return (
        invoices.where(is_cancellation() & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.sum(-revenue()).cast(MONEY).alias("cancelled_value"))
    )



def segment_cancellation_rate(scores: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per RFM segment: customers, customers with any cancellation line (any date or
    description), their share, the cancelled value of all their cancellation lines and
    that value per segment customer. Cancellations are summed per customer before the
    join to the scored customers."""
    cancelled = customer_cancelled_value(invoices).withColumn("_cancelling", F.lit(1))
    joined = scores.select("customer_id", "segment").join(cancelled, "customer_id", "left")
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_cancelling").alias("cancelling_customers"),
        F.coalesce(F.sum("cancelled_value"), F.lit(0)).cast(MONEY).alias("cancelled_value"),
    )
    return per.select(
        "segment", "customers", "cancelling_customers",
        pct("cancelling_customers", "customers").alias("cancel_rate"),
        "cancelled_value",
        ratio("cancelled_value", "customers", 2).alias("value_per_customer"),
    )


def repeat_purchase_interval(purchases: DataFrame) -> DataFrame:
    """Per purchasing customer: distinct purchase invoices and the exact median of the
    calendar days between consecutive ones (null with a single invoice).

    Invoices are numbered across the cluster in (customer, time, invoice) order, and each
    is joined to its successor by (customer, number + 1): an equi-join on unique keys,
    so a customer with a third of all invoices is spread over many tasks instead of one
    window partition. Medians per customer rank distinct (customer, gap) counts.
    """
    invoices = purchases.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("invoice_date"))
    numbered = with_row_number(invoices, [F.col("customer_id").asc(), F.col("invoice_date").asc(),
                                          F.col("invoice_no").asc()], "_n")
    nxt = numbered.select(F.col("customer_id").alias("_c"), (F.col("_n") - 1).alias("_prev_n"),
                          F.col("invoice_date").alias("_next_date"))
    gaps = numbered.join(nxt, (F.col("customer_id") == F.col("_c")) & (F.col("_n") == F.col("_prev_n"))).select(
        "customer_id", F.datediff(F.to_date("_next_date"), F.to_date("invoice_date")).alias("gap_days"), "_n")
    medians = exact_quantiles(gaps, "customer_id", "gap_days", [0.5], prefix="median_", few_groups=False)
    counts = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
    return counts.join(medians, "customer_id", "left").select(
        "customer_id", "invoices", F.col("median_50").alias("median_interval_days"))


NEW_CUSTOMER = "New customer"


def rfm_segment_migration(purchases: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """How customers moved between RFM segments: each customer scored on the purchases
    before ``as_of`` (default: the first day of the quarter of the latest purchase) and
    scored on all purchases, counted per (from_segment, to_segment). Customers with no
    purchase before ``as_of`` come from 'New customer'. Both scorings are the full RFM
    scoring, each over its own purchases and latest date; the join is one row per
    customer on each side."""
    cutoff = as_of if as_of is not None else purchases.select(
        F.trunc(F.max("invoice_date"), "quarter")).scalar()
    earlier = rfm_scores(purchases.where(F.to_date("invoice_date") < cutoff)).select(
        "customer_id", F.col("segment").alias("from_segment"))
    now = rfm_scores(purchases).select("customer_id", F.col("segment").alias("to_segment"))
    moved = now.join(earlier, "customer_id", "left").select(
        F.coalesce("from_segment", F.lit(NEW_CUSTOMER)).alias("from_segment"), "to_segment")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
