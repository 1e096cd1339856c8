"""Sales, return and profit reporting over order lines.

Every report takes the raw order lines (and, where returns matter, the return notices)
as DataFrames. A line is *returned* when its order id equals some return notice's
order id, exactly as text; the notice's ``returned`` value is not consulted and a
repeated notice never multiplies a line, because lines are matched against the
distinct returned ids. *Net* lines are the others, so gross = returned + net.

Grand totals used as denominators are scalar subqueries (``DataFrame.scalar``): Spark
runs them once and inlines the value, with no join and no single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY, RATE, pct, percent_text, ratio
from mercato.functions.grouping import together


# --- return flags ---------------------------------------------------------------------

def returned_order_ids(returns: DataFrame) -> DataFrame:
    """Distinct order ids named by return notices."""
    return returns.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def flag_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Order lines with a boolean ``is_returned``."""
    ids = returned_order_ids(returns).withColumn("is_returned", F.lit(True))
    return (
        lines.join(ids, "order_id", "left")
        .withColumn("is_returned", F.coalesce(F.col("is_returned"), F.lit(False)))
    )


def net_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines whose order was not returned (an anti join: no flag column needed)."""
    return lines.join(returned_order_ids(returns), "order_id", "left_anti")


def returned_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines whose order was returned, each once however many notices name it."""
    return lines.join(returned_order_ids(returns), "order_id", "left_semi")


def _net(c: str) -> Column:
    return F.when(~F.col("is_returned"), F.col(c))


def _money_sum(c: str | Column) -> Column:
    return F.sum(c).cast(MONEY)


def return_status(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Every order line with status RETURNED or NOT_RETURNED."""
    return flag_returns(lines, returns).select(
        "row_id", "order_id", "sales", "profit",
        F.when(F.col("is_returned"), "RETURNED").otherwise("NOT_RETURNED").alias("status"),
    )


# --- headline KPIs --------------------------------------------------------------------

KPI_MEASURES = (
    "TOTAL_ORDERS",
    "GROSS_SALES", "RETURNED_SALES", "NET_SALES",
    "GROSS_PROFIT", "RETURNED_PROFIT", "NET_PROFIT",
    "GROSS_QUANTITY", "RETURNED_QUANTITY", "NET_QUANTITY",
)


def kpi_summary(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Ten (measure_name, measure_value) rows: order count, then gross, returned and net
    sales, profit and quantity. Empty sums are 0.

    The nine sums are one global aggregate over the return-flagged lines, so each task
    ships one partial row. The distinct order count is a separate aggregate over the
    order id column alone: kept in the same aggregate it would make Spark shuffle every
    partial sum by order id."""
    flagged = flag_returns(lines, returns)
    orders = lines.select(F.count_distinct("order_id")).scalar()
    aggs = []
    for measure in ("sales", "profit", "quantity"):
        tag = measure.upper()
        aggs += [
            F.coalesce(F.sum(measure).cast(MONEY), F.lit(0).cast(MONEY)).alias(f"GROSS_{tag}"),
            F.coalesce(F.sum(F.when(F.col("is_returned"), F.col(measure))).cast(MONEY),
                       F.lit(0).cast(MONEY)).alias(f"RETURNED_{tag}"),
            F.coalesce(F.sum(_net(measure)).cast(MONEY), F.lit(0).cast(MONEY)).alias(f"NET_{tag}"),
        ]
    wide = flagged.agg(*aggs).withColumn("TOTAL_ORDERS", orders.cast(MONEY))
    return wide.unpivot([], list(KPI_MEASURES), "measure_name", "measure_value")


def return_rate(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of distinct orders that were returned, as text such as '8.07%'. Reduced to
    order grain before the join, so each order is looked up once."""
    orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    flagged = flag_returns(orders, returns)
    counts = flagged.agg(
        F.count_if(F.col("is_returned")).alias("a"), F.count(F.lit(1)).alias("b")
    )
    return counts.select(percent_text(pct("a", "b")).alias("return_percent"))


def net_profit_margin(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Net profit as a percentage of net sales, as text such as '12.48%'."""
    net = net_lines(lines, returns)
    totals = net.agg(F.sum("profit").alias("p"), F.sum("sales").alias("s"))
    return totals.select(percent_text(pct("p", "s"), thousands=False).alias("net_profit_margin"))


# --- gross sales breakdowns -----------------------------------------------------------

def _gross_total(lines: DataFrame) -> Column:
    return lines.select(F.sum("sales")).scalar()


def sales_share(lines: DataFrame, by: str) -> DataFrame:
    """Gross sales per value of ``by`` (null is a group) with its share of all sales as
    text, e.g. '12.34%'."""
    grouped = lines.groupBy(by).agg(_money_sum("sales").alias("total_sales"))
    return grouped.withColumn(
        "percentage_of_total", percent_text(pct("total_sales", _gross_total(lines)))
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    return sales_share(lines, "category")


def sales_by_sub_category(lines: DataFrame) -> DataFrame:
    return sales_share(lines, "sub_category")


def sales_by_segment(lines: DataFrame) -> DataFrame:
    return sales_share(lines, "segment")


def sales_by_state(lines: DataFrame) -> DataFrame:
    """Gross sales per state, its share, and a rank with gaps after ties. The rank is
    a window over the per-state totals, one row per state."""
    shares = sales_share(lines, "state")
    return shares.withColumn(
        "sales_rnk", F.rank().over(Window.orderBy(F.col("total_sales").desc())).cast("int")
    )


def category_participation(lines: DataFrame) -> DataFrame:
    """Distinct customers per category and each category's share of the sum of those
    counts (a customer buying in two categories counts in both)."""
    counts = lines.groupBy("category").agg(F.count_distinct("customer_id").alias("customer_count"))
    total = counts.select(F.sum("customer_count")).scalar()
    return counts.withColumn("percent_of_customers", percent_text(pct("customer_count", total)))


def sales_by_customer(lines: DataFrame) -> DataFrame:
    """Gross sales per customer name; customers sharing a name merge."""
    return lines.groupBy("customer_name").agg(_money_sum("sales").alias("total_sales"))


def sales_by_year(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(_money_sum("sales").alias("total_sales"))
    )


def _sales_with_running_total(lines: DataFrame, part: str, fn) -> DataFrame:
    per = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("order_year"),
                 fn("order_date").cast("int").alias(part))
        .agg(_money_sum("sales").alias("total_sales"))
    )
    running = Window.partitionBy("order_year").orderBy(part).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.withColumn("running_total", F.sum("total_sales").over(running).cast(MONEY))


def sales_by_quarter(lines: DataFrame) -> DataFrame:
    """Quarterly gross sales with a running total that restarts each year."""
    return _sales_with_running_total(lines, "order_quarter", F.quarter)


def sales_by_month(lines: DataFrame) -> DataFrame:
    """Monthly gross sales with a running total that restarts each year."""
    return _sales_with_running_total(lines, "order_month", F.month)


def ship_mode_cost(lines: DataFrame) -> DataFrame:
    """Gross sales, profit and estimated cost Σ(sales − profit) per ship mode."""
    return lines.groupBy("ship_mode").agg(
        _money_sum("sales").alias("total_sales"),
        _money_sum("profit").alias("total_profit"),
        _money_sum(F.col("sales") - F.col("profit")).alias("estimated_cost"),
    )


# --- net analyses ---------------------------------------------------------------------

def _customer_net_sales(flagged: DataFrame, keys: list[str]) -> DataFrame:
    return (
        flagged.where(F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(_net("sales")), F.lit(0)).cast(MONEY).alias("net_sales"))
    )


def above_average_customers(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Customers (id and name) whose net sales are strictly above the mean net sales
    per customer; fully returned customers count as 0 in the mean. The comparison is
    exact: net_sales × customers > total."""
    per = _customer_net_sales(flag_returns(lines, returns), ["customer_id", "customer_name"])
    total = per.select(F.sum("net_sales")).scalar()
    groups = per.select(F.count(F.lit(1))).scalar()
    return (
        per.where(F.col("net_sales") * groups > total)
        .withColumn("avg_customer_sales", ratio(total, groups, 6, 1, "decimal(38,6)"))
    )


def top_customers_per_category(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per category, the customers with the most distinct non-returned orders; ties
    are all kept. ``dense_rank() == 1`` lets Spark drop losing rows before the shuffle
    (a per-partition group limit)."""
    flagged = flag_returns(lines, returns).where(F.col("customer_id").isNotNull())
    per = flagged.groupBy("category", "customer_id", "customer_name").agg(
        F.count_distinct(F.when(~F.col("is_returned"), F.col("order_id"))).alias("net_orders")
    )
    best = Window.partitionBy("category").orderBy(F.col("net_orders").desc())
    return per.withColumn("_rank", F.dense_rank().over(best)).where("_rank = 1").drop("_rank")


def top_products_per_category(lines: DataFrame, returns: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` products per category by net sales, with mean net discount (two
    places, half away from zero) and net profit; groups with no net line sort last
    with null measures."""
    flagged = flag_returns(lines, returns)
    per = flagged.groupBy("category", "sub_category", "product_id", "product_name").agg(
        F.sum(_net("sales")).cast(MONEY).alias("net_sales"),
        ratio(F.sum(_net("discount")), F.count(_net("discount")), 2).alias("avg_discount"),
        F.sum(_net("profit")).cast(MONEY).alias("net_profit"),
    )
    order = Window.partitionBy("category").orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(), F.col("sub_category").asc_nulls_first(),
    )
    ranked = per.withColumn("product_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("product_rank") <= n)


def yoy_growth(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Net sales per order year with the previous present year's value, the difference
    and the growth percentage. The window runs over one row per year."""
    flagged = flag_returns(lines, returns).where(F.col("order_date").isNotNull())
    per = flagged.groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.coalesce(F.sum(_net("sales")), F.lit(0)).cast(MONEY).alias("net_sales")
    )
    prev = F.lag("net_sales").over(Window.orderBy("order_year"))
    return (
        per.withColumn("previous_year_sales", prev.cast(MONEY))
        .withColumn("sales_difference", (F.col("net_sales") - F.col("previous_year_sales")).cast(MONEY))
        .withColumn("growth_pct", pct("sales_difference", "previous_year_sales"))
    )


def best_ship_mode(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per region, the ship modes with the highest net profit (ties kept), with their
    share of the net profit of all (region, ship mode) groups."""
    flagged = flag_returns(lines, returns)
    per = flagged.groupBy("region", "ship_mode").agg(
        F.coalesce(F.sum(_net("profit")), F.lit(0)).cast(MONEY).alias("net_profit")
    )
    total = per.select(F.sum("net_profit")).scalar()
    best = Window.partitionBy("region").orderBy(F.col("net_profit").desc())
    return (
        per.withColumn("_rank", F.dense_rank().over(best)).where("_rank = 1").drop("_rank")
        .withColumn("profit_share", pct("net_profit", total))
    )


def return_cost_impact(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned line count with their sales, profit and cost Σ(sales − profit)."""
    ret = returned_lines(lines, returns)
    return ret.agg(
        F.count(F.lit(1)).alias("total_returns"),
        _money_sum("sales").alias("returned_sales"),
        _money_sum("profit").alias("returned_profit"),
        _money_sum(F.col("sales") - F.col("profit")).alias("returned_cost"),
    )


def discount_by_customer_value(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean of per-customer mean net discounts for 'High value customers' (net sales
    above the mean over customers) and 'Other Customers'; both levels are rounded half
    away from zero to six places, and customers with no net discount are skipped."""
    flagged = flag_returns(lines, returns).where(F.col("customer_id").isNotNull())
    per = flagged.groupBy("customer_id").agg(
        F.coalesce(F.sum(_net("sales")), F.lit(0)).cast(MONEY).alias("net_sales"),
        ratio(F.sum(_net("discount")), F.count(_net("discount")), 6, 1, "decimal(18,6)")
        .alias("customer_discount"),
    )
    total = per.select(F.sum("net_sales")).scalar()
    customers = per.select(F.count(F.lit(1))).scalar()
    labelled = per.withColumn(
        "customer_group",
        F.when(F.col("net_sales") * customers > total, "High value customers").otherwise("Other Customers"),
    )
    return labelled.groupBy("customer_group").agg(
        ratio(F.sum("customer_discount"), F.count("customer_discount"), 6, 1, "decimal(18,6)",
              in_scale=6).alias("avg_discount")
    )


# --- net trend, breakdown and leaders ---------------------------------------------------

GRAINS = ("year", "quarter", "month")


def net_trend(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Net sales, profit and quantity per period at year, quarter and month grain.
    Each line is expanded to its three periods and aggregated once, so the lines are
    scanned and shuffled a single time."""
    net = net_lines(lines, returns).where(F.col("order_date").isNotNull())
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), F.trunc("order_date", g).alias("period_start"))
        for g in GRAINS
    ])
    exploded = net.select(F.explode(periods).alias("p"), "sales", "profit", "quantity")
    return exploded.groupBy("p.grain", "p.period_start").agg(
        _money_sum("sales").alias("net_sales"),
        _money_sum("profit").alias("net_profit"),
        F.sum("quantity").cast("bigint").alias("net_quantity"),
    )


def _by_dimensions(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions
    ])
    return df.select(F.explode(pairs).alias("d"), "sales", "profit", "quantity").select(
        "d.dimension", "d.value", "sales", "profit", "quantity"
    )


BREAKDOWN_DIMENSIONS = ("region", "state", "category", "sub_category", "product_id")


def net_breakdown(lines: DataFrame, returns: DataFrame,
                  dimensions: tuple[str, ...] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Net sales, profit, quantity, margin and sales share per value of each dimension
    (null is a value), from one scan of the net lines."""
    net = net_lines(lines, returns)
    total = net.select(F.sum("sales")).scalar()
    per = _by_dimensions(net, dimensions).groupBy("dimension", "value").agg(
        _money_sum("sales").alias("net_sales"),
        _money_sum("profit").alias("net_profit"),
        F.sum("quantity").cast("bigint").alias("net_quantity"),
    )
    return per.select(
        "dimension", "value", "net_sales", "net_profit", "net_quantity",
        pct("net_profit", "net_sales").alias("margin_pct"),
        pct("net_sales", total).alias("sales_share_pct"),
    )


LOSS_DIMENSIONS = ("category", "sub_category", "product_id")


def loss_makers(lines: DataFrame, returns: DataFrame,
                dimensions: tuple[str, ...] = LOSS_DIMENSIONS) -> DataFrame:
    """Categories, sub-categories and products whose net profit is negative."""
    per = _by_dimensions(net_lines(lines, returns), dimensions).groupBy("dimension", "value").agg(
        _money_sum("sales").alias("net_sales"), _money_sum("profit").alias("net_profit")
    )
    return per.where(F.col("net_profit") < 0)


def top_customers(lines: DataFrame, returns: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers by net sales, net profit and net quantity (ties by customer
    id). A per-measure ``row_number`` limit, which Spark applies per partition before
    shuffling, so only n rows per measure and partition move."""
    net = net_lines(lines, returns).where(F.col("customer_id").isNotNull())
    per = net.groupBy("customer_id").agg(
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.sum("quantity").cast(MONEY).alias("quantity"),
    )
    long = per.unpivot(["customer_id"], ["sales", "profit", "quantity"], "measure", "value")
    order = Window.partitionBy("measure").orderBy(F.col("value").desc_nulls_last(), F.col("customer_id"))
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("measure", "rank", "customer_id", "value")


def excess_loss_lines(lines: DataFrame) -> DataFrame:
    """Lines whose loss exceeds their sale amount (profit < −sales)."""
    return lines.where(F.col("profit") < -F.col("sales")).select("row_id", "sales", "profit", "discount")


RETURN_DIMENSIONS = ("category", "sub_category")


def return_rate_by_category(lines: DataFrame, returns: DataFrame,
                            dimensions: tuple[str, ...] = RETURN_DIMENSIONS) -> DataFrame:
    """Per category and per sub-category (null is a value): distinct orders with a line
    in it, how many of those were returned and their share, and the share of its gross
    sales that was returned. One scan: each flagged line is expanded to its
    (dimension, value) keys. The lines of an order are brought together and summed up first,
    so that orders are then counted as rows."""
    flagged = flag_returns(together(lines.select("order_id", "sales", *dimensions), "order_id"), returns)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    long = flagged.select(F.explode(pairs).alias("d"), "order_id", "sales", "is_returned").select(
        "d.dimension", "d.value", "order_id", "sales", "is_returned")
    by_order = long.groupBy("dimension", "value", "order_id", "is_returned").agg(_money_sum("sales").alias("sales"))
    per = by_order.groupBy("dimension", "value").agg(
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("is_returned"), F.col("order_id"))).alias("returned_orders"),
        _money_sum("sales").alias("gross_sales"),
        F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("sales"))), F.lit(0)).cast(MONEY).alias("returned_sales"),
    )
    return per.select(
        "dimension", "value", "orders", "returned_orders",
        pct("returned_orders", "orders").alias("order_return_rate"),
        "gross_sales", "returned_sales",
        pct("returned_sales", "gross_sales").alias("sales_return_rate"),
    )
