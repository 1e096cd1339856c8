"""What purchase lines are worth after cancellations, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY, is_cancellation, ratio


def match_cancellations(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Set each cancellation against earlier purchases of the same customer and stock code,
    the latest first, and return both kinds of line with ``units_open``: of a purchase, the
    units not taken back; of a cancellation, those that met no purchase.

    Purchases pile units up and cancellations take them off the top. The height of the pile
    after each line is a running sum that cannot fall below zero, and what is left of a
    purchase is the part of its units that no later height falls below. So running sums and
    minima suffice, and no line is paired with another. A window holds one customer's lines
    of one stock code; Spark spills it to disk if it must.
    """
    taken_back = invoices.where(is_cancellation() & F.col("customer_id").isNotNull() & (F.col("quantity") < 0))
    lines = purchases.withColumn("is_purchase", F.lit(True)).unionByName(taken_back.withColumn("is_purchase", F.lit(False)))
    product = Window.partitionBy("customer_id", "stock_code")
    forward = [F.col("invoice_date").asc(), F.col("is_purchase").desc(), F.col("line_id").asc()]
    backward = [F.col("invoice_date").desc(), F.col("is_purchase").asc(), F.col("line_id").desc()]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    units = F.col("quantity").cast("long")
    summed = lines.withColumn("_sum", F.sum(units).over(product.orderBy(*forward).rowsBetween(*so_far)))
    lowest = F.min("_sum").over(product.orderBy(*forward).rowsBetween(*so_far))
    piled = summed.withColumn("_height", F.col("_sum") - F.least(lowest, F.lit(0))).withColumn(
        "_below", F.coalesce(F.lag("_height").over(product.orderBy(*forward)), F.lit(0)))
    later = F.min("_height").over(product.orderBy(*backward).rowsBetween(*so_far))
    left = F.when(F.col("is_purchase"), F.greatest(later - F.col("_below"), F.lit(0))).otherwise(
        F.greatest(-units - F.col("_below"), F.lit(0)))
    return piled.withColumn("units_open", left).drop("_sum", "_height", "_below")


def net_purchases(matched: DataFrame) -> DataFrame:
    """Purchase lines with the units taken back and the revenue that stays."""
    return matched.where("is_purchase").select(
        "line_id", "invoice_no", "customer_id", "stock_code", "invoice_date", "quantity",
        (F.col("quantity") - F.col("units_open")).alias("cancelled_quantity"),
        (F.col("unit_price") * F.col("units_open")).cast(MONEY).alias("net_revenue"))


def unmatched_cancellations(matched: DataFrame) -> DataFrame:
    """Cancellation lines with units that met no purchase."""
    return matched.where(~F.col("is_purchase") & (F.col("units_open") > 0)).drop("is_purchase").withColumnRenamed(
        "units_open", "unmatched_quantity")


def product_affinity(merch_lines: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Pairs of products on at least ``min_support_pct`` percent of all invoices, in both
    directions, with support, confidence and lift.

    A pair is no more frequent than either product, so only products that reach the support
    themselves are paired. Their number is at most the mean number of products on an invoice
    times 100 / ``min_support_pct``, however many products and invoices there are.
    """
    held = merch_lines.select("invoice_no", F.col("description").alias("product")).distinct()
    n = merch_lines.select(F.count_distinct("invoice_no")).scalar()
    frequent = held.groupBy("product").agg(F.count(F.lit(1)).alias("held_by")).where(
        F.col("held_by") * 100 >= n * min_support_pct)
    kept = held.join(frequent.select("product"), "product")
    pairs = kept.join(kept.select("invoice_no", F.col("product").alias("bought_with")), "invoice_no").where(
        F.col("product") != F.col("bought_with")).groupBy("product", "bought_with").agg(F.count(F.lit(1)).alias("invoices"))
    other = frequent.select(F.col("product").alias("bought_with"), F.col("held_by").alias("other_held_by"))
    return pairs.where(F.col("invoices") * 100 >= n * min_support_pct).join(frequent, "product").join(other, "bought_with").select(
        "product", "bought_with", "invoices",
        ratio("invoices", n, 2, 100).alias("support_pct"),
        ratio("invoices", "held_by", 2, 100).alias("confidence_pct"),
        ratio(F.col("invoices") * n, F.col("held_by") * F.col("other_held_by"), 2, in_scale=0).alias("lift"))
