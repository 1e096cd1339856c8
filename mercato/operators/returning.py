"""When customers buy again, and what they buy next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import pct
from mercato.sources.storage import work_root


def second_purchase_waits(merch: DataFrame, customer_groups: DataFrame) -> DataFrame:
    """Per customer the days from the first to the second day with merchandise
    (``bought_again``), or until the latest day of any customer if there is no second yet."""
    days = merch.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    last = days.select(F.max("day")).scalar()
    first_two = days.groupBy("customer_id").agg(F.slice(F.sort_array(F.collect_list("day")), 1, 2).alias("days"))
    second = F.get("days", F.lit(1))
    waits = first_two.select("customer_id", second.isNotNull().alias("bought_again"),
                             F.date_diff(F.coalesce(second, last), F.get("days", F.lit(0))).alias("days"))
    return waits.join(customer_groups, "customer_id")


def second_purchase_curve(waits: DataFrame) -> DataFrame:
    """For each ``product_group`` the share of customers still waiting for their second
    purchase after so many days (Kaplan-Meier estimate).

    A customer without a second purchase counts as waiting for as long as they have been
    seen, and then leaves the count without being taken for lost. The windows hold one row
    per group and length of wait.
    """
    by_days = waits.groupBy("product_group", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("bought_again").alias("bought_again"))
    group = Window.partitionBy("product_group")
    at_risk = F.sum("ended").over(group.orderBy(F.desc("days")))
    steps = by_days.withColumn("at_risk", at_risk).where("bought_again > 0")
    waiting = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(group.orderBy("days"))
    return steps.select("product_group", "days", "at_risk", "bought_again", waiting.alias("still_waiting"))


def next_product_sequences(merch: DataFrame, min_support_pct: int = 10) -> DataFrame:
    """Products that at least ``min_support_pct`` percent of all customers bought one after
    another, each on a later day than the one before: lists of two and more, with support
    and confidence.

    Sequences grow by one product at a time. A longer one is tried only if it is frequent
    without its first and without its last product, since leaving a product out never
    lowers the customers. Of each customer and sequence just the earliest day on which it
    is complete is kept: whatever follows a later one follows that too. A product's days are
    held as one list per customer, no longer than the calendar.
    """
    work_root(merch.sparkSession)
    bought = merch.select("customer_id", F.col("description").alias("product"), F.to_date("invoice_date").alias("day")).distinct()
    total = bought.select(F.count_distinct("customer_id")).first()[0]
    days = bought.groupBy("customer_id", "product").agg(F.sort_array(F.collect_list("day")).alias("days"))
    days = days.select("customer_id", F.xxhash64(F.array("product")).alias("last"), "product", "days")

    def frequent(held: DataFrame, tried: DataFrame) -> DataFrame:
        counts = held.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
        return counts.where(F.col("customers") * 100 >= total * min_support_pct).join(tried, "sequence").checkpoint()

    single = days.withColumnRenamed("last", "sequence")
    found = [frequent(single, single.select("sequence", F.array("product").alias("products")).distinct())]
    days = days.drop("product").join(found[0].select(F.col("sequence").alias("last")), "last").checkpoint()
    held = days.select("customer_id", F.col("last").alias("sequence"), F.get("days", F.lit(0)).alias("day"))
    while not found[-1].isEmpty():
        tried = _one_longer(found[-1]).checkpoint()
        later = F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0))
        longer = held.join(tried.select(F.col("start").alias("sequence"), "last", F.col("sequence").alias("longer")), "sequence").join(
            days, ["customer_id", "last"]).select("customer_id", F.col("longer").alias("sequence"), later.alias("day"))
        longer = longer.where(F.col("day").isNotNull()).checkpoint()
        found.append(frequent(longer, tried))
        held = longer.join(found[-1].select("sequence"), "sequence")
    shorter = reduce(DataFrame.unionByName, [f.select(F.col("sequence").alias("start"), F.col("customers").alias("_customers")) for f in found])
    sequences = reduce(DataFrame.unionByName, found[1:], found[0].limit(0).withColumns({"start": F.col("sequence"), "last": F.col("sequence")}))
    return sequences.join(shorter, "start").select(
        "products", "customers", pct("customers", F.lit(total)).alias("support_pct"),
        pct("customers", "_customers").alias("confidence_pct"))


def _one_longer(sequences: DataFrame) -> DataFrame:
    """Sequences one product longer whose beginning (``start``) and end are in ``sequences``;
    ``last`` names the added product."""
    size = F.size("products")
    begin = sequences.select(F.col("sequence").alias("start"), F.col("products").alias("first"),
                             F.slice("products", F.lit(2), size).alias("shared"))
    end = sequences.select(F.slice("products", F.lit(1), size - 1).alias("shared"), F.slice("products", size, F.lit(1)).alias("added"))
    longer = begin.join(end, "shared").select("start", F.xxhash64("added").alias("last"), F.concat("first", "added").alias("products"))
    return longer.withColumn("sequence", F.xxhash64("products"))
