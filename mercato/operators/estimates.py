"""Distinct customers of any period from stored summaries, and margins of error."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # about 0.8% standard error, at most some 16 KB a summary
DRAWS = 8000


def daily_customer_summaries(lines: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct customers per day and category."""
    return lines.groupBy(F.col("order_date").alias("day"), "category").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers of every period of whole months, per category and in
    total, from the daily summaries alone. Periods without a customer have no row.

    Summaries are merged by month first. For each first month they are then merged on, one
    month at a time, so that each period costs one merge. The windows hold a row per month.
    """
    in_scope = F.array(F.struct(F.lit("category").alias("scope"), "category"),
                       F.struct(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("category")))
    monthly = summaries.select(F.trunc("day", "month").alias("month"), "customers", F.inline(in_scope)).groupBy(
        "scope", "category", "month").agg(F.hll_union_agg("customers").alias("customers"))
    months = summaries.select(F.array_sort(F.collect_set(F.trunc("day", "month")))).scalar()
    every_month = monthly.select("scope", "category").distinct().withColumn("month", F.explode(months))
    filled = monthly.unionByName(every_month, allowMissingColumns=True).groupBy("scope", "category", "month").agg(
        F.first("customers", ignorenulls=True).alias("customers"))
    started = filled.withColumn("months", months).withColumn("from_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    so_far = Window.partitionBy("scope", "category", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.select("scope", "category", "from_month", F.col("month").alias("to_month"),
                            F.hll_union_agg("customers").over(so_far).alias("customers"))
    return merged.withColumn("customers", F.hll_sketch_estimate("customers")).where("customers > 0")


def order_figures(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per year and order: whether it was returned, and its profit and sales in cents, 0 for
    returned orders."""
    returned = returns.select("order_id").distinct().withColumn("returned", F.lit(1))
    cents = lambda c: F.coalesce(F.sum(F.col(c) * 100), F.lit(0)).cast("long")
    orders = lines.groupBy(F.year("order_date").alias("year"), "order_id").agg(cents("profit").alias("profit"), cents("sales").alias("sales"))
    kept = lambda c: F.when(F.col("returned") == 1, 0).otherwise(F.col(c)).alias(c)
    return orders.join(returned, "order_id", "left").select(
        "year", F.xxhash64("order_id").alias("order"), F.coalesce("returned", F.lit(0)).cast("long").alias("returned"), kept("profit"), kept("sales"))


def _poisson_steps() -> np.ndarray:
    """Of 65,536 equally likely numbers, how many stand for at most 0, 1, 2, ... draws when
    one is expected."""
    share, total, steps = np.exp(-1.0), 0.0, []
    for k in range(9):
        total += share
        steps.append(round(total * 65536))
        share /= k + 1
    return np.array(steps)


def draw_orders(orders: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The sums of ``draws`` random samples of each year's orders, in one pass.

    In each sample every order counts as often as a Poisson number says, which is what
    drawing as many orders as there are with replacement comes to. The numbers follow from
    the order's id, so the samples don't depend on how rows are dealt to tasks. Each task
    returns one row per year and sample. ``draw`` 0 holds the sums of the orders themselves.
    """
    times_drawn = np.searchsorted(_poisson_steps(), np.arange(65536), side="right").astype(np.float64)
    streams = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def weights(ids: np.ndarray) -> np.ndarray:
        mixed = ids.view(np.uint64)[:, None] + streams
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return times_drawn[(mixed ^ (mixed >> np.uint64(31))).view(np.uint16)[:, :draws]]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            year, ids, *figures = (c.to_numpy() for c in batch.columns)
            values = np.stack([np.ones(len(year)), *figures]).astype(np.float64)
            for start in range(0, len(year), 250):
                part = slice(start, start + 250)
                drawn = np.concatenate((np.ones((len(ids[part]), 1)), weights(np.ascontiguousarray(ids[part]))), axis=1)
                for y in np.unique(year[part]).tolist():
                    own = year[part] == y
                    sums[y] = sums.get(y, 0) + np.rint(values[:, part][:, own] @ drawn[own]).astype(np.int64)
        for y, of_year in sums.items():
            n = of_year.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, y, np.int32)), pa.array(np.arange(n, dtype=np.int32)), *map(pa.array, of_year)],
                ["year", "draw", "orders", "returned", "profit", "sales"])

    columns = ["orders", "returned", "profit", "sales"]
    return orders.mapInArrow(sample, "year int, draw int, " + ", ".join(f"{c} long" for c in columns)).groupBy("year", "draw").agg(
        *[F.sum(c).alias(c) for c in columns])


def yearly_intervals(samples: DataFrame) -> DataFrame:
    """Return rate and net profit margin of each year, in percent, with the limits between
    which 95% of the samples lie. Samples without a figure don't count."""
    ratio = lambda a, b: F.try_divide(F.col(a) * F.lit(100.0), F.col(b))
    figures = samples.select("year", "draw", F.inline(F.array(
        F.struct(F.lit("return_rate").alias("figure"), ratio("returned", "orders").alias("value")),
        F.struct(F.lit("net_profit_margin").alias("figure"), ratio("profit", "sales").alias("value")))))
    drawn = F.array_sort(F.collect_list(F.when(F.col("draw") > 0, F.col("value"))))
    found = figures.groupBy("year", "figure").agg(F.max(F.when(F.col("draw") == 0, F.col("value"))).alias("value"), drawn.alias("drawn"))
    at = lambda share: F.when(F.col("value").isNotNull(), F.get("drawn", F.floor(F.size("drawn") * F.lit(share)).cast("int")))
    return found.select("year", "figure", "value", at(0.025).alias("low"), at(0.975).alias("high"))
