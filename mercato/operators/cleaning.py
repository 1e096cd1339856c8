"""Staging of the raw invoice feed: valid purchases, cancellations and merchandise.

*Purchases* are lines of a known customer with positive quantity and price. The feed
repeats some lines under a new ``line_id``; of lines equal in every other column (nulls
equal) only the smallest ``line_id`` stays. *Cancellations* are all lines of invoices
whose number starts with C or c, neither filtered further nor de-duplicated.
*Merchandise* lines are purchases whose description names no non-merchandise charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import is_cancellation, is_merchandise_text, is_valid_purchase
from mercato.functions.ranking import with_row_number
from mercato.sources.storage import work_root
from mercato.sources.tables import INVOICE_CONTENT, SCHEMAS

INVOICE_COLUMNS = [f.name for f in SCHEMAS["invoice_lines"].fields]


def valid_purchases(invoices: DataFrame) -> DataFrame:
    """Purchase lines of known customers, repeats kept. Predicates compare stored
    columns with literals, so they reach the Parquet scan as pushed filters."""
    return invoices.where(is_valid_purchase())


def drop_repeated_lines(df: DataFrame, key: str = "line_id",
                        content: list[str] | None = None) -> DataFrame:
    """One row per group of rows equal in ``content`` (nulls equal), keeping the smallest
    ``key``. A grouped ``min`` with partial aggregation, so a line repeated many times
    costs one partial row per task before the shuffle."""
    content = content or INVOICE_CONTENT
    kept = df.groupBy(*content).agg(F.min(key).alias(key))
    return kept.select(*df.columns)


def purchases(invoices: DataFrame) -> DataFrame:
    """De-duplicated valid purchases, with the feed's own columns."""
    return drop_repeated_lines(valid_purchases(invoices))


def cancellation_lines(invoices: DataFrame) -> DataFrame:
    """Every line of a cancellation invoice, unchanged."""
    return invoices.where(is_cancellation())


def merchandise_lines(invoices: DataFrame) -> DataFrame:
    """De-duplicated purchases of actual products: descriptions that are present and
    contain none of the noise terms (postage, fees, manual and discount lines)."""
    return purchases(invoices).where(is_merchandise_text())


def merchandise_purchase_lines(invoices: DataFrame) -> DataFrame:
    """Merchandise purchase lines without de-duplication, for month-level questions
    (first month, active months) that repeats cannot change."""
    return valid_purchases(invoices).where(is_merchandise_text())


def capped_purchase_sample(invoices: DataFrame, cap: int = 50_000) -> DataFrame:
    """The first ``cap`` valid purchase lines by invoice date and line id, then
    de-duplicated. The cap is the feature: it reproduces a bounded working sample.

    A plain ``orderBy().limit(cap)`` would merge up to ``cap`` rows from every task in
    one task. Instead, valid lines are counted per day (one row per calendar day), the
    day on which the running count reaches ``cap`` is found, every line before that day
    is kept (fewer than ``cap`` rows), and only that day's lines are ranked, with the
    distributed row number, to fill the rest. The feed is read three times: for the
    counts, for the lines of that day, which are staged, and for those before it.
    """
    work_root(invoices.sparkSession)
    valid = valid_purchases(invoices).withColumn("_day", F.to_date("invoice_date"))
    per_day = valid.groupBy("_day").agg(F.count(F.lit(1)).alias("_lines"))
    running = per_day.withColumn("_upto", F.sum("_lines").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cut = running.where(F.col("_upto") >= cap).orderBy("_day").first()
    if cut is None:
        return drop_repeated_lines(valid.drop("_day"))
    room = cap - (cut["_upto"] - cut["_lines"])
    on_cut = with_row_number(valid.where(F.col("_day") == F.lit(cut["_day"])).checkpoint(),
                             [F.col("invoice_date").asc(), F.col("line_id").asc()], "_rank")
    first = valid.where(F.col("_day") < F.lit(cut["_day"])).unionByName(on_cut.where(F.col("_rank") <= room).drop("_rank"))
    return drop_repeated_lines(first.drop("_day"))
