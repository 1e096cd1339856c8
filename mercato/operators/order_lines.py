"""Cleaning of raw order lines: standard text, rules, settled records, no repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.cleaning import drop_repeated_lines
from mercato.sources.tables import ORDER_CONTENT

TITLE_CASE = ("ship_mode", "segment", "region")
# Columns that follow the latest line with the same key.
SETTLED = {("customer_id",): ("customer_name", "segment"), ("product_id", "product_name"): ("category", "sub_category")}


def standard_text(lines: DataFrame) -> DataFrame:
    """Text without spaces at its ends, null if nothing is left; shipping mode, segment and
    region with a capital at the start of each word."""

    def standard(name: str, kind: str) -> Column:
        if kind != "string":
            return F.col(name)
        text = F.nullif(F.btrim(name, F.lit(" ")), F.lit(""))
        return (F.initcap(text) if name in TITLE_CASE else text).alias(name)

    return lines.select(*[standard(name, kind) for name, kind in lines.dtypes])


def broken_rules() -> Column:
    """The names of the rules that a line breaks; a null breaks only the rules on missing keys."""
    rules = {
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "negative_sales": F.col("sales") < 0,
        "negative_quantity": F.col("quantity") < 0,
        "invalid_discount": (F.col("discount") < 0) | (F.col("discount") > 1),
        **{f"missing_{c}": F.col(c).isNull() for c in ("customer_id", "product_id", "product_name")},
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def settle_records(lines: DataFrame) -> DataFrame:
    """Give all lines of a customer the latest name and segment on record, and all lines of a
    product (id and name) the latest category and sub-category, each column by itself. A
    line without the key keeps what it has."""
    columns = lines.columns
    for key, values in SETTLED.items():
        latest = lines.groupBy(*key).agg(*[
            F.max(F.when(F.col(c).isNotNull(), F.struct("order_date", "row_id", c)))[c].alias(f"_{c}") for c in values])
        lines = lines.join(latest, list(key), "left")
        lines = lines.select(*[F.coalesce(f"_{c}", c).alias(c) if c in values else c for c in columns])
    return lines


def clean_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean lines, and the quarantined ones with ``broken_rules``. Cleaning clean lines
    again changes nothing."""
    checked = standard_text(lines).withColumn("broken_rules", broken_rules())
    good = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
    return drop_repeated_lines(settle_records(good), "row_id", ORDER_CONTENT), checked.where(F.size("broken_rules") > 0)
