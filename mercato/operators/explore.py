"""First look at the extracts: inventories, ranges, entity counts and hierarchies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.expressions import ratio


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of each table with position (from 1), lower-case SQL type name and
    nullability, for type verification. Built from the tables' schemas."""
    rows = [
        (name, field.name, pos, field.dataType.simpleString(), "YES" if field.nullable else "NO")
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table with its row count (repeats included) and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def entity_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders, customers and products."""
    return lines.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
    )


def dimension_members(lines: DataFrame) -> DataFrame:
    """Distinct members of the ship-mode, segment, product and location hierarchies;
    unused levels are null."""
    none = F.lit(None).cast("string")

    def member(name: str, l1, l2=none, l3=none):
        return F.struct(F.lit(name).alias("dimension"), F.col(l1).alias("level_1"),
                        (F.col(l2) if isinstance(l2, str) else l2).alias("level_2"),
                        (F.col(l3) if isinstance(l3, str) else l3).alias("level_3"))

    members = F.array(
        member("ship_mode", "ship_mode"),
        member("segment", "segment"),
        member("product", "category", "sub_category", "product_name"),
        member("location", "region", "state", "city"),
    )
    return lines.select(F.explode(members).alias("m")).select("m.*").distinct()


PRODUCT_MEMBER = ["product_id", "product_name", "category", "sub_category"]
CUSTOMER_MEMBER = ["customer_id", "customer_name", "segment"]


def dimension_distribution(lines: DataFrame) -> DataFrame:
    """Distinct product members per category and per sub-category, and distinct
    customer members per segment (dimension rows, not sales lines)."""
    products = lines.select(*PRODUCT_MEMBER).distinct()
    customers = lines.select(*CUSTOMER_MEMBER).distinct()

    def count_by(df: DataFrame, by: str) -> DataFrame:
        return df.groupBy(F.col(by).alias("value")).agg(F.count(F.lit(1)).alias("member_count")).select(
            F.lit(by).alias("grouping"), "value", "member_count")

    return reduce(DataFrame.unionByName, [
        count_by(products, "category"), count_by(products, "sub_category"), count_by(customers, "segment"),
    ])


def date_range(df: DataFrame, col: str, first: str, last: str, label: str | None = None) -> DataFrame:
    """The earliest and latest ``col``: one row with columns ``first`` and ``last``, or,
    with ``label``, two rows (label, col) labelled ``first`` and ``last``."""
    bounds = df.agg(F.min(col).alias(first), F.max(col).alias(last))
    return bounds.unpivot([], [first, last], label, col) if label else bounds


def order_date_range(lines: DataFrame) -> DataFrame:
    """Two labelled rows: the first and the last order date."""
    return date_range(lines, "order_date", "FIRST_ORDER_DATE", "LAST_ORDER_DATE", label="label")


def invoice_date_range(invoices: DataFrame) -> DataFrame:
    return date_range(invoices, "invoice_date", "first_invoice_date", "last_invoice_date")


def years_covered(lines: DataFrame) -> DataFrame:
    """Days from the first to the last order date divided by 365.25, rounded half away
    from zero to two places (computed as 100·days / 36525 in exact arithmetic)."""
    days = lines.agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("days"))
    return days.select(ratio("days", F.lit(36525), 2, 100, "decimal(18,2)").alias("years"))


def preview(df: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order_by``; Spark keeps n rows per task, then n."""
    return df.orderBy(order_by).limit(n)
