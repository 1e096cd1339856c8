"""What was known on a date: dated records of customers and products, and the last price
of a stock code.

Both are usually written as joins on a range of dates. Here the rows are brought to one per
key and day first, so that windows hold no more rows of a key than the calendar has days,
and the facts are then found by key and day. A key with a third of all lines is thus split
by its days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY
from mercato.functions.ranking import with_row_number

CUSTOMER_ID, CUSTOMER_VALUES = ["customer_id"], ["customer_name", "segment"]
PRODUCT_ID, PRODUCT_VALUES = ["product_id", "product_name"], ["category", "sub_category"]


def _all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


def records_by_day(lines: DataFrame, entity: list[str], values: list[str], day: str = "order_date", order: str = "row_id") -> DataFrame:
    """For every day on which an entity has lines, the values known at its end and the day
    from which they have held without a change (``valid_from``).

    A value is known from the latest line that has one; each of ``values`` is looked up by
    itself. Lines without a complete ``entity`` are left out.
    """
    named = lines.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in entity]))
    latest = [F.max(F.when(F.col(v).isNotNull(), F.struct(order, v)))[v].alias(v) for v in values]
    over_days = Window.partitionBy(*entity).orderBy(day)
    so_far = over_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = named.groupBy(*entity, day).agg(*latest).select(
        *entity, day, *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    same = _all_equal([(F.col(v), F.lag(v).over(over_days)) for v in values])
    changed = F.lag(day).over(over_days).isNull() | ~same
    return known.withColumn("_start", F.when(changed, F.col(day))).withColumn(
        "valid_from", F.last("_start", ignorenulls=True).over(so_far)).drop("_start")


def entity_history(by_day: DataFrame, entity: list[str], values: list[str], key: str, day: str = "order_date") -> DataFrame:
    """One row per record with a dense ``key``: its values, and the first and last day on
    which they hold. The last day of an entity's latest record is null."""
    records = by_day.where(F.col(day) == F.col("valid_from")).select(*entity, *values, "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy(*entity).orderBy("valid_from"))
    closed = records.withColumn("valid_to", F.date_sub(following, 1))
    return with_row_number(closed, [F.col(c) for c in [*entity, "valid_from"]], key).select(
        key, *entity, *values, "valid_from", "valid_to")


def history_faults(history: DataFrame, entity: list[str]) -> DataFrame:
    """Records that overlap the next one of their entity, leave days between, or end before
    they begin; and open records that are not the last."""
    following = F.lead("valid_from").over(Window.partitionBy(*entity).orderBy("valid_from", F.asc_nulls_last("valid_to")))
    return history.withColumn("next_from", following).where(
        ~F.date_add("valid_to", 1).eqNullSafe(F.col("next_from")) | (F.col("valid_to") < F.col("valid_from")))


def with_record_key(lines: DataFrame, by_day: DataFrame, history: DataFrame, entity: list[str], key: str,
                    day: str = "order_date", order: str = "row_id") -> DataFrame:
    """Each line with the ``key`` of the record that held on its day; null where the line does
    not name the entity. Such lines are spread by ``order``, so that they do not meet."""
    keyed = by_day.join(history.select(*entity, "valid_from", key), [*entity, "valid_from"])
    found = keyed.select(F.xxhash64(*entity, day).alias("_at"), *[F.col(c).alias(f"_{c}") for c in [*entity, day]], key)
    named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in entity])
    at = F.when(named, F.xxhash64(*entity, day)).otherwise(F.xxhash64(order))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in [*entity, day]])
    return lines.join(found, (at == F.col("_at")) & same, "left").select(*lines.columns, key)


def lines_with_records(keyed_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the customer and product records that their keys name."""
    def record(history: DataFrame, key: str, values: list[str], prefix: str) -> DataFrame:
        return history.select(F.col(key).alias(f"_{key}"), *values, F.col("valid_from").alias(f"{prefix}_valid_from"),
                              F.col("valid_to").alias(f"{prefix}_valid_to"))

    # a line without a record looks for a key that none has, a different one each time
    at = lambda key: F.coalesce(F.col(key), -1 - F.abs("row_id"))
    lines = keyed_lines.drop(*CUSTOMER_VALUES, *PRODUCT_VALUES)
    customer = record(customers, "customer_record", CUSTOMER_VALUES, "customer")
    product = record(products, "product_record", PRODUCT_VALUES, "product")
    return lines.join(customer, at("customer_record") == F.col("_customer_record"), "left").join(
        product, at("product_record") == F.col("_product_record"), "left").select(
        "row_id", "order_id", "order_date", *CUSTOMER_ID, *CUSTOMER_VALUES, "customer_valid_from", "customer_valid_to",
        *PRODUCT_ID, *PRODUCT_VALUES, "product_valid_from", "product_valid_to", "sales", "quantity", "discount", "profit")


def unpriced_line_values(invoices: DataFrame) -> DataFrame:
    """Lines priced at zero, with the last valid price of their stock code and what they
    are worth at it.

    Prices are brought to one per stock code and minute. Each day of a stock code starts
    with the last price of the days before, so days are searched apart from each other.
    """
    at = F.struct("invoice_date", "unit_price")
    valid = invoices.where((F.col("quantity") > 0) & (F.col("unit_price") > 0)).groupBy("stock_code", "invoice_date").agg(
        F.max(F.struct("line_id", "unit_price"))["unit_price"].alias("unit_price"))
    prices = valid.select("stock_code", F.to_date("invoice_date").alias("day"), "invoice_date", at.alias("price"))
    wanted = invoices.where(F.col("unit_price") == 0).select(
        "line_id", "invoice_no", "stock_code", "invoice_date", "quantity", F.to_date("invoice_date").alias("day"))

    days = prices.select("stock_code", "day", "price").unionByName(
        wanted.select("stock_code", "day", F.lit(None).cast(prices.schema["price"].dataType).alias("price")))
    before = Window.partitionBy("stock_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.groupBy("stock_code", "day").agg(F.max("price").alias("price")).select(
        "stock_code", "day", F.last("price", ignorenulls=True).over(before).alias("price"))

    events = wanted.unionByName(prices, allowMissingColumns=True).unionByName(
        opening.where(F.col("price").isNotNull()), allowMissingColumns=True)
    # of one moment, prices come first; an opening price has no moment and comes before all
    so_far = Window.partitionBy("stock_code", "day").orderBy(
        F.asc_nulls_first("invoice_date"), F.col("line_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("last", F.last("price", ignorenulls=True).over(so_far)).where(F.col("line_id").isNotNull())
    return priced.select(
        "line_id", "invoice_no", "stock_code", "invoice_date", "quantity", F.col("last.unit_price").alias("last_price"),
        F.col("last.invoice_date").alias("priced_on"), (F.col("last.unit_price") * F.col("quantity")).cast(MONEY).alias("line_value"))
