"""Star-schema load of the order lines: four keyed dimensions and an order-line fact.

Dimensions are the distinct tuples of the lines (nulls equal, exact text). Each gets a
dense surrogate key 1..n from a distributed row number over all of its natural
columns, so dimension keys are repeatable for the same input. Fact keys are dense and
repeatable too, without sorting the whole fact. The fact looks dimensions up
with plain inner equi-joins, exactly like a warehouse load: a line whose lookup finds
no row is dropped, and one that finds several rows is repeated. ``star_integrity``
reports both effects per line.

Joins stay shuffle joins on their keys; Spark's adaptive execution turns them into
broadcasts when a dimension turns out small and splits skewed customer keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.ranking import with_dense_number, with_row_number

LOCATION = ["city", "state", "region", "country", "postal_code"]
PRODUCT = ["product_id", "product_name", "category", "sub_category"]
CUSTOMER = ["customer_id", "customer_name", "segment"]
PRODUCT_LOOKUP = ["product_id", "product_name"]
CUSTOMER_LOOKUP = ["customer_id"]

FACT_COLUMNS = ["order_key", "order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity",
                "discount", "profit", "location_key", "product_key", "customer_key"]
# What tells the facts of a star apart: the order line and the dimension rows it met.
FACT_ORIGIN = ["row_id", "location_key", "product_key", "customer_key"]

# Declared types of the warehouse tables.
DIMENSION_SCHEMAS = {
    "dim_sales_manager": T.StructType([
        T.StructField("sales_manager_key", T.LongType(), True),
        T.StructField("person", T.StringType(), True),
    ]),
    "dim_location": T.StructType(
        [T.StructField("location_key", T.LongType(), True)]
        + [T.StructField(c, T.StringType(), True) for c in LOCATION + ["person"]]
        + [T.StructField("sales_manager_key", T.LongType(), True)]
    ),
    "dim_product": T.StructType(
        [T.StructField("product_key", T.LongType(), True)]
        + [T.StructField(c, T.StringType(), True) for c in PRODUCT]
    ),
    "dim_customer": T.StructType(
        [T.StructField("customer_key", T.LongType(), True)]
        + [T.StructField(c, T.StringType(), True) for c in CUSTOMER]
    ),
}
FACT_SCHEMA = T.StructType([
    T.StructField("order_key", T.LongType(), True),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("order_date", T.DateType(), True),
    T.StructField("ship_date", T.DateType(), True),
    T.StructField("ship_mode", T.StringType(), True),
    T.StructField("sales", T.DecimalType(18, 2), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("discount", T.DecimalType(4, 2), True),
    T.StructField("profit", T.DecimalType(18, 2), True),
    T.StructField("location_key", T.LongType(), True),
    T.StructField("product_key", T.LongType(), True),
    T.StructField("customer_key", T.LongType(), True),
    T.StructField("row_id", T.LongType(), True),
])


def with_surrogate_key(df: DataFrame, key: str, natural: list[str], start: int | F.Column = 1) -> DataFrame:
    """Add a dense key ``start``..``start``+n−1 ordered by all ``natural`` columns
    (ascending, nulls first); the rows must be distinct in them."""
    order = [F.col(c).asc_nulls_first() for c in natural]
    numbered = with_row_number(df, order, "_n")
    offset = start if isinstance(start, F.Column) else F.lit(start)
    return numbered.select((F.col("_n") + offset - F.lit(1)).cast("long").alias(key), *df.columns)


def dim_sales_manager(managers: DataFrame) -> DataFrame:
    return with_surrogate_key(managers.select("person").distinct(), "sales_manager_key", ["person"])


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating nulls as equal (for joining a dimension back to the
    tuples it was built from)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def location_manager_pairs(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Distinct shipping locations paired with every manager of an equal region (exact
    text; a null region matches nothing, a region with no manager drops out)."""
    locations = lines.select(*LOCATION).distinct()
    people = managers.select(F.col("region").alias("_region"), "person")
    return locations.join(people, F.col("region") == F.col("_region")).select(*LOCATION, "person").distinct()


def dim_location(lines: DataFrame, managers: DataFrame, manager_dim: DataFrame | None = None) -> DataFrame:
    manager_dim = manager_dim if manager_dim is not None else dim_sales_manager(managers)
    pairs = null_safe_join(location_manager_pairs(lines, managers), manager_dim, ["person"], "left")
    keyed = with_surrogate_key(pairs, "location_key", LOCATION + ["person"])
    return keyed.select("location_key", *LOCATION, "person", "sales_manager_key")


def dim_product(lines: DataFrame) -> DataFrame:
    return with_surrogate_key(lines.select(*PRODUCT).distinct(), "product_key", PRODUCT)


def dim_customer(lines: DataFrame) -> DataFrame:
    return with_surrogate_key(lines.select(*CUSTOMER).distinct(), "customer_key", CUSTOMER)


def _lookup(lines: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Inner equi-join on ``on`` (null never equals) bringing in ``key``."""
    right = dim.select(*[F.col(c).alias(f"_d_{c}") for c in on], key)
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_d_{c}") for c in on])
    return lines.join(right, cond).drop(*[f"_d_{c}" for c in on])


def fact_rows(lines: DataFrame, location: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Fact rows without their own key: one per line and matching dimension rows, with
    the line's ``row_id``."""
    looked = _lookup(lines, customer, CUSTOMER_LOOKUP, "customer_key")
    looked = _lookup(looked, product, PRODUCT_LOOKUP, "product_key")
    looked = _lookup(looked, location, LOCATION, "location_key")
    return looked.select("row_id", *[c for c in FACT_COLUMNS if c != "order_key"])


def fact_orders(lines: DataFrame, location: DataFrame, product: DataFrame, customer: DataFrame,
                start: int | F.Column = 1) -> DataFrame:
    """The order-line fact with a dense ``order_key`` numbered from ``start`` and, last, the
    ``row_id`` of its order line. The order of fact keys is open, so they follow a hash of
    ``FACT_ORIGIN``: the largest table of the star is neither sorted as a whole nor stored
    before it is written, and a reload of the same lines gives the same keys."""
    rows = fact_rows(lines, location, product, customer)
    return with_dense_number(rows, "order_key", FACT_ORIGIN, start).select(*FACT_COLUMNS, "row_id")


def star_integrity(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Per order line, the number of fact rows its lookups produce (customer rows with
    an equal id × product rows with equal id and name × location rows equal in all five
    columns); lines with other than one are reported as 'dropped' or 'multiplied'.

    Match counts are aggregated per lookup key first, so each line joins to one count
    row per dimension."""
    def counts(df: DataFrame, on: list[str], name: str) -> DataFrame:
        return df.where(reduce(lambda a, c: a & F.col(c).isNotNull(), on, F.lit(True))).groupBy(*on).agg(
            F.count(F.lit(1)).alias(name))

    cust = counts(lines.select(*CUSTOMER).distinct(), CUSTOMER_LOOKUP, "_c")
    prod = counts(lines.select(*PRODUCT).distinct(), PRODUCT_LOOKUP, "_p")
    loc = counts(location_manager_pairs(lines, managers), LOCATION, "_l")
    base = lines.select("row_id", *CUSTOMER_LOOKUP, *PRODUCT_LOOKUP, *LOCATION)
    joined = base.join(cust, CUSTOMER_LOOKUP, "left").join(prod, PRODUCT_LOOKUP, "left").join(loc, LOCATION, "left")
    rows = F.coalesce("_c", F.lit(0)) * F.coalesce("_p", F.lit(0)) * F.coalesce("_l", F.lit(0))
    return joined.select("row_id", rows.cast("bigint").alias("fact_rows")).where(F.col("fact_rows") != 1).select(
        "row_id", "fact_rows", F.when(F.col("fact_rows") == 0, "dropped").otherwise("multiplied").alias("status"))


STAR_KEYS = {"dim_sales_manager": "sales_manager_key", "dim_location": "location_key",
             "dim_product": "product_key", "dim_customer": "customer_key", "fact_orders": "order_key"}
FOREIGN_KEYS = [("fact_orders", "location_key", "dim_location"), ("fact_orders", "product_key", "dim_product"),
                ("fact_orders", "customer_key", "dim_customer"),
                ("dim_location", "sales_manager_key", "dim_sales_manager")]


def star_key_audit(star: dict[str, DataFrame]) -> DataFrame:
    """The key constraints of the star as counts: (table, check, violations) for
    repeated or null primary keys and for foreign keys that resolve to no row."""
    parts = []
    for table, key in STAR_KEYS.items():
        df = star[table]
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(
            (F.col("_n") > 1) | F.col(key).isNull()).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        parts.append(repeated.select(F.lit(table).alias("table"), F.lit(f"duplicate_{key}").alias("check"),
                                     "violations"))
    for table, key, parent in FOREIGN_KEYS:
        orphans = star[table].join(star[parent].select(key), key, "left_anti").agg(
            F.count(F.lit(1)).alias("violations"))
        parts.append(orphans.select(F.lit(table).alias("table"), F.lit(f"orphan_{key}").alias("check"),
                                    "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table", "check", F.col("violations").cast("bigint").alias("violations"))


def star_lines(star: dict[str, DataFrame]) -> DataFrame:
    """The fact joined back to its dimensions as one wide order-line frame, so the sales
    reports can run on a stored star. The dimensions are small next to the fact, and
    each fact key matches one row."""
    fact = star["fact_orders"]
    loc = star["dim_location"].select("location_key", *LOCATION)
    prod = star["dim_product"]
    cust = star["dim_customer"]
    return fact.join(loc, "location_key").join(prod, "product_key").join(cust, "customer_key")


def new_members(candidates: DataFrame, existing: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Candidate rows (distinct in ``natural``) whose natural tuple is not yet in the
    dimension (nulls equal), keyed after the dimension's largest key."""
    fresh = null_safe_join(candidates, existing.select(*natural), natural, "left_anti")
    start = existing.select(F.coalesce(F.max(key), F.lit(0)) + F.lit(1)).scalar()
    return with_surrogate_key(fresh, key, natural, start)
