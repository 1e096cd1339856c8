"""Star-schema load of the order lines, its integrity audit and incremental merges.

``star_schema_load`` writes the four dimensions and the fact, with declared types, as a new
load under the session's checkpoint folder (the fact partitioned by order year), and then
publishes it: from that moment the tables of the database ``mercato_star`` show this load in
every session that shares the catalog. Old loads are never deleted by the library.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.ranking import with_dense_number
from mercato.operators import warehouse as wh
from mercato.sources.storage import fresh_folder, work_root, write_tables
from mercato.sources.tables import read_table

DIMENSIONS = ("dim_sales_manager", "dim_location", "dim_product", "dim_customer")
STAR_TABLES = DIMENSIONS + ("fact_orders",)


def _lines_managers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "region_managers")


def dim_sales_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_sales_manager(read_table(spark, data_dir, "region_managers"))


DIM_SALES_MANAGER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY person NULLS FIRST) AS BIGINT) AS sales_manager_key, person
FROM (SELECT DISTINCT person FROM region_managers)
"""


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_location(*_lines_managers(spark, data_dir))


_LOCATION_PAIRS = """
pairs AS (
  SELECT DISTINCT l.city, l.state, l.region, l.country, l.postal_code, m.person
  FROM (SELECT DISTINCT city, state, region, country, postal_code FROM order_lines) l
  JOIN region_managers m ON l.region = m.region
)"""

DIM_LOCATION_SQL = f"""
WITH {_LOCATION_PAIRS},
mgr AS ({DIM_SALES_MANAGER_SQL})
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, region NULLS FIRST,
            country NULLS FIRST, postal_code NULLS FIRST, p.person NULLS FIRST) AS BIGINT) AS location_key,
       city, state, region, country, postal_code, p.person, mgr.sales_manager_key
FROM pairs p LEFT JOIN mgr ON p.person IS NOT DISTINCT FROM mgr.person
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_product(read_table(spark, data_dir, "order_lines"))


DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
            sub_category NULLS FIRST) AS BIGINT) AS product_key, product_id, product_name, category, sub_category
FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_lines)
"""


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dim_customer(read_table(spark, data_dir, "order_lines"))


DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST)
            AS BIGINT) AS customer_key, customer_id, customer_name, segment
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_lines)
"""


def write_star(spark: SparkSession, lines: DataFrame, managers: DataFrame, folder: str, load: str | None = None) -> dict[str, str]:
    """Build and write the star into ``folder``: dimensions first, each read back so the
    fact joins to the keys as written; then the fact, partitioned by order year. With a
    ``load``, each table's folder gets a partition of that name, beside those of other loads.
    Returns the path of each table."""
    part = {name: f"{name}/load={load}" if load else name for name in STAR_TABLES}
    paths = {name: f"{folder}/{part[name]}" for name in STAR_TABLES}
    manager_dim = wh.dim_sales_manager(managers)
    manager_dim.to(wh.DIMENSION_SCHEMAS["dim_sales_manager"]).write.parquet(paths["dim_sales_manager"])
    manager_dim = spark.read.parquet(paths["dim_sales_manager"])
    built = {
        "dim_location": wh.dim_location(lines, managers, manager_dim),
        "dim_product": wh.dim_product(lines),
        "dim_customer": wh.dim_customer(lines),
    }
    dims = write_tables(spark, folder, {part[name]: df for name, df in built.items()},
                        {part[name]: schema for name, schema in wh.DIMENSION_SCHEMAS.items()})
    fact = wh.fact_orders(lines, *[dims[part[name]] for name in built])
    write_fact(fact, paths["fact_orders"])
    return paths


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (fact.to(wh.FACT_SCHEMA).withColumn("order_year", F.year("order_date"))
     .write.mode(mode).partitionBy("order_year").parquet(path))


def read_star(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    if "fact_orders" in tables:
        tables["fact_orders"] = tables["fact_orders"].select(*wh.FACT_COLUMNS)
    return tables


def register_star(tables: dict[str, DataFrame]) -> None:
    """Expose the current load as temporary views, replacing any earlier load."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish_star(spark: SparkSession, paths: dict[str, str], database: str) -> None:
    """Point external catalog tables ``database.<table>`` at a written load, replacing
    the tables of an earlier load. Only external tables are replaced (dropping one
    removes only its catalog entry; the files of every load stay where they are); a
    managed table of the same name is an error, never dropped. The fact's order-year
    partitions are discovered after the table is created."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in paths.items():
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            kind = spark.catalog.getTable(qualified).tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{qualified} is a {kind.lower()} table; only external tables are replaced")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")
        if name == "fact_orders":
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def publish_load(spark: SparkSession, store: str, load: str, database: str = "mercato_star") -> None:
    """Make ``load`` the one that the tables of ``database`` show, in all sessions at once.

    The tables are views that pick the load last listed in ``published_loads``. Adding a row
    there is a single write, so all five change together, and a query that reads several of
    them looks the load up once: it never sees a mix of two.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store}/database'")
    listed = spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("published_at"))
    listed.coalesce(1).write.mode("append").parquet(f"{store}/published_loads")
    columns = {name: schema.names for name, schema in wh.DIMENSION_SCHEMAS.items()} | {"fact_orders": wh.FACT_COLUMNS}
    for name in STAR_TABLES:
        spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(columns[name])} FROM parquet.`{store}/{name}`
            WHERE load = (SELECT max_by(load, published_at) FROM parquet.`{store}/published_loads`)""")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order lines into the star schema, publish the load, and return the fact
    as written."""
    lines, managers = _lines_managers(spark, data_dir)
    store, load = f"{work_root(spark)}/mercato/star", os.path.basename(fresh_folder(spark, "star"))
    tables = read_star(spark, write_star(spark, lines, managers, store, load))
    publish_load(spark, store, load)
    register_star(tables)
    return tables["fact_orders"]


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.star_integrity(*_lines_managers(spark, data_dir))


STAR_INTEGRITY_AUDIT_SQL = f"""
WITH {_LOCATION_PAIRS},
c AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_lines)
      WHERE customer_id IS NOT NULL GROUP BY 1),
p AS (SELECT product_id, product_name, count(*) AS n
      FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_lines)
      WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2),
l AS (SELECT city, state, region, country, postal_code, count(*) AS n FROM pairs GROUP BY ALL),
f AS (
  SELECT o.row_id, CAST(coalesce(c.n, 0) * coalesce(p.n, 0) * coalesce(l.n, 0) AS BIGINT) AS fact_rows
  FROM order_lines o
  LEFT JOIN c ON o.customer_id = c.customer_id
  LEFT JOIN p ON o.product_id = p.product_id AND o.product_name = p.product_name
  LEFT JOIN l ON o.city = l.city AND o.state = l.state AND o.region = l.region AND o.country = l.country
              AND o.postal_code = l.postal_code
)
SELECT row_id, fact_rows, CASE WHEN fact_rows = 0 THEN 'dropped' ELSE 'multiplied' END AS status
FROM f WHERE fact_rows <> 1
"""


def merge_into_star(spark: SparkSession, paths: dict[str, str], new_lines: DataFrame, managers: DataFrame,
                    new_returns: DataFrame | None = None, returns_path: str | None = None,
                    previous_lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Merge newly arrived order lines (and return notices) into a written star without
    rebuilding it: dimension members not seen before are appended with keys after the
    current maximum, fact rows are appended with order keys after the current maximum
    (into their order-year partitions), and new returned order ids are appended to
    ``returns_path``. Nothing already written is rewritten or deleted.

    Facts that the star already holds, known by their order line and dimension keys, are
    not added again, so merging the same arrivals twice changes nothing.

    New lines can add dimension rows that earlier lines match too: a customer id under a
    second name, or a location whose region got its manager only now. Pass the lines loaded
    before as ``previous_lines`` and the merge appends those facts as well, so the star then
    holds exactly the facts of a full reload. Of the earlier lines, only those that match a
    dimension row without facts are looked up again (semi joins).
    """
    current = read_star(spark, paths)
    facts = spark.read.parquet(paths["fact_orders"])
    next_key = facts.select(F.coalesce(F.max("order_key"), F.lit(0))).first()[0] + 1

    manager_new = wh.new_members(managers.select("person").distinct(), current["dim_sales_manager"],
                                 ["person"], "sales_manager_key")
    manager_new.to(wh.DIMENSION_SCHEMAS["dim_sales_manager"]).write.mode("append").parquet(paths["dim_sales_manager"])
    managers_now = spark.read.parquet(paths["dim_sales_manager"])
    located = new_lines.select(*wh.LOCATION)
    if previous_lines is not None:
        located = located.unionByName(previous_lines.select(*wh.LOCATION))
    pairs = wh.null_safe_join(wh.location_manager_pairs(located, managers), managers_now, ["person"], "left")
    appended = {
        "dim_location": wh.new_members(pairs, current["dim_location"], wh.LOCATION + ["person"], "location_key"),
        "dim_product": wh.new_members(new_lines.select(*wh.PRODUCT).distinct(), current["dim_product"],
                                      wh.PRODUCT, "product_key"),
        "dim_customer": wh.new_members(new_lines.select(*wh.CUSTOMER).distinct(), current["dim_customer"],
                                       wh.CUSTOMER, "customer_key"),
    }
    for name, df in appended.items():
        df.select(*wh.DIMENSION_SCHEMAS[name].fieldNames()).to(wh.DIMENSION_SCHEMAS[name]) \
            .write.mode("append").parquet(paths[name])
    dims = read_star(spark, {n: paths[n] for n in ("dim_location", "dim_product", "dim_customer")})

    candidates = new_lines
    if previous_lines is not None:
        lookups = {"dim_location": ("location_key", wh.LOCATION), "dim_product": ("product_key", wh.PRODUCT_LOOKUP),
                   "dim_customer": ("customer_key", wh.CUSTOMER_LOOKUP)}
        for name, (key, on) in lookups.items():
            unused = dims[name].join(facts.select(key).distinct(), key, "left_anti").select(*on).distinct()
            candidates = candidates.unionByName(previous_lines.join(unused, on, "left_semi"))
        candidates = candidates.dropDuplicates(["row_id"])
    rows = wh.fact_rows(candidates, dims["dim_location"], dims["dim_product"], dims["dim_customer"])
    delta = rows.join(facts.select(*wh.FACT_ORIGIN), wh.FACT_ORIGIN, "left_anti")
    write_fact(with_dense_number(delta, "order_key", wh.FACT_ORIGIN, next_key), paths["fact_orders"], mode="append")
    if new_returns is not None and returns_path is not None:
        known = spark.read.parquet(returns_path)
        fresh_ids = new_returns.select("order_id").distinct().join(known, "order_id", "left_anti")
        fresh_ids.write.mode("append").parquet(returns_path)
    return read_star(spark, paths)


FACT_ORDERS_SQL = f"""
WITH {_LOCATION_PAIRS},
loc AS ({DIM_LOCATION_SQL}),
prod AS ({DIM_PRODUCT_SQL}),
cust AS ({DIM_CUSTOMER_SQL}),
rows AS (
  SELECT o.row_id, o.order_id, o.order_date, o.ship_date, o.ship_mode, o.sales, o.quantity, o.discount, o.profit,
         loc.location_key, prod.product_key, cust.customer_key
  FROM order_lines o
  JOIN cust ON o.customer_id = cust.customer_id
  JOIN prod ON o.product_id = prod.product_id AND o.product_name = prod.product_name
  JOIN loc ON o.city = loc.city AND o.state = loc.state AND o.region = loc.region AND o.country = loc.country
          AND o.postal_code = loc.postal_code
)
SELECT order_id, order_date, ship_date, ship_mode, sales, quantity, discount, profit, location_key, product_key,
       customer_key
FROM rows
"""
# The fact rows of a load without their keys, whose order is open.
STAR_SCHEMA_LOAD_ROWS_SQL = FACT_ORDERS_SQL
