"""Exploration reports: inventories, date ranges, entity counts and hierarchies.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same results
in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import explore as ops
from mercato.sources.tables import SOURCE_TABLES, read_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the six source tables as stored (the files' own schemas)."""
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in SOURCE_TABLES}
    return ops.schema_report(spark, tables)


SCHEMA_REPORT_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position,
       CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
            WHEN 'timestamp' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       is_nullable
FROM information_schema.columns
WHERE table_name IN ('order_lines', 'order_returns', 'region_managers', 'invoice_lines',
                     'merchant_accounts', 'merchant_txns')
"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    # Columns are counted as stored, declared or not.
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in SOURCE_TABLES}
    return ops.table_inventory(tables)


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count "
    f"FROM {t}"
    for t in SOURCE_TABLES
)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.entity_counts(_lines(spark, data_dir))


ENTITY_COUNTS_SQL = """
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products
FROM order_lines
"""


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dimension_members(_lines(spark, data_dir))


DIMENSION_MEMBERS_SQL = """
SELECT DISTINCT 'ship_mode' AS dimension, ship_mode AS level_1, CAST(NULL AS VARCHAR) AS level_2,
       CAST(NULL AS VARCHAR) AS level_3 FROM order_lines
UNION SELECT DISTINCT 'segment', segment, NULL, NULL FROM order_lines
UNION SELECT DISTINCT 'product', category, sub_category, product_name FROM order_lines
UNION SELECT DISTINCT 'location', region, state, city FROM order_lines
"""


def dimension_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dimension_distribution(_lines(spark, data_dir))


DIMENSION_DISTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_lines),
c AS (SELECT DISTINCT customer_id, customer_name, segment FROM order_lines)
SELECT 'category' AS grouping, category AS value, count(*) AS member_count FROM p GROUP BY category
UNION ALL SELECT 'sub_category', sub_category, count(*) FROM p GROUP BY sub_category
UNION ALL SELECT 'segment', segment, count(*) FROM c GROUP BY segment
"""


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_date_range(_lines(spark, data_dir))


ORDER_DATE_RANGE_SQL = """
SELECT 'FIRST_ORDER_DATE' AS label, min(order_date) AS order_date FROM order_lines
UNION ALL SELECT 'LAST_ORDER_DATE', max(order_date) FROM order_lines
"""


def invoice_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_date_range(read_table(spark, data_dir, "invoice_lines"))


INVOICE_DATE_RANGE_SQL = """
SELECT min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date FROM invoice_lines
"""


def years_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.years_covered(_lines(spark, data_dir))


YEARS_COVERED_SQL = f"""
WITH d AS (SELECT date_diff('day', min(order_date), max(order_date)) AS days FROM order_lines)
SELECT {sq.ratio('days', '36525', 2, 100)} AS years FROM d
"""


def order_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(_lines(spark, data_dir), "row_id", 10)


ORDER_LINES_PREVIEW_SQL = """
SELECT * FROM order_lines ORDER BY row_id LIMIT 10
"""
