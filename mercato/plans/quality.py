"""Data-quality reports on the raw order-line extract, return notices and invoice feed.

Each function takes ``(spark, data_dir)`` and returns the report; ``*_SQL`` constants
state the same results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import order_lines
from mercato.operators import quality as ops
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import SCHEMAS, read_table

ORDER_TEXT_COLUMNS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category", "product_name",
]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def order_line_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_counts(_t(spark, data_dir, "order_lines"))


def _null_sql(table: str) -> str:
    cols = ", ".join(f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_{f.name}" for f in SCHEMAS[table].fields)
    return f"SELECT {cols} FROM {table}"


ORDER_LINE_NULL_COUNTS_SQL = _null_sql("order_lines")


def invoice_line_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_counts(_t(spark, data_dir, "invoice_lines"))


INVOICE_LINE_NULL_COUNTS_SQL = _null_sql("invoice_lines")


def blank_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.blank_cells(_t(spark, data_dir, "order_lines"), "row_id", ORDER_TEXT_COLUMNS)


BLANK_TEXT_CELLS_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name FROM order_lines WHERE {c} IS NOT NULL AND replace({c}, ' ', '') = ''"
    for c in ORDER_TEXT_COLUMNS
)


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_order_lines(_t(spark, data_dir, "order_lines"))


_ORDER_CONTENT = ", ".join(f.name for f in SCHEMAS["order_lines"].fields if f.name != "row_id")

DUPLICATE_ORDER_LINES_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS cnt FROM order_lines
GROUP BY {_ORDER_CONTENT} HAVING count(*) > 1
"""


def duplicate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_invoice_lines(_t(spark, data_dir, "invoice_lines"))


DUPLICATE_INVOICE_LINES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS cnt FROM invoice_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) > 1
"""


def duplicate_return_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_return_notices(_t(spark, data_dir, "order_returns"))


DUPLICATE_RETURN_NOTICES_SQL = """
SELECT order_id, count(*) AS cnt FROM order_returns GROUP BY order_id HAVING count(*) > 1
"""


def missing_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.missing_customer_rows(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "invoice_lines"))


MISSING_CUSTOMER_ROWS_SQL = """
SELECT 'order_lines' AS source, row_id AS line_key FROM order_lines WHERE customer_id IS NULL
UNION ALL
SELECT 'invoice_lines', line_id FROM invoice_lines WHERE customer_id IS NULL
"""


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_name_conflicts(_t(spark, data_dir, "order_lines"))


CUSTOMER_NAME_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT customer_name) AS name_count FROM order_lines
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2
"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_category_conflicts(_t(spark, data_dir, "order_lines"))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_id, count(DISTINCT category) AS category_count FROM order_lines
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT category) >= 2
"""


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_name_conflicts(_t(spark, data_dir, "order_lines"))


PRODUCT_NAME_CONFLICTS_SQL = """
SELECT customer_id, product_id, count(DISTINCT product_name) AS count_of_products FROM order_lines
GROUP BY customer_id, product_id HAVING count(DISTINCT product_name) >= 2
"""


def ship_before_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ship_before_order_lines(_t(spark, data_dir, "order_lines"))


SHIP_BEFORE_ORDER_LINES_SQL = """
SELECT row_id, order_date, ship_date FROM order_lines WHERE ship_date < order_date
"""


def padded_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.padded_customer_names(_t(spark, data_dir, "order_lines"))


PADDED_CUSTOMER_NAMES_SQL = """
SELECT row_id, customer_name FROM order_lines
WHERE customer_name LIKE ' %' OR customer_name LIKE '% '
"""


def distinct_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_value_domains(_t(spark, data_dir, "order_lines"))


DISTINCT_VALUE_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS line_count FROM order_lines GROUP BY {c}"
    for c in ops.DOMAIN_COLUMNS
)


def incomplete_id_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.incomplete_id_name_rows(_t(spark, data_dir, "order_lines"))


INCOMPLETE_ID_NAME_ROWS_SQL = """
SELECT row_id, 'product' AS kind FROM order_lines WHERE product_id IS NOT NULL AND product_name IS NULL
UNION ALL
SELECT row_id, 'customer' FROM order_lines WHERE customer_id IS NOT NULL AND customer_name IS NULL
"""


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_returns(_t(spark, data_dir, "order_returns"), _t(spark, data_dir, "order_lines"))


ORPHAN_RETURNS_SQL = """
SELECT returned, order_id FROM order_returns r
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id)
"""


def matched_return_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.matched_return_ids(_t(spark, data_dir, "order_returns"), _t(spark, data_dir, "order_lines"))


MATCHED_RETURN_IDS_SQL = """
SELECT DISTINCT order_id FROM order_returns r
WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id)
"""


def order_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_rule_counts(_t(spark, data_dir, "order_lines"))


ORDER_RULE_COUNTS_SQL = """
SELECT 'TOTAL TRANSACTIONS' AS metric, count(*) AS value FROM order_lines
UNION ALL SELECT 'ZERO SALES TRANSACTION', count(*) FILTER (WHERE sales = 0) FROM order_lines
UNION ALL SELECT 'NEGATIVE SALES TRANSACTION', count(*) FILTER (WHERE sales < 0) FROM order_lines
UNION ALL SELECT 'NEGATIVE QUANTITY', count(*) FILTER (WHERE quantity < 0) FROM order_lines
UNION ALL SELECT 'INVALID DISCOUNT (> 100%)', count(*) FILTER (WHERE discount > 1) FROM order_lines
UNION ALL SELECT 'INVALID DISCOUNT (< 0)', count(*) FILTER (WHERE discount < 0) FROM order_lines
"""


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.iqr_outlier_counts(_t(spark, data_dir, "order_lines"))


_IQR_CTE = """
vals AS (
  SELECT 'sales' AS measure, CAST(sales AS DOUBLE) AS value FROM order_lines WHERE sales IS NOT NULL
  UNION ALL SELECT 'profit', CAST(profit AS DOUBLE) FROM order_lines WHERE profit IS NOT NULL
),
q AS (
  SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY measure
),
f AS (SELECT measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

IQR_OUTLIER_COUNTS_SQL = f"""
WITH {_IQR_CTE}
SELECT f.measure, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outlier_count
FROM f JOIN vals USING (measure) GROUP BY ALL
"""


def cancelled_invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancelled_invoice_count(_t(spark, data_dir, "invoice_lines"))


CANCELLED_INVOICE_COUNT_SQL = f"""
SELECT count(DISTINCT invoice_no) AS cancelled_invoices FROM invoice_lines WHERE {sq.CANCELLATION}
"""


def nonpositive_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.nonpositive_price_lines(_t(spark, data_dir, "invoice_lines"))


NONPOSITIVE_PRICE_LINES_SQL = """
SELECT line_id, invoice_no, description, quantity, unit_price, customer_id
FROM invoice_lines WHERE unit_price <= 0
"""


def noise_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.noise_descriptions(_t(spark, data_dir, "invoice_lines"))


NOISE_DESCRIPTIONS_SQL = f"""
SELECT description, count(*) AS line_count FROM invoice_lines
WHERE description IS NOT NULL AND {sq.NOISY} GROUP BY description
"""


def invoice_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_row_reconciliation(_t(spark, data_dir, "invoice_lines"))


INVOICE_ROW_RECONCILIATION_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE quantity > 0 AND customer_id IS NOT NULL) AS valid_rows,
       count(*) FILTER (WHERE quantity < 0) AS cancelled_rows
FROM invoice_lines
"""


def order_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw order lines and return notices, read with declared types, and
    write the result as a table in a new folder under the work root."""
    audit = ops.order_quality_audit(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "order_returns"))
    path = f"{fresh_folder(spark, 'order_quality_audit')}/order_quality_audit"
    audit.write.parquet(path)
    return spark.read.parquet(path)


_BLANK = " OR ".join(f"({c} IS NOT NULL AND replace({c}, ' ', '') = '')" for c in ops.AUDIT_BLANK_COLUMNS)
ORDER_QUALITY_AUDIT_SQL = f"""
WITH {_IQR_CTE},
outl AS (
  SELECT f.measure || '_outliers' AS "check", count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS violations
  FROM f JOIN vals USING (measure) GROUP BY f.measure
)
SELECT 'null_customer_id' AS "check", count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_lines
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE {_BLANK}) FROM order_lines
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE ship_date < order_date) FROM order_lines
UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE customer_name LIKE ' %' OR customer_name LIKE '% ') FROM order_lines
UNION ALL SELECT 'zero_sales', count(*) FILTER (WHERE sales = 0) FROM order_lines
UNION ALL SELECT 'negative_sales', count(*) FILTER (WHERE sales < 0) FROM order_lines
UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM order_lines
UNION ALL SELECT 'bad_discount', count(*) FILTER (WHERE discount > 1 OR discount < 0) FROM order_lines
UNION ALL SELECT 'excess_loss', count(*) FILTER (WHERE profit < -sales) FROM order_lines
UNION ALL SELECT 'duplicate_lines', CAST(coalesce(sum(cnt - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS cnt FROM order_lines GROUP BY {_ORDER_CONTENT})
UNION ALL SELECT 'name_conflicts', count(*) FROM ({CUSTOMER_NAME_CONFLICTS_SQL})
UNION ALL SELECT 'category_conflicts', count(*) FROM ({PRODUCT_CATEGORY_CONFLICTS_SQL})
UNION ALL SELECT 'orphan_returns', count(*) FROM ({ORPHAN_RETURNS_SQL})
UNION ALL SELECT "check", violations FROM outl
"""


def order_line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order lines for loading; write the clean lines, and the quarantined ones
    with the rules they break, to a new folder. Returns the clean lines as written."""
    clean, quarantined = order_lines.clean_order_lines(_t(spark, data_dir, "order_lines"))
    return write_tables(spark, fresh_folder(spark, "order_line_cleaning"), {
        "clean_order_lines": clean, "quarantined_order_lines": quarantined})["clean_order_lines"]


def _standard_sql(name: str, kind: str) -> str:
    text = f"nullif(trim({name}, ' '), '')"
    if kind != "string":
        return name
    if name in order_lines.TITLE_CASE:
        text = f"array_to_string(list_transform(string_split({text}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    return f"{text} AS {name}"


ORDER_LINE_CLEANING_SQL = f"""
WITH std AS (SELECT {', '.join(_standard_sql(f.name, f.dataType.simpleString()) for f in SCHEMAS['order_lines'].fields)}
             FROM order_lines),
good AS (SELECT * FROM std WHERE NOT coalesce(ship_date < order_date, false) AND NOT coalesce(sales < 0, false)
         AND NOT coalesce(quantity < 0, false) AND NOT coalesce(discount < 0 OR discount > 1, false)
         AND customer_id IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL),
cust AS (SELECT customer_id,
                arg_max(customer_name, (order_date, row_id)) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
                arg_max(segment, (order_date, row_id)) FILTER (WHERE segment IS NOT NULL) AS segment
         FROM good GROUP BY 1),
prod AS (SELECT product_id, product_name,
                arg_max(category, (order_date, row_id)) FILTER (WHERE category IS NOT NULL) AS category,
                arg_max(sub_category, (order_date, row_id)) FILTER (WHERE sub_category IS NOT NULL) AS sub_category
         FROM good GROUP BY 1, 2),
settled AS (SELECT g.* REPLACE (c.customer_name AS customer_name, c.segment AS segment, p.category AS category,
                                p.sub_category AS sub_category)
            FROM good g JOIN cust c USING (customer_id) JOIN prod p USING (product_id, product_name))
SELECT min(row_id) AS row_id, {_ORDER_CONTENT} FROM settled GROUP BY ALL
"""
