"""Reports on what held on a date: dated customer and product records, and last prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import history
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table


def customer_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated records of customers and of products, and the order lines with the
    keys of those that held on their date; return the lines with their records. Raises
    ``ValueError`` if records of one customer or product overlap or leave days out."""
    lines = read_table(spark, data_dir, "order_lines")
    folder = fresh_folder(spark, "customer_product_history")
    customer = (history.CUSTOMER_ID, history.CUSTOMER_VALUES)
    product = (history.PRODUCT_ID, history.PRODUCT_VALUES)
    days = write_tables(spark, folder, {
        "customer_days": history.records_by_day(lines, *customer),
        "product_days": history.records_by_day(lines, *product),
    })
    written = write_tables(spark, folder, {
        "customer_history": history.entity_history(days["customer_days"], *customer, "customer_record"),
        "product_history": history.entity_history(days["product_days"], *product, "product_record"),
    })
    customers, products = written["customer_history"], written["product_history"]
    for name, faults in (("customer", history.history_faults(customers, customer[0])),
                         ("product", history.history_faults(products, product[0]))):
        if not faults.isEmpty():
            raise ValueError(f"{name} records overlap or leave days out: {faults.first()}")
    keyed = history.with_record_key(lines, days["customer_days"], customers, customer[0], "customer_record")
    keyed = history.with_record_key(keyed, days["product_days"], products, product[0], "product_record")
    keyed = write_tables(spark, folder, {"order_lines": keyed})["order_lines"]
    return history.lines_with_records(keyed, customers, products)


def _records_sql(name: str, entity: str, values: tuple[str, str]) -> str:
    """Values known at the end of each day of an entity, found by looking at all its earlier
    lines, and the runs of equal ones."""
    keys = entity.split(", ")
    on = " AND ".join(f"l.{k} = d.{k}" for k in keys)
    latest = ", ".join(f"arg_max(l.{v}, (l.order_date, l.row_id)) FILTER (l.{v} IS NOT NULL) AS {v}" for v in values)
    same = " AND ".join(f"{v} IS NOT DISTINCT FROM lag({v}) OVER w" for v in values)
    return f"""
{name}_known AS (
  SELECT {', '.join(f'd.{k}' for k in keys)}, d.order_date, {latest}
  FROM (SELECT DISTINCT {entity}, order_date FROM order_lines) d JOIN order_lines l ON {on} AND l.order_date <= d.order_date
  GROUP BY ALL),
{name}_runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY {entity} ORDER BY order_date) AS run
  FROM (SELECT *, CASE WHEN lag(order_date) OVER w IS NOT NULL AND {same} THEN 0 ELSE 1 END AS changed
        FROM {name}_known WINDOW w AS (PARTITION BY {entity} ORDER BY order_date))),
{name}_from AS (
  SELECT {entity}, run, min(order_date) AS valid_from,
         CAST(lead(min(order_date)) OVER (PARTITION BY {entity} ORDER BY run) - 1 AS DATE) AS valid_to
  FROM {name}_runs GROUP BY {entity}, run),
{name}_records AS (SELECT * FROM {name}_runs JOIN {name}_from USING ({entity}, run))"""


CUSTOMER_PRODUCT_HISTORY_SQL = f"""
WITH {_records_sql('customer', 'customer_id', ('customer_name', 'segment'))},
{_records_sql('product', 'product_id, product_name', ('category', 'sub_category'))}
SELECT o.row_id, o.order_id, o.order_date, o.customer_id, c.customer_name, c.segment, c.valid_from AS customer_valid_from,
       c.valid_to AS customer_valid_to, o.product_id, o.product_name, p.category, p.sub_category,
       p.valid_from AS product_valid_from, p.valid_to AS product_valid_to, o.sales, o.quantity, o.discount, o.profit
FROM order_lines o
LEFT JOIN customer_records c ON o.customer_id = c.customer_id AND o.order_date = c.order_date
LEFT JOIN product_records p ON o.product_id = p.product_id AND o.product_name = p.product_name AND o.order_date = p.order_date
"""


def unpriced_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines priced at zero, valued at the last valid price of their stock code."""
    return history.unpriced_line_values(read_table(spark, data_dir, "invoice_lines"))


UNPRICED_LINE_VALUES_SQL = """
WITH last AS (
  SELECT z.line_id, arg_max(p.unit_price, (p.invoice_date, p.line_id)) AS last_price, max(p.invoice_date) AS priced_on
  FROM invoice_lines z JOIN invoice_lines p
    ON z.stock_code = p.stock_code AND p.invoice_date <= z.invoice_date AND p.quantity > 0 AND p.unit_price > 0
  WHERE z.unit_price = 0 GROUP BY z.line_id)
SELECT z.line_id, z.invoice_no, z.stock_code, z.invoice_date, z.quantity, last_price, priced_on,
       CAST(last_price * z.quantity AS DECIMAL(38,2)) AS line_value
FROM invoice_lines z LEFT JOIN last USING (line_id) WHERE z.unit_price = 0
"""
