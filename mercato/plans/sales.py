"""Sales, return and profit reports over the order-line extract.

Each function takes ``(spark, data_dir)``, reads ``order_lines`` (and ``order_returns``
where returns matter) from ``data_dir`` and returns the report as a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over tables of the same names;
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import sales as ops
from mercato.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _lines_returns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _lines(spark, data_dir), read_table(spark, data_dir, "order_returns")


def return_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_status(*_lines_returns(spark, data_dir))


RETURN_STATUS_SQL = f"""
WITH {sq.FLAGGED_CTE}
SELECT row_id, order_id, sales, profit,
       CASE WHEN is_returned THEN 'RETURNED' ELSE 'NOT_RETURNED' END AS status
FROM flagged
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kpi_summary(*_lines_returns(spark, data_dir))


KPI_SUMMARY_SQL = f"""
WITH {sq.FLAGGED_CTE}
SELECT measure_name, CAST(measure_value AS DECIMAL(38,2)) AS measure_value FROM (
  SELECT 'TOTAL_ORDERS' AS measure_name, CAST(count(DISTINCT order_id) AS DECIMAL(38,2)) AS measure_value FROM flagged
  UNION ALL SELECT 'GROSS_SALES', coalesce(sum(sales), 0) FROM flagged
  UNION ALL SELECT 'RETURNED_SALES', coalesce(sum(sales) FILTER (WHERE is_returned), 0) FROM flagged
  UNION ALL SELECT 'NET_SALES', coalesce(sum(sales) FILTER (WHERE NOT is_returned), 0) FROM flagged
  UNION ALL SELECT 'GROSS_PROFIT', coalesce(sum(profit), 0) FROM flagged
  UNION ALL SELECT 'RETURNED_PROFIT', coalesce(sum(profit) FILTER (WHERE is_returned), 0) FROM flagged
  UNION ALL SELECT 'NET_PROFIT', coalesce(sum(profit) FILTER (WHERE NOT is_returned), 0) FROM flagged
  UNION ALL SELECT 'GROSS_QUANTITY', coalesce(sum(quantity), 0) FROM flagged
  UNION ALL SELECT 'RETURNED_QUANTITY', coalesce(sum(quantity) FILTER (WHERE is_returned), 0) FROM flagged
  UNION ALL SELECT 'NET_QUANTITY', coalesce(sum(quantity) FILTER (WHERE NOT is_returned), 0) FROM flagged
)
"""


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_rate(*_lines_returns(spark, data_dir))


RETURN_RATE_SQL = f"""
WITH {sq.RETURNED_CTE},
orders AS (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL),
counts AS (
  SELECT count(*) FILTER (WHERE r.order_id IS NOT NULL) AS a, count(*) AS b
  FROM orders o LEFT JOIN returned_ids r ON o.order_id = r.order_id
)
SELECT {sq.percent_text(sq.pct('a', 'b'))} AS return_percent FROM counts
"""


def net_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.net_profit_margin(*_lines_returns(spark, data_dir))


NET_PROFIT_MARGIN_SQL = f"""
WITH {sq.FLAGGED_CTE},
t AS (SELECT sum(profit) AS p, sum(sales) AS s FROM flagged WHERE NOT is_returned)
SELECT {sq.percent_text(sq.pct('p', 's'), thousands=False)} AS net_profit_margin FROM t
"""


def _share_sql(by: str) -> str:
    return f"""
WITH g AS (SELECT {by}, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales FROM order_lines GROUP BY {by}),
t AS (SELECT sum(sales) AS total FROM order_lines)
SELECT {by}, total_sales, {sq.percent_text(sq.pct('total_sales', 'total'))} AS percentage_of_total
FROM g, t
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_category(_lines(spark, data_dir))


SALES_BY_CATEGORY_SQL = _share_sql("category")


def sales_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_sub_category(_lines(spark, data_dir))


SALES_BY_SUB_CATEGORY_SQL = _share_sql("sub_category")


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_segment(_lines(spark, data_dir))


SALES_BY_SEGMENT_SQL = _share_sql("segment")


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_state(_lines(spark, data_dir))


SALES_BY_STATE_SQL = f"""
WITH s AS ({_share_sql('state')})
SELECT state, total_sales, percentage_of_total,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rnk
FROM s
"""


def category_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_participation(_lines(spark, data_dir))


CATEGORY_PARTICIPATION_SQL = f"""
WITH g AS (SELECT category, count(DISTINCT customer_id) AS customer_count FROM order_lines GROUP BY category),
t AS (SELECT sum(customer_count) AS total FROM g)
SELECT category, customer_count, {sq.percent_text(sq.pct('customer_count', 'total'))} AS percent_of_customers
FROM g, t
"""


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_customer(_lines(spark, data_dir))


SALES_BY_CUSTOMER_SQL = """
SELECT customer_name, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
FROM order_lines GROUP BY customer_name
"""


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_year(_lines(spark, data_dir))


SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def _running_sql(part: str, fn: str) -> str:
    return f"""
WITH g AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST({fn}(order_date) AS INTEGER) AS {part},
         CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT order_year, {part}, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_year ORDER BY {part}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM g
"""


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_quarter(_lines(spark, data_dir))


SALES_BY_QUARTER_SQL = _running_sql("order_quarter", "quarter")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_month(_lines(spark, data_dir))


SALES_BY_MONTH_SQL = _running_sql("order_month", "month")


def ship_mode_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ship_mode_cost(_lines(spark, data_dir))


SHIP_MODE_COST_SQL = """
SELECT ship_mode, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(sum(sales - profit) AS DECIMAL(38,2)) AS estimated_cost
FROM order_lines GROUP BY ship_mode
"""


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.above_average_customers(*_lines_returns(spark, data_dir))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT customer_id, customer_name,
         CAST(coalesce(sum(sales) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38,2)) AS net_sales
  FROM flagged WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_name
),
t AS (SELECT sum(net_sales) AS total, count(*) AS n FROM per)
SELECT customer_id, customer_name, net_sales,
       {sq.ratio('total', 'n', 6, 1, 'DECIMAL(38,6)')} AS avg_customer_sales
FROM per, t WHERE net_sales * n > total
"""


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_customers_per_category(*_lines_returns(spark, data_dir))


TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT category, customer_id, customer_name,
         count(DISTINCT CASE WHEN NOT is_returned THEN order_id END) AS net_orders
  FROM flagged WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT category, customer_id, customer_name, net_orders FROM per
QUALIFY net_orders = max(net_orders) OVER (PARTITION BY category)
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_per_category(*_lines_returns(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT category, sub_category, product_id, product_name,
         CAST(sum(sales) FILTER (WHERE NOT is_returned) AS DECIMAL(38,2)) AS net_sales,
         sum(discount) FILTER (WHERE NOT is_returned) AS dsum,
         count(discount) FILTER (WHERE NOT is_returned) AS dcnt,
         CAST(sum(profit) FILTER (WHERE NOT is_returned) AS DECIMAL(38,2)) AS net_profit
  FROM flagged GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY net_sales DESC NULLS LAST,
         product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, sub_category ASC NULLS FIRST) AS INTEGER) AS product_rank
  FROM per
)
SELECT category, sub_category, product_id, product_name, net_sales,
       {sq.ratio('dsum', 'dcnt', 2)} AS avg_discount, net_profit, product_rank
FROM ranked WHERE product_rank <= 3
"""


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.yoy_growth(*_lines_returns(spark, data_dir))


YOY_GROWTH_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(sales) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38,2)) AS net_sales
  FROM flagged WHERE order_date IS NOT NULL GROUP BY 1
),
l AS (SELECT *, lag(net_sales) OVER (ORDER BY order_year) AS previous_year_sales FROM per)
SELECT order_year, net_sales, CAST(previous_year_sales AS DECIMAL(38,2)) AS previous_year_sales,
       CAST(net_sales - previous_year_sales AS DECIMAL(38,2)) AS sales_difference,
       {sq.pct('net_sales - previous_year_sales', 'previous_year_sales')} AS growth_pct
FROM l
"""


def best_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_ship_mode(*_lines_returns(spark, data_dir))


BEST_SHIP_MODE_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT region, ship_mode,
         CAST(coalesce(sum(profit) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38,2)) AS net_profit
  FROM flagged GROUP BY region, ship_mode
),
t AS (SELECT sum(net_profit) AS total FROM per)
SELECT region, ship_mode, net_profit, {sq.pct('net_profit', 'total')} AS profit_share
FROM per, t
QUALIFY net_profit = max(net_profit) OVER (PARTITION BY region)
"""


def return_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_cost_impact(*_lines_returns(spark, data_dir))


RETURN_COST_IMPACT_SQL = f"""
WITH {sq.FLAGGED_CTE}
SELECT count(*) AS total_returns, CAST(sum(sales) AS DECIMAL(38,2)) AS returned_sales,
       CAST(sum(profit) AS DECIMAL(38,2)) AS returned_profit,
       CAST(sum(sales - profit) AS DECIMAL(38,2)) AS returned_cost
FROM flagged WHERE is_returned
"""


def discount_by_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.discount_by_customer_value(*_lines_returns(spark, data_dir))


DISCOUNT_BY_CUSTOMER_VALUE_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT customer_id,
         CAST(coalesce(sum(sales) FILTER (WHERE NOT is_returned), 0) AS DECIMAL(38,2)) AS net_sales,
         {sq.ratio('sum(discount) FILTER (WHERE NOT is_returned)', 'count(discount) FILTER (WHERE NOT is_returned)', 6, 1, 'DECIMAL(18,6)')} AS customer_discount
  FROM flagged WHERE customer_id IS NOT NULL GROUP BY customer_id
),
t AS (SELECT sum(net_sales) AS total, count(*) AS n FROM per),
labelled AS (
  SELECT CASE WHEN net_sales * n > total THEN 'High value customers' ELSE 'Other Customers' END AS customer_group,
         customer_discount
  FROM per, t
)
SELECT customer_group,
       {sq.ratio('sum(customer_discount)', 'count(customer_discount)', 6, 1, 'DECIMAL(18,6)', in_scale=6)} AS avg_discount
FROM labelled GROUP BY customer_group
"""


def net_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.net_trend(*_lines_returns(spark, data_dir))


NET_TREND_SQL = f"""
WITH {sq.FLAGGED_CTE},
net AS (SELECT * FROM flagged WHERE NOT is_returned AND order_date IS NOT NULL)
SELECT grain, period_start, CAST(sum(sales) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(profit) AS DECIMAL(38,2)) AS net_profit, CAST(sum(quantity) AS BIGINT) AS net_quantity
FROM (
  SELECT 'year' AS grain, CAST(date_trunc('year', order_date) AS DATE) AS period_start, sales, profit, quantity FROM net
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', order_date) AS DATE), sales, profit, quantity FROM net
  UNION ALL SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), sales, profit, quantity FROM net
) GROUP BY grain, period_start
"""


def net_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.net_breakdown(*_lines_returns(spark, data_dir))


NET_BREAKDOWN_SQL = f"""
WITH {sq.FLAGGED_CTE},
net AS (SELECT * FROM flagged WHERE NOT is_returned),
t AS (SELECT sum(sales) AS total FROM net),
per AS (
  SELECT dimension, value, CAST(sum(sales) AS DECIMAL(38,2)) AS net_sales,
         CAST(sum(profit) AS DECIMAL(38,2)) AS net_profit, CAST(sum(quantity) AS BIGINT) AS net_quantity
  FROM (
    SELECT 'region' AS dimension, region AS value, sales, profit, quantity FROM net
    UNION ALL SELECT 'state', state, sales, profit, quantity FROM net
    UNION ALL SELECT 'category', category, sales, profit, quantity FROM net
    UNION ALL SELECT 'sub_category', sub_category, sales, profit, quantity FROM net
    UNION ALL SELECT 'product_id', product_id, sales, profit, quantity FROM net
  ) GROUP BY dimension, value
)
SELECT dimension, value, net_sales, net_profit, net_quantity,
       {sq.pct('net_profit', 'net_sales')} AS margin_pct, {sq.pct('net_sales', 'total')} AS sales_share_pct
FROM per, t
"""


def loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.loss_makers(*_lines_returns(spark, data_dir))


LOSS_MAKERS_SQL = f"""
WITH {sq.FLAGGED_CTE},
net AS (SELECT * FROM flagged WHERE NOT is_returned)
SELECT dimension, value, CAST(sum(sales) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(profit) AS DECIMAL(38,2)) AS net_profit
FROM (
  SELECT 'category' AS dimension, category AS value, sales, profit FROM net
  UNION ALL SELECT 'sub_category', sub_category, sales, profit FROM net
  UNION ALL SELECT 'product_id', product_id, sales, profit FROM net
) GROUP BY dimension, value HAVING sum(profit) < 0
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_customers(*_lines_returns(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
WITH {sq.FLAGGED_CTE},
per AS (
  SELECT customer_id, CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
         CAST(sum(quantity) AS DECIMAL(38,2)) AS quantity
  FROM flagged WHERE NOT is_returned AND customer_id IS NOT NULL GROUP BY customer_id
),
long AS (
  SELECT 'sales' AS measure, customer_id, sales AS value FROM per
  UNION ALL SELECT 'profit', customer_id, profit FROM per
  UNION ALL SELECT 'quantity', customer_id, quantity FROM per
),
ranked AS (
  SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, value
  FROM long
)
SELECT * FROM ranked WHERE rank <= 10
"""


def excess_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.excess_loss_lines(_lines(spark, data_dir))


EXCESS_LOSS_LINES_SQL = """
SELECT row_id, sales, profit, discount FROM order_lines WHERE profit < -sales
"""


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_rate_by_category(*_lines_returns(spark, data_dir))


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {sq.FLAGGED_CTE},
long AS (
  SELECT 'category' AS dimension, category AS value, order_id, sales, is_returned FROM flagged
  UNION ALL SELECT 'sub_category', sub_category, order_id, sales, is_returned FROM flagged
),
per AS (
  SELECT dimension, value, count(DISTINCT order_id) AS orders,
         count(DISTINCT CASE WHEN is_returned THEN order_id END) AS returned_orders,
         CAST(sum(sales) AS DECIMAL(38,2)) AS gross_sales,
         CAST(coalesce(sum(sales) FILTER (WHERE is_returned), 0) AS DECIMAL(38,2)) AS returned_sales
  FROM long GROUP BY dimension, value
)
SELECT dimension, value, orders, returned_orders, {sq.pct('returned_orders', 'orders')} AS order_return_rate,
       gross_sales, returned_sales, {sq.pct('returned_sales', 'gross_sales')} AS sales_return_rate
FROM per
"""
