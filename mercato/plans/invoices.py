"""Invoice-feed staging, customer revenue analyses, RFM segmentation and cancellations.

Each function takes ``(spark, data_dir)`` and reads ``invoice_lines`` from it. The jobs
(``invoice_staging``, ``rfm_segmentation_run``) write their tables into a new folder
under the session's checkpoint folder and return what they wrote, read back.
``*_SQL`` constants state the results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import cleaning, customers
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table

INVOICE_COLS = "line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
REVIEW_WINDOW = "(invoice_date >= TIMESTAMP '2010-12-01 00:00:00' AND invoice_date < TIMESTAMP '2011-02-24 00:00:00')"
CANCELLED_PRODUCT = f"({sq.CANCELLATION} AND customer_id IS NOT NULL AND quantity < 0 AND {sq.NOISE_FREE})"


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.purchases(_invoices(spark, data_dir))


# --- staging ---------------------------------------------------------------------------

def valid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_purchases(_invoices(spark, data_dir))


VALID_PURCHASES_SQL = f"SELECT * FROM invoice_lines WHERE {sq.VALID_PURCHASE}"


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cancellation_lines(_invoices(spark, data_dir))


CANCELLATION_LINES_SQL = f"SELECT * FROM invoice_lines WHERE {sq.CANCELLATION}"


def merchandise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.merchandise_lines(_invoices(spark, data_dir))


MERCHANDISE_LINES_SQL = f"WITH {sq.MERCH_CTE} SELECT {INVOICE_COLS} FROM merch"


def capped_purchase_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.capped_purchase_sample(_invoices(spark, data_dir))


CAPPED_PURCHASE_SAMPLE_SQL = f"""
WITH first AS (
  SELECT * FROM invoice_lines WHERE {sq.VALID_PURCHASE} ORDER BY invoice_date, line_id LIMIT 50000
)
SELECT min(line_id) AS line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country
FROM first GROUP BY ALL
"""


def invoice_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated purchases table and the cancellations table to a new
    folder and return the purchases as written."""
    invoices = _invoices(spark, data_dir)
    written = write_tables(spark, fresh_folder(spark, "invoice_staging"), {
        "purchases": cleaning.purchases(invoices),
        "cancellations": cleaning.cancellation_lines(invoices),
    })
    return written["purchases"]


INVOICE_STAGING_SQL = f"WITH {sq.PURCHASES_CTE} SELECT {INVOICE_COLS} FROM purchases"


# --- revenue and customers -------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_revenue(_purchases(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
WITH {sq.PURCHASES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
FROM purchases GROUP BY 1
"""


def pareto_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.pareto_point(_purchases(spark, data_dir))


PARETO_POINT_SQL = f"""
WITH {sq.PURCHASES_CTE},
per AS (SELECT customer_id, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue FROM purchases GROUP BY 1),
t AS (SELECT sum(revenue) AS total, count(*) AS n FROM per),
ranked AS (
  SELECT customer_id, revenue,
         row_number() OVER (ORDER BY revenue DESC, customer_id) AS rnk,
         sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM per
)
SELECT customer_id, revenue, {sq.pct('revenue', 'total')} AS percentage_cont,
       {sq.pct('cum', 'total')} AS cumulative_perc, {sq.pct('rnk', 'n')} AS customer_perc
FROM ranked, t WHERE {sq.pct('rnk', 'n')} >= 20 ORDER BY rnk LIMIT 1
"""


def purchase_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency_bands(cleaning.valid_purchases(_invoices(spark, data_dir)))


PURCHASE_FREQUENCY_BANDS_SQL = f"""
WITH per AS (SELECT customer_id, count(DISTINCT invoice_no) AS invoices FROM invoice_lines
             WHERE {sq.VALID_PURCHASE} GROUP BY 1),
b AS (SELECT CASE WHEN invoices = 1 THEN 'One-time buyers' WHEN invoices BETWEEN 2 AND 5 THEN 'Occasional buyers'
                  ELSE 'Frequent buyers' END AS buyer_band, count(*) AS customer_count FROM per GROUP BY 1),
t AS (SELECT sum(customer_count) AS total FROM b)
SELECT buyer_band, customer_count, {sq.pct('customer_count', 'total')} AS customer_share FROM b, t
"""


def invoice_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.invoice_value_bands(_purchases(spark, data_dir))


INVOICE_VALUE_BANDS_SQL = f"""
WITH {sq.PURCHASES_CTE},
per AS (SELECT invoice_no, sum(unit_price * quantity) AS total FROM purchases GROUP BY 1),
b AS (SELECT CASE WHEN total < 100 THEN 'Low' WHEN total <= 500 THEN 'Medium' ELSE 'High' END AS value_band,
             count(*) AS invoice_count FROM per GROUP BY 1),
t AS (SELECT sum(invoice_count) AS total FROM b)
SELECT value_band, invoice_count, {sq.pct('invoice_count', 'total')} AS invoice_share FROM b, t
"""


def country_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_contribution(_purchases(spark, data_dir))


COUNTRY_CONTRIBUTION_SQL = f"""
WITH {sq.PURCHASES_CTE},
per AS (SELECT country, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue,
               count(DISTINCT customer_id) AS customers FROM purchases GROUP BY 1),
t AS (SELECT sum(revenue) AS tr, sum(customers) AS tc FROM per)
SELECT country, revenue, customers, {sq.pct('revenue', 'tr')} AS revenue_share,
       {sq.pct('customers', 'tc')} AS customer_share
FROM per, t ORDER BY revenue DESC, country LIMIT 10
"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_metrics(_purchases(spark, data_dir))


RFM_METRICS_SQL = f"""
WITH {sq.PURCHASES_CTE},
lat AS (SELECT CAST(max(invoice_date) AS DATE) AS d FROM purchases)
SELECT customer_id, max(invoice_date) AS last_order_date, count(DISTINCT invoice_no) AS frequency,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS monetary,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), any_value(lat.d)) AS INTEGER) AS recency
FROM purchases, lat GROUP BY customer_id
"""


def scored_sql(conventional: bool = False, with_purchases: bool = True, source: str = "purchases",
               prefix: str = "", name: str = "scored") -> str:
    """CTEs ending in ``name``: the RFM table over the ``source`` CTE (the ``purchases``
    CTE is included unless the caller defines it). ``prefix`` keeps the helper CTE names
    apart when a statement scores twice."""
    f_dir, m_dir = ("ASC", "ASC") if conventional else ("DESC", "DESC")
    head = f"{sq.PURCHASES_CTE},\n" if with_purchases else ""
    a, l, t, x = (f"{prefix}act", f"{prefix}lat", f"{prefix}met", f"{prefix}tiles")
    return head + f"""{a} AS (SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
               CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS monetary FROM {source} GROUP BY 1),
{l} AS (SELECT CAST(max(invoice_date) AS DATE) AS d FROM {source}),
{t} AS (SELECT {a}.*, CAST(date_diff('day', CAST(last_purchase AS DATE), {l}.d + 1) AS INTEGER) AS recency_days
        FROM {a}, {l}),
{x} AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r,
         CAST(ntile(5) OVER (ORDER BY frequency {f_dir}, customer_id) AS INTEGER) AS f,
         CAST(ntile(5) OVER (ORDER BY monetary {m_dir}, customer_id) AS INTEGER) AS m
  FROM {t}
),
{name} AS (
  SELECT *, CAST(100 * r + 10 * f + m AS INTEGER) AS rfm_score,
         CASE WHEN r = 5 AND f >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal Customers'
              WHEN r = 5 AND f <= 2 THEN 'New Customers' WHEN r >= 4 AND f <= 2 THEN 'Potential Loyalists'
              WHEN r <= 2 AND f >= 4 THEN 'At Risk' WHEN r <= 2 AND f <= 2 THEN 'Lost Customers'
              ELSE 'Average Customers' END AS segment
  FROM {x}
)"""


SCORED_CTE = scored_sql()


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_purchases(spark, data_dir))


def rfm_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every purchasing customer and write the scored table to a new folder."""
    path = f"{fresh_folder(spark, 'rfm_segmentation_run')}/rfm_scores"
    _scores(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


RFM_SEGMENTATION_RUN_SQL = f"""
WITH {SCORED_CTE}
SELECT customer_id, last_purchase, frequency, monetary, recency_days, r, f, m, rfm_score, segment FROM scored
"""


def rfm_scores_conventional(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = customers.rfm_scores(_purchases(spark, data_dir), scoring="conventional")
    return scores.select("customer_id", "r", "f", "m", "rfm_score", "segment")


RFM_SCORES_CONVENTIONAL_SQL = f"""
WITH {scored_sql(conventional=True)}
SELECT customer_id, r, f, m, rfm_score, segment FROM scored
"""


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_counts(_scores(spark, data_dir))


RFM_SEGMENT_COUNTS_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT segment, count(*) AS customer_count FROM scored GROUP BY 1),
t AS (SELECT sum(customer_count) AS total FROM c)
SELECT segment, customer_count, {sq.pct('customer_count', 'total')} AS customer_share FROM c, t
"""


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_value(_scores(spark, data_dir))


SEGMENT_VALUE_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT sum(monetary) AS total FROM scored),
per AS (SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,
               quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS median_value FROM scored GROUP BY 1)
SELECT segment, customers, revenue, {sq.pct('revenue', 'total')} AS revenue_share, median_value FROM per, t
"""


# --- cancellations ---------------------------------------------------------------------

def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.product_cancellations(_invoices(spark, data_dir))


PRODUCT_CANCELLATIONS_SQL = f"SELECT * FROM invoice_lines WHERE {CANCELLED_PRODUCT} AND {REVIEW_WINDOW}"


def top_cancelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_cancelled_products(customers.product_cancellations(_invoices(spark, data_dir)))


TOP_CANCELLED_PRODUCTS_SQL = f"""
WITH c AS ({PRODUCT_CANCELLATIONS_SQL}),
per AS (SELECT description, CAST(sum(-(unit_price * quantity)) AS DECIMAL(38,2)) AS canc_rev FROM c GROUP BY 1),
t AS (SELECT sum(-(unit_price * quantity)) AS total FROM c)
SELECT description, canc_rev, {sq.pct('canc_rev', 'total')} AS canc_share
FROM per, t ORDER BY canc_rev DESC, description LIMIT 5
"""


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cancellation_trend(_invoices(spark, data_dir))


CANCELLATION_TREND_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(sum(-(unit_price * quantity)) AS DECIMAL(38,2)) AS cancelled_value,
       count(DISTINCT invoice_no) AS cancel_invoices, count(DISTINCT customer_id) AS cancel_customers
FROM invoice_lines WHERE {CANCELLED_PRODUCT} GROUP BY 1
"""


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    return customers.cancellation_impact(cleaning.purchases(invoices), customers.product_cancellations(invoices))


CANCELLATION_IMPACT_SQL = f"""
WITH {sq.PURCHASES_CTE},
p AS (SELECT CAST(coalesce(sum(unit_price * quantity), 0) AS DECIMAL(38,2)) AS purchase_revenue FROM purchases
      WHERE {REVIEW_WINDOW} AND {sq.NOISE_FREE}),
c AS (SELECT CAST(coalesce(sum(-(unit_price * quantity)), 0) AS DECIMAL(38,2)) AS cancelled_value
      FROM ({PRODUCT_CANCELLATIONS_SQL}))
SELECT purchase_revenue, cancelled_value, CAST(purchase_revenue - cancelled_value AS DECIMAL(38,2)) AS net_revenue,
       {sq.pct('cancelled_value', 'purchase_revenue')} AS cancel_ratio
FROM p, c
"""


def cancellation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    return customers.cancellation_by_segment(
        customers.product_cancellations(invoices), customers.rfm_scores(cleaning.purchases(invoices)))


CANCELLATION_BY_SEGMENT_SQL = f"""
WITH {SCORED_CTE},
c AS ({PRODUCT_CANCELLATIONS_SQL}),
per AS (
  SELECT coalesce(s.segment, 'Unsegmented') AS segment,
         CAST(sum(-(c.unit_price * c.quantity)) AS DECIMAL(38,2)) AS cancelled_value,
         count(DISTINCT c.customer_id) AS cancel_customers
  FROM c LEFT JOIN scored s ON c.customer_id = s.customer_id GROUP BY 1
),
t AS (SELECT sum(cancelled_value) AS total FROM per)
SELECT segment, cancelled_value, cancel_customers, {sq.pct('cancelled_value', 'total')} AS value_share FROM per, t
"""


def segment_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    return customers.segment_cancellation_rate(customers.rfm_scores(cleaning.purchases(invoices)), invoices)


SEGMENT_CANCELLATION_RATE_SQL = f"""
WITH {SCORED_CTE},
cv AS (SELECT customer_id, sum(-(unit_price * quantity)) AS v FROM invoice_lines
       WHERE {sq.CANCELLATION} AND customer_id IS NOT NULL GROUP BY 1),
per AS (
  SELECT s.segment, count(*) AS customers, count(cv.customer_id) AS cancelling_customers,
         CAST(coalesce(sum(cv.v), 0) AS DECIMAL(38,2)) AS cancelled_value
  FROM scored s LEFT JOIN cv ON s.customer_id = cv.customer_id GROUP BY 1
)
SELECT segment, customers, cancelling_customers, {sq.pct('cancelling_customers', 'customers')} AS cancel_rate,
       cancelled_value, {sq.ratio('cancelled_value', 'customers', 2)} AS value_per_customer
FROM per
"""


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_interval(cleaning.valid_purchases(_invoices(spark, data_dir)))


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH inv AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS invoice_date FROM invoice_lines
  WHERE {sq.VALID_PURCHASE} GROUP BY 1, 2
),
gaps AS (
  SELECT customer_id,
         date_diff('day', CAST(invoice_date AS DATE),
                   CAST(lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no) AS DATE)) AS gap
  FROM inv
)
SELECT customer_id, count(*) AS invoices, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_interval_days
FROM gaps GROUP BY customer_id
"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_migration(_purchases(spark, data_dir))


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {sq.PURCHASES_CTE},
earlier AS (SELECT * FROM purchases
            WHERE CAST(invoice_date AS DATE) < (SELECT CAST(date_trunc('quarter', max(invoice_date)) AS DATE) FROM purchases)),
{scored_sql(with_purchases=False, source="earlier", prefix="e_", name="scored_earlier")},
{scored_sql(with_purchases=False, source="purchases", prefix="n_", name="scored_now")}
SELECT coalesce(e.segment, 'New customer') AS from_segment, n.segment AS to_segment, count(*) AS customers
FROM scored_now n LEFT JOIN scored_earlier e ON n.customer_id = e.customer_id
GROUP BY 1, 2
"""
