"""Entry-product cohort reports over the invoice feed.

Each function takes ``(spark, data_dir)`` and reads ``invoice_lines``. The job
``entry_product_cohort_run`` writes its intermediate and final tables to a new folder
under the session's checkpoint folder. ``*_SQL`` constants state the results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.functions.expressions import is_merchandise_text
from mercato.operators import cleaning, cohorts, customers
from mercato.plans.invoices import scored_sql
from mercato.sources.storage import fresh_folder, write_tables
from mercato.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw invoices, de-duplicated merchandise lines and merchandise lines with repeats."""
    invoices = read_table(spark, data_dir, "invoice_lines")
    return invoices, cleaning.merchandise_lines(invoices), cleaning.merchandise_purchase_lines(invoices)


def _staged_merchandise(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Raw invoices, and the de-duplicated merchandise lines written once and read back, for
    reports that use them several times. Repeats do not change a customer's months."""
    invoices = read_table(spark, data_dir, "invoice_lines")
    merch = {"merchandise_lines": cleaning.merchandise_lines(invoices)}
    return invoices, write_tables(spark, fresh_folder(spark, job), merch)["merchandise_lines"]


def entry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    _, merch, _ = _inputs(spark, data_dir)
    return cohorts.entry_products(merch)


ENTRY_CTE = f"""{sq.MERCH_CTE},
entry AS (
  SELECT customer_id, arg_min(description, (CAST(invoice_date AS DATE), -(unit_price * quantity), description)) AS entry_product,
         min(CAST(invoice_date AS DATE)) AS first_order_date
  FROM merch GROUP BY customer_id
),
groups AS (
  SELECT description, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue FROM merch GROUP BY description
),
threshold AS (SELECT min(revenue) AS t FROM (SELECT DISTINCT revenue FROM groups ORDER BY revenue DESC LIMIT 3)),
labelled AS (
  SELECT description, revenue, CASE WHEN revenue >= t THEN 'Top Products' ELSE 'Other' END AS product_group
  FROM groups, threshold
),
months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM invoice_lines WHERE {sq.VALID_PURCHASE} AND {sq.NOISE_FREE}
),
retention AS (
  SELECT f.customer_id, f.first_month,
         CAST(EXISTS (SELECT 1 FROM months m WHERE m.customer_id = f.customer_id
                      AND m.month = f.first_month + INTERVAL 1 MONTH) AS INTEGER) AS retained
  FROM (SELECT customer_id, min(month) AS first_month FROM months GROUP BY 1) f
),
cancellers AS (SELECT DISTINCT customer_id FROM invoice_lines WHERE {sq.CANCELLATION} AND customer_id IS NOT NULL),
behavior AS (
  SELECT r.customer_id, CAST(r.first_month AS DATE) AS first_month, l.product_group, r.retained,
         CAST(c.customer_id IS NOT NULL AS INTEGER) AS cancelled_customers
  FROM retention r LEFT JOIN entry e ON r.customer_id = e.customer_id
  LEFT JOIN labelled l ON e.entry_product = l.description
  LEFT JOIN cancellers c ON r.customer_id = c.customer_id
),
cancel_value AS (
  SELECT customer_id, sum(-(unit_price * quantity)) AS v FROM invoice_lines
  WHERE {sq.CANCELLATION} AND customer_id IS NOT NULL GROUP BY 1
),
base AS (
  SELECT e.customer_id, e.entry_product, l.product_group,
         CAST(p.total_revenue AS DECIMAL(38,2)) AS total_revenue, p.purchase_frequency, p.last_purchase_date,
         CAST(coalesce(cv.v, 0) AS DECIMAL(38,2)) AS cancelled_revenue
  FROM entry e JOIN labelled l ON e.entry_product = l.description
  JOIN (SELECT customer_id, sum(unit_price * quantity) AS total_revenue, count(DISTINCT invoice_no) AS purchase_frequency,
               CAST(max(invoice_date) AS DATE) AS last_purchase_date FROM merch GROUP BY 1) p ON e.customer_id = p.customer_id
  LEFT JOIN cancel_value cv ON e.customer_id = cv.customer_id
)"""

ENTRY_PRODUCTS_SQL = f"WITH {ENTRY_CTE} SELECT customer_id, entry_product, first_order_date FROM entry"


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    _, merch, _ = _inputs(spark, data_dir)
    return cohorts.product_groups(merch)


PRODUCT_GROUPS_SQL = f"WITH {ENTRY_CTE} SELECT description, revenue, product_group FROM labelled"


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices, merch, _ = _inputs(spark, data_dir)
    return cohorts.customer_base(merch, invoices)


CUSTOMER_BASE_SQL = f"WITH {ENTRY_CTE} SELECT * FROM base"


def customer_base_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer base with the figures of a line-level join of purchases to
    cancellations on customer alone (revenue times cancellation lines, cancelled revenue
    times purchase lines), computed from per-customer sums."""
    invoices, merch, _ = _inputs(spark, data_dir)
    return cohorts.customer_base(merch, invoices, fanout=True)


CUSTOMER_BASE_FANOUT_SQL = f"""
WITH {ENTRY_CTE},
canc AS (SELECT * FROM invoice_lines WHERE {sq.CANCELLATION} AND customer_id IS NOT NULL),
fan AS (
  SELECT m.customer_id, sum(m.unit_price * m.quantity) AS total_revenue,
         coalesce(sum(-(c.unit_price * c.quantity)), 0) AS cancelled_revenue
  FROM merch m LEFT JOIN canc c ON m.customer_id = c.customer_id GROUP BY 1
)
SELECT b.customer_id, b.entry_product, b.product_group, CAST(f.total_revenue AS DECIMAL(38,2)) AS total_revenue,
       b.purchase_frequency, b.last_purchase_date, CAST(f.cancelled_revenue AS DECIMAL(38,2)) AS cancelled_revenue
FROM base b JOIN fan f USING (customer_id)
"""


def next_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, merch_lines = _inputs(spark, data_dir)
    return cohorts.next_month_retention(merch_lines)


NEXT_MONTH_RETENTION_SQL = f"WITH {ENTRY_CTE} SELECT customer_id, CAST(first_month AS DATE) AS first_month, retained FROM retention"


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices, merch = _staged_merchandise(spark, data_dir, "customer_behavior")
    return cohorts.customer_behavior(merch, merch, invoices)


CUSTOMER_BEHAVIOR_SQL = f"WITH {ENTRY_CTE} SELECT * FROM behavior"


def entry_product_cohort_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the merchandise lines once, then build and write the entry-product,
    product-group, retention, customer-base and behaviour tables, each step reading the
    tables already written (independent steps are written concurrently), and summarize
    behaviour into the final cohort table.
    Repeats do not change a customer's months, so retention reads the staged lines.
    Returns the final table as written."""
    invoices = read_table(spark, data_dir, "invoice_lines")
    folder = fresh_folder(spark, "entry_product_cohort_run")

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    merch = write("merchandise_lines", cleaning.merchandise_lines(invoices))
    first = write_tables(spark, folder, {
        "entry_products": cohorts.entry_products(merch),
        "product_groups": cohorts.product_groups(merch),
        "next_month_retention": cohorts.next_month_retention(merch),
    })
    entries, groups, retention = (first["entry_products"], first["product_groups"],
                                  first["next_month_retention"])
    second = write_tables(spark, folder, {
        "customer_base": cohorts.customer_base(merch, invoices, entries=entries, groups=groups),
        "customer_behavior": cohorts.customer_behavior(merch, merch, invoices, entries=entries, groups=groups,
                                                       retention=retention),
    })
    return write("entry_product_cohorts", cohorts.entry_product_cohorts(second["customer_behavior"]))


ENTRY_PRODUCT_COHORT_RUN_SQL = f"""
WITH {ENTRY_CTE},
cells AS (
  SELECT product_group, first_month, count(*) AS total_customers, CAST(sum(retained) AS BIGINT) AS retained_customers,
         CAST(sum(cancelled_customers) AS BIGINT) AS cancelled_customers
  FROM behavior WHERE first_month < DATE '2011-02-01' GROUP BY 1, 2
)
SELECT product_group, first_month, total_customers, retained_customers,
       {sq.pct('retained_customers', 'total_customers')} AS retention_rate, cancelled_customers,
       {sq.pct('cancelled_customers', 'total_customers')} AS cancellation_rate
FROM cells WHERE total_customers > 30
"""


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, merch_lines = _inputs(spark, data_dir)
    return cohorts.cohort_retention_matrix(merch_lines)


COHORT_RETENTION_MATRIX_SQL = f"""
WITH {ENTRY_CTE},
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
cells AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM months m JOIN cohort c USING (customer_id) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, month_offset, active_customers, cohort_size,
       {sq.pct('active_customers', 'cohort_size')} AS retention_rate
FROM cells JOIN sizes USING (cohort_month)
"""


def entry_product_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, merch = _staged_merchandise(spark, data_dir, "entry_product_retention_matrix")
    return cohorts.entry_product_retention_matrix(merch, merch)


ENTRY_PRODUCT_RETENTION_MATRIX_SQL = f"""
WITH {ENTRY_CTE},
grp AS (SELECT e.customer_id, l.product_group FROM entry e JOIN labelled l ON e.entry_product = l.description),
cohort AS (SELECT m.customer_id, min(m.month) AS cohort_month, any_value(g.product_group) AS product_group
           FROM months m JOIN grp g USING (customer_id) GROUP BY 1),
cells AS (
  SELECT c.product_group, c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM months m JOIN cohort c USING (customer_id) GROUP BY 1, 2, 3
),
sizes AS (SELECT product_group, cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1, 2)
SELECT product_group, cohort_month, month_offset, active_customers, cohort_size,
       {sq.pct('active_customers', 'cohort_size')} AS retention_rate
FROM cells JOIN sizes USING (product_group, cohort_month)
"""


def entry_product_value(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices, merch = _staged_merchandise(spark, data_dir, "entry_product_value")
    return cohorts.entry_product_value(cohorts.customer_base(merch, invoices),
                                       cohorts.customer_behavior(merch, merch, invoices))


ENTRY_PRODUCT_VALUE_SQL = f"""
WITH {ENTRY_CTE},
per AS (
  SELECT b.entry_product, count(*) AS customers, sum(b.total_revenue) AS rev, sum(h.retained) AS ret,
         sum(h.cancelled_customers) AS canc
  FROM base b JOIN behavior h USING (customer_id) GROUP BY 1
)
SELECT entry_product, customers, {sq.ratio('rev', 'customers', 2)} AS revenue_per_customer,
       {sq.pct('ret', 'customers')} AS retention_rate, {sq.pct('canc', 'customers')} AS cancellation_rate
FROM per
"""


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles from two tables written first, the purchases and the cancelled value of each
    customer, so that the feed is read once for either."""
    invoices = read_table(spark, data_dir, "invoice_lines")
    staged = write_tables(spark, fresh_folder(spark, "customer_360"), {
        "purchases": cleaning.purchases(invoices),
        "cancelled_value": customers.customer_cancelled_value(invoices),
    })
    purchases, cancelled = staged["purchases"], staged["cancelled_value"]
    merch = purchases.where(is_merchandise_text())
    return cohorts.customer_360(customers.rfm_scores(purchases),
                                cohorts.customer_behavior(merch, merch, invoices, cancelling=cancelled), cancelled)


def _customer_360_sql() -> str:
    return f"""
WITH {ENTRY_CTE},
{scored_sql(with_purchases=False)}
SELECT s.customer_id, s.segment, s.monetary, h.first_month, h.product_group, h.retained, h.cancelled_customers,
       CAST(coalesce(cv.v, 0) AS DECIMAL(38,2)) AS cancelled_value
FROM scored s LEFT JOIN behavior h ON s.customer_id = h.customer_id
LEFT JOIN cancel_value cv ON s.customer_id = cv.customer_id
"""


CUSTOMER_360_SQL = _customer_360_sql()
