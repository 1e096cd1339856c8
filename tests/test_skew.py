"""Reports stay exact when one customer holds a third of all lines and most customers
tie on frequency. The generated invoice lines are made up for the test; they include
null customers and descriptions, repeats and cancellations."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from mercato.operators import cleaning, cohorts, customers
from mercato.plans import cohorts as cohort_plans
from mercato.plans import invoices as invoice_plans
from mercato.sources.tables import SCHEMAS
from tests.helpers import assert_same

WORDS = ["LAMP", "MUG", "VASE", "RUG", "POSTAGE", "COFFEE SET", "CANDLE", "CLOCK", None]


def _lines(n: int = 3000, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    start = dt.datetime(2010, 12, 1, 8, 0)
    rows = []
    for i in range(n):
        customer = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"C{rng.randint(1, 120)}")
        cancel = i % 29 == 0
        invoice = f"{'C' if cancel else ''}{500000 + i // 4}"
        when = start + dt.timedelta(days=(i // 4) % 380, minutes=i % 4)
        qty = -rng.randint(1, 5) if cancel else rng.randint(1, 12)
        price = Decimal(rng.choice(["0.85", "1.25", "2.10", "4.95", "12.50", "0.00"]))
        rows.append((i + 1, invoice, f"S{rng.randint(1, 30)}", rng.choice(WORDS), qty, when, price, customer, "Arvenia"))
        if i % 41 == 0:
            rows.append((n + i + 1,) + rows[-1][1:])
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = _lines()
    df = spark.createDataFrame(rows, SCHEMAS["invoice_lines"])
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=SCHEMAS["invoice_lines"].fieldNames())
    con.register("frame", frame)
    con.execute("CREATE VIEW invoice_lines AS SELECT line_id, invoice_no, stock_code, description, "
                "CAST(quantity AS INTEGER) AS quantity, invoice_date, CAST(unit_price AS DECIMAL(10,2)) AS unit_price, "
                "customer_id, country FROM frame")
    return df, con


def test_rfm_scores_with_a_hot_customer(skewed):
    df, con = skewed
    assert_same(customers.rfm_scores(cleaning.purchases(df)), con, invoice_plans.RFM_SEGMENTATION_RUN_SQL)


def test_pareto_and_segments_with_a_hot_customer(skewed):
    df, con = skewed
    purchases = cleaning.purchases(df)
    assert_same(customers.pareto_point(purchases), con, invoice_plans.PARETO_POINT_SQL)
    assert_same(customers.segment_value(customers.rfm_scores(purchases)), con, invoice_plans.SEGMENT_VALUE_SQL)


def test_cohorts_with_a_hot_customer(skewed):
    df, con = skewed
    merch, merch_lines = cleaning.merchandise_lines(df), cleaning.merchandise_purchase_lines(df)
    assert_same(cohorts.entry_products(merch), con, cohort_plans.ENTRY_PRODUCTS_SQL)
    assert_same(cohorts.customer_base(merch, df), con, cohort_plans.CUSTOMER_BASE_SQL)
    assert_same(cohorts.customer_behavior(merch, merch_lines, df), con, cohort_plans.CUSTOMER_BEHAVIOR_SQL)
    assert_same(cohorts.cohort_retention_matrix(merch_lines), con, cohort_plans.COHORT_RETENTION_MATRIX_SQL)


def test_capped_sample_with_a_hot_customer(skewed):
    df, con = skewed
    sql = invoice_plans.CAPPED_PURCHASE_SAMPLE_SQL.replace("LIMIT 50000", "LIMIT 700")
    assert_same(cleaning.capped_purchase_sample(df, 700), con, sql)


def test_purchase_intervals_with_a_hot_customer(skewed):
    df, con = skewed
    assert_same(customers.repeat_purchase_interval(cleaning.valid_purchases(df)), con,
                invoice_plans.REPEAT_PURCHASE_INTERVAL_SQL)
