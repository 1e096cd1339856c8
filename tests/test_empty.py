"""Every report runs on empty tables: counts are zero, listings are empty."""

from __future__ import annotations

import pytest

from mercato.operators import (approx, cleaning, cohorts, customers, explore, merchants, quality, sales,
                               warehouse)
from mercato.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}


def test_null_counts_are_zero(empty):
    row = quality.null_counts(empty["order_lines"]).first()
    assert all(v == 0 for v in row)
    assert quality.invoice_row_reconciliation(empty["invoice_lines"]).first() == (0, 0, 0)


def test_kpis_are_zero(empty):
    kpi = {r.measure_name: r.measure_value for r in sales.kpi_summary(empty["order_lines"], empty["order_returns"]).collect()}
    assert set(kpi.values()) == {0}
    assert sales.return_rate(empty["order_lines"], empty["order_returns"]).first()[0] is None


@pytest.mark.parametrize("report", [
    sales.above_average_customers, sales.top_customers_per_category, sales.top_products_per_category,
    sales.yoy_growth, sales.best_ship_mode, sales.net_trend, sales.net_breakdown, sales.top_customers,
    sales.discount_by_customer_value,
])
def test_sales_reports_are_empty(empty, report):
    assert report(empty["order_lines"], empty["order_returns"]).count() == 0


def test_quality_and_star_are_empty(empty):
    lines, managers = empty["order_lines"], empty["region_managers"]
    outliers = {r.measure: r for r in quality.iqr_outlier_counts(lines).collect()}
    assert {m: r.outlier_count for m, r in outliers.items()} == {"sales": 0, "profit": 0}
    assert outliers["sales"].upper_fence is None
    assert {r.measure for r in approx.approx_quartiles(lines).collect()} == {"sales", "profit"}
    assert quality.order_quality_audit(lines, empty["order_returns"]).where("violations <> 0").count() == 0
    assert warehouse.star_integrity(lines, managers).count() == 0
    assert warehouse.dim_customer(lines).count() == 0
    assert explore.years_covered(lines).first()[0] is None


def test_invoice_reports_are_empty(empty):
    inv = empty["invoice_lines"]
    purchases = cleaning.purchases(inv)
    assert cleaning.capped_purchase_sample(inv).count() == 0
    assert customers.pareto_point(purchases).count() == 0
    scores = customers.rfm_scores(purchases)
    assert scores.count() == 0
    assert customers.segment_value(scores).count() == 0
    assert customers.cancellation_impact(purchases, customers.product_cancellations(inv)).first() == (0, 0, 0, None)
    merch = cleaning.merchandise_lines(inv)
    assert cohorts.customer_base(merch, inv).count() == 0
    assert cohorts.cohort_retention_matrix(merch).count() == 0
    assert approx.approx_monthly_active_customers(inv).count() == 0


def test_card_reports_are_empty(empty):
    txns, accounts = empty["merchant_txns"], empty["merchant_accounts"]
    assert merchants.interchange_summary(txns).first() == (0, None, None, None, None)
    assert merchants.top_merchants(txns, accounts).count() == 0
    assert merchants.monthly_trend(txns).count() == 0
