"""Invoice, RFM, cohort and card-fee reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from mercato.plans import approx, baskets, cohorts, invoices, merchants
from tests.helpers import assert_same, duck_connection

CASES = [
    (invoices.valid_purchases, invoices.VALID_PURCHASES_SQL),
    (invoices.cancellation_lines, invoices.CANCELLATION_LINES_SQL),
    (invoices.merchandise_lines, invoices.MERCHANDISE_LINES_SQL),
    (invoices.capped_purchase_sample, invoices.CAPPED_PURCHASE_SAMPLE_SQL),
    (invoices.invoice_staging, invoices.INVOICE_STAGING_SQL),
    (invoices.monthly_revenue, invoices.MONTHLY_REVENUE_SQL),
    (invoices.pareto_point, invoices.PARETO_POINT_SQL),
    (invoices.purchase_frequency_bands, invoices.PURCHASE_FREQUENCY_BANDS_SQL),
    (invoices.invoice_value_bands, invoices.INVOICE_VALUE_BANDS_SQL),
    (invoices.country_contribution, invoices.COUNTRY_CONTRIBUTION_SQL),
    (invoices.rfm_metrics, invoices.RFM_METRICS_SQL),
    (invoices.rfm_segmentation_run, invoices.RFM_SEGMENTATION_RUN_SQL),
    (invoices.rfm_scores_conventional, invoices.RFM_SCORES_CONVENTIONAL_SQL),
    (invoices.rfm_segment_counts, invoices.RFM_SEGMENT_COUNTS_SQL),
    (invoices.segment_value, invoices.SEGMENT_VALUE_SQL),
    (invoices.segment_cancellation_rate, invoices.SEGMENT_CANCELLATION_RATE_SQL),
    (invoices.repeat_purchase_interval, invoices.REPEAT_PURCHASE_INTERVAL_SQL),
    (invoices.rfm_segment_migration, invoices.RFM_SEGMENT_MIGRATION_SQL),
    (invoices.product_cancellations, invoices.PRODUCT_CANCELLATIONS_SQL),
    (invoices.top_cancelled_products, invoices.TOP_CANCELLED_PRODUCTS_SQL),
    (invoices.cancellation_trend, invoices.CANCELLATION_TREND_SQL),
    (invoices.cancellation_impact, invoices.CANCELLATION_IMPACT_SQL),
    (invoices.cancellation_by_segment, invoices.CANCELLATION_BY_SEGMENT_SQL),
    (cohorts.entry_products, cohorts.ENTRY_PRODUCTS_SQL),
    (cohorts.product_groups, cohorts.PRODUCT_GROUPS_SQL),
    (cohorts.customer_base, cohorts.CUSTOMER_BASE_SQL),
    (cohorts.next_month_retention, cohorts.NEXT_MONTH_RETENTION_SQL),
    (cohorts.customer_behavior, cohorts.CUSTOMER_BEHAVIOR_SQL),
    (cohorts.entry_product_cohort_run, cohorts.ENTRY_PRODUCT_COHORT_RUN_SQL),
    (cohorts.cohort_retention_matrix, cohorts.COHORT_RETENTION_MATRIX_SQL),
    (cohorts.entry_product_retention_matrix, cohorts.ENTRY_PRODUCT_RETENTION_MATRIX_SQL),
    (cohorts.entry_product_value, cohorts.ENTRY_PRODUCT_VALUE_SQL),
    (cohorts.customer_360, cohorts.CUSTOMER_360_SQL),
    (baskets.product_affinity, baskets.PRODUCT_AFFINITY_SQL),
    (merchants.merchant_interchange_report, merchants.MERCHANT_INTERCHANGE_REPORT_SQL),
    (merchants.top_merchants, merchants.TOP_MERCHANTS_SQL),
    (merchants.merchant_monthly_trend, merchants.MERCHANT_MONTHLY_TREND_SQL),
    (merchants.interchange_fee_profile, merchants.INTERCHANGE_FEE_PROFILE_SQL),
    (merchants.unknown_merchant_txns, merchants.UNKNOWN_MERCHANT_TXNS_SQL),
    (merchants.late_posted_txns, merchants.LATE_POSTED_TXNS_SQL),
    (approx.approx_top_stock_codes, approx.APPROX_TOP_STOCK_CODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fanout_equals_line_level_join(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(cohorts.customer_base_fanout(spark, data_dir), duck_connection(data_dir),
                cohorts.CUSTOMER_BASE_FANOUT_SQL)
