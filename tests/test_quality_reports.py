"""Quality and exploration reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from mercato.operators.order_lines import clean_order_lines
from mercato.plans import explore, quality
from mercato.sources.tables import read_table
from tests.helpers import assert_same, duck_connection

CASES = [
    (quality.order_line_null_counts, quality.ORDER_LINE_NULL_COUNTS_SQL),
    (quality.invoice_line_null_counts, quality.INVOICE_LINE_NULL_COUNTS_SQL),
    (quality.blank_text_cells, quality.BLANK_TEXT_CELLS_SQL),
    (quality.duplicate_order_lines, quality.DUPLICATE_ORDER_LINES_SQL),
    (quality.duplicate_invoice_lines, quality.DUPLICATE_INVOICE_LINES_SQL),
    (quality.duplicate_return_notices, quality.DUPLICATE_RETURN_NOTICES_SQL),
    (quality.missing_customer_rows, quality.MISSING_CUSTOMER_ROWS_SQL),
    (quality.customer_name_conflicts, quality.CUSTOMER_NAME_CONFLICTS_SQL),
    (quality.product_category_conflicts, quality.PRODUCT_CATEGORY_CONFLICTS_SQL),
    (quality.product_name_conflicts, quality.PRODUCT_NAME_CONFLICTS_SQL),
    (quality.ship_before_order_lines, quality.SHIP_BEFORE_ORDER_LINES_SQL),
    (quality.padded_customer_names, quality.PADDED_CUSTOMER_NAMES_SQL),
    (quality.distinct_value_domains, quality.DISTINCT_VALUE_DOMAINS_SQL),
    (quality.incomplete_id_name_rows, quality.INCOMPLETE_ID_NAME_ROWS_SQL),
    (quality.orphan_returns, quality.ORPHAN_RETURNS_SQL),
    (quality.matched_return_ids, quality.MATCHED_RETURN_IDS_SQL),
    (quality.order_rule_counts, quality.ORDER_RULE_COUNTS_SQL),
    (quality.iqr_outlier_counts, quality.IQR_OUTLIER_COUNTS_SQL),
    (quality.cancelled_invoice_count, quality.CANCELLED_INVOICE_COUNT_SQL),
    (quality.nonpositive_price_lines, quality.NONPOSITIVE_PRICE_LINES_SQL),
    (quality.noise_descriptions, quality.NOISE_DESCRIPTIONS_SQL),
    (quality.invoice_row_reconciliation, quality.INVOICE_ROW_RECONCILIATION_SQL),
    (quality.order_quality_audit, quality.ORDER_QUALITY_AUDIT_SQL),
    (quality.order_line_cleaning, quality.ORDER_LINE_CLEANING_SQL),
    (explore.schema_report, explore.SCHEMA_REPORT_SQL),
    (explore.table_inventory, explore.TABLE_INVENTORY_SQL),
    (explore.entity_counts, explore.ENTITY_COUNTS_SQL),
    (explore.dimension_members, explore.DIMENSION_MEMBERS_SQL),
    (explore.dimension_distribution, explore.DIMENSION_DISTRIBUTION_SQL),
    (explore.order_date_range, explore.ORDER_DATE_RANGE_SQL),
    (explore.invoice_date_range, explore.INVOICE_DATE_RANGE_SQL),
    (explore.years_covered, explore.YEARS_COVERED_SQL),
    (explore.order_lines_preview, explore.ORDER_LINES_PREVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


def test_clean_lines_stay_as_they_are(spark, sf_small):
    lines = read_table(spark, sf_small, "order_lines")
    clean, quarantined = clean_order_lines(lines)
    once = spark.createDataFrame(clean.collect(), lines.schema)
    again, none = clean_order_lines(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty() and none.isEmpty()
    assert 0 < quarantined.count() < lines.count()
