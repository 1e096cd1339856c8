"""Sales reports against their DuckDB statements on the sample and odd tables."""

from __future__ import annotations

import pytest

from mercato.plans import sales
from tests.helpers import assert_same, duck_connection

CASES = [
    (sales.return_status, sales.RETURN_STATUS_SQL),
    (sales.kpi_summary, sales.KPI_SUMMARY_SQL),
    (sales.return_rate, sales.RETURN_RATE_SQL),
    (sales.net_profit_margin, sales.NET_PROFIT_MARGIN_SQL),
    (sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    (sales.sales_by_sub_category, sales.SALES_BY_SUB_CATEGORY_SQL),
    (sales.sales_by_segment, sales.SALES_BY_SEGMENT_SQL),
    (sales.sales_by_state, sales.SALES_BY_STATE_SQL),
    (sales.category_participation, sales.CATEGORY_PARTICIPATION_SQL),
    (sales.sales_by_customer, sales.SALES_BY_CUSTOMER_SQL),
    (sales.sales_by_year, sales.SALES_BY_YEAR_SQL),
    (sales.sales_by_quarter, sales.SALES_BY_QUARTER_SQL),
    (sales.sales_by_month, sales.SALES_BY_MONTH_SQL),
    (sales.ship_mode_cost, sales.SHIP_MODE_COST_SQL),
    (sales.above_average_customers, sales.ABOVE_AVERAGE_CUSTOMERS_SQL),
    (sales.top_customers_per_category, sales.TOP_CUSTOMERS_PER_CATEGORY_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.yoy_growth, sales.YOY_GROWTH_SQL),
    (sales.best_ship_mode, sales.BEST_SHIP_MODE_SQL),
    (sales.return_cost_impact, sales.RETURN_COST_IMPACT_SQL),
    (sales.return_rate_by_category, sales.RETURN_RATE_BY_CATEGORY_SQL),
    (sales.discount_by_customer_value, sales.DISCOUNT_BY_CUSTOMER_VALUE_SQL),
    (sales.net_trend, sales.NET_TREND_SQL),
    (sales.net_breakdown, sales.NET_BREAKDOWN_SQL),
    (sales.loss_makers, sales.LOSS_MAKERS_SQL),
    (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.excess_loss_lines, sales.EXCESS_LOSS_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)
