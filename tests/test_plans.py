"""Physical plans: no Python in the hot path, filters pushed to the scan, one scan of
the lines for the KPI summary, no single-partition window over customers."""

from __future__ import annotations

import re

import pytest

from mercato.operators import cleaning, customers
from mercato.plans import cohorts, invoices, merchants, quality, sales, warehouse
from mercato.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    sales.kpi_summary, sales.net_breakdown, sales.top_customers, quality.order_quality_audit,
    invoices.rfm_segmentation_run, invoices.pareto_point, cohorts.customer_360,
    merchants.top_merchants, warehouse.star_integrity_audit,
])
def test_no_python_in_plan(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_purchase_filters_reach_the_scan(spark, sf_small):
    plan = _plan(cleaning.valid_purchases(read_table(spark, sf_small, "invoice_lines")))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(customer_id\).*GreaterThan\(quantity,0\)", plan)


def test_kpi_summary_shuffles_only_order_ids(spark, sf_small):
    """The sums ship one partial row per task; only the order count groups by order id,
    and it reads the order id column alone."""
    df = sales.kpi_summary(spark, sf_small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    grouped_by_order = [line for line in plan.split("\n") if "HashAggregate(keys=[order_id" in line]
    assert grouped_by_order and not any("sum(" in line for line in grouped_by_order)
    assert "FileScan parquet [order_id" in plan and "ReadSchema: struct<order_id:string>" in plan


def test_rfm_has_no_window_over_all_customers(spark, sf_small):
    scores = customers.rfm_scores(cleaning.purchases(read_table(spark, sf_small, "invoice_lines")))
    plan = _plan(scores)
    assert "Window [ntile" not in plan and "Window [row_number" not in plan


def test_no_report_has_a_cross_product_or_python(spark, sf_small):
    """Every report and job: no cartesian or nested-loop join, no Python evaluation."""
    from mercato.__main__ import reports
    flagged = {}
    for name, fn in sorted(reports().items()):
        plan = fn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        hits = [k for k in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "EvalPython") if k in plan]
        if hits:
            flagged[name] = hits
    assert len(reports()) >= 100 and flagged == {}


def _first_above_scan(df, column: str) -> str:
    """The first step above the scan of ``column`` that groups rows or deals them out."""
    above = _plan(df).split("FileScan")
    at = next(i for i, part in enumerate(above) if i and column in part.split("]")[0])
    return re.findall(r"HashAggregate|Exchange [a-z]+", "".join(above[:at]))[-1]


def test_duplicates_are_brought_together_before_they_are_counted(spark, sf_small):
    """Nearly all lines differ, so a reading task that groups its own holds them all."""
    assert _first_above_scan(quality.duplicate_invoice_lines(spark, sf_small), "stock_code") == "Exchange hashpartitioning"
    assert _first_above_scan(quality.duplicate_order_lines(spark, sf_small), "ship_mode") == "Exchange hashpartitioning"


def test_orders_are_brought_together_before_return_rates(spark, sf_small):
    assert _first_above_scan(sales.return_rate_by_category(spark, sf_small), "sub_category") == "Exchange hashpartitioning"
