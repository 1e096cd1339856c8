"""Estimates stay within their stated tolerances of the exact values."""

from __future__ import annotations

import duckdb
import numpy as np

from mercato.operators import estimates as intervals
from mercato.plans import approx
from mercato.plans import estimates as period_plans
from mercato.sources.tables import read_tables
from tests.helpers import duck_connection


def test_monthly_active_customers_within_five_percent(spark, sf_mid):
    got = {r.month: r.active_customers for r in approx.approx_monthly_active_customers(spark, sf_mid).collect()}
    exact = dict(duck_connection(sf_mid).sql(
        "SELECT strftime(invoice_date, '%Y-%m'), count(DISTINCT customer_id) FROM invoice_lines "
        "WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert got[month] >= 1 and abs(got[month] - n) <= 0.05 * n


def test_quartiles_are_values_near_their_rank(spark, sf_mid):
    con: duckdb.DuckDBPyConnection = duck_connection(sf_mid)
    for row in approx.approx_sales_quartiles(spark, sf_mid).collect():
        values = sorted(v for (v,) in con.sql(
            f"SELECT CAST({row.measure} AS DOUBLE) FROM order_lines WHERE {row.measure} IS NOT NULL").fetchall())
        n = len(values)
        for p, q in ((0.25, row.q1), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
        iqr = row.q3 - row.q1
        assert abs(row.lower_fence - (row.q1 - 1.5 * iqr)) <= 1e-9 * max(1, abs(row.lower_fence))
        assert abs(row.upper_fence - (row.q3 + 1.5 * iqr)) <= 1e-9 * max(1, abs(row.upper_fence))


def test_frequent_codes_cover_the_heavy_ones(spark, sf_mid):
    got = {r.stock_code: r.est_lines for r in approx.approx_top_stock_codes(spark, sf_mid).collect()}
    con = duck_connection(sf_mid)
    n = con.sql("SELECT count(*) FROM invoice_lines").fetchall()[0][0]
    exact = dict(con.sql("SELECT stock_code, count(*) FROM invoice_lines GROUP BY 1").fetchall())
    for code, c in exact.items():
        if c > 0.005 * n:
            assert code in got
        if c < 0.0025 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_reach_of_any_period(spark, sf_mid):
    found = {tuple(r)[:4]: r.customers for r in period_plans.customer_reach_any_period(spark, sf_mid).collect()}
    exact = {r[:4]: r[4] for r in duck_connection(sf_mid).sql(period_plans.CUSTOMER_REACH_EXACT_SQL).fetchall()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_intervals_hold_95_percent_of_plain_resamples(spark, sf_mid):
    orders = intervals.order_figures(*read_tables(spark, sf_mid, "order_lines", "order_returns"))
    found = period_plans.return_and_margin_intervals(spark, sf_mid).collect()
    assert len(found) == 2 * 4
    assert sorted(found) == sorted(intervals.yearly_intervals(intervals.draw_orders(orders.repartition(5))).collect())
    rng, table = np.random.default_rng(3), orders.toPandas()
    for r in found:
        figures = table[table.year == r.year][["returned", "profit", "sales"]].to_numpy(float)
        sums = np.array([figures[rng.integers(0, len(figures), len(figures))].sum(axis=0) for _ in range(2000)])
        drawn = 100 * (sums[:, 0] / len(figures) if r.figure == "return_rate" else sums[:, 1] / sums[:, 2])
        assert 0.01 <= np.mean(drawn <= r.low + 1e-9) and np.mean(drawn < r.low - 1e-9) <= 0.04
        assert 0.01 <= np.mean(drawn >= r.high - 1e-9) and np.mean(drawn > r.high + 1e-9) <= 0.04
