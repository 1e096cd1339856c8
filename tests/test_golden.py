"""Hand-worked cases pinning the semantics of the reports on a few rows."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from mercato.functions.expressions import is_blank, pct
from mercato.functions.ranking import ntile, with_row_number
from mercato.operators import cleaning, cohorts, customers, quality, sales, warehouse
from tests import fixtures as fx


def _g1(spark):
    return fx.order_lines(spark, fx.G1_LINES), fx.returns(spark, fx.G1_RETURNS)


def test_kpis_and_rates(spark):
    lines, rets = _g1(spark)
    kpi = {r.measure_name: r.measure_value for r in sales.kpi_summary(lines, rets).collect()}
    assert kpi["TOTAL_ORDERS"] == 4
    assert (kpi["GROSS_SALES"], kpi["RETURNED_SALES"], kpi["NET_SALES"]) == (700, 240, 460)
    assert (kpi["GROSS_PROFIT"], kpi["RETURNED_PROFIT"], kpi["NET_PROFIT"]) == (155, 70, 85)
    assert (kpi["GROSS_QUANTITY"], kpi["RETURNED_QUANTITY"], kpi["NET_QUANTITY"]) == (12, 5, 7)
    assert sales.return_rate(lines, rets).first()[0] == "25.00%"
    assert sales.net_profit_margin(lines, rets).first()[0] == "18.48%"
    assert [r.order_id for r in quality.orphan_returns(rets, lines).collect()] == ["O9"]
    assert tuple(sales.return_cost_impact(lines, rets).first()) == (2, D("240.00"), D("70.00"), D("170.00"))


def test_customer_reports(spark):
    lines, rets = _g1(spark)
    by_name = {r.customer_name: r.total_sales for r in sales.sales_by_customer(lines).collect()}
    assert by_name == {"Ann": D("460.00"), "Bo": D("240.00")}
    above = sorted((r.customer_id, r.net_sales, r.avg_customer_sales)
                   for r in sales.above_average_customers(lines, rets).collect())
    assert above == [("C1", D("160.00"), D("153.333333")), ("C3", D("300.00"), D("153.333333"))]
    groups = {r.customer_group: r.avg_discount for r in sales.discount_by_customer_value(lines, rets).collect()}
    assert groups == {"High value customers": D("0.200000"), "Other Customers": None}
    assert [r.row_id for r in sales.excess_loss_lines(lines).collect()] == [6]


def test_products_growth_and_ship_modes(spark):
    lines, rets = _g1(spark)
    top = sorted((r.category, r.product_rank, r.product_id, r.net_sales)
                 for r in sales.top_products_per_category(lines, rets).collect())
    assert top == [("Office", 1, "P2", D("60.00")), ("Tech", 1, "P1", D("400.00")), ("Tech", 2, "P3", None)]
    yoy = sorted(tuple(r) for r in sales.yoy_growth(lines, rets).collect())
    assert yoy == [(2020, D("150.00"), None, None, None), (2022, D("310.00"), D("150.00"), D("160.00"), D("106.67"))]
    best = sorted(tuple(r) for r in sales.best_ship_mode(lines, rets).collect())
    assert best == [("South", "Air", D("0.00"), D("0.00")), ("West", "Air", D("90.00"), D("105.88"))]


def test_tied_customers_are_both_kept(spark):
    lines = fx.order_lines(spark, [
        dict(row_id=1, order_id="A1", order_date="2021-01-01", customer_id="X", category="Tech", sales="1.00"),
        dict(row_id=2, order_id="B1", order_date="2021-01-01", customer_id="Y", category="Tech", sales="1.00"),
    ])
    rows = sales.top_customers_per_category(lines, fx.returns(spark, [])).collect()
    assert sorted(r.customer_id for r in rows) == ["X", "Y"]


def test_invoice_staging_and_revenue(spark):
    inv = fx.invoices(spark)
    staged = sorted(r.line_id for r in cleaning.purchases(inv).collect())
    assert staged == [1, 3, 4, 5, 6, 7, 8, 12]
    assert sorted(r.line_id for r in cleaning.merchandise_lines(inv).collect()) == [1, 4, 6, 7, 8, 12]
    purchases = cleaning.purchases(inv)
    months = {r.month: r.revenue for r in customers.monthly_revenue(purchases).collect()}
    assert months == {"2010-12": D("615.00"), "2011-01": D("630.00"), "2011-02": D("20.00")}
    bands = {r.value_band: (r.invoice_count, r.invoice_share) for r in customers.invoice_value_bands(purchases).collect()}
    assert bands == {"Low": (3, D("50.00")), "Medium": (2, D("33.33")), "High": (1, D("16.67"))}
    assert tuple(customers.pareto_point(purchases).first()) == ("C", D("600.00"), D("47.43"), D("47.43"), D("25.00"))


def test_rfm(spark):
    purchases = cleaning.purchases(fx.invoices(spark))
    recency = {r.customer_id: r.recency for r in customers.rfm_metrics(purchases).collect()}
    assert recency == {"A": 1, "B": 0, "C": 22, "D": 43}
    scores = {r.customer_id: (r.rfm_score, r.segment) for r in customers.rfm_scores(purchases).collect()}
    assert scores == {"A": (312, "Average Customers"), "B": (423, "Potential Loyalists"),
                      "C": (231, "Average Customers"), "D": (144, "At Risk")}


def test_cancellations(spark):
    cancelled = customers.product_cancellations(fx.invoices(spark))
    assert [tuple(r) for r in customers.top_cancelled_products(cancelled).collect()] == [
        ("LAMP", D("50.00"), D("100.00"))]


def test_cohorts(spark):
    inv = fx.invoices(spark)
    merch, merch_lines = cleaning.merchandise_lines(inv), cleaning.merchandise_purchase_lines(inv)
    entry = {r.customer_id: r.entry_product for r in cohorts.entry_products(merch).collect()}
    assert entry == {"A": "LAMP", "B": "VASE", "C": "RUG", "D": "MUG"}
    groups = {r.description: r.product_group for r in cohorts.product_groups(merch).collect()}
    assert groups == {"RUG": "Top Products", "LAMP": "Top Products", "MUG": "Top Products", "VASE": "Other"}
    base = {r.customer_id: (r.total_revenue, r.cancelled_revenue) for r in cohorts.customer_base(merch, inv).collect()}
    assert base["A"] == (D("130.00"), D("56.00"))
    fanned = {r.customer_id: (r.total_revenue, r.cancelled_revenue)
              for r in cohorts.customer_base(merch, inv, fanout=True).collect()}
    assert fanned["A"] == (D("260.00"), D("112.00"))
    kept = {r.customer_id: r.retained for r in cohorts.next_month_retention(merch_lines).collect()}
    assert kept == {"A": 1, "B": 0, "C": 0, "D": 0}
    behavior = cohorts.customer_behavior(merch, merch_lines, inv)
    cells = sorted((r.product_group, str(r.first_month), r.total_customers, r.retained_customers, r.retention_rate,
                    r.cancelled_customers, r.cancellation_rate)
                   for r in cohorts.entry_product_cohorts(behavior, min_size=0).collect())
    assert cells == [("Other", "2010-12-01", 1, 0, D("0.00"), 0, D("0.00")),
                     ("Top Products", "2010-12-01", 2, 1, D("50.00"), 1, D("50.00")),
                     ("Top Products", "2011-01-01", 1, 0, D("0.00"), 0, D("0.00"))]


def test_cohort_size_filter_is_strict(spark):
    rows = [(f"c{i}", "2010-12-01", "Other", 0, 0) for i in range(30)] + \
           [(f"d{i}", "2011-01-01", "Other", 0, 0) for i in range(31)]
    behavior = spark.createDataFrame(rows, "customer_id string, first_month string, product_group string, "
                                           "retained int, cancelled_customers int").withColumn(
        "first_month", F.to_date("first_month"))
    cells = cohorts.entry_product_cohorts(behavior).collect()
    assert [r.total_customers for r in cells] == [31]


def test_percentages_round_once(spark):
    df = spark.createDataFrame([(1, 800), (-1, 800), (1249996, 1000000000), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [D("0.13"), D("-0.13"), D("0.12"), None]


def test_quartiles_and_outliers(spark):
    lines = fx.order_lines(spark, [
        dict(row_id=i + 1, order_id=f"O{i}", order_date="2021-01-01", sales=v, profit="0.00")
        for i, v in enumerate(["1.01", "1.02", "1.04", "9.00", None])
    ])
    row = {r.measure: r for r in quality.iqr_outlier_counts(lines).collect()}["sales"]
    assert abs(row.q1 - 1.0175) < 1e-9 and abs(row.q3 - 3.03) < 1e-9
    assert row.outlier_count == 1


def test_tiles_over_seven_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    ranked = with_row_number(df, [F.col("v").asc()], "rank")
    tiles = [r.t for r in ranked.select(ntile("rank", F.lit(7), 5).alias("t"), "v").orderBy("v").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_blank_check(spark):
    df = spark.createDataFrame([("",), (" ",), ("\t",), (None,)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, False, False]


def test_load_drops_and_multiplies(spark):
    lines = fx.order_lines(spark, [
        dict(row_id=1, order_id="O1", order_date="2021-01-01", customer_id="C1", customer_name="A", segment="Retail",
             product_id="P1", category="T", postal_code=None, region="South"),
        dict(row_id=2, order_id="O2", order_date="2021-01-01", customer_id="C2", customer_name="B", segment="Retail",
             product_id="P1", category="T", region="Nowhere"),
        dict(row_id=3, order_id="O3", order_date="2021-01-01", customer_id="C3", customer_name="C", segment="Retail",
             product_id="P1", category="T", region="South"),
        dict(row_id=4, order_id="O4", order_date="2021-01-01", customer_id="C3", customer_name="C", segment="Corporate",
             product_id="P1", category="T", region="South"),
    ])
    mgr = fx.managers(spark, [("Pat", "South")])
    manager_dim = warehouse.dim_sales_manager(mgr)
    fact = warehouse.fact_orders(lines, warehouse.dim_location(lines, mgr, manager_dim), warehouse.dim_product(lines),
                                 warehouse.dim_customer(lines))
    assert sorted(r.order_id for r in fact.collect()) == ["O3", "O3", "O4", "O4"]
    audit = {r.row_id: r.status for r in warehouse.star_integrity(lines, mgr).collect()}
    assert audit == {1: "dropped", 2: "dropped", 3: "multiplied", 4: "multiplied"}


def test_capped_sample_takes_the_first_lines_in_time(spark):
    inv = fx.invoices(spark)
    # Purchases ordered by time and line id: 1, 2, 3, 5, 6, 12, 8, 4, 7; line 2 repeats line 1.
    for cap, expected in [(1, [1]), (2, [1]), (3, [1, 3]), (5, [1, 3, 5, 6]), (6, [1, 3, 5, 6, 12]),
                          (100, [1, 3, 4, 5, 6, 7, 8, 12])]:
        got = sorted(r.line_id for r in cleaning.capped_purchase_sample(inv, cap).collect())
        assert got == expected, cap
