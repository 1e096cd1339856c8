"""Invariants: gross = returned + net, idempotent de-duplication, distributed ranks equal
the built-in window, and results that do not depend on input partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.functions.ranking import ntile, with_row_number
from mercato.operators import cleaning, customers, sales
from mercato.sources.tables import read_table


def test_gross_is_returned_plus_net(spark, odd_dir):
    lines, rets = read_table(spark, odd_dir, "order_lines"), read_table(spark, odd_dir, "order_returns")
    kpi = {r.measure_name: r.measure_value for r in sales.kpi_summary(lines, rets).collect()}
    for m in ("SALES", "PROFIT", "QUANTITY"):
        assert kpi[f"GROSS_{m}"] == kpi[f"RETURNED_{m}"] + kpi[f"NET_{m}"]


def test_deduplication_is_idempotent(spark, odd_dir):
    once = cleaning.purchases(read_table(spark, odd_dir, "invoice_lines"))
    twice = cleaning.drop_repeated_lines(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=60),
       partitions=st.integers(min_value=1, max_value=6))
def test_distributed_rank_equals_window(spark, values, partitions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = with_row_number(df, order, "rn", partitions=partitions).withColumn(
        "tile", ntile("rn", F.lit(len(values)), 5))
    w = Window.orderBy(*order)
    builtin = df.select("id", F.row_number().over(w).alias("rn"), F.ntile(5).over(w).alias("tile"))
    assert sorted(tuple(r) for r in ours.select("id", "rn", "tile").collect()) == \
        sorted(tuple(r) for r in builtin.collect())


def test_rfm_does_not_depend_on_partitioning(spark, sf_small):
    invoices = read_table(spark, sf_small, "invoice_lines")
    a = customers.rfm_scores(cleaning.purchases(invoices.repartition(1)))
    b = customers.rfm_scores(cleaning.purchases(invoices.repartition(7, "stock_code")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=50),
       partitions=st.integers(min_value=1, max_value=5))
def test_running_total_equals_window(spark, values, partitions):
    from mercato.functions.ranking import with_running_total
    df = spark.createDataFrame([(i, v, abs(v) + 1) for i, v in enumerate(values)], "id int, v int, w int")
    order = [F.col("v").asc(), F.col("id").asc()]
    ours = with_running_total(df, order, "w", "run", partitions=partitions)
    builtin = df.select("id", F.sum("w").over(Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).alias("run"))
    assert sorted(tuple(r) for r in ours.select("id", "run").collect()) == sorted(tuple(r) for r in builtin.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=1, max_size=40))
def test_exact_quantiles_equal_percentile(spark, values):
    from mercato.functions.ranking import exact_quantiles
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, id int, v int")
    ours = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()
    exact = df.groupBy("g").agg(F.percentile(F.col("v").cast("double"), [0.25, 0.5, 0.75]).alias("p")).collect()
    if all(v is None for v in values):
        assert ours == []
        return
    for got, want in zip((ours[0].q25, ours[0].q50, ours[0].q75), exact[0].p):
        assert abs(got - want) < 1e-9
