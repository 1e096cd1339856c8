"""Star-schema load, dimensions and the integrity audit against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.plans import warehouse
from mercato.plans.warehouse import merge_into_star, publish_star, read_star, write_star
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import read_table
from tests.helpers import assert_same, duck_connection

CASES = [
    (warehouse.dim_sales_manager, warehouse.DIM_SALES_MANAGER_SQL),
    (warehouse.dim_location, warehouse.DIM_LOCATION_SQL),
    (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (warehouse.star_integrity_audit, warehouse.STAR_INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fact_rows_and_dense_keys(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = warehouse.star_schema_load(spark, data_dir)
    assert_same(fact.drop("order_key"), duck_connection(data_dir), warehouse.STAR_SCHEMA_LOAD_ROWS_SQL)
    n = fact.count()
    assert fact.select("order_key").distinct().count() == n
    assert tuple(fact.agg(F.min("order_key"), F.max("order_key")).first()) == (1, n)


def test_rerun_replaces_views_and_keys_resolve(spark, sf_small):
    first = warehouse.star_schema_load(spark, sf_small)
    second = warehouse.star_schema_load(spark, sf_small)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))  # keys too
    fact = spark.table("fact_orders")
    for dim, key in [("dim_location", "location_key"), ("dim_product", "product_key"),
                     ("dim_customer", "customer_key")]:
        table = spark.table(dim)
        assert table.count() == table.select(key).distinct().count()
        assert fact.join(table, key, "left_anti").count() == 0


def test_stored_star_has_no_key_violations(spark, odd_dir):
    from mercato.operators import warehouse as wh
    lines, managers = read_table(spark, odd_dir, "order_lines"), read_table(spark, odd_dir, "region_managers")
    star = read_star(spark, write_star(spark, lines, managers, fresh_folder(spark, "key_audit_test")))
    assert {r.check: r.violations for r in wh.star_key_audit(star).collect()} == {
        **{f"duplicate_{k}": 0 for k in wh.STAR_KEYS.values()},
        **{f"orphan_{k}": 0 for _, k, _ in wh.FOREIGN_KEYS},
    }


def test_reports_agree_from_star_and_from_lines(spark, sf_small):
    """On lines the load neither drops nor multiplies, the star route and the direct
    route give the same reports."""
    from mercato.operators import sales as ops
    from mercato.operators import warehouse as wh
    lines, managers = read_table(spark, sf_small, "order_lines"), read_table(spark, sf_small, "region_managers")
    returns = read_table(spark, sf_small, "order_returns")
    clean = lines.join(wh.star_integrity(lines, managers), "row_id", "left_anti")
    star = read_star(spark, write_star(spark, clean, managers, fresh_folder(spark, "route_test")))
    fact = star["fact_orders"]
    assert fact.count() == clean.count()
    totals = [F.sum("sales"), F.sum("profit"), F.sum("quantity")]
    assert tuple(fact.agg(*totals).first()) == tuple(clean.agg(*totals).first())
    wide = wh.star_lines(star)
    for report in (ops.kpi_summary, ops.best_ship_mode, ops.yoy_growth, ops.net_breakdown):
        a = sorted(map(str, report(clean, returns).collect()))
        b = sorted(map(str, report(wide, returns).collect()))
        assert a == b, report.__name__


def test_publish_replaces_catalog_tables(spark, sf_small):
    lines, managers = read_table(spark, sf_small, "order_lines"), read_table(spark, sf_small, "region_managers")
    first = write_star(spark, lines.where("order_date < '2022-01-01'"), managers, fresh_folder(spark, "publish_a"))
    publish_star(spark, first, "mercato_publish_test")
    before = spark.table("mercato_publish_test.fact_orders").count()
    second = write_star(spark, lines, managers, fresh_folder(spark, "publish_b"))
    publish_star(spark, second, "mercato_publish_test")
    after = spark.table("mercato_publish_test.fact_orders").count()
    assert 0 < before < after
    assert spark.read.parquet(first["fact_orders"]).count() == before


def test_publish_refuses_to_replace_a_managed_table(spark, sf_small):
    spark.sql("CREATE DATABASE IF NOT EXISTS mercato_managed_test")
    spark.range(3).write.saveAsTable("mercato_managed_test.dim_product")
    lines, managers = read_table(spark, sf_small, "order_lines"), read_table(spark, sf_small, "region_managers")
    paths = write_star(spark, lines, managers, fresh_folder(spark, "publish_guard"))
    with pytest.raises(ValueError):
        publish_star(spark, paths, "mercato_managed_test")
    assert spark.table("mercato_managed_test.dim_product").count() == 3


def _fact_origins(facts):
    return sorted(facts.select("order_id", "sales", "quantity", "profit", "ship_date").collect(), key=str)


def test_merging_twice_changes_nothing_and_a_late_manager_counts(spark, sf_small):
    """The last order year arrives after the first load, together with one region's manager."""
    lines, managers = read_table(spark, sf_small, "order_lines"), read_table(spark, sf_small, "region_managers")
    is_late = F.year("order_date") == 2023
    early, late = lines.where(~is_late), lines.where(is_late)
    paths = write_star(spark, early, managers.where("region <> 'West'"), fresh_folder(spark, "merge_twice"))
    full = read_star(spark, write_star(spark, lines, managers, fresh_folder(spark, "merge_full")))["fact_orders"]
    for _ in range(2):
        merged = merge_into_star(spark, paths, late, managers, previous_lines=early)["fact_orders"]
        assert _fact_origins(merged) == _fact_origins(full)
    assert merged.select("order_key").distinct().count() == full.count()


def test_a_new_load_replaces_the_tables_in_every_session(spark, sf_small, odd_dir):
    other = spark.newSession()
    for data_dir in (sf_small, odd_dir, sf_small):
        fact = warehouse.star_schema_load(spark, data_dir)
        seen = other.table("mercato_star.fact_orders")
        assert seen.columns == fact.columns and seen.count() == fact.count()
        assert other.table("mercato_star.dim_customer").count() == warehouse.dim_customer(spark, data_dir).count()
        facts = other.sql("SELECT count(*) FROM mercato_star.fact_orders JOIN mercato_star.dim_customer USING (customer_key) "
                          "JOIN mercato_star.dim_product USING (product_key) JOIN mercato_star.dim_location USING (location_key)")
        assert facts.first()[0] == fact.count()
