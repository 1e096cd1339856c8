"""Dated records and last prices against their statements, and on lines made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import history
from mercato.plans import history as plans
from mercato.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck_connection

DAY = lambda n: dt.date(2022, 1, n)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reports_equal_their_statements(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_connection(data_dir)
    assert_same(plans.customer_product_history(spark, data_dir), con, plans.CUSTOMER_PRODUCT_HISTORY_SQL)
    assert_same(plans.unpriced_line_values(spark, data_dir), con, plans.UNPRICED_LINE_VALUES_SQL)


def test_a_value_that_comes_back_starts_a_new_record(spark):
    """The name changes within day 3 and back on day 5; a missing segment changes nothing."""
    rows = [(1, DAY(1), "K", "Ann", None), (2, DAY(3), "K", "Anna", "Retail"), (3, DAY(3), "K", "Anne", None), (4, DAY(4), "K", None, None),
            (5, DAY(5), "K", "Ann", "Retail"), (6, DAY(2), None, "Bo", "Retail")]
    lines = spark.createDataFrame(rows, "row_id long, order_date date, customer_id string, customer_name string, segment string")
    by_day = history.records_by_day(lines, history.CUSTOMER_ID, history.CUSTOMER_VALUES)
    records = history.entity_history(by_day, history.CUSTOMER_ID, history.CUSTOMER_VALUES, "record")
    assert [tuple(r) for r in records.orderBy("record").collect()] == [
        (1, "K", "Ann", None, DAY(1), DAY(2)), (2, "K", "Anne", "Retail", DAY(3), DAY(4)), (3, "K", "Ann", "Retail", DAY(5), None)]
    assert history.history_faults(records, history.CUSTOMER_ID).isEmpty()
    keyed = history.with_record_key(lines, by_day, records, history.CUSTOMER_ID, "record")
    assert {r.row_id: r.record for r in keyed.collect()} == {1: 1, 2: 2, 3: 2, 4: 2, 5: 3, 6: None}


def test_overlaps_and_gaps_are_found(spark):
    def faults(*spans):
        made = spark.createDataFrame([("K", a, b) for a, b in spans], "customer_id string, valid_from date, valid_to date")
        return history.history_faults(made, ["customer_id"]).count()

    assert faults((DAY(1), DAY(3)), (DAY(4), None)) == 0
    assert faults((DAY(1), DAY(4)), (DAY(4), None)) == 1  # overlap
    assert faults((DAY(1), DAY(2)), (DAY(4), None)) == 1  # gap
    assert faults((DAY(1), None), (DAY(4), None)) == 1  # two open records
    assert faults((DAY(1), DAY(3))) == 1  # no open record


def test_last_price_by_hand(spark):
    """Of two prices in one minute the later line's counts; a price of the same minute counts,
    a later one does not; neither does that of a line taken back."""
    at = lambda day, minute: dt.datetime(2011, 3, day, 9, minute)
    line = lambda i, code, quantity, when, price: (i, "5", code, "thing", quantity, when, Decimal(price), None, "Norway")
    rows = [line(1, "A", 2, at(1, 0), "3.00"), line(2, "A", 1, at(1, 0), "4.00"), line(3, "A", -5, at(4, 0), "0"), line(4, "A", 3, at(4, 1), "9.00"),
            line(5, "A", 2, at(4, 1), "0"), line(6, "B", 1, at(2, 0), "0"), line(7, "B", 1, at(2, 1), "1.00"), line(8, "A", -1, at(5, 0), "7.00"),
            line(9, "A", 1, at(6, 0), "0"), line(10, "A", 1, at(6, 0), "-2.00")]
    found = history.unpriced_line_values(spark.createDataFrame(rows, SCHEMAS["invoice_lines"]))
    assert {r.line_id: (r.last_price, r.priced_on, r.line_value) for r in found.collect()} == {
        3: (Decimal("4.00"), at(1, 0), Decimal("-20.00")), 5: (Decimal("9.00"), at(4, 1), Decimal("18.00")), 6: (None, None, None),
        9: (Decimal("9.00"), at(4, 1), Decimal("9.00"))}
