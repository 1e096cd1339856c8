"""Repeat purchases against statements, brute force and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mercato.operators import returning
from mercato.plans import returning as plans
from tests.helpers import assert_same, duck_connection

MERCH = "customer_id string, description string, invoice_date timestamp_ntz"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_curve_equals_its_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(plans.second_purchase_curve(spark, data_dir), duck_connection(data_dir), plans.SECOND_PURCHASE_CURVE_SQL)


def test_curve_by_hand(spark):
    """Four customers: A and B buy again after 2 days, C after 5. D, seen for 3 days, is
    still open, so only C is left at 5 days."""
    at = lambda n, hour=9: dt.datetime(2011, 5, n, hour)
    rows = [("A", "x", at(1)), ("A", "x", at(1, 12)), ("A", "x", at(3)), ("B", "x", at(4)), ("B", "x", at(6)), ("B", "x", at(7)),
            ("C", "x", at(2)), ("C", "x", at(7)), ("D", "x", at(4))]
    groups = spark.createDataFrame([(c, "all") for c in "ABCD"], "customer_id string, product_group string")
    waits = returning.second_purchase_waits(spark.createDataFrame(rows, MERCH), groups)
    found = [tuple(r) for r in returning.second_purchase_curve(waits).orderBy("days").collect()]
    assert found == [("all", 2, 4, 2, 0.5), ("all", 5, 1, 1, 0.0)]


def test_sequences_equal_brute_force(spark):
    """Made-up purchases of four products by 30 customers."""
    rng = random.Random(9)
    rows = [(f"c{rng.randrange(30)}", rng.choice("abcd"), dt.datetime(2011, 1, rng.randint(1, 9), rng.randrange(24))) for _ in range(260)]
    bought = defaultdict(set)
    for customer, product, at in rows:
        bought[customer].add((at.date(), product))
    expected = {}

    def grow(sequence: tuple, day_of: dict) -> None:
        for product in "abcd":
            longer = {c: min(later) for c, day in day_of.items()
                      if (later := [d for d, p in bought[c] if p == product and (day is None or d > day)])}
            if longer and 100 * len(longer) >= 20 * len(bought):
                if sequence:
                    expected[*sequence, product] = (len(longer), len(day_of))
                grow((*sequence, product), longer)

    grow((), dict.fromkeys(bought))
    pct = lambda a, b: (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
    merch = spark.createDataFrame(rows, MERCH)
    found = {tuple(r.products): tuple(r)[1:] for r in returning.next_product_sequences(merch, 20).collect()}
    assert max(map(len, found)) > 2
    assert found == {k: (n, pct(n, len(bought)), pct(n, before)) for k, (n, before) in expected.items()}
    assert returning.next_product_sequences(merch.limit(0)).count() == 0
