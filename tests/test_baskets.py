"""Cancellations matched to purchases against a line-by-line version, and hand-worked fees."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from mercato.operators import baskets, cleaning, merchants
from mercato.plans import baskets as plans
from mercato.sources.tables import SCHEMAS, read_table


def _taken_back(purchases, cancellations):
    """Units taken back per purchase line, and the units that each cancellation left unmatched."""
    open_units, stock = {}, defaultdict(list)
    for p in sorted(purchases, key=lambda r: (r.invoice_date, r.line_id), reverse=True):
        stock[p.customer_id, p.stock_code].append(p)
        open_units[p.line_id] = p.quantity
    unmatched = {}
    for c in sorted(cancellations, key=lambda r: (r.invoice_date, r.line_id)):
        need = -c.quantity
        for p in stock[c.customer_id, c.stock_code]:
            if p.invoice_date <= c.invoice_date:
                taken = min(need, open_units[p.line_id])
                open_units[p.line_id] -= taken
                need -= taken
        if need:
            unmatched[c.line_id] = need
    return {p.line_id: p.quantity - open_units[p.line_id] for p in purchases}, unmatched


def _check(invoices):
    purchases = cleaning.purchases(invoices)
    cancelled = [r for r in invoices.collect() if r.invoice_no[:1] in "Cc" and r.customer_id is not None and r.quantity < 0]
    taken, unmatched = _taken_back(purchases.collect(), cancelled)
    matched = baskets.match_cancellations(purchases, invoices)
    assert {r.line_id: r.cancelled_quantity for r in baskets.net_purchases(matched).collect()} == taken
    assert {r.line_id: r.unmatched_quantity for r in baskets.unmatched_cancellations(matched).collect()} == unmatched
    return sum(taken.values())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cancellations_match_on_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _check(read_table(spark, data_dir, "invoice_lines"))
    assert plans.net_purchases(spark, data_dir).columns == [
        "line_id", "invoice_no", "customer_id", "stock_code", "invoice_date", "quantity", "cancelled_quantity", "net_revenue"]


def test_cancellations_match_on_dense_history(spark):
    """Made-up lines: few customers, products and dates, so that dates tie and stock runs out."""
    rng, rows = random.Random(5), []
    for i in range(400):
        back = rng.random() < 0.45
        rows.append((i, ("C" if back else "") + str(i), rng.choice("ab"), "thing", (-1 if back else 1) * rng.randint(1, 9),
                     dt.datetime(2011, 1, rng.randint(1, 20)), Decimal("1.50"), rng.choice(["1", "2", None]), "Norway"))
    rng.shuffle(rows)
    assert _check(spark.createDataFrame(rows, SCHEMAS["invoice_lines"])) > 0


def _txn(i, month, category, card, amount, fee):
    at = dt.datetime(2024, month, 3)
    return (i, "M1", at, at, category, card, None if amount is None else Decimal(amount), None if fee is None else Decimal(fee))


def test_fee_bridge_by_hand(spark):
    """January: 100 at 1% and 100 at 3%, so 2% overall. March: 100 at 2% and 300 at 3%, and a
    new group with 100 at 5%. Volume 300 more at 2%: 6. At January's rates March would bring
    1 + 9 + 2 = 12, which is 2 more than 500 at 2%. It brought 16, so rates gave 4."""
    rows = [_txn(1, 1, "food", "debit", "100", "1"), _txn(2, 1, None, "credit", "100", "3"), _txn(3, 3, "food", "debit", "100", "2"),
            _txn(4, 3, None, "credit", "300", "9"), _txn(5, 3, "fuel", "credit", "100", "5"), _txn(6, 3, "food", "debit", None, None)]
    found = merchants.interchange_fee_bridge(spark.createDataFrame(rows, SCHEMAS["merchant_txns"])).orderBy("month").collect()
    assert tuple(found[0]) == (dt.date(2024, 1, 1), Decimal("4.00"), None, None, None, None)
    assert found[1].month == dt.date(2024, 3, 1) and (found[1].fees, found[1].fee_change) == (Decimal("16.00"), Decimal("12.00"))
    assert found[1][3:] == pytest.approx((6.0, 2.0, 4.0))


def test_card_reports_by_hand(spark):
    """Made-up transactions, one without a merchant: fees of 10 in all, 6 of them M1's."""
    rows = [_txn(1, 1, "food", "debit", "100", "2"), _txn(2, 2, "food", "debit", "150", "4")]
    rows.append((3, None, *rows[0][2:6], Decimal("50"), Decimal("4")))
    txns = spark.createDataFrame([*rows, rows[0]], SCHEMAS["merchant_txns"])
    accounts = spark.createDataFrame([("M1", "Corner shop", None, None, None, dt.date(2020, 1, 1))], SCHEMAS["merchant_accounts"])
    once = merchants.distinct_transactions(txns)
    assert merchants.top_merchants(once, accounts).collect() == [
        ("M1", "Corner shop", 2, Decimal("250.00"), Decimal("6.00"), Decimal("60.00"))]
    assert merchants.interchange_summary(once).first() == (3, Decimal("300.00"), Decimal("100.00"), Decimal("10.00"), Decimal("3.33"))
    assert merchants.unknown_merchant_txns(txns, accounts).collect() == [(3, None, Decimal("50.00"))]
