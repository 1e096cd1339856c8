"""Small hand-built tables for golden tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.tables import SCHEMAS

D = Decimal


def _date(s):
    return dt.date.fromisoformat(s) if s else None


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


ORDER_DEFAULTS = dict(ship_date=None, customer_name=None, segment="Retail", country="US", city="Springfield",
                      state="Ohio", postal_code="12345", region="South", sub_category="General",
                      product_name="Widget")


def order_lines(spark, rows: list[dict]):
    names = SCHEMAS["order_lines"].fieldNames()
    data = []
    for r in rows:
        full = {**ORDER_DEFAULTS, **r}
        full["order_date"] = _date(full.get("order_date"))
        full["ship_date"] = _date(full.get("ship_date")) if isinstance(full.get("ship_date"), str) else full.get("ship_date")
        for money in ("sales", "profit", "discount"):
            if full.get(money) is not None:
                full[money] = D(str(full[money]))
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, SCHEMAS["order_lines"])


def returns(spark, ids: list[str]):
    return spark.createDataFrame([("Yes", i) for i in ids], SCHEMAS["order_returns"])


def managers(spark, rows: list[tuple[str, str]]):
    return spark.createDataFrame(rows, SCHEMAS["region_managers"])


# Sales and returns case: six lines, orders O2 and O9 returned (O9 matches no line).
G1_LINES = [
    dict(row_id=1, order_id="O1", order_date="2020-01-15", ship_mode="Std", customer_id="C1", customer_name="Ann",
         region="South", product_id="P1", category="Tech", sales="100.00", quantity=2, discount="0.00", profit="20.00"),
    dict(row_id=2, order_id="O1", order_date="2020-01-15", ship_mode="Std", customer_id="C1", customer_name="Ann",
         region="South", product_id="P2", category="Office", sales="50.00", quantity=1, discount="0.20", profit="-10.00"),
    dict(row_id=3, order_id="O2", order_date="2020-04-02", ship_mode="Air", customer_id="C2", customer_name="Bo",
         region="South", product_id="P3", category="Tech", sales="200.00", quantity=4, discount="0.10", profit="60.00"),
    dict(row_id=4, order_id="O2", order_date="2020-04-02", ship_mode="Air", customer_id="C2", customer_name="Bo",
         region="South", product_id="P2", category="Office", sales="40.00", quantity=1, discount="0.00", profit="10.00"),
    dict(row_id=5, order_id="O3", order_date="2022-02-10", ship_mode="Air", customer_id="C3", customer_name="Ann",
         region="West", product_id="P1", category="Tech", sales="300.00", quantity=3, discount="0.10", profit="90.00"),
    dict(row_id=6, order_id="O4", order_date="2022-03-05", ship_mode="Std", customer_id="C1", customer_name="Ann",
         region="South", product_id="P2", category="Office", sales="10.00", quantity=1, discount="0.70", profit="-15.00"),
]
G1_RETURNS = ["O2", "O9"]

# Invoice, RFM and cohort case (stock code equals description).
G2_INVOICES = [
    (1, "1001", "LAMP", 2, "2010-12-01 09:00:00", "50.00", "A", "UK"),
    (2, "1001", "LAMP", 2, "2010-12-01 09:00:00", "50.00", "A", "UK"),
    (3, "1001", "POSTAGE", 1, "2010-12-01 09:00:00", "400.00", "A", "UK"),
    (4, "1002", "MUG", 10, "2011-01-31 23:59:00", "3.00", "A", "UK"),
    (5, "1003", "COFFEE CUP", 1, "2010-12-15 10:00:00", "80.00", "B", "FR"),
    (6, "1003", "VASE", 1, "2010-12-15 10:00:00", "20.00", "B", "FR"),
    (7, "1004", "VASE", 1, "2011-02-01 00:01:00", "20.00", "B", "FR"),
    (8, "1005", "RUG", 1, "2011-01-10 12:00:00", "600.00", "C", "UK"),
    (9, "1006", "MUG", 1, "2011-01-11 12:00:00", "3.00", None, "UK"),
    (10, "C2001", "LAMP", -1, "2010-12-05 12:00:00", "50.00", "A", "UK"),
    (11, "C2002", "MUG", -2, "2011-02-24 00:00:00", "3.00", "A", "UK"),
    (12, "1007", "MUG", 5, "2010-12-20 12:00:00", "3.00", "D", "UK"),
    (13, "1008", "MUG", 1, "2011-01-05 12:00:00", "0.00", "D", "UK"),
]


def invoices(spark, rows=G2_INVOICES):
    data = [(lid, inv, desc, desc, qty, _ts(ts), D(price) if price is not None else None, cust, country)
            for lid, inv, desc, qty, ts, price, cust, country in rows]
    return spark.createDataFrame(data, SCHEMAS["invoice_lines"])
