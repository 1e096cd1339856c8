"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark an invoice description as a non-merchandise charge (postage,
# fees, manual adjustments, discounts). They match inside words and ignore case, so
# COFFEE and CHARGER lines are dropped as well.
NOISE_TERMS: tuple[str, ...] = ("manual", "postage", "discount", "charge", "fee")

MONEY = "decimal(38,2)"
RATE = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled(c: Column, in_scale: int) -> Column:
    """A count, or an amount with at most ``in_scale`` decimal places, as the exact
    integer c·10^in_scale."""
    factor = 10 ** in_scale
    return (c * F.lit(factor).cast(f"decimal({len(str(factor))},0)")).cast("decimal(38,0)")


def ratio(a: str | Column, b: str | Column, places: int, factor: int = 1,
          type_name: str = RATE, in_scale: int = 2) -> Column:
    """factor·a/b rounded half away from zero to ``places`` decimals; null when b is 0
    or either side is null.

    Computed in integer arithmetic so that it is rounded exactly once (Spark's decimal
    division first cuts a wide quotient to a fixed scale, and rounding that again can
    move the last digit). Inputs are counts or amounts with at most ``in_scale``
    decimals.
    """
    a_h, b_h = _scaled(col(a), in_scale), _scaled(col(b), in_scale)
    scale_up = 2 * factor * 10 ** places
    num = F.abs(a_h) * F.lit(scale_up).cast(f"decimal({len(str(scale_up))},0)") + F.abs(b_h)
    den = F.abs(b_h) * F.lit(2).cast("decimal(1,0)")
    quotient = F.call_function("div", num, den)
    negative = (a_h < 0) != (b_h < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    unit = F.lit(10 ** -places if places else 1).cast(f"decimal({places + 1},{places})")
    return F.when(b_h != 0, (signed.cast("decimal(20,0)") * unit).cast(type_name))


def pct(a: str | Column, b: str | Column) -> Column:
    """100·a/b rounded half away from zero to two places, as decimal(18,2); null when
    b is 0. See :func:`ratio`."""
    return ratio(a, b, 2, 100, RATE)


def round_half_away(c: str | Column, places: int, type_name: str) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals does so) and
    cast it to the reported type."""
    return F.round(col(c), places).cast(type_name)


def percent_text(p: str | Column, thousands: bool = True) -> Column:
    """A decimal(18,2) percentage as text with two decimals and a trailing '%'.

    With ``thousands`` the integer part carries comma separators ('1,234.50%');
    otherwise it is the plain decimal ('12.48%', '-3.10%'). Null stays null.
    """
    p = col(p)
    digits = F.format_number(p, 2) if thousands else p.cast("string")
    return F.concat(digits, F.lit("%"))


def revenue(price: str = "unit_price", quantity: str = "quantity") -> Column:
    """Revenue of an invoice line: unit price times quantity, exact decimal."""
    return F.col(price) * F.col(quantity)


def is_cancellation(invoice_no: str = "invoice_no") -> Column:
    """Invoice numbers starting with C or c are cancellations. Written as two prefix
    tests so that Parquet can use them as pushed filters."""
    c = F.col(invoice_no)
    return c.startswith("C") | c.startswith("c")


def has_noise(description: str = "description", terms: tuple[str, ...] = NOISE_TERMS) -> Column:
    """True when the description contains any noise term, ignoring case."""
    low = F.lower(F.col(description))
    return reduce(lambda acc, t: acc | low.contains(t), terms[1:], low.contains(terms[0]))


def is_merchandise_text(description: str = "description", terms: tuple[str, ...] = NOISE_TERMS) -> Column:
    """A description that is present and names no non-merchandise charge."""
    return F.col(description).isNotNull() & ~has_noise(description, terms)


def is_valid_purchase() -> Column:
    """A purchase line of a known customer with positive quantity and price."""
    return (
        F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )


def is_blank(c: str | Column) -> Column:
    """Present text made of zero or more U+0020 spaces only (tabs are not blank)."""
    c = col(c)
    return c.isNotNull() & (F.translate(c, " ", "") == "")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
