"""SQL text for the DuckDB statements that state each report's result independently.

The reports compute percentages and means in exact integer arithmetic; these helpers
write the same arithmetic as DuckDB SQL (``HUGEINT`` and ``//``), because DuckDB turns
decimal division into a double.
"""

from __future__ import annotations


def scaled(x: str, in_scale: int = 2) -> str:
    return f"CAST(({x}) * {10 ** in_scale} AS HUGEINT)"


def ratio(a: str, b: str, places: int, factor: int = 1, type_name: str = "DECIMAL(18,2)",
          in_scale: int = 2) -> str:
    """factor·a/b rounded half away from zero to ``places``; NULL when b is 0."""
    ah, bh = scaled(a, in_scale), scaled(b, in_scale)
    scale_up = 2 * factor * 10 ** places
    q = f"(({scale_up} * abs({ah}) + abs({bh})) // (2 * abs({bh})))"
    signed = f"(CASE WHEN (({ah}) < 0) <> (({bh}) < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST({10 ** -places if places else 1} AS DECIMAL({places + 1},{places}))"
    return f"(CASE WHEN {bh} <> 0 THEN CAST(CAST({signed} AS DECIMAL(20,0)) * {unit} AS {type_name}) END)"


def pct(a: str, b: str) -> str:
    return ratio(a, b, 2, 100)


def percent_text(p: str, thousands: bool = True) -> str:
    digits = f"format('{{:,.2f}}', {p})" if thousands else f"CAST({p} AS VARCHAR)"
    return f"(CASE WHEN {p} IS NOT NULL THEN {digits} || '%' END)"


NOISE_FREE = (
    "(description IS NOT NULL AND lower(description) NOT LIKE '%manual%' "
    "AND lower(description) NOT LIKE '%postage%' AND lower(description) NOT LIKE '%discount%' "
    "AND lower(description) NOT LIKE '%charge%' AND lower(description) NOT LIKE '%fee%')"
)
NOISY = (
    "(lower(description) LIKE '%manual%' OR lower(description) LIKE '%postage%' "
    "OR lower(description) LIKE '%discount%' OR lower(description) LIKE '%charge%' "
    "OR lower(description) LIKE '%fee%')"
)
VALID_PURCHASE = "(customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0)"
CANCELLATION = "(invoice_no LIKE 'C%' OR invoice_no LIKE 'c%')"

# De-duplicated valid purchases: of lines equal in every column but line_id, the
# smallest line_id stays.
PURCHASES_CTE = f"""purchases AS (
    SELECT min(line_id) AS line_id, invoice_no, stock_code, description, quantity,
           invoice_date, unit_price, customer_id, country
    FROM invoice_lines WHERE {VALID_PURCHASE}
    GROUP BY ALL
)"""
MERCH_CTE = f"""{PURCHASES_CTE},
merch AS (SELECT * FROM purchases WHERE {NOISE_FREE})"""
RETURNED_CTE = "returned_ids AS (SELECT DISTINCT order_id FROM order_returns)"
FLAGGED_CTE = f"""{RETURNED_CTE},
flagged AS (
    SELECT l.*, (r.order_id IS NOT NULL) AS is_returned
    FROM order_lines l LEFT JOIN returned_ids r ON l.order_id = r.order_id
)"""
