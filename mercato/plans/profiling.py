"""Reports that profile the order lines before their keys are chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions import sql_text as sq
from mercato.operators import profiling
from mercato.sources.tables import read_table


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product names that differ by a letter or two."""
    return profiling.spelling_variants(profiling.name_counts(read_table(spark, data_dir, "order_lines")))


NAME_SPELLING_VARIANTS_SQL = """
WITH names AS (
  SELECT kind, name, count(*) AS lines FROM (
    SELECT 'customer' AS kind, trim(lower(customer_name), ' ') AS name FROM order_lines
    UNION ALL SELECT 'product', trim(lower(product_name), ' ') FROM order_lines)
  WHERE name <> '' GROUP BY ALL)
SELECT a.kind, a.name, b.name AS variant, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance,
       a.lines AS name_lines, b.lines AS variant_lines
FROM names a JOIN names b ON a.kind = b.kind AND (a.lines > b.lines OR (a.lines = b.lines AND a.name < b.name))
WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line columns that determine others on at least 95% of the lines."""
    return profiling.column_dependencies(read_table(spark, data_dir, "order_lines"))


_CELLS = ", ".join(f"{{'name': '{c}', 'value': {c}}}" for c in profiling.DEPENDENCY_COLUMNS)
COLUMN_DEPENDENCIES_SQL = f"""
WITH cells AS (SELECT row_id, c.name, c.value FROM (SELECT row_id, unnest([{_CELLS}]) AS c FROM order_lines)),
sets AS (
  SELECT row_id, name AS determinant, name AS a, name AS b, [value] AS held FROM cells
  UNION ALL
  SELECT x.row_id, x.name || ', ' || y.name, x.name, y.name, [x.value, y.value] FROM cells x JOIN cells y USING (row_id) WHERE x.name < y.name),
counted AS (
  SELECT determinant, a, b, held, name AS determined, value, count(*) AS n
  FROM sets JOIN cells USING (row_id) WHERE name NOT IN (a, b) GROUP BY ALL),
errors AS (
  SELECT determinant, a, b, determined, CAST(sum(n - most) AS BIGINT) AS exceptions
  FROM (SELECT determinant, a, b, held, determined, sum(n) AS n, max(n) AS most FROM counted GROUP BY ALL) GROUP BY ALL),
good AS (SELECT errors.*, total FROM errors, (SELECT count(*) AS total FROM order_lines) WHERE 100 * exceptions <= 5 * total)
SELECT determinant, determined, exceptions, {sq.pct('exceptions', 'total')} AS error_pct
FROM good g WHERE a = b OR NOT EXISTS (
  SELECT 1 FROM good s WHERE s.a = s.b AND s.determined = g.determined AND s.a IN (g.a, g.b))
"""
