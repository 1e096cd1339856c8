"""Data-quality checks on the raw extracts, run before anything is loaded.

Each check returns the offending rows or keys, or a count, so a reviewer can see what
breaks a rule. Text compares exactly as stored: case and spaces matter, and an empty
string is not null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import has_noise, is_blank, is_cancellation
from mercato.functions.grouping import together
from mercato.functions.ranking import exact_quantiles
from mercato.sources.tables import INVOICE_CONTENT, ORDER_CONTENT


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with ``null_<column>`` = number of rows where that column is null, from
    a single aggregate. An empty table gives zeros."""
    cols = cols or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def blank_cells(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per (key, column_name) whose value is present but empty or made only of
    spaces: a null check misses these."""
    hits = F.array(*[F.when(is_blank(c), F.lit(c)) for c in cols])
    return df.select(
        F.col(key), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("column_name")
    )


def duplicate_groups(df: DataFrame, keys: list[str], line_key: str, first_name: str) -> DataFrame:
    """Groups of rows equal in ``keys`` (nulls equal) that occur more than once, with
    the smallest ``line_key`` and the row count. Few rows have an equal, so they are
    brought together before they are grouped."""
    return (
        together(df, *keys).groupBy(*keys)
        .agg(F.min(line_key).alias(first_name), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select(first_name, "cnt")
    )


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    return duplicate_groups(lines, ORDER_CONTENT, "row_id", "first_row_id")


def duplicate_invoice_lines(invoices: DataFrame) -> DataFrame:
    return duplicate_groups(invoices, INVOICE_CONTENT, "line_id", "first_line_id")


def duplicate_return_notices(returns: DataFrame) -> DataFrame:
    """Orders named by more than one return notice."""
    return (
        returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
    )


def dependency_conflicts(df: DataFrame, lhs: list[str], rhs: str, count_name: str,
                         require_lhs: bool = True) -> DataFrame:
    """Values of ``lhs`` mapped to two or more distinct non-null ``rhs`` values, i.e.
    violations of the functional dependency lhs → rhs."""
    base = df.where(reduce(lambda a, c: a & F.col(c).isNotNull(), lhs, F.lit(True))) if require_lhs else df
    return (
        base.groupBy(*lhs).agg(F.count_distinct(rhs).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def customer_name_conflicts(lines: DataFrame) -> DataFrame:
    return dependency_conflicts(lines, ["customer_id"], "customer_name", "name_count")


def product_category_conflicts(lines: DataFrame) -> DataFrame:
    return dependency_conflicts(lines, ["product_id"], "category", "category_count")


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """(customer, product id) pairs with several product names; null ids are groups."""
    return dependency_conflicts(lines, ["customer_id", "product_id"], "product_name",
                                "count_of_products", require_lhs=False)


def missing_key_rows(df: DataFrame, key: str, line_key: str, source: str) -> DataFrame:
    """(source, line_key) of the rows whose ``key`` is null; empty text is not null."""
    return df.where(F.col(key).isNull()).select(F.lit(source).alias("source"), F.col(line_key).alias("line_key"))


def missing_customer_rows(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Order lines and invoice lines with no customer id, tagged by source."""
    return missing_key_rows(lines, "customer_id", "row_id", "order_lines").unionByName(
        missing_key_rows(invoices, "customer_id", "line_id", "invoice_lines"))


def ship_before_order_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("ship_date") < F.col("order_date")).select("row_id", "order_date", "ship_date")


def padded_text_rows(df: DataFrame, key: str, col: str) -> DataFrame:
    """Rows whose text in ``col`` begins or ends with a space (U+0020); other white
    space does not count."""
    text = F.col(col)
    return df.where(text.startswith(" ") | text.endswith(" ")).select(key, col)


def padded_customer_names(lines: DataFrame) -> DataFrame:
    return padded_text_rows(lines, "row_id", "customer_name")


DOMAIN_COLUMNS = ("region", "ship_mode", "segment", "category", "sub_category", "state", "city")


def distinct_value_domains(lines: DataFrame, cols: tuple[str, ...] = DOMAIN_COLUMNS) -> DataFrame:
    """Every distinct stored value of each descriptive column with its line count, so
    spelling and casing variants show up side by side. One scan, one aggregate."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return (
        lines.select(F.explode(pairs).alias("p"))
        .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("line_count"))
    )


def incomplete_id_name_rows(lines: DataFrame) -> DataFrame:
    """(row_id, kind) where a product or customer id has no name."""
    kinds = F.array(
        F.when(F.col("product_id").isNotNull() & F.col("product_name").isNull(), F.lit("product")),
        F.when(F.col("customer_id").isNotNull() & F.col("customer_name").isNull(), F.lit("customer")),
    )
    return lines.select("row_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"))


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).where(F.col(key).isNotNull()).distinct()


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` equals no parent key (an anti join; a null key is an
    orphan). Parent keys are made distinct first, so the join side is one row per key."""
    return child.join(_parent_keys(parent, key), key, "left_anti")


def matched_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct child keys that equal some parent key (a semi join)."""
    return child.select(key).distinct().join(_parent_keys(parent, key), key, "left_semi")


def orphan_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Return notices whose order id matches no order line (repeats repeat)."""
    return orphan_rows(returns, lines, "order_id").select("returned", "order_id")


def matched_return_ids(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct returned order ids that match at least one order line."""
    return matched_keys(returns, lines, "order_id")


def _order_rules() -> list[tuple[str, Column]]:
    # Metric names of the order-line business rules, as reported.
    return [
        ("TOTAL TRANSACTIONS", F.lit(True)),
        ("ZERO SALES TRANSACTION", F.col("sales") == 0),
        ("NEGATIVE SALES TRANSACTION", F.col("sales") < 0),
        ("NEGATIVE QUANTITY", F.col("quantity") < 0),
        ("INVALID DISCOUNT (> 100%)", F.col("discount") > 1),
        ("INVALID DISCOUNT (< 0)", F.col("discount") < 0),
    ]


def rule_counts(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """(metric, value) rows: the number of rows meeting each rule, from one aggregate.
    A null never meets a comparison rule."""
    wide = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules])
    return wide.unpivot([], [name for name, _ in rules], "metric", "value")


def order_rule_counts(lines: DataFrame) -> DataFrame:
    """(metric, value) rows counting lines that break each business rule; one scan."""
    return rule_counts(lines, _order_rules())


MEASURES = ("sales", "profit")


def measure_values(lines: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Long form (measure, value, row_id) of the numeric measures, as doubles."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return lines.select("row_id", F.explode(pairs).alias("p")).select("p.measure", "p.value", "row_id")


def measure_names(lines: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per measure, so that a measure without values is reported too."""
    return lines.sparkSession.createDataFrame([(m,) for m in measures], "measure string")


def iqr_outlier_counts(lines: DataFrame, k: float = 1.5,
                       measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Exact quartiles (linear interpolation at p·(n−1)), fences k·IQR outside them and
    the count of values strictly beyond the fences, per measure. A measure without values
    has null fences and a count of 0.

    The quartiles come from a distributed ranking, so no task holds all values; the
    fences table has one row per measure and is broadcast to count the outliers.
    """
    values = measure_values(lines, measures).where(F.col("value").isNotNull())
    quart = exact_quantiles(values, "measure", "value", [0.25, 0.75])
    fences = quart.select(
        "measure", F.col("q25").alias("q1"), F.col("q75").alias("q3"),
        (F.col("q25") - F.lit(k) * (F.col("q75") - F.col("q25"))).alias("lower_fence"),
        (F.col("q75") + F.lit(k) * (F.col("q75") - F.col("q25"))).alias("upper_fence"),
    )
    counted = values.join(F.broadcast(fences), "measure").groupBy("measure").agg(
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
        .alias("outlier_count")
    )
    return measure_names(lines, measures).join(fences, "measure", "left").join(counted, "measure", "left").select(
        "measure", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"),
    )


# --- invoice feed checks ----------------------------------------------------------------

def cancelled_invoice_count(invoices: DataFrame) -> DataFrame:
    return invoices.where(is_cancellation()).agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"))


def nonpositive_price_lines(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("unit_price") <= 0).select(
        "line_id", "invoice_no", "description", "quantity", "unit_price", "customer_id")


def noise_descriptions(invoices: DataFrame) -> DataFrame:
    """Distinct descriptions naming a non-merchandise charge, with their line count."""
    return (
        invoices.where(F.col("description").isNotNull() & has_noise())
        .groupBy("description").agg(F.count(F.lit(1)).alias("line_count"))
    )


def invoice_row_reconciliation(invoices: DataFrame) -> DataFrame:
    return invoices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if((F.col("quantity") > 0) & F.col("customer_id").isNotNull()).alias("valid_rows"),
        F.count_if(F.col("quantity") < 0).alias("cancelled_rows"),
    )


# --- the pre-load audit -----------------------------------------------------------------

AUDIT_BLANK_COLUMNS = ("customer_name", "city", "state", "product_name")


def order_quality_audit(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """(check, violations) for every pre-load rule on order lines and return notices.

    Row-level rules share one scan and one aggregate; grouped rules (repeats,
    dependency conflicts, orphans, outliers) each aggregate first and count after.
    """
    name = F.col("customer_name")
    row_rules = [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("blank_text", reduce(lambda a, c: a | is_blank(c), AUDIT_BLANK_COLUMNS[1:],
                              is_blank(AUDIT_BLANK_COLUMNS[0]))),
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("padded_name", name.startswith(" ") | name.endswith(" ")),
        ("zero_sales", F.col("sales") == 0),
        ("negative_sales", F.col("sales") < 0),
        ("negative_quantity", F.col("quantity") < 0),
        ("bad_discount", (F.col("discount") > 1) | (F.col("discount") < 0)),
        ("excess_loss", F.col("profit") < -F.col("sales")),
    ]
    wide = lines.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(n) for n, rule in row_rules])
    row_counts = wide.unpivot([], [n for n, _ in row_rules], "check", "violations")

    dup = (
        lines.groupBy(*ORDER_CONTENT).agg(F.count(F.lit(1)).alias("cnt"))
        .agg(F.coalesce(F.sum(F.col("cnt") - 1), F.lit(0)).alias("violations"))
        .select(F.lit("duplicate_lines").alias("check"), "violations")
    )

    def _count(df: DataFrame, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check"), "violations")

    outliers = iqr_outlier_counts(lines).select(
        F.concat(F.col("measure"), F.lit("_outliers")).alias("check"), F.col("outlier_count").alias("violations"))
    parts = [
        row_counts, dup,
        _count(customer_name_conflicts(lines), "name_conflicts"),
        _count(product_category_conflicts(lines), "category_conflicts"),
        _count(orphan_returns(returns, lines), "orphan_returns"),
        outliers,
    ]
    audit = reduce(DataFrame.unionByName, parts)
    return audit.select("check", F.col("violations").cast("bigint").alias("violations"))
