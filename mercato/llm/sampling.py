"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(*of: Column) -> Column:
    """A number from 0 up to 1 that depends on the given columns alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label, or all if it has fewer, chosen by a hash of
    ``key``; also how many rows each label has. Rows without a label or key are left out."""
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = dict(rows.groupBy(label).count().collect())
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    return rows.where(draw(F.col(key)) < share[F.col(label)]), counts
