"""Grouping by keys that hardly repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MOST_PARTS = 200


def together(df: DataFrame, *columns: str) -> DataFrame:
    """The rows, dealt out so that those equal in ``columns`` are in one task.

    Grouping by these columns then needs no second shuffle. Without this, each reading task
    first groups its own rows, and where keys hardly repeat it holds nearly all of them in
    memory. Up to 200 parts, Spark writes rows to their parts without holding them.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(parts, _MOST_PARTS), *columns)
