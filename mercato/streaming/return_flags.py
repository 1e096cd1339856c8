"""Returned flags of order lines kept current from two streams.

Order lines and return notices arrive as separate feeds, and a notice may come before
or after its lines, or more than once. Both streams append to their own tables
(returned order ids once each); a line's status is then its order's presence among the
returned ids, so a notice arriving later flips the status of lines already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.operators.sales import return_status
from mercato.plans.sales import RETURN_STATUS_SQL
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import SCHEMAS
from mercato.streaming.feeds import append_files, read_feed


def maintain_return_flags(spark: SparkSession, feed_folder: str, out_folder: str,
                          files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Append newly arrived order lines and returned order ids (each id once), then
    return every stored line with its current status."""
    lines = read_feed(spark, feed_folder, "order_lines", files_per_trigger)
    notices = read_feed(spark, feed_folder, "order_returns", files_per_trigger)
    lines_path = append_files(lines, out_folder, "order_lines", interval)
    ids_path = append_files(notices.select("order_id").dropDuplicates(["order_id"]), out_folder,
                            "returned_orders", interval)
    stored_lines = spark.read.schema(SCHEMAS["order_lines"]).parquet(lines_path)
    ids_schema = T.StructType([T.StructField("order_id", T.StringType(), True)])
    returned = spark.read.schema(ids_schema).parquet(ids_path).selectExpr("'Yes' AS returned", "order_id")
    return return_status(stored_lines, returned)


def return_flag_stream(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    return maintain_return_flags(spark, data_dir, out_folder or fresh_folder(spark, "return_flag_stream"))


RETURN_FLAG_STREAM_SQL = RETURN_STATUS_SQL
