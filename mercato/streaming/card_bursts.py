"""Bursts of charges at one merchant, from the card feed read as a stream.

Postings may arrive in any order and however late, so a burst is never final: a late charge
can complete one or join two. The stream therefore keeps *runs*, not bursts. A run is a
stretch of charges with no gap above the limit, and runs merge just as charges do: two
belong together if one starts no later than the limit after the other ends. Each batch adds
the runs of its own charges to a log, and merging the log gives the same bursts whatever
the batches were.

Runs are cut at midnight. Within a day they merge by merchant and day; across days only a
day's first and last run can continue, so no window holds more than two runs a day of one
merchant, however many charges that merchant has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import MONEY
from mercato.plans.merchants import DISTINCT_TXNS_CTE
from mercato.sources.storage import fresh_folder
from mercato.streaming.feeds import BATCH, read_feed, upsert_stream
from mercato.streaming.merchant_feed import distinct_feed

RUN = ["merchant_id", "day", "first_ts", "last_ts", "charges", "volume"]


def charges_as_runs(txns: DataFrame) -> DataFrame:
    """Each charge as a run of its own; refunds and charges without a merchant go."""
    return txns.where("amount > 0 AND merchant_id IS NOT NULL").select(
        "merchant_id", F.to_date("txn_ts").alias("day"), F.col("txn_ts").alias("first_ts"), F.col("txn_ts").alias("last_ts"),
        F.lit(1).cast("long").alias("charges"), F.col("amount").cast(MONEY).alias("volume"))


def _merged(runs: DataFrame, within: list[str], gap: str) -> DataFrame:
    """Join runs that are at most ``gap`` apart. A run may lie inside another one."""
    in_order = Window.partitionBy(*within).orderBy("first_ts", "last_ts")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("first_ts") > F.max("last_ts").over(earlier) + F.expr(f"INTERVAL {gap}")
    numbered = runs.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*within, "_run").agg(
        *([] if "day" in within else [F.min("day").alias("day")]), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("charges").alias("charges"), F.sum("volume").cast(MONEY).alias("volume")).select(*RUN)


def merge_runs_by_day(runs: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """The longest runs within each day, from runs that each lie within one."""
    return _merged(runs, ["merchant_id", "day"], gap)


def bursts(runs: DataFrame, gap: str = "10 minutes", least: int = 3) -> DataFrame:
    """Runs of at least ``least`` charges, from any runs that each lie within a day."""
    daily = merge_runs_by_day(runs, gap)
    day = Window.partitionBy("merchant_id", "day")
    at_edge = (F.col("first_ts") == F.min("first_ts").over(day)) | (F.col("last_ts") == F.max("last_ts").over(day))
    marked = daily.withColumn("_edge", at_edge)
    across = _merged(marked.where("_edge").drop("_edge"), ["merchant_id"], gap)
    return marked.where("NOT _edge").select(*RUN).unionByName(across).where(F.col("charges") >= least).drop("day")


def maintain_card_bursts(spark: SparkSession, feed_folder: str, out_folder: str, files_per_trigger: int | None = None,
                         redelivery_window: str | None = None, gap: str = "10 minutes", least: int = 3) -> DataFrame:
    """Read what has arrived since the last call with the same ``out_folder``, write the
    bursts as they now are to a new table in it, and return that table.

    Each transaction counts once. A batch that is logged again after a crash has the same
    runs as before, so a run counts once per batch, merchant and start.
    """
    feed = distinct_feed(read_feed(spark, feed_folder, "merchant_txns", files_per_trigger), redelivery_window)
    log = upsert_stream(feed, out_folder, "card_runs", prepare=lambda batch: merge_runs_by_day(charges_as_runs(batch), gap))
    runs = spark.read.parquet(log).dropDuplicates([BATCH, "merchant_id", "first_ts"]).select(*RUN)
    table = f"{out_folder.rstrip('/')}/card_bursts/{uuid.uuid4().hex}"
    bursts(runs, gap, least).write.parquet(table)
    return spark.read.parquet(table)


def card_burst_stream(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    return maintain_card_bursts(spark, data_dir, out_folder or fresh_folder(spark, "card_burst_stream"))


CARD_BURST_STREAM_SQL = f"""WITH {DISTINCT_TXNS_CTE},
charges AS (SELECT merchant_id, txn_ts, amount FROM txns WHERE amount > 0 AND merchant_id IS NOT NULL),
steps AS (SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY merchant_id ORDER BY txn_ts) + INTERVAL 10 MINUTE AS apart FROM charges),
runs AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY merchant_id ORDER BY txn_ts) AS run FROM steps)
SELECT merchant_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS charges, CAST(sum(amount) AS DECIMAL(38,2)) AS volume
FROM runs GROUP BY merchant_id, run HAVING count(*) >= 3"""
