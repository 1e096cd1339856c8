"""Shards that are even in bytes, tokens and rows at once, by vector bin packing.

Documents with equal texts stay together. Each group has a size in three dimensions and
goes, largest first, to the shard where the dot product of its size with the room left is
highest. Groups of a notable share of a shard are few, whatever the corpus holds, and are
packed first. All others are packed in parallel: each task fills its share of what room is
left in every shard, so its shards come out even, and so do the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.llm.text import free_name, word_count
from mercato.sources.storage import work_root

LARGE = 1 / 500  # of a shard: groups from this size on are packed first
SIZES = ["bytes", "tokens", "rows"]
WEIGHTS = np.array([100.0, 1.0, 1.0])  # where the three can't all be even, bytes are


def pack(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Place items (n x 3) one after another where their weighted dot product with the room
    left (shards x 3, changed in place) is highest; of equals, in the first shard."""
    chosen = np.empty(len(sizes), np.int32)
    for i, size in enumerate(sizes):
        chosen[i] = shard = (room @ (WEIGHTS * size)).argmax()
        room[shard] -= size
    return chosen


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", tokens: Column | None = None) -> DataFrame:
    """The shards of each different text: ``text_hash`` and ``shards``, an array with one
    shard, or several for a group too large for one. Null and empty texts count one byte a
    row. ``tokens`` is each row's number of tokens; without it, words between spaces count.
    An empty table gives no rows."""
    work_root(docs.sparkSession)
    groups = docs.select(
        F.xxhash64(text).alias("text_hash"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"),
        (word_count(F.col(text)) if tokens is None else tokens).alias("tokens"),
    ).groupBy("text_hash").agg(*[F.sum(c).cast("double").alias(c) for c in SIZES[:2]],
                               F.count(F.lit(1)).cast("double").alias("rows")).checkpoint()
    totals = np.array([x or 0.0 for x in groups.agg(*[F.sum(c) for c in SIZES]).first()], float)
    full = np.maximum(totals, 1) / shards
    share = F.greatest(*[F.col(c) / F.lit(float(n)) for c, n in zip(SIZES, full)])
    large = groups.where(share >= LARGE).toPandas()  # at most 3 * shards / LARGE rows
    large["pieces"] = np.ceil((large[SIZES] / full).max(axis=1)).astype(int)
    pieces = large.loc[large.index.repeat(large.pieces)]
    each = (pieces[SIZES].div(pieces.pieces, axis=0) / full).to_numpy()
    order = np.lexsort((pieces.text_hash.to_numpy(), -each.max(axis=1, initial=0)))
    room = np.ones((shards, 3))
    placed = pieces.iloc[order][["text_hash"]].assign(shard=pack(each[order], room))
    by_text = placed.groupby("text_hash")["shard"].apply(lambda s: [int(x) for x in s])
    rest = np.maximum(1 - (large[SIZES].sum().to_numpy(float) / full / shards), 1e-12) * shards

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((shards, 3))
        for batch in batches:
            sizes = batch[SIZES].to_numpy(float) / full
            own += room * (sizes.sum(axis=0) / rest)
            yield pd.DataFrame({"text_hash": batch.text_hash, "shards": [[int(s)] for s in pack(sizes, own)]})

    small = groups.where(share < LARGE).repartition("text_hash").sortWithinPartitions(F.desc("bytes"), "text_hash")
    return small.mapInPandas(fill, "text_hash long, shards array<int>").unionByName(docs.sparkSession.createDataFrame(
        [(int(k), v) for k, v in by_text.items()], "text_hash long, shards array<int>")).checkpoint()


def write_shards(docs: DataFrame, folder: str, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                 tokens: Column | None = None) -> None:
    """Write the documents into a new folder, partitioned by ``shard``. ``place`` orders the
    rows of a shard; :func:`read_shards` numbers them. Columns of these two names that the
    input has are replaced. ``tokens`` is as for :func:`assign_shards`."""
    placed = assign_shards(docs, shards, text, tokens)
    own = [docs[c] for c in docs.columns if c.lower() not in ("shard", "place")]
    piece = F.pmod(F.xxhash64(docs[doc_id]), F.size(placed["shards"])).cast("int")
    docs.join(placed, F.xxhash64(docs[text]) == placed["text_hash"]).select(
        *own, F.get(placed["shards"], piece).alias("shard")).sortWithinPartitions("shard", doc_id).withColumn(
        "place", F.monotonically_increasing_id()).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Read shards with each row's ``shard`` and ``slot``, its number in the shard from 0
    without gaps. The rows that one task wrote to a shard follow one another, so only the
    number of rows by task and shard is summed up. ``schema`` is that of the documents;
    shards without any row can't be read without it."""
    reader = spark.read
    if schema:
        own = [f for f in schema.fields if f.name.lower() not in ("shard", "place")]
        reader = reader.schema(StructType(own).add("place", "long").add("shard", "integer"))
    rows = reader.parquet(folder)
    task, shift = (free_name(n, rows.columns) for n in ("_task", "_shift"))
    rows = rows.withColumn(task, F.shiftright("place", 33))
    runs = rows.groupBy("shard", task).agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy(task).rowsBetween(Window.unboundedPreceding, -1))
    first = runs.select("shard", task, (F.coalesce(before, F.lit(0)) - F.col("start")).alias(shift))
    return rows.join(F.broadcast(first), ["shard", task]).withColumn("slot", F.col("place") + F.col(shift)).drop(task, shift, "place")
