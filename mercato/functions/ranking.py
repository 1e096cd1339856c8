"""Global ordering without a single task.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task. The
helpers here number rows in a total order across the cluster instead:

1. range-partition on the full ordering (its unique tie-break lets Spark split even a
   value shared by a third of all rows) and sort within each partition;
2. tag each row with ``monotonically_increasing_id`` (partition index in the upper bits,
   position in the partition in the lower ones) and checkpoint to the shared checkpoint
   folder, because range bounds are sampled and could differ between two evaluations;
3. count rows (or sum a weight) per partition, turn the totals into offsets with a
   window over at most ``partitions`` rows, broadcast that small table and add the
   offset to each position (or to the running total within the partition).

The broadcast side has one row per range partition, so its size is bounded by the
partition count and not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.sources.storage import work_root

_POSITION_BITS = 33
_SLICES = 1 << 16


def _range_tagged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their partition and
    position, frozen in the checkpoint folder. Unless ``partitions`` fixes their number,
    adaptive execution merges neighbouring ranges that are small."""
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn("_position", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True).withColumn("_range", F.shiftright("_position", _POSITION_BITS))


def _offsets(frozen: DataFrame, amount: Column, name: str) -> DataFrame:
    """Per range partition, the total of ``amount`` over all earlier partitions: a
    window over one row per partition."""
    return (
        frozen.groupBy("_range").agg(F.sum(amount).alias("_part"))
        .withColumn(name, F.coalesce(
            F.sum("_part").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_range", name)
    )


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order (end it with
    a unique key) so that the numbering is repeatable."""
    frozen = _range_tagged(df, order, partitions)
    local = F.col("_position").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    offsets = _offsets(frozen, F.lit(1), "_offset")
    return (
        frozen.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_range", "_offset", "_position")
    )


def with_dense_number(df: DataFrame, name: str, origin: Sequence[str], start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start..start+n−1 where the order is open, without storing or sorting
    the whole table first.

    ``origin`` are columns that tell the rows apart. Their hash deals the rows into slices;
    a first pass, which reads only what ``origin`` depends on, counts each slice, and the
    counts become offsets (one row per slice, broadcast) to the positions within a slice.
    The same rows get the same numbers on every run, so ``df`` must not change between
    the two passes.
    """
    sliced = df.withColumn("_range", F.pmod(F.xxhash64(*origin), F.lit(_SLICES)))
    offsets = _offsets(sliced, F.lit(1), "_offset")
    first = start if isinstance(start, Column) else F.lit(start)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*origin))
    return (
        sliced.withColumn("_place", place)
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_place") - F.lit(1) + first).cast("long"))
        .drop("_range", "_offset", "_place")
    )


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str = "running_total",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over all rows up to and including this one in
    the total order ``order``. Within a range partition the sum is a window over that
    partition alone (balanced by the range split); across partitions the broadcast
    offsets carry it on."""
    frozen = _range_tagged(df, order, partitions)
    local = F.sum(weight).over(
        Window.partitionBy("_range").orderBy("_position").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = _offsets(frozen, F.col(weight), "_offset")
    return (
        frozen.withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_offset", "_position", "_local")
    )


def ntile(rank: str | Column, n: str | Column, tiles: int) -> Column:
    """The tile (1..tiles) of rank i among n rows cut into ``tiles`` consecutive tiles
    whose sizes differ by at most one, larger tiles first; equal to SQL ``NTILE``."""
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    q = F.floor(n / tiles).cast("long")
    r = (n % tiles).cast("long")
    big = r * (q + 1)
    in_big = F.floor((i - 1) / (q + 1)) + 1
    in_small = r + F.floor((i - big - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(i <= big, in_big).otherwise(in_small).cast("int")


def exact_quantiles(df: DataFrame, group_col: str, value_col: str,
                    probabilities: Sequence[float], prefix: str = "q", few_groups: bool = True) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics
    (position p·(n−1) counted from 0), as doubles; nulls are ignored.

    Values are first counted per (group, value), so only distinct values are ranked:
    a running total of the counts over (group, value) gives each distinct value the
    range of order statistics it covers, and only the values covering the positions
    around each p are kept. No task holds a whole group. With ``few_groups`` (measures,
    segments) the per-group totals are broadcast; otherwise (one group per customer)
    they are joined by key.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.col(group_col).alias(group_col), F.col(value_col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranked = with_running_total(counts, [F.col(group_col).asc_nulls_first(), F.col("_v").asc()], "_w", "_upto")
    groups = ranked.groupBy(F.col(group_col).alias("_g")).agg(
        F.min(F.col("_upto") - F.col("_w")).alias("_start"), F.sum("_w").alias("_n"))
    located = ranked.join(F.broadcast(groups) if few_groups else groups,
                          F.col(group_col).eqNullSafe(F.col("_g"))).select(
        group_col, "_v", (F.col("_upto") - F.col("_w") - F.col("_start")).alias("_first"),
        (F.col("_upto") - F.col("_start")).alias("_end"), "_n")

    def covers(k: Column) -> Column:
        return (F.col("_first") <= k) & (k < F.col("_end"))

    pos = {p: (F.col("_n") - 1) * F.lit(p) for p in probabilities}
    wanted = None
    for p in probabilities:
        near = covers(F.floor(pos[p])) | covers(F.ceil(pos[p]))
        wanted = near if wanted is None else wanted | near
    picked = located.where(wanted)
    aggs = []
    for p in probabilities:
        lo_v = F.max(F.when(covers(F.floor(pos[p])), F.col("_v")))
        hi_v = F.max(F.when(covers(F.ceil(pos[p])), F.col("_v")))
        frac = F.max(pos[p] - F.floor(pos[p]))
        aggs.append((lo_v + frac * (hi_v - lo_v)).alias(f"{prefix}{int(round(p * 100))}"))
    return picked.groupBy(group_col).agg(*aggs)
