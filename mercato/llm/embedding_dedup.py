"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length 1, where a small distance means a high cosine. Each of
several tables projects them on random Gaussian directions and cuts the projections into
steps of equal width; near vectors often fall into the same bucket of a table. Vectors
that share a bucket are compared exactly, in double precision, as matrix products.

A bucket of any size is cut into blocks, and each pair of blocks is compared apart from
the others, so no task holds a whole bucket. A comparison returns a few edges that keep
its linked vectors together, never all pairs. The edges' components hold every link that
was found, so the links of a vector are then counted inside its component alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components, with_least
from mercato.sources.storage import work_root

WIDTH = 2.0  # of a step, in units of the vectors' length
BLOCK = 1500  # vectors
RANDOM_MATES = 50  # unrelated vectors that a bucket may hold on average


def collision(distance: float, width: float = WIDTH) -> float:
    """The chance that one projection puts two vectors at ``distance`` in the same step."""
    r = width / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many projections a table has and how many tables there are, so that buckets
    stay small for this many vectors, and two at just ``cosine`` meet in some table with
    the chance ``recall``; nearer ones meet almost surely."""
    apart, near = collision(math.sqrt(2)), collision(math.sqrt(2 - 2 * cosine))
    projections = max(4, round(math.log(max(vectors, 1) / RANDOM_MATES) / -math.log(apart))) if vectors > RANDOM_MATES else 4
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def bucket_keys(vector: Column, projections: int, tables: int, seed: int = 11) -> Column:
    """For each table, a 64-bit key of the vector's bucket. Vectors of different lengths
    never share one."""

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {}
        for batch in batches:
            out = []
            for vector in batch:
                size = len(vector)
                if size not in known:
                    rng = np.random.default_rng([seed, size])
                    known[size] = (rng.standard_normal((size, tables * projections)), rng.uniform(0, WIDTH, tables * projections),
                                   rng.integers(1, 1 << 63, (tables, projections), dtype=np.uint64) | np.uint64(1),
                                   rng.integers(0, 1 << 63, tables, dtype=np.uint64))
                directions, shifts, odd, start = known[size]
                x = np.asarray(vector, np.float64)
                steps = np.floor((x / np.linalg.norm(x) @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
                mixed = (steps.reshape(tables, projections) * odd).sum(axis=1, dtype=np.uint64) + start
                mixed ^= mixed >> np.uint64(29)
                out.append((mixed * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
            yield pd.Series(out)

    return keys(vector)


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.95,
                   vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows at ``cosine`` or more, ``component_id`` is the
    smallest id that links lead to, itself included, and ``kept`` marks the vector with
    that id. Repeated rows are linked like others. Null or zero vectors, and those with
    null or non-finite components, link with nothing, nor do vectors of different
    lengths. An empty table gives no rows.
    """
    work_root(vectors.sparkSession)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("node"), F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).checkpoint()
    good = rows.where(usable(F.col("vector"))).select("node", "vector")
    projections, tables = table_plan(good.count(), cosine, recall)
    keyed = good.withColumn("keys", bucket_keys(F.col("vector"), projections, tables)).checkpoint()
    edges = _compare(keyed.select("node", "vector", F.explode("keys").alias("key")), cosine, _kept_together)
    groups = connected_components(edges).withColumnRenamed("component", "key").checkpoint()
    counts = _compare(good.join(groups, "node"), cosine, _counted).groupBy("a").agg(F.sum("b").alias("n_links"))
    found = rows.select("node", "vec_id").join(groups, "node", "left").withColumn("key", F.coalesce("key", "node"))
    return with_least(found, "key", "vec_id", "component_id").join(counts.withColumnRenamed("a", "node"), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compare(members: DataFrame, cosine: float, report: Callable) -> DataFrame:
    """Compare the vectors of each ``key`` with each other and return what ``report``
    makes of each pair of blocks, as (``a``, ``b``)."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        members.join(sizes, "key").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", other)
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "vector")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "block")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, block, vector in _cells(batches):
            unit = vector / np.linalg.norm(vector, axis=1)[:, None]
            cut = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
            one, two = (slice(0, cut), slice(cut, None)) if cut else (slice(None), slice(None))
            close = unit[one] @ unit[two].T >= cosine
            if not cut:
                np.fill_diagonal(close, False)
            if close.any():
                a, b = report(close, node[one], node[two], bool(cut))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.mapInArrow(compare, "a long, b long")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, blocks and vectors (a matrix of doubles) of each cell with two rows or more,
    from batches in which the rows of a cell follow one another."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        ids = np.stack([rest[c].to_numpy() for c in ("key", "low", "high")])
        cuts = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1
        if len(cuts):
            yield from _split(rest.slice(0, cuts[-1]), [0, *cuts.tolist()])
            rest = rest.slice(cuts[-1]).combine_chunks()
    if rest is not None and rest.num_rows:
        yield from _split(rest, [0, rest.num_rows])


def _split(table: pa.Table, cuts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    node, block = table["node"].to_numpy(), table["block"].to_numpy()
    vectors = table["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    values, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy())))
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            yield node[a:b], block[a:b], values[ends[a]:ends[b]].reshape(b - a, -1).astype(np.float64)


def _kept_together(close: np.ndarray, one: np.ndarray, two: np.ndarray, apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """An edge from each linked node to the smallest one that links within the cell lead
    to: as many edges as nodes, however many links there are."""
    none, a, b = np.iinfo(np.int64).max, one.copy(), two.copy()
    while True:
        a2 = np.minimum(a, np.where(close, b[None, :], none).min(axis=1))
        b2 = np.minimum(b, np.where(close, a2[:, None], none).min(axis=0)) if apart else a2
        if (a2 == a).all() and (b2 == b).all():
            break
        a, b = a2, b2
    nodes, least = (np.concatenate((one, two)), np.concatenate((a, b))) if apart else (one, a)
    return nodes[nodes != least], least[nodes != least]


def _counted(close: np.ndarray, one: np.ndarray, two: np.ndarray, apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the number of its links in the cell."""
    nodes, counts = one, close.sum(axis=1)
    if apart:
        nodes, counts = np.concatenate((one, two)), np.concatenate((counts, close.sum(axis=0)))
    return nodes[counts > 0], counts[counts > 0]
