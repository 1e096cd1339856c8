"""Hard negatives for contrastive training: rows of other labels that score almost as high
as a positive, but not so high that they may be positives themselves.

Each positive of an anchor opens a window of scores, from a lower to an upper share of its
own. The windows overlap. The upper limits, in falling order, cut the scores into disjoint
slots, and a slot's best rows are all that any window can need of it. So each task keeps a
few rows a slot while it reads any number of rows, these are merged, and a positive's
answer is the best of its own slot and all slots below, down to its lower limit.

Anchors are compared with all rows, as matrix products in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.sources.storage import work_root

ANCHORS = 20_000  # in a block
ROWS = 50_000  # that one task compares with a block of anchors
SCORES = 2_000_000  # held in memory at a time
EXACT = float(1 << 53)


class Best:
    """The ``most`` highest scores of each key so far. Of equal scores the smaller id stays;
    ids are added in rising order."""

    def __init__(self, keys: int, most: int) -> None:
        self.most, self.least = most, np.full(keys, np.iinfo(np.int64).min)
        self.key = self.score = self.id = np.zeros(0, np.int64)

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = score > self.least[key]
        if not new.any():
            return
        key, score, ids = (np.concatenate(x) for x in ((self.key, key[new]), (self.score, score[new]), (self.id, ids[new])))
        order = np.lexsort((ids, -score, key))
        place = np.arange(len(key)) - np.searchsorted(key[order], key[order])
        order, place = order[place < self.most], place[place < self.most]
        self.key, self.score, self.id = key[order], score[order], ids[order]
        last = place == self.most - 1
        self.least[self.key[last]] = self.score[last]


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A matrix of the vectors' components in steps of 1/256, rounded down. Shorter vectors
    are filled up with zeros."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(256 * values)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with each of ``b``, without rounding."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


def mine(vectors: DataFrame, anchors: Column, lower: int = 30, upper: int = 90, positives: int = 5, negatives: int = 10,
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that ``anchors`` marks and each of its ``positives`` nearest rows of the
    same label, the ``negatives`` nearest rows of other labels whose score is between
    ``lower`` and ``upper`` percent of the positive's.

    A score is the inner product of :func:`whole_numbers` and must fit in 64 bits. Equal
    scores are ordered by id. Rows with a null id, label or vector, or a component that is
    null or not finite, take no part. Repeated rows are found once for each time they
    occur, but anchors with equal ids count once, and no row is its own anchor's positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; no rows for an empty table.
    """
    work_root(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    named = [F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    chosen = rows.where(anchors).select(*named).dropDuplicates(["id"])
    rows = rows.select(*named)

    near = _search(rows, chosen.withColumn("scores", F.array().cast("array<long>")), positives, lower, upper)
    order = [F.desc("score"), F.col("id")]
    ranked = near.withColumn("n", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("n") <= positives)
    found = ranked.select("anchor", F.col("n").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    scores = found.groupBy("anchor").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    with_limits = chosen.join(scores, F.col("id") == F.col("anchor")).drop("anchor")
    in_slots = _search(rows, with_limits, negatives, lower, upper)
    best = in_slots.withColumn("n", F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(*order))).where(F.col("n") <= negatives)
    falling = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "n", "id", "score"))).alias("falling"))

    own_and_below = F.slice(F.filter("falling", lambda x: x["slot"] >= F.col("slot")), 1, negatives)
    inside = F.filter(own_and_below, lambda x: x["score"] * 100 >= F.col("positive_score") * lower)
    return found.join(falling, "anchor").select(
        F.col("anchor").alias("anchor_id"), "positive_id", "positive_score", F.posexplode(inside).alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("negative_id"), "positive_score",
        F.col("found.score").alias("negative_score"))


def _search(rows: DataFrame, anchors: DataFrame, most: int, lower: int, upper: int) -> DataFrame:
    """Compare all anchors with all rows and return (``anchor``, ``slot``, ``id``, ``score``).

    Anchors without ``scores`` get their best rows of the same label, in slot 0. Others get
    the best rows of other labels in each slot: slot n lies between the upper limits of
    the n-th of the positives' ``scores``, which fall, and of the next. Every task returns
    ``most`` rows a slot at most; the best of all tasks are among them.
    """
    blocks, groups = -(-anchors.count() // ANCHORS), -(-rows.count() // ROWS)
    if not blocks or not groups:
        return rows.select(F.col("id").alias("anchor"), F.lit(0).alias("slot"), "id", F.lit(0).cast("long").alias("score")).limit(0)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = anchors.select(dealt(blocks).alias("block"), each(groups).alias("group"), F.lit(0).alias("part"), "id", "label", "vector", "scores").unionByName(
        rows.select(each(blocks).alias("block"), dealt(groups).alias("group"), F.lit(1).alias("part"), "id", "label", "vector",
                    F.lit(None).cast("array<long>").alias("scores")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, side, search = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                if tuple(keys[:2, a]) != cell:
                    if search:
                        yield search.found()
                    cell, side, search = tuple(keys[:2, a]), [], None
                if keys[2, a] == 0:
                    side.append(part)
                elif side:
                    search = search or Search(pa.Table.from_batches(side).combine_chunks().to_batches()[0], most, lower, upper)
                    search.add(part)
        if search:
            yield search.found()

    kind = f"anchor {dict(rows.dtypes)['id']}, slot int, id {dict(rows.dtypes)['id']}, score long"
    return cells.repartition("block", "group").sortWithinPartitions("block", "group", "part", "id").mapInArrow(compare, kind)


class Search:
    """The best rows for a block of anchors, of all rows that are added."""

    def __init__(self, anchors: pa.RecordBatch, most: int, lower: int, upper: int) -> None:
        self.ids, self.label = anchors["id"].to_numpy(), anchors["label"].to_numpy(zero_copy_only=False)
        self.vectors = whole_numbers(anchors["vector"])
        scores = anchors["scores"].to_pylist()
        self.slots = max(map(len, scores))
        self.low, self.high = np.zeros((len(scores), self.slots), np.int64), np.zeros((len(scores), self.slots), np.int64)
        for i, of_positives in enumerate(scores):
            # an anchor with fewer positives has slots left over that no score falls into
            s = np.array(of_positives + [np.iinfo(np.int64).min // 128] * (self.slots - len(of_positives)), np.int64)
            self.low[i], self.high[i] = -(-s * lower // 100), s * upper // 100
        self.best = Best(len(scores) * max(self.slots, 1), most)

    def add(self, rows: pa.RecordBatch) -> None:
        size = max(1, SCORES // len(self.ids))
        for start in range(0, rows.num_rows, size):
            part = rows.slice(start, size)
            ids, label = part["id"].to_numpy(), part["label"].to_numpy(zero_copy_only=False)
            scores = products(self.vectors, whole_numbers(part["vector"]))
            same = self.label[:, None] == label
            if self.slots:
                a, r = np.nonzero(~same & (scores <= self.high[:, :1]))
            else:
                a, r = np.nonzero(same & (self.ids[:, None] != ids) & (scores >= self.best.least[:, None]))
            score = scores[a, r].astype(np.int64)
            slot = np.zeros(len(a), np.int64)
            if self.slots:
                slot = (score[:, None] <= self.high[a]).sum(axis=1) - 1
                wanted = score >= self.low[a, slot]
                a, r, score, slot = a[wanted], r[wanted], score[wanted], slot[wanted]
            self.best.add(a * max(self.slots, 1) + slot, score, ids[r])

    def found(self) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.best.key, max(self.slots, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array((slot + bool(self.slots)).astype(np.int32)), pa.array(self.best.id),
             pa.array(self.best.score)], ["anchor", "slot", "id", "score"])
