"""A quality classifier made of compressed sizes.

Two zstandard dictionaries are built, one from texts labelled good and one from bad ones.
A text is cut into pieces and each piece is compressed with either dictionary: it gets
smaller with the dictionary whose texts it resembles. The difference of the two sizes over
their sum, with the share of its length that the text keeps (repetitive text keeps next to
none), becomes the probability that the text is good by a logistic curve, fitted on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.sampling import draw, sample_per_label

PIECE = 1024  # bytes compressed at a time, so that the dictionary counts in long texts too
EXCERPT = 2000  # characters that a labelled text lends to a dictionary
DICTIONARY = 100 << 10


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve's weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False))
        return out


def measures(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float, float, float]:
    """What the curve takes: 1, the normalised size difference (above 0: more like good
    text), the logarithm of the kept share of the length, and its square."""
    content = (text or "").encode("utf-8", "surrogatepass")
    pieces = [content[i:i + PIECE] for i in range(0, len(content), PIECE)]
    good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
    if not pieces:
        return 1.0, 0.0, 0.0, 0.0
    kept = float(np.log((good + bad) / 2 / len(content)))
    return 1.0, (bad - good) / (bad + good), kept, kept * kept


def fit(docs: DataFrame, labels: DataFrame, most: int = 1500, size: int = DICTIONARY, doc_id: str = "doc_id",
        text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from documents that ``labels`` marks 1 (good) or 0 (bad).

    For each label about ``most`` documents go to its dictionary and as many to the
    curve; a dictionary gets an excerpt of each, so what reaches Spark's driver is bounded
    whatever the corpus holds. Documents with both labels, no label or no text are left
    out. Raises ``ValueError`` if either label has none, unless there are no documents.
    """
    if docs.isEmpty():
        return QualityModel(b" " * 8, b" " * 8, (0.0,) * 4)
    clear = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    sample, counts = sample_per_label(clear, "label", "_id", 2 * most)
    if set(counts) != {0, 1}:
        raise ValueError("both good and bad labelled documents are needed")
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where(F.length("text") > 0).join(
        F.broadcast(sample), "_id").withColumn("for_curve", draw(F.col("_id"), F.lit("curve")) < 0.5)
    start = F.floor(draw(F.col("_id"), F.lit("start")) * F.greatest(F.length("text") - EXCERPT + 1, F.lit(1))).cast("int") + 1
    excerpts = rows.where(~F.col("for_curve")).select("_id", "label", F.substring("text", start, F.lit(EXCERPT)).alias("part"))
    parts = sorted(tuple(r) for r in excerpts.collect())
    good, bad = (_dictionary([p.encode("utf-8", "surrogatepass") for _, k, p in parts if k == which], size) for which in (1, 0))
    model = QualityModel(good, bad)
    seen = rows.where("for_curve").select("_id", "label", _apply(F.col("text"), model, "array<double>", lambda m: m).alias("m"))
    points = sorted((r["_id"], r["label"], r["m"]) for r in seen.collect())
    weight = {k: n / max(sum(p[1] == k for p in points), 1) for k, n in counts.items()}
    curve = _logistic(np.array([p[2] for p in points]).reshape(-1, 4), np.array([p[1] for p in points], float),
                      np.array([weight[p[1]] for p in points], float))
    return QualityModel(good, bad, tuple(curve.tolist()))


def score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good, for whole texts of any length. Null and empty
    texts give nothing to compress and have score 0."""
    weights = np.array(model.weights)
    return _apply(F.coalesce(text, F.lit("")), model, "double", lambda m: _probability(np.array(m) @ weights) if any(m[1:]) else 0.0)


def _apply(text: Column, model: QualityModel, kind: str, of) -> Column:
    @F.pandas_udf(kind)
    def on_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for batch in batches:
            yield pd.Series([of(measures(t, compressors)) for t in batch], dtype="float64" if kind == "double" else object)

    return on_batch(text)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary of at most ``size`` bytes. Training takes the joined texts in
    pieces of the length that is compressed later, and reads them over again until it has
    seen ten times ``size``, so it works the same way on a sample of any size."""
    joined = b"\n".join(texts) + b"\n"
    content = joined * max(1, math.ceil(10 * size / len(joined)))
    return zstandard.train_dictionary(size, [content[i:i + PIECE] for i in range(0, len(content), PIECE)]).as_bytes()


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9) if len(x) else np.ones(x.shape[1])
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(40):
        p = _probability(x @ w)
        slope = x.T @ (weight * (y - p)) - ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w = w + np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return w / scale
