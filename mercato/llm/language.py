"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams (one to four letters) that both
hold, however often: the blended-spectrum presence kernel, the number of common n-grams
over the geometric mean of their numbers. One-versus-rest kernel ridge regression learns
each language from labelled texts; by Nyström's method the kernel is taken against a few
landmark texts only. The kernel is linear in n-gram presence, so the landmarks fold into one
matrix, and a batch of texts is scored by one product with it.

A text in a language that the model has not learned is like none of the learned ones: its
best kernel score is low, however far ahead of the others. The labelled texts tell from
which score on a text counts as one of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.sampling import sample_per_label

BITS = 15  # n-grams are told apart by a hash of this many bits
LONGEST = 4
UNKNOWN = "und"
CLEAR = 0.7  # of what nearly all labelled texts reach: the least vote of a learned language
_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each hashed n-gram for each of them, and the kernel score
    that a text in one of them has at least."""

    languages: tuple[str, ...]
    weights: np.ndarray
    least_vote: float = 0.0


def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(i).isalpha() for i in range(0x110000)]] = 32
    return points


def presence(text: str, known: np.ndarray) -> np.ndarray:
    """Which hashed n-grams a text holds, in lower case and with a space for anything that
    is no letter."""
    points = known[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    held = np.zeros(1 << BITS, np.uint8)
    mixed = np.zeros(len(points), np.uint32)
    for n in range(min(LONGEST, len(points))):
        mixed = mixed[:len(points) - n] * _FACTORS[n] + points[n:] * _FACTORS[0]
        held[(mixed ^ (mixed >> np.uint32(15))) * _FACTORS[2] >> np.uint32(32 - BITS)] = 1
    return held


def fit(docs: DataFrame, most: int = 400, landmarks: int = 100, ridge: float = 1e-3, doc_id: str = "doc_id",
        text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages of ``docs`` from about ``most`` texts of each, of which up to
    ``landmarks`` serve as landmarks. Texts reach Spark's driver as n-gram presence, whose
    size does not depend on theirs. Rows with a null id, text or language are left out;
    raises ``ValueError`` if none is left. From an empty table comes a model without a
    language, to which every text is ``und``."""
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample, counts = sample_per_label(rows, "lang", "id", most)
    if not counts and docs.isEmpty():
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    if not counts:
        raise ValueError("no labelled text to learn from")

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = letters()
        for batch in batches:
            yield pd.Series([np.packbits(presence(t, known)).tobytes() for t in batch])

    found = sorted(tuple(r) for r in sample.select("lang", "id", packed("text")).collect())
    languages = tuple(sorted(counts))
    held = np.unpackbits(np.frombuffer(b"".join(p for _, _, p in found), np.uint8).reshape(len(found), -1), axis=1).astype(np.float32)
    held /= np.sqrt(np.maximum(held.sum(axis=1), 1))[:, None]
    truth = np.array([[k == language for language in languages] for k, _, _ in found], float)
    chosen = np.concatenate([np.flatnonzero(column)[:landmarks] for column in truth.T])
    to_landmarks = (held @ held[chosen].T).astype(float)
    among = to_landmarks[chosen]
    balance = (1 / truth.sum(axis=0))[truth.argmax(axis=1)][:, None]
    dual = np.linalg.solve(to_landmarks.T @ (balance * to_landmarks) + ridge * (among + np.eye(len(chosen))),
                           to_landmarks.T @ (balance * truth))
    own = (to_landmarks @ dual)[np.arange(len(truth)), truth.argmax(axis=1)]
    usual = min(np.quantile(own[column > 0], 0.01) for column in truth.T if column.any())
    return LanguageModel(languages, (held[chosen].T @ dual).astype(np.float32), float(CLEAR * usual))


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text, its score from 0 to 1, the share of the language in
    what all languages get, and its ``vote``, the kernel score itself: about 1 for texts
    like the labelled ones. Null texts and those without a letter are ``und`` with 0 for both."""

    @F.pandas_udf("lang string, score double, vote double")
    def on_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = letters()
        for batch in batches:
            names, scores, raw = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch))
            spoken = [i for i, t in enumerate(batch) if t and model.languages and _LETTER.search(t)]
            for start in range(0, len(spoken), 128):
                part = spoken[start:start + 128]
                held = np.stack([presence(batch.iloc[i], known) for i in part]).astype(np.float32)
                votes = np.clip(held @ model.weights / np.sqrt(held.sum(axis=1))[:, None], 1e-6, None)
                best = votes.argmax(axis=1)
                names[part] = np.array(model.languages, object)[best]
                raw[part] = votes.max(axis=1)
                scores[part] = votes.max(axis=1) / votes.sum(axis=1)
            yield pd.DataFrame({"lang": names, "score": np.clip(scores, 0, 1), "vote": raw})

    return on_batch(text)


def keep_languages(docs: DataFrame, model: LanguageModel, languages: tuple[str, ...] | None = None,
                   least_score: float = 0.3, text: str = "text") -> DataFrame:
    """The documents in one of ``languages`` (all that the model knows, if none are given)
    with at least this score and the model's least vote, with the columns they came with."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), identify(F.col(text), model).alias("found"))
    wanted = F.col("found.lang").isin(*(languages or model.languages)) & (F.col("found.score") >= least_score) & (
        F.col("found.vote") >= model.least_vote)
    return found.where(wanted).select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
