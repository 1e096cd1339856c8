"""A class-based bigram language model and the probabilities it gives to whole texts.

Words belong to classes. A word's probability is that of its class after the class of the
word before, times the word's share of its class. Classes come from exchange clustering:
each pass moves every word to the class under which its neighbours on both sides are
likeliest, given the classes of all others.

The most frequent words are exchanged one by one. All others, and words never seen, go
with the words that share their ending, so every word has a class that can be told from
the word alone. What travels with the tasks is bounded for that reason, however many words
the corpus has. The exact count of each word stays in a table: counts of frequent words
are sent to the tasks, those of all others are joined.

Words are what spaces, tabs and line breaks part, with A-Z in lower case. An end mark
closes each text and counts as a word. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.llm.sampling import draw
from mercato.sources.storage import work_root

CLASSES = 64
ALONE = 4096  # words that are exchanged one by one
ENDINGS = 1024  # groups of the other words
FREQUENT = 1 << 18  # words whose counts are sent to the tasks
DISCOUNT = 0.5  # taken from the count of each word for the unseen words of its class
END = b""
SLICE = 500  # texts
REMEMBERED = 400_000  # different words that a task keeps in memory
TOKENS = 4_000_000  # that a task counts before it passes the sums on


class Words(dict):
    """Numbers different words in the order they are met."""

    def __init__(self) -> None:
        self.hashes, self.endings = array("q"), array("h")

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        hashed = xxhash.xxh3_64_intdigest(word)
        self.hashes.append(hashed - (1 << 64) if hashed >> 63 else hashed)
        self.endings.append(xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS)
        return number

    def read(self, texts: pa.Array) -> np.ndarray:
        """The words of all texts in a row as numbers, each text closed by the end mark."""
        tokens: list[bytes] = []
        for text in texts.cast(pa.binary()).to_pylist():
            tokens += (text or b"").lower().split()
            tokens.append(END)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def _find(keys: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted list, and whether it does."""
    if not len(listed):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(listed, keys), len(listed) - 1)
    return at, listed[at] == keys


def _units(hashes: np.ndarray, endings: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """What is exchanged as one: a frequent word, or all other words of an ending."""
    at, found = _find(hashes, alone)
    return np.where(found, at, len(alone) + endings.astype(np.int64))


def _read_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """All texts of a task, some millions of tokens at a time."""
    words, parts, size = Words(), [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            parts.append(words.read(batch.column(0).slice(start, SLICE)))
            size += len(parts[-1])
            if size > TOKENS or len(words) > REMEMBERED:
                yield words, np.concatenate(parts)
                words, parts, size = Words(), [], 0
    if parts:
        yield words, np.concatenate(parts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, numbers in _read_in_parts(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(words.hashes)), pa.array(np.array(words.endings)), pa.array(np.bincount(numbers))],
            ["word", "ending", "tokens"])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` words, none of them clearly rarer than one that is left out. Counts
    are compared by their logarithms, in steps, so that no rows need to be sorted."""
    step = F.floor(F.log2("tokens") * 16)
    room = most
    for at, size in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        if size > room:
            return counts.where((step > at) | ((step == at) & (draw(F.col("word")) < room / size)))
        room -= size
    return counts


@dataclass(frozen=True)
class ClassModel:
    """Classes of words, their transitions, and how often each word was seen."""

    counts: DataFrame  # word, tokens: of every word
    tokens: int
    types: int
    alone: np.ndarray
    class_of: np.ndarray  # by unit
    frequent: np.ndarray
    frequent_tokens: np.ndarray
    after: np.ndarray  # logarithm of the chance of a class (column) after another (row)
    members: np.ndarray  # tokens of each class
    unseen: np.ndarray  # tokens' worth of unseen words in each class


def fit(docs: DataFrame, text: str = "text", classes: int = CLASSES, passes: int = 6) -> ClassModel:
    """Learn from whole texts; null texts count as empty ones.

    Spark's driver gets the counts of frequent words and, for each unit that is exchanged,
    how often each class stands before and after it: both are bounded by the constants of
    this module. From an empty table comes a model to which every word is unseen.
    """
    work_root(docs.sparkSession)
    texts = docs.select(text)
    counts = texts.mapInArrow(_count_words, "word long, ending short, tokens long").groupBy("word", "ending").agg(
        F.sum("tokens").alias("tokens")).checkpoint()
    frequent = _most_frequent(counts, FREQUENT).toArrow().to_pandas().sort_values("word")
    single = frequent.sort_values(["tokens", "word"], ascending=[False, True])[:ALONE].sort_values("word")
    alone = single.word.to_numpy(np.int64)
    by_ending = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("types"), F.sum("tokens").alias("tokens")).toPandas()
    sizes = np.zeros((len(alone) + ENDINGS, 2))  # tokens and types of each unit
    sizes[len(alone) + by_ending.ending.to_numpy(int)] = by_ending[["tokens", "types"]].to_numpy(float)
    np.subtract.at(sizes, len(alone) + single.ending.to_numpy(int), np.stack([single.tokens, np.ones(len(alone))], 1))
    sizes[:len(alone)] = np.stack([single.tokens, np.ones(len(alone))], 1)
    class_of, pairs_of_classes = _exchange(_neighbours(texts, alone), sizes[:, 0], classes, passes)
    members, kinds = (np.bincount(class_of, column, classes) for column in sizes.T)
    total = members.sum()
    spread = (members + 1) / (total + classes)
    after = np.log10((pairs_of_classes + classes * spread) / (pairs_of_classes.sum(1, keepdims=True) + classes))
    return ClassModel(
        counts.select("word", "tokens"), int(total), int(kinds.sum()), alone, class_of, frequent.word.to_numpy(np.int64),
        frequent.tokens.to_numpy(np.int64), after, members, DISCOUNT * kinds + 1)


def _neighbours(texts: DataFrame, alone: np.ndarray) -> DataFrame:
    """How often unit ``b`` follows unit ``a``, over all texts."""
    units = len(alone) + ENDINGS

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, numbers in _read_in_parts(batches):
            unit = _units(np.array(words.hashes), np.array(words.endings), alone)[numbers]
            before = np.concatenate((unit[-1:], unit[:-1]))  # the last one is an end mark
            pairs, times = np.unique(before * units + unit, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs // units).astype(np.int32)), pa.array((pairs % units).astype(np.int32)), pa.array(times)],
                ["a", "b", "times"])

    return texts.mapInArrow(count_pairs, "a int, b int, times long").repartition("a").groupBy("a", "b").agg(
        F.sum("times").alias("times")).checkpoint()


def _exchange(pairs: DataFrame, tokens: np.ndarray, classes: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each other.

    The units start in turn, the most frequent first, so that each class has a frequent
    one of its own to begin with.
    """
    units = len(tokens)
    class_of = np.empty(units, np.int64)
    class_of[np.argsort(-tokens, kind="stable")] = np.arange(units) % classes
    while True:
        context, times = (c.to_numpy() for c in _class_contexts(pairs, class_of, classes).toArrow().columns)
        contexts = np.bincount(context, times, units * 2 * classes).reshape(units, 2, classes)
        follows = np.zeros((classes, classes))
        np.add.at(follows, class_of, contexts[:, 1])
        if not passes:
            return class_of, follows
        passes -= 1
        size = follows.sum(1)[:, None] + 0.1 * classes
        gain = contexts[:, 1] @ np.log((follows + 0.1) / size).T + contexts[:, 0] @ np.log((follows.T + 0.1) / size).T
        best = gain.argmax(1)
        passes *= bool((best != class_of).any())
        class_of = best


def _class_contexts(pairs: DataFrame, class_of: np.ndarray, classes: int) -> DataFrame:
    """How often each class stands before and after each unit."""
    size = len(class_of) * 2 * classes

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            a, b, times = (c.to_numpy() for c in batch.columns)
            np.add.at(sums, (2 * a.astype(np.int64) + 1) * classes + class_of[b], times)
            np.add.at(sums, 2 * b.astype(np.int64) * classes + class_of[a], times)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["context", "times"])

    return pairs.mapInArrow(add_up, "context long, times long").groupBy("context").agg(F.sum("times").alias("times"))


def score(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts; one row for each input row, repeated ones too.

    Returns ``doc_id``, ``n_tokens`` (words and the end mark), ``n_known`` (those that the
    model has seen), ``log10_probability``, ``perplexity``, and ``unigram_log10``, the same
    from word counts plus one alone. Null and empty texts hold just the end mark.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), text)
    kind = StructType([rows.schema["row"], rows.schema["doc_id"]] + StructType.fromDDL(
        "word long, of_class int, times long, n_tokens long, n_known long, score double, unigram double").fields)
    parts = rows.mapInArrow(_scorer(model), kind)
    found = parts.join(model.counts, "word", "left")
    seen, times = F.coalesce("tokens", F.lit(0)), F.col("times")
    unseen = F.get(F.array(*[F.lit(float(np.log10(x))) for x in model.unseen]), F.col("of_class"))
    share = F.when(seen > 0, F.log10(seen - F.lit(DISCOUNT))).otherwise(unseen)
    sums = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("score") + F.when(times > 0, times * share).otherwise(0.0)).alias("log10_probability"),
        F.sum(F.col("unigram") + times * F.log10(seen + 1)).alias("unigram_log10"))
    return sums.drop("row").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("log10_probability") / F.col("n_tokens")))


def _scorer(model: ClassModel):
    """For each text a row with the sums over its frequent words, and a row for each
    different other word, whose count is yet to be joined."""
    alone, class_of, frequent, frequent_tokens = model.alone, model.class_of, model.frequent, model.frequent_tokens
    after, in_class, unigrams = model.after, np.log10(model.members + 1), np.log10(model.tokens + model.types + 1)

    def look_up(words: Words, start: int) -> np.ndarray:
        """Class and count of the words from number ``start`` on; no count if not frequent."""
        hashes = np.array(words.hashes[start:])
        at, found = _find(hashes, frequent)
        counts = np.where(found, frequent_tokens[at] if len(frequent) else 0, 0)
        return np.stack([class_of[_units(hashes, np.array(words.endings[start:]), alone)], counts])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = Words(), np.zeros((2, 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                row, doc_id, texts = (c.slice(start, SLICE) for c in batch.columns)
                if len(words) > REMEMBERED:
                    words, known = Words(), np.zeros((2, 0), np.int64)
                numbers = words.read(texts)
                known = np.concatenate((known, look_up(words, known.shape[1])), axis=1)
                of_class, count = known[:, numbers]
                ends = np.flatnonzero(numbers == words[END])
                starts = np.concatenate(([0], ends[:-1] + 1))
                chance = after[np.concatenate((of_class[-1:], of_class[:-1])), of_class] - in_class[of_class]
                chance += np.where(count > 0, np.log10(np.maximum(count - DISCOUNT, DISCOUNT)), 0)
                texts_of = np.repeat(np.arange(len(ends)), ends - starts + 1)
                rare, times = np.unique((texts_of * len(words) + numbers)[count == 0], return_counts=True)
                of, word = rare // len(words), rare % len(words)
                none, nothing = np.zeros(len(of), np.int64), np.zeros(len(of))
                own = row.to_numpy()
                columns = [
                    (own, own[of]), (own, np.array(words.hashes)[word]), (0 * own, known[0][word]), (0 * own, times),
                    (ends - starts + 1, none), (np.add.reduceat((count > 0).astype(np.int64), starts), none),
                    (np.add.reduceat(chance, starts), nothing),
                    (np.add.reduceat(np.log10(count + 1) - unigrams, starts), nothing)]
                row, word, of_class, *rest = (pa.array(np.concatenate(c)) for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [row, pa.concat_arrays([doc_id, pa.nulls(len(of), doc_id.type)]), word, of_class.cast(pa.int32()), *rest],
                    ["row", "doc_id", "word", "of_class", "times", "n_tokens", "n_known", "score", "unigram"])

    return summed
