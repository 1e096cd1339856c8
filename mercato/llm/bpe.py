"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. One that is a token as a whole, as most frequent words are,
is resolved by a minimal perfect hash of the vocabulary. For any other, a heap holds the
possible merges of neighbouring byte runs, which are linked to each other, and the merge of
the lowest rank is made until none is left. Ids and decoded bytes are those of the
vocabulary's reference encoder without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of Latin letters alone, where ranges can stand for the classes.
_LATIN = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_LATIN_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"
_LATIN_TEXT = "[\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*"
MEMO = 120_000  # pre-tokens whose ids a task remembers, and as many from before
COUNTED = 600_000  # pre-tokens whose number of tokens a worker remembers


class PerfectHash:
    """Maps each of n keys to its own slot from 0 to n - 1 (hash and displace).

    Keys fall into small buckets. For each bucket, the largest first, a displacement is
    searched that sends all its keys to free slots; buckets of one key name a free slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size, self.buckets = len(keys), len(keys) // 2 + 1
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        self.displaced = np.zeros(self.buckets, np.int64)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        starts = np.searchsorted(hashes[order] % np.uint64(self.buckets), np.arange(self.buckets + 1).astype(np.uint64))
        taken, tries = np.zeros(self.size, bool), np.arange(1, 257, dtype=np.uint64)[:, None]
        sizes = np.diff(starts)
        for bucket in np.argsort(-sizes, kind="stable"):
            members = hashes[order[starts[bucket]:starts[bucket + 1]]]
            if len(members) < 2:
                break
            base = np.uint64(0)
            while True:
                slots = np.sort(self._slot(members[None, :], tries + base), axis=1)
                good = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if good.any():
                    first = int(good.argmax())
                    taken[slots[first]] = True
                    self.displaced[bucket] = first + 1 + int(base)
                    break
                base += np.uint64(256)
        single = np.flatnonzero(sizes == 1)
        self.displaced[single] = -1 - np.flatnonzero(~taken)[:len(single)]
        self.displaced = self.displaced.tolist()

    def _slot(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes >> np.uint64(32)) * displacement + (hashes & np.uint64(0xFFFFFFFF))
        return (mixed ^ (mixed >> np.uint64(17))) % np.uint64(self.size)

    def __call__(self, key: bytes) -> int:
        """The key's slot; of a key that is not among the n, any slot."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displaced[h % self.buckets]
        if d < 0:
            return -1 - d
        mixed = ((h >> 32) * d + (h & 0xFFFFFFFF)) & 0xFFFFFFFFFFFFFFFF
        return (mixed ^ (mixed >> 17)) % self.size


class Vocabulary:
    """Tokens as bytes, by id, with their merge ranks and perfect hash."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.no_rank = ranks, max(ranks.values(), default=0) + 1
        self.tokens = {i: token for token, i in ranks.items()}
        self.slot_of = PerfectHash(list(ranks))
        self.in_slot: list[bytes] = [b""] * len(ranks)
        for token in ranks:
            self.in_slot[self.slot_of(token)] = token
        self.id_in_slot = [ranks[token] for token in self.in_slot]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: a token in base 64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        slot = self.slot_of(piece)
        return [self.id_in_slot[slot]] if self.in_slot[slot] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge single bytes by rank, the leftmost first of equal ones.

        Runs are known by their start: ``end`` links a run to the next one, ``before`` to
        the previous one. A merge in the heap is void once its runs have changed.
        """
        size, rank_of = len(piece), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            before[stop] = start
            if stop < size and (rank := rank_of(piece[start:end[stop]])) is not None:
                heappush(heap, (rank, start, end[stop]))
            if start and (rank := rank_of(piece[before[start]:stop])) is not None:
                heappush(heap, (rank, before[start], stop))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return ids

    def count(self, piece: bytes) -> int:
        """The number of tokens of one pre-token. In a short one, looking through all pairs
        for the next merge is faster than a heap."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return 1
        if size > 40:
            return len(self.merge(piece))
        rank_of, none = ranks.get, self.no_rank
        starts, pairs = list(range(size + 1)), [rank_of(piece[i:i + 2], none) for i in range(size - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del pairs[i], starts[i + 1]
            if i < len(pairs):
                pairs[i] = rank_of(piece[starts[i]:starts[i + 2]], none)
            if i:
                pairs[i - 1] = rank_of(piece[starts[i - 1]:starts[i + 1]], none)
        return len(starts) - 1

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of a row of ids; raises ``KeyError`` for an id that is no token."""
        return b"".join(map(self.tokens.__getitem__, ids))


class Encoder(dict):
    """Encodes whole texts and remembers the ids of a bounded number of pre-tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.older = vocabulary, {}
        self.split = regex.compile(SPLIT).findall
        self.latin, self.latin_split = re.compile(_LATIN_TEXT).fullmatch, re.compile(_LATIN_SPLIT).findall

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or tuple(self.vocabulary.encode_piece(piece.encode("utf-8", "replace")))
        if len(piece) <= 40:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; none for a null or empty one."""
        if len(self) > MEMO:
            self.older = dict(self)
            self.clear()
        return list(chain.from_iterable(map(self.__getitem__, self.pieces(text))))

    def pieces(self, text: str | None) -> list[str]:
        """The pre-tokens of a text."""
        return (self.latin_split if self.latin(text or "") else self.split)(text or "")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text: an empty array for null
    and empty texts. An earlier column ``ids`` is replaced."""

    def arrays(encoder: Encoder, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([np.array(encoder.encode(t), np.int32) for t in texts], pa.list_(pa.int32()))]

    return _for_texts(docs, vocabulary, text, "ids array<int>", arrays)


class TokenCounter(dict):
    """Counts tokens and remembers the number for a bounded number of pre-tokens. A Python
    worker keeps what is broadcast, and so what it has learnt, from task to task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.encoder = Encoder(vocabulary)

    def __reduce__(self) -> tuple:
        return TokenCounter, (self.encoder.vocabulary,)

    def __missing__(self, piece: str) -> int:
        number = self.encoder.vocabulary.count(piece.encode("utf-8", "replace"))
        if len(piece) <= 40:
            self[piece] = number
        return number

    def count(self, text: str | None) -> int:
        if len(self) > COUNTED:
            self.clear()
        return sum(map(self.__getitem__, self.encoder.pieces(text)))


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens of each whole text; 0 for null and empty texts."""
    shared = SparkSession.active().sparkContext.broadcast(TokenCounter(vocabulary))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.count(t) for t in batch], dtype="int64")

    return counts(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that each array of ids stands for; null for a null array."""

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if i is None else vocabulary.decode(i.tolist()) for i in batch], dtype=object)

    return content(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Encode each whole text, decode the ids again, and replace ``text`` by digests of both,
    to compare tokenized corpora without moving them: ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256``."""
    decimal = {i: b"%d" % i for i in vocabulary.tokens}

    def arrays(encoder: Encoder, texts: list[str | None]) -> list[pa.Array]:
        counts, of_ids, of_bytes = [], [], []
        for one in texts:
            ids = encoder.encode(one)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest())
            of_bytes.append(hashlib.sha256(vocabulary.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]

    return _for_texts(docs, vocabulary, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", arrays)


def _for_texts(docs: DataFrame, vocabulary: Vocabulary, text: str, added: str, arrays: Callable) -> DataFrame:
    """Replace ``text`` by what ``arrays`` makes of it, a few hundred rows at a time, so that
    memory holds little more than the texts themselves."""
    new = [c.split()[0] for c in added.split(", ")]
    others = [c for c in docs.columns if c != text and c not in new]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *arrays(encoder, part.column(len(others)).to_pylist())], [*others, *new])

    schema = StructType(docs.select(*others).schema.fields + StructType.fromDDL(added).fields)
    return docs.select(*others, text).mapInArrow(encoded, schema)
