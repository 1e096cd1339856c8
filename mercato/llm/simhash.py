"""Near-duplicate documents by SimHash with deletion-variant signatures.

A fingerprint has 64 bits, each set if most of the text's shingles have it set in their
hash. Two fingerprints that differ in ``k`` bits at most, cut into ``k // 2 + 1``
segments, differ by one bit at most in some segment. So every fingerprint is indexed
under each segment with each of its bits blanked in turn, equal variants are joined, and
the full distance is checked inside the join. A pair counts only at the first variant
that both share, so none is produced twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components, with_least
from mercato.sources.storage import work_root

SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A-Z count as lower case; words are what spaces, tabs and line breaks part. Repeated
    shingles count each time. A text with fewer words than a shingle is one shingle; a
    null text, or one without words, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(len(words) - shingle + 1, 1)
    last = ends[-count:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), last.tolist())], np.uint64)
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_AT
    seen = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits(seen.ravel() * 2 > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_batch(text)


def close_pairs(prints: DataFrame, bits: int, fp: str = "fp") -> DataFrame:
    """Every pair ``a < b`` of different fingerprints in ``prints`` (each listed once)
    that differ in at most ``bits`` bits, once."""
    edges = [round(i * 64 / (bits // 2 + 1)) for i in range(bits // 2 + 2)]
    segments = [_signed(((1 << hi) - 1) ^ ((1 << lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    masks = [(segment, _signed(segments[segment] & ~(1 << bit)), bit == lo)
             for segment, (lo, hi) in enumerate(zip(edges, edges[1:])) for bit in range(lo, hi)]
    listed = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).alias("mask"), F.lit(first).alias("first"))
                       for s, m, first in masks])
    variants = prints.select(F.col(fp).alias("fp"), F.posexplode(listed).alias("variant", "m")).select(
        "fp", "variant", (F.col("fp").bitwiseAND(F.col("m.mask"))).alias("rest"), "m.segment", "m.first")
    one, two = variants.alias("one"), variants.select("fp", "variant", "rest").alias("two")
    differ = F.col("one.fp").bitwiseXOR(F.col("two.fp"))
    in_segment = lambda s: F.bit_count(differ.bitwiseAND(F.lit(segments[s])))
    earliest = F.lit(True)
    for s in range(len(segments)):
        earliest = earliest & ((F.col("one.segment") <= s) | (in_segment(s) > 1))
    blank = F.lit(False)
    for s in range(len(segments)):
        blank = blank | ((F.col("one.segment") == s) & (in_segment(s) == 1))
    return one.join(
        two, (F.col("one.variant") == F.col("two.variant")) & (F.col("one.rest") == F.col("two.rest"))
        & (F.col("one.fp") < F.col("two.fp")) & (F.bit_count(differ) <= bits) & earliest & (F.col("one.first") | blank)
    ).select(F.col("one.fp").alias("a"), F.col("two.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, bits: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others, by
    steps of at most ``bits`` bits.

    Returns ``doc_id``, ``text_hash``, ``rows``, ``fp``, ``component_id`` and ``group`` once for each
    different id and text; ``rows`` counts the input's rows of that kind. ``component_id``
    is the smallest id of the group, null only if no member has one. Null and empty texts
    have fingerprint 0 and are linked like any other. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    prints = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprints(F.col(text), shingle).alias("fp"),
    ).groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"), F.min("fp").alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_pairs(distinct, bits)).select(F.col("node").alias("fp"), "component")
    grouped = distinct.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    by_print = with_least(grouped, "component", "least", "component_id").select("fp", "component_id", F.col("component").alias("group"))
    return prints.join(by_print, "fp").select("doc_id", "text_hash", "rows", "fp", "component_id", "group")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with the columns it came with: that
    with the smallest id, an id before none. Of a row that repeats, one stays."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "rows")
    chosen = near_duplicate_groups(docs, shingle, bits, doc_id, text).groupBy("group").agg(
        F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), "first.rows").checkpoint()

    def found(which: DataFrame) -> DataFrame:
        return docs.join(which, docs[doc_id].eqNullSafe(which["_id"]) & (F.xxhash64(docs[text]) == which["_hash"]), "left_semi")

    once, repeated = chosen.where("rows = 1"), chosen.where("rows > 1")
    if repeated.isEmpty():
        return found(once)
    return found(once).unionByName(found(repeated).dropDuplicates([doc_id, text]))


def _signed(mask: int) -> int:
    mask &= (1 << 64) - 1
    return mask - (1 << 64) if mask >> 63 else mask
