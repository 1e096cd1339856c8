"""A Merkle manifest of a dataset, and which version of it each received row leads to.

Every row is a leaf. The leaves of a tree (one language, say) stand in order; each two
neighbours get a parent, the hash of both, and a last one alone gets a parent of its own,
until one node is left. The roots of all trees are the leaves of a last tree, whose root
stands for the whole dataset.

The trees are persistent. A row received with other content starts a new version: its leaf
and the leaf's ancestors are copied, and every other node is shared with the original. A
task builds an aligned block of leaves and the versions within it. The roots of blocks are
the leaves of the next level, and so on; a version goes on there with nothing but the
siblings of its own ancestors, so no task meets all versions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from mercato.functions.ranking import with_row_number
from mercato.sources.storage import work_root

LEVELS = 10  # of a block
BLOCK = 1 << LEVELS


class Node(NamedTuple):
    """A digest and the nodes it was made of: none for a leaf, one or two for others."""

    digest: bytes
    below: tuple[Node, ...] = ()


def joined(*digests: bytes) -> bytes:
    """The hash of digests in a row, each written in hexadecimal."""
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def parent(*below: Node) -> Node:
    return Node(joined(*[n.digest for n in below]), below)


def build(leaves: list[bytes], levels: int) -> Node:
    """The root, ``levels`` above the leaves."""
    nodes = [Node(d) for d in leaves]
    for _ in range(levels):
        nodes = [parent(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(root: Node, levels: int, at: int, digest: bytes) -> Node:
    """A version of the tree in which leaf ``at`` has another digest. It copies the leaf's
    ancestors and shares all other nodes."""
    if not levels:
        return Node(digest)
    side, below = at >> (levels - 1) & 1, list(root.below)
    below[side] = with_leaf(below[side], levels - 1, at, digest)
    return parent(*below)


def siblings(root: Node, levels: int, at: int) -> bytes:
    """What the leaf's ancestors were joined with, from the bottom up: ``<`` or ``>`` and the
    digest of a node to the left or right, or ``.`` for none."""
    steps = []
    for level in reversed(range(levels)):
        side = at >> level & 1
        other = root.below[1 - side].digest if len(root.below) == 2 else b""
        steps.append((b"<" if side else b">" if other else b".") + other)
        root = root.below[side]
    return b"".join(reversed(steps))


def _steps(path: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(path):
        size = 0 if path[at:at + 1] == b"." else 32
        yield path[at:at + 1], path[at + 1:at + 1 + size]
        at += 1 + size


def climb(digest: bytes, path: bytes) -> bytes:
    """The digest at the end of ``path`` when this one stands at its beginning."""
    for side, other in _steps(path):
        digest = joined(other, digest) if side == b"<" else joined(digest, other)
    return digest


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values: ``-`` for a null, else the number of bytes, a colon and
    the value."""
    text = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Build each aligned block of ``nodes`` (``tree``, ``at``, ``size`` of the tree,
    ``digest``). Adds the ``path`` to the block's root and the ``top``, that root; with a
    column ``received``, replaces it by the root of the version that this digest starts."""

    def of_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size = table["size"][0].as_py()
        levels = LEVELS if size > BLOCK else (size - 1).bit_length()
        root = build(table["digest"].to_pylist(), levels)
        if "received" in table.column_names:
            versions = [with_leaf(root, levels, i, d).digest for i, d in enumerate(table["received"].to_pylist())]
            table = table.set_column(table.column_names.index("received"), "received", pa.array(versions, pa.binary()))
        paths = [siblings(root, levels, i) for i in range(table.num_rows)]
        return table.append_column("path", pa.array(paths, pa.binary())).append_column(
            "top", pa.array([root.digest] * table.num_rows, pa.binary()))

    added = [StructField("path", BinaryType()), StructField("top", BinaryType())]
    return nodes.groupBy("tree", F.shiftright("at", LEVELS)).applyInArrow(of_block, StructType(nodes.schema.fields + added))


def _roots_of_blocks(built: DataFrame) -> DataFrame:
    return built.where(F.col("at") % BLOCK == 0).select(
        "tree", F.shiftright("at", LEVELS).alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))


def _paths_to_root(nodes: DataFrame) -> DataFrame:
    """``tree``, ``at``, the whole ``path`` of each node to the root of its tree, and ``top``,
    that root. Each turn leaves a thousandth of the nodes to the next."""
    built = _blocks(nodes).select("tree", "at", "size", "path", "top").checkpoint()
    if built.where(F.col("size") > BLOCK).isEmpty():
        return built.select("tree", "at", "path", "top")
    above = _paths_to_root(_roots_of_blocks(built)).select(
        F.col("tree").alias("_tree"), F.col("at").alias("_block"), F.col("path").alias("_path"), F.col("top").alias("_top"))
    return built.join(above, (F.col("tree") == F.col("_tree")) & (F.shiftright("at", LEVELS) == F.col("_block"))).select(
        "tree", "at", F.concat("path", "_path").alias("path"), F.col("_top").alias("top"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the trees in order, and the leaves of each, from 0."""
    ranked = with_row_number(rows, [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest"), F.col("received")], "row")
    parts = ranked.groupBy(F.col("part").alias("_part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = with_row_number(parts, [F.col("first")], "tree")
    return ranked.join(trees, F.col("part").eqNullSafe(F.col("_part"))).select(
        "key", "digest", "received", (F.col("tree") - 1).alias("tree"), (F.col("row") - F.col("first")).alias("at"), "size")


def verify_rows(rows: DataFrame, content: Column, received: Column, key: str = "doc_id", tree: str = "lang") -> DataFrame:
    """Build the manifest of ``rows`` and follow each row's received content to the root.

    ``content`` is the :func:`row_digest` of the original, ``received`` that of what
    arrived, null if the same. Leaves stand in the order of ``key``, rows with equal keys
    in that of their digests; trees in the order of ``tree``, null first.

    Returns a row for each input row, with digests in hexadecimal: ``key``, ``leaf``,
    ``subroot`` (of its tree), ``root``, ``proof`` (the hash of all siblings from the leaf
    to the root), ``received_root`` (the root of the version with the received content) and
    ``verified`` (whether both roots agree). An empty table gives no rows.
    """
    work_root(rows.sparkSession)
    leaves = rows.select(F.col(tree).alias("part"), F.col(key).alias("key"), content.alias("digest"),
                         received.alias("received")).withColumn("received", F.coalesce("received", "digest")).checkpoint()
    built = _blocks(_numbered(leaves)).checkpoint()
    within = _paths_to_root(_roots_of_blocks(built))
    subroots = within.where("at = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("top").alias("digest"))
    across = _paths_to_root(subroots.withColumn("size", F.lit(subroots.count()).cast("long")))
    above = within.select(F.col("tree").alias("_tree"), F.col("at").alias("_block"), "path", F.col("top").alias("subroot")).join(
        across.select(F.col("at").alias("_tree"), F.col("path").alias("_path"), F.col("top").alias("root")), "_tree").select(
        "_tree", "_block", "subroot", "root", F.concat("path", "_path").alias("above"))
    followed = built.join(above, (F.col("tree") == F.col("_tree")) & (F.shiftright("at", LEVELS) == F.col("_block")))
    in_hex = lambda c: F.lower(F.hex(c))
    return followed.select(
        "key", in_hex("digest").alias("leaf"), in_hex("subroot").alias("subroot"), in_hex("root").alias("root"),
        _proof(F.concat("path", "above")).alias("proof"), in_hex(_climbed(F.col("received"), F.col("above"))).alias("received_root"),
    ).withColumn("verified", F.col("received_root") == F.col("root"))


@F.pandas_udf(StringType())
def _proof(paths: pd.Series) -> pd.Series:
    return paths.map(lambda path: joined(*[other for _, other in _steps(path)]).hex())


@F.pandas_udf(BinaryType())
def _climbed(digests: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([climb(d, p) for d, p in zip(digests, paths)], dtype=object)
