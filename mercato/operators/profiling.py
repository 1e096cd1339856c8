"""What a table's values say about its columns: names that may be misspelled, and columns
that determine others."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import prod
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import pct
from mercato.sources.storage import work_root

DEPENDENCY_COLUMNS = ["category", "city", "country", "customer_id", "customer_name", "postal_code", "product_id",
                      "product_name", "region", "segment", "state", "sub_category"]


def name_counts(lines: DataFrame) -> DataFrame:
    """How many order lines carry each customer and product name, in lower case and without
    outer spaces."""
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), F.trim(F.lower(f"{kind}_name")).alias("name"))
                      for kind in ("customer", "product")])
    return lines.select(F.inline(names)).where("name != ''").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("lines"))


def _without(name: Column, *places: Column) -> Column:
    """The name without the characters at two places, the first not after the second; place 0
    and equal places remove one character less."""
    i, j = places
    return F.concat(F.substring(name, F.lit(1), F.greatest(i - 1, F.lit(0))),
                    F.substring(name, i + 1, F.greatest(j - i - 1, F.lit(0))), F.substring(name, j + 1, F.length(name)))


def spelling_variants(names: DataFrame, start: int = 50) -> DataFrame:
    """Pairs of names of one ``kind`` that differ by one or two characters inserted, deleted
    or replaced; the name on more ``lines`` first.

    Two such names are equal once up to two characters are taken out of each. So each name
    is listed under all that is left of it in this way, names that share a remainder are
    paired, and their true distance is checked. Of the remainder, the first ``start`` - 2
    characters are compared; they come from the first ``start`` of the name, so the rest of
    a long name adds no work, and no pair is lost.
    """
    work_root(names.sparkSession)
    names = names.select("kind", "name", "lines", F.xxhash64("kind", "name").alias("id")).checkpoint()
    begun = names.select("kind", "id", F.substring("name", 1, start).alias("name"))
    first = begun.withColumn("i", F.explode(F.sequence(F.lit(0), F.length("name"))))
    both = first.withColumn("j", F.explode(F.sequence(F.col("i"), F.length("name"))))
    rest = F.substring(_without(F.col("name"), F.col("i"), F.col("j")), 1, start - 2)
    left = both.select("id", F.xxhash64("kind", rest).alias("rest")).distinct()
    shared = left.join(left.select(F.col("id").alias("other"), "rest"), "rest").where("id < other").select("id", "other").distinct()
    one, two = (names.select("id", F.struct("lines", "name").alias(c), *more) for c, more in (("a", ["kind"]), ("b", [])))
    pairs = shared.join(one, "id").drop("id").join(two.withColumnRenamed("id", "other"), "other").withColumn(
        "distance", F.levenshtein("a.name", "b.name", 2)).where(F.col("distance").between(1, 2))
    a_first = (F.col("a.lines") > F.col("b.lines")) | ((F.col("a.lines") == F.col("b.lines")) & (F.col("a.name") < F.col("b.name")))
    chosen = pairs.select("kind", "distance", F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                          F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"))
    return chosen.select("kind", F.col("x.name").alias("name"), F.col("y.name").alias("variant"), "distance",
                         F.col("x.lines").alias("name_lines"), F.col("y.lines").alias("variant_lines"))


def _contradicting(determinant: np.ndarray, others: dict[int, np.ndarray]) -> dict[int, int]:
    """For each other column, how many lines do not hold the value that is most frequent
    among the lines with the same determinant. All values are small whole numbers."""
    _, group, size = np.unique(determinant, return_inverse=True, return_counts=True)
    shared = size[group] > 1
    group, found = group[shared], {}
    for column, values in others.items():
        width = int(values.max(initial=0)) + 1
        both = np.sort(group * width + values[shared])
        runs = np.flatnonzero(np.diff(both, prepend=-1))
        groups = np.flatnonzero(np.diff(both[runs] // width, prepend=-1))
        most = np.maximum.reduceat(np.diff(runs, append=len(both)), groups).sum() if len(both) else 0
        found[column] = len(both) - int(most)
    return found


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[np.ndarray]:
    """Sorted rows in blocks of ``least`` rows or more, none of which ends between rows that
    are equal in their first two columns."""
    held, size = [], 0
    for batch in batches:
        held.append(np.column_stack([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size >= least:
            block = np.concatenate(held)
            end = int(np.flatnonzero((block[:, :2] != block[-1, :2]).any(axis=1)).max(initial=-1)) + 1
            if end:
                yield block[:end]
            held, size = [block[end:]], len(block) - end
    if size:
        yield np.concatenate(held)


def _exceptions(cells: DataFrame, wanted: dict[tuple[int, ...], list[int]], frequent: dict[int, list[int]],
                order: list[int], block: int) -> dict:
    """For each wanted (determinant, column), how many lines would have to go for it to hold.

    Lines are dealt out by each column's value, but for ``frequent`` ones. All lines with one
    value are then in one task, which counts every determinant that the column is part of. A
    pair is counted where the column that comes first in ``order`` puts it, or the other one
    if the first has a frequent value. Determinants of frequent values only are few, and are
    counted by grouping."""
    count, place = len(cells.columns), {c: i for i, c in enumerate(order)}
    names, sets = cells.columns, list(wanted)
    often = [F.col(c).isin(frequent.get(i, [])) for i, c in enumerate(names)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for rows in _whole_groups(batches, block):
            codes = [np.unique(rows[:, 2 + c], return_inverse=True)[1] for c in range(count)]
            for by in np.unique(rows[:, 0]).tolist():
                own = rows[:, 0] == by
                for at, members in enumerate(sets):
                    if by not in members:
                        continue
                    here, value = own, codes[by]
                    for other in set(members) - {by}:
                        if place[other] < place[by]:
                            here = own & np.isin(rows[:, 2 + other], frequent.get(other, []))
                        value = value * len(rows) + codes[other]
                    if here.any():
                        others = {c: codes[c][here] for c in wanted[members]}
                        total.update({(at, c): n for c, n in _contradicting(value[here], others).items()})
        keys = list(total)
        yield pa.RecordBatch.from_pydict({"set": pa.array([k[0] for k in keys], pa.int32()), "column": pa.array(
            [k[1] for k in keys], pa.int32()), "exceptions": pa.array([total[k] for k in keys], pa.int64())})

    used = sorted({c for members in sets for c in members})
    dealt = cells.select(F.explode(F.array_compact(F.array(*[
        F.when(~often[c], F.struct(F.lit(c).cast("long").alias("by"), F.col(names[c]).alias("value"))) for c in used]))).alias("d"), *names)
    parts = dealt.select("d.by", "d.value", *names).repartition("by", "value").sortWithinPartitions("by", "value").mapInArrow(
        tally, "set int, column int, exceptions long")
    common = [(at, members) for at, members in enumerate(sets) if all(frequent.get(c) for c in members)]
    if common:
        held = F.array_compact(F.array(*[
            F.when(reduce(and_, [often[c] for c in members]), F.struct(
                F.lit(at).alias("set"), F.array(*[F.col(names[c]) for c in members]).alias("held"),
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(names[c]).alias("value")) for c in wanted[members]]).alias("others")))
            for at, members in common]))
        each = cells.select(F.inline(held)).select("set", "held", F.inline("others"))
        counts = each.groupBy("set", "held", "column", "value").agg(F.count(F.lit(1)).alias("n"))
        parts = parts.unionByName(counts.groupBy("set", "held", "column").agg((F.sum("n") - F.max("n")).alias("exceptions")).drop("held"))
    found = parts.groupBy("set", "column").agg(F.sum("exceptions").alias("exceptions")).collect()
    return {(sets[r["set"]], r["column"]): r["exceptions"] for r in found}


def column_dependencies(lines: DataFrame, columns: list[str] | None = None, most_pct: int = 5,
                        most_rows: int = 100_000) -> DataFrame:
    """Sets of one or two columns that determine another, up to ``most_pct`` percent of
    lines that contradict it. Nulls are values.

    No set is tried that cannot reach the mark: each combination of its values keeps one
    value of the other column, so all keep at most the lines of as many of its most frequent
    values as there are combinations. Nor is a pair tried for a column that one value nearly
    fills, as any single column determines it. Values are compared by 64-bit hashes; what
    reaches Spark's driver is a number for each set tried, how many values occur how often,
    and the values on more than ``most_rows`` lines, or on one in 200 of a smaller table.
    """
    columns = sorted(columns or DEPENDENCY_COLUMNS)
    cells = lines.select(*[F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))).alias(f"c{i}")
                           for i, c in enumerate(columns)])
    by_value = cells.select(F.posexplode(F.array(*cells.columns)).alias("column", "value")).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = by_value.groupBy("column", "n").agg(F.count(F.lit(1)).alias("values")).orderBy("column", F.desc("n")).collect()
    spark, found = lines.sparkSession, {}
    total = sum(r["n"] * r["values"] for r in sizes if r["column"] == 0)
    if total:
        runs = {c: np.array([(r["values"], r["n"]) for r in sizes if r["column"] == c]) for c in range(len(columns))}
        values = {c: int(run[:, 0].sum()) for c, run in runs.items()}

        def reaches(keys: int, column: int) -> bool:
            many, n = runs[column].T
            taken = np.clip(keys - (many.cumsum() - many), 0, many)
            return 100 * int((taken * n).sum()) >= (100 - most_pct) * total

        wanted = {}
        for members in (m for size in (1, 2) for m in combinations(range(len(columns)), size)):
            others = [c for c in range(len(columns)) if c not in members and reaches(prod(values[m] for m in members), c)
                      and (len(members) == 1 or not reaches(1, c))]
            if others:
                wanted[members] = others
        limit, frequent = min(most_rows, max(total // 200, 1000)), {}
        for r in by_value.where(F.col("n") > limit).collect():
            frequent.setdefault(r["column"], []).append(r["value"])
        order = sorted(values, key=lambda c: -values[c])
        good = {k: n for k, n in _exceptions(cells, wanted, frequent, order, most_rows).items() if 100 * n <= most_pct * total}
        found = {(m, c): n for (m, c), n in good.items() if len(m) == 1 or not any(((one,), c) in good for one in m)}
    named = [(", ".join(columns[c] for c in determinant), columns[column], n) for (determinant, column), n in sorted(found.items())]
    return spark.createDataFrame(named, "determinant string, determined string, exceptions long").withColumn(
        "error_pct", pct("exceptions", F.lit(total)))
