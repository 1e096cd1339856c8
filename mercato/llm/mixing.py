"""Mix the sources of a corpus to target weights by dependent rounding.

A source's documents are each due the same number of copies, its target words over its
words. The whole part is taken; the rest is a probability. Pivotal rounding turns the
probabilities into 0 or 1: two documents exchange words, one gaining what the other
loses, in a direction drawn so that no document's expectation changes, until one of them
is settled. The unsettled one goes on to the next document.

The exchange runs as a reduction tree among documents of similar length (the same power
of two): they are dealt by hash to groups of a bounded size, each group leaves one
unsettled document at most, and these are dealt again. The last ones of a source, one a
length, exchange with each other, and the one that stays open in the end is drawn.

An exchange of two keeps their words, but can't make up for a document much longer than the
others. So an eighth of a source's documents at most, the longest ones, exchange first, each
with all the rest of the source at once: it is taken or not, and the rest's common
probability moves the other way. The source then ends less than one of the remaining,
shorter documents away from its target. Draws are hashes of the documents' ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ranking import with_row_number
from mercato.llm.text import free_name, word_count

GROUP = 200
LONGEST = 60  # documents of a source that exchange with all the rest, and an eighth of them at most


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Give the distinct sources, in code point order with null last, the weights of
    ``cycle`` in turn."""
    ranked = with_row_number(sources.select(source).distinct(), [F.col(source).asc_nulls_last()], "_rank")
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select(source, F.get(values, ((F.col("_rank") - 1) % len(cycle)).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets share the total size by weight, but stop at ``most`` times their source's
    size; the excess is shared by weight among the others until none is above. A pass
    that finds no further source above the line ends the search; two sums a pass reach
    Spark's driver.
    """
    limit = F.col("source_size") * F.lit(most)
    level, above = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > limit
        total, fixed, weight, count = sizes.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if count == above:
            return sizes.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))
        level, above = ((total or 0) - (fixed or 0.0)) / weight if weight else 0.0, count


def mix(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 7,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add to every document ``size`` (words), ``source_size``, ``target`` (both of its
    source) and ``copies`` (how often the mix takes it, 0 and more).

    Documents without a word add nothing and get the whole part of their copies. Rows
    that agree in id, source and size count as one document and get the same copies.
    Columns of these names that the input already has are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    key = {"_id": F.col(doc_id), "_source": F.col(source), "size": word_count(F.col(text))}
    units = docs.select(*[c.alias(n) for n, c in key.items()]).groupBy("_id", "_source", "size").agg(
        (F.count(F.lit(1)) * F.col("size")).cast("double").alias("words")).checkpoint()
    sums = units.groupBy("_source").agg(
        F.sum("words").cast("long").alias("source_size"), F.count(F.lit(1)).alias("members"))
    weights = cyclic_weights(sums, cycle, "_source").withColumnRenamed("_source", "_of")
    sources = source_targets(sums.join(weights, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of").checkpoint(), most)
    due = units.join(sources, units["_source"].eqNullSafe(sources["_source"])).select(
        units["_id"], units["_source"], "size", "words", "members", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("due"),
    ).withColumn("part", F.when(F.col("words") > 0, F.col("due") - F.floor("due")).otherwise(0.0)).withColumn(
        "whole", F.floor("due")).drop("due")
    settled = _round_dependently(due, seed).select(
        F.col("_id").alias("_i"), F.col("_source").alias("_s"), F.col("size").alias("_n"), "source_size", "target",
        (F.col("whole") + F.col("part")).cast("long").alias("copies"))
    same = F.col("_id").eqNullSafe(F.col("_i")) & F.col("_source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_n"))
    return docs.select(F.struct(*own).alias("_row"), *[c.alias(n) for n, c in key.items()]).join(settled, same).select(
        *[F.col("_row").getField(c).alias(c) for c in own], "size", "source_size", "target", "copies")


def take_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row as often as its ``copies`` say; rows with 0 go."""
    copy = free_name("_copy", mixed.columns)
    return mixed.where("copies > 0").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy)).drop(copy)


def _round_dependently(units: DataFrame, seed: int) -> DataFrame:
    """``units`` with every ``part`` settled to 0 or 1."""
    open_part = (F.col("part") > 0) & (F.col("part") < 1)
    fields = F.struct("words", "_id", "size", "part", "members", "source_size", "target", "whole")

    def exchanged(rows: DataFrame, by: list[Column], turn: int) -> DataFrame:
        return rows.groupBy("_source", *by).agg(F.sort_array(F.collect_list(fields), asc=False).alias("units")).select(
            "_source", F.explode(_exchange(F.col("units"), turn)).alias("unit")).select("_source", "unit.*").select(*units.columns)

    units = _settle_longest(units, seed).checkpoint()
    done, rest = [units.where(~open_part)], units.where(open_part)
    left = units.agg(F.max("members")).first()[0] or 0
    level = 0
    while left:
        groups = F.ceil(F.col("members") / F.lit(GROUP ** (level + 1)))
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "_id", "size"), groups)
        after = exchanged(rest, [F.floor(F.log2("words")).alias("_length"), group.alias("_group")], seed + level).checkpoint()
        done.append(after.where(~open_part))
        rest = after.where(open_part)
        left = 0 if left <= GROUP ** (level + 1) else left
        level += 1
    drawn = F.when(open_part, (_draw(seed, F.col("_id"), F.col("size")) < F.col("part")).cast("double")).otherwise(F.col("part"))
    return reduce(DataFrame.unionByName, done, exchanged(rest, [], seed + level).withColumn("part", drawn))


def _settle_longest(units: DataFrame, seed: int) -> DataFrame:
    """``units`` with the longest open ones of each source settled and the ``part`` of its
    others moved to make up for them. All open parts of a source are equal before and after."""
    open_part = (F.col("part") > 0) & (F.col("part") < 1)
    by_length = Window.partitionBy("_source").orderBy(F.desc("words"), "_id", "size")
    ranked = units.where(open_part).withColumn("_n", F.row_number().over(by_length)).where(F.col("_n") <= LONGEST)
    longest = ranked.where(F.col("_n") * 8 < F.col("members") + 8).groupBy(F.col("_source").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("words", "_id", "size", "part", "source_size")), asc=False).alias("longest"))
    settled = longest.select("_of", _draw_in_turn(F.col("longest"), seed).alias("_now"))
    own = F.get(F.filter("_now.done", lambda u: u["_id"].eqNullSafe(F.col("_id")) & (u["size"] == F.col("size"))), F.lit(0))["part"]
    part = F.when(open_part, F.coalesce(own, F.col("_now.share"), F.col("part"))).otherwise(F.col("part"))
    return units.join(settled, F.col("_source").eqNullSafe(F.col("_of")), "left").withColumn("part", part).select(*units.columns)


def _draw(*of: Column | int) -> Column:
    """A number from 0 up to 1 that depends on the arguments alone."""
    columns = [c if isinstance(c, Column) else F.lit(c) for c in of]
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _snap(part: Column) -> Column:
    """0 or 1 for what differs from them by rounding errors only."""
    return F.when(part < 1e-9, F.lit(0.0)).when(part > 1 - 1e-9, F.lit(1.0)).otherwise(part)


def _exchange(units: Column, seed: int) -> Column:
    """Settle the parts of an array of units one after another, all but one at most."""

    def with_part(unit: Column, part: Column) -> Column:
        return unit.withField("part", _snap(part))

    def meet(state: Column, b: Column) -> Column:
        a = state["open"]
        gain = F.least(a["words"] * (1 - a["part"]), b["words"] * b["part"])
        loss = F.least(a["words"] * a["part"], b["words"] * (1 - b["part"]))
        words = F.when(_draw(a["_id"], b["_id"], b["size"], seed) * (gain + loss) < loss, gain).otherwise(-loss)
        pair = F.transform(F.array(words), lambda w: F.struct(
            with_part(a, a["part"] + w / a["words"]).alias("a"), with_part(b, b["part"] - w / b["words"]).alias("b")))
        return F.transform(pair, lambda p: F.when(
            (p["a"]["part"] > 0) & (p["a"]["part"] < 1),
            F.struct(p["a"].alias("open"), F.concat(state["done"], F.array(p["b"])).alias("done"))).otherwise(
            F.struct(p["b"].alias("open"), F.concat(state["done"], F.array(p["a"])).alias("done"))))[0]

    start = F.struct(F.get(units, F.lit(0)).alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, meet, lambda s: F.concat(s["done"], F.array(s["open"])))


def _draw_in_turn(units: Column, seed: int) -> Column:
    """Settle an array of units of one source, and move the common part of its others
    (``share``) against each draw.

    Each unit is taken with the present share as its probability. The share then moves by a
    step that fits either outcome, so that on average it stays what it was; the step makes
    up for all words gained or lost unless the source has too few left.
    """

    def settle(state: Column, unit: Column) -> Column:
        share, left = state["share"], state["left"] - unit["words"]
        taken = (_draw(seed, unit["_id"], unit["size"]) < share).cast("double")
        step = F.least(F.try_divide(unit["words"], left), F.try_divide(share, 1 - share), F.try_divide(1 - share, share))
        return F.struct(_snap(share + (share - taken) * F.coalesce(step, F.lit(0.0))).alias("share"), left.alias("left"),
                        F.concat(state["done"], F.array(unit.withField("part", taken))).alias("done"))

    first = F.get(units, F.lit(0))
    start = F.struct(first["part"].alias("share"), first["source_size"].cast("double").alias("left"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(units, start, settle)
