"""Rule-based quality filter, compiled from a table of thresholds.

Each rule names a measure of the text and the range it must lie in. The table compiles
into one projection of Spark's own expressions, so a scan, the measures and the verdict
run in one stage with no shuffle, and a text is never compared with other rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import free_name, lines_with_words, words

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of the languages the corpus holds.
STOP_WORDS = {
    "en": "a and are as at be by for from in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "con de del el en es la las los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``, both included."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("enough_words", "n_words", least=50),
    Rule("little_repetition", "repeat_ratio", most=0.5),
    Rule("word_length", "mean_word_length", least=2, most=15),
    Rule("few_symbols", "symbol_ratio", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.01),
    Rule("few_repeated_lines", "dup_line_ratio", most=0.5),
)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules can name.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (of those, equal to an earlier one), ``n_repeat_words``
    (words in a run of three that the text holds more than once), ``n_stop_words``, and
    the ratios of these. A null or empty text has zeros throughout. Columns of these
    names that the input already has are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    stop = sorted({w for listed in STOP_WORDS.values() for w in listed.split()})
    held, lines, runs = (free_name(n, docs.columns) for n in ("_words", "_lines", "_runs"))
    counted = docs.withColumns({held: words(F.col(text)), lines: lines_with_words(F.col(text))}).withColumns({
        "n_words": F.size(held).cast("long"),
        "word_chars": F.length(F.array_join(held, "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_stop_words": F.size(F.filter(held, lambda w: w.isin(stop))).cast("long"),
        runs: _run_hashes(F.col(held)),
    })
    counted = counted.withColumn(runs, _sorted_runs(F.col(runs))).withColumn(
        runs, _repeated_positions(F.col(runs))).withColumn("n_repeat_words", _covered_words(F.col(runs)))
    # A generator's output is where Spark stops pushing filters down. Without it, a filter on
    # the verdict would repeat the nested expressions above many times over.
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")
    own = [c for c in docs.columns if c not in counts]
    counted = counted.select(*own, F.inline(F.array(F.struct(*counts))))
    per = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(F.lit(0.0))
    return counted.withColumns({
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_ratio": per("n_repeat_words", "n_words"),
    })


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a row with measures breaks, in the table's order."""
    breaks = [F.when(~F.col(r.measure).between(F.lit(r.least), F.lit(r.most)), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*breaks))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, ``failed`` (names of broken rules) and ``kept`` (none broken)."""
    return with_measures(docs, text).withColumn("failed", failed_rules(rules)).withColumn(
        "kept", F.size("failed") == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that break no rule, with the columns they came with."""
    own = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("text"))
    return judge(packed, rules).where("kept").select(*own)


def _run_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of three words."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _sorted_runs(runs: Column) -> Column:
    """(hash, position) of each run in the order of the hashes, which brings equal runs
    together; null if no hash occurs twice, as a count of distinct hashes tells."""
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(
        F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_positions(ordered: Column) -> Column:
    """In ascending order, where runs start that the text holds more than once."""
    twin = lambda run, k: (run["h"] == F.get(ordered, k - 1)["h"]) | (run["h"] == F.get(ordered, k + 1)["h"])
    return F.sort_array(F.transform(F.filter(ordered, twin), lambda run: run["i"]))


def _covered_words(starts: Column) -> Column:
    """How many words the runs of three at ``starts`` cover: each adds the words that the
    one before it has not covered, three at most."""
    added = F.transform(starts, lambda at, k: F.when(k == 0, F.lit(3)).otherwise(
        F.least(F.lit(3), at - F.get(starts, k - 1))))
    return F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
