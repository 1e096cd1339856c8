"""URL allow and block rules that follow redirects and canonical links.

A rule is a host and the start of a path. It fits its host and every subdomain of it.
An address that no rule fits takes its verdict from its aliases: addresses that redirect
to each other or name each other as canonical form one component, and a component with
a blocked address is blocked unless it also holds an address that a rule allows.
Everything runs as joins and aggregates of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for a null address or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def resolve(target: Column, page: Column) -> Column:
    """The address that a link on ``page`` leads to; empty for one within the page, for
    schemes without a host, and for relative links of a page without one."""
    root = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*", 0)
    own = F.when(path_of(page) == "", "/").otherwise(path_of(page))
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_extract(own, r"(?s)^.*/", 0), path))
    steps = F.split(F.regexp_replace(F.substr(whole, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(
        step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:|^#|^$") | (root == ""), "")
        .when(target.startswith("//"), F.concat(F.regexp_extract(root, "^[^:]+:", 0), target))
        .when(path == "", F.concat(root, own, rest))
        .otherwise(F.concat(root, F.lit("/"), F.array_join(kept, "/"), rest))
    )


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The addresses (``a``, ``b``) that pages tie to their own by a canonical link or a
    refresh, relative ones resolved against the page's address. Pages with a null address
    or no such tag give none."""
    tag = r"""(?is)<link\s[^>]*rel\s*=\s*["']?canonical\b[^>]*>|<meta\s[^>]*http-equiv\s*=\s*["']?refresh\b[^>]*>"""
    target = r"""(?i)(?<![\w-])(?:href|url)\s*=\s*["']?([^"'\s>]+)"""
    return (
        pages.where(F.col(url).isNotNull() & F.col(html).rlike(r"(?i)canonical|http-equiv"))
        .select(F.col(url).alias("a"), F.explode(F.regexp_extract_all(F.col(html), F.lit(tag), F.lit(0))).alias("tag"))
        .select("a", resolve(F.regexp_extract("tag", target, 1), F.col("a")).alias("b"))
        .where("b != ''")
    )


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct (``host``, ``path``) of ``urls`` that some rule fits, the
    ``rule`` (its host and path together) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule wins; of rules as
    long, the one with the longer host, then ``allow``. Each address is looked up under
    its host and the domains above it, so any number of rules costs one equality join.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    looked_up = urls.select("host", "path").where("host != ''").distinct().withColumn("domain", F.explode(domains))
    listed = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict").dropna()
    best = F.struct(
        (F.length("domain") + F.length("start")).alias("length"), F.length("domain").alias("of_host"),
        (F.col("verdict") == ALLOW).alias("allows"), F.concat("domain", "start").alias("rule"), "verdict")
    return (
        looked_up.join(listed, "domain").where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path").agg(F.max(best).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``links`` holds pairs of addresses (``a``, ``b``) that lead to the same document; its
    addresses need not be among the pages. ``rule`` is null where none fits; the verdict
    is then ``block`` if an alias is blocked by a rule and none is allowed by one, and
    ``allow`` otherwise, as for null addresses. Columns of these names that the input
    already has are replaced. Repeated rows are all kept and judged alike.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = {"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))}
    linked = connected_components(links).withColumnsRenamed({"node": "_url"})
    decided = matched_rules(
        pages.select(F.col(url).alias("_url")).unionAll(linked.select("_url")).withColumns(parts), rules)
    group = linked.withColumns(parts).join(decided, ["host", "path"]).groupBy("component").agg(
        F.max(F.col("verdict") == BLOCK).alias("blocked"), F.max(F.col("verdict") == ALLOW).alias("allowed"))
    by_alias = linked.join(group.where("blocked and not allowed"), "component").select("_url", F.lit(BLOCK).alias("_alias"))
    # Null addresses, and those without a host, would all meet in one task; a key of their
    # own, which starts as no address does, matches nothing and spreads.
    alone = F.concat(F.lit("\n"), F.monotonically_increasing_id())
    return (
        pages.select(*own, F.col(url).alias("_url")).withColumns(parts)
        .withColumns({"_host": F.when(F.col("host") == "", alone).otherwise(F.col("host")), "_url": F.coalesce("_url", alone)})
        .join(decided.withColumnRenamed("host", "_host"), ["_host", "path"], "left")
        .join(by_alias, "_url", "left")
        .withColumn("verdict", F.coalesce("verdict", "_alias", F.lit(ALLOW)))
        .select(*own, "host", "path", "rule", "verdict")
    )
