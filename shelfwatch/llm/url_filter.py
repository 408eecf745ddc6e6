"""Allow or block pages by rules on their address, and by the company their host keeps in the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import read_table
from shelfwatch.session import shared_dir

# (verdict, host, path): for the host and all its subdomains, where the page's path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Absolute addresses in link attributes, up to the end of the host.
_LINKS = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lowered(host: Column) -> Column:
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` and `path` of `url`; both are empty if it is null or has no `://`. Others of those names are replaced."""
    parts = [F.coalesce(F.regexp_extract(url, rf"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return pages.withColumns({"host": _lowered(parts[0]), "path": parts[1]})


def matching_rule(rules=RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits `host` and `path`, or null."""
    found = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                    F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule")))
             for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*found, F.lit(None).cast("struct<verdict: string, rule: string>"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Distinct links (a, b) from the host of a page to another: absolute links, and a host and its parent host.

    A parent host counts only if there are pages of it.
    """
    hosts = pages.select("host").where("host <> ''").distinct()
    linked = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all(html, F.lit(_LINKS), 1)).alias("b")) \
        .select("a", _lowered(F.col("b")).alias("b"))
    parents = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("b")) \
        .join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b")
    return linked.unionByName(parents).unionByName(parents.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .where("a <> '' and b <> '' and a <> b").distinct()


def propagated(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
               check_every: int = 5) -> DataFrame:
    """Personalised PageRank (kind, host, rank) from `seeds` (kind, host, share), for each kind by itself.

    Trust follows the links and distrust goes against them: who links to a blocked host is
    suspect, not whom it links to. Every `check_every` steps the ranks are checkpointed, and it
    ends when no host's rank has changed by more than `tolerance` of itself, however small it is:
    so all hosts that links connect with a seed are reached, in a graph of any size.
    """
    both = links.select(F.lit("trust").alias("kind"), "a", "b") \
        .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b")))
    out = both.groupBy("kind", "a").agg(F.count("*").alias("n"))
    edges = both.join(out, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", "n").checkpoint()
    start = seeds.select("kind", "host", ((1 - damping) * F.col("share")).alias("rank")).checkpoint()
    ranks, changed = start, True
    while changed:
        before = ranks
        for _ in range(check_every):
            moved = ranks.join(edges, ["kind", "host"]).select(
                "kind", F.col("b").alias("host"), (damping * F.col("rank") / F.col("n")).alias("rank"))
            ranks = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        changed = not ranks.withColumnRenamed("rank", "new").join(before, ["kind", "host"], "left") \
            .where(F.abs(F.col("new") - F.coalesce("rank", F.lit(0.0))) > tolerance * F.col("new")).isEmpty()
    return ranks


def judge_pages(pages: DataFrame, rules=RULES, url: str = "url", html: str = "html") -> DataFrame:
    """Add host, path, rule (the longest that fits, or null) and verdict (allow or block) to each row of `pages`.

    Where no rule fits, the host decides: it is blocked if more distrust than trust reaches it.
    Distrust starts at hosts that a rule blocks as a whole, trust at hosts with pages that a rule
    allows. A host that no link connects with either is allowed, as are pages without a host.
    Columns of the four names are replaced.
    """
    shared_dir(pages.sparkSession)
    marked = with_address(pages, url).withColumn("__rule", matching_rule(rules))
    whole = [host + path for verdict, host, path in rules if verdict == "block" and path == "/"]
    kind = F.when(F.col("__rule.rule").isin(whole), "distrust").when(F.col("__rule.verdict") == "allow", "trust")
    seeds = marked.where("host <> ''").select(kind.alias("kind"), "host").where("kind is not null") \
        .groupBy("kind", "host").agg(F.count("*").alias("n"))
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = seeds.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("share"))
    ranks = propagated(host_links(marked, html), seeds)
    suspect = ranks.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0)).alias("distrust"),
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0)).alias("trust")) \
        .where("distrust > trust").select("host", F.lit("block").alias("__host")).checkpoint()
    return marked.drop("rule", "verdict").join(suspect, "host", "left") \
        .withColumns({"rule": F.col("__rule.rule"),
                      "verdict": F.coalesce("__rule.verdict", "__host", F.lit("allow"))}).drop("__rule", "__host")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html")) \
        .select("page_id", "host", "path", "rule", "verdict")
