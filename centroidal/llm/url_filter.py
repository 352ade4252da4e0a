"""URL filtering: rules first, then trust and distrust spread over the link graph of hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'<>\s]+)"""

#: Verdict and address (host, then path) of each rule; a rule covers the host's subdomains too.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: DuckDB statement for the part of the result that the default rules decide.
URL_RULES_SQL = r"""
WITH p AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT p.page_id, p.host, p.path, first(r.host || r.path ORDER BY length(r.host || r.path) DESC) AS rule,
       first(r.verdict ORDER BY length(r.host || r.path) DESC) AS verdict
FROM p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float, rounds: int) -> DataFrame:
    """Personalised PageRank: ``value = seed + damping * sum(share * value of the linked)``.

    ``seeds`` has ``host, value``; ``links`` has ``giver, taker, share``.  Each
    round is written, and the rounds end once no value moves by more than
    ``tolerance``.
    """
    start = seeds.select("host", F.col("value").alias("seed"))
    values = save(seeds.select("host", "value"), "spread")
    for _ in range(rounds):
        given = links.join(values, F.col("giver") == F.col("host")).groupBy(F.col("taker").alias("host")).agg(
            (damping * F.sum(F.col("share") * F.col("value"))).alias("given")
        )
        fresh = start.join(given, "host", "full").select(
            "host", (F.coalesce("seed", F.lit(0.0)) + F.coalesce("given", F.lit(0.0))).alias("value")
        )
        fresh = save(fresh, "spread")
        moved = fresh.join(values.withColumnRenamed("value", "before"), "host", "left").filter(
            F.col("value") - F.coalesce("before", F.lit(0.0)) > tolerance
        )
        values = fresh
        if moved.isEmpty():
            break
    return values


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.001,
    rounds: int = 60,
) -> DataFrame:
    """Allow or block every page by its url.

    The longest rule that fits decides.  Other pages share the verdict of their
    host: trust flows from hosts with allowed pages along their links, distrust
    from hosts with blocked pages back to those that link to them; a seed weighs
    the share of the host's pages that rules allow or block.  A host is blocked
    if its distrust reaches ``threshold`` and exceeds its trust.

    Links are the absolute ``href`` addresses in ``html`` that lead to another
    host; a host that has none and is linked by none keeps its own seeds.  A url
    that is null or has no ``://`` has an empty host and path; its pages are
    allowed.  Returns ``page_id, host, path, rule, verdict, trust, distrust`` for
    every row, repeated ones included; other columns of ``pages`` are not read.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER)
    named = pages.select("page_id", host.alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path"), "html")
    judged = named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0)).alias(verdict)
    hosts = save(judged.filter("host <> ''").groupBy("host").agg(share("allow"), share("block")), "hosts")
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")
    links = named.filter("host <> ''").select("host", target)
    links = links.select("host", F.translate("target", UPPER, LOWER).alias("target")).filter("host <> target")
    links = links.groupBy("host", "target").agg(F.count("*").alias("n"))
    total = links.groupBy("host").agg(F.sum("n").alias("total"))
    links = save(links.join(total, "host").select("host", "target", (F.col("n") / F.col("total")).alias("share")), "host-links")

    forward = links.select(F.col("host").alias("giver"), F.col("target").alias("taker"), "share")
    backward = links.select(F.col("target").alias("giver"), F.col("host").alias("taker"), "share")
    seeds = lambda verdict: hosts.filter(F.col(verdict) > 0).select("host", F.col(verdict).alias("value"))
    trust = spread(seeds("allow"), forward, damping, tolerance, rounds).withColumnRenamed("value", "trust")
    distrust = spread(seeds("block"), backward, damping, tolerance, rounds).withColumnRenamed("value", "distrust")
    scores = trust.join(distrust, "host", "full")

    blocked = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    scored = judged.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust"
    )


def filter_urls_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block all pages by the default rules and the link graph of their hosts."""
    return filter_urls(read_table(spark, sf_dir, "pages"))
