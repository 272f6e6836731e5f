"""Allow or block web pages by rules and by trust spread over the link graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.columns import lower_ascii
from tally.session import cut_lineage


@dataclass(frozen=True)
class UrlRule:
    """`verdict` is allow or block; it fits `host`, its subdomains, and paths
    beginning with `path`."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with
    A-Z lower-cased; empty for null or a url without `://`."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """(name, verdict) of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """(host, to, share): the share of a host's pages that link to a host. Links
    are `href` attributes; a relative one stays on its host."""
    target = r"(?i)href\s*=\s*[\"']?([^\"'\s>]+)"
    absolute = r"(?i)^(?:https?:)?//([^/?#]+)"
    named = F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(target), F.lit(1)),
                        lambda link: F.regexp_extract(link, absolute, 1))
    linked = (pages.select("host", F.explode(F.array_distinct(named)).alias("to"))
              .select("host", F.when(F.col("to") == "", F.col("host")).otherwise(lower_ascii(F.col("to"))).alias("to")))
    sizes = pages.groupBy("host").agg(F.count("*").alias("size"))
    return (linked.filter("host <> ''").groupBy("host", "to").agg(F.count("*").alias("pages")).join(sizes, "host")
            .select("host", "to", (F.col("pages") / F.col("size")).alias("share")))


def host_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """Trust and distrust, from 0 to 1, of every host that any reaches.

    `seeds` holds (host, trust, distrust), from 0 to 1, for the hosts that
    something is known of. Surfers start there, go on with probability `damping`
    and choose among a host's links by their share: personalised PageRank. Trust
    follows links to the hosts they name; distrust runs backwards, from a bad host
    to those that link to it. A host's score is the part of the surfers on it who
    set out trusted (or distrusted), so it does not grow with the host.

    One narrow join and one sum per round; the sum is taken before the shuffle,
    so a host that all others link to is no burden.
    """
    ways = (links.select(F.lit("trust").alias("kind"), "host", "to", "share")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"),
                                      F.col("host").alias("to"), "share")))
    out = ways.groupBy("kind", "host").agg(F.sum("share").alias("out"))
    steps = cut_lineage(ways.join(out, ["kind", "host"])
                        .select("kind", "host", "to", (damping * F.col("share") / F.col("out")).alias("part")))
    begin = lambda kind: seeds.select("host", F.lit(kind).alias("kind"), ((1 - damping) * F.col(kind)).alias("mine"),
                                      F.lit(1 - damping).alias("all"))
    start = cut_lineage(begin("trust").unionByName(begin("distrust")))
    mass = start
    for _ in range(rounds):
        moved = (mass.join(steps, ["kind", "host"])
                 .select("kind", F.col("to").alias("host"), (F.col("mine") * F.col("part")).alias("mine"),
                         (F.col("all") * F.col("part")).alias("all")))
        mass = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("mine").alias("mine"), F.sum("all").alias("all"))
    pick = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("mine") / F.col("all"))), F.lit(0.0)).alias(kind)
    # Written first, so that a host with a large part of all pages can be split in the join with them.
    return cut_lineage(mass.groupBy("host").agg(pick("trust"), pick("distrust")))


def judge_pages(pages: DataFrame, rules: list[UrlRule], max_distrust: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's trust and distrust.

    The longest rule that fits a url decides it. Every other page follows its
    host: blocked when distrust is more than `max_distrust` of the whole, which
    is trust, distrust and what is left to 1, as neither. Surfers set out from hosts
    with pages that a rule decides: trusted by the share of the host's pages that
    rules allow, distrusted by the share they block.

    Null urls and urls without `://` have an empty host and path, fit no rule,
    and are allowed: nothing speaks against them. Null html has no links.
    Repeated pages count each time. An empty table gives no rows.
    """
    read = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    read = read.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("fit.verdict") == "block", F.lit(False))
    allowed = F.coalesce(F.col("fit.verdict") == "allow", F.lit(False))
    seeds = read.filter("host <> ''").groupBy("host").agg(
        (F.count_if(allowed) / F.count("*")).alias("trust"), (F.count_if(blocked) / F.count("*")).alias("distrust"))
    scores = host_trust(seeds.filter("trust + distrust > 0"), host_links(read))
    whole = F.greatest(F.lit(1.0), F.col("trust") + F.col("distrust"))
    # Sums of fractions differ in their last digits with the order of rows.
    bad = F.round(F.col("distrust") - max_distrust * whole, 9) > 0
    return (read.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                    F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                    "trust", "distrust"))
