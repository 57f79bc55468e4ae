"""Verdicts on urls: rules first, and for the rest what the link graph says about their hosts.

Trust starts at hosts that have pages allowed by a rule and flows along links: whom a trusted
host links to is likely good. Distrust starts at hosts that a rule blocks as a whole and flows
against links: who links to a blocked host is likely bad. Both are personalised PageRanks over
host edges. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tables import Step, written

LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//(?:[^/?#"'>\s@]*@)?([^/?#"'>\s]+)"""


EDGES_A_TASK = 1_000_000
ROUNDS_A_STEP = 4


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host with its subdomains and all paths under ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equals, the first listed."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: -len(str(r)))[::-1]:
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(
            path, F.lit(rule.path)
        )
        named = F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, named).otherwise(fitting)
    return fitting


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts, by their number.

    Besides links in the html, each host and the domain above it vouch for each other once.
    """
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1)).alias("target"),
    ).withColumn("target", F.lower("target"))
    linked = linked.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    above = (
        pages.select("host")
        .distinct()
        .withColumn("domain", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1))
        .where("domain <> ''")
    )
    up = above.select(F.col("host").alias("source"), F.col("domain").alias("target"), F.lit(1.0).alias("weight"))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    return linked.unionAll(up).unionAll(down).where("source <> '' and source <> target")


def propagate(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """(kind, host, rank): PageRank of every kind, restarting at its seeds.

    ``edges`` has kind, source, target, weight and ``seeds`` kind, host and share. Ranks only grow
    from round to round. Rounds go on until one adds no more than ``tolerance`` of its rank to
    any host, so hosts at the end of long paths have their rank too.

    Several rounds make a stored step, which replaces the one before. A graph of up to
    ``EDGES_A_TASK`` edges stays in one task, where rounds need no shuffle.
    """
    total = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    seeded = seeds.select("kind", "host", (F.col("share") * (1 - damping)).alias("rank"), F.lit(0.0).alias("before"))
    restart = written(seeded)
    flows = edges.join(total, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total") * damping).alias("part")
    )
    # An edge without a part leads each host to itself, to remember the rank of the round before.
    reached = flows.select("kind", F.col("target").alias("host")).unionAll(restart.select("kind", "host")).distinct()
    kept = reached.select("kind", "host", F.col("host").alias("target"), F.lit(None).cast("double").alias("part"))
    flows = written(flows.unionAll(kept))
    small = flows.count() + restart.count() <= EDGES_A_TASK

    def together(rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if small else rows

    def next_round(ranks: DataFrame) -> DataFrame:
        flow = together(flows).join(together(ranks), ["kind", "host"]).select(
            "kind",
            F.col("target").alias("host"),
            F.coalesce(F.col("rank") * F.col("part"), F.lit(0.0)).alias("rank"),
            F.when(F.col("part").isNull(), F.col("rank")).otherwise(0.0).alias("before"),
        )
        both = together(flow.unionAll(restart)).groupBy("kind", "host")
        return both.agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))

    step, growing = Step(together(restart)), True
    while growing:
        ranks = step.rows
        for _ in range(ROUNDS_A_STEP):
            ranks = next_round(ranks)
        last, step = step, Step(ranks)
        last.drop()
        # Ranks near the smallest double are rounded too coarsely to settle.
        growing = not step.rows.where(f"rank - before > {tolerance} * rank and rank > 1e-300").isEmpty()
    return step.rows.drop("before")


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of pages.

    ``pages`` has page_id, url and html. Urls that are null or have no ``://`` have an empty host
    and path, fit no rule and are allowed, as is every host that neither rank reaches.
    """
    parted = pages.select(
        "page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = written(
        parted.groupBy("host").agg(F.count_if(F.col("fitting.verdict") == "allow").alias("allowed"))
    )
    blocked = matching_rule(F.col("host"), F.lit("/"), rules)["verdict"] == "block"
    trusted = hosts.where("allowed > 0").select(F.lit("trust").alias("kind"), "host")
    seeds = trusted.unionAll(hosts.where(blocked).select(F.lit("distrust").alias("kind"), "host"))
    sizes = seeds.groupBy("kind").agg((1 / F.count("*")).alias("share"))
    edges = host_edges(parted)
    both = edges.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionAll(
        edges.select(
            F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"
        )
    )
    # Stored, so that the join below can split the pages of a large host over tasks.
    ranks = written(
        propagate(both, seeds.join(F.broadcast(sizes), "kind"))
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
            F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"),
        )
    )
    by_links = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return (
        parted.drop("html")
        .join(ranks, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("fitting.rule").alias("rule"),
            F.coalesce("fitting.verdict", by_links).alias("verdict"),
            F.coalesce("trust", F.lit(0.0)).alias("trust"),
            F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        )
    )
