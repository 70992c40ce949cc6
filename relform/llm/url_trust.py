"""Judge web pages by url rules and, where no rule fits, by their host's place in the link graph.

Hosts whose pages the rules allow pass on trust along their links; hosts whose pages the
rules block pass on distrust against the links, to those that link to them.  Trust is personalised
PageRank over the distinct links between hosts.  A host's distrust is the mean distrust of the
hosts it links to, damped: one bad link among many good ones counts for little, and it does not
matter how many others link to the same hosts.
A host without a rule is blocked when its distrust outweighs its trust by more than a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import read
from relform.sources.work import materialize

RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
"""Verdict, host (with its subdomains) and beginning of the path; the longest fitting rule counts."""

DAMPING = 0.85
BLOCK_ABOVE = 0.5
"""A host is blocked when distrust less trust is over this share of what a host has whose
pages are all blocked."""

SETTLED = 1e-4
MOST_ROUNDS = 50
"""Rounds end when no host changes by more than ``SETTLED``; damping alone gets there within
``MOST_ROUNDS`` rounds."""

_LINK = r"""(?i)href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'>\s]{1,255})"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for urls without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else NULLs."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _spread(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: each host keeps its seed's part and gets its neighbours' shares.

    ``edges`` says that ``source`` hands ``share`` of its trust (``trusting``) or of its distrust
    to ``target``.  Shares are added up map-side before they meet.
    """
    part = lambda score, trusting: F.when(F.col("trusting") == trusting, F.col(score) * F.col("share") * DAMPING).otherwise(0.0).alias(score)
    given = scores.join(edges, F.col("host") == F.col("source")).select(
        F.col("target").alias("host"), part("trust", True), part("distrust", False),
        F.lit(0.0).alias("good"), F.lit(0.0).alias("bad"), F.lit(0.0).alias("last"),
    )
    own = scores.select(
        "host", F.col("good").alias("trust"), F.col("bad").alias("distrust"), "good", "bad",
        (F.col("trust") - F.col("distrust")).alias("last"),
    )
    return own.unionAll(given).groupBy("host").agg(*(F.sum(c).alias(c) for c in ("trust", "distrust", "good", "bad", "last")))


def host_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host.

    ``pages`` has a ``host`` and a ``verdict`` (or NULL) per page, ``links`` a ``source`` and
    a ``target`` host per link.  Repeated links and links within a host do not count.
    """
    links = materialize(links.where("source <> target").select("source", "target").distinct(), "host-links")
    out = links.groupBy("source").agg((1 / F.count(F.lit(1))).alias("share"))
    forth = links.join(materialize(out, "links-out"), "source").select("source", "target", "share", F.lit(True).alias("trusting"))
    # Distrust flows back along each link, by its part of the links of the host that has it.
    back = forth.select(F.col("target").alias("source"), F.col("source").alias("target"), "share", F.lit(False).alias("trusting"))
    edges = materialize(forth.unionAll(back), "host-edges")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0)) * (1 - DAMPING)
    seeds = pages.groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    linked = edges.select(F.col("target").alias("host"), F.lit(0.0).alias("good"), F.lit(0.0).alias("bad"))
    scores = seeds.unionAll(linked).groupBy("host").agg(F.max("good").alias("good"), F.max("bad").alias("bad"))
    scores = materialize(scores.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust"), "good", "bad"), "host-scores")
    for _ in range(0 if edges.isEmpty() else MOST_ROUNDS):
        scores = materialize(_spread(scores, edges), "host-scores")
        if scores.where(F.abs(F.col("trust") - F.col("distrust") - F.col("last")) > SETTLED).isEmpty():
            break
    return scores.select("host", "trust", "distrust")


def judge_pages(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` (or NULL) and ``verdict`` (allow or block) of every page.

    Pages without a url, or with one that has no ``://``, have an empty host and path.  A page
    of a host that neither rules nor links say anything about is allowed.
    """
    host, path = host_and_path(F.col(url_column))
    found = pages.select(
        F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
        F.array_distinct(F.coalesce(F.regexp_extract_all(html_column, F.lit(_LINK), F.lit(1)), F.array())).alias("links"),
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    found = materialize(found.select("id", "host", "path", "links", "fit.rule", "fit.verdict"), "judged-pages")
    links = found.select(F.col("host").alias("source"), F.explode("links").alias("target"))
    scores = host_scores(found, links.withColumn("target", lower_ascii(F.col("target"))))
    blocked = F.col("distrust") - F.col("trust") > BLOCK_ABOVE * (1 - DAMPING)
    hosts = materialize(scores.select("host", F.when(blocked, "block").otherwise("allow").alias("by_host")), "host-verdicts")
    return found.join(hosts, "host").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", "by_host").alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, and the rule that says so."""
    return judge_pages(read(spark, folder, "pages"))
