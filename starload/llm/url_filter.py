"""Allow or block pages by their address, with rules first and link trust for the rest.

A rule names a domain and the start of a path; it fits the domain's hosts and
subdomains, and the longest fitting rule decides. Pages that no rule fits are judged
by their host. Trust flows along links from hosts whose pages rules allow, and
distrust flows against links from hosts whose pages rules block, both as personalised
PageRank over the host graph. A host without pages is known by the addresses that
links name. A host with clearly more distrust than trust is blocked.

Everything is DataFrame expressions. Pages are summed per host, and links per pair of
hosts, before anything is shuffled on them, so large hosts don't gather in a task.

An address that is null or has no ``://`` has an empty host and path; no rule fits it
and it is allowed. Each row gives one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^"'>\s]+)"""


def _fold(column):
    return F.translate(column, UPPER, LOWER)


def _rule_of(host, path, rules: dict[str, str]):
    """The longest rule that fits, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # longer rules are tried first
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _spread(edges: DataFrame, seeds: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """``(host, score)``: personalised PageRank from ``seeds(host, seed)`` over
    ``edges(src, dst, share)``, scaled so that a full seed alone scores 1.

    Scores only grow from step to step, so the growth of their sum is the summed change; the steps
    end when it is below ``tolerance``.
    """
    score = seeds.where("seed > 0").withColumnRenamed("seed", "score")
    total, change = score.agg(F.sum("score")).first()[0] or 0.0, tolerance
    while change >= tolerance:
        passed = (edges.join(score.withColumnRenamed("host", "src"), "src")
                  .groupBy(F.col("dst").alias("host")).agg((F.sum(F.col("share") * F.col("score")) * damping).alias("score")))
        score = stored(passed.unionByName(seeds.where("seed > 0").select("host", F.col("seed").alias("score")))
                       .groupBy("host").agg(F.sum("score").alias("score")), "host_scores")
        before, total = total, score.agg(F.sum("score")).first()[0] or 0.0
        change = total - before
    return score


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, tolerance: float = 1e-3, damping: float = 0.85,
                margin: float = 2.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages(page_id, url, html)``.

    A host is blocked when its distrust exceeds ``margin`` times its trust, and one half.
    """
    address = F.coalesce(F.col("url"), F.lit(""))
    judged = (pages.select(F.col("page_id").cast("bigint").alias("page_id"), "html",
                           _fold(F.regexp_extract(address, "://([^/?#]*)", 1)).alias("host"),
                           F.regexp_extract(address, "://[^/?#]*([^?#]*)", 1).alias("path"))
              .withColumn("rule", _rule_of(F.col("host"), F.col("path"), rules)))
    outcome = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None

    def told(rule):
        return (outcome[rule] if rules else F.lit(None)).cast("string")

    judged = judged.withColumn("told", told(F.col("rule")))
    verdicts = [F.count_if(F.col("told") == "allow").alias("allowed"), F.count_if(F.col("told") == "block").alias("blocked")]
    own = stored(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *verdicts), "hosts")

    # A page counts once for each address that it names on another host.
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    named = (judged.select(F.col("host").alias("src"), F.explode(targets).alias("address"))
             .select("src", _fold(F.regexp_extract("address", "^([^/?#]*)", 1)).alias("dst"),
                     F.regexp_extract("address", "^[^/?#]*([^?#]*)", 1).alias("path"))
             .where("dst <> '' and src <> dst"))
    links = stored(named.withColumn("told", told(_rule_of(F.col("dst"), F.col("path"), rules)))
                   .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), *verdicts), "host_links")
    only_named = (links.join(own, links["dst"] == own["host"], "left_anti").groupBy(F.col("dst").alias("host"))
                  .agg(*(F.sum(c).alias(c) for c in ("n", "allowed", "blocked"))))
    hosts = own.unionByName(only_named)

    def shares(edges: DataFrame) -> DataFrame:
        out = edges.groupBy("src").agg(F.sum("n").alias("out"))
        return stored(edges.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("share")), "link_shares")

    # Seeds: the share of a host's pages, or of the addresses named on it, that rules allow or block.
    # Without links nothing can flow.
    trust = hosts.select("host", (F.col("allowed") / F.col("n")).alias("seed"))
    distrust = hosts.select("host", (F.col("blocked") / F.col("n")).alias("seed"))
    if links.limit(1).count():
        back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
        trust = _spread(shares(links), trust, tolerance, damping)
        distrust = _spread(shares(back), distrust, tolerance, damping)
        scores = (hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
                  .join(distrust.withColumnRenamed("score", "distrust"), "host", "left").na.fill(0.0))
    else:
        scores = hosts.select("host", (F.col("allowed") / F.col("n")).alias("trust"),
                              (F.col("blocked") / F.col("n")).alias("distrust"))
    judgement = F.when(F.col("distrust") > margin * F.greatest("trust", F.lit(0.5 / margin)), "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host")
            .select("page_id", "host", "path", "rule", F.coalesce("told", judgement).alias("verdict"), "trust", "distrust"))
