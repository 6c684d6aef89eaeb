"""Allow or block pages by their address: listed rules first, then the host's reputation.

Pages that a rule decides are labelled outcomes. A host's share of blocked pages is
shrunk towards its registered domain's, that towards its suffix's, and that towards
the share of all pages, each through a beta-binomial prior whose strength comes from
the data. Pages without a rule are blocked where even the lower bound of the host's
posterior is high. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.saved import saved
from gridcast.operators.joins import join_per_key
from gridcast.sources.tables import read_table

# (address, verdict): an address is a host and the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.uk", "org.uk", "com.au", "com.br", "co.in", "co.jp", "co.kr", "com.mx", "co.nz", "com.tr", "co.za")


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with a-z for A-Z; else ''."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' for addresses without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """``rule, verdict`` rows of a list of rules."""
    return spark.range(1).select(F.inline(F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])))


def host_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, pages, rules`` for every host: how many pages it has, and the rules that name it or a parent."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.regexp_extract("rule", "^[^/]*", 0).alias("parent"), F.regexp_extract("rule", "/.*", 0).alias("start"),
                          F.length("rule").alias("length"), "rule", "verdict")
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return (hosts.select("*", F.explode(parents).alias("parent")).join(listed, "parent", "left")
            .groupBy("host").agg(F.first("pages").alias("pages"),
                                 F.collect_set(F.when(F.col("rule").isNotNull(), F.struct("length", "rule", "verdict", "start"))).alias("rules")))


def apply_rules(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``pages`` (with ``host, path``), what ``hosts`` says of each page's host, and the longest fitting rule.

    A rule fits its host and all subdomains if the page's path starts with the
    rule's. ``rule`` and its ``ruled`` verdict are NULL where none fits; of equal
    rules, block wins over allow.
    """
    longest = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return (join_per_key(pages, hosts, ["host"], "pages").withColumn("longest", longest)
            .select("*", F.col("longest.rule").alias("rule"), F.col("longest.verdict").alias("ruled")).drop("rules", "longest", "pages"))


def reputations(outcomes: DataFrame, z: float = 1.645, long_suffixes=LONG_SUFFIXES) -> DataFrame:
    """``host, blocked_share, lower_bound`` from ``host, n, blocked``: counts of labelled pages.

    ``lower_bound`` lies ``z`` posterior standard deviations under the mean. Hosts
    without labelled pages inherit from their domain; without any labels all is 0.
    """
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), F.lit(k)), ".")
    long = last(2).isin(*long_suffixes)
    hosts = outcomes.select("host", F.when(long, last(3)).otherwise(last(2)).alias("domain"),
                            F.when(long, last(2)).otherwise(last(1)).alias("suffix"), "n", "blocked")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    prior, above = F.lit(total.blocked / total.n if total.n else 0.0), None
    for level in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        counts = hosts.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        counts = counts.withColumn("prior", prior) if above is None else counts.join(
            above.select(*level[:-1], F.col("mean").alias("prior")), level[:-1])
        # How far shares differ beyond chance sets how little the prior weighs.
        spread = F.col("prior") * (1 - F.col("prior"))
        moments = counts.where("n > 1").agg(
            F.sum(F.col("n") * ((F.col("blocked") / F.col("n") - F.col("prior")) ** 2 - spread / F.col("n"))).alias("beyond"),
            F.sum((F.col("n") - 1) * spread).alias("most")).first()
        share = min(max(moments.beyond / moments.most, 0.001), 0.999) if moments.most else 0.5
        weight = 1 / share - 1
        above = counts.withColumn("mean", (F.col("blocked") + weight * F.col("prior")) / (F.col("n") + weight)).withColumn(
            "deviation", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + weight + 1)))
    return above.select("host", F.col("mean").alias("blocked_share"),
                        F.greatest(F.col("mean") - z * F.col("deviation"), F.lit(0.0)).alias("lower_bound"))


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", limit: float = 0.5) -> DataFrame:
    """``key, host, path, rule, verdict, lower_bound`` for every page.

    The verdict is the rule's, or else ``block`` where the host's lower bound exceeds
    ``limit``. Addresses without a host share one reputation, that of no host.
    """
    parts = pages.select(key, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    hosts = saved(host_rules(parts, rules))
    outcomes = saved(apply_rules(parts.select("host", "path"), hosts).groupBy("host").agg(
        F.count("ruled").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked")))
    # One table of rules and reputations, so that each page meets its host once.
    known = saved(hosts.join(reputations(outcomes).select("host", "lower_bound"), "host"))
    method = F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    return apply_rules(parts, known).select(
        key, "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "lower_bound")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked: ``page_id, host, path, rule, verdict``."""
    return judge(read_table(spark, root, "pages"), rule_table(spark)).drop("lower_bound")
