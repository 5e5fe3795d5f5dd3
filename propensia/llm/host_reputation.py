"""URL filtering by rules and by an empirical-Bayes reputation of hosts.

Reviewed pages say how often a host's pages are bad.  A host with few of them says
little, so its rate is shrunk towards that of its registered domain, this one's towards
that of its suffix, and this one's towards the overall rate.  How strongly is
learnt from how much the rates differ within each level.  A host is blocked if
even the lower bound of its rate is above a limit.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEVIATIONS = 1.645      # one-sided 95% bound
MOST_BAD = 0.5          # a host whose bad share is above this with that confidence is blocked
# Suffixes of two parts under which names are registered.
TWO_PART_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "com.cn", "co.za"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host and path prefix with the verdict on them.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and all hosts below it, where the path starts with the rule's.
    """
    out = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host without its port; an address is its own domain."""
    name = F.regexp_replace(host, r":\d*$", "")
    two = F.substring_index(name, ".", -2)
    is_two = two.isin(TWO_PART_SUFFIXES)
    address = name.rlike(r"^\d+(\.\d+){3}$")
    suffix = F.when(address, "").when(is_two, two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(address, name).when(is_two, F.substring_index(name, ".", -3)).otherwise(two)
    return domain, suffix


def _shrunk(counts: DataFrame, prior: str) -> DataFrame:
    """Add ``mean`` and ``strength`` of the posterior of each row's bad share under its ``prior``.

    The prior's strength is fitted by moments over all rows: the more their rates
    differ beyond what their numbers of pages explain, the weaker it is.
    """
    noise = F.col(prior) * (1 - F.col(prior))
    gap = F.when(F.col("n") > 0, F.pow(F.col("bad") - F.col("n") * F.col(prior), 2) / F.col("n"))
    fit = counts.agg(F.sum(gap - noise).alias("extra"), F.sum(F.greatest(F.col("n") - 1, F.lit(0)) * noise).alias("scale")).first()
    share = min(max((fit["extra"] or 0) / max(fit["scale"] or 0, 1e-9), 1e-4), 0.5)
    weight = F.lit(1 / share - 1)
    return (counts.withColumn("mean", (F.col("bad") + weight * F.col(prior)) / (F.col("n") + weight))
            .withColumn("strength", F.col("n") + weight))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, n, mean, lower``: share of bad pages of each host, shrunk, and its lower bound.

    ``outcomes`` has one row per page with ``host`` and ``bad`` (1, 0 or null where
    nobody has judged).  Hosts without a judged page get what is known of their domain.
    """
    domain, suffix = levels(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
             .select("*", domain.alias("domain"), suffix.alias("suffix")))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def sums(*keys):
        return hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))

    suffixes = _shrunk(sums("suffix").withColumn("prior", F.lit(overall)), "prior")
    domains = _shrunk(sums("domain", "suffix").join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"), "prior")
    own = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain"), "prior")
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return own.select("host", "n", "mean", (F.col("mean") - DEVIATIONS * error).alias("lower"))


def judge_urls(pages: DataFrame, judged: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               most_bad: float = MOST_BAD) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, bad_share``.

    ``judged`` holds ``page_id, bad`` of the reviewed pages.  A rule decides where
    one fits; elsewhere a page is blocked if its host's bad share is above ``most_bad``
    at the lower bound.  A null url, or one without ``://``, has an empty host, which has a reputation like any other.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = parts.select("page_id", "host").join(judged.select("page_id", "bad"), "page_id", "left")
    known = host_reputation(outcomes)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.join(known, "host").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("lower") > most_bad, "block").otherwise("allow")).alias("verdict"),
                    F.col("mean").alias("bad_share")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page; a reviewed page counts as bad if it is toxic or of low quality."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"),
                      labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
