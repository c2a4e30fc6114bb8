"""Filtering web pages by explicit rules and by the reputation of their hosts.

Rules come first: the longest one that fits a page decides. Other pages are
judged by how the labelled pages of their host turned out. Most hosts have few
labels, so each level borrows from the one above: all pages give the prior of a
suffix (``net``, ``co.uk``), a suffix that of its registered domains (``example.net``),
and a domain that of its hosts. How much is borrowed is estimated from the data: the less
the hosts differ, the more. No host decides this alone, however many labels it has.
A page is blocked when its host's share of bad pages
is surely above a limit, by a quantile of its beta posterior.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits
no rule and is judged as a host of its own; without labels nothing is blocked but
by a rule; labels of unknown pages are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.stats import beta_cdf
from popweave.session import broadcast_if_small

BLOCK, ALLOW = "block", "allow"
# Verdict and prefix: a host with all its subdomains, and the start of a path.
RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]
# Share of bad pages above which a host is blocked, and how probable that must be.
LIMIT = 0.5
SURENESS = 0.975
# Names under which countries register domains: below a two-letter suffix these are
# part of the suffix.
SECOND_LEVEL = ["ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "me", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "sch"]
# Bounds of how alike the pages of a host may be taken to be.
LEAST_ALIKE, MOST_ALIKE = 0.001, 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path."""
    found = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def host_spread(hosts: DataFrame) -> tuple[float, float]:
    """The mean share of bad pages over hosts, and how alike two pages of a host
    are beyond chance: the correlation of the beta-binomial, from ``n`` and
    ``bad`` of each host. A host's weight grows with its labels only up to a
    bound, so a hot host counts like any other with many labels."""
    n, bad = F.col("n"), F.col("bad")
    sizes = hosts.where("n > 0").groupBy(F.floor(F.log2("n")).alias("size")).agg(
        F.count("*"), F.sum(n), F.sum(bad / n), F.coalesce(F.sum(F.when(n > 1, bad / n * (bad - 1) / (n - 1))), F.lit(0.0))
    )
    # Hosts of about the same size have one weight, so few rows come here.
    found = np.array([row[1:] for row in sizes.collect()], float).reshape(-1, 4)
    count, labels, shares, pairs = found.T
    size = labels / np.maximum(count, 1)
    several = size >= 2
    share, alike = 0.5, MOST_ALIKE
    for _ in range(20):
        weight = independent(size, alike)
        share = ((weight * shares).sum() + 1) / ((weight * count).sum() + 2)
        if several.any():
            # The inverse variance of what one host tells about the spread.
            weight = several / (1 / np.maximum(size * (size - 1), 1) + alike**2)
            spread = (weight * (pairs - 2 * share * shares + share**2 * count)).sum() / (weight * count).sum()
            alike = min(max(spread / (share * (1 - share)), LEAST_ALIKE), MOST_ALIKE)
    return float(share), float(alike)


def independent(n, alike: float):
    """How many independent labels tell as much as ``n`` labels of one group:
    never more than ``1 / alike``."""
    return n / (1 + (n - 1) * alike)


def suffix_and_domain(host: Column, second_level: Sequence[str] = SECOND_LEVEL) -> tuple[Column, Column]:
    """The suffix under which a host's domain is registered, and that domain. A host
    without a name before its suffix is its own domain."""
    names = F.split(host, r"\.")
    last = lambda n: F.concat_ws(".", F.slice(names, -F.least(F.size(names), n), n))
    two_part = (F.length(F.element_at(names, -1)) == 2) & F.coalesce(F.get(names, F.size(names) - 2).isin(*second_level), F.lit(False))
    size = F.when(two_part, 2).otherwise(1)
    return last(size), last(size + 1)


def probably_above(mean: Column, labels: Column, limit: float = LIMIT) -> Column:
    """The probability that a beta distribution with this mean, worth so many labels, is
    above ``limit``."""

    def tail(mean: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series(1 - beta_cdf(limit, mean * labels, (1 - mean) * labels), dtype=float)

    return F.pandas_udf(tail, "double")(mean, labels)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, the posterior ``mean`` of its share of bad pages and the probability
    ``bad_for_sure`` that this is above ``LIMIT``, from rows of ``host`` and ``bad`` (null
    where a page has no label). Pages are summed per host in every task, so a hot host
    is one row of each."""
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    share, alike = host_spread(hosts)
    weight = 1 / alike - 1
    shrunk = lambda prior: (F.col("bad") + prior * weight) / (F.col("n") + weight)
    # A group counts in the level above as its independent labels.
    own = independent(F.col("n"), alike)
    level = lambda below, *by: below.groupBy(*by).agg(F.sum(own).alias("n"), F.sum(F.when(F.col("n") > 0, own * F.col("bad") / F.col("n")).otherwise(0.0)).alias("bad"))
    domains = level(hosts, "suffix", "domain")
    suffixes = level(domains, "suffix").select("suffix", shrunk(F.lit(share)).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("above")).alias("above"))
    mean = shrunk(F.col("above"))
    judged = hosts.join(domains, "domain").select("host", mean.alias("mean"), (F.col("n") + weight).alias("labels"))
    return judged.select("host", "mean", probably_above(F.col("mean"), F.col("labels")).alias("bad_for_sure"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; ``outcomes`` has
    ``page_id`` and ``bad`` of the labelled ones."""
    host, path = url_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = broadcast_if_small(host_reputation(placed.select("page_id", "host").join(known, "page_id", "left")))
    surely_bad = F.col("bad_for_sure") > SURENESS
    fitted = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    return fitted.join(reputation, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(surely_bad, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.col("mean").alias("host_bad_share"),
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page. A page is bad if the document with its number is
    labelled as toxic or of low quality."""
    labels = tables.labels(spark, tables_dir)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return filter_urls(tables.pages(spark, tables_dir), outcomes)
