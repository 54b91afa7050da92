"""URL filters from host reputation, learned from labelled page outcomes.

Few hosts have enough labelled pages to be judged alone. Each host's share of bad pages is therefore shrunk towards its
registered domain's, that towards its suffix's, and that towards the share of all pages, by a beta-binomial prior at each
level. How strongly is itself learned: from how much more the shares at that level vary than chance explains. A host is
blocked only when the lower bound of its posterior lies above a limit, so a host without evidence isn't blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The longest of the given suffixes (such as ``co.uk``) that the host lies under, else its last label."""
    listed = [F.when(host.endswith(f".{s}"), F.lit(s)) for s in sorted(suffixes, key=len, reverse=True)]
    return F.coalesce(*listed, F.substring_index(host, ".", -1))


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it."""
    before = F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(F.length(host) > F.length(suffix), F.concat(F.substring_index(before, ".", -1), F.lit("."), suffix)).otherwise(host)


def _prior_strength(shares: DataFrame) -> float:
    """Labelled pages that a parent's share counts for, by the moments of (pages, bad, parent's share) rows.

    With correlation r of outcomes within a group, n (p - m)^2 is m (1 - m) (1 + (n - 1) r) on average; the strength is
    (1 - r) / r. Fewer than three labelled groups can't show how much groups vary, and a parent then counts for one page.
    """
    n, bad, m = F.col("pages"), F.col("bad"), F.col("parent")
    chance = m * (1 - m)
    excess, room, groups = shares.where(n > 0).agg(F.sum(n * (bad / n - m) ** 2 - chance), F.sum(chance * (n - 1)), F.count("*")).first()
    if groups < 3:
        return 1.0
    r = min(0.9, max(0.001, excess / room)) if room else 0.001
    return (1 - r) / r


def host_reputations(outcomes: DataFrame, suffixes: Sequence[str] = (), deviations: float = 1.645) -> DataFrame:
    """One row per host of ``outcomes`` (host, bad: boolean or NULL if unlabelled) with its posterior share of bad pages.

    Returns host, pages (labelled), bad, share (posterior mean) and lower_bound, ``deviations`` standard deviations below.
    Counts are combined before each shuffle, so a host with most of the pages costs no more than another.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
    hosts = hosts.withColumn("suffix", host_suffix(F.col("host"), suffixes)).withColumn("domain", registered_domain(F.col("host"), F.col("suffix")))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    tops = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    pages, bad = tops.agg(F.sum("pages"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((pages or 0) + 1.0)

    def shrunk(level: DataFrame) -> DataFrame:
        k = F.least(F.lit(_prior_strength(level)), F.col("backing"))  # a parent can't count for more than it rests on itself
        return level.withColumn("share", (F.col("bad") + k * F.col("parent")) / (F.col("pages") + k)).withColumn("weight", F.col("pages") + k)

    tops = shrunk(tops.withColumn("parent", F.lit(overall)).withColumn("backing", F.lit((pages or 0) + 1.0)))
    domains = shrunk(domains.join(tops.select("suffix", F.col("share").alias("parent"), F.col("weight").alias("backing")), "suffix"))
    hosts = shrunk(hosts.join(domains.select("domain", F.col("share").alias("parent"), F.col("weight").alias("backing")), "domain"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", "pages", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - deviations * spread).alias("lower_bound"))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (name, verdict), or NULL."""

    def fits(rule: Rule) -> Column:
        under = (host == rule.host) | host.endswith(f".{rule.host}")
        return F.when(under & path.startswith(rule.path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))

    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*map(fits, ordered)) if ordered else F.lit(None).cast("struct<name:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), suffixes: Sequence[str] = (), limit: float = 0.3, key: str = "page_id", url: str = "url", bad: str = "bad") -> DataFrame:
    """A verdict for every page: its longest fitting rule's, else ``block`` where the host's lower bound exceeds ``limit``.

    ``pages`` has a key, a URL and ``bad``: true or false where the page is labelled, else NULL. Returns the key, host,
    path, rule, verdict, share and lower_bound. A URL that is NULL or has no ``://`` has an empty host and path, and is
    judged as the host with the empty name. Repeated rows each get their verdict.
    """
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(bad).cast("boolean").alias("bad"))
    reputations = host_reputations(parts.select("host", "bad"), suffixes).select("host", "share", "lower_bound")
    judged = parts.drop("bad").join(reputations, "host", "left").withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    return judged.select(key, "host", "path", F.col("fitting.name").alias("rule"), F.coalesce("fitting.verdict", learned).alias("verdict"), "share", "lower_bound")
