"""URL verdicts from rules and from the reputation of hosts.

A rule decides for a host and its subdomains below a path.  Where no rule fits,
the host's record does: the share of its labelled pages that were good.  Most
hosts have few labelled pages, so their records are shrunk: the share of all
pages is the prior of each public suffix, the suffix that of its registered
domains, and the domain that of its hosts.  How strongly each level holds on to
its prior is estimated from how much its members really differ (beta-binomial
empirical Bayes).
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The list of https://publicsuffix.org, used unless another one is given.
SUFFIX_LIST = Path(__file__).with_name("public_suffix_list.dat")
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    ASCII letters lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def suffix_rules(lines: Iterable[str]) -> list[tuple[str, int]]:
    """``(ending, more)`` for each rule of a public suffix list: a host with that
    ending has a suffix of ``more`` further labels (1 for ``*.ck``, -1 for the
    exception ``!www.ck``).  Names with other letters come in their ASCII form too."""
    rules = set()
    for line in lines:
        rule = line.split("//", 1)[0].strip().lower()
        if rule:
            more = {"*": 1, "!": -1}.get(rule[0], 0)
            ending = rule.lstrip("*!").lstrip(".")
            rules |= {(ending, more), (ending.encode("idna").decode(), more)}
    return sorted(rules)


def add_domains(hosts: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """``hosts`` with the public ``suffix`` and the registered ``domain`` of each
    distinct ``host``, by the longest fitting rule, else the last label."""
    rules = suffix_rules(SUFFIX_LIST.read_text("utf-8").splitlines() if suffixes is None else suffixes)
    most = max((ending.count(".") + 1 for ending, _ in rules), default=1)
    table = hosts.sparkSession.createDataFrame(rules, "_ending string, _more int")
    labels = F.split(F.substring_index("host", ":", 1), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    size = F.col("_size") + F.col("_more")
    return (hosts.withColumn("_size", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))))
            .withColumn("_ending", last(F.col("_size"))).join(F.broadcast(table), "_ending", "left")
            .groupBy(*hosts.columns)
            .agg(F.coalesce(F.max(F.when(F.col("_more") < 0, size)), F.max(F.when(size <= F.size(labels), size)), F.lit(1)).alias("_size"))
            .withColumns({"suffix": last(F.col("_size")), "domain": last(F.col("_size") + 1)}).drop("_size"))


def _hold(groups: DataFrame, share: float) -> float:
    """How many pages the prior counts for, by the method of moments over
    ``groups(good, n)``: few if the groups differ more than chance explains."""
    size, total, squares, spread = groups.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n").cast("double") ** 2),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - share) ** 2)).first()
    noise = share * (1 - share)
    room = noise * (total - squares / total - (size - 1)) if size > 1 else 0
    if room <= 0:
        return 10.0
    alike = (spread - (size - 1) * noise) / room
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645,
                    suffixes: Iterable[str] | None = None) -> DataFrame:
    """``(host, labelled, reputation, at_least, at_most)`` for each of the
    distinct ``hosts(host)``: the posterior mean share of good pages with its
    bounds, from ``outcomes(host, good)`` with ``good`` 0 or 1.

    Null outcomes are left out.  Without any outcome every share is a half.
    ``suffixes`` are the lines of a public suffix list.
    """
    tallies = add_domains(outcomes.filter("host is not null and good is not null").groupBy("host")
                          .agg(F.sum(F.col("good").cast("bigint")).alias("good"), F.count("*").alias("n")), suffixes)
    good, n = tallies.agg(F.sum("good"), F.sum("n")).first()
    share = (good + 0.5) / (n + 1) if n else 0.5
    by = {level: tallies.groupBy(level).agg(F.sum("good").alias("good"), F.sum("n").alias("n")) for level in ("suffix", "domain", "host")}
    hold = {level: _hold(groups, share) if n else 10.0 for level, groups in by.items()}
    rows, prior = add_domains(hosts, suffixes), F.lit(share)
    for level in ("suffix", "domain"):
        own = by[level].select(level, F.col("good").alias("_good"), F.col("n").alias("_n"))
        rows = rows.join(own, level, "left").withColumn(f"{level}_share", (
            F.coalesce("_good", F.lit(0)) + hold[level] * prior) / (F.coalesce("_n", F.lit(0)) + hold[level])).drop("_good", "_n")
        prior = F.col(f"{level}_share")
    n_host, good_host = F.coalesce("n", F.lit(0)), F.coalesce("good", F.lit(0))
    weight = n_host + hold["host"]
    mean = (good_host + hold["host"] * prior) / weight
    rows = rows.join(by["host"], "host", "left").select("host", n_host.alias("labelled"), mean.alias("reputation"),
                                                        (z * F.sqrt(mean * (1 - mean) / (weight + 1))).alias("_margin"))
    return rows.select("host", "labelled", "reputation", F.greatest(F.lit(0.0), F.col("reputation") - F.col("_margin")).alias("at_least"),
                       F.least(F.lit(1.0), F.col("reputation") + F.col("_margin")).alias("at_most"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
               worst_share: float = 0.5, suffixes: Iterable[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``reputation`` and ``verdict``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a place such as
    ``example.com/en/``.  A rule fits urls of its host and all its subdomains
    whose path starts with the rule's; of several the longest decides.  Other
    urls are blocked if their host's share of good pages lies, with its upper
    bound, below ``worst_share``; ``suffixes`` are the lines of a public suffix list.  All rows stay, also those with a null url;
    columns of ``pages`` with these names are replaced.
    """
    pages = pages.drop("rule", "verdict", "reputation").withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    places = F.array(*[F.struct(F.lit(len(place)).alias("length"), F.lit(place).alias("rule"), F.lit(verdict).alias("verdict"),
                                F.lit(place.split("/", 1)[0]).alias("host"), F.lit("/" + place.split("/", 1)[1]).alias("path"))
                       for verdict, place in rules])
    fits = F.array_max(F.filter(places, lambda r: F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), r["host"]))
                                & F.startswith(F.col("path"), r["path"]))) if rules else F.lit(None).cast(
        "struct<rule:string,verdict:string>")
    known = host_reputation(pages.select("host").distinct(), outcomes, suffixes=suffixes).select("host", "reputation", F.col("at_most").alias("_at_most"))
    return (pages.withColumn("_rule", fits).join(known, "host")
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(
                F.col("_rule.verdict"), F.when(F.col("_at_most") < worst_share, "block").otherwise("allow"))})
            .drop("_rule", "_at_most"))
