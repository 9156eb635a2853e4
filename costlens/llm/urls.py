"""Filtering URLs by rules and by the reputation of their hosts, with built-in functions only.

A host's share of bad pages is estimated by empirical Bayes. Hosts lie in registered domains and
those in public suffixes. At each level a group's beta prior is centred on what the rest of its
parent shows, and is as strong as the groups of that level are alike. A host with few labelled
pages is thus judged like its neighbours, and one with many by its own record.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.beta import beta_quantile
from costlens.llm.expressions import let
from costlens.operators.joins import broadcast_if_small, lookup, union_by_name
from costlens.session import scratch_table

# Common public suffixes of more than one label. Any last label is a suffix without being listed.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Words that are typical of gambling, adult and spam pages.
BLOCKLIST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LEVELS = ("suffix", "domain", "host")
# Rounding can leave a posterior with no good or no bad pages at all, which is no distribution.
_PAGE_COUNT_EPSILON = 1e-9


@dataclass(frozen=True)
class UrlRule:
    """A verdict on the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """When a host that no rule covers is blocked.

    Attributes:
        max_bad_share: A host is blocked if its share of bad pages is credibly above this.
        confidence: How much of the beta posterior must lie above it; between 0 and 1.
        min_strength: A prior counts for at least this many pages, however much groups differ.
        max_strength: It counts for at most this many, so that a host's own record can prevail.
        compound_suffixes: The public suffixes that have more than one label.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    max_strength: float = 200.0
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def label_bad_pages(
    pages: DataFrame, unwanted_words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Each page's ``url`` and whether its ``html`` is ``bad``, for a crawl that nobody has rated.

    In any language, a page is bad if its visible text is over two thirds links, over a twentieth
    symbols or over a third capitals. So is one with any of the ``unwanted_words``, of which there
    need be none. One such label means little; a host's reputation rests on many. A page without
    visible text gets a null label.
    """
    hidden = (
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"
    )
    unlinked = F.regexp_replace("html", rf"(?i)<a\b[^<>]*>[^<]*|{hidden}", " ")
    unwanted = rf"(?i)\b(?:{'|'.join(map(re.escape, unwanted_words)) or '(?!)'})\b"

    def printed(text: Column) -> Column:
        return F.length(F.replace(F.replace(text, F.lit(" ")), F.lit("\n")))

    def is_bad(text: Column) -> Column:
        def share(characters: str) -> Column:
            return F.regexp_count(text, F.lit(characters)) / F.length(text)

        noisy = (share(r"[#$%*|~^=]") > 1 / 20) | (share(r"\p{Lu}") > 1 / 3)
        linking = printed(unlinked) < printed(text) / 3
        return F.when(text.rlike(r"\S"), noisy | linking | text.rlike(unwanted))

    return pages.select(
        "url", let(F.regexp_replace("html", hidden, " "), is_bad).alias("bad")
    )


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain under an empty suffix."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_address = name.rlike(r"^([\d.]+|\[.*\])$")
    suffixes = "|".join([*map(re.escape, compound_suffixes), r"[^.]*"])
    suffix = F.regexp_extract(name, rf"(?:^|\.)({suffixes})$", 1)
    labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", name, F.lit("."), -labels)
    return hosts.withColumns(
        {
            "suffix": F.when(is_address, "").otherwise(suffix),
            "domain": F.when(is_address, name).otherwise(domain),
        }
    )


def _estimate_prior_strength(groups: DataFrame, policy: ReputationPolicy) -> float:
    """The beta-binomial's strength, by the method of moments over all ``groups`` of a level."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad")
    mean = F.col("prior_mean")
    variance = mean * (1 - mean)
    excess = F.sum((bad - pages * mean) ** 2 - pages * variance)
    correlation = groups.agg(
        F.try_divide(excess, F.sum(pages * (pages - 1) * variance))
    ).first()[0]
    if correlation is None:
        return policy.min_strength
    strength = 1 / correlation - 1 if correlation > 0 else policy.max_strength
    return min(max(strength, policy.min_strength), policy.max_strength)


def compute_host_reputation(
    outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """One row per ``host`` in ``outcomes``, which has a ``url`` and a ``bad`` flag per page.

    ``pages`` and ``bad`` count its labelled pages; a null flag is no evidence. ``bad_share`` is the
    posterior mean and ``bad_share_bound`` the lower credible bound.
    """
    flag = F.col("bad").cast("boolean")
    counted = outcomes.groupBy(
        url_host(F.col("url")).alias("host"), flag.alias("flag")
    ).count()
    per_host = counted.groupBy("host").agg(
        F.sum(F.when(F.col("flag").isNotNull(), F.col("count")).otherwise(0)).alias(
            "pages"
        ),
        F.sum(F.when(F.col("flag"), F.col("count")).otherwise(0)).alias("bad"),
    )
    totals = {"pages": F.zeroifnull(F.sum("pages")), "bad": F.zeroifnull(F.sum("bad"))}
    hosts, overall = scratch_table(
        _with_domain_and_suffix(per_host, policy.compound_suffixes), **totals
    )

    # A posterior is the beta distribution of ``alpha`` bad pages among ``weight``.
    pages, bad, alpha, weight = map(F.col, ("pages", "bad", "alpha", "weight"))
    root = {
        "alpha": F.lit(overall["bad"] + 1.0),
        "weight": F.lit(overall["pages"] + 2.0),
    }
    level = None
    for depth in range(len(_LEVELS)):
        above = _LEVELS[:depth]
        keys = _LEVELS[: depth + 1]
        groups = hosts.groupBy(*keys).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        if level is None:
            groups = groups.withColumns(root)
        else:
            groups = lookup(
                groups, broadcast_if_small(level.select(*above, alpha, weight)), above
            )
        groups = groups.withColumn("prior_mean", (alpha - bad) / (weight - pages))
        strength = _estimate_prior_strength(groups, policy)
        level = groups.withColumns(
            {"alpha": bad + strength * F.col("prior_mean"), "weight": pages + strength}
        )

    mean = (alpha / weight).alias("bad_share")
    good = F.greatest(weight - alpha, F.lit(_PAGE_COUNT_EPSILON))
    bound = beta_quantile(
        F.greatest(alpha, F.lit(_PAGE_COUNT_EPSILON)), good, 1 - policy.confidence
    )
    return level.select(
        *reversed(_LEVELS), pages, bad, mean, bound.alias("bad_share_bound")
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def if_it_fits(rule: UrlRule) -> Column:
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return F.when(fits, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)))

    ordered = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r.host), reverse=True
    )
    return F.coalesce(*map(if_it_fits, ordered), F.lit(None).cast("array<string>"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Each row's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, and the evidence.

    The longest rule that fits decides, and among equally long ones a block. Without one, ``rule``
    is null and the host's reputation by ``outcomes`` decides. A host without labelled pages takes
    that of its domain or suffix; with no labels at all, it is allowed.

    A url that is null or lacks ``://`` has an empty host and path. Each row is judged on its own,
    whatever its id, and columns other than ``page_id`` and ``url`` are ignored.
    """
    evidence = union_by_name([outcomes.select("url", "bad"), pages.select("url")])
    reputation = compute_host_reputation(evidence, policy).select(
        "host", "bad_share", "bad_share_bound"
    )
    # A digest keeps the rows narrow, and so their number a bound on the size of a broadcast.
    host_key = F.unhex(F.md5("host")).alias("host_key")
    reputation = broadcast_if_small(
        reputation.select(host_key, "bad_share", "bad_share_bound")
    )

    url = F.col("url")
    located = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    by_record = F.when(
        F.col("bad_share_bound") > policy.max_bad_share, "block"
    ).otherwise("allow")
    ruled = located.select("*", host_key, rule.alias("fit"))
    return lookup(ruled, reputation, ["host_key"]).select(
        *located.columns,
        F.col("fit")[0].alias("rule"),
        F.coalesce(F.col("fit")[1], by_record).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
