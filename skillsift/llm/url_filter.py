"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A public suffix's share of bad pages has a
beta prior centred on the overall share, a registered domain's prior is centred on its suffix, and a
host's on its domain. Prior strength at each level is estimated from the variance between siblings,
so hosts with few labelled pages shrink towards their parent and hosts with many rely on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    sign,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from skillsift.llm.columns import attach, null_to_empty
from skillsift.llm.public_suffixes import default_suffix_rules, with_domain
from skillsift.llm.steps import settled
from skillsift.operators.staging import stage, stage_with_metrics

# Bounds on the estimated prior strength, as an equivalent number of labelled pages.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)

# The cube-root normal approximation fails below this count. Clamping to it only lowers the bound.
_MIN_GOOD_PAGES = 0.15

_LEVELS = ["suffix", "domain", "host"]
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_floor` for each `url`.

    `outcomes` holds labelled pages (url, bad). The longest matching rule applies, and `block` takes
    precedence on ties. If no rule matches, a page is blocked when its host's share of bad pages
    exceeds `max_bad_share` at the given `confidence`, i.e. when the lower bound `bad_share_floor`
    does. `suffix_rules` defines the host hierarchy; see `public_suffixes`.

    Null URLs and URLs without `://` get an empty host and path, and are scored as a single host.
    Null labels are ignored and duplicate labels each count. With no labels, every share is 0.5 and
    the default threshold blocks nothing. Duplicate pages get the same verdict, and empty input
    produces empty output. URLs are never truncated. Other columns are preserved unless their names
    collide with an output column.
    """
    reputation_df = host_reputation(pages, outcomes, confidence, suffix_rules)
    host, path = col("host"), col("path")

    def matches(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    no_rule = lit(None).cast("string")

    def build_verdict(reputation: Column) -> Column:
        fallback = when(
            reputation["bad_share_floor"] > max_bad_share, "block"
        ).otherwise("allow")
        return struct(
            coalesce(*(when(matches(r), r.name) for r in sorted_rules), no_rule).alias(
                "rule"
            ),
            coalesce(
                *(when(matches(r), r.verdict) for r in sorted_rules), fallback
            ).alias("verdict"),
            *(
                reputation[name].alias(name)
                for name in ("bad_share", "bad_share_floor")
            ),
        )

    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return attach(parsed_df, reputation_df, build_verdict, {"host": host})


@settled
def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Estimate the reputation of every host in `pages` or `outcomes`.

    Returns (host, domain, suffix, labelled, bad, bad_share, bad_share_floor). `bad_share` is the
    posterior mean and `bad_share_floor` is the lower credible bound at the given `confidence`,
    which must be at least 0.5.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"The confidence must be at least 0.5 and below 1, not {confidence}."
        )
    urls_df = outcomes.select("url", col("bad").cast("boolean")).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    counts_df = urls_df.groupBy(url_host("url").alias("host")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    if suffix_rules is None:
        suffix_rules = default_suffix_rules(pages.sparkSession)
    # The root's uniform prior adds pseudocounts of one bad and one good page.
    hosts_df, root_metrics = stage_with_metrics(
        with_domain(counts_df, suffix_rules),
        parent_bad=zeroifnull(F.sum("bad")) + 1.0,
        parent_evidence=zeroifnull(F.sum("labelled")) + 2.0,
    )
    root_columns = {name: lit(value) for name, value in root_metrics.items()}
    parents_df = None
    for depth in range(len(_LEVELS)):
        nodes_df = hosts_df.groupBy(*_LEVELS[: depth + 1]).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )
        nodes_df = (
            nodes_df.join(parents_df, _LEVELS[:depth])
            if depth
            else nodes_df.withColumns(root_columns)
        )
        max_strength = lit(_PRIOR_STRENGTH_RANGE[1])
        if _LEVELS[depth] == "domain":
            # Domains under a suffix are unrelated, so cap prior strength by labelled sibling count.
            num_siblings = col("labelled_domains") - sign("labelled")
            max_strength = _PRIOR_STRENGTH_RANGE[0] * greatest(num_siblings, lit(1))
            labelled_domains = count_if(col("labelled") > 0).alias("labelled_domains")
            nodes_df = nodes_df.join(
                stage(nodes_df.groupBy("suffix").agg(labelled_domains)), "suffix"
            )
        nodes_df = stage(_with_posteriors(nodes_df, max_strength))
        parents_df = nodes_df.select(
            *_LEVELS[: depth + 1],
            (col("bad_share") * col("evidence")).alias("parent_bad"),
            col("evidence").alias("parent_evidence"),
        )
    bad_share = col("bad_share")
    evidence = col("evidence")
    lower_bound = beta_lower_bound(
        bad_share * evidence, (1 - bad_share) * evidence, confidence
    )
    return nodes_df.select(
        *_LEVELS[::-1],
        "labelled",
        "bad",
        bad_share,
        lower_bound.alias("bad_share_floor"),
    )


def beta_lower_bound(bad: Column, good: Column, confidence: float) -> Column:
    """Approximate the lower bound of Beta(bad, good) at the given confidence (Paulson, 1942).

    The odds are a ratio of two gamma variables, whose cube roots are approximately normal even when
    the share is not, such as for a host whose few pages are all bad.
    """
    z = NormalDist().inv_cdf(confidence)
    good = greatest(good, lit(_MIN_GOOD_PAGES))
    bad_variance = 1 / (9 * bad)
    good_variance = 1 / (9 * good)
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    margin = bad_mean**2 - z * z * bad_variance
    spread = sqrt(good_mean**2 * bad_variance + margin * good_variance)
    odds = bad / good * (margin / (bad_mean * good_mean + z * spread)) ** 3
    is_positive = (bad > 0) & (bad_mean > z * sqrt(bad_variance))
    # The bound for one bad page has a closed form, and more bad pages can only raise it.
    single_page_bound = when(bad >= 1, 1 - confidence ** (1 / good))
    return greatest(when(is_positive, odds / (1 + odds)), single_page_bound, lit(0.0))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z."""
    host = regexp_extract(null_to_empty(url), _URL_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def _with_posteriors(nodes_df: DataFrame, max_strength: Column) -> DataFrame:
    """Add each node's beta posterior mean (`bad_share`) and effective page count (`evidence`).

    The prior is the parent's posterior excluding the node's own pages, to avoid double counting.
    """
    prior_evidence = col("parent_evidence") - col("labelled")
    prior_mean = (col("parent_bad") - col("bad")) / prior_evidence
    strength = least(
        lit(_estimate_prior_strength(nodes_df)), prior_evidence, max_strength
    )
    evidence = strength + col("labelled")
    posterior_mean = (strength * prior_mean + col("bad")) / evidence
    return nodes_df.withColumns({"bad_share": posterior_mean, "evidence": evidence})


def _estimate_prior_strength(nodes_df: DataFrame) -> float:
    """Estimate the strength of the parent prior, in labelled pages, by the method of moments.

    A beta-binomial count over n trials has variance n p (1 - p) (1 + (n - 1) / (strength + 1)).
    """
    n = col("labelled")
    p = col("parent_bad") / col("parent_evidence")
    binomial_variance = n * p * (1 - p)
    excess_variance = F.sum((col("bad") - n * p) ** 2 - binomial_variance)
    correlation = nodes_df.agg(
        try_divide(excess_variance, F.sum(binomial_variance * (n - 1)))
    ).first()[0]
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if correlation is None or correlation <= 0:
        return max_strength
    return min(max(1 / correlation - 1, min_strength), max_strength)
