"""URL verdicts from explicit rules and from the reputation of hosts. Built-in functions only.

A host's share of bad pages has a beta prior centred on its registered domain, the domain's on its
public suffix, and the suffix's on the whole corpus. How strong each prior is comes from the data:
the less the members of a level differ, the more they are shrunk. A host is blocked only if even
the lower bound of its posterior is too bad, so one bad page condemns no host, while a new host of
a thoroughly bad domain is blocked unseen.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    try_divide,
    when,
)

from playweave.llm.corpus import lower_ascii
from playweave.operators.joins import lookup_join
from playweave.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"^.*@|\.?(:\d*)?\z"
_IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])\z"
# The last label, or the usual second-level registries of a country, such as co.uk and com.au.
_DEFAULT_SUFFIX_PATTERN = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*"

# The strength of a prior, in pages, is estimated within these bounds.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2, 1000
# In that estimate a member with this many pages has half the say of the largest possible one.
_HALF_WEIGHT_PAGES = 20


@dataclass(frozen=True)
class UrlRule:
    """`verdict` for a host and its subdomains, wherever the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its share of bad pages exceeds `max_bad_share` by `z` deviations.

    `suffixes` names further public suffixes, such as hosting services whose subdomains belong to
    different owners.
    """

    max_bad_share: float = 0.5
    z: float = 1.645
    suffixes: tuple[str, ...] = ()


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Judge every row of `page_id` and `url`, given `outcomes` of `url` and boolean `is_bad`.

    Returns `page_id`, `host`, `path`, the fitting `rule` or null, the `verdict`, and the host's
    posterior `bad_share` with its `lower_bound`. The longest fitting rule decides, the first
    listed among equals; without one the reputation does. A null URL, or one without `://`, has an
    empty host and path and no reputation, and is allowed. Outcomes with a null are ignored, and
    without any, only rules block. Repeated rows each count and each get a row.
    """
    parsed = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    reputations = materialize(compute_host_reputations(pages, outcomes, settings))
    rated = lookup_join(
        parsed.withColumn("site", _normalize_host(col("host"))),
        reputations,
        "site",
        "left",
    )
    earned = when(col("lower_bound") > settings.max_bad_share, "block").otherwise(
        "allow"
    )
    return rated.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", earned).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """The posterior `bad_share` and its `lower_bound` for every `site` in either table.

    A site is a host without user, port and final dot. The bound lies `z` of the posterior's
    standard deviations below its mean.
    """
    observed = pages.select("url").unionByName(outcomes.select("url", "is_bad"), True)
    sites = materialize(
        observed.groupBy(_normalize_host(url_host()).alias("site"))
        .agg(count("is_bad").alias("n"), count_if("is_bad").alias("n_bad"))
        .filter("site != ''")
        .withColumns(_extract_domain_and_suffix(col("site"), settings.suffixes))
    )

    def totals(*keys: str) -> DataFrame:
        return sites.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
        )

    corpus = totals().select(_beta_params(col("n_bad") + 0.5, col("n") + 1.0)).scalar()
    level = _with_posterior(totals("suffix").withColumn("parent", corpus))
    for key, members in (("suffix", totals("suffix", "domain")), ("domain", sites)):
        level = _with_posterior(
            lookup_join(
                members, level.select(key, col("posterior").alias("parent")), key
            )
        )

    share = col("posterior.bad") / col("posterior.all")
    deviation = sqrt(share * (1 - share) / (col("posterior.all") + 1))
    lower_bound = greatest(share - settings.z * deviation, lit(0.0))
    return level.select(
        "site", share.alias("bad_share"), lower_bound.alias("lower_bound")
    )


def url_host() -> Column:
    """What follows the first `://` of `url` up to `/`, `?` or `#`, with A to Z lower-cased."""
    return lower_ascii(
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path() -> Column:
    """What follows the host of `url` up to `?` or `#`."""
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2)


def _with_posterior(members: DataFrame) -> DataFrame:
    """Add each member's `posterior`, from its own pages and the posterior of its `parent`.

    The prior's mean leaves the member's own pages out, or they would count again at every level.
    Its strength is the beta-binomial moment estimate over all members of the level.
    """
    n = col("n")
    n_bad = col("n_bad")
    mean = col("prior_mean")
    members = materialize(
        members.withColumn(
            "prior_mean", expr("(parent.bad - n_bad) / (parent.all - n)")
        )
    )
    binomial = n * mean * (1 - mean)
    say = 1 / (n * (n - 1 + _HALF_WEIGHT_PAGES))
    correlation = try_divide(
        F.sum(say * ((n_bad - n * mean) ** 2 - binomial)),
        F.sum(say * (n - 1) * binomial),
    )
    estimate = 1 / greatest(correlation, lit(1 / (_STRONGEST_PRIOR + 1))) - 1
    known = members.filter("n > 1").agg(when(correlation.isNotNull(), estimate))
    strength = greatest(known.scalar(), lit(_WEAKEST_PRIOR))
    return members.withColumn(
        "posterior", _beta_params(n_bad + strength * mean, n + strength)
    )


def _beta_params(bad: Column, pages: Column) -> Column:
    """A beta distribution, as so many bad pages out of all."""
    return struct(bad.alias("bad"), pages.alias("all"))


def _normalize_host(host: Column) -> Column:
    return regexp_replace(host, _HOST_CLEANUP_PATTERN, "")


def _extract_domain_and_suffix(
    site: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """A site's registered `domain` and public `suffix`. An IP address is its own domain."""
    suffix = "|".join([*(rf"\Q{name}\E" for name in suffixes), _DEFAULT_SUFFIX_PATTERN])
    is_address = site.rlike(_IP_ADDRESS_PATTERN)

    def longest_ending(pattern: str) -> Column:
        return regexp_extract(site, rf"(?:^|\.)({pattern})\z", 1)

    return {
        "domain": when(is_address, site).otherwise(
            longest_ending(rf"(?:[^.]*\.)?(?:{suffix})")
        ),
        "suffix": when(is_address, "").otherwise(longest_ending(suffix)),
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    fits = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fits, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"))
