"""Filter URLs by host reputation, estimated with hierarchical empirical Bayes.

Hosts are grouped by registered domain, and domains by public suffix. At each level, the children's
bad-page rates are modelled as a beta distribution around the parent's rate, with the prior strength
estimated from the data. A host with few labelled pages is therefore shrunk towards related hosts,
while one with many is scored mostly on its own pages. A host is blocked only if the lower bound of
its posterior rate exceeds the threshold. Manual rules override the estimate.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    endswith,
    expr,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    startswith,
    substring_index,
    translate,
    when,
)

from staylens.functions.core import typed_literal
from staylens.llm.documents import exclude_ids
from staylens.operators.joins import join_lookup
from staylens.sources.store import stage

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
# The most common multi-label public suffixes. Any single label also counts as a suffix.
PUBLIC_SUFFIXES = """
    co.uk org.uk ac.uk gov.uk com.au net.au org.au edu.au co.nz co.za co.in co.jp ne.jp or.jp ac.jp
    co.kr com.br com.ar com.mx com.cn com.hk com.tw com.sg com.tr
""".split()

HIERARCHY_LEVELS = ("host", "domain", "suffix", "web")
# Prior strength is a pseudo-count of pages. The default applies to levels where no parent has two
# children to compare.
WEAKEST_PRIOR = 1.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule for a host and its subdomains, limited to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per row.

    ``pages`` must have ``page_id``, ``url`` and ``bad``, which is null for unlabelled pages. The
    longest matching rule applies, with ties resolved to 'block'. If no rule matches, the verdict is
    'block' when the host's ``bad_rate_bound`` exceeds ``max_bad_rate``, and 'allow' otherwise.

    Null URLs and URLs without '://' get an empty host and path, and the empty host is scored like
    any other. Rows are not deduplicated, extra columns are ignored, and empty input returns an
    empty result.
    """
    parsed = stage(
        pages.select("page_id", *split_url(col("url")), col("bad").cast("boolean"))
    )
    reputation = stage(compute_host_reputation(parsed, confidence, public_suffixes))
    host_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return (
        join_lookup(parsed, reputation, "host", "page_id")
        .withColumn("fitting", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            concat("fitting.host", "fitting.path").alias("rule"),
            coalesce("fitting.verdict", host_verdict).alias("verdict"),
            *reputation.drop("host").columns,
        )
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[UrlRule] = (), **kwargs
) -> DataFrame:
    """Drop the pages that ``classify_urls`` blocks, preserving all input columns."""
    blocked = classify_urls(pages, rules, **kwargs).filter("verdict = 'block'")
    return exclude_ids(pages, blocked, "page_id")


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` without its query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(host, uppercase, uppercase.lower()).alias("host"), path.alias(
        "path"
    )


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = CONFIDENCE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Aggregate the pages' ``bad`` labels into counts and a posterior bad rate per ``host``.

    Returns ``domain``, ``suffix``, ``labelled_pages``, ``bad_pages``, the posterior mean
    ``bad_rate``, and ``bad_rate_bound``, the lower credible bound at the given confidence.
    """
    counts = pages.groupBy("host").agg(
        count("bad").alias("n"), count_if("bad").alias("k")
    )
    hosts = stage(_with_ancestors(counts, public_suffixes))
    # A pseudo-count of 0.5 per outcome (Jeffreys prior) guarantees a proper posterior.
    alpha = expr("prior_pages * prior_rate + k + 0.5")
    beta = expr("prior_pages * (1 - prior_rate) + n - k + 0.5")
    return (
        _with_priors(hosts, HIERARCHY_LEVELS)
        .withColumns({"alpha": alpha, "beta": beta})
        .select(
            *HIERARCHY_LEVELS[:-1],
            col("n").alias("labelled_pages"),
            col("k").alias("bad_pages"),
            expr("alpha / (alpha + beta) AS bad_rate"),
            beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
                "bad_rate_bound"
            ),
        )
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution with Paulson's formula.

    A beta variable is X / (X + Y) for two gamma variables, whose cube roots are close to normal.
    """
    z = NormalDist().inv_cdf(confidence)
    var_x, var_y = 1 / (9 * alpha), 1 / (9 * beta)
    x, y = 1 - var_x, 1 - var_y
    margin = greatest(x * x - z * z * var_x, lit(0.0))
    ratio = margin / (x * y + z * sqrt(y * y * var_x + margin * var_y))
    return 1 - 1 / (1 + alpha / beta * ratio**3)


def estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength from children with ``k`` bad pages out of ``n``.

    Uses Kleinman's method of moments: greater overdispersion around the parent's rate implies a
    higher intraclass correlation among each child's pages, and therefore a weaker prior.
    """
    parent_stats = (
        children.filter("n > 0")
        .groupBy(parent_col)
        .agg(
            expr("sum(k) / sum(n) AS rate"),
            expr("sum(pow(k, 2) / n) - pow(sum(k), 2) / sum(n) AS scatter"),
            expr("sum(n) - sum(pow(n, 2)) / sum(n) AS most"),
            expr("count(*) - 1 AS by_chance"),
        )
        .filter("by_chance > 0 AND rate * (1 - rate) > 1e-9")
    )
    overdispersion, max_overdispersion = parent_stats.selectExpr(
        "sum(scatter / (rate * (1 - rate)) - by_chance)", "sum(most - by_chance)"
    ).first()
    if max_overdispersion is None or max_overdispersion < 1e-6:
        return DEFAULT_PRIOR
    strength = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 0
        else STRONGEST_PRIOR
    )
    return min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _with_priors(children: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each child's leave-one-out prior: mean ``prior_rate`` and strength ``prior_pages``.

    Counts are aggregated bottom-up and priors are propagated top-down. A child's contribution to
    its parent is limited by the prior strength regardless of size, and excluded from its own prior.
    """
    ancestors = levels[1:]
    if not ancestors:
        return children.withColumns({"prior_pages": lit(1.0), "prior_rate": lit(0.5)})
    strength = estimate_prior_strength(children, ancestors[0])
    discount = (strength + 1) / (strength + col("n"))
    n_eff = discount * col("n")
    k_eff = discount * col("k")
    parents = children.groupBy(*ancestors).agg(
        F.sum(n_eff).alias("n"), F.sum(k_eff).alias("k")
    )
    posteriors = _with_priors(stage(parents), ancestors).selectExpr(
        ancestors[0],
        "prior_pages + n AS parent_n",
        "prior_pages * prior_rate + k AS parent_k",
    )
    n_other = col("parent_n") - n_eff
    return join_lookup(children, stage(posteriors), ancestors[0], levels[0]).select(
        *children.columns,
        (n_other * strength / (n_other + strength + 1)).alias("prior_pages"),
        ((col("parent_k") - k_eff) / n_other).alias("prior_rate"),
    )


def _with_ancestors(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add the hierarchy levels above the host. An IP address is its own domain, with suffix ''."""
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    suffix_len = lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public = substring_index(hostname, ".", -num_labels).isin(
            list(public_suffixes)
        )
        suffix_len = when(is_public, num_labels).otherwise(suffix_len)
    is_ip = hostname.rlike(r"(^|\.)[0-9]*$|\]$")
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname).otherwise(
                _last_labels(hostname, suffix_len + 1)
            ),
            "suffix": when(is_ip, "").otherwise(_last_labels(hostname, suffix_len)),
            "web": lit(""),
        }
    )


def _last_labels(hostname: Column, num_labels: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -num_labels)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule can allow or block, but not {unknown.pop()!r}")
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rule_array = typed_literal(
        [rule._replace(host=rule.host.lower())._asdict() for rule in ordered],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = endswith(concat(lit("."), "host"), concat(lit("."), rule.host))
        return host_matches & startswith("path", rule.path)

    return get(F.filter(rule_array, matches_url), 0)
