"""Estimate web host reputation from page labels with a hierarchical empirical Bayes model.

A host's bad-page rate is shrunk towards that of its registered domain, the domain's towards its public
suffix, and the suffix's towards the global rate. Prior strength is estimated from the data at each level.
Hosts with few pages stay close to the prior, while hosts with many are dominated by their own data.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import DataFrame

from effortbook.functions.sql import exprs, is_one_of, literal
from effortbook.llm.frames import let
from effortbook.operators.joins import lookup
from effortbook.workspace import write_through

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
PUBLIC_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "gov.uk",
    "com.au",
    "net.au",
    "org.au",
    "co.nz",
    "co.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.br",
    "com.ar",
    "com.mx",
    "com.cn",
    "com.tw",
    "com.tr",
    "github.io",
    "blogspot.com",
)

_LEVELS = ("suffix", "domain", "site")

# Bounds on prior strength, as pseudo-counts of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 200.0


def normalize_host(host: str) -> str:
    """Return a SQL expression that strips the userinfo, port and trailing dot from `host`."""
    return f"regexp_replace(substring_index({host}, '@', -1), {literal(r'[.]?(:[0-9]*)?$')}, '')"


def _with_suffix_and_domain(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add `suffix` and `domain` columns. An IP address is its own domain and has an empty suffix."""
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes})
    suffix_exprs = {
        length: f"substring_index(site, '.', -{length})" for length in lengths
    }
    match_lengths = (
        f"IF({is_one_of(expr, suffixes)}, {length}, 1)"
        for length, expr in suffix_exprs.items()
    )
    suffix_length = f"array_max(array({', '.join(['1', *match_lengths])}))"
    is_ip_address = "site RLIKE " + literal(r"^([0-9.]+|\[.*)$")
    return sites.selectExpr(
        "*",
        f"IF({is_ip_address}, '', substring_index(site, '.', -{suffix_length})) AS suffix",
        f"IF({is_ip_address}, site, substring_index(site, '.', -{suffix_length} - 1)) AS domain",
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the beta-binomial prior strength, as a pseudo-count of pages, by the method of moments.

    ANOVA separates true differences between sibling rates from sampling noise. The fraction of variance
    due to true differences (the intraclass correlation) is 1 / (strength + 1).
    """
    parent_stats = (
        nodes.where("pages > 0")
        .groupBy(*parent_keys)
        .agg(
            *exprs(
                "count(*) - 1 AS siblings",
                "sum(pages - 1) AS repeats",
                "sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages) AS between",
                "sum(bad - bad * bad / pages) AS within",
                "sum(pages) - sum(pages * pages) / sum(pages) AS weight",
            )
        )
    )
    columns = ("siblings", "repeats", "between", "within", "weight")
    dof_between, dof_within, ss_between, ss_within, weight = parent_stats.agg(
        *exprs(*(f"sum(`{name}`)" for name in columns))
    ).first()
    if not dof_within or dof_between < 1:
        return _WEAKEST_PRIOR if dof_between and dof_between > 0 else _STRONGEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if var_between > 0
        else _STRONGEST_PRIOR
    )


def _with_posterior(children: DataFrame, strength: float) -> DataFrame:
    """Add each child's posterior parameters, using its parent's posterior as the prior.

    The prior excludes the child's own contribution (leave-one-out) and is weaker when little evidence remains.
    """
    return (
        children.selectExpr(
            "*",
            "parent_mass - worth * pages AS others",
            "parent_bad - worth * bad AS others_bad",
        )
        .selectExpr("*", f"{strength}D / ({strength}D + others + 1) AS trust")
        .selectExpr(
            "*",
            "trust * others + pages AS mass",
            "trust * others_bad + bad AS bad_mass",
        )
    )


def beta_lower_bound(alpha: str, beta: str, credible_level: float) -> str:
    """Return a SQL expression for the one-sided lower bound of Beta(`alpha`, `beta`) at `credible_level`.

    Uses Paulson's approximation, which treats the cube root of the odds as approximately normal.
    """
    z = f"{NormalDist().inv_cdf(credible_level)}D"
    margin = f"pow(1 - p, 2) - {z} * {z} * p"
    root = f"IF(margin > 0, margin / ((1 - p) * (1 - q) + {z} * sqrt(margin * q + pow(1 - q, 2) * p)), 0)"
    return let(
        f"weight / (weight + {beta})",
        p=f"1 / (9 * {alpha})",
        q=f"1 / (9 * {beta})",
        margin=margin,
        weight=f"{alpha} * pow({root}, 3)",
    )


def host_reputation(
    page_labels: DataFrame,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
    credible_level: float = 0.95,
) -> DataFrame:
    """Return the labelled `pages` count, posterior mean `bad_rate` and lower credible bound `least_bad_rate` per `site`.

    `page_labels` has one row per page, with its `host` and a `bad` flag that is null if unlabelled. A site
    with no labelled pages inherits its parent's rate. A null host is treated as an empty string.
    """
    sites = page_labels.selectExpr(
        f"""{normalize_host("coalesce(host, '')")} AS site""", "bad"
    ).groupBy("site")
    site_counts = sites.agg(
        *exprs("double(count(bad)) AS pages", "double(count_if(bad)) AS bad")
    )
    nodes = _with_suffix_and_domain(site_counts, suffixes)
    levels = []
    for depth in reversed(range(len(_LEVELS))):
        nodes = write_through(nodes)
        parent_keys = list(_LEVELS[:depth])
        strength = _estimate_prior_strength(nodes, parent_keys)

        # Downweight large children: each is a single draw from its parent's distribution, regardless of page count.
        nodes = nodes.selectExpr(
            "*", f"({strength}D + 1) / ({strength}D + pages) AS worth"
        )
        levels.append((nodes, parent_keys, strength))
        nodes = nodes.groupBy(*parent_keys).agg(
            *exprs("sum(worth * pages) AS pages", "sum(worth * bad) AS bad")
        )

    # Each posterior is a beta distribution with a pseudo-count of `mass` pages, of which `bad_mass` are bad.
    total_pages, total_bad = nodes.first()
    global_prior = [
        f"{(total_pages or 0) + 1}D AS parent_mass",
        f"{(total_bad or 0) + 0.5}D AS parent_bad",
    ]
    for children, parent_keys, strength in reversed(levels):
        if parent_keys:
            parent_posteriors = nodes.selectExpr(
                *parent_keys, "mass AS parent_mass", "bad_mass AS parent_bad"
            )
            nodes = _with_posterior(
                lookup(children, parent_posteriors, parent_keys), strength
            )
        else:
            nodes = _with_posterior(children.selectExpr("*", *global_prior), strength)

    # Add 0.5 to both counts (Jeffreys prior) to keep the bound reliable for small samples.
    lower_bound = beta_lower_bound(
        "(bad_mass + 0.5)", "(mass - bad_mass + 0.5)", credible_level
    )
    rate_exprs = ["bad_mass / mass AS bad_rate", f"{lower_bound} AS least_bad_rate"]
    return nodes.selectExpr(*reversed(_LEVELS), "CAST(pages AS long)", *rate_exprs)
