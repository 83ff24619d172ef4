"""URL filtering for web pages using explicit allow/block rules, with host reputation as the fallback."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import literal
from effortbook.llm.frames import let
from effortbook.llm.reputation import PUBLIC_SUFFIXES, host_reputation, normalize_host
from effortbook.llm.words import extract_words
from effortbook.operators.joins import lookup
from effortbook.workspace import write_through

_HOST_AND_PATH_PATTERN = literal(r"://([^/?#]*)([^?#]*)")

# Matches scripts, styles, navigation, comments and tags. Unclosed markup matches to the end of the page.
_MARKUP_PATTERN = literal(
    r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!][^>]*+>?"
)

# Matches a symbol, its HTML entity, or repeated exclamation marks at the end of a word.
_NOISY_SUFFIX_PATTERN = literal(r"(?:[#*$%|]|&(?:amp|lt|gt);|!!)(?!\S)")


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or self.host != self.host.lower():
            raise ValueError(
                f"A rule needs the verdict allow or block and a host in lower case, not {self}."
            )


def label_pages(pages: DataFrame, min_words: int = 20) -> DataFrame:
    """Add a heuristic `bad` label to an unlabeled crawl, based on the visible text of `html`.

    A page is bad if over 20% of its words end in symbols or over 20% repeat the previous word. The label is
    null if `html` is null or has fewer than `min_words` words. An existing `bad` column is replaced.
    """
    repeat_count = "size(filter(words, (word, i) -> word = get(words, i - 1)))"
    is_low_quality = f"5 * greatest(regexp_count(visible, {_NOISY_SUFFIX_PATTERN}), {repeat_count}) > size(words)"
    visible_text = f"regexp_replace(html, {_MARKUP_PATTERN}, ' ')"
    label = let(
        f"IF(size(words) < {min_words}, NULL, {is_low_quality})",
        visible=visible_text,
        words=extract_words("visible"),
    )
    return pages.withColumn("bad", expr(label))


def _match_longest_rule(rules: Sequence[UrlRule]) -> str:
    cases = ["WHEN false THEN CAST(NULL AS struct<name: string, verdict: string>)"]
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )[::-1]:
        condition = f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"
        cases.append(
            f"WHEN {condition} THEN struct({literal(rule.host + rule.path)} AS name, '{rule.verdict}' AS verdict)"
        )
    return f"CASE {' '.join(cases)} END"


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    credible_level: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the `host`, `path`, `rule`, `verdict` and host reputation for each (`page_id`, `url`, `bad`) row.

    The longest matching rule applies; ties prefer the longer host, then block over allow. If no rule matches,
    a page is blocked when its host's bad-page rate exceeds `max_bad_rate` with posterior probability
    `credible_level`. `bad_rate` is the posterior mean and `least_bad_rate` is the lower credible bound.

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path extends
    from there to `?` or `#`. Both are empty if the URL is null or lacks `://`. Null labels do not affect
    reputation, duplicate rows are each counted and evaluated, and other columns are ignored.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    lowercase_host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    parsed = write_through(
        pages.selectExpr(
            "page_id", f"{lowercase_host} AS host", f"{path} AS path", "bad"
        )
    )
    reputation = write_through(host_reputation(parsed, suffixes, credible_level))
    with_rules = parsed.selectExpr(
        "*",
        f"{normalize_host('host')} AS site",
        f"{_match_longest_rule(rules)} AS fitting",
    )
    return lookup(with_rules, reputation, ["site"], "left").selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.name AS rule",
        f"coalesce(fitting.verdict, IF(least_bad_rate > {max_bad_rate}D, 'block', 'allow')) AS verdict",
        "bad_rate",
        "least_bad_rate",
    )
