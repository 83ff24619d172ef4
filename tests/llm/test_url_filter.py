"""Test that URL rules take precedence and reputation pools evidence across related hosts. All URLs and pages are synthetic."""

import re

import numpy as np
import pytest

from effortbook.llm.queries import URL_RULES, url_verdicts
from effortbook.llm.reputation import beta_lower_bound, host_reputation
from effortbook.llm.url_filter import evaluate_urls, label_pages
from tests.llm.corpus import generate_low_quality_text, lowercase_ascii, generate_prose
from tests.support import assert_same_rows, read_rows, collect_rows


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean").coalesce(
        2
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("host", "site", "rule", "verdict"))
    )


def compute_expected_verdict(page_id, url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowercase_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else "allow",
    )


def test_sample_page_verdicts_match_reference(spark, sample_data):
    expected = [
        compute_expected_verdict(page["page_id"], page["url"])
        for page in read_rows(sample_data, "pages")
    ]
    assert_same_rows(
        [row[:5] for row in collect_rows(url_verdicts(spark, sample_data))], expected
    )


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "a://example.com",
        "a://example.com?/en/",
        "a://notexample.com/en/1",
    ]
    urls += [
        "A://WWW.Example.COM/en/#x",
        "a://a.www.example.com/en/",
        "a://example.com/EN/",
        "a://É.net/es/?b://c/",
    ]
    urls += [
        "a://u@x.net:80/fr/",
        "a://net/fr/\n",
        "a://" + "a." * 5_000 + "example.com/en/" + "b" * 50_000,
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [(None, urls[7], False)] * 2
    evaluated_df = evaluate_urls(make_pages_df(spark, rows), URL_RULES)
    assert_same_rows(
        [row[:5] for row in collect_rows(evaluated_df)],
        [compute_expected_verdict(*row[:2]) for row in rows],
    )


def test_blocks_hosts_by_host_or_parent_domain_reputation(spark):
    counts_by_host = {
        f"{subdomain}.good{n}.co.uk": (1, 20) for n in range(30) for subdomain in "ab"
    }
    counts_by_host |= {f"{subdomain}.spam.co.uk": (18, 20) for subdomain in "abcd"} | {
        "bad.org": (50, 60),
        "bad.com": (50, 60),
    }
    counts_by_host |= {"unlucky.good1.co.uk": (1, 1), "unlucky.co.uk": (1, 1)}
    rows = [
        (0, f"https://{host}/", n < bad_count)
        for host, (bad_count, page_count) in counts_by_host.items()
        for n in range(page_count)
    ]
    rows += [
        (0, f"https://{host}/", None)
        for host in ("new.spam.co.uk:8080", "new.good2.co.uk")
    ]
    blocked_df = evaluate_urls(make_pages_df(spark, rows), URL_RULES).where(
        "verdict = 'block'"
    )
    expected = {
        "bad.org",
        "new.spam.co.uk:8080",
        *(f"{subdomain}.spam.co.uk" for subdomain in "abcd"),
    }
    assert {host for (host,) in collect_rows(blocked_df, "host")} == expected


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 400)
    is_bad = rng.random((400, 6)) < true_rates[:, None]
    rows = [
        (f"{n:03}.example.org", label)
        for n, host_labels in enumerate(is_bad.tolist())
        for label in host_labels
    ]
    rates = sorted(
        collect_rows(
            host_reputation(spark.createDataFrame(rows, ["host", "bad"])),
            "site",
            "bad_rate",
        )
    )
    assert np.mean(([rate for _, rate in rates] - true_rates) ** 2) < 0.5 * np.mean(
        (is_bad.mean(axis=1) - true_rates) ** 2
    )


@pytest.mark.parametrize(("bad", "good"), [(2.0, 3.0), (10.5, 1.5), (30.0, 300.0)])
def test_beta_lower_bound_matches_empirical_quantile(spark, bad, good):
    bound = spark.sql(
        f"SELECT {beta_lower_bound(f'{bad}D', f'{good}D', 0.95)}"
    ).first()[0]
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(bad, good, 200_000), 0.05), abs=0.005
    )


def test_labels_pages_from_visible_text(spark):
    pages = [
        f"<script>{generate_low_quality_text(1)}</script><!-- {generate_low_quality_text(0)} --><p>{generate_prose(1)}</p>",
        *(f"<p>{generate_low_quality_text(n)}" for n in range(4)),
    ]
    pages += [None, "", "<p>Few words</p>", "<style>" * 20_000]
    df = spark.createDataFrame(
        [(html, "extra") for html in pages], "html string, bad string"
    )
    assert [is_bad for (is_bad,) in collect_rows(label_pages(df), "bad")] == [False] + [
        True
    ] * 4 + [None] * 4


def test_empty_input(spark):
    assert evaluate_urls(make_pages_df(spark, [])).isEmpty()
