"""Tests for URL filtering: explicit rules take precedence over smoothed host reputation."""

import random

import pytest

from costlens.llm.queries import URL_RULES, classify_urls
from costlens.llm.urls import (
    ReputationPolicy,
    UrlRule,
    compute_host_reputation,
    judge_urls,
    label_bad_pages,
)
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import generate_prose, table

pytestmark = pytest.mark.usefixtures("without_python_workers")


def make_labelled_pages(spark, host_counts):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{h}/", n < bad)
        for h, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    return table(spark, rows, url="string", bad="bool")


def make_pages(spark, urls):
    rows = [(page_id, url, "clash", "clash") for page_id, url in enumerate(urls)]
    return table(
        spark, rows, page_id="int64", url="string", host="string", bad="string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/es/\n://x": ("net", "/es/\n://x", "net/es/", "block"),
        "x://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "org/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = (*URL_RULES, UrlRule("allow", "org"), UrlRule("block", "org"))
    result = judge_urls(
        make_pages(spark, [*cases, None]), make_labelled_pages(spark, {}), rules
    )
    assert_rows(
        result, [*cases.values(), cases[None]], "host", "path", "rule", "verdict"
    )


def test_hosts_with_few_pages_shrink_towards_domain_prior(spark):
    host_counts = {f"h{n}.fine{n % 4}.test": (n % 3, 30) for n in range(12)}
    host_counts |= {f"h{n}.farm.test": (29 - n % 3, 30) for n in range(6)}
    host_counts |= {"unlucky.fine0.test": (1, 1), "lucky.farm.test": (0, 1)}
    host_counts["hacked.fine1.test"] = (380, 400)
    verdicts = {
        "unlucky.fine0.test": "allow",
        "new.fine0.test": "allow",
        "new.unknown.test": "allow",
        "lucky.farm.test": "block",
        "new.farm.test": "block",
        "hacked.fine1.test": "block",
    }
    urls = make_pages(spark, [f"http://{host}/" for host in verdicts])
    result = judge_urls(
        urls,
        make_labelled_pages(spark, host_counts),
        policy=ReputationPolicy(min_strength=8),
    )
    assert_rows(result, list(verdicts.items()), "host", "verdict")


def test_posteriors_match_hand_computed_values(spark):
    host_counts = {"a.x.test": (3, 4), "b.x.test": (0, 2), "y.test": (0, 4)}
    policy = ReputationPolicy(min_strength=2, max_strength=2)
    result = compute_host_reputation(make_labelled_pages(spark, host_counts), policy)
    # Excluding each domain's own pages, the prior is (0 + 1) / (4 + 2) for x.test
    # and (3 + 1) / (6 + 2) for y.test.
    priors = (0 + 2 / 6) / (2 + 2), (3 + 2 / 6) / (4 + 2), 4 / 8
    expected = [
        (h, (bad + 2 * p) / (n + 2))
        for (h, (bad, n)), p in zip(host_counts.items(), priors)
    ]
    assert_rows(result, expected, "host", "bad_share")


def test_small_sample_bound_is_exact_beta_quantile(spark):
    policy = ReputationPolicy(min_strength=2, max_strength=2)
    # A uniform prior and n bad pages give Beta(n + 1, 1). A normal approximation would block at n = 3.
    for page_count, verdict in ((3, "allow"), (4, "block")):
        labelled_pages = make_labelled_pages(
            spark, {"a.test": (page_count, page_count)}
        )
        result = judge_urls(
            make_pages(spark, ["http://a.test/"]), labelled_pages, policy=policy
        )
        assert_rows(
            result,
            [(verdict, 0.05 ** (1 / (page_count + 1)))],
            "verdict",
            "bad_share_bound",
        )


def test_hierarchical_posteriors_match_reference_implementation(spark):
    rng, host_counts = random.Random(3), {}
    for n in range(60):
        total = rng.randint(1, 30)
        bad = sum(rng.random() < n % 7 / 10 + n % 2 / 5 for _ in range(total))
        host_counts[f"h{n}.d{n % 7}.s{n % 3}"] = bad, total
    bad, total = map(sum, zip(*host_counts.values()))
    posteriors = {"": (bad + 1, total + 2)}
    for dropped_labels in (2, 1, 0):
        groups, excess_variance, scale = {}, 0, 0
        for name in {host.split(".", dropped_labels)[-1] for host in host_counts}:
            group_counts = (
                counts
                for host, counts in host_counts.items()
                if f".{host}".endswith(f".{name}")
            )
            bad, total = map(sum, zip(*group_counts))
            alpha, weight = posteriors[name.partition(".")[2]]
            mean = (alpha - bad) / (weight - total)
            groups[name] = bad, total, mean
            excess_variance += (bad - total * mean) ** 2 - total * mean * (1 - mean)
            scale += total * (total - 1) * mean * (1 - mean)
        strength = (
            min(max(scale / excess_variance - 1, 2), 200)
            if excess_variance > 0
            else 200
        )
        posteriors = {
            g: (b + strength * m, t + strength) for g, (b, t, m) in groups.items()
        }
    expected = [(host, alpha / weight) for host, (alpha, weight) in posteriors.items()]
    assert_rows(
        compute_host_reputation(make_labelled_pages(spark, host_counts)),
        expected,
        "host",
        "bad_share",
    )


def test_duplicate_pages_with_very_long_url_each_get_a_verdict(spark):
    row = 1, f"http://{'a.' * 20_000}net/es/{'x' * 200_000}"
    duplicate_pages = table(spark, [row] * 2, page_id="int64", url="string")
    result = judge_urls(duplicate_pages, make_labelled_pages(spark, {}), URL_RULES)
    assert_rows(result, [(1, "net/es/", "block")] * 2, "page_id", "rule", "verdict")


def test_priors_are_stronger_when_between_host_variance_is_low(spark):
    def estimate_new_host_bad_share(bad_counts):
        host_counts = {f"h{n}.x.test": (bad, 20) for n, bad in enumerate(bad_counts)}
        reputation = compute_host_reputation(
            make_labelled_pages(spark, host_counts | {"new.x.test": (4, 4)})
        )
        return dict(to_sorted_tuples(reputation, "host", "bad_share"))["new.x.test"]

    assert estimate_new_host_bad_share([5] * 8) < 0.3
    assert estimate_new_host_bad_share([0, 0, 0, 20] * 2) > 0.7


def test_extracts_domain_and_suffix_from_host(spark):
    expected = [
        ("a.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@b.disco.uk:80", "disco.uk", "uk"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
    ]
    result = compute_host_reputation(
        make_labelled_pages(spark, {row[0]: (0, 1) for row in expected})
    )
    assert_rows(result, expected, "host", "domain", "suffix")


def test_pages_are_labelled_by_their_visible_text(spark):
    cases = [
        (
            "<script>casino('</p>')</script><p>Words &amp; more</p><!-- poker -->"
            * 5000,
            False,
        ),
        ("<p>Visit our Casino</p>", True),
        ("BUY THIS NOW", True),
        ("cheap$$$ stuff###", True),
        ("<br>", None),
        (None, None),
    ]
    rows = [(str(i), html) for i, (html, _) in enumerate(cases)]
    result = label_bad_pages(table(spark, rows, url="string", html="string"))
    assert_rows(result, [(str(i), bad) for i, (_, bad) in enumerate(cases)])


def test_link_farms_and_all_caps_hosts_are_blocked_without_word_list(spark):
    rng = random.Random(8)
    # The spam pages are synthetic test data.
    html_generators = {
        "farm.test": lambda: "\n".join(
            f"<A href='/x'>{generate_prose(rng, 1)}</A>" for _ in range(20)
        ),
        "shouting.test": lambda: f"<p>{generate_prose(rng, 9).upper()}</p>",
        "essays.test": lambda: f"<a href='/'>Home</a><article>{generate_prose(rng, 400)}</article>",
    }
    rows = [
        (n, f"http://{host}/", generate())
        for host, generate in html_generators.items()
        for n in range(20)
    ]
    crawl = table(spark, rows, page_id="int64", url="string", html="string")
    result = judge_urls(crawl, label_bad_pages(crawl, unwanted_words=())).filter(
        "page_id = 0"
    )
    assert_rows(
        result,
        list(zip(html_generators, ["block", "block", "allow"])),
        "host",
        "verdict",
    )


def test_every_page_gets_one_verdict(spark, sample_dir):
    verdicts = to_sorted_tuples(classify_urls(spark, sample_dir), "page_id", "verdict")
    page_ids = to_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id"
    )
    assert [row[:1] for row in verdicts] == page_ids
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
    assert_rows(judge_urls(make_pages(spark, []), make_labelled_pages(spark, {})), [])
