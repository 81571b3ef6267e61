import re
from collections import Counter

import numpy as np
import pytest

from playweave.llm.jobs import URL_RULES, url_verdicts
from playweave.llm.url_filter import (
    ReputationSettings,
    compute_host_reputations,
    evaluate_urls,
)
from tests.llm.texts import lower_ascii

PAGES_SCHEMA = "page_id BIGINT, url STRING"
OUTCOMES_SCHEMA = "url STRING, is_bad BOOLEAN"

# All URLs here are synthetic.
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://example.com",
    "http://Example.COM/en/Page?x=/y#z",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/#://x.net/es/",
    "http://example.com:8080/en/",
    "http://example.net?/es/",
    "see ftp://É.net/fr/\nnext://a.com/",
    "http://[::1]:80/",
    f"http://{'a.' * 20_000}net/es/{'b' * 100_000}",
]


def brute_force_rule_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def make_outcomes(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


@pytest.mark.parametrize(
    "rows", [[*enumerate(URLS), (None, URLS[4]), (4, URLS[4])], []]
)
def test_longest_matching_rule_sets_verdict_without_valid_outcomes(make_table, rows):
    invalid_outcomes_df = make_table([(None, True), (URLS[5], None)], OUTCOMES_SCHEMA)
    actual = evaluate_urls(
        make_table(rows, PAGES_SCHEMA), invalid_outcomes_df, URL_RULES
    ).collect()
    expected = [(page_id, *brute_force_rule_match(url)) for page_id, url in rows]
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_reputation_is_pooled_by_domain_and_weighted_by_sample_size(make_table):
    outcomes = [
        row for i in range(40) for row in make_outcomes(f"www.site{i}.org", i % 4, 20)
    ]
    for i in range(6):
        outcomes += make_outcomes(f"h{i}.spam.co.uk", 18, 1) + make_outcomes(
            f"u{i}.blogs.org", 19, 0
        )
        outcomes += make_outcomes(f"decent{i}.blogs.org", 0, 19)
    outcomes += make_outcomes("unlucky.org", 1, 0) + make_outcomes(
        "hacked.site1.org", 300, 5
    )
    outcomes += make_outcomes("fine.co.uk", 5, 300) + make_outcomes("192.0.2.1", 60, 0)
    expected = {
        "http://unseen.spam.co.uk/": "block",
        "http://someone@H1.spam.co.uk.:8080/": "block",
        "http://hacked.site1.org/": "block",
        "http://192.0.2.1/": "block",
        "http://u1.blogs.org/": "block",
        "http://newcomer.blogs.org/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://unlucky.org/": "allow",
        "http://www.site3.org/": "allow",
    }
    pages_df = make_table(list(enumerate(expected)), PAGES_SCHEMA)
    settings = ReputationSettings(suffixes=("blogs.org",))
    actual = evaluate_urls(
        pages_df, make_table(outcomes, OUTCOMES_SCHEMA), settings=settings
    ).collect()
    assert dict(zip(expected, (row.verdict for row in sorted(actual)))) == expected
    assert all(0 <= row.lower_bound < row.bad_share < 1 for row in actual)


def test_shrinkage_estimates_have_lower_mse_than_raw_or_pooled_rates(spark):
    rng = np.random.default_rng(2)
    true_rates = rng.beta(2, 8, size=400)
    n_bad = rng.binomial(10, true_rates)
    rows = [
        row
        for i, n in enumerate(n_bad)
        for row in make_outcomes(f"h{i:03d}.a.org", n, 10 - n)
    ]
    outcomes_df = spark.createDataFrame(rows, OUTCOMES_SCHEMA)
    shrunk_rates = [
        row.bad_share
        for row in sorted(compute_host_reputations(outcomes_df, outcomes_df).collect())
    ]
    errors = [
        np.mean((true_rates - estimate) ** 2)
        for estimate in (shrunk_rates, n_bad / 10, n_bad.mean() / 10)
    ]
    assert errors[0] < 0.65 * min(errors[1:])


def test_sample_page_verdicts_match_brute_force(spark, sample_dir):
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    actual = sorted(row[:5] for row in url_verdicts(spark, sample_dir).collect())
    assert actual == sorted(
        (page_id, *brute_force_rule_match(url)) for page_id, url in pages
    )
