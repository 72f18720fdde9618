"""Tests for document quality metrics and host blocking. All hosts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from plyhouse.llm import plans
from plyhouse.llm.host_quality import (
    METRIC_COLUMNS,
    extract_domain,
    fit_priors,
    extract_host,
    evaluate_quality,
)
from plyhouse.operators import skew
from plyhouse.runtime import literal_table
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)
from tests.support import assert_same_rows

COLUMNS = ["doc_id", *METRIC_COLUMNS, "base_failed", "kept"]


def apply_base_rules(rows):
    for doc_id, text in rows:
        n_words, *_, n_repeat_words = metrics = brute_force.compute_quality_metrics(
            text
        )
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        yield doc_id, *metrics, failed, not failed


def make_host_pages(spark, page_counts):
    """Build a DataFrame of pages from a mapping of host to (failing, passing) page counts."""
    pages = [
        (host, text)
        for host, (n_failed, n_passed) in page_counts.items()
        for text in ["short"] * n_failed + [make_random_text(0, 60)] * n_passed
    ]
    return literal_table(
        spark,
        ((i, *page) for i, page in enumerate(pages)),
        "doc_id int, url string, text string",
    )


def test_edge_case_rows_without_host_use_base_rules(spark):
    result = evaluate_quality(
        documents(spark, make_edge_case_rows()).withColumn("source", lit(None))
    )
    assert_same_rows(
        result.documents.select(COLUMNS), apply_base_rules(make_edge_case_rows())
    )
    assert result.hosts.isEmpty()


def test_stored_corpus_matches_reference(spark, medium):
    assert_same_rows(
        plans.host_quality(spark, medium).select(COLUMNS),
        apply_base_rules(read_document_rows(medium)),
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).documents.isEmpty()


def test_blocks_large_host_but_not_small_host_with_same_failure_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    page_counts = {f"site{i}.test": (i % 5, 20) for i in range(40)}
    page_counts |= {
        "https://user@WWW.Spam.test:8080/a?b": (100, 50),
        "unlucky.test": (2, 1),
    }
    df = make_host_pages(spark, page_counts)
    result_df = evaluate_quality(df, origin="url").documents.filter(
        "NOT base_failed AND host NOT LIKE 'site%'"
    )
    assert_same_rows(
        result_df.groupBy("host", "kept").count(),
        [("spam.test", False, 50), ("unlucky.test", True, 1)],
    )


def test_blocks_subdomains_of_low_quality_domain_except_large_high_quality_host(spark):
    page_counts = {f"site{i}.test": (i % 5, 20) for i in range(40)}
    page_counts |= {
        f"page{i}.farm.test": (1, 0) if i % 10 else (0, 1) for i in range(1000)
    }
    df = make_host_pages(spark, page_counts | {"honest.farm.test": (2, 40)})

    def count_retained_pages(**options):
        result_df = evaluate_quality(df, origin="url", **options).documents
        return Counter(
            row.host.split(".")[0].rstrip("0123456789")
            for row in result_df.filter("kept").collect()
        )

    assert count_retained_pages() == {"site": 800, "honest": 40}
    assert count_retained_pages(public_suffixes=["farm.test"], max_rate=0.55) == {
        "site": 800,
        "honest": 40,
        "page": 100,
    }


def test_host_rates_and_flags_match_reference(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    randint = random.Random(0).randint
    domain_by_host = {
        f"h{host}.d{domain}.test": domain
        for domain in range(30)
        for host in range(1 + 40 // (domain + 1))
    }
    page_counts = {
        host: (randint(0, 1 + domain % 4 * 5), randint(1, 9))
        for host, domain in domain_by_host.items()
    }
    failures, totals = Counter(), Counter()
    for host, counts in page_counts.items():
        failures[domain_by_host[host]] += counts[0]
        totals[domain_by_host[host]] += sum(counts)

    mean = failures.total() / totals.total()
    dof = len(totals) - 1
    chi_squared = sum(
        size * (failures[domain] / size - mean) ** 2 for domain, size in totals.items()
    ) / (mean * (1 - mean))
    prior_weight = (
        sum(size * (1 - size / totals.total()) for size in totals.values()) - dof
    ) / (chi_squared - dof) - 1
    expected = []
    for host, (n_failed, n_passed) in page_counts.items():
        domain, size = domain_by_host[host], n_failed + n_passed
        prior_mean = (failures[domain] - n_failed + prior_weight * mean) / (
            totals[domain] - size + prior_weight
        )
        rate = (n_failed + prior_weight * prior_mean) / (size + prior_weight)
        expected += [(host, rate, rate > 0.5, False)] * n_failed + [
            (host, rate, rate > 0.5, rate <= 0.5)
        ] * n_passed

    result_df = evaluate_quality(
        make_host_pages(spark, page_counts), origin="url"
    ).documents.orderBy("doc_id")
    actual = result_df.select("host", "host_rate", "host_blocked", "kept").collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]
    assert {row.host_blocked for row in actual} == {True, False}


def test_extracts_host_and_domain(spark):
    cases = [
        (
            "https://a:b@WWW.News.Example.test.:80/x.y",
            "news.example.test",
            "example.test",
        ),
        ("a.b.example.co.uk", "a.b.example.co.uk", "example.co.uk"),
        ("co.uk", "co.uk", "co.uk"),
        ("a.com.test", "a.com.test", "com.test"),
        ("a.mine.blogs.test", "a.mine.blogs.test", "mine.blogs.test"),
        ("a.mine.eu.blogs.test", "a.mine.eu.blogs.test", "mine.eu.blogs.test"),
        ("http://192.0.2.7:8080/", "192.0.2.7", "192.0.2.7"),
        ("http://[2001:DB8::1]:80/", "[2001:db8::1]", "[2001:db8::1]"),
        ("crawl7", "crawl7", "crawl7"),
        ("a." * 100_000 + "test", "a." * 100_000 + "test", "a.test"),
        ("...", "", ""),
        (None, "", ""),
    ]
    df = literal_table(spark, (case[:1] for case in cases), "url string")
    host_col = extract_host(col("url"))
    assert_same_rows(
        df.select(
            "url",
            host_col,
            extract_domain(host_col, ["uk", "Blogs.test", "eu.blogs.test"]),
        ),
        cases,
    )


def test_fit_priors_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts_df = literal_table(
        spark,
        zip(sizes, failures, 0 * sizes),
        "n_documents bigint, common bigint, unseen bigint",
    )
    priors = fit_priors(counts_df, ["common", "unseen"])
    assert priors["common"] == pytest.approx((2, 8), rel=0.1)
    assert priors["unseen"][0] == 0
