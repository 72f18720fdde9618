"""Document quality rules, and blocking of hosts whose documents mostly fail them.

A raw failure rate is unreliable for a host with few documents. Each rule therefore gets a beta prior, fitted
across all domains by the method of moments (Kleinman, JASA 1973), and a host is scored by its posterior mean. The
prior is first adjusted using the other hosts in the same domain. A large host's score thus follows its own data,
a small host's shrinks toward the domain or corpus rate, and spreading bad pages over subdomains does not hide them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_extract,
    rtrim,
    struct,
    substring_index,
    when,
)

from plyhouse.llm import arrays
from plyhouse.llm.corpus import document_id, map_texts, text_bytes
from plyhouse.llm.words import Words
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Failure conditions as SQL predicates on the metrics. A document that fails any base rule is rejected.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeats_phrases": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    **BASE_RULES,
    "full_of_symbols": "10 * n_symbols > n_words",
    "repeats_lines": "50 * n_dup_lines > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

# Second-level labels that form a public suffix with a country-code TLD, as in ``example.co.uk``.
_REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

# Lower and upper bounds on a prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityResult:
    """``documents`` has one row per input row; ``hosts`` has one per host, with its domain and shrunk failure rates."""

    documents: DataFrame
    hosts: DataFrame


def evaluate_quality(
    documents: DataFrame,
    origin: str = "source",
    rules: Mapping[str, str] = HOST_RULES,
    max_rate: float = 0.5,
    public_suffixes: Collection[str] = (),
) -> QualityResult:
    """Compute text metrics and mark documents as kept if they pass the base rules and their host is not blocked.

    ``origin`` names the column containing a URL, host or source name. A host is blocked if its shrunk failure rate
    for any of ``rules`` exceeds ``max_rate``. Each document row has ``doc_id``, the metrics, ``base_failed``,
    ``kept``, ``host``, ``host_rate`` (the host's highest failure rate) and ``host_blocked``. The metrics count
    words (split on ASCII whitespace), code points in words, ``SYMBOLS`` characters, non-blank lines that duplicate
    an earlier line, and words covered by a trigram repeated within the text. Hosts are grouped into domains by
    ``extract_domain``, using ``public_suffixes``.

    Null or empty text has all-zero metrics and fails. Only the base rules apply to documents without a host. Every
    row is counted and returned, regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        document_id(), extract_host(col(origin)).alias("host"), text_bytes()
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics, row_count = materialize_with_metrics(
        map_texts(
            texts,
            _compute_text_metrics,
            f"doc_id bigint, host string, {metrics_schema}",
        ),
        count("*"),
    )
    failure_counts = [
        count_if(expr(condition)).alias(name) for name, condition in rules.items()
    ]
    by_host = metrics.filter("host <> ''").groupBy("host")
    host_counts = materialize(
        by_host.agg(count("*").alias("n_documents"), *failure_counts)
    )
    hosts = shrunk_rates(
        host_counts.withColumn("domain", extract_domain(col("host"), public_suffixes)),
        list(rules),
    )
    hosts = hosts.withColumn("host_rate", array_max(array(*rules)))
    hosts = hosts.withColumn("host_blocked", col("host_rate") > max_rate)

    scored = HotKeys.find(metrics, "host", row_count).join(
        metrics, hosts.drop(*rules), "host", "left"
    )
    base_failed = expr(" OR ".join(BASE_RULES.values()))
    blocked = expr("nvl(host_blocked, false)")
    flag_columns = [
        base_failed.alias("base_failed"),
        (~base_failed & ~blocked).alias("kept"),
    ]
    host_columns = [
        expr("nullif(host, '') AS host"),
        "host_rate",
        blocked.alias("host_blocked"),
    ]
    return QualityResult(
        scored.select("doc_id", *METRIC_COLUMNS, *flag_columns, *host_columns), hosts
    )


def extract_host(origin: Column) -> Column:
    """Return the lowercase host of a URL or hostname without user, port, ``www.`` or trailing dot; empty if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[0-9a-f:.]*\]|[^/?#:]*)"
    host = regexp_extract(lower(origin.cast("string")), pattern, 1)
    return coalesce(rtrim(host, lit(".")), lit(""))


def extract_domain(host: Column, public_suffixes: Collection[str] = ()) -> Column:
    """Return a host's registrable domain: its longest public suffix plus one label.

    Public suffixes are top-level domains, common country-code second-level domains, and ``public_suffixes`` (for
    example, a blog platform's domain). IP addresses and single-label names are returned unchanged.
    """

    def get_suffix(label_count: int) -> Column:
        return substring_index(host, ".", -label_count)

    domain = when(host.rlike(r"^(\[|[0-9.]*$)"), host)
    for depth in sorted(
        {suffix.count(".") + 1 for suffix in public_suffixes} - {1}, reverse=True
    ):
        suffixes = [
            suffix.lower()
            for suffix in public_suffixes
            if suffix.count(".") + 1 == depth
        ]
        domain = domain.when(get_suffix(depth).isin(suffixes), get_suffix(depth + 1))
    has_registry_suffix = get_suffix(2).rlike(
        rf"^({'|'.join(_REGISTRY_LABELS)})\.[a-z]{{2}}$"
    )
    return domain.when(has_registry_suffix, get_suffix(3)).otherwise(get_suffix(2))


def shrunk_rates(host_counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return ``host, domain, n_documents`` with each rule's failure count replaced by its shrunk failure rate."""
    totals = [F.sum(name).alias(name) for name in ("n_documents", *rules)]
    domain_counts, max_hosts_per_domain = materialize_with_metrics(
        host_counts.groupBy("domain").agg(count("*").alias("n_hosts"), *totals),
        expr("nvl(max(n_hosts), 0)"),
    )
    pooled_counts = domain_counts.select(
        "domain", struct("n_documents", *rules).alias("pool")
    )
    hosts = HotKeys.find(host_counts, "domain", max_hosts_per_domain).join(
        host_counts, pooled_counts, "domain"
    )

    def sum_other_hosts(name: str) -> Column:
        return col("pool")[name] - col(name)

    rates = {}
    for name, (alpha, beta) in fit_priors(domain_counts, rules).items():
        weight = alpha + beta
        prior_mean = (sum_other_hosts(name) + alpha) / (
            sum_other_hosts("n_documents") + weight
        )
        rates[name] = (col(name) + weight * prior_mean) / (col("n_documents") + weight)
    return hosts.withColumns(rates).select("host", "domain", "n_documents", *rules)


def fit_priors(
    domain_counts: DataFrame, rules: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Fit a beta prior ``(alpha, beta)`` for each rule from per-domain ``n_documents`` and failure counts."""
    moments = [
        f"array(sum({name}), sum(pow({name}, 2) / n_documents))" for name in rules
    ]
    n_domains, n_documents, sum_squares, *rule_moments = domain_counts.selectExpr(
        "count(*)", "sum(n_documents)", "sum(pow(n_documents, 2))", *moments
    ).first()
    priors = {}
    for name, (failures, weighted_squares) in zip(rules, rule_moments):
        mean = failures / n_documents if n_domains else 0.0
        weight = _PRIOR_WEIGHTS[1]
        if 0 < mean < 1 and 1 < n_domains < n_documents:
            # Estimate the within-domain (intraclass) correlation from the overdispersion of the domain rates.
            overdispersion = (weighted_squares - failures * mean) / (
                mean * (1 - mean)
            ) - (n_domains - 1)
            correlation = overdispersion / (
                n_documents - sum_squares / n_documents - (n_domains - 1)
            )
            weight = (
                float(np.clip(1 / correlation - 1, *_PRIOR_WEIGHTS))
                if correlation > 0
                else weight
            )
        priors[name] = mean * weight, (1 - mean) * weight
    return priors


def _compute_text_metrics(batch: pa.RecordBatch) -> Sequence:
    words = Words.of(batch["text"])
    continuation_bytes = arrays.counts(words.data & 0xC0 == 0x80, words.bounds)
    word_chars = (
        arrays.sums(words.ends - words.starts, words.offsets) - continuation_bytes
    )
    n_symbols = sum(
        arrays.counts(words.data == symbol, words.bounds) for symbol in SYMBOLS
    )
    metrics = (
        np.diff(words.offsets),
        word_chars,
        n_symbols,
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    )
    return batch["doc_id"], batch["host"], *metrics


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = words.lines()
    keys = np.sort(lines.texts << 32 | arrays.factorize(lines.array(words.data)))
    return np.bincount(
        keys[~arrays.changes(keys)] >> 32, minlength=len(words.offsets) - 1
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, extending n-grams one word at a time and pruning unique ones."""
    word_ids = arrays.factorize(words.array())
    text_indices = arrays.parent_indices(words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for shift in range(3):
        _, ngram_ids, counts = np.unique(
            ngram_ids << 32 | word_ids[starts + shift],
            return_inverse=True,
            return_counts=True,
        )
        starts, ngram_ids = (
            values[counts[ngram_ids] > 1] for values in (starts, ngram_ids)
        )
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return arrays.counts(covered, words.offsets)
