"""Allow or block URLs using a trie of reversed host labels followed by path segments."""

from __future__ import annotations

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from plyhouse.llm import arrays
from plyhouse.llm.corpus import arrow_schema, cache_per_worker, unpack
from plyhouse.runtime import materialize

VERDICTS = ("allow", "block")

# Matches are compared field by field, so field order determines precedence.
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"

# Approximate memory per rule in a worker's trie, excluding the rule's text.
_RULE_OVERHEAD_BYTES = 1000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url: str = "url",
    trie_bytes: int = 200 << 20,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` (or null) and the ``verdict`` to each row.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    Unmatched URLs get the ``default`` verdict. Rules that would exceed ``trie_bytes`` of worker memory are
    hash-partitioned into multiple tries, which are broadcast and applied sequentially.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows,
    up to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Rules without a host or verdict are
    ignored, and a rule without a path matches every path. URLs are never truncated. All rows are returned, including
    duplicates, and empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        expr("nvl(path, '') AS path"),
        "verdict",
    )
    rules = rules.where("host <> '' AND verdict IS NOT NULL")
    estimated_bytes, invalid_count = rules.agg(
        F.sum(4 * octet_length(concat("host", "path")) + _RULE_OVERHEAD_BYTES),
        count_if(~col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(f"A verdict is one of {VERDICTS}.")

    url_text = coalesce(col(url).cast("string"), lit(""))
    host, path = (
        regexp_extract(url_text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    no_match = lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("match")
    df = pages.select(
        struct("*").alias("document"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        no_match,
    )
    num_buckets = math.ceil((estimated_bytes or 0) / trie_bytes)
    for bucket in range(num_buckets):
        match = _best_match(
            rules.where(pmod(xxhash64("host", "path"), lit(num_buckets)) == bucket)
        )
        df = (materialize(df) if bucket else df).withColumn(
            "match", greatest("match", match)
        )
    verdict = coalesce("match.verdict", lit(default))
    return unpack(
        df, host=col("host"), path=col("path"), rule=col("match.rule"), verdict=verdict
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _best_match(rules: DataFrame) -> Column:
    rules_table = rules.toArrow()
    match_type = pa.struct(arrow_schema(_MATCH_SCHEMA))
    get_trie = cache_per_worker(
        rules.sparkSession,
        lambda: UrlTrie(zip(*rules_table.to_pydict().values()), match_type),
    )

    @arrow_udf(f"struct<{_MATCH_SCHEMA}>")
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return get_trie().match(hosts, paths)

    return best_match("host", "path")


class UrlTrie:
    """A vectorised trie that matches a batch of URLs level by level, in steps independent of the trie's size.

    Edges are keyed by parent node id, kind and text. Edge ``n`` leads to node ``n + 1``, and node 0 is both the root
    and the no-match sentinel. A rule's final edge is the part of its path after the last slash, which is matched as
    a segment prefix.
    """

    _LABEL, _SEGMENT, _ENDING = "./*"

    def __init__(self, rules: Iterable[tuple[str, str, str]], match_type: pa.DataType):
        edges = {}
        matches = {}
        host_nodes = set()
        endings = set()

        def insert_edges(node: int, kind: str, texts: Iterable[str]) -> int:
            for text in texts:
                node = edges.setdefault(f"{node}{kind}{text}", len(edges) + 1)
            return node

        for host, path, verdict in rules:
            *segments, ending = path.split("/")
            host_nodes.add(
                node := insert_edges(0, self._LABEL, reversed(host.split(".")))
            )
            endings.add(
                (node := insert_edges(node, self._SEGMENT, segments), len(ending))
            )
            leaf = insert_edges(node, self._ENDING, [ending])
            match = (len(host + path), len(host), verdict, host + path)
            matches[leaf] = max(match, matches.get(leaf, match))

        nodes = np.arange(len(edges) + 2)
        by_precedence = sorted(matches, key=matches.get)
        self._edges = pd.Index(list(edges), object)
        self._has_rules = np.isin(nodes, list(host_nodes))
        self._matches = pa.array(
            [(0, 0, None, None), *map(matches.get, by_precedence)], match_type
        )
        self._precedence = np.zeros_like(nodes)
        self._precedence[by_precedence] = np.arange(1, len(self._matches))
        parents, self._ending_lengths = (
            np.array(sorted(endings), np.int64).reshape(-1, 2).T
        )
        self._first_endings = np.searchsorted(parents, nodes)

    def match(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return each URL's best match as a ``_MATCH_SCHEMA`` struct.

        Each distinct host is traversed once, and paths are traversed only for hosts that have rules.
        """
        encoded_hosts = hosts.dictionary_encode()
        best = np.zeros(len(hosts), np.int64)
        labels = pc.split_pattern(encoded_hosts.dictionary, ".")
        host_indices = encoded_hosts.indices.to_numpy()
        offsets = labels.offsets.to_numpy()
        active = np.arange(len(labels))
        nodes = np.zeros(len(labels), np.int64)
        positions = offsets[1:] - 1
        while len(active):
            nodes = self._follow(nodes, self._LABEL, labels.values.take(positions))
            rule_nodes = np.zeros(len(labels), np.int64)
            rule_nodes[active] = nodes * self._has_rules[nodes]
            rows = np.flatnonzero(rule_nodes[host_indices])
            best[rows] = np.maximum(
                best[rows],
                self._best_by_path(rule_nodes[host_indices[rows]], paths.take(rows)),
            )
            has_next = (nodes > 0) & (positions > offsets[active])
            active = active[has_next]
            nodes = nodes[has_next]
            positions = positions[has_next] - 1
        return self._matches.take(best)

    def _best_by_path(self, nodes: np.ndarray, paths: pa.Array) -> np.ndarray:
        """Return the highest precedence among the matching rules for each (host node, path) pair."""
        segments = pc.split_pattern(paths, "/")
        best = np.zeros(len(paths), np.int64)
        offsets = segments.offsets.to_numpy()
        active = np.arange(len(paths))
        positions = offsets[:-1]
        while len(active):
            starts = self._first_endings[nodes]
            counts = self._first_endings[nodes + 1] - self._first_endings[nodes]
            candidates = np.repeat(np.arange(len(nodes)), counts)
            lengths = self._ending_lengths[arrays.concat_ranges(starts, counts)]
            for length in np.unique(lengths).tolist():
                indices = candidates[lengths == length]
                prefixes = pc.utf8_slice_codeunits(
                    segments.values.take(positions[indices]), 0, length
                )
                leaves = self._follow(nodes[indices], self._ENDING, prefixes)
                np.maximum.at(best, active[indices], self._precedence[leaves])
            nodes = self._follow(nodes, self._SEGMENT, segments.values.take(positions))
            has_next = (nodes > 0) & (positions + 1 < offsets[active + 1])
            active = active[has_next]
            nodes = nodes[has_next]
            positions = positions[has_next] + 1
        return best

    def _follow(self, nodes: np.ndarray, kind: str, texts: pa.Array) -> np.ndarray:
        edge_keys = pc.binary_join_element_wise(
            pa.array(nodes).cast(pa.string()), texts.cast(pa.string()), kind
        )
        return self._edges.get_indexer(edge_keys.to_numpy(zero_copy_only=False)) + 1
