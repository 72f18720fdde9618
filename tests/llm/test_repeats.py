"""Tests for exact byte- and word-level substring deduplication and its supporting data structures."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyhouse.llm import arrays, loser_trees, passages, plans
from plyhouse.llm.fm_index import BlockMinima, FmIndex, WaveletTree
from plyhouse.llm.passages import ShardingConfig
from plyhouse.llm.substring_dedup import IndexSearch, remove_repeated_words
from plyhouse.llm.suffix_dedup import SuffixSearch, remove_repeated_bytes
from plyhouse.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)
from tests.support import assert_same_rows

# Limits low enough that the edge case rows need several shuffles and every duplicate counts as frequent.
SMALL_SHARDING = ShardingConfig(
    passages=2000, fan_out=4, copies=2, crowd=3, sample_one_in=1
)

parametrize_operators = pytest.mark.parametrize(
    ("operator", "definition", "width"),
    [
        (remove_repeated_bytes, brute_force.without_repeated_bytes, 50),
        (remove_repeated_words, brute_force.without_repeated_words, 13),
    ],
    ids=["bytes", "words"],
)


@parametrize_operators
@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), SMALL_SHARDING], ids=["roomy", "cramped"]
)
def test_edge_case_rows_match_reference(spark, operator, definition, width, sharding):
    assert_same_rows(
        operator(documents(spark, make_edge_case_rows()), width, sharding),
        definition(make_edge_case_rows(), width),
    )


@parametrize_operators
def test_handles_empty_input(spark, operator, definition, width):
    assert operator(documents(spark, []), width).collect() == definition([], width)


@pytest.mark.parametrize("width", [1, 9])
def test_random_small_alphabet_texts_match_reference(spark, width):
    choices = random.Random(width).choices
    rows = [(i % 50, "".join(choices(["a ", "\0 ", "b\n"], k=i))) for i in range(70)]
    df = documents(spark, rows)
    assert_same_rows(
        remove_repeated_bytes(df, width, SMALL_SHARDING),
        brute_force.without_repeated_bytes(rows, width),
    )
    assert_same_rows(
        remove_repeated_words(df, width),
        brute_force.without_repeated_words(rows, width),
    )


def test_stored_corpus_matches_reference(spark, small):
    def compute_digest(content):
        return hashlib.sha256(content).hexdigest()

    byte_dedup_rows = brute_force.without_repeated_bytes(read_document_rows(small), 50)
    expected = [
        (*fields, len(spans), compute_digest(deduped_text), spans)
        for *fields, spans, deduped_text in byte_dedup_rows
    ]
    assert_same_rows(plans.suffix_array_dedup(spark, small), expected)
    word_dedup_rows = brute_force.without_repeated_words(read_document_rows(small), 13)
    expected = [
        (*fields, compute_digest(deduped_text.encode()), spans)
        for *fields, spans, deduped_text in word_dedup_rows
    ]
    assert_same_rows(plans.substring_dedup(spark, small), expected)


@pytest.mark.parametrize("texts", [1500, 2], ids=["many short texts", "two long texts"])
def test_frequent_passage_does_not_cause_shard_skew(spark, texts):
    class BoundedSearch(IndexSearch):
        def search(self, runs):
            if np.unique(self.merge(runs)["tag"], return_counts=True)[1].max() > 100:
                raise MemoryError("One anchor holds too many passages.")
            return super().search(runs)

    lines = [
        f"{make_random_text(i, 12)} {make_random_text(-9999, 20)} {make_random_text(5000 + i, 12)}"
        for i in range(1500)
    ]
    rows = [(i, "\n".join(lines[i::texts])) for i in range(texts)]
    sharding = ShardingConfig(passages=20_000, crowd=100, sample_one_in=5)
    result_df = passages.remove_duplicate_spans(
        documents(spark, rows), BoundedSearch(13), sharding
    )
    assert_same_rows(
        result_df.drop("kept"),
        (row[:-1] for row in brute_force.without_repeated_words(rows, 13)),
    )


@parametrize_operators
def test_hot_anchor_false_positives_do_not_change_results(
    spark, monkeypatch, operator, definition, width
):
    monkeypatch.setattr(
        passages, "bloom_filter", lambda *_: lambda routing_keys: routing_keys % 3 == 0
    )
    assert_same_rows(
        operator(documents(spark, make_edge_case_rows()), width),
        definition(make_edge_case_rows(), width),
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_finds_exactly_the_unmarked_duplicates_of_marked_windows(
    monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            arrays,
            "window_hashes",
            lambda values, width: values[: len(values) - width + 1],
        )
    text = bytes(random.Random(0).choices(b"ab", k=70_000))
    marked_offsets = {*range(100, 130), 65_530, 69_988}
    marked_windows = {text[offset : offset + 12] for offset in marked_offsets}
    symbols = SuffixSearch(12).symbols(pa.array([b"ab" * 9, text]))
    actual = passages._find_unmarked_duplicates(
        symbols, 1, np.array([65_530, 100, 69_988]), np.array([1, 30, 1]), 12
    )
    assert actual.tolist() == [
        offset
        for offset in range(len(text))
        if offset not in marked_offsets and text[offset : offset + 12] in marked_windows
    ]


def test_unmarked_duplicate_search_has_bounded_memory_on_20_mb_text():
    text = np.random.default_rng(0).bytes(20_000_000)
    symbols = SuffixSearch(50).symbols(pa.array([text + text[:60]]))
    tracemalloc.start()
    try:
        actual = passages._find_unmarked_duplicates(
            symbols, 0, np.array([0]), np.array([1000]), 50
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.tolist() == list(
        range(len(text), len(text) + 11)
    ) and peak_bytes < 16 * len(text)


def common_prefix_lengths(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def merged(runs):
    strings = [string for run in runs for string in run]
    matrix = np.array(
        [list(string + bytes(loser_trees.PADDING)) for string in strings], np.uint8
    )
    lcps = np.array([lcp for run in runs for lcp in common_prefix_lengths(run)])
    order, merged_lcps = loser_trees.merge_runs(
        matrix, lcps, arrays.lengths_to_offsets([len(run) for run in runs])
    )
    return [strings[row] for row in order], merged_lcps.tolist()


@settings(max_examples=40, deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(1, 90), min_size=1, max_size=9),
    length=st.integers(1, 20),
    seed=st.integers(0, 99),
)
def test_loser_trees_merge_runs_and_compute_lcps(sizes, length, seed):
    choices = random.Random(seed).choices
    runs = [
        sorted(bytes(choices([0, 7, 255], [1, 9, 1], k=length)) for _ in range(size))
        for size in sizes
    ]
    expected = sorted(string for run in runs for string in run)
    assert merged(runs) == (expected, common_prefix_lengths(expected))


def test_loser_tree_comparisons_skip_known_prefixes(monkeypatch):
    monkeypatch.setattr(loser_trees, "_LANE_STRINGS", 400)
    choices = random.Random(0).choices
    original_compare = loser_trees._LoserTrees.compare
    matched_lengths = []

    def compare_and_count(trees, first, second, known_lcps):
        lcps, wins = original_compare(trees, first, second, known_lcps)
        matched_lengths.append((lcps - known_lcps).sum())
        return lcps, wins

    monkeypatch.setattr(loser_trees._LoserTrees, "compare", compare_and_count)
    runs = [
        sorted(b"x" * 30 + bytes(choices(b"ab", k=12)) for _ in range(50))
        for _ in range(8)
    ]
    _, lcps = merged(runs)
    assert sum(matched_lengths) == sum(lcps) - sum(
        sum(common_prefix_lengths(run)) for run in runs
    )


def test_suffix_runs_are_prefix_compressed():
    search = SuffixSearch(50)
    texts = pa.array([make_random_text(0, 200).encode()] * 2)
    (passage_batch,) = passages._split_into_passages(
        [pa.record_batch({"id": [1, 2], "variant": [0, 0], "text": texts})], search, 1
    )
    run = search.pack(sorted_batch := search.arrange(passage_batch))
    assert len(passages.unpack_runs([run], list("abcdefg"))[1]) < 0.75 * sum(
        map(len, passage_batch["content"].to_pylist())
    )
    assert (
        search.merge([run])["content"].to_pylist()
        == sorted_batch["content"].to_pylist()
    )


@settings(max_examples=40, deadline=None, database=None)
@given(symbols=st.lists(st.integers(0, 10), max_size=100))
def test_wavelet_tree_rank_counts_occurrences_before_position(symbols):
    query_symbols, positions = np.divmod(
        np.arange(11 * (len(symbols) + 1)), len(symbols) + 1
    )
    ranks = WaveletTree(np.array(symbols, np.int64), 11).rank(query_symbols, positions)
    assert ranks.tolist() == [
        symbols[:position].count(symbol)
        for symbol, position in zip(query_symbols, positions)
    ]


sequences = st.lists(
    st.tuples(st.integers(0, 4), st.lists(st.integers(1, 3), min_size=1, max_size=12)),
    min_size=1,
)


@settings(max_examples=100, deadline=None, database=None)
@given(indexed=sequences, streamed=sequences)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    indexed, streamed
):
    def to_arrays(rows):
        ids, word_lists = zip(*rows)
        words = [
            word if word in vocabulary else 0 for words in word_lists for word in words
        ]
        return (
            np.array(words),
            arrays.lengths_to_offsets([len(words) for words in word_lists]),
            np.array(ids),
        )

    def get_longest_match_length(doc_id, words):
        earlier_text = b"\0".join(
            bytes(other_words) for other_id, other_words in indexed if other_id < doc_id
        )
        return max(
            length
            for length in range(len(words) + 1)
            if bytes(words[:length]) in earlier_text
        )

    vocabulary = {word for _, words in indexed for word in words}
    expected = [
        get_longest_match_length(doc_id, words[start:])
        for doc_id, words in streamed
        for start in range(len(words))
    ]
    assert (
        FmIndex(*to_arrays(indexed)).matching_statistics(*to_arrays(streamed)).tolist()
        == expected
    )


def test_fm_index_is_smaller_than_shard_text(medium):
    texts = [
        (doc_id, brute_force.words(text)) for doc_id, text in read_document_rows(medium)
    ]
    doc_id_by_passage = {
        " ".join(words[start : start + 19]): doc_id
        for doc_id, words in texts
        for start in range(0, len(words), 19)
    }
    words = Words.of(pa.array(list(doc_id_by_passage)))
    ids = np.array(list(doc_id_by_passage.values()))
    index = FmIndex(word_ids := arrays.factorize(words.array()) + 1, words.offsets, ids)
    assert index.nbytes < 0.85 * len(words.data)
    suffix_lengths = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(word_ids)
    )
    assert np.array_equal(
        index.matching_statistics(word_ids, words.offsets, ids + 1), suffix_lengths
    )


@pytest.mark.parametrize("step", [1, -1])
def test_block_minima_find_nearest_smaller_value_across_levels(step):
    values = np.r_[0, np.random.default_rng(0).integers(1, 100_000, 5000), 0]
    positions = np.arange(1, 5001)
    expected = [
        position + step * np.argmax(values[position::step] < values[position])
        for position in positions
    ]
    assert (
        BlockMinima(values).nearest_below(positions, values[positions], step).tolist()
        == expected
    )
