"""Tests for SimHash fingerprints, the trie-based Hamming join and the resulting near-duplicate groups."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plyhouse.llm import plans
from plyhouse.llm.hamming_join import find_hamming_edges
from plyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from plyhouse.llm.xxh64 import xxh64_spans
from plyhouse.operators import skew
from plyhouse.runtime import literal_table, materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)
from tests.support import assert_same_rows, get_shuffle_write_bytes


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_inputs_match_reference(spark, rows):
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        brute_force.find_near_duplicate_groups(rows),
    )


def test_stored_corpus_matches_reference(spark, small):
    assert_same_rows(
        plans.simhash_groups(spark, small),
        brute_force.find_near_duplicate_groups(read_document_rows(small)),
    )


def test_groups_sliding_window_texts_and_duplicates_with_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    words = make_random_text(0, 700).split()
    rows = [(100 - shift, " ".join(words[shift : shift + 600])) for shift in range(60)]
    rows += [(200 + i, rows[0][1].upper().replace("É", "é")) for i in range(40)]
    expected = brute_force.find_near_duplicate_groups(rows, 2, 3)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 4
    assert_same_rows(near_duplicate_groups(documents(spark, rows), 2, 3), expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (3, "A  b c d"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "other"),
        (7, None),
        (8, " "),
    ]
    deduped_df = drop_near_duplicates(df := documents(spark, rows))
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "count"),
        [(3, "extra"), (None, "extra"), (7, "extra")],
    )


def test_deduplicates_by_original_text_without_shuffling_unique_texts(spark):
    text = make_random_text(0, 3000)
    unique_rows = [(i, make_random_text(i, 5000)) for i in range(10, 30)]
    originals_df = documents(
        spark, [(1, text), (2, f"{text}\nmore"), (3, text), *unique_rows]
    )
    # The third row has the ID of a duplicate, but its text is not derived from that original.
    shortened_df = materialize(
        documents(spark, [(1, text), (2, "more"), (3, "something else"), *unique_rows])
    )
    deduped_df = drop_near_duplicates(shortened_df, originals=originals_df)
    bytes_before = get_shuffle_write_bytes(spark)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, *range(10, 30)]
    assert get_shuffle_write_bytes(spark) - bytes_before < 5000


@pytest.mark.parametrize(
    ("max_distance", "node_size"), [(0, 1000), (2, 1000), (2, 20), (5, 1000)]
)
def test_trie_join_components_match_all_pairs_reference(spark, max_distance, node_size):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        (1 << 64) - 1,
        *(rng.getrandbits(bits) for bits in [64] * 200 + [56] * 60),
    ]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints[:400]) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = literal_table(
        spark,
        zip(np.array(list(set(fingerprints)), np.uint64).view(np.int64)),
        "fingerprint bigint",
    )

    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for src, dst in find_hamming_edges(df, max_distance, node_size).collect():
        merged_component = components[src % (1 << 64)] | components[dst % (1 << 64)]
        components |= dict.fromkeys(merged_component, merged_component)
    assert set(components.values()) == brute_force.cluster_by_distance(
        set(fingerprints), max_distance
    )


def test_xxh64_spans_match_xxhash_library_for_all_lengths():
    data = random.Random(0).randbytes(80)
    ends = np.arange(3, 81)
    hashes = xxh64_spans(np.frombuffer(data, np.uint8), np.full_like(ends, 3), ends, 42)
    assert hashes.tolist() == [xxh64_intdigest(data[3:end], 42) for end in ends]
