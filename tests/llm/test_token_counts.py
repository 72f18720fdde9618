"""Tests that transducer token counts match the SentencePiece library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plyhouse.llm import plans
from plyhouse.llm.token_counts import (
    compose_prefixes,
    count_tokens,
    read_scores,
    token_counts,
)
from plyhouse.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(plans.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def transducer(model_file):
    return CountingTransducer(read_scores(model_file))


def expected_rows(tokenizer, rows):
    counts = [len(tokenizer.encode(text or "")) for _, text in rows]
    return [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for (doc_id, text), count in zip(rows, counts)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_edge_cases_and_empty_input(spark, model_file, library, rows):
    assert_same_rows(
        count_tokens(documents(spark, rows), model_file), expected_rows(library, rows)
    )


def test_counts_tokens_in_stored_documents_without_shuffle(spark, small, library):
    counts_df = plans.token_counts(spark, small)
    assert_same_rows(counts_df, expected_rows(library, read_document_rows(small)))
    assert "Exchange" not in get_physical_plan(counts_df)


fragments = st.sampled_from([*" ▁ae=-.\n\r0é漢", "th", "ing"]) | st.text(max_size=3)
runs = st.builds(str.__mul__, fragments, st.sampled_from([1, 1, 1, 2, 3, 17, 70]))


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(runs, max_size=12).map("".join), min_size=1, max_size=3),
    chunk=st.integers(1, 40),
)
def test_counts_are_exact_regardless_of_chunk_boundaries(
    transducer, library, texts, chunk
):
    assert token_counts(transducer, texts, chunk).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_are_exact_after_cache_eviction(model_file, library):
    small_transducer = CountingTransducer(read_scores(model_file), table_bits=9)
    for text in (make_random_text(0, 600), make_random_text(1, 600)):
        assert token_counts(small_transducer, [text]).tolist() == [
            len(library.encode(text))
        ]


def test_prefix_scan_matches_sequential_composition():
    exit_states, emitted = np.random.default_rng(0).integers(5, size=(2, 37, 5))
    states, totals = np.arange(5), 0
    for chunk, prefix_totals in enumerate(compose_prefixes(exit_states, emitted)):
        states, totals = exit_states[chunk, states], totals + emitted[chunk, states]
        assert prefix_totals.tolist() == totals.tolist()
