"""Tests for splitting documents into token pieces and packing the pieces into sequences."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plyhouse.llm import packing, plans
from plyhouse.llm.encoder import Encoder
from plyhouse.llm.grouping_ga import Island
from plyhouse.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from plyhouse.llm.token_pieces import token_pieces
from plyhouse.runtime import literal_table
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_document_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(plans.PACKING_TOKENIZER))


@pytest.fixture(scope="module", params=[plans.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Return lengths that exactly fill `n_bins` bins of size 1000, three per bin. Best fit alone misses this optimum."""
    rng = random.Random(0)
    pairs = [(rng.randint(380, 450), rng.randint(250, 300)) for _ in range(n_bins)]
    return [length for pair in pairs for length in (*pair, 1000 - sum(pair))]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_edge_case_and_empty_inputs(spark, tokenizer, rows):
    packed_rows = plans.packing_layout(documents(spark, rows)).collect()
    assert_same_rows(
        (row[:5] for row in packed_rows), brute_force.pieces(rows, tokenizer, 2048)
    )
    assert brute_force.count_sequences(packed_rows, 2048) == math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


def test_stored_corpus_packs_into_minimum_sequence_count(spark, medium, tokenizer):
    packed_rows = plans.packed_sequences(spark, medium).collect()
    assert_same_rows(
        (row[:5] for row in packed_rows),
        brute_force.pieces(read_document_rows(medium), tokenizer, 2048),
    )
    assert brute_force.count_sequences(packed_rows, 2048) == math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


fragments = st.sampled_from(
    [*" \n\x1c\xa0'\u0301\u030cΣİJa.,7", "'s", "Th", "<|endoftext|>", "<|Endoftext|>"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(fragments | st.text(max_size=4), max_size=10).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_document_tokens_round_trip_through_packed_sequences(spark, tokenizer):
    rows = make_edge_case_rows()[:7]
    pieces_df = token_pieces(
        documents(spark, rows),
        get_tokenizer_path(plans.PACKING_TOKENIZER),
        max_length=64,
    )
    tokens_by_piece = {}
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        tokens_by_piece |= {
            (part.doc_id, part.piece): ids[part.offset :][: part.length]
            for part in sequence.pieces
        }
    expected = [
        token for _, text in rows for token in [*tokenizer.encode(text or "").ids, 0]
    ]
    assert [
        token for key in sorted(tokens_by_piece) for token in tokens_by_piece[key]
    ] == expected


def test_genetic_algorithm_outperforms_best_fit_regardless_of_row_order(spark):
    lengths = make_triplet_lengths(40)
    df = literal_table(spark, enumerate(lengths), "pool int, length int")
    packed_rows, repartitioned_rows = (
        sorted(pack_pieces(input_df, 1000).collect())
        for input_df in (df, df.repartition(3))
    )
    best_fit_bin_count = min(
        Island(np.array(lengths), 1000, (0,)).founders(5)
    ).bin_count
    assert brute_force.count_sequences(packed_rows, 1000) <= 41 < best_fit_bin_count - 2
    assert packed_rows == repartitioned_rows


def test_packs_multiple_pools_with_duplicate_and_null_lengths(spark):
    lengths = [*random.Random(1).choices(range(1, 101), k=900), 0, None, *[33] * 450]
    df = literal_table(spark, zip(lengths), "length int")
    packed_rows = pack_pieces(
        df, 100, EvolutionConfig(pool_pieces=200, children=9)
    ).collect()
    assert_same_rows((row[:1] for row in packed_rows), zip(lengths))
    assert (
        brute_force.count_sequences(packed_rows, 100)
        < 1.1 * sum(filter(None, lengths)) / 100
    )
    assert np.bincount([row.sequence_id >> 32 for row in packed_rows]).max() < 300
    assert_same_rows(
        pack_pieces(
            df.repartition(3), 100, EvolutionConfig(pool_pieces=200, children=9)
        ),
        packed_rows,
    )


def test_elite_packing_migrates_to_next_island(spark):
    columns = {
        "pool": lit(0),
        "lengths": lit(make_triplet_lengths(20)),
        "bins": lit(None).cast("array<int>"),
    }
    rows = packing._evolve(
        spark.range(3).toDF("island").withColumns(columns),
        1000,
        EvolutionConfig(children=5),
        0,
    ).collect()
    elites = {row.island: row.bins for row in rows if row.lengths}
    assert len({tuple(bins) for bins in elites.values()}) == 3
    for island, bins in elites.items():
        assert bins in [row.bins for row in rows if row.island == (island + 1) % 3]


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(12).toDF("length"), 10)
