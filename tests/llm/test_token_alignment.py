"""Tests for tokenizer alignment, using a pure Python reference that runs both tokenizer libraries on full texts."""

import tracemalloc
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plyhouse.llm import aligner as aligning
from plyhouse.llm import plans, token_alignment
from plyhouse.llm.aligner import Aligner, Alignment
from plyhouse.llm.token_alignment import align_tokenizers
from plyhouse.llm.word_cache import WordCache
from plyhouse.operators import skew
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows


def files():
    return get_tokenizer_path(plans.BYTE_TOKENIZER), get_tokenizer_path(
        plans.COUNTING_TOKENIZER
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


@cache
def groups_of(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(tokenizer_b.id_to_piece(i)[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else tokenizer_b.id_to_piece(i).replace("▁", " ").encode()
        )
        for i in ids_b
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    sides = dict(zip(accumulate(map(len, encoding_a.tokens)), encoding_a.ids)), dict(
        zip(accumulate(map(len, pieces)), ids_b)
    )
    boundaries = sorted(sides[0].keys() & sides[1].keys())
    spans = (
        range(start + 1, end + 1) for start, end in zip([0, *boundaries], boundaries)
    )
    return [
        [[side[offset] for offset in span if offset in side] for side in sides]
        for span in spans
    ]


def spelled(text):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups_of(text)
    )


def count_alignment_links(text):
    return Counter(
        (a, b) for a_ids, b_ids in groups_of(text) for a in a_ids for b in b_ids
    )


def expected_rows(rows):
    """Return the expected rows of the documents and token pairs tables."""
    counts = Counter(pair for _, text in rows for pair in count_alignment_links(text))
    max_counts = Counter()
    doc_rows = []
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for doc_id, text in rows:
        groups, links = groups_of(text), count_alignment_links(text)
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
        )
        best_links = sum(
            n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]
        )
        doc_rows.append(
            (
                doc_id,
                *sizes,
                best_links,
                sum(counts[pair] * n for pair, n in links.items()),
                spelled(text),
            )
        )
    return doc_rows, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(
        Path(files()[0]).read_text(encoding="utf-8"), Path(files()[1]).read_bytes()
    )


spaces = " \n\r\t\x1c\x85\xa0\u1680\u2003\u2028\u3000"
fragments = st.sampled_from(
    [*spaces, *"▁\ufffd'é漢😀a.7", "'s", "<s>", "<|endoftext|>"]
) | st.text(max_size=4)


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=3
    ),
    size=st.integers(1, 99),
)
def test_alignment_by_word_and_section_matches_full_text_alignment(
    aligner, texts, size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(aligning, "_SECTION_BYTES", size)
        sizes, groups, pairs, links, offsets = aligner.align(
            pa.array(texts).cast(pa.binary())
        )
    assert aligner._by_word and groups.to_pylist() == list(map(spelled, texts))
    assert sizes.T.tolist() == [
        list(row[1:5]) for row in expected_rows(list(enumerate(texts)))[0]
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        id_pairs = (divmod(pair, aligner.b_size) for pair in pairs[start:end])
        assert dict(zip(id_pairs, links[start:end])) == count_alignment_links(text)


def test_counts_links_in_large_group_without_materializing_them():
    symbols = np.array([1, 12] * 5 + [1, 3] * 200_000 + [12] * 300_000, "<u4")
    link_counts = Alignment(symbols, np.array([0, len(symbols)]), 10, 10).count_links(
        np.array([0])
    )
    assert [dict(zip(*part)) for part in link_counts] == [
        {12: 5},
        {12: 6 * 10**10, 32: 6 * 10**10},
    ]


def test_peak_memory_is_bounded_for_30_mb_text(aligner):
    line, copies = make_random_text(0, 1000), 4000
    text = pa.array([" ".join([line] * copies).encode()])
    tracemalloc.start()
    try:
        links, (_, peak_bytes) = (
            aligner.align(text).links,
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        links.sum() == copies * count_alignment_links(line).total()
        and peak_bytes < 5 * text.nbytes
    )


def test_stored_documents_match_reference(spark, small):
    expected = (
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
        for row in expected_rows(read_document_rows(small))[0]
    )
    assert_same_rows(plans.token_alignment(spark, small), expected)


@pytest.mark.parametrize(
    "broadcast_pairs", [1 << 20, 500, 0], ids=["broadcast", "partly joined", "joined"]
)
def test_aligns_edge_case_rows_with_salted_duplicates(
    spark, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    rows = [
        *make_edge_case_rows(),
        (20, "naïve \x00 漢字かな 😀 <s> <|endoftext|> "),
        (21, "x" + "ab" * 400),
        (22, " "),
    ]
    aligned = align_tokenizers(
        documents(spark, rows), *files(), broadcast_pairs=broadcast_pairs
    )
    for actual_df, expected in zip(
        (aligned.documents, aligned.pairs), expected_rows(rows)
    ):
        assert_same_rows(actual_df, expected)


def test_duplicate_texts_are_aligned_once(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    align = token_alignment._align
    monkeypatch.setattr(
        token_alignment,
        "_align",
        lambda shared, batch: row_count.add(len(batch)) or align(shared, batch),
    )
    aligned = align_tokenizers(
        documents(spark, [(i, "the") for i in range(500)], partitions=4), *files()
    )
    assert aligned.documents.groupBy("count_sum").count().collect() == [(500, 500)]
    assert row_count.value == 1


def test_empty_input_returns_empty_tables(spark):
    aligned = align_tokenizers(documents(spark, []), *files())
    assert aligned.documents.isEmpty() and aligned.pairs.isEmpty()


@settings(max_examples=200, deadline=None, database=None)
@given(
    calls=st.lists(
        st.lists(
            st.binary(min_size=1, max_size=3) | st.binary(min_size=1, max_size=60)
        ),
        max_size=8,
    )
)
def test_small_word_cache_matches_uncached_results(calls):
    def repeat_words(words):
        return pa.array([2 * word for word in words.to_pylist()], pa.large_binary())

    word_cache = WordCache(repeat_words, size=100, most_words=8)
    for words in (pa.array(call, pa.large_binary()) for call in calls * 2):
        assert word_cache.look_up(words).equals(repeat_words(words))
