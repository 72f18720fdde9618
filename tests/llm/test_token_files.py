"""Tests for binary token ID files. All file corruption in these tests is simulated."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plyhouse.errors import PlyhouseError
from plyhouse.llm import plans
from plyhouse.llm.planes import PlaneLayout, PlaneReader, PlaneWriter, split_planes
from plyhouse.llm.token_files import read_token_files, write_token_files
from plyhouse.llm.token_windows import read_token_windows
from tests.llm.brute_force import rank
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_shuffle_write_bytes


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(plans.PACKING_TOKENIZER)


def encode_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenized = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    return [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in tokenized]


def serialize_parts(parts, layout):
    writer = PlaneWriter(stream := pa.BufferOutputStream(), layout)
    for part in parts:
        writer.append(np.array(part, np.uint32))
    writer.finish()
    return stream.getvalue().to_pybytes()


def read_token_ids(folder):
    readers = (
        PlaneReader(pa.BufferReader(file.read_bytes()))
        for file in sorted(folder.glob("*.planes"))
    )
    return b"".join(reader.read(0, reader.count).tobytes() for reader in readers)


def test_each_plane_holds_one_byte_or_bit_per_id():
    ids = np.array([0x0102, 0x0301, 0x01000003], "<u4")
    assert split_planes(ids).tolist() == [[2, 1, 3], [1, 3, 0], [0, 0, 0], [0, 0, 1]]
    bits = np.unpackbits(split_planes(ids, 1), axis=1, count=3)
    assert bits.tolist() == [[value >> bit & 1 for value in ids] for bit in range(32)]


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(st.lists(st.integers(0, (1 << 32) - 1), max_size=20), max_size=5),
    layout=st.builds(PlaneLayout, st.integers(1, 30), st.sampled_from([1, 8])),
    choices=st.data(),
)
def test_arbitrary_ranges_round_trip(parts, layout, choices):
    ids = sum(parts, [])
    reader = PlaneReader(pa.BufferReader(serialize_parts(parts, layout)))
    start, end = sorted(choices.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (reader.count, reader.read(start, end - start).tolist()) == (
        len(ids),
        ids[start:end],
    )
    with pytest.raises(IndexError):
        reader.read(start, len(ids) + 1)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    content = bytearray(serialize_parts([range(1000)], PlaneLayout(chunk_ids=100)))
    content[30] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(100, 900).tolist() == list(range(100, 1000))
    with pytest.raises(zstandard.ZstdError):
        reader.read(99, 1)
    with pytest.raises(PlyhouseError, match="not a whole file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


def test_stored_documents_are_encoded_and_compressed(
    spark, medium, vocabulary, tmp_path
):
    rows = encode_rows(sorted(read_document_rows(medium)), vocabulary)
    starts = accumulate((len(ids) // 4 for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(plans.token_files(spark, medium, target=tmp_path), expected)
    assert read_token_ids(tmp_path) == (
        uncompressed := b"".join(ids for _, ids in rows)
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.planes")) < 0.4 * len(
        uncompressed
    )


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_edge_case_rows_round_trip_with_small_shards_and_chunks(
    spark, vocabulary, tmp_path, plane_bits
):
    folder = tmp_path / "ids [é] 100%"
    write_token_files(
        documents(spark, make_edge_case_rows()),
        folder,
        vocabulary,
        1,
        PlaneLayout(100, plane_bits),
        shard_bytes=30_000,
    )
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert_same_rows(
        ((row.doc_id, bytes(row.ids)) for row in rows),
        encode_rows(make_edge_case_rows(), vocabulary),
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in make_edge_case_rows()), key=rank
    )
    assert [4 * row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert read_token_ids(folder) == b"".join(row.ids for row in rows)
    assert {file.suffix or file.name for file in folder.iterdir()} == {
        ".planes",
        "index",
    }


def test_skewed_doc_id_spans_shards_and_filter_prunes_shards(
    spark, vocabulary, tmp_path
):
    rows = [(7, "the first"), *((None, make_random_text(i, 5)) for i in range(600))]
    write_token_files(documents(spark, rows), tmp_path, vocabulary, 1, shard_bytes=2000)
    _, *other_shards = sorted(tmp_path.glob("*.planes"))
    assert len(other_shards) > 8
    for file in other_shards:
        file.write_bytes(b"damaged")
    ((_, ids),) = encode_rows(rows[:1], vocabulary)
    assert read_token_files(spark, tmp_path, "doc_id = 7").collect() == [(7, 0, ids)]


def test_windows_span_documents_chunks_and_shards_without_shuffling_ids(
    spark, vocabulary, tmp_path
):
    write_token_files(
        documents(spark, make_edge_case_rows()),
        tmp_path,
        vocabulary,
        1,
        PlaneLayout(1000),
        shard_bytes=30_000,
    )
    ids = read_token_ids(tmp_path)
    for length, overlap in [(2048, 1), (7, 20), (len(ids) // 4, 0), (len(ids), 0)]:
        starts, shuffle_bytes_before = range(
            0, len(ids) // 4, length
        ), get_shuffle_write_bytes(spark)
        expected = [
            (start // length, start, ids[4 * start : 4 * (start + length + overlap)])
            for start in starts
        ]
        assert (
            sorted(read_token_windows(spark, tmp_path, length, overlap).collect())
            == expected
        )
        assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < len(ids) / 20
    with pytest.raises(ValueError, match="at least one id"):
        read_token_windows(spark, tmp_path, 0)


def test_handles_empty_input_and_rejects_invalid_directory_state(
    spark, vocabulary, tmp_path
):
    with pytest.raises(PlyhouseError, match="no finished"):
        read_token_files(spark, tmp_path)
    write_token_files(documents(spark, []), tmp_path, vocabulary, 1)
    assert (
        read_token_files(spark, tmp_path).isEmpty()
        and read_token_windows(spark, tmp_path, 8).isEmpty()
    )
    with pytest.raises(PlyhouseError, match="not empty"):
        write_token_files(documents(spark, []), tmp_path, vocabulary, 1)
