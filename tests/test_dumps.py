"""Tests for reading and writing compressed dumps. The corrupt files used here are synthetic."""

import itertools
import json
import struct
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from plyhouse.errors import DumpError
from plyhouse.operators.parsing import parse_games
from plyhouse.operators.sampling import write_example_dump
from plyhouse.plans import dumps as jobs
from plyhouse.runtime import literal_table, materialize
from plyhouse.sources import assembly, export, frames, pgn_sink
from plyhouse.sources.archive import SCHEMAS
from plyhouse.sources.export import export_dumps, restore_files
from plyhouse.sources.filesystem import Folder
from plyhouse.sources.landing import LandingFolder, dataset_name, month_range
from plyhouse.sources.pgn_sink import SUCCESS_MARKER, PgnSink
from tests import brute_force
from tests.support import (
    assert_same_rows,
    compress,
    make_pgn,
    get_physical_plan,
    read_table_rows,
)

GAMES = [
    make_pgn(f"1. e4 {{ é{number ** 7} }} 1-0", Site=number, EventDate="?")
    for number in range(2000)
]
TEXT = "\n\n".join(GAMES)


def make_skippable_frame(content: bytes) -> bytes:
    return struct.pack("<II", 0x184D2A50, len(content)) + content


def test_scan(spark, archive, caplog):
    dumps = brute_force.dumps(archive)
    assert_same_rows(
        jobs.pgn_scan(spark, archive),
        [(name, text) for name in dumps for text in dumps[name] or []],
    )
    assert all(
        f"{name}.pgn.zst is unreadable" in caplog.text
        for name in dumps
        if dumps[name] is None
    )


def test_overlap(spark, archive):
    site_counts = {
        name: Counter(
            brute_force.split_game(text)[0].get("Site", "") for text in texts or []
        )
        for name, texts in brute_force.dumps(archive).items()
    }
    overlaps = {
        (a, b): sum(
            site not in ("", "?") and site_counts[b][site] > (a == b)
            for site in site_counts[a]
        )
        for a, b in itertools.combinations_with_replacement(sorted(site_counts), 2)
    }
    assert_same_rows(
        jobs.dump_overlap(spark, archive),
        [(*pair, count) for pair, count in overlaps.items() if count],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.sampled_from(["\n[Event ", "\n[Event", "[Event ", "\n", "é", "x" * 30]),
        max_size=25,
    ),
    frame_bytes=st.integers(1, 40),
    split_bytes=st.integers(1, 120),
    block_bytes=st.integers(1, 60),
)
def test_spans_read_each_byte_once_for_any_frame_and_split_size(
    pieces, frame_bytes, split_bytes, block_bytes
):
    text = "".join(pieces).encode()
    file = pa.BufferReader(compress(text, frame_bytes))
    splits = range(split_bytes, file.size(), split_bytes)
    starts = filter(
        None,
        (
            frames.find_first_frame(file, pos, min(pos + split_bytes, file.size()))
            for pos in splits
        ),
    )
    spans = itertools.pairwise([0, *starts, file.size()])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "_TEXT_BLOCK_BYTES", block_bytes)
        blocks = [
            block
            for start, end in spans
            for block in frames.SpanReader(file, start, end)
            if block
        ]
    assert b"".join(blocks) == text
    assert all(block.startswith(frames.SEPARATOR) for block in blocks[1:])


@pytest.mark.parametrize(
    ("content", "shuffles_records"),
    [
        pytest.param(compress(TEXT, 3001), False, id="many frames"),
        pytest.param(compress(TEXT), True, id="one outsized frame"),
        pytest.param(
            b"".join(
                make_skippable_frame(b"size") + compress(TEXT[i : i + 5000])
                for i in range(0, len(TEXT), 5000)
            ),
            False,
            id="skippable frames between",
        ),
        pytest.param(
            compress(TEXT[:9000], 3001)
            + make_skippable_frame(compress("\n[Event decoy") * 150)
            + compress(TEXT[9000:], 3001),
            False,
            id="look-alike frames inside a frame",
        ),
    ],
)
def test_single_dump_is_partitioned_across_tasks(
    spark, tmp_path, content, shuffles_records
):
    (tmp_path / "big.pgn.zst").write_bytes(content)
    plans = []

    def stage(records_df):
        plans.append(get_physical_plan(records_df))
        return materialize(records_df.withColumn("task", spark_partition_id()))

    rows = sorted(
        LandingFolder(spark, tmp_path, split_bytes=2000)
        .scan(stage=stage)
        .rows.collect()
    )
    assert [row.pgn for row in rows] == GAMES
    assert len({row.record_id for row in rows}) == len(GAMES)
    assert max(Counter(row.task for row in rows).values()) < len(GAMES) / 3
    assert ("hashpartitioning(dataset" in plans[-1]) == shuffles_records


def test_moves_are_stripped_before_single_frame_is_repartitioned(spark, tmp_path):
    texts = [
        *GAMES,
        make_pgn("1/2-1/2"),
        make_pgn("1. e4 x1/2-1/2"),
        make_pgn("e4\n[A] 0-1"),
        '[Event "short"] 1-0',
    ]
    (tmp_path / "big.pgn.zst").write_bytes(compress("\n\n".join(texts)))

    def stage(records_df):
        assert (
            "regexp_extract(pgn"
            in get_physical_plan(records_df).partition("hashpartitioning(dataset")[2]
        )
        return materialize(records_df)

    stripped_df = (
        LandingFolder(spark, tmp_path, split_bytes=2000)
        .scan(stage=stage, moves=False)
        .rows
    )
    assert stripped_df.filter("pgn LIKE '%1. e4%'").isEmpty()
    assert_same_rows(parse_games(stripped_df), map(brute_force.stored_values, texts))


def test_corruption_makes_only_the_affected_dump_unreadable(spark, tmp_path):
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    valid = b"".join(
        compressor.compress(TEXT[i : i + 4000].encode())
        for i in range(0, len(TEXT), 4000)
    )
    corrupt_dumps = {
        "cut": valid[:-1],
        "hole": valid[:9000] + bytes(20) + valid[9020:],
        "tail": valid + b"x",
        "head": valid[1:],
    }
    for name, content in {"sound": valid, "nothing": b"", **corrupt_dumps}.items():
        (tmp_path / f"{name}.pgn.zst").write_bytes(content)
    scan = LandingFolder(spark, tmp_path, split_bytes=5000).scan()
    assert (scan.unreadable.keys(), scan.records) == (
        corrupt_dumps.keys(),
        {"sound": len(GAMES), "nothing": 0},
    )
    assert scan.rows.groupBy("dataset").count().collect() == [("sound", len(GAMES))]


def test_export_overwrites_files_and_reports_stats(spark, archive, tmp_path):
    stripped = (
        (row["dataset"], (row["pgn"] or "").strip(brute_force.WHITESPACE))
        for row in read_table_rows(archive, "pgn_games")
    )
    datasets = brute_force.group_by_key(
        (f"{name}.pgn.zst", f"{text}\n\n".encode()) for name, text in stripped if text
    )
    for name in datasets:
        (tmp_path / name).write_bytes(b"an earlier export")
    expected = [
        (
            name,
            len(texts),
            sum(map(len, texts)),
            b"".join([b"\n", *texts]).count(b"\n[Event "),
        )
        for name, texts in datasets.items()
    ]
    assert_same_rows(jobs.pgn_export(spark, archive, str(tmp_path)), expected)
    for file in tmp_path.iterdir():
        written = brute_force.decompress(file.read_bytes())
        assert sorted(written.split(b"\n\n")) == sorted(
            b"".join(datasets[file.name]).split(b"\n\n")
        )


@pytest.mark.parametrize(
    "joining", ["at offsets", "by one writer", "by the file system"]
)
def test_parallel_export_of_large_dataset_round_trips(
    spark, tmp_path, monkeypatch, joining
):
    class RawFolder(Folder):
        """Folder backed by Hadoop's raw local file system, which skips checksums and supports concatenation."""

        def __init__(self, *args):
            super().__init__(*args)
            self._fs = self._fs.getRawFileSystem()
            assert self.can_concatenate()

    monkeypatch.setattr(
        assembly, "writes_at_offsets", lambda _: joining == "at offsets"
    )
    monkeypatch.setattr(
        assembly, "Folder", RawFolder if joining == "by the file system" else Folder
    )
    records_df = literal_table(
        spark, [(i, "big", text) for i, text in enumerate(GAMES)], SCHEMAS["pgn_games"]
    )
    assert export_dumps(records_df, tmp_path, frame_bytes=3000) == {
        "big.pgn.zst": len(GAMES)
    }
    (file,) = tmp_path.iterdir()
    assert brute_force.decompress(file.read_bytes()).decode() == TEXT + "\n\n"
    assert file.read_bytes().count(frames.FRAME_MAGIC) > 10
    assert_same_rows(
        LandingFolder(spark, tmp_path, split_bytes=2000).scan().rows.select("pgn"),
        zip(GAMES),
    )


def test_export_reads_input_once_without_shuffle(spark, medium, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(str(tmp_path), "export")
    try:
        export_dumps(
            spark.read.schema(SCHEMAS["pgn_games"]).parquet(
                f"{medium}/pgn_games.parquet"
            ),
            tmp_path,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(str(tmp_path))
    ] == [1]


def make_failing_texts(spark):
    pgn_expr = "if(id < 3999, repeat('x', 50), raise_error('power cut')) AS pgn"
    return spark.range(0, 4000, numPartitions=4).selectExpr(
        "string(id % 2) AS dataset", pgn_expr
    )


def test_failed_export_preserves_existing_files(spark, tmp_path):
    (tmp_path / "0.pgn.zst").write_bytes(b"an earlier export")
    with pytest.raises(Exception, match="power cut"):
        export_dumps(make_failing_texts(spark), tmp_path, frame_bytes=100)
    assert {file.name: file.read_bytes() for file in tmp_path.glob("*.zst")} == {
        "0.pgn.zst": b"an earlier export"
    }


def test_sink_commits_parts_as_valid_dumps_and_cleans_up_on_abort(spark, tmp_path):
    def write(df, mode="append"):
        df.write.format("pgn").options(level=1, frame_bytes=100).mode(mode).save(
            tmp_path.as_uri()
        )

    spark.dataSource.register(PgnSink)
    # The second dataset name is rejected after the task has written a part file for the first.
    with pytest.raises(Exception, match="not a plain file name"):
        write(
            literal_table(
                spark, [("a", "x"), ("..", "x")], "dataset string, pgn string"
            ).coalesce(1)
        )
    assert not any(tmp_path.iterdir())

    rows = [(i, "ab"[i % 2], f" {text}\r\n") for i, text in enumerate(GAMES[:40])]
    rows += [(40, "c", None), (41, "c", "\t")]
    write(records_df := literal_table(spark, rows, SCHEMAS["pgn_games"]))
    assert {file.name for file in tmp_path.iterdir()} == {"a", "b", SUCCESS_MARKER}
    parts = json.loads((tmp_path / SUCCESS_MARKER).read_text())
    games_per_part = [
        brute_force.records((tmp_path / part["name"]).read_bytes()) for part in parts
    ]
    assert sum(games_per_part, []) == GAMES[:40:2] + GAMES[1:40:2]
    assert [part["games"] for part in parts] == list(map(len, games_per_part))
    with pytest.raises(Exception, match="only appends"):
        write(records_df, "overwrite")


@pytest.mark.parametrize("datasets", [1, 3])
def test_write_task_buffers_only_a_few_frames_in_memory(
    tmp_path, monkeypatch, datasets
):
    monkeypatch.setattr(
        pgn_sink.TaskContext, "get", lambda: SimpleNamespace(partitionId=int)
    )
    # Synthetic records of 1,000 bytes each, 80 MB in total.
    names = [f"d{i % datasets}" for i in range(10_000)]
    texts = [f"{i:0998d}" for i in range(10_000)]
    batch = pa.record_batch({"dataset": names, "pgn": texts})
    arrow_bytes = []

    def generate_batches():
        for _ in range(8):
            arrow_bytes.append(pa.total_allocated_bytes())
            yield batch

    writer = pgn_sink.PgnWriter(
        tmp_path.as_uri(), level=1, frame_bytes=2 << 20, threads=1
    )
    tracemalloc.start()
    try:
        commit_msg = writer.write(generate_batches())
        peak_python_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        peak_python_bytes + max(arrow_bytes) - arrow_bytes[0] < 10 * writer.frame_bytes
    )

    writer.commit([commit_msg])
    for index in range(datasets):
        parts, expected = [
            part for part in commit_msg.parts if part["dataset"] == f"d{index}"
        ], texts[index::datasets] * 8
        dump = b"".join((tmp_path / part["name"]).read_bytes() for part in parts)
        assert brute_force.decompress(dump).decode().split("\n\n") == [*expected, ""]
        assert sum(part["games"] for part in parts) == len(expected)


@pytest.mark.parametrize(("files", "threads"), [(1, 4), (4, 2), (9, 1)])
def test_export_adds_threads_only_for_idle_cores(
    spark, tmp_path, monkeypatch, files, threads
):
    monkeypatch.setattr(export, "parallelism", lambda _: 8)
    spark.range(0, 100, numPartitions=files).write.parquet(
        table_path := str(tmp_path / "table")
    )
    assert export._choose_thread_count(spark.read.parquet(table_path)) == threads


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        restore_files(
            literal_table(spark, [("../outside", 1, b"x")], SCHEMAS["dump_blocks"]),
            tmp_path / "landing",
        )
    assert not (tmp_path / "outside").exists()


def test_example_contains_entire_small_dump_with_leading_junk_as_separate_record(
    spark, awkward
):
    source_records = brute_force.dumps(awkward)["standard_rated_2024-12"]
    assert_same_rows(
        jobs.example_dataset(spark, awkward),
        [("standard_rated_2024-12.pgn.zst", text) for text in source_records],
    )


def test_example_is_a_reproducible_uniform_sample(spark, tmp_path):
    (tmp_path / "standard_rated_2024-02.pgn.zst").write_bytes(compress(TEXT, 7000))

    def write_and_read_sample(sample_size, seed):
        write_example_dump(LandingFolder(spark, tmp_path), "2024-02", sample_size, seed)
        return brute_force.records((tmp_path / "example_games.pgn.zst").read_bytes())

    sample = write_and_read_sample(1000, seed=1)
    assert len(sample) == len(set(sample) & set(GAMES)) == 1000
    assert 420 <= len(set(sample) & set(GAMES[:1000])) <= 580
    assert (
        set(write_and_read_sample(1000, seed=1))
        == set(sample)
        != set(write_and_read_sample(1000, seed=2))
    )
    assert write_and_read_sample(0, seed=1) == []


@pytest.mark.parametrize(
    "name", ["standard_rated_2024-02.pgn.zst", "standard_rated_2030-01.pgn.zst"]
)
def test_no_example_is_written_without_a_readable_dump(spark, tmp_path, name):
    (tmp_path / name).write_bytes(compress(TEXT)[:-5])
    with pytest.raises(DumpError):
        write_example_dump(LandingFolder(spark, tmp_path), "2025-01")
    assert [file.name for file in tmp_path.iterdir()] == [name]


def test_dataset_name_and_month_range():
    assert month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert dataset_name("2024-02", prefix="club_") == "club_2024-02"
    for kwargs in ({}, {"month": "2024-02", "example": True}):
        with pytest.raises(ValueError, match="either a month or the example"):
            dataset_name(**kwargs)
