"""Tests for incremental, per-dataset validated loads. All games and dataset names are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from plyhouse.features import STANDARD_FEATURES, TERMINATION
from plyhouse.operators.quality import ValidatedLoad
from plyhouse.runtime import literal_table
from plyhouse.sources.tables import Database, DatasetTable
from tests.support import assert_same_rows, make_pgn

TAGS = {
    "Result": "1-0",
    "WhiteElo": 1500,
    "BlackElo": 1400,
    "Opening": "Ruy Lopez",
    "TimeControl": "180+2",
}
COMPLETE = make_pgn(**TAGS, ECO="C60", Termination="Normal")
WITHOUT_CODE = make_pgn(**TAGS)


def texts(spark, *rows):
    return literal_table(spark, rows, "record_id bigint, dataset string, pgn string")


def read_from_new_session(spark, tables):
    """Return the accepted IDs, quarantined IDs and per-dataset counts, read from a new Spark session."""
    accepted, quarantine, counts = (
        spark.newSession().table(table.name).collect()
        for table in (tables.accepted, tables.quarantine, tables.counts)
    )
    ids = (sorted(row.record_id for row in rows) for rows in (accepted, quarantine))
    return *ids, {row.dataset: (row.accepted, row.rejected) for row in counts}


@pytest.fixture
def tables(spark, tmp_path):
    tables = ValidatedLoad(spark, tmp_path / "checked")
    tables.load(
        texts(spark, (1, "may", COMPLETE), (2, "may", WITHOUT_CODE), (3, "june", None))
    )
    return tables


def test_load_overwrites_only_input_datasets(spark, tables, tmp_path):
    files_before = set(Path(tmp_path, "checked").rglob("*.parquet"))
    tables.load(texts(spark, (4, "july", COMPLETE)))
    assert files_before < set(Path(tmp_path, "checked").rglob("*.parquet"))
    tables.load(texts(spark, (1, "may", COMPLETE), (2, "may", COMPLETE)))
    assert read_from_new_session(spark, tables) == (
        [1, 2, 4],
        [3],
        {"may": (2, 0), "june": (0, 1), "july": (1, 0)},
    )


def test_delete_removes_dataset_from_tables_and_parquet_files(spark, tables, tmp_path):
    for _ in range(2):
        tables.delete(["may", "unknown"])
    assert read_from_new_session(spark, tables) == ([], [3], {"june": (0, 1)})
    assert spark.read.parquet(f"{tmp_path}/checked/quarantine").select(
        "record_id"
    ).collect() == [(3,)]


def test_interrupted_load_has_no_counts_until_retried(spark, tables, monkeypatch):
    def fail_write(*_):
        raise RuntimeError("power cut")

    corrected_df = texts(spark, (1, "may", COMPLETE), (2, "may", COMPLETE))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables.quarantine, "replace", fail_write)
        tables.load(corrected_df)
    assert tables.counts.read().collect() == [("june", 0, 1)]
    tables.load(corrected_df)
    assert read_from_new_session(spark, tables) == (
        [1, 2],
        [3],
        {"may": (2, 0), "june": (0, 1)},
    )


def test_tables_recover_from_directory_and_support_schema_evolution(
    spark, tables, tmp_path
):
    copy_path = shutil.copytree(tmp_path / "checked", tmp_path / "copy")
    recovered = ValidatedLoad(spark, copy_path, (*STANDARD_FEATURES, TERMINATION))
    recovered.load(texts(spark, (4, "july", COMPLETE)))
    assert_same_rows(
        recovered.accepted.read().selectExpr("record_id", "termination IS NULL"),
        [(1, True), (4, False)],
    )


def test_table_accepts_arbitrary_dataset_names_and_preserves_data_on_failed_write(
    spark, tmp_path
):
    schema = "number int, dataset string"
    table = DatasetTable(Database(spark, tmp_path), "notes", schema)
    rows = list(
        enumerate([None, "", " ", "may", "May", "../up", "a=b/c%", "it's", "é" * 5000])
    )
    table.replace(literal_table(spark, rows, schema))
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            literal_table(spark, rows, schema).withColumn(
                "number", raise_error("power cut")
            ),
            ["may"],
        )
    table.drop(["", "May"])
    assert_same_rows(table.read(), [row for row in rows if row[1] not in ("", "May")])
