"""End-to-end CLI tests, from dump ingestion to prediction."""

import pytest

from plyhouse.cli import main
from tests.support import compress, make_pgn


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, status=0):
        assert main(["--home", str(tmp_path), "--prefix", "club_", *args]) == status
        return "".join(capsys.readouterr())

    games = [
        make_pgn(
            Result=["0-1", "1-0"][i > 75],
            WhiteElo=1000 + 9 * i,
            BlackElo=1700,
            ECO="C60",
            TimeControl=300,
        )
        for i in range(150)
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "club_2024-05.pgn.zst").write_bytes(
        compress("\n\n".join(games))
    )
    return run_command


def test_dataset_lifecycle_from_ingestion_to_deletion(run, spark, tmp_path):
    assert "club_2024-05.pgn.zst" in run("files")
    run("example", "--games", "20")
    run("ingest", "--example")
    run("watch")
    run("reload")
    run("ingest", "--all")
    assert "already_ingested" in run("ingest", "--month", "2024-05", status=1)
    assert "150 games" in run("datasets")
    assert "170" in run("report", "debug")
    assert "170" in run("ask", "How many blitz games were played?")
    assert "opening-winrates" in run("report", "nothing", status=1)
    run("delete", "--month", "2024-05")
    run(
        "--output",
        str(tmp_path / "out"),
        "sql",
        "SELECT * FROM games WHERE eco = :eco",
        "--parameters",
        '{"eco": 260}',
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
    assert "--yes" in run("delete", "--all", status=1)
    assert "example_games" in run("audit")
    run("delete", "--all", "--yes")
    assert "example_games" not in run("audit")
    assert "store/retired/games/dataset_id=1" in run("obsolete")
    assert "`club`.`games`" in run("--database", "club", "tables")


def test_maintenance_is_dry_run_until_confirmed(run):
    run("ingest", "--all")
    assert "|76   |false" in run("purge", "--where", "result = 0")
    assert "|76   |true" in run("purge", "--where", "result = 0", "--yes")
    assert "74 games" in run("datasets")
    assert "standard" in run("respell", "--yes")
    assert "club_2024-05" not in run("repair")


def test_train_and_predict_commands(run):
    assert "clean games" in run("train", status=1)
    assert "train one first" in run("predict", "1800", "1600", "C60", "300+3", status=1)
    run("ingest", "--month", "2024-05")
    run("train", "--epochs", "2")
    assert "FINISHED" in run("runs")
    assert "Blitz" in run("evaluate")
    assert "|NULL |0." in run("predict", "1800", "1600", "C60", "300+3")
    assert "bad_eco" in run("predict", "1800", "1600", "Z60", "300+3")


def test_job_command_runs_against_archive(run, small):
    assert "avg_white_elo" in run("job", "reports.ratings", "--archive", small)
    with pytest.raises(SystemExit):
        run("job", "reports.nothing")
