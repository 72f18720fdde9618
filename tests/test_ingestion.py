"""Tests for ingestion and the lifecycle of datasets in the store."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from plyhouse.functions.codecs import TERMINATIONS
from plyhouse.operators.inventory import audit_counts, dataset_status
from plyhouse.operators.sql import ReportFolder
from plyhouse.plans import ingestion as jobs
from plyhouse.sources.landing import LandingFolder
from plyhouse.sources.store import GameStore
from plyhouse.streaming.ingest import DumpWatcher
from tests import brute_force
from tests.support import assert_same_rows, compress, make_pgn, read_table_rows

MARCH = "standard_rated_2024-03"
APRIL = "standard_rated_2024-04"


class ArchiveSnapshot:
    """An archive's store and dumps in plain Python; games are tuples of the six stored values."""

    def __init__(self, folder):
        datasets = read_table_rows(folder, "datasets")
        games = read_table_rows(folder, "games")
        games_by_dataset = brute_force.group_by_key(
            (game["dataset_id"], tuple(game.values())[2:]) for game in games
        )
        self.all_games = [game for games in games_by_dataset.values() for game in games]
        self.counts = {row["name"]: row["game_count"] for row in datasets}
        self.games = {row["name"]: games_by_dataset[row["id"]] for row in datasets}
        self.dumps = {
            name: texts and [*map(brute_force.stored_values, texts)]
            for name, texts in brute_force.dumps(folder).items()
        }
        self.monthly = [
            name for name in self.dumps if name.startswith("standard_rated_")
        ]
        self.new = {
            name: self.dumps[name] for name in self.monthly if name not in self.counts
        }


def count_white_wins(games):
    return sum(game[0] == 2 for game in games or [])


def test_ingest_month(spark, archive):
    games = ArchiveSnapshot(archive).new.get("standard_rated_2024-12", [])
    assert_same_rows(
        jobs.ingest_month(spark, archive),
        [("standard_rated_2024-12", len(games), *game) for game in games],
    )


@pytest.mark.parametrize(
    "month", ["2024-01", "2024-07"], ids=["registered", "unreadable"]
)
def test_rejected_month_adds_no_rows(spark, awkward, month):
    assert jobs.ingest_month(spark, awkward, month).isEmpty()


def test_ingest_is_idempotent_and_reports_missing_dump(spark, awkward):
    before = ArchiveSnapshot(awkward)
    added = len(before.dumps["example_games"])
    total = len(before.all_games) + added
    expected = [
        (1, "example_games", "ingested", added, added, total),
        (2, "example_games", "already_ingested", added, added, total),
        (3, "standard_rated_2025-01", "not_found", None, 0, total),
    ]
    assert_same_rows(jobs.ingest_example(spark, awkward), expected)


def test_backfill(spark, archive):
    before = ArchiveSnapshot(archive)
    expected = [
        (name, "already_ingested", before.counts[name], 0, 0, 0)
        for name in before.monthly
        if name in before.counts
    ]
    for name, games in before.new.items():
        if games is None:
            expected.append((name, "unreadable", None, 0, 0, 0))
        else:
            expected.append(
                (
                    name,
                    "ingested",
                    len(games),
                    len(games),
                    count_white_wins(games),
                    sum(None not in game for game in games),
                )
            )
    assert_same_rows(jobs.ingest_backfill(spark, archive), expected)


def test_report_after_backfill(spark, archive):
    before = ArchiveSnapshot(archive)
    added = [game for games in before.new.values() for game in games or []]
    added_counts = Counter(game[4] for game in added)
    rows = []
    for opening, results in brute_force.group_by_key(
        (game[4], game[0]) for game in before.all_games + added
    ).items():
        win_rate = (Decimal(results.count(2)) / len(results)).quantize(
            Decimal("0.001"), ROUND_HALF_UP
        )
        rows.append(
            (
                opening,
                len(results),
                *map(results.count, (2, 0, 1)),
                win_rate,
                added_counts[opening],
            )
        )
    ranked = sorted(
        (row for row in rows if row[1] > 100),
        key=lambda row: (-row[5], row[0] is None, row[0]),
    )
    assert jobs.ingest_then_report(spark, archive).collect() == ranked[:10]


def test_incremental_ingest(spark, archive):
    before = ArchiveSnapshot(archive)
    expected = [
        (name, before.counts[name], len(games), count_white_wins(games))
        for name, games in before.games.items()
    ]
    for name, games in before.new.items():
        expected.append(
            (
                name,
                None if games is None else len(games),
                len(games or []),
                count_white_wins(games),
            )
        )
    assert_same_rows(jobs.ingest_incremental(spark, archive), expected)


def test_reload(spark, archive):
    before, expected = ArchiveSnapshot(archive), []
    for name, old in before.games.items():
        replaced = before.dumps.get(name) is not None
        games, count = (
            (before.dumps[name], len(before.dumps[name]))
            if replaced
            else (old, before.counts[name])
        )
        expected.append(
            (
                name,
                replaced,
                len(old),
                len(games),
                count,
                sum(game[1] or 0 for game in games),
            )
        )
    assert_same_rows(jobs.dataset_replace(spark, archive), expected)


def test_store_lifecycle_changes_are_visible_to_another_session(spark, archive):
    before = ArchiveSnapshot(archive)
    datasets = {
        name: (before.counts[name], games) for name, games in before.games.items()
    }
    orphans = [
        *(
            Counter(before.all_games) - Counter(sum(before.games.values(), []))
        ).elements()
    ]

    def summarize():
        games = sum((games for _, games in datasets.values()), orphans)
        recorded_count = sum(count or 0 for count, _ in datasets.values())
        return (
            len(datasets),
            len(games),
            recorded_count,
            sum(game[1] or 0 for game in games),
            len(orphans),
        )

    stages = [(0,) * 5, summarize()]
    readable = {
        name: (len(games), games)
        for name, games in before.dumps.items()
        if games is not None
    }
    for names in (datasets.keys() & readable.keys(), before.new):
        datasets |= {name: readable.get(name, (None, [])) for name in names}
        stages.append(summarize())
    datasets.pop("standard_rated_2023-12", None)
    stages += [summarize(), (0,) * 5]
    assert jobs.store_catalog(spark, archive).collect() == [
        (i, *stage) for i, stage in enumerate(stages, 1)
    ]


def test_added_features_are_populated_only_for_new_months(spark, archive):
    names = {row["id"]: row["name"] for row in read_table_rows(archive, "datasets")}
    games = [
        ((names.get(game["dataset_id"]), None), (game["result"], None))
        for game in read_table_rows(archive, "games")
    ]
    codes = {text: code for code, text in enumerate(TERMINATIONS.words)}
    dumps = brute_force.dumps(archive)
    for name in ArchiveSnapshot(archive).new:
        for text in dumps[name] or []:
            tags = brute_force.split_game(text)[0]
            rating_diff = brute_force.null_on_overflow(
                brute_force.integer(tags.get("WhiteRatingDiff")), 16
            )
            games.append(
                (
                    (name, codes.get(tags.get("Termination"))),
                    (brute_force.stored_values(text)[0], rating_diff),
                )
            )
    expected = []
    for key, group in brute_force.group_by_key(games).items():
        rating_diffs = [
            rating_diff for _, rating_diff in group if rating_diff is not None
        ]
        expected.append(
            (
                *key,
                len(group),
                count_white_wins(group),
                sum(rating_diffs) if rating_diffs else None,
            )
        )
    assert_same_rows(jobs.store_add_feature(spark, archive), expected)


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, game_count in {MARCH: 30, APRIL: 12}.items():
        text = "\n\n".join(
            make_pgn(WhiteElo=1500 + i, Termination="Normal") for i in range(game_count)
        )
        (tmp_path / "landing" / f"{name}.pgn.zst").write_bytes(compress(text, 500))
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path):
    return GameStore(spark, tmp_path / "store")


def fail(*_):
    raise RuntimeError("power cut")


@pytest.mark.parametrize("step", ["write_games", "publish"])
def test_watcher_replays_failed_batch_without_duplicates(
    store, landing, tmp_path, monkeypatch, step
):
    watcher = DumpWatcher(store, landing, tmp_path / "watch")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(GameStore, step, fail)
        watcher.watch()
    watcher.watch()
    audit_df = audit_counts(**store.tables()).select("name", "stored_games", "state")
    assert_same_rows(audit_df, [(MARCH, 30, "ok"), (APRIL, 12, "ok")])
