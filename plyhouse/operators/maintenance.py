"""Store maintenance: delete individual games, normalize opening names and repair audit failures.

Parquet files are immutable, so each operation reads only the columns needed to identify the affected datasets
and rewrites only those datasets. Every operation is safe to rerun after an interruption.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    expr,
    regexp_replace,
    struct,
    trim,
)

from plyhouse.operators.ingest import reload_datasets
from plyhouse.operators.inventory import audit_counts
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import literal_table, materialize
from plyhouse.sources.landing import LandingFolder
from plyhouse.sources.store import GameStore

# A game is invalid if all its values are null or any value is out of range. Individual nulls are allowed.
IS_INVALID_GAME = """coalesce(result, white_elo, black_elo, eco, time_control) IS NULL AND opening IS NULL
    OR result NOT BETWEEN 0 AND 2 OR eco NOT BETWEEN 0 AND 499 OR time_control < 0
    OR white_elo NOT BETWEEN 1 AND 4000 OR black_elo NOT BETWEEN 1 AND 4000"""

# Matches the rows of ``opening_spellings`` that need normalizing.
IS_SPELLING_VARIANT = "opening <> standard"


class RepairAction(StrEnum):
    """The action ``repair`` took for a dataset that failed the audit."""

    RELOADED = "reloaded"
    RECOUNTED = "recounted"
    DELETED = "deleted"
    LEFT = "left"


def count_games(store: GameStore, condition: Column | str) -> dict[int, int]:
    """Count matching games by dataset id, omitting ids with none. The condition is pushed down to the Parquet scan."""
    return dict(store.games().filter(condition).groupBy("dataset_id").count().collect())


def delete_games(store: GameStore, condition: Column | str) -> dict[int, int]:
    """Delete games matching a condition, without shuffling game rows, and return the deleted counts by dataset id.

    The condition must be deterministic. As in SQL, rows where it is null are retained. Recorded counts are reduced
    by the number deleted, floored at zero, so the audit still reports any existing mismatch or incomplete ingest.
    Counts are written last, so an interruption may leave an audit mismatch, which ``repair`` resolves.
    Reloading a dataset restores its deleted games.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    deleted_counts = count_games(store, condition)
    store.rewrite_games(
        deleted_counts, lambda games: games.filter(~condition.eqNullSafe(True))
    )
    datasets_to_update = (
        row
        for row in store.catalog()
        if row.id in deleted_counts and row.game_count is not None
    )
    store.record_counts(
        {
            row.id: max(row.game_count - deleted_counts[row.id], 0)
            for row in datasets_to_update
        }
    )
    return deleted_counts


def opening_spellings(games: DataFrame) -> DataFrame:
    """Return each distinct non-null ``opening`` with its ``games`` count and ``standard`` spelling.

    Name matching ignores case, Unicode form, and leading, trailing or repeated whitespace, but is accent-sensitive.
    The standard spelling is the one with the most games, with ties broken by code point order.
    """
    spelling_counts = (
        games.filter("opening IS NOT NULL")
        .groupBy("opening")
        .agg(count("*").alias("games"))
    )
    normalized_name = trim(regexp_replace("opening", r"[ \t\r\n\xa0]+", " "))
    # Collated comparison is slow, so apply it only after aggregating games by name.
    spelling_counts = spelling_counts.withColumn(
        "name", collate(normalized_name, "UNICODE_CI")
    )
    standard_spellings = spelling_counts.groupBy("name").agg(
        expr("min_by(opening, struct(-games, opening)) AS standard")
    )
    return spelling_counts.join(standard_spellings, "name").drop("name")


def normalize_opening_names(store: GameStore) -> DataFrame:
    """Rewrite opening names to their standard spelling and return the ``opening_spellings`` rows that were replaced.

    All other values and counts are unchanged. Spark broadcasts the spelling lookup if it is small enough;
    otherwise hot join keys are salted to mitigate skew.
    """
    spellings = materialize(opening_spellings(store.games()))
    variants = materialize(spellings.filter(IS_SPELLING_VARIANT))
    dataset_openings = store.games().select("dataset_id", "opening").distinct()
    affected_datasets = (
        dataset_openings.join(variants, "opening", "semi")
        .select("dataset_id")
        .distinct()
    )
    hot_keys = HotKeys.among(spellings, "opening", "games")

    def apply_standard_spellings(games: DataFrame) -> DataFrame:
        keyed_games = games.filter("opening IS NOT NULL").select(
            "opening", struct("*").alias("game")
        )
        joined = hot_keys.join(keyed_games, spellings.drop("games"), "opening", "left")
        updated_game = col("game").withField("opening", coalesce("standard", "opening"))
        return (
            joined.select(updated_game.alias("game"))
            .select("game.*")
            .union(games.filter("opening IS NULL"))
        )

    store.rewrite_games(
        [dataset_id for (dataset_id,) in affected_datasets.collect()],
        apply_standard_spellings,
    )
    return variants


def repair(
    store: GameStore, landing: LandingFolder, accept_losses: bool = False
) -> DataFrame:
    """Reload each dataset that fails the audit and has a valid dump. Datasets that pass are never modified.

    Remaining failures are skipped unless ``accept_losses`` is set. In that case, incomplete ingests are deleted so
    they can be retried, orphaned games are deleted, and mismatched counts are set to the number of stored games.
    A dataset that is only missing its ingest timestamp is left unchanged.

    Returns the audit failures as ``dataset_id``, ``name``, ``game_count``, ``stored_games`` and ``state``, with
    the action taken in ``remedy``. Reloaded datasets are assigned new ids.
    """
    audit = (
        audit_counts(**store.tables(), features=store.features)
        .filter("state <> 'ok'")
        .drop("empty_games")
    )
    failures = audit.collect()
    reloaded = reload_datasets(store, landing, [failure.name for failure in failures])

    def get_action(failure: Row) -> RepairAction:
        if failure.name in reloaded:
            return RepairAction.RELOADED
        if not accept_losses or failure.game_count == failure.stored_games:
            return RepairAction.LEFT
        return (
            RepairAction.DELETED
            if failure.game_count is None
            else RepairAction.RECOUNTED
        )

    if accept_losses:
        store.delete(
            [
                failure.name
                for failure in failures
                if get_action(failure) is RepairAction.DELETED
            ]
        )
        store.delete_orphans()
        store.record_counts(
            {
                row.dataset_id: row.stored_games
                for row in failures
                if get_action(row) is RepairAction.RECOUNTED
            }
        )
    rows = ((*failure, str(get_action(failure))) for failure in failures)
    return literal_table(store.spark, rows, f"{audit.schema.toDDL()}, remedy string")
