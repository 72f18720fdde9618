"""Inventory of the landing folder and the store. ``files`` is a file listing with ``file_name`` and ``size_bytes``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    regexp_extract,
    row_number,
    when,
    zeroifnull,
)

from plyhouse.features import STANDARD_FEATURES, Features
from plyhouse.functions.measures import exact_ratio
from plyhouse.runtime import literal_table
from plyhouse.sources.landing import (
    DUMP_SUFFIX,
    MONTH_PATTERN,
    MONTHLY_PREFIX,
    shift_month,
)
from plyhouse.sources.store import GameStore


def extract_month(
    name: Column, prefix: str = MONTHLY_PREFIX, suffix: str = ""
) -> Column:
    """Extract YYYY-MM from a name consisting of exactly the prefix, a valid month and the suffix; otherwise null."""
    pattern = rf"\A{re.escape(prefix)}({MONTH_PATTERN}){re.escape(suffix)}\z"
    return nullif(regexp_extract(name, pattern, 1), lit(""))


def list_dumps(files: DataFrame, prefix: str = MONTHLY_PREFIX) -> DataFrame:
    """List the monthly dumps and incomplete downloads, classified by file name only."""
    file_name = col("file_name")
    kinds = array(
        when(file_name.startswith(prefix) & file_name.endswith(DUMP_SUFFIX), "dump"),
        when(
            file_name.contains("downloading_") & file_name.contains(".tmp"),
            "incomplete",
        ),
    )
    size_gib = exact_ratio(col("size_bytes"), lit(1 << 30), 10, 2)
    return files.select(
        file_name,
        explode(array_compact(kinds)).alias("kind"),
        "size_bytes",
        size_gib.alias("size_gib"),
    )


def get_latest_dump(
    files: DataFrame,
    as_of: str,
    lookback_months: int = 999,
    prefix: str = MONTHLY_PREFIX,
) -> DataFrame:
    """Return the latest dump in the ``lookback_months`` months up to and including ``as_of`` (at most one row)."""
    with_month = files.select(
        "file_name",
        extract_month(col("file_name"), prefix, DUMP_SUFFIX).alias("month"),
        "size_bytes",
    )
    return (
        with_month.filter(
            col("month").between(shift_month(as_of, 1 - lookback_months), as_of)
        )
        .orderBy(desc("month"))
        .limit(1)
    )


def check_ingest(
    files: DataFrame, datasets: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Report whether each requested dataset can be ingested and, if not, why."""
    requested = literal_table(
        files.sparkSession, ((name,) for name in dict.fromkeys(names)), "dataset string"
    )
    joined = requested.join(
        files, concat("dataset", lit(DUMP_SUFFIX)) == col("file_name"), "left"
    ).join(datasets.select("name").distinct(), col("dataset") == col("name"), "left")
    verdict_sql = "CASE WHEN file_name IS NULL THEN 'not_found' WHEN name IS NULL THEN 'ok' ELSE 'already_ingested' END"
    return joined.selectExpr(
        "dataset", f"{verdict_sql} AS verdict", "name IS NOT NULL AS registered"
    )


def list_datasets(datasets: DataFrame) -> DataFrame:
    """List datasets by name descending, with the total recorded game count. A null count or timestamp shows as corrupted.

    An unpartitioned window is safe because the table has only one row per dump file.
    """
    name_window = Window.orderBy(desc("name"))
    unbounded_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return datasets.select(
        "name",
        row_number().over(name_window).alias("position"),
        F.expr("coalesce(string(game_count) || ' games', 'corrupted') AS count_text"),
        F.expr("coalesce(left(string(ingested_at), 16), 'corrupted') AS time_text"),
        F.sum(zeroifnull("game_count")).over(unbounded_window).alias("total_games"),
    )


def dataset_status(store: GameStore, name: str) -> DataFrame:
    """Return a one-row snapshot of a dataset's registration, its recorded and stored counts, and the store total."""
    dataset = store.find(name)
    status = store.games().agg(
        lit(dataset is not None).alias("registered"),
        lit(dataset and dataset.game_count).cast("bigint").alias("game_count"),
        count_if(col("dataset_id") == (dataset and dataset.id)).alias("stored_games"),
        count("*").alias("store_total"),
    )
    return literal_table(store.spark, status.collect(), status.schema)


def dataset_totals(
    datasets: DataFrame, games: DataFrame, orphans: bool = False, **aggregates: Column
) -> DataFrame:
    """Add ``stored_games`` and the named game aggregates to each dataset row, using 0 for datasets with no games.

    If ``orphans`` is set, also include dataset ids that appear only in ``games``.
    """
    aggregates = {"stored_games": count("*"), **aggregates}
    totals = games.groupBy("dataset_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = datasets.withColumnRenamed("id", "dataset_id").join(
        totals, "dataset_id", "full" if orphans else "left"
    )
    return joined.fillna(0, list(aggregates))


def audit_counts(
    datasets: DataFrame, games: DataFrame, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Compare each dataset's recorded count with the number of games stored under its id."""
    is_empty = F.expr(
        " AND ".join(f"`{feature.column}` IS NULL" for feature in features)
    )
    state_sql = """CASE WHEN name IS NULL THEN 'orphaned'
        WHEN game_count IS NULL OR ingested_at IS NULL THEN 'corrupted'
        WHEN game_count <> stored_games THEN 'mismatch' ELSE 'ok' END AS state"""
    totals = dataset_totals(
        datasets, games, orphans=True, empty_games=count_if(is_empty)
    )
    return totals.selectExpr(
        "dataset_id", "name", "game_count", "stored_games", "empty_games", state_sql
    )
