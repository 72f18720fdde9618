"""The game store: the ``games`` and ``datasets`` catalog tables, each with one partition per dump.

Any SQL session can query them by name. Loading, replacing or deleting a dataset never touches another's files.
Transactions cannot span both tables, so writes are ordered instead: register the dataset, write its games, then
record its count. Deletes drop the games before the dataset row. Any interrupted operation is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyhouse.features import STANDARD_FEATURES, Features
from plyhouse.runtime import literal_table
from plyhouse.sources.archive import SCHEMAS, games_schema
from plyhouse.sources.tables import Database, PartitionedTable, StagingArea


class Dataset(NamedTuple):
    """A row of ``datasets``. ``game_count`` is null from registration until all its games are stored."""

    id: int
    name: str
    ingested_at: datetime | None
    game_count: int | None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def collect_datasets(datasets_df: DataFrame) -> list[Dataset]:
    """Collect dataset rows sorted by ID. There is only one row per dump file, regardless of the number of games."""
    return sorted(
        (Dataset(*row) for row in datasets_df.select(*Dataset._fields).collect()),
        key=lambda row: row.id,
    )


class GameStore:
    """Manage both tables under ``root``, creating or recovering them on first use. Supports one writer at a time.

    Games are keyed by ``dataset_id, id``, and ``features`` defines their other columns. The tables belong to
    ``database``, whose default name is derived from the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        features: Features = STANDARD_FEATURES,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.features = tuple(features)
        self._database = Database(spark, root, database)
        self.database = self._database.name
        self._games = PartitionedTable(
            self._database, "games", games_schema(features), "dataset_id"
        )
        self._datasets = PartitionedTable(
            self._database, "datasets", SCHEMAS["datasets"], "id"
        )
        self._is_open, self._names = False, {}

    @property
    def table_names(self) -> dict[str, str]:
        """The catalog names of both tables, usable from any session."""
        return {"datasets": self._datasets.name, "games": self._games.name}

    def create(self) -> None:
        """Create missing tables and add newly declared columns without modifying existing rows.

        Call this again to pick up changes from another application, unless both share a metastore.
        """
        self._database.create()
        self._datasets.create()
        self._games.create()
        self._is_open, self._names = True, {}

    def restore(self, datasets_df: DataFrame, games_df: DataFrame) -> None:
        """Restore exported tables into an empty store. Orphaned games with no dataset row are preserved."""
        self._open()
        if self._datasets.keys() or self._games.keys():
            raise ValueError(f"{self.root} holds a store already.")
        self._write_datasets(collect_datasets(datasets_df))
        self.write_games(games_df)

    def games(self) -> DataFrame:
        """Return all games stored at the time the DataFrame is evaluated."""
        self._open()
        return self._games.read()

    def datasets(self) -> DataFrame:
        """Return all datasets registered at the time the DataFrame is evaluated."""
        self._open()
        return self._datasets.read()

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by the names used in reports."""
        return {"datasets": self.datasets(), "games": self.games()}

    def stored_ids(self) -> list[int]:
        """Return the dataset IDs that have games. Filter on them to isolate a multi-pass job from later ingests."""
        self._open()
        return self._games.keys()

    def catalog(self) -> list[Dataset]:
        """Return the registered datasets as a list."""
        return collect_datasets(self.datasets())

    def names(self) -> set[str]:
        """Return the names of the registered datasets."""
        return set(self._names_by_id().values())

    def find(self, name: str) -> Dataset | None:
        """Return the dataset with this exact name, or None if it is not registered."""
        dataset_ids = [
            dataset_id
            for dataset_id, dataset_name in self._names_by_id().items()
            if dataset_name == name
        ]
        return self._rows_of(dataset_ids)[0] if dataset_ids else None

    def new_datasets(self, names: Iterable[str]) -> list[Dataset]:
        """Build dataset rows with previously unused IDs, the current timestamp and no count. Nothing is written."""
        used_ids = (
            key
            for table in (self._games, self._datasets)
            for key in table.keys() + table.retired_keys()
        )
        next_id = max([0, *used_ids]) + 1
        return [
            Dataset(dataset_id, name, utc_now(), None)
            for dataset_id, name in enumerate(names, next_id)
        ]

    def register(self, names: Iterable[str]) -> list[Dataset]:
        """Register and return new datasets, skipping names that are already registered."""
        existing_names = self.names()
        new_rows = self.new_datasets(
            name for name in dict.fromkeys(names) if name not in existing_names
        )
        self._write_datasets(new_rows)
        return new_rows

    def staging(self) -> AbstractContextManager[StagingArea]:
        """Return a staging area that hides games from readers until their dumps have been validated."""
        self._open()
        return self._games.staging()

    def write_games(
        self, games_df: DataFrame, staging: StagingArea | None = None
    ) -> None:
        """Overwrite the partitions in ``games_df``, either in the table or in ``staging``. A failed write adds no rows.

        Encoding shrinks a game about 100x, so rows are rebalanced to avoid small files.
        Rebalancing also spreads a large dataset across many write tasks.
        """
        write = staging.write if staging else self._games.overwrite
        with self._changing():
            write(games_df.hint("rebalance", "dataset_id"))

    def rewrite_games(
        self, dataset_ids: Iterable[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite these datasets' games, including all columns, using ``transform``. Recorded counts are unchanged.

        The rewrite is atomic per dataset: if interrupted, each has either all its old games or all its new ones.
        """
        with self._changing():
            self._games.rewrite(dataset_ids, transform)

    def record_counts(self, counts: Mapping[int, int]) -> None:
        """Update game counts by dataset ID. Unregistered IDs are ignored."""
        if counts:
            self._write_datasets(
                [
                    row._replace(game_count=counts[row.id])
                    for row in self._rows_of(list(counts))
                ]
            )

    def publish(self, datasets: Collection[Dataset], staging: StagingArea) -> None:
        """Publish the staged games of datasets with a nonzero count, then record all the counts.

        An unregistered dataset replaces any existing dataset with the same name, which is deleted first.
        """
        registered_ids = set(self._datasets.keys())
        if replacements := [
            dataset for dataset in datasets if dataset.id not in registered_ids
        ]:
            self.delete([dataset.name for dataset in replacements])
            self._write_datasets(
                [dataset._replace(game_count=None) for dataset in replacements]
            )
        with self._changing():
            self._games.publish(
                staging, (dataset.id for dataset in datasets if dataset.game_count)
            )
        self._write_datasets(datasets)

    def delete(self, names: Collection[str]) -> list[str]:
        """Drop the datasets' games without scanning them, then their dataset rows. Return the deleted names."""
        to_delete = {
            dataset_id: name
            for dataset_id, name in self._names_by_id().items()
            if name in names
        }
        for table in (self._games, self._datasets):
            table.drop(to_delete)
        return sorted(to_delete.values())

    def delete_orphans(self) -> None:
        """Drop game partitions that have no matching dataset row, without scanning them."""
        self._open()
        self._games.drop(set(self._games.keys()) - set(self._datasets.keys()))

    def delete_all(self) -> None:
        """Drop all games and then all datasets, preserving both table schemas."""
        self._open()
        for table in (self._games, self._datasets):
            table.drop(table.keys())

    def obsolete_folders(self) -> list[str]:
        """Return the folders holding dropped and replaced partitions. The store never reads or deletes them."""
        return self._games.retired_folders() + self._datasets.retired_folders()

    def _open(self) -> None:
        if not self._is_open:
            self.create()

    @contextmanager
    def _changing(self) -> Iterator[None]:
        """Wrap a write so that, if it fails, the tables are recovered from their folders on next use."""
        self._open()
        try:
            yield
        except BaseException:
            self._is_open = False
            raise

    def _rows_of(self, dataset_ids: list[int]) -> list[Dataset]:
        return collect_datasets(self.datasets().filter(col("id").isin(dataset_ids)))

    def _names_by_id(self) -> dict[int, str]:
        """Return dataset names by ID. An ID's name never changes, so only uncached rows are read."""
        self._open()
        dataset_ids = self._datasets.keys()
        if uncached_ids := [
            dataset_id for dataset_id in dataset_ids if dataset_id not in self._names
        ]:
            self._names |= {row.id: row.name for row in self._rows_of(uncached_ids)}
        return {dataset_id: self._names[dataset_id] for dataset_id in dataset_ids}

    def _write_datasets(self, rows: Collection[Dataset]) -> None:
        if not rows:
            return
        with self._changing():
            self._datasets.overwrite(
                literal_table(self.spark, rows, SCHEMAS["datasets"])
            )
        self._names |= {row.id: row.name for row in rows}
