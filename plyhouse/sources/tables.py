"""External Parquet tables in the Spark catalog that are updated one partition at a time.

Rows are written to a staging folder by dynamic partition overwrite, where they can be validated, and whole partitions
are then published to the table. Dropped or replaced partitions are archived intact outside the table's folder, so that
folder always matches the catalog: plain Parquet readers see the same rows as SQL, and an application without a
persistent metastore can recover the table from its folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from plyhouse.errors import TableError
from plyhouse.runtime import literal_table
from plyhouse.sources.filesystem import Folder, escape_glob

# Folder name suffixes for archived partitions. A replaced partition must have a replacement in the table.
_DROPPED, _REPLACED = "-dropped", "-replaced"


class Database:
    """The catalog database for the tables under ``root``. By default, ``name`` is derived from the root path."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark, self.root = spark, Folder(spark, root)
        self.name = (
            name or f"store_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a plain name for a database.")

    def create(self) -> None:
        """Create the database if missing. It has its own location, so dropping it does not delete the tables' files."""
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :path"
        self.spark.sql(statement, args={"path": f"{self.root.path}/database"})


class PartitionedTable:
    """A table in a subfolder of the database root, partitioned by the integer column ``key`` of its ``schema``."""

    def __init__(self, database: Database, table: str, schema: str, key: str):
        self.spark = database.spark
        self.name = f"`{database.name}`.`{table}`"
        self.key = key
        self._declared = StructType.fromDDL(schema)
        self._root, self._folder = database.root, Folder(
            self.spark, f"{database.root.path}/{table}"
        )
        self._retired = Folder(self.spark, f"{database.root.path}/retired/{table}")

    def create(self) -> None:
        """Register the table, add missing declared columns and sync its partitions. Stored rows are not modified.

        Partitions that were archived by an interrupted swap and never replaced are restored first.
        """
        self._undo_broken_swaps()
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
        else:
            self._folder.create()
            layout = f"USING parquet PARTITIONED BY ({self.key}) LOCATION :path"
            statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema(self.keys()).toDDL()}) {layout}"
            self.spark.sql(statement, args={"path": self._folder.path})
        self._add_columns(self._declared)
        catalog_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if catalog_partitions != {self.partition(key) for key in self.keys()}:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def read(self) -> DataFrame:
        """Return the declared columns. The result reflects the table's contents at evaluation time."""
        # Filtering on the partition key makes Spark compute partition sizes, so it can choose a broadcast join.
        return (
            self.spark.table(self.name)
            .filter(f"{self.key} IS NOT NULL")
            .select(self._declared.names)
        )

    def partition(self, key: int) -> str:
        """Return the ``column=value`` partition name used in both SQL and folder paths."""
        return f"{self.key}={key:d}"

    def keys(self, folder: Folder | None = None) -> list[int]:
        """Return the sorted partition keys of the table, or of ``folder`` if given."""
        split_names = (
            name.partition("=") for name in (folder or self._folder).subfolders()
        )
        return sorted(
            int(value) for column, _, value in split_names if column == self.key
        )

    def retired_keys(self) -> list[int]:
        """Return the keys of dropped or replaced partitions."""
        return self.keys(self._retired)

    def retired_folders(self) -> list[str]:
        """Return the archive paths of dropped or replaced partitions. Queries never read them."""
        return [
            f"{self._retired.path}/{self.partition(key)}" for key in self.retired_keys()
        ]

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Yield a temporary staging area. Unpublished data is discarded on exit."""
        with self._root.temporary_subfolder() as folder:
            yield StagingArea(self, Folder(self.spark, f"{folder}/rows"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. A failed write leaves the table unchanged."""
        with self.staging() as staging:
            staging.write(df)
            self.publish(staging, self.keys(staging.folder))

    def rewrite(
        self, keys: Iterable[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions with ``transform``, dropping any that end up empty.

        ``transform`` receives every stored column, declared or not. No other partition is read or written, and a
        failed write leaves the data unchanged.
        """
        if not (keys := set(keys) & set(self.keys())):
            return
        self._add_columns(self._stored_schema(keys))
        with self.staging() as staging:
            staging.write(
                transform(
                    self.spark.table(self.name).filter(col(self.key).isin(sorted(keys)))
                )
            )
            staged_keys = set(self.keys(staging.folder))
            if extra_keys := staged_keys - keys:
                raise TableError(
                    f"A rewrite of {self.name} would replace {self.partition(min(extra_keys))} unread."
                )
            self.publish(staging, sorted(staged_keys))
        self.drop(keys - staged_keys)

    def publish(self, staging: StagingArea, keys: Iterable[int]) -> None:
        """Move staged partitions into the table, replacing existing partitions with the same keys."""
        keys, existing_keys = list(keys), set(self.keys())
        for key in keys:
            if key in existing_keys:
                self._retire(key, _REPLACED)
            staging.folder.move(self.partition(key), self._folder, self.partition(key))
        self._add_partitions(keys)

    def drop(self, keys: Iterable[int]) -> None:
        """Drop and archive partitions without reading them. Unknown keys are ignored."""
        if keys := sorted(set(keys) & set(self.keys())):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(self._specifications(keys))}"
            )
        for key in keys:
            self._retire(key, _DROPPED)

    def _undo_broken_swaps(self) -> None:
        for key in set(self.retired_keys()) - set(self.keys()):
            archive_folder = self._shelf(key)
            if (latest := max(archive_folder.subfolders(), default="")).endswith(
                _REPLACED
            ):
                archive_folder.move(latest, self._folder, self.partition(key))

    def _add_partitions(self, keys: list[int]) -> None:
        if keys:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(self._specifications(keys))}"
            )
            self.spark.catalog.refreshTable(self.name)

    def _specifications(self, keys: Iterable[int]) -> list[str]:
        return [f"PARTITION ({self.partition(key)})" for key in keys]

    def _shelf(self, key: int) -> Folder:
        return Folder(self.spark, f"{self._retired.path}/{self.partition(key)}")

    def _retire(self, key: int, suffix: str) -> None:
        archive_folder = self._shelf(key)
        archive_folder.create()
        self._folder.move(
            self.partition(key),
            archive_folder,
            f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}{suffix}",
        )

    def _check_location(self) -> None:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        if (details.get("Type"), details.get("Location")) != (
            "EXTERNAL",
            self._folder.path,
        ):
            raise TableError(
                f"{self.name} exists, but is not the external table in {self._folder.path}."
            )
        self.spark.catalog.refreshTable(self.name)

    def _stored_schema(self, keys: Iterable[int]) -> StructType:
        """Return the partitions' merged schema. Each comes from a single write, so one file per partition suffices."""
        files = []
        for key in keys:
            folder = Folder(self.spark, f"{self._folder.path}/{self.partition(key)}")
            if name := next(
                (name for name in folder.file_sizes() if name.endswith(".parquet")),
                None,
            ):
                files.append(escape_glob(f"{folder.path}/{name}"))
        if not files:
            return self._declared
        return StructType(
            [
                *self.spark.read.parquet(*files, mergeSchema=True).schema,
                self._declared[self.key],
            ]
        )

    def _add_columns(self, schema: StructType) -> None:
        table_types = {
            field.name: field.dataType for field in self.spark.table(self.name).schema
        }
        existing_fields = (field for field in schema if field.name in table_types)
        if mismatched := [
            field.name
            for field in existing_fields
            if table_types[field.name] != field.dataType
        ]:
            raise TableError(
                f"{self.name} stores {', '.join(mismatched)} with another type than is declared."
            )
        if new_fields := [field for field in schema if field.name not in table_types]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )


class StagingArea:
    """Staged partitions that use a table's layout but are not visible to its readers."""

    def __init__(self, table: PartitionedTable, folder: Folder):
        self._table, self.folder = table, folder
        self._schema = table.spark.table(table.name).schema

    def write(self, df: DataFrame) -> None:
        """Overwrite the staged partitions present in ``df``, filling missing table columns with nulls."""
        input_columns = set(df.columns)
        columns = (
            (col(field.name) if field.name in input_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._schema
        )
        writer = (
            df.select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(self._table.key).parquet(self.folder.path)

    def read(self) -> DataFrame:
        """Return all staged rows."""
        return self._table.spark.read.schema(self._schema).parquet(
            escape_glob(self.folder.path)
        )


class DatasetTable:
    """A table with a ``dataset`` column whose rows are replaced or dropped per dataset.

    The table is created, or recovered from its folder, on initialisation. Dataset names can contain characters that
    are invalid in folder names, so the partition key is a 63-bit hash of the name.
    """

    _KEY = "shiftrightunsigned(xxhash64(dataset), 1) AS dataset_key"

    def __init__(self, database: Database, table: str, schema: str):
        self._table = PartitionedTable(
            database, table, f"{schema}, dataset_key bigint", "dataset_key"
        )
        self.name = self._table.name
        database.create()
        self._table.create()

    def read(self) -> DataFrame:
        """Return all rows. The result reflects the table's contents at evaluation time."""
        return self._table.read().drop("dataset_key")

    def replace(self, df: DataFrame, datasets: Iterable[str] = ()) -> None:
        """Overwrite the datasets in ``df`` and drop any others in ``datasets``. A failed write changes nothing."""
        with self._table.staging() as staging:
            staging.write(
                df.selectExpr("*", self._KEY).hint("rebalance", "dataset_key")
            )
            staged_keys = self._table.keys(staging.folder)
            self._table.drop(self._keys(datasets) - set(staged_keys))
            self._table.publish(staging, staged_keys)

    def drop(self, datasets: Iterable[str]) -> None:
        """Drop datasets without reading their rows. Unknown names are ignored."""
        self._table.drop(self._keys(datasets))

    def _keys(self, datasets: Iterable[str]) -> set[int]:
        names_df = literal_table(self._table.spark, zip(datasets), "dataset string")
        return {key for (key,) in names_df.selectExpr(self._KEY).collect()}
