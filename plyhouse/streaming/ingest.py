"""Watch the landing folder and ingest each new monthly dump exactly once."""

from __future__ import annotations

from collections.abc import Collection
from threading import Lock

from pyspark.sql import DataFrame

from plyhouse.operators.ingest import ingest_datasets
from plyhouse.sources.filesystem import Folder
from plyhouse.sources.landing import DUMP_SUFFIX, LandingFolder
from plyhouse.sources.store import GameStore
from plyhouse.streaming.job import StreamingJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class DumpWatcher(StreamingJob):
    """Streams only the names of new dumps and passes each micro-batch to the regular parallel ingestion."""

    def __init__(self, store: GameStore, landing: LandingFolder, root: str):
        super().__init__(store.spark, root)
        self.store = store
        self.landing = landing
        self._claims = Folder(store.spark, f"{self.root}/claims")
        self._writing = Lock()

    def watch(self, interval: str | None = None, poll_seconds: int = 60) -> None:
        """Ingest the available dumps or, given a trigger ``interval`` such as ``"1 minute"``, run until stopped.

        Spark's file source skips zero-byte files, so those are detected by polling the folder listing.
        """
        query = self.start(self.arrivals(), interval)
        terminated = False
        try:
            while not terminated:
                terminated = query.awaitTermination(poll_seconds)
                self._ingest(
                    [
                        name
                        for name, dump in self.landing.monthly_dumps().items()
                        if not dump.size
                    ]
                )
        finally:
            query.stop()

    def arrivals(self) -> DataFrame:
        """Return a stream of new monthly dump file names. Partial downloads do not match the name pattern."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        # By default Spark skips files over a week older than the newest, and downloads often keep their original mtime.
        reader = reader.option("maxFileAge", "36500d")
        dumps_df = reader.load(
            self.landing.path, pathGlobFilter=f"{self.landing.prefix}*{DUMP_SUFFIX}"
        )
        return dumps_df.selectExpr("substring_index(path, '/', -1) AS file_name")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the dumps listed in the micro-batch."""
        self._ingest(
            sorted(
                row.file_name.removesuffix(DUMP_SUFFIX) for row in batch_df.collect()
            )
        )

    def _ingest(self, names: Collection[str]) -> None:
        """Ingest the datasets, first deleting any left incomplete by an interrupted run of this job.

        A claim marker is written before a dataset is registered, to tell this job's incomplete datasets from others'.
        """
        if not names:
            return
        with self._writing:
            claimed = self._claims.file_sizes().keys() & set(names)
            self.store.delete(
                [
                    row.name
                    for row in map(self.store.find, claimed)
                    if row and row.game_count is None
                ]
            )
            for name in set(names) - self.store.names() - claimed:
                self._claims.write(name, b"")
            ingest_datasets(self.store, self.landing, names)
