"""Pipeline stage persistence in Spark ML's layout, and a versioned model registry."""

from __future__ import annotations

import io
import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.param import Params
from pyspark.ml.pipeline import PipelineModelWriter, PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from plyhouse.errors import ModelError
from plyhouse.sources.filesystem import Folder, escape_glob


class PersistableStage(MLReadable, MLWritable):
    """A stage that is saved as its params and, if it has a ``data_schema``, a small Parquet table."""

    data_schema: str | None = None

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def export_data(self) -> pa.Table:
        raise NotImplementedError

    def import_data(self, df: DataFrame) -> None:
        raise NotImplementedError


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        if self._stage.data_schema:
            pq.write_table(
                self._stage.export_data(), buffer := io.BytesIO(), use_dictionary=False
            )
            Folder(self.sparkSession, path).write(
                "data/part-00000.parquet", buffer.getvalue()
            )
        params = {
            param.name: value for param, value in self._stage.extractParamMap().items()
        }
        _write_metadata(self.sparkSession, path, self._stage, params)


class PipelineWriter(PipelineModelWriter):
    """Writes a fitted pipeline's metadata after its stages, so that a partial save never appears complete."""

    def saveImpl(self, path: str) -> None:
        stages = self.instance.stages
        for index, stage in enumerate(stages):
            stage_path = PipelineSharedReadWrite.getStagePath(
                stage.uid, index, len(stages), f"{path}/stages"
            )
            stage.write().session(self.sparkSession).save(stage_path)
        params = {"stageUids": [stage.uid for stage in stages], "language": "Python"}
        _write_metadata(self.sparkSession, path, self.instance, params)


def _write_metadata(
    spark: SparkSession, path: str, instance: Params, params: dict
) -> None:
    """Write the one-line metadata JSON directly, avoiding the Python task per core that Spark's default writer runs."""
    metadata = {
        "class": f"{type(instance).__module__}.{type(instance).__name__}",
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": instance.uid,
        "paramMap": params,
        "defaultParamMap": {},
    }
    Folder(spark, path).write("metadata/part-00000", json.dumps(metadata).encode())


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> PersistableStage:
        stage = super().load(path)
        if stage.data_schema:
            stage.import_data(
                self.sparkSession.read.schema(stage.data_schema).parquet(f"{path}/data")
            )
        return stage


class ModelFolder:
    """Stores model versions as numbered subfolders of ``root``, each of which Spark ML can load independently.

    The highest version is current. Overwriting in place would leave no model during a save or after a failed one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def version(self) -> int:
        """Return the latest version number, or 0 if no model has been saved."""
        return max(
            (int(name) for name in self._root.subfolders() if name.isdecimal()),
            default=0,
        )

    def current_path(self) -> str:
        """Return the path of the latest model version."""
        if not (version := self.version()):
            raise ModelError(
                f"No model has been saved in {self._root.path}; train one first."
            )
        return f"{self._root.path}/{version}"

    def save(self, model: MLWritable, **attachments: bytes) -> str:
        """Atomically publish ``model`` and its small attachment files as a new version, and return its path."""
        with self._root.new_subfolder(str(self.version() + 1)) as path:
            model.write().session(self._spark).save(path)
            for name, content in attachments.items():
                Folder(self._spark, path).write(f"attachments/{name}", content)
        return self.current_path()

    def load[T: MLReadable](self, model_class: type[T]) -> T:
        """Load the current model using only its saved files."""
        return (
            model_class.read()
            .session(self._spark)
            .load(escape_glob(self.current_path()))
        )

    def attachment(self, name: str) -> bytes:
        """Read an attachment saved with the current model."""
        return Folder(self._spark, self.current_path()).read(f"attachments/{name}")
