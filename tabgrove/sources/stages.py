"""Spark ML persistence for fitted stages, standalone or inside a `PipelineModel`."""

from typing import Self

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession


class TablePersistenceMixin(MLWritable, MLReadable):
    """Adds `save` and `load` to a stage whose state is a settings dict and one DataFrame."""

    def _saved_state(self, spark: SparkSession) -> tuple[dict, DataFrame]:
        """Return the settings, which must be JSON-serializable, and the DataFrame to persist."""
        raise NotImplementedError

    @classmethod
    def _from_saved_state(cls, settings: dict, df: DataFrame) -> Self:
        """Rebuild a stage from the output of `_saved_state`."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: TablePersistenceMixin):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        settings, df = self.stage._saved_state(spark)
        DefaultParamsWriter.saveMetadata(
            self.stage, path, spark, {"settings": settings}
        )
        df.write.parquet(f"{path}/data")


class _StageReader(MLReader):
    def __init__(self, stage_type: type[TablePersistenceMixin]):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> TablePersistenceMixin:
        spark = self.sparkSession
        settings = DefaultParamsReader.loadMetadata(path, spark)["settings"]
        return self.stage_type._from_saved_state(
            settings, spark.read.parquet(f"{path}/data")
        )
