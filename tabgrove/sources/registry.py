"""A registry of published models."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from tabgrove.sources.versions import Version, VersionedFolder


class ModelRegistry:
    """Versioned models stored under `path`. The latest version is the current model.

    Publishing is atomic, so a scorer can safely poll for a new model at any time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)

    def publish(self, model: Transformer, name: str) -> Version:
        """Save `model`, including any encoding stages, as the new current model."""
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
        with self.folder.commit(name) as version:
            pipeline.save(f"{version.path}/model")
        return version

    def current(self) -> Version | None:
        """Return the current model's version, if any. Its `tag` is the published model name."""
        return self.folder.latest()

    def load(self, version: Version | None = None) -> PipelineModel:
        """Load the model at `version`, defaulting to the current model."""
        version = version or self.current()
        if version is None:
            raise LookupError(f"No model has been published in {self.folder.path}.")
        return PipelineModel.load(f"{version.path}/model")
