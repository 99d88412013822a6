"""Expose a learner's settings as Spark ML params, so callers and hyperparameter searches can set them by name."""

from dataclasses import asdict, fields
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol


class Learner(Estimator, HasLabelCol, HasFeaturesCol):
    """An estimator with `labelCol`, `featuresCol`, and a param for each field of its `settings_type`.

    This makes it compatible with `ParamGridBuilder`, `CrossValidator` and `fit(df, {learner.seed: 7})`.
    """

    settings_type: ClassVar[type]

    def __init_subclass__(cls):
        super().__init_subclass__()
        for field in fields(cls.settings_type):
            setattr(
                cls,
                field.name,
                Param(Params._dummy(), field.name, f"see {cls.settings_type.__name__}"),
            )

    def __init__(self, settings: Any, label_col: str, features_col: str):
        super().__init__()
        self.setParams(**asdict(settings), labelCol=label_col, featuresCol=features_col)

    def setParams(self, **values: Any) -> Self:
        """Set params by name. An unknown name raises an error."""
        return self._set(**values)

    @property
    def settings(self) -> Any:
        """A `settings_type` instance built from the current param values."""
        return self.settings_type(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(self.settings_type)
            }
        )
