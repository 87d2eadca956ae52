"""Fitted classifiers: scoring, feature importances and persistence."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from staygrid.models.transformers import PositiveProbabilityExtractor
from staygrid.session import coalesce_to_core_count
from staygrid.storage.location import Location
from staygrid.storage.tables import Version, latest_version, commit_version


class Classifier(ABC):
    kind: ClassVar[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `features` array column with `score`, the positive class probability."""
        features_df = df.withColumn("features", array_to_vector("features"))
        scored_df = PipelineModel(self.stages()).transform(features_df)
        return scored_df.select(*df.drop("features").columns, "score")

    def save(self, model_dir: Location) -> None:
        commit_version(
            model_dir, lambda data_dir: {"model": self.kind, **self._write(data_dir)}
        )

    @abstractmethod
    def stages(self) -> list[Transformer]:
        """Return the Spark ML stages that compute `score` from a `features` vector column."""

    @abstractmethod
    def importances(self, n_inputs: int) -> list[float]:
        """Return the importance of each input feature."""

    @abstractmethod
    def _write(self, data_dir: Location) -> dict:
        """Write any model files and return additional metadata to store with the version."""

    @classmethod
    @abstractmethod
    def read(cls, version: Version) -> "Classifier":
        """Load a model written by `save`."""


@dataclass(frozen=True)
class ConstantModel(Classifier):
    """Constant-probability fallback for training data with fewer than two classes."""

    kind = "constant"
    probability: float

    @classmethod
    def of(cls, class_counts: np.ndarray) -> "ConstantModel":
        """Create a model that predicts the only observed label, or 0.5 for an empty training set."""
        return cls(float(class_counts[1] > 0) if class_counts.any() else 0.5)

    def stages(self) -> list[Transformer]:
        return [
            SQLTransformer(
                statement=f"SELECT *, {self.probability}D AS score FROM __THIS__"
            )
        ]

    def importances(self, n_inputs: int) -> list[float]:
        return [0.0] * n_inputs

    def _write(self, data_dir: Location) -> dict:
        return {"probability": self.probability}

    @classmethod
    def read(cls, version: Version) -> "ConstantModel":
        return cls(version.record["probability"])


@dataclass(frozen=True)
class _Learnt(Classifier):
    spark_type: ClassVar[type]
    fitted: LogisticRegressionModel | RandomForestClassificationModel

    def __post_init__(self):
        # Clear the training summary, or its session is serialised into every scoring task. That
        # fails once the session has observed any metrics, which every extraction does.
        self.fitted._java_obj.setSummary(
            SparkSession.active()._jvm.scala.Option.empty()
        )

    def stages(self) -> list[Transformer]:
        return [self.fitted, PositiveProbabilityExtractor()]

    def _write(self, data_dir: Location) -> dict:
        self.fitted.save(data_dir.path)
        return {}

    @classmethod
    def read(cls, version: Version) -> "_Learnt":
        return cls(cls.spark_type.load(version.files.path))


class LogisticModel(_Learnt):
    kind, spark_type = "logistic_regression", LogisticRegressionModel

    @property
    def coefficients(self) -> np.ndarray:
        return self.fitted.coefficients.toArray()

    @property
    def intercept(self) -> float:
        return self.fitted.intercept

    def importances(self, n_inputs: int) -> list[float]:
        """Return the absolute value of each input feature's coefficient."""
        return abs(self.coefficients).reshape(n_inputs).tolist()


class ForestModel(_Learnt):
    kind, spark_type = "forest", RandomForestClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Score with a capped task count, since each task takes seconds to deserialise the trees."""
        return coalesce_to_core_count(super().score(df))

    def importances(self, n_inputs: int) -> list[float]:
        """Return each input feature's normalised impurity decrease."""
        return self.fitted.featureImportances.toArray().reshape(n_inputs).tolist()


def load_model(model_dir: Location) -> Classifier:
    version = latest_version(model_dir)
    if version is None:
        raise FileNotFoundError(
            f"No model in {model_dir.path}; fit the baselines first"
        )
    model_classes = {
        cls.kind: cls for cls in (ConstantModel, LogisticModel, ForestModel)
    }
    if version.record["model"] not in model_classes:
        raise ValueError(
            f"The model in {model_dir.path} has an unknown format; fit it again"
        )
    return model_classes[version.record["model"]].read(version)
