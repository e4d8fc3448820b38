"""A fitted sentiment classifier.

The model is a standard Spark ML ``PipelineModel`` that stores its own vocabulary and class names, so scoring requires
no labels or shuffles and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.text import tokenize
from moodtide.models.examples import BEHAVIOUR_COLUMNS
from moodtide.operators.ranking import top_n_per_group
from moodtide.sources.tables import check_safe_to_overwrite, reading, require_columns

PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in SENTIMENTS)
MODEL_MARKER = "metadata/{_SUCCESS,_temporary,part-*}"


@dataclass(frozen=True)
class Classifier:
    """Wraps a pipeline that maps ``words`` to a class name in ``predicted``."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        with reading(path):
            return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Save the model with its vocabulary and class names, overwriting any existing model."""
        check_safe_to_overwrite(SparkSession.active(), path, MODEL_MARKER)
        self.pipeline.write().overwrite().save(path)

    @property
    def classes(self) -> list[str]:
        """The class names, ordered by label index."""
        return self._stage(IndexToString).getLabels()

    @property
    def terms(self) -> list[str]:
        """The vocabulary, ordered by feature index."""
        return self._stage(CountVectorizerModel).vocabulary

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The columns required for scoring. Only models that use behaviour features have a SQL stage."""
        uses_behaviour = any(
            isinstance(stage, SQLTransformer) for stage in self.pipeline.stages
        )
        return ("text_clean", *BEHAVIOUR_COLUMNS) if uses_behaviour else ("text_clean",)

    def score(self, df: DataFrame) -> DataFrame:
        """Classify rows that have the ``input_columns``. Out-of-vocabulary terms are ignored.

        Adds the class index ``prediction``, the class name ``predicted``, its ``confidence``, and all class
        probabilities, both as an array (``probability``) and as named columns (``p_positive`` etc.).
        """
        require_columns(df, self.input_columns, name="The table to score")
        scored = self.pipeline.transform(df.withColumn("words", tokenize("text_clean")))
        scored = scored.withColumn("probability", vector_to_array("probability"))
        return scored.select(
            *df.columns,
            "prediction",
            "predicted",
            F.array_max("probability").alias("confidence"),
            "probability",
            *self._probabilities_by_name(),
        )

    def with_names(self, predictions: DataFrame) -> DataFrame:
        """Add ``predicted``, ``p_positive`` etc. to stored rows that have ``prediction`` and ``probability``."""
        predicted = F.get(F.lit(self.classes), F.col("prediction").cast("int"))
        return predictions.select(
            "*", predicted.alias("predicted"), *self._probabilities_by_name()
        )

    def top_terms(self, spark: SparkSession, count: int = 10) -> DataFrame:
        """Return the terms with the largest positive logistic regression ``weight`` for each ``sentiment``."""
        terms, classes = self.terms, self.classes
        weights = self._stage(LogisticRegressionModel).coefficientMatrix.toArray()[
            :, : len(terms)
        ]
        columns = {
            "sentiment": np.repeat(classes, len(terms)),
            "term": terms * len(classes),
            "weight": weights.ravel(),
        }
        positive_weights = spark.createDataFrame(pa.table(columns)).filter(
            F.col("weight") > 0
        )
        ranked = top_n_per_group(
            positive_weights, "sentiment", count, F.desc("weight"), "term"
        )
        return ranked.select("sentiment", "position", "term", "weight")

    def _probabilities_by_name(self) -> list[Column]:
        return [
            F.get("probability", self.classes.index(name)).alias(f"p_{name}")
            for name in SENTIMENTS
        ]

    def _stage[Stage](self, stage_type: type[Stage]) -> Stage:
        for stage in self.pipeline.stages:
            if isinstance(stage, stage_type):
                return stage
        raise InputError(f"This model has no {stage_type.__name__} stage.")


def predict_all(classifiers: Sequence[Classifier], df: DataFrame) -> DataFrame:
    """Add ``predictions``, with one class index per classifier. The classifiers must share all feature stages."""
    *feature_stages, _, _ = classifiers[0].pipeline.stages
    result = PipelineModel(feature_stages).transform(
        df.withColumn("words", tokenize("text_clean"))
    )
    prediction_cols = [f"prediction_{index}" for index in range(len(classifiers))]
    for classifier, name in zip(classifiers, prediction_cols):
        model = classifier.pipeline.stages[-2]
        result = model.transform(
            result,
            {
                model.predictionCol: name,
                model.rawPredictionCol: "",
                model.probabilityCol: "",
            },
        )
    return result.select(*df.columns, F.array(*prediction_cols).alias("predictions"))


def with_label_index(df: DataFrame, classes: list[str]) -> DataFrame:
    """Add ``label``, the index of each row's ``sentiment`` in ``classes``.

    The column metadata lists every class, so Spark ML models also score classes that have no training rows.
    """
    return StringIndexerModel.from_labels(
        classes, inputCol="sentiment", outputCol="label"
    ).transform(df)
