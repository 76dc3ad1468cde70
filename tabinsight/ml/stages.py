"""Pipeline stages that give MLlib classifiers a common input and output schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import literal_doubles

VECTOR_COL = "feature_vector"
PROBABILITY_THRESHOLD = 0.5
# Unroll expressions for up to this many features to benefit from codegen. Spark interprets higher-order functions.
NARROW_FEATURES = 40


def param(name: str, doc: str) -> Param:
    """Declare a pipeline stage parameter."""
    return Param(Params._dummy(), name, doc)


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that stores all its state in params, so it can be saved and loaded with a pipeline."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class ArrayToVector(PersistableTransformer):
    """Adds a column with the ``features`` array converted to an MLlib vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(VECTOR_COL, array_to_vector("features"))


class ProbabilityScorer(PersistableTransformer):
    """Replaces MLlib's class probability vector with ``score`` and ``prediction``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_column = get_probability_column_params()["probabilityCol"]
        return with_score(
            dataset, vector_to_array(probability_column)[1], PROBABILITY_THRESHOLD
        ).drop(VECTOR_COL, probability_column)


class LinearScorer(PersistableTransformer):
    """Scores rows by a weighted sum of their features."""

    weights = param("weights", "the weight of each feature")
    intercept = param("intercept", "the constant term")
    log_odds = param(
        "log_odds",
        "whether the sum is log odds, to be scored as a probability, or a margin",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if len(self["weights"]) <= NARROW_FEATURES:
            terms = [
                f"features[{i}] * {weight!r}D"
                for i, weight in enumerate(self["weights"])
            ]
            raw_score = F.expr(" + ".join([f"{self['intercept']!r}D", *terms]))
        else:
            terms = F.zip_with(
                "features",
                literal_doubles(self["weights"]),
                lambda value, weight: value * weight,
            )
            raw_score = F.aggregate(
                terms, F.lit(self["intercept"]), lambda acc, term: acc + term
            )
        if self["log_odds"]:
            return with_score(
                dataset, 1 / (1 + F.exp(-raw_score)), PROBABILITY_THRESHOLD
            )
        return with_score(dataset, raw_score, 0.0)


class ConstantScorer(PersistableTransformer):
    """Assigns a constant score and prediction. Used when the training data has only one class."""

    score = param("score", "the score of every row")
    prediction = param("prediction", "the prediction for every row")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {"score": F.lit(self["score"]), "prediction": F.lit(self["prediction"])}
        )


def with_score(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and a binary ``prediction`` that is 1 when the score is strictly above the threshold."""
    return df.withColumn("score", score).withColumn(
        "prediction", (F.col("score") > threshold).cast("int")
    )


def with_model_scores(
    df: DataFrame, models: Mapping[str, PipelineModel], name: str
) -> DataFrame:
    """Apply all models in a single pass and add an array of ``(model, score, prediction)`` structs."""
    result_columns = [f"_scored_{i}" for i in range(len(models))]
    # A model may scale the features, so save the originals and restore them for the next model.
    df = df.withColumn("_given", F.col("features"))
    for result_column, (model_name, model) in zip(result_columns, models.items()):
        result = F.struct(F.lit(model_name).alias("model"), "score", "prediction")
        df = (
            model.transform(df)
            .withColumn("features", F.col("_given"))
            .select(*df.columns, result.alias(result_column))
        )
    return df.withColumn(name, F.array(*result_columns)).drop(*result_columns, "_given")


def get_probability_column_params() -> dict[str, str]:
    """Return the column params that make an MLlib classifier output only class probabilities."""
    return {
        "featuresCol": VECTOR_COL,
        "probabilityCol": "class_probabilities",
        "rawPredictionCol": "",
        "predictionCol": "",
    }


def build_probability_model(model: Transformer) -> PipelineModel:
    """Wrap a fitted MLlib model in a pipeline whose score is the probability of class 1."""
    return PipelineModel([ArrayToVector(), model, ProbabilityScorer()])
