"""Perfume price prediction using only ingredient and allergen features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    SQLTransformer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.ml.embeddings import DIMENSIONS, embed_sentences, learn_embeddings
from tabinsight.ml.features import MAX_FEATURES
from tabinsight.operators.lookup import collect_bounded
from tabinsight.plans.perfume.catalogue import explode_ingredients
from tabinsight.runtime import checkpoint
from tabinsight.sources.versions import VersionedFolder

# Ingredients that appear in fewer products than this are mostly typos.
MIN_PRODUCTS = 5

# Ridge penalty expressed as an equivalent number of products, so regularisation weakens as the catalogue grows.
_RIDGE_PRODUCTS = 50


class PriceBundle(NamedTuple):
    """A price model bundled with the allergen list and embeddings it was trained with."""

    terms: DataFrame
    embeddings: DataFrame
    model: PipelineModel

    def save(self, folder: str) -> str:
        """Atomically replace the bundle in the folder and return the new version."""
        writers = [
            self.terms.write.parquet,
            self.embeddings.write.parquet,
            self.model.save,
        ]
        return VersionedFolder(self.terms.sparkSession, folder).publish(
            dict(zip(self._fields, writers))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceBundle:
        """Load the latest fully written bundle."""
        terms_path, embeddings_path, model_path = map(
            VersionedFolder(spark, folder).parts().get, cls._fields
        )
        return cls(
            spark.read.parquet(terms_path),
            spark.read.parquet(embeddings_path),
            PipelineModel.load(model_path),
        )


def embed_ingredients(products: DataFrame) -> DataFrame:
    """Return an ``embedding`` and ``products`` count per common ``ingredient``, treating each list as a sentence."""
    embeddings = learn_embeddings(
        checkpoint(_get_ingredient_occurrences(products)), MIN_PRODUCTS
    )
    return embeddings.toDF("ingredient", "products", "embedding")


def with_composition_embedding(products: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ``composition``: the mean embedding of a product's ingredients, or zeros if none is in the vocabulary."""
    mean_embeddings = embed_sentences(
        _get_ingredient_occurrences(products),
        embeddings.withColumnRenamed("ingredient", "word"),
    )
    composition = array_to_vector(
        F.coalesce("composition", F.array_repeat(F.lit(0.0), DIMENSIONS))
    )
    return products.join(
        mean_embeddings.toDF("url", "composition"), "url", "left"
    ).withColumn("composition", composition)


def fit_price_model(train_df: DataFrame) -> PipelineModel:
    """Fit a model that adds ``predicted_price`` from ``composition`` and ``allergens``.

    Uses ridge regression on log ``price``, so that a few luxury outliers do not inflate every prediction and no
    prediction is negative. Each allergen seen in training gets a binary indicator feature. If the training set is
    empty, the model always predicts 0.
    """
    product_count = train_df.count()
    if not product_count:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS predicted_price FROM __THIS__")]
        )
    allergen_rows = collect_bounded(
        train_df.select(F.explode("allergens")).distinct(), MAX_FEATURES, "allergens"
    )
    # MLlib requires a non-empty vocabulary.
    vocabulary = sorted(row[0] for row in allergen_rows) or [""]
    stages = [
        VectorSizeHint(inputCol="composition", size=DIMENSIONS),
        CountVectorizerModel.from_vocabulary(
            vocabulary, "allergens", "allergen_flags", binary=True
        ),
        VectorAssembler(
            inputCols=["composition", "allergen_flags"], outputCol="features"
        ),
        LinearRegression(regParam=_RIDGE_PRODUCTS / product_count),
        SQLTransformer(
            statement="SELECT *, exp(prediction) AS predicted_price FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("label", F.log("price")))


def _get_ingredient_occurrences(products: DataFrame) -> DataFrame:
    return (
        explode_ingredients(products)
        .select("url", "ingredient")
        .toDF("sentence", "word")
    )
