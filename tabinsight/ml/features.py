"""Fitted transformers that encode and scale raw columns into model input and store their state for new data."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.categorical import one_hot_encode
from tabinsight.functions.numeric import literal_doubles
from tabinsight.ml.stages import NARROW_FEATURES, PersistableTransformer, param
from tabinsight.operators.lookup import collect_bounded

MAX_FEATURES = 10_000


def is_encodable(numeric: Sequence[str], logged: Sequence[str]) -> Column:
    """Return whether a row's numeric columns are all finite and its log-transformed columns are greater than -1."""
    finite_checks = [
        F.abs(F.col(name).cast("double")) < float("inf") for name in numeric
    ]
    return reduce(operator.and_, finite_checks + [F.col(name) > -1 for name in logged])


class FeatureEncoder(PersistableTransformer):
    """Adds ``features``: the numeric columns, optionally as ``ln(1 + x)``, followed by one-hot encoded categories."""

    numeric = param("numeric", "the numeric or boolean columns, in feature order")
    logged = param("logged", "those of them that are skewed and enter as ln(1 + x)")
    categories = param(
        "categories", "pairs of a text column and its values, in feature order"
    )

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        logged: Sequence[str],
        categorical: Sequence[str],
    ) -> FeatureEncoder:
        """Fit an encoder with one indicator per distinct value of each categorical column, in code point order."""
        values_df = (
            df.select(*categorical)
            .unpivot([], list(categorical), "column", "value")
            .dropna()
            .distinct()
        )
        category_rows = collect_bounded(
            values_df, MAX_FEATURES, "categories to one-hot encode"
        )
        categories = [
            [name, sorted(row.value for row in category_rows if row.column == name)]
            for name in categorical
        ]
        return cls(numeric=list(numeric), logged=list(logged), categories=categories)

    @property
    def feature_names(self) -> list[str]:
        """The numeric column names, followed by ``<column>_<value>`` for each indicator."""
        return self["numeric"] + [
            f"{name}_{value}" for name, values in self["categories"] for value in values
        ]

    def number(self, name: str) -> Column:
        """Return the feature expression for a numeric column."""
        return F.log1p(name) if name in self["logged"] else F.col(name).cast("double")

    def flags(self, name: str) -> list[Column]:
        """Return the one-hot indicators for a categorical column."""
        return one_hot_encode(name, dict(self["categories"])[name])

    def align(self, df: DataFrame, names: Column, raw_values: Column) -> DataFrame:
        """Build ``features`` from parallel arrays of feature names and raw values, and add a ``valid`` flag.

        Duplicate names use the last value, missing features default to 0, and unknown names are
        ignored. If a selected value cannot be encoded, the row is marked invalid and its features are null.
        """

        def encode_feature(name: Column) -> Column:
            position = F.array_position("_names", name).cast("int")
            raw_value = F.when(position > 0, F.get("_amounts", position - 1)).otherwise(
                0.0
            )
            return F.when(name.isin(self["logged"]), F.log1p(raw_value)).otherwise(
                raw_value
            )

        reversed_df = df.withColumns(
            {"_names": F.reverse(names), "_amounts": F.reverse(raw_values)}
        )
        aligned_df = reversed_df.withColumn(
            "features", F.transform(F.lit(self.feature_names), encode_feature)
        )
        # log1p returns null for values <= -1, and Spark orders NaN above infinity.
        is_valid = F.coalesce(
            F.forall("features", lambda value: F.abs(value) < float("inf")),
            F.lit(False),
        )
        validated_df = aligned_df.withColumn("valid", is_valid)
        return validated_df.withColumn(
            "features", F.when(F.col("valid"), F.col("features"))
        ).drop("_names", "_amounts")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_features = list(map(self.number, self["numeric"]))
        if len(self.feature_names) <= NARROW_FEATURES:
            one_hot_arrays = [
                _one_hot_by_lookup(name, values)
                for name, values in self["categories"]
                if values
            ]
            return dataset.withColumn(
                "features", F.concat(F.array(*numeric_features), *one_hot_arrays)
            )
        indicators = [
            indicator
            for name, _ in self["categories"]
            for indicator in self.flags(name)
        ]
        return dataset.withColumn("features", F.array(*numeric_features, *indicators))


def _one_hot_by_lookup(name: str, values: Sequence[str]) -> Column:
    """One-hot encode a column with a constant lookup table, which generates far less code than per-value comparisons."""
    lookup_table = F.array(*map(literal_doubles, np.eye(len(values) + 1)[:, 1:]))
    position = F.array_position(F.lit(list(values)), F.col(name)).cast("int")
    return F.get(lookup_table, F.coalesce(position, F.lit(0)))


class Standardizer(PersistableTransformer):
    """Standardises each element of ``features`` as ``(x - mean) / scale``.

    The scale is the population standard deviation, or 1 for a constant feature. MLlib's scaler uses the
    sample standard deviation instead, and zeroes features that were constant in training.
    """

    means = param("means", "the mean of each feature")
    scales = param("scales", "the scale of each feature")

    @classmethod
    def learn(cls, df: DataFrame) -> Standardizer:
        """Fit a transformer that scales the features of ``df`` to zero mean and unit variance."""
        if df.isEmpty():
            return cls(means=[], scales=[])
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            array_to_vector("features")
        )
        row_count, *stats = df.agg(summary).first()[0]
        means, variances, mins, maxs = (vector.toArray() for vector in stats)
        scales = np.sqrt(variances * (row_count - 1) / row_count) * (mins < maxs)
        return cls(
            means=np.where(scales > 0, means, mins).tolist(),
            scales=np.where(scales > 0, scales, 1.0).tolist(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self["means"]:
            return dataset
        if len(self["means"]) <= NARROW_FEATURES:
            feature_stats = enumerate(zip(self["means"], self["scales"]))
            elements_sql = ", ".join(
                f"(features[{i}] - double('{mean}')) / double('{scale}')"
                for i, (mean, scale) in feature_stats
            )
            # The lambda predicate lets Spark split the arithmetic into small methods. Whole-stage codegen would
            # otherwise produce a single method that is too large for the JVM to compile.
            scaled = F.expr(
                f"if(exists(features, entry -> true), array({elements_sql}), features)"
            )
            return dataset.withColumn("features", scaled)
        means = literal_doubles(self["means"])
        scales = literal_doubles(self["scales"])
        return dataset.withColumn(
            "features", F.transform("features", lambda x, i: (x - means[i]) / scales[i])
        )
