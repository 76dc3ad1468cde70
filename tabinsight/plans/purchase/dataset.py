"""Feature preparation for raw sessions and scoring requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.ml.features import FeatureEncoder, Standardizer, is_encodable
from tabinsight.ml.training import MAX_TREE_ROWS, TrainingSet
from tabinsight.operators.density import density_curve
from tabinsight.operators.reshape import unpivot_numeric
from tabinsight.operators.sampling import (
    dealt_folds,
    random_folds,
    filter_split,
    train_test_split,
)
from tabinsight.operators.smote import oversample
from tabinsight.plans.sessions.columns import DURATIONS, MEASURES
from tabinsight.runtime import checkpoint

# Model input features. The four technical codes are excluded because they are weak predictors of purchase intent.
NUMERIC_FEATURES = (*MEASURES, "weekend")
SKEWED_FEATURES = (*DURATIONS, "page_values")
CATEGORICAL_FEATURES = ("month_name", "visitor_type")
# The cardinality of the visitor_id cookie is too high for dense encoding.
SPARSE_FEATURES = (*CATEGORICAL_FEATURES, "visitor_id")
# The features whose training and test distributions are compared.
MONITORED_FEATURES = (
    "product_related_duration",
    "page_values",
    "bounce_rates",
    "exit_rates",
)

TEST_SHARE = Fraction(1, 5)


@dataclass(frozen=True)
class PurchaseData:
    """Immutable session dataset. Each preprocessing step returns a new instance, so the order of steps is explicit."""

    rows: DataFrame
    key: Sequence[str]
    encoder: FeatureEncoder
    scaler: Standardizer | None = None

    @classmethod
    def encode(cls, sessions: DataFrame) -> PurchaseData:
        """Encode the complete sessions into a ``label`` and unscaled ``features``."""
        complete_sessions = filter_complete_sessions(sessions)
        encoder = FeatureEncoder.learn(
            complete_sessions, NUMERIC_FEATURES, SKEWED_FEATURES, CATEGORICAL_FEATURES
        )
        return cls(encoder.transform(complete_sessions), ("session_id",), encoder)

    @classmethod
    def encode_watched(cls, sessions: DataFrame) -> PurchaseData:
        """Encode only the monitored features of the complete sessions, which is all that ``split_densities`` needs."""
        encoder = FeatureEncoder(
            numeric=list(MONITORED_FEATURES),
            logged=list(SKEWED_FEATURES),
            categories=[],
        )
        return cls(
            encoder.transform(filter_complete_sessions(sessions)),
            ("session_id",),
            encoder,
        )

    @property
    def train(self) -> DataFrame:
        """The training split, or all rows if the dataset has not been split."""
        return (
            filter_split(self.rows, "train")
            if "split" in self.rows.columns
            else self.rows
        )

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return filter_split(self.rows, "test")

    def split(self) -> PurchaseData:
        """Apply an 80/20 train/test split, stratified by label."""
        return replace(
            self,
            rows=train_test_split(self.rows, self.key, TEST_SHARE, stratify="label"),
        )

    def balanced(self) -> PurchaseData:
        """Oversample the minority class of the training split with SMOTE. Test rows are not resampled."""
        balanced_df = oversample(self.train, "session_id").drop("neighbour_id", "gap")
        if "split" in self.rows.columns:
            balanced_df = balanced_df.withColumn("split", F.lit("train"))
            balanced_df = balanced_df.union(
                self.test.withColumn("copy_no", F.lit(0)).select(*balanced_df.columns)
            )
        return replace(
            self, rows=checkpoint(balanced_df), key=("session_id", "copy_no")
        )

    def scaled(self) -> PurchaseData:
        """Standardise all rows using the means and standard deviations of the training split."""
        scaler = Standardizer.learn(self.train)
        return replace(self, rows=scaler.transform(self.rows), scaler=scaler)

    def training_set(
        self,
        num_folds: int | None = None,
        dealt: bool = False,
        max_tree_rows: int = MAX_TREE_ROWS,
    ) -> TrainingSet:
        """Build the training set, optionally with stratified folds assigned randomly, or round-robin if ``dealt``."""
        train_df = self.train.select(*self.key, "label", "features")
        if num_folds:
            train_df = (dealt_folds if dealt else random_folds)(
                train_df, self.key, num_folds, stratify="label"
            )
        return TrainingSet.of(train_df, self.key, max_tree_rows)

    def split_densities(self) -> DataFrame:
        """Compute density curves of the monitored features per split, to check that the test set is representative."""
        feature_names = self.encoder.feature_names
        monitored_df = self.rows.select(
            "split",
            *[
                F.get("features", feature_names.index(f)).alias(f)
                for f in MONITORED_FEATURES
            ],
        )
        unpivoted_df = unpivot_numeric(
            monitored_df, MONITORED_FEATURES, ["split"], "feature"
        )
        return density_curve(unpivoted_df, "value", ["feature", "split"])


def filter_complete_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null outcome and valid values for all numeric features, and add the outcome as ``label``."""
    complete_sessions = sessions.filter(
        F.isnotnull("revenue") & is_encodable(NUMERIC_FEATURES, SKEWED_FEATURES)
    )
    return complete_sessions.withColumn("label", F.col("revenue").cast("int"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request. Retries are exact duplicates and are deduplicated map-side before the shuffle."""
    return requests.select("request_id", "features").dropDuplicates(["request_id"])


def align_requests(
    requests: DataFrame, encoder: FeatureEncoder, scaler: Standardizer
) -> DataFrame:
    """Return each request with a ``valid`` flag and its ``features`` aligned and scaled to match the model input."""
    aligned = encoder.align(
        requests, F.col("features.feature"), F.col("features.amount")
    )
    return scaler.transform(aligned).select("request_id", "valid", "features")
