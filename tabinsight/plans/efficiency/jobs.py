"""The site-design job: label the sessions, fit a three-class model and evaluate it on the test set."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.ml.logistic import fit_multinomial
from tabinsight.ml.training import TrainingSet
from tabinsight.operators.correlation import correlation_matrix
from tabinsight.operators.metrics import classification_report, confusion_matrix
from tabinsight.operators.profile import table_profile
from tabinsight.operators.sampling import filter_split, train_test_split
from tabinsight.plans.efficiency.labels import (
    CATEGORIES,
    TIME_SHARE_COLUMNS,
    categories_by_visitor_type,
    label_sessions,
)
from tabinsight.plans.sessions.columns import PAGE_COUNTS
from tabinsight.sources.sinks import OutputFolder

TEST_SHARE = Fraction(3, 10)


def assess_design(sessions: DataFrame, output: OutputFolder) -> DataFrame:
    """Predict each session's category from its time shares, write the reports, and return the predictions.

    Sessions with null time shares are included in the split but get no prediction. The category is derived from
    one of the shares (target leakage), so only separating the two efficient classes is a meaningful test.
    """
    labelled_df = train_test_split(label_sessions(sessions), ["session_id"], TEST_SHARE)
    has_shares = F.isnotnull("prop_product")
    features_df = labelled_df.withColumns(
        {
            "label": F.col("session_category"),
            "features": F.array(*[F.zeroifnull(share) for share in TIME_SHARE_COLUMNS]),
        }
    )
    model = fit_multinomial(
        TrainingSet.of(
            filter_split(features_df, "train").filter(has_shares), ["session_id"]
        ),
        CATEGORIES,
    )
    scored_df = model.transform(features_df).select(
        "session_id",
        "session_category",
        "split",
        *[
            F.when(has_shares, F.col("probabilities")[category]).alias(f"p{category}")
            for category in CATEGORIES
        ],
        F.when(has_shares, F.col("prediction")).alias("predicted"),
    )
    predictions_df = output.write_table("predictions", scored_df)

    metric_args = (
        filter_split(predictions_df, "test"),
        "session_category",
        "predicted",
    )
    output.write_tables(
        {
            "missing_shares": partial(
                table_profile,
                filter_split(labelled_df, "train").select(*TIME_SHARE_COLUMNS),
            ),
            "classification_report": partial(classification_report, *metric_args),
            "confusion_matrix": partial(confusion_matrix, *metric_args, CATEGORIES),
            "categories": partial(categories_by_visitor_type, labelled_df),
            "page_count_correlations": partial(
                correlation_matrix, sessions, PAGE_COUNTS
            ),
        }
    )
    return predictions_df
