"""Binary class balancing by interpolating between nearest neighbours (SMOTE; Chawla et al. 2002).

Input rows must have a unique integer key, a ``label`` of 0 or 1, and ``features`` as an array of doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_uniform
from tabinsight.operators.neighbours import APPROXIMATE, nearest_neighbours
from tabinsight.operators.sampling import exact_sample_condition
from tabinsight.runtime import checkpoint

NEIGHBOURS = 5
# Batch size: a source row that needs more copies than this is spread across multiple tasks.
LOT_COPIES = 1_000


def minority_neighbours(rows: DataFrame, key: str, reach: float) -> DataFrame:
    """Return each minority row's nearest neighbours within the minority class."""
    minority_label, _, _ = _get_class_imbalance(rows)
    return nearest_neighbours(
        rows.filter(F.col("label") == minority_label),
        key,
        "features",
        NEIGHBOURS,
        reach,
    )


def oversample(
    rows: DataFrame, key: str, reach: float = APPROXIMATE, seed: int = SEED
) -> DataFrame:
    """Return the original rows with ``copy_no`` 0, plus enough synthetic rows to balance the classes.

    A synthetic row keeps its source row's key, has a 1-based ``copy_no``, and is interpolated towards
    ``neighbour_id`` by the fraction ``gap``. Copies are spread evenly across source rows, with the remainder
    assigned at random, one per row. A minority class with fewer than two rows is not oversampled.
    """
    original_df = rows.select(
        key,
        F.lit(0).alias("copy_no"),
        "label",
        F.lit(None).cast("bigint").alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"),
        "features",
    )
    label, minority_count, deficit = _get_class_imbalance(rows)
    if minority_count < 2 or deficit == 0:
        return original_df

    minority_df = checkpoint(
        rows.filter(F.col("label") == label).select(key, "features")
    )
    base_copies, remainder = divmod(deficit, minority_count)
    has_extra = exact_sample_condition(
        minority_df, [key], lambda sizes: {None: remainder}, purpose="source", seed=seed
    )
    source_df = _with_neighbours(minority_df, key, reach).withColumn(
        "copies", base_copies + has_extra.cast("int")
    )
    copies_df = _explode_copies(
        source_df.filter(F.col("copies") > 0), key, most=base_copies + 1
    )

    neighbour_index = F.floor(
        random_uniform("neighbour", seed, key, "copy_no") * F.size("neighbours")
    ).cast("int")
    synthetic_df = copies_df.withColumns(
        {
            "other": F.get("neighbours", neighbour_index),
            "gap": random_uniform("gap", seed, key, "copy_no"),
        }
    )
    interpolated = F.zip_with(
        "features", "other.features", lambda x, y: x + F.col("gap") * (y - x)
    )
    return original_df.union(
        synthetic_df.select(
            key, "copy_no", F.lit(label), "other.neighbour_id", "gap", interpolated
        )
    )


def _get_class_imbalance(rows: DataFrame) -> tuple[int, int, int]:
    """Return the minority label (1 on a tie), its row count and the number of rows needed to balance the classes."""
    negatives, positives = rows.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    return (
        int(positives <= negatives),
        min(negatives, positives),
        abs(negatives - positives),
    )


def _with_neighbours(minority_df: DataFrame, key: str, reach: float) -> DataFrame:
    """Add a ``neighbours`` array with the ids and features of each row's neighbours, nearest first."""
    pairs_df = nearest_neighbours(minority_df, key, "features", NEIGHBOURS, reach)
    # Duplicate vectors all share the same few neighbours. At distance 0, join on the row's own key to avoid skew.
    join_key = F.when(F.col("distance") > 0, F.col("neighbour_id")).otherwise(
        F.col(key)
    )
    joined_df = pairs_df.withColumn("owner", join_key).join(
        minority_df.withColumnRenamed(key, "owner"), "owner"
    )
    neighbours = F.sort_array(
        F.collect_list(F.struct("neighbour_rank", "neighbour_id", "features"))
    )
    return minority_df.join(
        joined_df.groupBy(key).agg(neighbours.alias("neighbours")), key
    )


def _explode_copies(source_df: DataFrame, key: str, most: int) -> DataFrame:
    """Explode each source row into one row per ``copy_no``, from 1 to ``copies``."""
    batches_df = source_df.withColumn(
        "lot", F.explode(F.sequence(F.lit(1), "copies", F.lit(LOT_COPIES)))
    )
    if most > LOT_COPIES:
        batches_df = batches_df.repartition(
            batches_df.sparkSession.sparkContext.defaultParallelism, key, "lot"
        )
    batch_end = F.least("copies", F.col("lot") + (LOT_COPIES - 1))
    return batches_df.withColumn("copy_no", F.explode(F.sequence("lot", batch_end)))
