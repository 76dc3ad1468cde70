"""Fuzzy name matching by edit distance, using symmetric deletion to avoid a cross join.

Two names within k edits share a variant formed by deleting at most k characters from each, which serves as a
blocking key. The number of distinct names per variant is bounded by name length and alphabet, not by table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint, get_shuffle_partitions

# Deletion variants are built from a prefix of the name to limit their number. Matching names still share a variant,
# but so do all longer names with the same prefix.
_MAX_KEY_CHARS = 64


def find_fuzzy_matches(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Pair each distinct ``(scope, name)`` with every ``other`` name in the same scope within ``max_edits`` edits.

    Self-matches are included. ``slips`` is the Levenshtein distance.
    """
    num_partitions = get_shuffle_partitions(names_df.sparkSession)
    distinct_df = (
        names_df.select("scope", "name")
        .dropna()
        .repartition(num_partitions, "scope", "name")
        .distinct()
    )
    indexed_df = checkpoint(
        distinct_df.withColumn("own", F.monotonically_increasing_id())
    )

    # Delete characters from left to right so that each combination of positions is generated only once.
    variants_df = indexed_df.withColumns(
        {"rest": F.substring("name", 1, _MAX_KEY_CHARS), "at": F.lit(1)}
    )
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "at", F.explode(F.sequence("at", F.length("rest") + 1))
        )
        variants_df = variants_df.withColumn(
            "rest", F.overlay("rest", F.lit(""), "at", 1)
        )
    keys_df = variants_df.select(F.xxhash64("scope", "rest").alias("key"), "own")
    # Most variants belong to one name and similar names share many, so drop singleton and duplicate blocks.
    blocks_df = (
        keys_df.repartition(num_partitions, "key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("own")).alias("owners"))
    )
    distinct_blocks_df = (
        blocks_df.filter(F.array_size("owners") > 1).select("owners").distinct()
    )
    pairs_df = distinct_blocks_df.withColumn("own", F.explode("owners")).select(
        "own", F.explode("owners").alias("partner")
    )

    name_lookup = LookupTable(
        indexed_df.select("own", "name").toDF("partner", "other"), ["partner"]
    )
    candidates_df = name_lookup.attach(
        indexed_df.join(pairs_df.filter("own != partner").distinct(), "own"),
        hot_keys=False,
    )
    scored_df = candidates_df.select(
        "scope",
        "name",
        "other",
        F.levenshtein("name", "other", max_edits).alias("slips"),
    )
    return scored_df.filter("slips >= 0").union(
        indexed_df.select("scope", "name", "name", F.lit(0))
    )
