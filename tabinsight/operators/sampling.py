"""Deterministic exact-size sampling, train/test splits and cross-validation folds.

A sample consists of the rows with the lowest seeded key hashes. A few counting passes find the
cutoff hash, after which membership is a per-row comparison. Rows are never sorted or shuffled,
so a heavily skewed class adds no extra cost.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_bits
from tabinsight.operators.lookup import collect_bounded
from tabinsight.operators.ordering import number_rows
from tabinsight.operators.reshape import drop_missing_keys

MAX_STRATA = 256
# The bucket containing the cutoff is collected and searched once it has at most this many rows.
BUCKET_ROWS = 5_000

_BITS_PER_PASS = 10


def exact_sample_condition(
    frame: DataFrame,
    key: Sequence[str],
    get_quotas: Callable[[dict], Mapping],
    stratify: str | None = None,
    purpose: str = "draw",
    seed: int = SEED,
) -> Column:
    """Return a predicate that selects an exact-size random sample from each stratum.

    ``key`` must uniquely identify a row. ``get_quotas`` maps stratum sizes to sample sizes. Without
    ``stratify``, all rows form a single stratum keyed by None.
    """
    row_hash = random_bits(purpose, seed, *key)
    stratum_col = F.col(stratify) if stratify else F.lit(None)
    hashed_df = frame.select(
        stratum_col.alias("_stratum"), row_hash.alias("_bits"), *key
    )

    shift = 64 - _BITS_PER_PASS
    buckets = _bucket_counts(hashed_df, shift)
    sizes = {stratum: sum(counts.values()) for stratum, counts in buckets.items()}
    ranks = {stratum: quota for stratum, quota in get_quotas(sizes).items() if quota}
    if not ranks:
        return F.lit(False)
    while True:
        in_cutoff_bucket = F.lit(False)
        max_bucket_size = 0
        for stratum in ranks:
            bucket, ranks[stratum] = _locate_rank(buckets[stratum], ranks[stratum])
            in_cutoff_bucket |= F.col("_stratum").eqNullSafe(stratum) & (
                F.shiftright("_bits", shift) == bucket
            )
            max_bucket_size = max(max_bucket_size, buckets[stratum][bucket])
        if max_bucket_size <= BUCKET_ROWS or shift < _BITS_PER_PASS:
            break
        shift -= _BITS_PER_PASS
        buckets = _bucket_counts(hashed_df.filter(in_cutoff_bucket), shift)

    candidates = collect_bounded(
        hashed_df.filter(in_cutoff_bucket),
        BUCKET_ROWS * len(ranks),
        "rows with one key",
    )
    is_sampled = F.lit(False)
    for stratum, rank in ranks.items():
        cutoff = sorted(row[1:] for row in candidates if row[0] == stratum)[rank - 1]
        is_sampled |= stratum_col.eqNullSafe(stratum) & _lexicographic_leq(
            [row_hash, *map(F.col, key)], cutoff
        )
    return is_sampled


def train_test_split(
    frame: DataFrame,
    key: Sequence[str],
    test_fraction: Fraction,
    stratify: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``ceil(n * test_fraction)`` random rows and 'train' for the rest.

    With ``stratify``, test rows are allocated to each class proportionally, to within one row.
    """

    def get_test_quotas(sizes: dict) -> dict:
        return apportion(math.ceil(sum(sizes.values()) * test_fraction), sizes)

    is_test = exact_sample_condition(
        frame, key, get_test_quotas, stratify, "split", seed
    )
    return frame.withColumn("split", F.when(is_test, "test").otherwise("train"))


def filter_split(frame: DataFrame, split: str) -> DataFrame:
    """Return the 'train' or 'test' rows of a DataFrame with a ``split`` column."""
    return frame.filter(F.col("split") == split)


def apportion(total: int, sizes: Mapping) -> dict:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    row_count = sum(sizes.values())
    quotas = {stratum: total * size // row_count for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(total * sizes[stratum] % row_count), repr(stratum)),
    )
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def contiguous_folds(
    frame: DataFrame,
    order: Sequence[Column | str],
    folds: int,
    stratify: str | None = None,
) -> DataFrame:
    """Add 0-based ``position`` and ``fold``, splitting the ordered rows, or each class, into equal contiguous folds.

    If the rows do not divide evenly, the first folds get one extra row each.
    """
    numbered_df = number_rows(
        frame, order, [stratify] if stratify else [], "position", size="_size"
    )
    base_size = f"(_size div {folds})"
    remainder = f"(_size % {folds})"
    # The first term applies to the folds with an extra row, and the second to the remaining folds.
    fold = F.expr(
        f"greatest(position div ({base_size} + 1), (position - {remainder}) div nullif({base_size}, 0))"
    )
    return numbered_df.withColumn("fold", fold.cast("int")).drop("_size")


def random_folds(
    frame: DataFrame,
    key: Sequence[str],
    folds: int,
    stratify: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column as in ``contiguous_folds``, but with the rows in a seeded random order.

    The first k folds form an exact-size sample, so no row is sorted, shuffled or persisted. ``key`` must be unique.
    """

    def count_rows_before(fold: int, sizes: dict) -> dict:
        return {
            stratum: fold * (size // folds) + min(fold, size % folds)
            for stratum, size in sizes.items()
        }

    valid_df = drop_missing_keys(frame, [stratify] if stratify else [])
    prefix_conditions = [
        exact_sample_condition(
            valid_df, key, partial(count_rows_before, fold), stratify, "folds", seed
        )
        for fold in range(1, folds)
    ]
    return valid_df.withColumn(
        "fold",
        sum((F.when(cond, 0).otherwise(1) for cond in prefix_conditions), F.lit(0)),
    )


def dealt_folds(
    frame: DataFrame,
    order: Sequence[Column | str],
    folds: int,
    stratify: str | None = None,
) -> DataFrame:
    """Assign the ordered rows to a ``fold`` round-robin, so that every fold spans the full sort range."""
    numbered_df = number_rows(
        frame, [stratify, *order] if stratify else order, name="fold"
    )
    return numbered_df.withColumn("fold", (F.col("fold") % folds).cast("int"))


def _bucket_counts(hashed_df: DataFrame, shift: int) -> dict:
    """Return ``{stratum: {bucket: row_count}}``, where a bucket is the hash shifted right by ``shift`` bits."""
    counts_df = hashed_df.groupBy("_stratum", F.shiftright("_bits", shift)).count()
    buckets = defaultdict(dict)
    for stratum, bucket, row_count in collect_bounded(
        counts_df, MAX_STRATA << _BITS_PER_PASS, "buckets of all strata"
    ):
        buckets[stratum][bucket] = row_count
    return buckets


def _locate_rank(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at the 1-based ``rank``, and that row's rank within the bucket."""
    for bucket in sorted(counts):
        if rank <= counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    raise ValueError("Cannot draw more rows than there are.")


def _lexicographic_leq(columns: Sequence[Column], cut: Sequence) -> Column:
    """Return whether ``columns`` is lexicographically less than or equal to ``cut``."""
    if len(columns) == 1:
        return columns[0] <= cut[0]
    return (columns[0] < cut[0]) | (
        (columns[0] == cut[0]) & _lexicographic_leq(columns[1:], cut[1:])
    )
