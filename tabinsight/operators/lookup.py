"""Lookup joins that handle high-cardinality and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tabinsight.runtime import checkpoint, get_shuffle_partitions

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 2**20

_FIELD_BYTES = 8
# A key is salted once its rows exceed 1 / _SPLITS_PER_PARTITION of an average shuffle partition.
_SPLITS_PER_PARTITION = 4


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


class LookupTable:
    """A checkpointed table with one or a few rows per key, reusable across joins with large DataFrames.

    The table is stored and its size estimated on the executors. If it is within the row and byte thresholds,
    it is broadcast to avoid shuffling the large DataFrame. Otherwise a shuffle join is used, with each hot
    key salted across tasks in proportion to its share of the rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = checkpoint(table)

    @cached_property
    def _measures(self) -> Row:
        return self.table.agg(
            F.count("*"), F.sum(_bytes(F.struct("*"), self.table.schema))
        ).first()

    @property
    def size(self) -> int:
        """The number of rows."""
        return self._measures[0]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return (
            self.size <= BROADCAST_ROWS and (self._measures[1] or 0) <= BROADCAST_BYTES
        )

    def attach(
        self, rows: DataFrame, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Join the lookup table to ``rows``. Without join keys, its single row is added to every row.

        ``how`` selects an inner, left, semi or anti join. If keys rarely repeat in ``rows``, set
        ``hot_keys=False`` to skip the extra pass that detects skew.
        """
        if not self.keys:
            return self._attach_constants(rows, how)
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return (
            self._attach_salted(rows, how)
            if hot_keys
            else rows.join(self.table, self.keys, how)
        )

    def _attach_salted(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash, splits, salt = (
            unique_column_name(name, rows, self.table)
            for name in ("_digest", "_splits", "_salt")
        )
        target_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(
            rows.sparkSession
        )
        key_counts = checkpoint(
            rows.groupBy(F.xxhash64(*self.keys).alias(key_hash)).count()
        )
        rows_per_split = max(
            1.0, (key_counts.agg(F.sum("count")).first()[0] or 0) / target_splits
        )
        # Fewer than ``target_splits`` keys can exceed this threshold, so the broadcast size is bounded.
        hot_df = key_counts.filter(F.col("count") > rows_per_split)
        hot_df = F.broadcast(
            hot_df.select(
                key_hash, F.ceil(F.col("count") / rows_per_split).alias(splits)
            )
        )

        def with_splits(df: DataFrame) -> DataFrame:
            return (
                df.withColumn(key_hash, F.xxhash64(*self.keys))
                .join(hot_df, key_hash, "left")
                .fillna(1, [splits])
            )

        salted = with_splits(rows).withColumn(
            salt, F.spark_partition_id() % F.col(splits)
        )
        replicated = with_splits(self.table).withColumn(
            salt, F.explode(F.sequence(F.lit(0), F.col(splits) - 1))
        )
        return (
            salted.drop(key_hash, splits)
            .join(replicated.drop(key_hash, splits), [*self.keys, salt], how)
            .drop(salt)
        )

    def _attach_constants(self, rows: DataFrame, how: str) -> DataFrame:
        lookup_rows = collect_bounded(self.table, 1, "rows in a lookup without keys")
        values = lookup_rows[0].asDict() if lookup_rows else {}
        constants = {
            field.name: F.lit(values.get(field.name)).cast(field.dataType)
            for field in self.table.schema
        }
        return (rows if lookup_rows or how == "left" else rows.limit(0)).withColumns(
            constants
        )


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate the broadcast size of a value in bytes."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            (_bytes(value[field.name], field.dataType) for field in kind), F.lit(0)
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, AtomicType):
        return F.lit(_FIELD_BYTES)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("bigint") * _FIELD_BYTES
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value, F.expr("0L"), lambda acc, x: acc + _bytes(x, kind.elementType)
        )
    else:
        payload_bytes = F.octet_length(value.cast("string"))
    return F.coalesce(payload_bytes.cast("bigint"), F.lit(0)) + _FIELD_BYTES
