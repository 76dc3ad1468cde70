"""One-hot encoding for high-cardinality columns, such as cookie IDs.

The vocabulary stays in a DataFrame and is applied through joins. An encoded row stores only its non-zero
indices, so its size depends on the number of columns rather than their cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabinsight.operators.lookup import LookupTable, unique_column_name
from tabinsight.operators.ordering import number_rows
from tabinsight.runtime import run_concurrently

_MAX_VECTOR_SIZE = 2**31 - 1
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``column_name``, ``value`` as a string, its row count ``rows``, and its vector ``position``.

    The table can be saved like any other and wrapped in a new ``Vocabulary`` to encode new data.
    """

    table: DataFrame

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Index the distinct non-null values from 0, ordered by column and then by value in its original type."""
        value_cols = [f"value_{i}" for i in range(len(columns))]
        values_df = df.select(*columns).toDF(*value_cols)
        counts_df = values_df.groupingSets(
            [[value_col] for value_col in value_cols], *value_cols
        ).agg(F.count("*").alias("rows"))
        # Each row has only one non-null value column, so sorting nulls last also orders the rows by column.
        sort_order = [F.asc_nulls_last(value_col) for value_col in value_cols]
        indexed_df = number_rows(
            counts_df.dropna("all", subset=value_cols), sort_order, name="position"
        )
        name = F.coalesce(
            *[
                F.when(F.isnotnull(value_col), column)
                for value_col, column in zip(value_cols, columns)
            ]
        )
        value = F.coalesce(
            *[F.col(value_col).cast("string") for value_col in value_cols]
        )
        return cls(
            indexed_df.select(
                name.alias("column_name"), value.alias("value"), "rows", "position"
            )
        )

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each column with at least one value, ordered by position."""
        ranges_df = self.table.groupBy("column_name").agg(
            F.min("position").alias("first"), F.count("*").alias("size")
        )
        return {
            row.column_name: row.size
            for row in sorted(ranges_df.collect(), key=lambda row: row.first)
        }

    @property
    def width(self) -> int:
        """The size of the one-hot vector."""
        return sum(self.sizes.values())

    def encode(self, df: DataFrame, output_col: str = "positions") -> DataFrame:
        """Set ``output_col`` to each row's ascending positions, skipping null and unseen values but keeping all rows.

        Low-cardinality columns use a broadcast join. Others use a shuffle join that splits skewed keys across tasks.
        """
        join_key, position_col, positions_col = (
            unique_column_name(column, df)
            for column in ("_value", "_position", "_positions")
        )

        def build_lookup(column: str) -> LookupTable:
            entries_df = self.table.filter(F.col("column_name") == column)
            return LookupTable(
                entries_df.select("value", "position").toDF(join_key, position_col),
                [join_key],
            )

        lookups = run_concurrently(
            df.sparkSession, [partial(build_lookup, column) for column in self.sizes]
        )
        encoded_df = df.withColumn(positions_col, F.array().cast("array<bigint>"))
        for column, lookup in zip(self.sizes, lookups):
            joined_df = lookup.attach(
                encoded_df.withColumn(join_key, F.col(column).cast("string")), "left"
            )
            encoded_df = joined_df.withColumn(
                positions_col, F.array_append(positions_col, F.col(position_col))
            ).drop(join_key, position_col)
        return encoded_df.withColumn(output_col, F.array_compact(positions_col)).drop(
            positions_col
        )

    def sparse_vector(self, positions_col: str = "positions") -> Column:
        """Convert encoded positions to an MLlib sparse vector without leaving the JVM."""
        if self.width > _MAX_VECTOR_SIZE:
            raise ValueError(
                f"MLlib's vectors cannot have {self.width:,} entries; use the positions themselves."
            )
        ones = F.array_repeat(F.lit(1.0), F.array_size(positions_col))
        vector_fields = {
            "type": _SPARSE_VECTOR_TYPE,
            "size": self.width,
            "indices": F.col(positions_col),
            "values": ones,
        }
        vector = F.struct(
            *[F.lit(value).alias(field) for field, value in vector_fields.items()]
        ).alias("vector")
        # Spark cannot cast a struct to a vector, so round-trip through JSON.
        return F.from_json(
            F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
        )["vector"]
