"""Bitmap pre-filtering for joins in which most rows have no match, to avoid shuffling those rows.

Lookup tables derived from a corpus quickly become too large to broadcast, but a bitmap of their key hashes has a
fixed size. A row whose bit is unset cannot match and skips the shuffle. The remaining rows go through the exact join,
so false positives never affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.lookup import LookupTable, unique_column_name

# The bitmap has at most 2^20 rows of 64 bits, which bounds the broadcast size.
_ROW_BITS = 20
# With as many keys as bits, two thirds of the bits are set, and a second scan costs more than the shuffle it saves.
_MOST_KEYS = 64 << _ROW_BITS


def split_by_possible_match(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` may match ``lookup_df`` and those that cannot. Key types must be equal."""
    slot_col = unique_column_name("_slot", rows)
    bits_col = unique_column_name("_bits", rows)
    key_hash = F.xxhash64(*keys)
    slot = F.shiftrightunsigned(key_hash, 64 - _ROW_BITS).alias(slot_col)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup_df.groupBy(slot).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined = rows.select("*", slot).join(bitmap, slot_col, "left")
    is_set = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop(slot_col, bits_col), joined.filter(~is_set).drop(
        slot_col, bits_col
    )


def attach_sparse(
    lookup: LookupTable, rows: DataFrame, how: str, hot_keys: bool = False
) -> DataFrame:
    """Join like ``lookup.attach``, shuffling only possible matches when the lookup is too large to broadcast."""
    if lookup.is_small or lookup.size > _MOST_KEYS:
        return lookup.attach(rows, how, hot_keys)
    candidates, unmatched = split_by_possible_match(rows, lookup.table, lookup.keys)
    joined = lookup.attach(candidates, how, hot_keys)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )
