"""CSV schema inference: each column gets the narrowest type that fits all of its values.

Value kinds form a lattice whose join is bitwise OR. Each task can therefore classify its values independently, and
the results merge in any order across blocks and files. Nothing is sampled, so even the last value can widen a column.

Large datasets always contain some dirty values. ``profile_value_kinds`` reports them, and ``InferenceTolerance`` lets
a load treat them as missing or quarantine their records, so that they do not widen a numeric column to string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels
from tabinsight.operators.lookup import LookupTable, collect_bounded
from tabinsight.runtime import checkpoint
from tabinsight.sources.csv_uploads import split_csv_files
from tabinsight.sources.large_csv import open_csv
from tabinsight.sources.schemas import Field
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import create_literal_df

# Each kind's bitmask includes the bits of all narrower kinds. Any unlisted combination decodes to text.
KIND_BITMASKS = {
    "empty": 0b000,
    "boolean": 0b001,
    "integer": 0b010,
    "float": 0b110,
    "text": 0b111,
}
SQL_TYPES = {
    "empty": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}
# Maximum number of distinct headers. Exceeding it is an error, as the table would be too wide to use.
MAX_COLUMNS = 10_000

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


@dataclass(frozen=True)
class InferenceTolerance:
    """Settings for tolerating dirty values during schema inference.

    A field that equals one of the ``missing`` markers, such as ``NA``, is treated as empty. A column is still inferred
    as numeric or boolean if the fraction of mismatches among its non-empty values is at most ``max_misfits``; the
    mismatched records are quarantined. A float among integers is not a mismatch, as it only widens the type.
    """

    missing: Sequence[str] = ()
    max_misfits: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.max_misfits < 0.5:
            raise ValueError(
                "The share of misfits must be at least 0 and less than a half."
            )

    def blanked(self, records: DataFrame) -> DataFrame:
        """Replace the ``missing`` markers with empty strings, leaving header rows unchanged."""
        if not self.missing:
            return records
        texts = F.transform(
            "texts", lambda text: F.when(text.isin(*self.missing), "").otherwise(text)
        )
        return records.withColumn(
            "texts", F.when(F.col("record_no") > 0, texts).otherwise(F.col("texts"))
        )

    def merged_bits(self) -> Column:
        """Return an aggregate expression that merges a column's per-file statistics into one kind bitmask."""

        def is_within_tolerance(count_col: str) -> Column:
            return (
                F.try_divide(
                    F.sum("non_missing") - F.sum(count_col), F.sum("non_missing")
                )
                <= self.max_misfits
            )

        return (
            F.when(is_within_tolerance("numbers"), F.bit_or("number_bits"))
            .when(is_within_tolerance("booleans"), KIND_BITMASKS["boolean"])
            .otherwise(F.bit_or("bits"))
        )


def load_inferred_uploads(
    uploads: DataFrame,
    output: OutputFolder,
    missing: Sequence[str] = (),
    max_misfits: float = 0.0,
) -> DataFrame:
    """Load CSV uploads into one typed table, matching columns by header, and return the ``column_profile``.

    Writes the valid ``records``, the ``quarantine``, the ``columns`` (header, name and type) and the profile. For each
    upload and header, the profile has the per-file and merged kinds, the non-missing and missing counts, and the mean
    of numeric columns. It includes type mismatches, so a column with a mismatch is reported as text for that upload.
    """
    lineage_cols = ["upload_id", "file_name", "uploaded_at", "record_no"]
    tolerance = InferenceTolerance(missing, max_misfits)
    return _load_with_inferred_schema(
        split_csv_files(uploads), ["upload_id"], lineage_cols, tolerance, output
    )


def load_inferred_file(
    path: str,
    output: OutputFolder,
    missing: Sequence[str] = (),
    max_misfits: float = 0.0,
) -> DataFrame:
    """Load one large CSV file, inferring its schema from all values, and return the ``column_profile``.

    Writes the same tables as ``load_inferred_uploads``, with a 1-based ``record_no`` in file order.
    """
    tolerance = InferenceTolerance(missing, max_misfits)
    records = open_csv(output.spark, path).records.withColumn("layout", F.lit(0))
    return _load_with_inferred_schema(
        records, [], ["record_no", "byte_offset"], tolerance, output
    )


def profile_value_kinds(uploads: DataFrame) -> DataFrame:
    """Explain the inferred types of CSV uploads, with one row per ``column_name`` and value ``kind``.

    Each row has ``n_values``, their ``share`` of the column, the ``n_files`` containing them, and the first occurrence
    as an ``example`` with its ``upload_id`` and ``record_no``. Unusable files and malformed records are excluded.
    """
    records = split_csv_files(uploads).filter(F.isnull("reason"))
    column_key = ["upload_id", "ordinal"]
    values = _values(records, ["upload_id"])
    headers = (
        values.filter("record_no = 0")
        .select(*column_key, F.col("text").alias("column_name"))
        .dropna()
    )
    file_aggs = F.count("*").alias("n_values"), F.min("record_no").alias("record_no")
    file_counts = (
        values.filter("record_no > 0")
        .groupBy(*column_key, "bits")
        .agg(*file_aggs)
        .join(headers, column_key)
    )
    first_position = F.min(F.struct("upload_id", "record_no", "ordinal")).alias("first")
    total_aggs = F.sum("n_values").alias("n_values"), F.count("*").alias("n_files")
    # Each window partition has only one row per kind.
    share = (
        F.col("n_values") / F.sum("n_values").over(Window.partitionBy("column_name"))
    ).alias("share")
    kind_stats = (
        file_counts.groupBy("column_name", "bits")
        .agg(*total_aggs, first_position)
        .select("*", "first.*", share)
        .drop("first")
    )
    # Aggregating only positions avoids a sort. The few example values are joined back afterwards.
    example_records = LookupTable(kind_stats, ["upload_id", "record_no"]).attach(
        records, hot_keys=False
    )
    kind = decode_kind_bitmask(F.col("bits")).alias("kind")
    example = F.get("texts", F.col("ordinal") - 1).alias("example")
    return example_records.select(
        "column_name",
        kind,
        "n_values",
        "share",
        "n_files",
        example,
        "upload_id",
        "record_no",
    )


def infer_kind_bitmask(text: Column) -> Column:
    """Return the bitmask of the narrowest kind that fits an untrimmed value. Merge results with ``bit_or``."""
    return (
        F.when(F.isnull(text) | (text == ""), KIND_BITMASKS["empty"])
        .when(
            text.rlike(_INTEGER_PATTERN) & F.isnotnull(text.try_cast("bigint")),
            KIND_BITMASKS["integer"],
        )
        .when(text.rlike(_FLOAT_PATTERN), KIND_BITMASKS["float"])
        .when(text.rlike(_BOOLEAN_PATTERN), KIND_BITMASKS["boolean"])
        .otherwise(KIND_BITMASKS["text"])
    )


def decode_kind_bitmask(bitmask: Column) -> Column:
    """Return the name of the narrowest kind that covers ``bitmask``."""
    return F.coalesce(
        map_labels(bitmask, {code: name for name, code in KIND_BITMASKS.items()}),
        F.lit("text"),
    )


def _load_with_inferred_schema(
    records: DataFrame,
    file_key: Sequence[str],
    lineage_cols: Sequence[str],
    tolerance: InferenceTolerance,
    output: OutputFolder,
) -> DataFrame:
    """Infer the schema, write the output tables and return the column profile.

    ``records`` must have ``texts``, the header as record 0, and a ``layout`` shared by files with identical headers.
    """
    valid_df = tolerance.blanked(records.filter(F.isnull("reason")))
    record_key = [*file_key, "record_no"]
    profile = checkpoint(_profile_columns(valid_df, file_key))
    merge_aggs = decode_kind_bitmask(tolerance.merged_bits()).alias(
        "merged_kind"
    ), F.avg("ordinal").alias("place")
    merged_kinds = LookupTable(
        profile.groupBy("column_name").agg(*merge_aggs), ["column_name"]
    )
    fields = _fields(merged_kinds.table, record_key)
    positioned_df, rejected_df = _with_field_positions(
        valid_df, fields
    ), records.filter(F.isnotnull("reason")).select(*lineage_cols, "reason")
    if tolerance.max_misfits:
        checked_df = positioned_df.withColumn("reason", _type_mismatch_error(fields))
        positioned_df = checked_df.filter(F.isnull("reason"))
        rejected_df = rejected_df.union(
            checked_df.filter(F.isnotnull("reason")).select(rejected_df.columns)
        )
    typed_cols = [
        _get_field_text(index).cast(field.type).alias(field.name)
        for index, field in enumerate(fields)
    ]
    profile_cols = [
        "ordinal",
        "column_name",
        "kind",
        "merged_kind",
        "non_missing",
        "missing",
        "mean_value",
    ]
    tables = {
        "records": lambda: positioned_df.select(*record_key, *typed_cols),
        "quarantine": lambda: rejected_df,
        "columns": lambda: create_literal_df(
            output.spark, fields, "header string, name string, type string"
        ).coalesce(1),
        "column_profile": lambda: merged_kinds.attach(profile).select(
            *file_key, *profile_cols
        ),
    }
    return output.write_tables(tables)["column_profile"]


def _values(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Explode records into one row per field, with ``ordinal``, ``text`` and ``bits``. Duplicate headers become null."""
    is_header = F.col("record_no") == 0
    headers = F.transform(
        "texts",
        lambda header, index: F.when(
            F.array_position("texts", header) == index + 1, header
        ),
    )
    fields = F.posexplode(F.when(is_header, headers).otherwise(F.col("texts"))).alias(
        "at", "text"
    )
    derived_cols = {
        "ordinal": F.col("at") + 1,
        "bits": infer_kind_bitmask(F.when(~is_header, F.col("text"))),
    }
    return records.select(*file_key, "record_no", fields).withColumns(derived_cols)


def _profile_columns(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Compute statistics per file and distinct header, keeping the first occurrence of a duplicate header."""
    is_header = F.col("record_no") == 0
    text = F.col("text")
    is_number = F.col("bits").isin(KIND_BITMASKS["integer"], KIND_BITMASKS["float"])
    column_stats = (
        _values(records, file_key)
        .groupBy(*file_key, "ordinal")
        .agg(
            F.bit_or("bits").alias("bits"),
            F.bit_or(F.when(is_number, F.col("bits"))).alias("number_bits"),
            F.count_if(is_number).alias("numbers"),
            F.count_if(F.col("bits") == KIND_BITMASKS["boolean"]).alias("booleans"),
            F.count_if(F.col("bits") != KIND_BITMASKS["empty"]).alias("non_missing"),
            F.count_if(~is_header & (text == "")).alias("missing"),
            F.avg(F.when(is_number, text.cast("double"))).alias("mean_value"),
            # A single-element ``collect_list`` keeps hash aggregation; ``max`` on a string would sort all values.
            F.get(F.collect_list(F.when(is_header, text)), 0).alias("column_name"),
        )
    )
    derived_cols = {
        "kind": decode_kind_bitmask(F.col("bits")),
        "mean_value": F.when(is_number, F.col("mean_value")),
    }
    return column_stats.filter(F.isnotnull("column_name")).withColumns(derived_cols)


def _fields(merged_kinds: DataFrame, record_key: Sequence[str]) -> list[Field]:
    """Build the output fields, ordered by mean position. Names that collide case-insensitively get a numeric suffix."""
    columns = collect_bounded(
        merged_kinds.select("place", "column_name", "merged_kind"),
        MAX_COLUMNS,
        "different headers",
    )
    used_names = {name.casefold() for name in record_key}
    fields = []
    for _, header, kind in sorted(columns):
        base_name = header or "unnamed"
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        fields.append(
            Field(
                header,
                next(name for name in candidates if name.casefold() not in used_names),
                SQL_TYPES[kind],
            )
        )
        used_names.add(fields[-1].name.casefold())
    return fields


def _with_field_positions(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the data records with each field's position in ``places``, computed once per layout."""
    headers = F.lit([field.header for field in fields]).cast("array<string>")
    positions = F.transform(
        headers, lambda header: (F.array_position("texts", header) - 1).cast("int")
    ).alias("places")
    layouts = (
        records.filter("record_no = 0")
        .select("layout", "texts")
        .distinct()
        .select("layout", positions)
    )
    return LookupTable(layouts, ["layout"]).attach(records.filter("record_no > 0"))


def _get_field_text(field_index: int) -> Column:
    """Look up a field's raw text through ``places``; null if it is empty or absent from the file."""
    return F.nullif(F.get("texts", F.get("places", field_index)), F.lit(""))


def _type_mismatch_error(fields: Sequence[Field]) -> Column:
    """Return the error message for a record's first type mismatch, or null if there is none. Requires ``places``."""
    allowed_bits = {
        SQL_TYPES[kind]: KIND_BITMASKS[kind] for kind in ("boolean", "integer", "float")
    }
    errors = [
        F.when(
            infer_kind_bitmask(_get_field_text(index)).bitwiseAND(
                ~allowed_bits[field.type]
            )
            != 0,
            f"{field.header} is no {field.type}",
        )
        for index, field in enumerate(fields)
        if field.type in allowed_bits
    ]
    return F.coalesce(*errors, F.lit(None).cast("string"))
