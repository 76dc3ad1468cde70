"""Tests for CSV schema inference over all values. The edge-case files are synthetic."""

import csv
import io
from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tabinsight.cli import main
from tabinsight.plans.salary import queries
from tabinsight.sources.inference import (
    KIND_BITMASKS,
    InferenceTolerance,
    infer_kind_bitmask,
    profile_value_kinds,
    decode_kind_bitmask,
    load_inferred_uploads,
)
from tabinsight.sources.schemas import SALARY_FIELDS
from tabinsight.sources.single_file import write_csv_file
from tabinsight.sources.tables import create_literal_df, read_table
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import read_rows
from tests.test_ingest import read_quarantine_reasons, make_uploads_df

EXAMPLES = {
    "empty": [""],
    "boolean": ["true", "FALSE", "tRuE"],
    "integer": [
        "0",
        "+7",
        "-007",
        "9223372036854775807",
        "-9223372036854775808",
        "0" * 30 + "1",
    ],
    "float": ["9223372036854775808", "1.", ".5", "-2.50", "1e5", "+1.5E-3"],
    "text": [
        " 1",
        "1 ",
        "1\n",
        "true\n",
        "falſe",
        "٣",
        "85k",
        "92,500",
        ".",
        "-",
        "1e",
        "e5",
        "NaN",
        "inf",
        "1d",
    ],
}


def is_convertible(convert, value):
    try:
        return set(value) <= set("0123456789+-.eE") and convert(value) is not None
    except ValueError:
        return False


def reference_kind(values):
    predicates = {
        "empty": lambda value: False,
        "boolean": lambda value: value.lower() in ("true", "false"),
        "integer": lambda value: is_convertible(int, value)
        and -(2**63) <= int(value) < 2**63,
        "float": lambda value: is_convertible(float, value),
    }
    return next(
        (
            kind
            for kind, predicate in predicates.items()
            if all(map(predicate, filter(None, values)))
        ),
        "text",
    )


def reference_profile(files):
    columns, values_by_header = [], defaultdict(list)
    for upload_id, content in files:
        try:
            headers, *records = filter(
                None,
                csv.reader(io.StringIO(content.decode("utf-8-sig"), ""), strict=True),
            )
        except (ValueError, csv.Error):
            continue
        for header in set(headers):
            values = [
                record[headers.index(header)]
                for record in records
                if len(record) == len(headers)
            ]
            columns.append((upload_id, headers.index(header) + 1, header, values))
            values_by_header[header] += values
    for *key, header, values in columns:
        kind = reference_kind(values)
        non_empty = list(filter(None, values))
        mean = fmean(map(float, non_empty)) if kind in ("integer", "float") else None
        yield *key, header, kind, reference_kind(values_by_header[header]), len(
            non_empty
        ), values.count(""), mean


def test_merging_any_two_values_infers_narrowest_common_kind(spark):
    assert all(
        reference_kind([value]) == kind
        for kind, values in EXAMPLES.items()
        for value in values
    )
    pairs = list(
        product([value for kind in KIND_BITMASKS for value in EXAMPLES[kind]], repeat=2)
    )
    merged_kind = decode_kind_bitmask(
        infer_kind_bitmask(F.col("a")).bitwiseOR(infer_kind_bitmask(F.col("b")))
    )
    actual_df = create_literal_df(spark, pairs, "a string, b string").select(
        "a", "b", merged_kind.alias("kind")
    )
    assert_rows(actual_df, [(*pair, reference_kind(pair)) for pair in pairs])


def test_merges_files_with_different_schemas_into_one_typed_table(
    spark, output, any_lookups
):
    files = [
        b'id,pay,paid,a.b\n1,10,true,5" pipe\n2,,FALSE,""\n3,oops\n',
        "paid,pay,id,pay,PAY,,record_no\r\nTrue,2.5,+3,ignored,1,,x\r\n".encode(
            "utf-8-sig"
        ),
        b"id,late",
        b'id\n"open',
        "id\ntext".encode("utf-16"),
        b"\n",
    ]
    assert_rows(
        load_inferred_uploads(make_uploads_df(spark, files), output),
        reference_profile(enumerate(files)),
    )
    records_df = spark.read.parquet(output.path("records"))
    assert records_df.dtypes[2:] == [
        *[
            ("id", "bigint"),
            ("late", "string"),
            ("paid", "boolean"),
            ("pay", "double"),
            ("a.b", "string"),
        ],
        *[("PAY_2", "bigint"), ("unnamed", "string"), ("record_no_2", "string")],
    ]
    assert_rows(
        records_df,
        [
            (0, 1, 1, None, True, 10.0, '5" pipe', None, None, None),
            (0, 2, 2, None, False, None, None, None, None, None),
            (1, 1, 3, None, True, 2.5, None, 1, None, "x"),
        ],
    )
    assert ("PAY", "PAY_2", "bigint") in collect_sorted_rows(
        spark.read.parquet(output.path("columns"))
    )
    file_errors = {
        (3, None): "broken quoting",
        (4, None): "not UTF-8",
        (5, None): "no header",
    }
    assert read_quarantine_reasons(output) == {(0, 3): "too few fields", **file_errors}


def test_stored_upload_profile_matches_sequential_reference(
    spark, medium_dir, empty_dir
):
    files = [
        (upload["upload_id"], upload["file_bytes"])
        for upload in read_rows(medium_dir, "salary_uploads")
    ]
    actual_df = queries.salary_csv_inferred_load(spark, medium_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        *["string"] * 3,
        "bigint",
        "bigint",
        "double",
    ]
    assert_rows(actual_df, reference_profile(files))
    assert_rows(queries.salary_csv_inferred_load(spark, empty_dir), [])


def test_last_value_in_large_file_widens_column_type(
    spark, small_dir, tmp_path, output, tiny_blocks
):
    records_df = read_table(spark, small_dir, "salary_records")
    path = tmp_path / "pay.csv"
    write_csv_file(
        records_df,
        str(path),
        {field.header: field.name for field in SALARY_FIELDS},
        ["record_id"],
    )
    path.write_bytes(path.read_bytes() + b"too,few\r\nLast,,,0.5,,,")
    main(["infer-large-csv", "--input", str(path), "--output", output.root])

    loaded_df = spark.read.parquet(output.path("records"))
    dtypes = ["string", "string", "string", "double", "string", "bigint", "bigint"]
    assert loaded_df.dtypes[1:] == [
        (field.header, dtype) for field, dtype in zip(SALARY_FIELDS, dtypes)
    ]
    expected = [
        [None if value == "" else value for value in row[1:]]
        for row in sorted(records_df.collect())
    ]
    last_row = (len(expected) + 2, "Last", None, None, 0.5, None, None, None)
    assert sorted(loaded_df.collect()) == [
        *[(i, *row) for i, row in enumerate(expected, start=1)],
        last_row,
    ]
    rejected = spark.read.parquet(output.path("quarantine")).collect()
    assert [path.read_bytes()[row.byte_offset :][:7] for row in rejected] == [
        b"too,few"
    ]


def reference_value_kinds(files):
    occurrences = defaultdict(list)
    totals = defaultdict(int)
    for upload_id, content in sorted(files):
        try:
            headers, *records = filter(
                None,
                csv.reader(io.StringIO(content.decode("utf-8-sig"), ""), strict=True),
            )
        except (ValueError, csv.Error):
            continue
        for (record_no, record), header in product(
            enumerate(records, start=1), set(headers)
        ):
            if len(record) == len(headers):
                value = record[headers.index(header)]
                occurrences[header, reference_kind([value])].append(
                    (value, upload_id, record_no)
                )
                totals[header] += 1
    for (header, kind), entries in occurrences.items():
        yield header, kind, len(entries), len(entries) / totals[header], len(
            {entry[1] for entry in entries}
        ), *entries[0]


def test_value_kind_profile_reports_first_value_of_each_kind(spark, large_lookups):
    files = [
        b"a,b,a\n1,,x\nshort\n2.5,true,x\n",
        b"b,a\n85k,7\nfalse,\n",
        b"only,headers",
        b'a\n"open',
    ]
    assert_rows(
        profile_value_kinds(make_uploads_df(spark, files)),
        reference_value_kinds(enumerate(files)),
    )


def test_value_kind_profile_of_stored_uploads_matches_reference(
    spark, medium_dir, empty_dir
):
    files = [
        (upload["upload_id"], upload["file_bytes"])
        for upload in read_rows(medium_dir, "salary_uploads")
    ]
    assert_rows(
        queries.salary_csv_kind_census(spark, medium_dir), reference_value_kinds(files)
    )
    assert_rows(queries.salary_csv_kind_census(spark, empty_dir), [])


def test_mismatches_within_tolerance_are_quarantined_without_widening_type(
    spark, tmp_path, output
):
    lines = [
        "pay,paid,NA,code",
        "1,true,NA,1",
        "2.5,no,-,2",
        "85k,TRUE,NA,3",
        "4,false,,x",
        "NA,-,NA,y",
    ]
    (tmp_path / "pay.csv").write_text("\n".join(lines))
    tolerance_args = ["--missing", "NA", "--missing", "-", "--max-misfits", "0.25"]
    main(
        [
            "infer-large-csv",
            "--input",
            str(tmp_path / "pay.csv"),
            "--output",
            output.root,
            *tolerance_args,
        ]
    )

    records_df, quarantine_df = (
        spark.read.parquet(output.path(name)) for name in ("records", "quarantine")
    )
    assert records_df.dtypes[1:] == [
        ("pay", "double"),
        ("paid", "boolean"),
        ("NA", "string"),
        ("code", "string"),
    ]
    assert_rows(
        records_df,
        [
            (1, 1.0, True, None, "1"),
            (4, 4.0, False, None, "x"),
            (5, None, None, None, "y"),
        ],
    )
    assert_rows(
        quarantine_df.select("record_no", "reason"),
        [(2, "paid is no boolean"), (3, "pay is no double")],
    )
    with pytest.raises(ValueError, match="less than a half"):
        InferenceTolerance(max_misfits=0.5)


def test_lenient_load_matches_declared_schema_load(spark, medium_dir, empty_dir):
    inferred_df = queries.salary_csv_lenient_load(spark, medium_dir)
    declared_df = queries.salary_csv_ingest(spark, medium_dir)
    headers, names, _ = zip(*SALARY_FIELDS)
    # Only the declared-schema load rejects files that are missing a required header.
    upload_headers = defaultdict(set)
    files = [
        (upload["upload_id"], upload["file_bytes"])
        for upload in read_rows(medium_dir, "salary_uploads")
    ]
    for upload_id, _, header, *_ in reference_profile(files):
        upload_headers[upload_id].add(header)
    has_all_headers = F.col("upload_id").isin(
        [
            upload_id
            for upload_id in upload_headers
            if upload_headers[upload_id] >= set(headers)
        ]
    )
    key = ["upload_id", "record_no"]
    assert_rows(
        inferred_df.filter(has_all_headers).select(*key, *headers),
        collect_sorted_rows(declared_df.select(*key, *names)),
    )
    assert_rows(queries.salary_csv_lenient_load(spark, empty_dir), [])
