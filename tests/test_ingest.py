"""Tests for ingesting uploaded workbooks and CSV files. The malformed files are synthetic."""

import os

import pytest

from tabinsight.cli import main
from tabinsight.plans.salary.jobs import ingest_salary_files, load_salary_csv
from tabinsight.plans.sessions.jobs import ingest_workbooks, write_session_report
from tabinsight.sources.schemas import SALARY_FIELDS, UPLOAD_SCHEMA
from tabinsight.sources.tables import create_literal_df
from tabinsight.sources.uploads import UnusableFileError
from tests.support.compare import assert_rows, read_csv_records, collect_sorted_rows
from tests.support.tables import (
    ERROR_CELL,
    SESSION_CELLS,
    SESSION_HEADERS,
    day,
    make_workbook,
)

SALARY_HEADER = ",".join(field.header for field in SALARY_FIELDS)
TYPED_CELLS = [2, 30.5, 0, 0.0, 7, 210.25, 0.01, 0.04, 12.5, 0.0, *SESSION_CELLS[10:]]


def make_uploads_df(spark, files):
    return create_literal_df(
        spark,
        [(i, f"file{i}", day(i), data) for i, data in enumerate(files)],
        UPLOAD_SCHEMA,
    )


def read_quarantine_reasons(output):
    quarantine_df = output.spark.read.parquet(output.path("quarantine")).drop(
        "file_name", "uploaded_at"
    )
    return {
        (upload_id, record_no): reason.split(":")[0]
        for upload_id, record_no, reason in quarantine_df.collect()
    }


def test_workbook_ingest_casts_or_quarantines_and_overwrites_on_rerun(spark, output):
    valid_workbook = make_workbook([SESSION_HEADERS, SESSION_CELLS])
    reordered = [
        ["Note", *SESSION_HEADERS[::-1], "Month"],
        [9, *SESSION_CELLS[::-1], "Jan"],
    ]
    mistyped_cells = [2.5, "12", True, ERROR_CELL, 3.0, 1e3, None, False, "", 0]
    mistyped_cells += [11, 2**53 + 1, 1e30, "1", 1, " a&b ", 1, "x"]
    files = [
        valid_workbook,
        make_workbook(reordered, shared=True, decoy=True),
        make_workbook(
            [
                SESSION_HEADERS,
                [None] * 18,
                mistyped_cells,
                [],
                [ERROR_CELL],
                [None] * 18 + ["aside"],
            ],
            shared=True,
        ),
        make_workbook([SESSION_HEADERS]),
        make_workbook([SESSION_HEADERS[1:], SESSION_CELLS[1:]]),
        make_workbook([[], SESSION_HEADERS, SESSION_CELLS]),
        valid_workbook[: len(valid_workbook) // 2],
        valid_workbook.replace(b"xl/workbook.xml", b"xl/document.xml"),
        b"",
    ]
    coerced = [
        None,
        None,
        None,
        None,
        3,
        1e3,
        None,
        None,
        None,
        0.0,
        None,
        2**53 + 1,
        None,
        None,
        1,
        " a&b ",
        None,
        None,
    ]
    expected = [
        (0, 2, *TYPED_CELLS),
        (1, 2, *TYPED_CELLS),
        (2, 3, *coerced),
        (2, 5, *[None] * 18),
        (2, 6, *[None] * 18),
    ]
    assert_rows(ingest_workbooks(make_uploads_df(spark, files), output), expected)
    assert read_quarantine_reasons(output) == {
        **{(upload_id, None): "missing headers" for upload_id in (4, 5)},
        **{(upload_id, None): "unreadable workbook" for upload_id in (6, 7, 8)},
    }

    assert_rows(
        ingest_workbooks(make_uploads_df(spark, [valid_workbook]), output), expected[:1]
    )
    assert read_quarantine_reasons(output) == {}


def test_csv_ingest_casts_or_quarantines_records(spark, output):
    long_title = "x" * 200_000
    records = [
        '"Lead, ""AI""\r\nteam\\", Mid ,"",-5,£,007,2024',
        "",
        "a,b,c,85k,USD,1,2024",
        "a,b,c,1,USD,1,99999999999",
        'a,b,c,"1\n",USD,1,2024',
        "a,b,c,1,USD,+1,2024",
        "a,b",
        "a,b,c,1,USD,1,2024,more",
        f"{long_title},,,,,,",
        "Data\rLead,,,,,,",
    ]
    files = [
        "\r\n".join([SALARY_HEADER, *records]).encode("utf-8-sig"),
        f"\nYear,Note,{SALARY_HEADER}\n2021,n,a,b,c,1,EUR,2,late\n".encode(),
        SALARY_HEADER.encode(),
        f'{SALARY_HEADER}\na,b,c,1,USD,1,2024\n"open'.encode(),
        SALARY_HEADER.encode("utf-16"),
        SALARY_HEADER.lower().encode(),
        b"",
    ]
    expected = [
        (0, 1, 'Lead, "AI"\r\nteam\\', " Mid ", None, -5, "£", 7, 2024),
        (0, 8, long_title, *[None] * 6),
        (0, 9, "Data\rLead", *[None] * 6),
        (1, 1, "a", "b", "c", 1, "EUR", 2, 2021),
    ]
    assert_rows(ingest_salary_files(make_uploads_df(spark, files), output), expected)
    assert read_quarantine_reasons(output) == {
        (0, 2): "Salary is no bigint",
        (0, 3): "Year is no int",
        (0, 4): "Salary is no bigint",
        (0, 5): "Salary in USD is no bigint",
        (0, 6): "too few fields",
        (0, 7): "too many fields",
        (3, None): "broken quoting",
        (4, None): "not UTF-8",
        (5, None): "missing headers",
        (6, None): "missing headers",
    }


def test_large_csv_preserves_record_order_across_blocks(
    spark, tmp_path, output, tiny_blocks
):
    titles = [
        'a\n\n"b",1,2\n' * 20,
        " back\\slash\\",
        "cr\rlf\r\n",
        '"',
        "\n",
        "£5 é \U0001f600",
        None,
    ] * 3
    quoted = [
        '"{}"'.format(title.replace('"', '""')) if title else "" for title in titles
    ]
    records = [f"{title},,Mid,{i},EUR,-1,2024" for i, title in enumerate(quoted)]
    path = tmp_path / "pay.csv"
    lines = [f"{SALARY_HEADER}\r", *records, "", ",,,,,,\r", '"a"b,,,,,,', ",,,85k,,,"]
    path.write_bytes("\n".join(lines).encode("utf-8-sig"))
    expected = [
        (i, title, None, "Mid", i, "EUR", -1, 2024) for i, title in enumerate(titles)
    ]
    assert_rows(load_salary_csv(str(path), output), [*expected, (21, *[None] * 7)])
    quarantine_df = spark.read.parquet(output.path("quarantine"))
    assert_rows(
        quarantine_df, [(22, "broken quoting or encoding"), (23, "Salary is no bigint")]
    )


def test_large_csv_with_missing_records_headers_or_closing_quote(
    spark, tmp_path, output
):
    contents = {
        "header": SALARY_HEADER,
        "open": f'{SALARY_HEADER}\n"a,,,,,,\nb,,,,,,',
        "other": "a,b\n",
        "empty": "",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    main(
        [
            "load-salary-csv",
            "--input",
            str(tmp_path / "header.csv"),
            "--output",
            output.root,
        ]
    )
    assert spark.read.parquet(output.path("records")).isEmpty()
    assert_rows(
        load_salary_csv(str(tmp_path / "open.csv"), output), [(1, "b", *[None] * 6)]
    )
    assert_rows(
        spark.read.parquet(output.path("quarantine")),
        [(0, "broken quoting or encoding")],
    )
    for name, reason in (("empty", "no readable header"), ("other", "missing headers")):
        with pytest.raises(UnusableFileError, match=reason):
            load_salary_csv(str(tmp_path / f"{name}.csv"), output)


def test_text_round_trips_through_csv(spark, output):
    texts = [
        'a, "b"',
        " padded ",
        "two\nlines",
        "cr\rlf\r\n",
        "lone\rcr",
        "back\\slash\\",
        "£5 é",
        "#first",
        None,
    ]
    rows = list(enumerate(texts))
    output.write_csv("texts", create_literal_df(spark, rows, "id int, text string"))
    actual_df = spark.read.csv(
        output.path("texts"),
        "id int, text string",
        header=True,
        escape='"',
        multiLine=True,
    )
    assert_rows(actual_df, rows)
    assert read_csv_records(output.path("texts"), ["id", "text"]) == [
        (str(i), text or "") for i, text in rows
    ]


def test_session_report(spark, output):
    unlabelled = [*SESSION_CELLS[:7], 0.1, 0, 0, "Jun", 1, 1, 1, 1, "other", None, None]
    files = [
        make_workbook(
            [SESSION_HEADERS, SESSION_CELLS, [*SESSION_CELLS[:-1], False], unlabelled]
        ),
        b"not a workbook",
    ]
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            write_session_report(make_uploads_df(spark, files), output)
        )
    }
    assert len(report) == 1 + 2 + 2 + 12
    assert report["all", "all"] == pytest.approx((2, 1, 50, 6))
    assert (
        report["month", "Nov"]
        == report["day_type", "Weekday"]
        == pytest.approx((2, 1, 50, 4))
    )
    assert (
        report["month", "June"] == report["day_type", "Weekend"] == (0, 0, None, None)
    )
    assert report["visitor_type", "other"] == (0, 0, None, 10)
    table_names = os.listdir(output.root)
    assert len(table_names) == 15 and not any(
        spark.read.parquet(output.path(name)).isEmpty() for name in table_names
    )


def test_cli_ingests_directory_and_runs_query(spark, tmp_path, output, small_dir):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "pay.csv").write_text(
        f"{SALARY_HEADER}\na,b,c,1,EUR,2,2021\n"
    )
    (tmp_path / "files" / "notes.txt").write_text("not an upload")
    main(
        [
            "ingest-salaries",
            "--files",
            "--input",
            str(tmp_path / "files"),
            "--output",
            output.root,
        ]
    )
    assert_rows(
        spark.read.parquet(output.path("records")).drop("upload_id"),
        [(1, "a", "b", "c", 1, "EUR", 2, 2021)],
    )
    assert read_quarantine_reasons(output) == {}

    main(["monthly_summary", "--input", small_dir, "--output", output.root])
    assert spark.read.parquet(output.path("monthly_summary")).count() == 12
