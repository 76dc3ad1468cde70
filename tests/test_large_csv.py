"""Tests for reading a large CSV file in blocks and writing it in ranges, using synthetic valid and malformed files."""

import csv
import io
import random
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabinsight.plans.salary.jobs import load_salary_csv
from tabinsight.sources import record_borders, single_file, storage
from tabinsight.sources.large_csv import open_csv
from tabinsight.sources.schemas import SALARY_FIELDS
from tabinsight.sources.single_file import write_csv_file
from tabinsight.sources.storage import Storage
from tabinsight.sources.tables import create_literal_df
from tests.support.compare import assert_rows

TEXTS = [
    "plain",
    'a, "b"',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    "back\\slash\\",
    "£5 é \U0001f600",
    "",
    None,
]


def read_records_sequentially(content):
    """Return the record number, byte offset and fields of each record, as parsed by csv.reader.

    Each record spans the fewest lines the reader accepts. A malformed record consumes one line and its fields are None.
    """
    lines = content.split("\n")
    offsets = list(accumulate((len(line.encode()) + 1 for line in lines), initial=0))
    line_index, records = 0, []
    while line_index < len(lines):
        reader = csv.reader((line + "\n" for line in lines[line_index:]), strict=True)
        try:
            fields, lines_consumed = next(reader), reader.line_num
        except csv.Error:
            fields, lines_consumed = None, 1
        if fields != []:
            records.append((len(records), offsets[line_index], fields))
        line_index += lines_consumed
    return records


def to_reference_csv_bytes(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize("seed", range(3))
def test_block_read_matches_sequential_read_with_random_quoting(
    spark, tmp_path, tiny_blocks, seed
):
    tokens = [
        "word",
        "é",
        ",",
        "\n",
        "\r\n",
        '"',
        '""',
        '",',
        ',"',
        '\n"',
        '"\n',
        "filler\n" * 30,
    ]
    weights = [20, 3, 10, 10, 3, *[[4, 1, 0.2][seed]] * 6, 0.2]
    content = '\n\n"first\nheader",second\n' + "".join(
        random.Random(seed).choices(tokens, weights, k=6_000)
    )
    (tmp_path / "any.csv").write_bytes(content.encode())
    headers, records_df = open_csv(spark, str(tmp_path / "any.csv"))
    parsed_fields = F.when(
        ~F.col("reason").eqNullSafe("broken quoting or encoding"), F.col("texts")
    )
    expected = read_records_sequentially(content)
    assert headers == ["first\nheader", "second"] and any(
        fields is None for _, _, fields in expected
    )
    assert_rows(records_df.select("record_no", "byte_offset", parsed_fields), expected)


def test_resolves_record_boundaries_across_runs_within_one_block(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(record_borders, "RUN_BYTES", 1)
    rows = [
        ["id", "text"],
        *[[str(i), "line\n" * (25_000 if i == 9 else i % 4)] for i in range(12_000)],
    ]
    (tmp_path / "long.csv").write_bytes(to_reference_csv_bytes(rows))
    assert_rows(
        open_csv(spark, str(tmp_path / "long.csv")).records.select(
            "record_no", "texts"
        ),
        enumerate(rows),
    )


def test_unmatched_quote_or_invalid_byte_quarantines_at_most_one_record(
    spark, tmp_path, output, tiny_blocks
):
    edge_cases = {
        10: b'Pipe 5" fitter',
        990: b'Pipe 5" fitter',
        200: b'"Lead',
        600: b'"A, B"',
        700: b'"Lead',
        800: b"Caf\xe9",
    }
    header = ",".join(field.header for field in SALARY_FIELDS).encode()
    lines = [
        edge_cases.get(i, b"Analyst") + b",Mid,Expert,%d,EUR,1,2024" % i
        for i in range(1_000)
    ]
    (tmp_path / "pay.csv").write_bytes(b"\n".join([header, *lines]))
    loaded = {
        row.row_no: row
        for row in load_salary_csv(str(tmp_path / "pay.csv"), output).collect()
    }
    assert sorted(set(range(1_000)) - set(loaded)) == [200, 700, 800]
    assert all(row_no == row.salary for row_no, row in loaded.items())
    assert [loaded[i].job_title for i in (10, 600, 990)] == [
        'Pipe 5" fitter',
        "A, B",
        'Pipe 5" fitter',
    ]
    assert_rows(
        spark.read.parquet(output.path("quarantine")).select("row_no"),
        [(200,), (700,), (800,)],
    )


@pytest.fixture(
    params=[single_file.IN_PLACE, single_file.CONCAT, single_file.ONE_WRITER]
)
def any_storage(request, spark, monkeypatch):
    """Simulate each storage type on local disk. Hadoop's RawLocalFileSystem (no checksums) supports concat."""
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    if request.param != single_file.IN_PLACE:
        monkeypatch.setattr(Storage, "mounted_path", lambda *_: None)
    if request.param == single_file.CONCAT:
        monkeypatch.setattr(storage, "FILES_PER_CONCAT", 2)
        for setting, value in settings.items():
            spark.conf.set(setting, value)
    assert Storage(spark, "/").can_concat("/") == (request.param == single_file.CONCAT)
    yield
    for setting in settings:
        spark.conf.unset(setting)


def test_write_csv_file_sorts_rows_and_overwrites_only_on_success(
    spark, tmp_path, any_storage, many_partitions
):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(500)]
    df = create_literal_df(
        spark, random.Random(0).sample(rows, len(rows)), "line int, key_0 string"
    )
    path = tmp_path / "out put" / "texts.csv"
    columns = {"No.": "line", 'The "text", whole': "key_0"}

    write_csv_file(df.filter("line < 0"), str(path), columns, ["line"])
    assert path.read_bytes() == to_reference_csv_bytes([columns])
    write_csv_file(df, str(path), columns, ["line"])
    assert path.read_bytes() == to_reference_csv_bytes([columns, *rows])

    failing_df = df.repartition(2).withColumn(
        "key_0", F.expr("IF(line = 400, raise_error('lost'), '')")
    )
    with pytest.raises(PySparkException, match="lost"):
        write_csv_file(failing_df, str(path), columns, ["line"])
    assert path.read_bytes() == to_reference_csv_bytes([columns, *rows])
    assert list(path.parent.iterdir()) == [path]


def test_single_empty_field_is_not_written_as_blank_line(spark, tmp_path):
    rows = [(1, None), (2, "x"), (3, "")]
    write_csv_file(
        create_literal_df(spark, rows, "id int, text string"),
        str(tmp_path / "one.csv"),
        {"t": "text"},
        ["id"],
    )
    assert (tmp_path / "one.csv").read_bytes() == to_reference_csv_bytes(
        [["t"], [""], ["x"], [""]]
    )
