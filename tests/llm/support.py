"""Synthetic test documents, including the edge cases and column name collisions every operator must handle."""

import random
import re
import string

from pyspark.sql import functions as F

from tabinsight.sources.tables import create_literal_df
from tests.support.compare import get_physical_plan

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "Two\vWORDS",
    "É é \U0001f600 ﻿ x\x00y z\r\n",
    "x" * 70_000,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = "key _key _text _edit _salt digest count length ids score spans root site stratum node level a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, length=80):
    """Generate ``length`` random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return (
        "".join(word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words)
        .capitalize()
        .strip()
    )


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows for the texts and edge cases, plus a duplicate row, a reused ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose("long", 20_000)]))
    return [*rows, rows[0], (1, prose("reused id")), (None, prose("no id"))]


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    rows = [row if len(row) == 4 else (*row, "en", "web") for row in rows]
    df = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_colliding_columns(
        df.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def with_colliding_columns(df):
    return df.select("*", *[F.lit("mine").alias(name) for name in COLLIDING_COLUMNS])


def collect_texts(result_df, source_df):
    """Assert that the result preserves the source columns, then return its sorted ``(doc_id, text)`` pairs."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_runs_no_python(df):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
