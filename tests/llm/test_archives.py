"""Round-trip tests for WARC archives and their derivatives. All records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import tracemalloc
import uuid
import zlib
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabinsight.llm import warc
from tabinsight.llm.derivatives import build_derivatives, derive_records
from tabinsight.llm.page_text import parse_page
from tabinsight.llm.responses import read_response_parts, read_response
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import with_colliding_columns

PAGE = (
    "<title>Caf&eacute;\n news</title><style>p{}</style><script>'</p>'</script><!-- <p>no</p> -->"
    "<p title='a > b'>1 < 2, <b>très</b> <A class=x HREF='/a?b=1&amp;c'>true</a><br>Bye"
)
TEXT = "Café news\n1 < 2, très true\nBye"
MARKUP = [
    *[
        "<p>",
        "<b>",
        "<i t='a > b'>",
        "<a href='/x'>",
        "<title>",
        "<script>",
        "</script",
        "<template",
        "-card>",
        "<!--",
    ],
    *[
        "-->",
        "&amp;",
        "&am",
        "p;",
        "&#10;",
        "<",
        ">",
        " ",
        "\n",
        " " * 40,
        "w" * 40,
        "é",
        "\U0001f600",
    ],
]
RECORD_SCHEMA = f"headers {warc.HEADERS_SCHEMA}, block binary"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(payload, *header_lines):
    return "\r\n".join(["HTTP/1.1 200 OK", *header_lines, "", ""]).encode() + payload


def fields(record_type, name, *extra_headers):
    uri_header = ("WARC-Target-URI", f"http://{name}.example/")
    return [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", f"<urn:{name}>"),
        uri_header,
        *extra_headers,
    ]


def serialise_warc_record(headers, block):
    header_lines = [
        f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))]
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def test_parse_page_extracts_text_title_and_links():
    assert parse_page(PAGE) == {
        "title": "Café news",
        "links": ["/a?b=1&c"],
        "text": TEXT,
    }
    assert parse_page("<a " * 50_000 + "<script>" * 50_000)["links"] == []


def test_decodes_transfer_and_character_encodings():
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"5;note\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    header_lines = [
        "content-type: TEXT/html; charset=ISO-8859-1",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    ]
    assert read_response(response(chunked, *header_lines))["text"] == TEXT
    assert read_response(response(b"broken", *header_lines))["problem"].startswith(
        "unreadable payload"
    )
    assert (
        read_response(response(b"a\xff", "Content-Type: text/plain; charset=unheard"))[
            "text"
        ]
        == "a�"
    )


def test_text_is_not_silently_dropped():
    assert (
        parse_page("<template-card>a</template-card><template>no</template><p>b")[
            "text"
        ]
        == "a\nb"
    )
    header_lines = ["Content-Type: text/plain", "Content-Encoding: gzip"]
    members = gzip.compress(b"one ") + gzip.compress(b"two")
    assert (
        read_response(response(members + b"\r\n", *header_lines))["text"] == "one two"
    )
    for truncated in (
        response(members[:-12], *header_lines),
        response(b"9\r\nhalf", header_lines[0], "Transfer-Encoding: chunked"),
    ):
        assert read_response(truncated)["problem"] == "unreadable payload: cut off"


@pytest.mark.parametrize(
    "pack",
    [bytes, partial(gzip.compress, compresslevel=0)],
    ids=["plain", "gzip members"],
)
def test_split_reads_handle_nested_archives(spark, tmp_path, monkeypatch, pack):
    rng = random.Random(1)
    nested_archive = b"".join(
        pack(serialise_warc_record(fields("response", "inner"), rng.randbytes(200)))
        for _ in range(150)
    )
    blocks = [
        nested_archive if i % 40 == 20 else rng.randbytes(rng.randrange(3_000))
        for i in range(120)
    ]
    records = [
        pack(serialise_warc_record(fields("response", i), block))
        for i, block in enumerate(blocks)
    ]
    (tmp_path / "a 100%.warc").write_bytes(b"".join(records))

    actual = (
        warc.read_archives(spark, str(tmp_path), range_bytes=20_000)
        .orderBy("part", "offset")
        .collect()
    )
    assert [row.block for row in actual] == blocks and len(
        {row.part for row in actual}
    ) >= 6
    monkeypatch.setattr(warc, "_opens_directly", lambda _: False)
    assert [
        row.block for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == blocks


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip members"])
def test_parser_recovers_after_corrupt_records(pack):
    valid_record = serialise_warc_record(
        fields("response", "a", ("Note", "folded\r\n  line")), b"WARC/1.0\r\n\r\n"
    )
    parts = [
        valid_record,
        b"junk\nmore\n",
        b"WARC/1.0\r\n\r\nx\n",
        valid_record,
        valid_record[:-9],
    ]
    actual = list(warc.parse_archive(io.BytesIO(b"".join(map(pack, parts)))))
    expected_problems = [
        None,
        "bytes outside a record",
        "no usable length",
        None,
        "cut off",
    ]
    assert [row.get("problem") for row in actual] == expected_problems
    assert (
        actual[1]["offset"] == len(valid_record)
        and dict(actual[3]["headers"])["Note"] == "folded line"
    )
    assert (
        list(warc.parse_archive(io.BytesIO(gzip.compress(valid_record)[:-20])))[-1][
            "problem"
        ]
        == "broken compression"
    )


def test_arbitrary_bytes_round_trip(spark, tmp_path):
    blocks = [bytes(range(256)) * 70_000, b"", b"\r\n\r\n"]
    df = create_literal_df(spark, zip(blocks), "content binary")
    warc.write_archives(
        df.select(warc.record({}, df.content).alias("r")).select("r.*"),
        str(tmp_path / "out"),
    )
    actual = (
        warc.read_archives(spark, str(tmp_path / "out"))
        .select("block", warc.header("warc-block-digest"))
        .collect()
    )
    assert sorted(actual) == sorted((block, digest(block)) for block in blocks)

    members = []
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    expected = [
        serialise_warc_record([("WARC-Block-Digest", digest(block))], block)
        for block in blocks
    ]
    assert sorted(filter(None, members)) == sorted(
        record.replace(b"1.0", b"1.1", 1) for record in expected
    )


def test_derived_records_reference_source_responses(spark, tmp_path):
    page = response(PAGE.encode(), "Content-Type: text/html", "Via: 1", "Via: 2")
    image = response(b"\x89PNG")
    crawl = [
        (fields("request", "ignored"), b"GET / HTTP/1.1"),
        (
            fields(
                "response",
                "page",
                ("WARC-Date", "2026-01-01T00:00:00Z"),
                ("WARC-Block-Digest", digest(page)),
            ),
            page,
        ),
        (
            fields(
                "Response",
                "image",
                ("WARC-Block-Digest", digest(b"x")),
                ("WARC-Payload-Digest", "md5:00"),
            ),
            image,
        ),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(serialise_warc_record(*record)) for record in crawl)
    )
    (tmp_path / "crawl" / "b.warc").write_bytes(serialise_warc_record(*crawl[1])[:-9])
    rejects = build_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "derived")
    ).collect()
    assert [(row.file[-6:], row.offset, row.problem) for row in rejects] == [
        ("b.warc", 0, "cut off")
    ]

    derived = {}
    for row in warc.read_archives(
        spark, str(tmp_path / "derived" / "{metadata,conversion}")
    ).collect():
        headers = dict(row.headers)
        assert (
            headers["WARC-Block-Digest"] == digest(row.block)
            and f"/{headers['WARC-Type']}/" in row.file
        )
        derived[headers["WARC-Refers-To"], headers["WARC-Type"]] = headers, row.block
    assert sorted(derived) == [
        ("<urn:image>", "metadata"),
        ("<urn:page>", "conversion"),
        ("<urn:page>", "metadata"),
    ]
    (
        (_, image_metadata),
        (conversion_headers, text),
        (metadata_headers, page_metadata),
    ) = (derived[key] for key in sorted(derived))
    expected_id = uuid.uuid5(uuid.NAMESPACE_URL, "conversion of <urn:page>")
    assert (
        text.decode() == TEXT
        and metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        == f"<{expected_id.urn}>"
    )
    assert (
        conversion_headers["WARC-Date"],
        conversion_headers["Source-Payload-Digest"],
    ) == (crawl[1][0][3][1], digest(PAGE.encode()))
    page_metadata, image_metadata = json.loads(page_metadata), json.loads(
        image_metadata
    )
    assert [tuple(field.values()) for field in page_metadata["source"]["headers"]][
        :-1
    ] == crawl[1][0]
    assert [field["value"] for field in page_metadata["http"]["headers"]] == [
        "text/html",
        "1",
        "2",
    ]
    assert (
        page_metadata["source"]["block_digest_verified"]
        and not image_metadata["source"]["block_digest_verified"]
    )
    assert image_metadata["payload"] == {"digest": "md5:00", "length": 4}


def test_writes_one_folder_per_type_and_refuses_to_overwrite(spark, tmp_path):
    image_df = create_literal_df(
        spark, [(fields("response", "image"), response(b"\x89PNG"))], RECORD_SCHEMA
    )
    write = partial(
        warc.write_archives_by_type,
        derive_records(image_df),
        str(tmp_path),
        ["metadata", "conversion"],
    )
    write()
    counts = {
        folder.name: warc.read_archives(spark, str(folder)).count()
        for folder in tmp_path.iterdir()
    }
    assert counts == {"metadata": 1, "conversion": 0}
    with pytest.raises(FileExistsError, match="metadata, conversion"):
        write()


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MARKUP), max_size=25).map("".join),
    st.integers(1, 50),
    st.booleans(),
)
def test_incremental_parse_matches_full_parse_for_any_part_size(
    markup, part_bytes, use_utf16
):
    charset = "utf-16" if use_utf16 else "utf-8"
    header_lines = [
        f"Content-Type: text/html; charset={charset}",
        "Content-Encoding: gzip",
    ]
    parts = list(
        read_response_parts(
            response(gzip.compress(markup.encode(charset)), *header_lines), part_bytes
        )
    )
    assert "".join(part["text"] for part in parts) == parse_page(markup)["text"]
    assert [link for part in parts for link in part["links"]] == parse_page(markup)[
        "links"
    ]


@pytest.mark.parametrize(
    ("opening", "characters"), [(b"<b>", 20_000_003), (b"<script>", 3)]
)
def test_memory_is_bounded_regardless_of_decompressed_size(
    monkeypatch, opening, characters
):
    monkeypatch.setattr("tabinsight.llm.page_text._HELD_CHARACTERS", 100_000)
    compressed = gzip.compress(opening + b"x" * 20_000_000 + b"</script>end", 1)
    block = response(compressed, "Content-Type: text/html", "Content-Encoding: gzip")
    tracemalloc.start()
    try:
        assert (
            sum(len(part["text"]) for part in read_response_parts(block, 100_000))
            == characters
        )
        assert tracemalloc.get_traced_memory()[1] < 3_000_000
    finally:
        tracemalloc.stop()
    assert [
        part.get("problem") for part in read_response_parts(block[:-9], 100_000)
    ] == ["unreadable payload: cut off"]


def test_large_response_produces_linked_records_per_part(spark):
    large_response_df = create_literal_df(
        spark, [(fields("response", "large"), PAGE.encode())], RECORD_SCHEMA
    )
    derived = {}
    for row in derive_records(large_response_df, part_bytes=70).collect():
        derived[row.record_type, dict(row.headers)["Source-Part"]] = {
            **dict(row.headers),
            "block": row.block,
        }
    conversions, metadata = (
        [derived.pop((record_type, f"{part}/3")) for part in (1, 2, 3)]
        for record_type in ("conversion", "metadata")
    )
    assert (
        not derived
        and b"".join(record["block"] for record in conversions).decode() == TEXT
    )
    assert [record["WARC-Concurrent-To"] for record in metadata] == [
        record["WARC-Record-ID"] for record in conversions
    ]
    assert len({record["WARC-Record-ID"] for record in conversions + metadata}) == 6
    assert {record["WARC-Refers-To"] for record in conversions + metadata} == {
        "<urn:large>"
    }


def test_derive_records_handles_edge_cases(spark):
    empty_record = (
        fields("response", "empty"),
        response(b"", "Content-Type: text/html"),
    )
    long_record = ([("WARC-Type", "response")], b"<p>" + b"word " * 400_000)
    rows = [
        empty_record,
        empty_record,
        long_record,
        (None, b"x"),
        (fields("response", "none"), None),
        ([(None, None)], b"x"),
    ]
    derived = derive_records(
        with_colliding_columns(create_literal_df(spark, rows, RECORD_SCHEMA))
    ).collect()
    conversions = [row for row in derived if row.record_type == "conversion"]
    lengths_and_refs = sorted(
        (len(row.block), dict(row.headers)["WARC-Refers-To"][:10])
        for row in conversions
    )
    assert len(derived) == 6 and lengths_and_refs == [
        (0, "<urn:empty"),
        (0, "<urn:empty"),
        (1_999_999, "<urn:uuid:"),
    ]
    assert derive_records(create_literal_df(spark, [], RECORD_SCHEMA)).isEmpty()
