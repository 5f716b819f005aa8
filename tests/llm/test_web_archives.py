"""Web archive read and write tests. All pages are synthetic, and some packages are deliberately corrupted."""

import gzip
import json
import zipfile

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples
from txnrisk.llm.archive_reader import (
    base32_sha1,
    read_index,
    read_records,
    with_original_records,
)
from txnrisk.llm.archive_writer import write_archives
from txnrisk.sources.tables import create_local_dataframe

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def make_paths_df(spark, *paths):
    return create_local_dataframe(
        spark, [(path and str(path),) for path in paths], "path string"
    )


def make_warc_record(content_type, block):
    header = f"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n {content_type}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_third_party_package(path, archives, archive_compression=zipfile.ZIP_STORED):
    """Write a third-party-style package with a deflated index, multiple archives and a misleading ZIP comment."""
    index_lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 is the signature of the end record"
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), archive_compression)
            for i, record in enumerate(records):
                location = {
                    "offset": str(len(b"".join(records[:i]))),
                    "length": str(len(record)),
                    "filename": name,
                }
                index_lines.append(
                    f"key 2026 {json.dumps({'url': f'{name}/{i}', **location})}"
                )
        package.writestr(
            "indexes/index.cdxj", "\n".join(index_lines), zipfile.ZIP_DEFLATED
        )
    return path


def write_test_package(path, contents):
    with zipfile.ZipFile(path, "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
    return path


def read_payloads_and_error_count(spark, path):
    records = collect_dicts(
        read_records(read_index(make_paths_df(spark, path))), "offset"
    )
    return [row["payload"] for row in records if not row["error"]], sum(
        bool(row["error"]) for row in records
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, any_size):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 300_000),
        *[generate_text(1, 50)] * 40,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id} é\r\nX: y", html)
        for page_id, html in enumerate(htmls)
    ]
    packages_df = write_archives(
        with_conflicting_columns(make_pages_df(spark, rows)),
        str(tmp_path),
        package_bytes=5000,
    )
    records_df = read_records(read_index(packages_df), split_bytes=2000).withColumn(
        "digest", base32_sha1("payload")
    )
    with_page_id_df = records_df.selectExpr("*", "int(headers['page-id']) AS page_id")
    payloads = [(html or "").encode() for html in htmls]
    for row, payload in zip(
        collect_dicts(
            with_original_records(with_page_id_df, with_page_id_df.columns), "page_id"
        ),
        payloads,
        strict=True,
    ):
        original = row["original"] or row
        assert (original["payload"], original["page_id"]) == (
            payload,
            payloads.index(payload),
        )
        assert (row["record_type"], row["payload"]) == (
            ("response", payload) if original is row else ("revisit", b"")
        )
        assert (
            dict(row["headers"])["warc-payload-digest"] == f"sha1:{original['digest']}"
        )
        assert row["url"] == f"http://a.example/{row['page_id']}%20%C3%A9%0D%0AX:%20y"
    assert packages_df.count() > 2
    for (path,) in collect_tuples(packages_df, "path"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None


def test_handles_small_payloads_null_ids_duplicate_rows_and_empty_input(
    spark, tmp_path
):
    rows = [
        (1, None, "ab"),
        (2, None, "ab"),
        (3, None, "abc"),
        (3, None, "abc"),
        (None, None, "abc"),
        (4, "", "abc"),
    ]
    records_df = read_records(
        read_index(
            write_archives(
                make_pages_df(spark, rows), f"{tmp_path}/some", min_revisit_bytes=3
            )
        )
    )
    assert collect_tuples(records_df, "record_type", "url") == [
        ("response", "about:blank")
    ] * 5 + [("revisit", "about:blank")]
    assert (
        read_records(
            read_index(write_archives(make_pages_df(spark, []), f"{tmp_path}/none"))
        ).count()
        == 0
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_packages_by_byte_range(spark, tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    archives = {
        "é.warc": [
            make_warc_record("text/plain", b"one"),
            make_warc_record("text/plain", b"skipped"),
            make_warc_record("text/plain", b"two"),
        ],
        "b.warc.gz": [
            gzip.compress(
                make_warc_record("application/http; msgtype=response", CHUNKED_RESPONSE)
            )
        ],
    }
    path = write_third_party_package(tmp_path / "foreign.wacz", archives)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    index_df = read_index(make_paths_df(spark, path, path, None)).where(
        "url != 'é.warc/1'"
    )
    assert collect_tuples(read_records(index_df), "payload") == [
        (b"abcde",),
        (b"one",),
        (b"two",),
    ]


def test_reports_corruption_without_dropping_valid_records(spark, tmp_path):
    valid_record = gzip.compress(make_warc_record("text/plain", b"sound"))
    mixed_path = write_third_party_package(
        tmp_path / "a",
        {"a.warc.gz": [valid_record, valid_record[:-9], b"junk", valid_record]},
    )
    deflated_path = write_third_party_package(
        tmp_path / "b", {"b.warc.gz": [valid_record]}, zipfile.ZIP_DEFLATED
    )
    (truncated_path := tmp_path / "c").write_bytes(mixed_path.read_bytes()[:-70])
    (empty_path := tmp_path / "d").touch()
    records = collect_dicts(
        read_records(
            read_index(
                make_paths_df(
                    spark, mixed_path, deflated_path, truncated_path, empty_path
                )
            )
        ),
        "path",
        "offset",
    )
    assert [row["payload"] for row in records] == [
        b"sound",
        None,
        None,
        b"sound",
        None,
        None,
        None,
    ]
    assert all(
        (row["error"] is None) == (row["payload"] is not None) for row in records
    )


def test_malformed_index_line_does_not_affect_later_lines(spark, tmp_path):
    record = make_warc_record("text/plain", b"sound")
    location = {"filename": "a.warc", "offset": 0, "length": len(record)}
    invalid_entries = [
        [],
        location | {"offset": None},
        location | {"offset": 2**70},
        location | {"filename": "absent"},
    ]
    index_lines = [
        "junk",
        *(
            f"key 2026 {json.dumps(entry)}"
            for entry in [*invalid_entries, location | {"url": "\ud800", "mime": 7}]
        ),
    ]
    path = write_test_package(
        tmp_path / "a",
        {"archive/a.warc": record, "indexes/a.cdxj": "\n".join(index_lines)},
    )
    assert read_payloads_and_error_count(spark, path) == ([b"sound"], 5)


def test_parses_classic_cdx_index_using_header_legend(spark, tmp_path):
    unindexed_record = make_warc_record("text/plain", b"unlisted")
    indexed_record = make_warc_record("text/plain", b"listed")
    index = f" CDX N b a m S V g\nexample,a)/ 2026 http://a.example/ text/plain {len(indexed_record)} {len(unindexed_record)} a.warc\n"
    path = write_test_package(
        tmp_path / "a",
        {
            "archive/a.warc": unindexed_record + indexed_record,
            "indexes/index.cdx": index,
        },
    )
    assert collect_tuples(read_index(make_paths_df(spark, path)), "url", "mime") == [
        ("http://a.example/", "text/plain")
    ]
    assert read_payloads_and_error_count(spark, path) == ([b"listed"], 0)


def test_scans_unindexed_archives_in_place(spark, tmp_path):
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        generate_text(0, 300_000).encode(),
        *(b"%d" % n for n in range(500)),
    ]
    uncompressed_records = [
        make_warc_record("text/plain", payload) for payload in payloads
    ]
    contents = {
        "archive/a.warc": b"".join(uncompressed_records),
        "b.warc.gz": b"".join(map(gzip.compress, uncompressed_records)),
        "archive/empty.warc": b"",
    }
    assert read_payloads_and_error_count(
        spark, write_test_package(tmp_path / "a", contents)
    ) == (payloads * 2, 0)


def test_archive_scan_reports_unreadable_records(spark, tmp_path):
    record = make_warc_record("text/plain", b"sound")
    contents = {
        "indexes/index.cdx.gz": b"not compressed",
        "archive/cut.warc.gz": gzip.compress(record) + gzip.compress(record)[:-9],
        "archive/cut.warc": record + record[:-6],
        "archive/junk.warc": record + b"junk",
        "archive/together.warc.gz": gzip.compress(record + record),
    }
    assert read_payloads_and_error_count(
        spark, write_test_package(tmp_path / "a", contents)
    ) == ([b"sound"] * 3, 5)
