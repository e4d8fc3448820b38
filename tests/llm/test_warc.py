"""Tests for WARC write/read round trips and record recovery from deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.errors import InputError
from moodtide.llm import queries
from moodtide.llm.warc import (
    archived_pages,
    intact_records,
    quarantined_gaps,
    read_archives,
    write_archives,
)
from moodtide.llm.warc_salvage import recover_records
from tests.llm.corpora import assert_rows, build_pages, generate_text, stored_rows


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_uncompressed_record(block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:{digest(block)}"
    )
    return b"\r\n\r\n".join(
        [f"{header}\r\nContent-Length: {len(block)}".encode(), block, b""]
    )


BLOCKS = [generate_text(i, 10 + 700 * (i % 3)).encode() for i in range(6)]


def test_round_trip_query_returns_metadata_for_every_page(spark, data_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(stored_rows(data_dir, "pages", "page_id", "html")):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert_rows(queries.archive_round_trip(spark, data_dir), expected)


def test_round_trip_handles_edge_case_pages(spark, tmp_path):
    nested_warc = f"é\0\r\n\r\n{build_uncompressed_record(b'inner').decode()}"
    large_html = "x" * 17_000_000
    cases = [
        ((5, "http://a/5", nested_warc), "http://a/5", -3),
        (
            (-3, "http://a/ b\r\nWARC-Type: x", nested_warc),
            "http://a/%20b%0D%0AWARC-Type:%20x",
            None,
        ),
        ((None, "http://a/ü", nested_warc), "http://a/ü", -3),
        ((6, None, None), "about:blank", None),
        ((7, "", ""), "", 6),
        ((8, "u", "twice"), "u", None),
        ((8, "u", "twice"), "u", None),
        ((9, "u", large_html), "u", None),
    ]
    write_archives(build_pages(spark, [page for page, _, _ in cases]), str(tmp_path))
    expected = []
    for (page_id, _, html), url, refers_to in cases:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", b"")
        )
        expected.append(
            (
                page_id,
                url,
                refers_to,
                *type_and_payload,
                len(payload),
                digest(payload),
                None,
            )
        )
    columns = "page_id url refers_to record_type payload payload_bytes payload_digest damage".split()
    assert_rows(read_archives(spark, str(tmp_path)).select(columns), expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(cases)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    write_archives(
        build_pages(
            spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
        ),
        str(tmp_path),
        3,
    )
    records_df = read_archives(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_rows(records_df, [(1, None), (2, None), (3, None), (4, 3)])


def test_pages_are_restored_unless_response_record_is_missing(spark, tmp_path):
    rows = [(n, f"u{n}", "é same") for n in (1, 2, 3, None)] + [
        (4, "u", "twice"),
        (4, "u", "twice"),
        (5, "u", "twice"),
    ]
    write_archives(
        build_pages(spark, [*rows, (6, "u", "lost"), (7, "u", "lost")]), str(tmp_path)
    )
    records_df = intact_records(read_archives(spark, str(tmp_path))).filter(
        "page_id IS DISTINCT FROM 6"
    )
    assert_rows(archived_pages(records_df), [*rows, (7, "u", None)])
    assert_rows(archived_pages(records_df.filter("false")), [])


def test_third_party_revisit_records_are_resolved_by_digest(spark, tmp_path):
    def build_http_record(record_type, name, payload):
        headers = (
            f"{record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: {name}"
        )
        headers += f"\r\nWARC-Payload-Digest: sha1:{digest(latin1_payload)}"
        return build_uncompressed_record(b"HTTP/1.1 200 OK\r\n\r\n" + payload).replace(
            b"resource", headers.encode()
        )

    latin1_payload = "café au lait".encode("latin-1")
    (tmp_path / "a.warc").write_bytes(
        build_http_record("response", "a", latin1_payload)
        + build_http_record("revisit", "b", b"")
        + build_uncompressed_record(b"c")
    )
    pages = archived_pages(
        intact_records(read_archives(spark, str(tmp_path)))
    ).collect()
    assert {page.url: page.html for page in pages} == dict.fromkeys(
        "ab", "caf\ufffd au lait"
    )
    assert len({page.page_id for page in pages} - {None}) == 2


def test_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    write_archives(
        build_pages(spark, [(1, "u", "one"), (2, "u", "two")]),
        "viewfs://archives/crawl/today",
    )
    records_df = read_archives(spark, "viewfs://archives/crawl/today").select(
        "page_id", "payload"
    )
    assert_rows(records_df, [(1, b"one"), (2, b"two")])


def test_write_accepts_empty_table_and_rejects_nonempty_directory(spark, tmp_path):
    write_archives(build_pages(spark, []), str(tmp_path))
    assert_rows(read_archives(spark, str(tmp_path)), [])
    with pytest.raises(InputError, match="not empty"):
        write_archives(build_pages(spark, []), str(tmp_path))


def test_only_corrupted_record_is_quarantined(spark, tmp_path):
    write_archives(
        build_pages(
            spark,
            [(page_id, "u", generate_text(page_id, 200)) for page_id in range(12)],
        ),
        str(tmp_path),
    )
    target = read_archives(spark, str(tmp_path)).filter("offset > 0").first()
    with open(target.path.removeprefix("file:"), "r+b") as archive:
        archive.seek(target.offset + 100)
        archive.write(bytes(20))
    entries_df = read_archives(spark, str(tmp_path))
    assert_rows(
        intact_records(entries_df).select("page_id"),
        [(n,) for n in range(12) if n != target.page_id],
    )
    assert_rows(
        quarantined_gaps(entries_df).drop("damage"),
        [(target.path, target.offset, target.length)],
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.floats(0.05, 0.9),
    st.sampled_from(["cut", "beheaded", "garbage"]),
)
def test_recovers_all_uncorrupted_records(
    compressed, corrupt_index, cut_fraction, corruption_type
):
    records = [
        (
            gzip.compress(build_uncompressed_record(block))
            if compressed
            else build_uncompressed_record(block)
        )
        for block in BLOCKS
    ]
    cut_offset = int(cut_fraction * len(records[corrupt_index]))
    corrupted = {
        "cut": records[corrupt_index][:cut_offset],
        "beheaded": records[corrupt_index][cut_offset:],
        "garbage": b"\x1f\x8b\x08WARC/1.0\r\n?" * 9,
    }
    records[corrupt_index] = corrupted[corruption_type]
    entries = list(recover_records(io.BytesIO(b"".join(records)), 10**6))
    offsets = accumulate(map(len, records), initial=0)
    assert [(entry.offset, entry.length) for entry in entries] == list(
        zip(offsets, map(len, records))
    )
    assert [entry.block for entry in entries] == [
        None if n == corrupt_index else block for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize(
    "first, damage",
    [
        (
            build_uncompressed_record(b"abc").replace(b"abc", b"abd"),
            "block digest differs",
        ),
        (
            build_uncompressed_record(b"abc").replace(b"Length: 3", b"Length: 30"),
            "record does not end at its content length",
        ),
        (
            build_uncompressed_record(b"abc").replace(b"Length: 3", b"Length: x"),
            "no content length",
        ),
        (build_uncompressed_record(bytes(2000)), "record is too large"),
        (
            gzip.compress(build_uncompressed_record(bytes(2000))),
            "gzip member is too large",
        ),
        (gzip.compress(b"no record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_validation_reports_its_failure_reason(first, damage):
    entries = recover_records(
        io.BytesIO(
            first
            + gzip.compress(
                build_uncompressed_record(b"one") + build_uncompressed_record(b"two")
            )
        ),
        1000,
    )
    assert [entry.damage or entry.block for entry in entries] == [
        damage,
        b"one",
        b"two",
    ]


def test_incorrect_content_lengths_do_not_cause_read_amplification():
    class CountingStream(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            data = super().read(size)
            self.bytes_read += len(data)
            return data

    bad_length_record = build_uncompressed_record(bytes(50_000)).replace(
        b"Length: 50000", b"Length: 9000000"
    )
    archive = CountingStream(
        bad_length_record * 200 + build_uncompressed_record(b"last")
    )
    assert [entry.block for entry in recover_records(archive, 10**7)] == [None, b"last"]
    assert archive.bytes_read < 2 * len(archive.getvalue())
