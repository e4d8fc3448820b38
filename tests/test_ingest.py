"""Tests for ingesting files from disk. The corrupt files are synthetic."""

import csv
import gzip
import io
import json
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.jobs.ingest import ingest_exports, ingest_json
from moodtide.plans import activity, ingest
from moodtide.plans.common_sql import clean_text_sql
from moodtide.plans.ingest_sql import TYPED_RECORDS_SQL
from moodtide.sources.tables import replace_table
from tests.builders import (
    START,
    csv_bytes,
    build_export_file,
    record,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows, to_tuples

TEXT_WITH_SPECIAL_CHARS = 'She said "no",\r\nthen C:\\path\\'
LARGE_EXPORT_FILE = build_export_file(
    *[record(1000 + i, f"note {i}") for i in range(3000)]
)
FILES = {
    "a.csv.gzip": build_export_file(
        record("tweetid", lang="language"),
        record(1, TEXT_WITH_SPECIAL_CHARS, retweet_count="1e3", user_followers="nan"),
        record(2, width=15),
        record(90, width=14),
        record(91, lang="fr"),
        record(92, "http://t.example/x"),
        record("²"),
        record(10**25),
    ),
    "deep/er/b c%20.csv.gzip": gzip.compress(
        b"\r\n"
        + csv_bytes([record(3, "caf@@e \ufffd", width=22)], "\r\n").replace(
            b"@@", b"\xff\xfe"
        )
    ),
    "members.csv.gzip": build_export_file(record(4)) + build_export_file(record(4)),
    "cut.csv.gzip": LARGE_EXPORT_FILE[:-20],
    "checksum.csv.gzip": LARGE_EXPORT_FILE[:-8] + bytes(4) + LARGE_EXPORT_FILE[-4:],
    "plain.csv.gzip": csv_bytes([record(93)]),
    "empty.csv.gzip": b"",
    "other.csv.gz": build_export_file(record(94)),
    "upper.csv.GZIP": build_export_file(record(95)),
}


def test_ingest_discovers_casts_and_cleans_exports(spark, tmp_path):
    ingested = ingest_exports(
        spark, write_files(tmp_path / "raw", FILES), str(tmp_path / "clean")
    )
    assert ingested.rows_by_language == {"en": 5}
    assert_same_rows(
        ingested.tweets.select(
            "tweet_id",
            "text",
            "location",
            "retweet_count",
            "user_followers",
            "text_clean",
        ),
        [
            (1, TEXT_WITH_SPECIAL_CHARS, "", 1000, 0, "she said no then c path "),
            (2, "plain note", "", 0, 0, "plain note"),
            (3, "cafe \ufffd", "", 0, 0, "cafe "),
            (4, "plain note", "", 0, 0, "plain note"),
            (4, "plain note", "", 0, 0, "plain note"),
        ],
    )


def test_ingest_overwrites_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "clean")
    ingest_exports(
        spark,
        write_files(tmp_path / "first", {"a.gzip": build_export_file(record(1))}),
        output_dir,
    )
    ingest_exports(
        spark,
        write_files(tmp_path / "second", {"a.gzip": build_export_file(record(2))}),
        output_dir,
    )
    assert to_tuples(spark.read.parquet(output_dir).select("tweet_id")) == [(2,)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", FILES)
    with pytest.raises(InputError, match="not replaced"):
        ingest_exports(spark, raw_dir, str(tmp_path))
    assert (tmp_path / "raw" / "a.csv.gzip").exists()


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="Cannot read .*nowhere"):
        ingest_exports(spark, str(tmp_path / "nowhere"), str(tmp_path / "clean"))


def test_raw_directory_with_success_marker_is_not_overwritten(spark, tmp_path):
    raw_dir = write_files(tmp_path, {"_SUCCESS": b"", "a.gzip": LARGE_EXPORT_FILE})
    with pytest.raises(InputError, match="not replaced"):
        replace_table(spark.range(1), raw_dir)
    assert (tmp_path / "a.gzip").exists()


def test_output_directory_containing_input_is_not_overwritten(spark, tmp_path):
    with pytest.raises(InputError, match="contains the input"):
        replace_table(replace_table(spark.range(1), str(tmp_path)), str(tmp_path))
    with pytest.raises(InputError, match="contains the input"):
        ingest_exports(
            spark,
            write_files(tmp_path / "raw", {"a.gzip": LARGE_EXPORT_FILE}),
            str(tmp_path),
        )


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    assert (
        len(
            replace_table(
                spark.range(0, 5, 1, 1), str(tmp_path), rows_per_file=2
            ).inputFiles()
        )
        == 3
    )
    with pytest.raises(Exception, match="lost executor"):
        replace_table(
            spark.range(3).select(
                F.raise_error("lost executor").cast("int").alias("id")
            ),
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_activity_jobs_preserve_author_likes_and_collection_time(spark, tmp_path):
    collected_at_noon = {"collected_at": "2022-03-01 12:00:00"}
    first_batch = [
        record(1, like_count="1", **collected_at_noon),
        record(2, width=15, user_id="x"),
        *map(record, range(3, 12)),
    ]
    second_batch = [
        record(
            1,
            user_id="7",
            user_name="ana",
            like_count="2.5",
            retweet_count="90",
            **collected_at_noon,
        ),
        record(1),
    ]
    files = {
        "b.gzip": build_export_file(*second_batch),
        "a.gzip": build_export_file(*first_batch),
    }
    rows = [
        {"path": path, "modified_at": START, "content": content}
        for path, content in files.items()
    ]
    expected = [
        (1, 7, "ana", 90, 2, START.replace(hour=12), 2, True),
        (2, None, None, 0, None, START, 1, False),
    ]
    result_df = activity.run_activity_jobs(
        spark, write_tables(tmp_path, {"export_files": rows})
    )
    assert_same_rows(
        result_df,
        expected
        + [(tweet_id, None, None, 0, 0, START, 1, False) for tweet_id in range(3, 12)],
    )


def test_json_and_csv_ingest_produce_same_table(spark, tmp_path):
    line = json.dumps(
        {
            "lang": "en",
            "text": TEXT_WITH_SPECIAL_CHARS,
            "tweet_id": 2**62 + 1,
            "created_at": "2022-03-01 10:00:00",
        }
    )
    lines = f"{line}\nnotice\n\n{line[:-5]}\n{{'tweet_id': 1, 'lang': 'en', 'text': 'quotes'}}\n".encode()
    gzip_files = dict.fromkeys(
        ["sub/b.jsonl.gz", "_late/c.jsonl.gz"], gzip.compress(lines)
    )
    json_dir = write_files(
        tmp_path / "json",
        {"a.jsonl": lines, ".d.jsonl": lines, "_SUCCESS": b""} | gzip_files,
    )
    csv_dir = write_files(
        tmp_path / "csv",
        {
            "a.gzip": build_export_file(
                *[record(2**62 + 1, TEXT_WITH_SPECIAL_CHARS)] * 4
            )
        },
    )
    assert_same_rows(
        ingest_json(spark, json_dir, str(tmp_path / "one")).tweets.drop("file_path"),
        ingest_exports(spark, csv_dir, str(tmp_path / "other")).tweets,
    )
