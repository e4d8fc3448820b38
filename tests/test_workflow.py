"""End-to-end workflow tests for the Python API and the CLI, using synthetic tweets."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodtide import cli, workspace
from moodtide.errors import InputError
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.jobs.reports import evaluate_predictions, report_trends
from moodtide.jobs.workflow import STAGES, Workflow
from moodtide.plans import opinion
from moodtide.plans.models import run_all_jobs
from tests.builders import build_export_file, serialize_hashtags, record, write_files
from tests.compare import assert_same_rows, to_tuples

TEXTS = (
    "war in the city",
    "war again",
    "war at night",
    "peace for the city",
    "peace now",
    "the city at night",
)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    records = [
        record(
            tweet_id,
            TEXTS[tweet_id % 6],
            location="Kyiv",
            hashtags=serialize_hashtags("Aid"),
            retweet_count="2",
        )
        for tweet_id in range(300)
    ]
    files = {
        "a.gzip": build_export_file(*records[:200]),
        "more/b.gzip": build_export_file(*records[200:]),
    }
    return write_files(tmp_path_factory.mktemp("raw"), files)


@pytest.fixture(scope="module")
def finished(spark, raw, tmp_path_factory):
    workflow = Workflow(spark, raw, str(tmp_path_factory.mktemp("output")))
    timings = workflow.run()
    assert [timing.stage for timing in timings] == list(STAGES)
    assert timings[0].rows == 300 and all(
        timing.rows_per_second > 0 for timing in timings
    )
    return workflow


@pytest.fixture
def command(spark, monkeypatch):
    """Return a CLI runner that simulates a separate process, so it cleans up only its own scratch tables."""
    monkeypatch.setattr(workspace, "_RUN_NAME", f"{workspace._RUN_NAME}-command")
    monkeypatch.setattr(workspace, "_run_folders", set())
    return lambda *args: cli.main(list(map(str, args)))


def test_workflow_produces_expected_counts_and_reports(finished):
    counts = {row.sentiment: row for row in finished.row_counts().collect()}
    assert {name: row.clean_rows for name, row in counts.items()} == {
        "negative": 150,
        "positive": 100,
        "neutral": 50,
    }
    assert all(
        0 < row.correct_rows == row.test_rows == row.trend_rows < row.clean_rows
        for row in counts.values()
    )
    reports = {"daily", "country", "hashtag", "engagement"}
    assert {path.name for path in Path(finished.trends).iterdir()} == reports | {
        "charts"
    }
    assert {
        path.name for path in Path(finished.trends, "charts").iterdir()
    } == reports | {"peaks"}


def test_chart_tables_match_individual_queries(spark, data_dir):
    charts = opinion.publish_chart_tables(spark, data_dir).withColumn(
        "date", F.try_to_date("item")
    )
    daily, engagement = (
        charts.where(F.col("chart") == name).orderBy("position")
        for name in ("daily", "engagement")
    )
    assert to_tuples(daily.select("date", *SENTIMENTS)) == to_tuples(
        opinion.daily_sentiment(spark, data_dir)
    )
    countries = opinion.country_sentiment(spark, data_dir).select(
        "user_location", "position", *SENTIMENTS
    )
    assert_same_rows(
        charts.where("chart = 'country'").select("item", "position", *SENTIMENTS),
        countries,
    )
    hashtags = opinion.top_hashtag_sentiment(spark, data_dir).groupBy(
        "hashtag", "position"
    )
    hashtags = (
        hashtags.pivot("sentiment", list(SENTIMENTS)).sum("occurrences").fillna(0)
    )
    assert_same_rows(
        charts.where("chart = 'hashtag'").select("item", "position", *SENTIMENTS),
        hashtags,
    )
    days = opinion.daily_engagement(spark, data_dir)
    peaks = opinion.engagement_top_peaks(spark, data_dir)
    assert_same_rows(engagement.select(days.columns), days)
    assert_same_rows(
        engagement.select("date", "peak_label").dropna(),
        peaks.select("date", "day_label"),
    )


def test_rerun_is_idempotent(finished):
    counts_before = to_tuples(finished.row_counts())
    finished.run()
    assert_same_rows(finished.row_counts(), counts_before)


def test_run_resumes_from_later_stage_without_raw_exports(finished, command, capsys):
    counts_before = to_tuples(finished.row_counts())
    assert (
        command("run", "gone", Path(finished.model).parents[1], "--start-at", "trends")
        == 0
    )
    assert "trend_rows" in capsys.readouterr().out
    assert_same_rows(finished.row_counts(), counts_before)
    with pytest.raises(InputError, match="no stage"):
        finished.run("publish")


def test_evaluation_maps_class_names_and_orders_by_label(spark, finished, tmp_path):
    evaluation = evaluate_predictions(spark, finished.predictions, str(tmp_path))
    assert evaluation.class_names == {0.0: "negative", 1.0: "positive", 2.0: "neutral"}
    labels = [row.label for row in evaluation.report.collect()]
    assert labels == [None] * 5 + [0.0] * 6 + [1.0] * 6 + [2.0] * 6


def test_reports_raise_on_invalid_input(spark, finished, tmp_path):
    with pytest.raises(InputError, match="has no column label"):
        evaluate_predictions(spark, finished.clean_tweets, str(tmp_path))
    with pytest.raises(InputError, match="Cannot read .*nowhere"):
        report_trends(
            spark, finished.predictions, str(tmp_path / "nowhere"), str(tmp_path)
        )


def test_run_all_jobs_on_sample_exports(spark, data_dir):
    counts = run_all_jobs(spark, data_dir).toPandas()
    assert len(counts) == 3
    assert (counts.correct_rows <= counts.test_rows).all() and (
        counts.test_rows <= counts.trend_rows
    ).all()
    assert counts.test_rows.sum() / counts.clean_rows.sum() == pytest.approx(
        0.2, abs=0.06
    )
    assert counts.correct_rows.sum() > 0.85 * counts.test_rows.sum()


def test_cli_batch_and_stream_scoring(spark, finished, command, tmp_path):
    assert (
        command(
            "score",
            finished.clean_tweets,
            finished.model,
            tmp_path / "daily",
            "--by-day",
        )
        == 0
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/daily").drop("date")) == [
        (300, 100, 150, 50, 300)
    ]

    inbox = write_files(
        tmp_path / "inbox",
        {"a.jsonl": b'{"tweet_id": 1, "lang": "en", "text": "Peace now"}\n{"cut'},
    )
    assert (
        command("stream", "score", inbox, tmp_path / "feed", "--model", finished.model)
        == 0
    )
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/feed/table").select("tweet_id", "predicted")
    ) == [(1, "positive")]


def test_stream_scores_each_file_exactly_once_including_hidden_files(
    spark, finished, command, tmp_path
):
    line = b'{"tweet_id": %d, "lang": "en", "text": "Peace now"}\n'
    file_batches = [
        {"a.jsonl": line % 1, "_b.jsonl": line % 2},
        {".c.jsonl": line % 3, "_late/d.jsonl": line % 4},
        {},
    ]
    for files in file_batches:
        inbox = write_files(tmp_path / "inbox", files)
        assert (
            command(
                "stream", "score", inbox, tmp_path / "feed", "--model", finished.model
            )
            == 0
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feed/table").select("tweet_id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_stream_ingest_with_trigger_interval_picks_up_new_files(
    spark, command, tmp_path
):
    def wait_for_path(path):
        deadline = time.monotonic() + 90
        while (
            not path.exists()
            and not ingest_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    inbox = write_files(tmp_path / "inbox", {"a.gzip": build_export_file(record(1))})
    job_dir = tmp_path / "job"
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            command, "stream", "ingest", inbox, job_dir, "--every", "1 second"
        )
        try:
            wait_for_path(job_dir / "checkpoint/commits/0")
            shutil.move(
                write_files(
                    tmp_path / "_late", {"b.gzip": build_export_file(record(2))}
                ),
                inbox,
            )
            wait_for_path(job_dir / "checkpoint/commits/1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert ingest_future.result() == 0
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/table").select("tweet_id"), [(1,), (2,)]
    )


def test_stream_compacts_to_plain_parquet_and_can_resume(
    spark, awkward_dir, command, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    tweets_path = f"{awkward_dir}/tweets.parquet"
    for file_names in (["a.parquet", "b.parquet"], ["c.parquet"]):
        write_files(inbox, dict.fromkeys(file_names, Path(tweets_path).read_bytes()))
        assert (
            command(
                "stream",
                "latest-tweets",
                inbox,
                tmp_path / "job",
                "--files-per-batch",
                1,
                "--compact",
            )
            == 0
        )
        compacted_df = spark.read.parquet(capsys.readouterr().out.strip())
        assert_same_rows(
            compacted_df.select("tweet_id"),
            spark.read.parquet(tweets_path).select("tweet_id").distinct(),
        )


def test_merge_command_can_be_rerun(spark, raw, awkward_dir, command, tmp_path, capsys):
    merge_args = (
        "merge",
        raw,
        tmp_path,
        "--start-from",
        f"{awkward_dir}/tweets.parquet",
    )
    assert command(*merge_args) == 0
    assert command(*merge_args, "--compact") == 0
    merged_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_same_rows(
        merged_df.groupBy("origin").count(), [("replaced", 300), ("kept", 2)]
    )


def test_fetches_in_monthly_store_match_activity_output(spark, raw, command, tmp_path):
    assert (
        command(
            "ingest", raw, tmp_path / "fetches", "--fetches", "--rows-per-file", 100
        )
        == 0
    )
    assert command("compact", tmp_path / "fetches", tmp_path / "store") == 0
    assert command("activity", raw, tmp_path / "activity") == 0
    compacted_df = spark.read.parquet(f"{tmp_path}/store/current").drop("month")
    assert_same_rows(compacted_df, spark.read.parquet(f"{tmp_path}/activity/fetches"))
    assert compacted_df.count() == 300


def test_validation_stores_every_raw_field(spark, raw, command, tmp_path):
    assert command("validate", raw, tmp_path) == 0
    assert {f"c{position}" for position in range(18)} < set(
        spark.read.parquet(str(tmp_path)).columns
    )


def test_named_query_writes_output_and_cleans_up_scratch_tables(
    spark, awkward_dir, command, tmp_path
):
    assert (
        command("query", "language_distribution", awkward_dir, "--output", tmp_path)
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 10
    assert not Path(
        workspace.get_shared_folder(spark).removeprefix("file:"), workspace._RUN_NAME
    ).exists()


def test_cli_exits_with_error_message_on_invalid_input(
    finished, command, tmp_path, capsys
):
    output_paths = (tmp_path / "model", tmp_path / "predictions")
    error_cases = {
        "Cannot read": ("train", tmp_path / "nowhere", *output_paths),
        "The sample fraction": (
            "train",
            finished.clean_tweets,
            *output_paths,
            "--sample",
            7,
        ),
        "Every input and output": (
            "evaluate",
            finished.predictions,
            f"{finished.predictions}/",
        ),
        "The job score needs --model": ("stream", "score", *output_paths),
    }
    for message, args in error_cases.items():
        assert command(*args) == 1
        assert f"moodtide: {message}" in capsys.readouterr().err
