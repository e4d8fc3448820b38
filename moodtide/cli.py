"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodtide.errors import InputError
from moodtide.functions.sampling import SAMPLE_FRACTION, SEED
from moodtide.jobs.activity import analyse_activity
from moodtide.jobs.ingest import (
    ingest_exports,
    ingest_fetches,
    ingest_json,
    validate_records,
)
from moodtide.jobs.monthly_store import MonthlyStore
from moodtide.jobs.reports import audit_folders, evaluate_predictions, report_trends
from moodtide.jobs.scoring import score_by_day, score_tweets
from moodtide.jobs.store import TweetStore
from moodtide.jobs.topics import TOPICS, find_topics
from moodtide.jobs.training import TrainingSettings, train_and_test, train_word_vectors
from moodtide.jobs.tuning import tune_and_test
from moodtide.jobs.workflow import STAGES, Workflow
from moodtide.models import methods
from moodtide.models.examples import (
    BEHAVIOUR_COLUMNS,
    keyword_examples,
    stored_label_examples,
)
from moodtide.operators.claims import false_claim_spread
from moodtide.operators.cleaning import clean_tweets, labelled_tweets
from moodtide.operators.records import file_report
from moodtide.operators.storage import COMPRESSED_SUFFIXES
from moodtide.plans.catalog import named_queries
from moodtide.sources import filesystem, schemas
from moodtide.sources.exports import export_records, open_exports
from moodtide.sources.tables import (
    ROWS_PER_FILE,
    check_inputs_outside_output,
    read_table,
    replace_table,
)
from moodtide.streaming import appending, counting, export_queue, upserting
from moodtide.streaming.base import MergingJob, StreamJob
from moodtide.streaming.export_queue import EXPORT_FILES_PER_BATCH
from moodtide.streaming.sources import arriving_rows
from moodtide.workspace import clear_scratch

_METHODS = {
    "counts": methods.word_counts,
    "tfidf": methods.tfidf,
    "forest": methods.forest,
}
_TWEET_STREAMS = {
    "label": appending.CleanAndLabel,
    "daily-sentiment": counting.DailySentiment,
    "hourly-hashtags": counting.HourlyHashtags,
    "latest-tweets": upserting.LatestTweets,
    "engagement-peaks": upserting.EngagementPeaks,
}
_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. On invalid input, print a one-line message and return exit status 1."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodtide").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"moodtide {options.command}").getOrCreate()
    try:
        _check_distinct_paths(spark, [getattr(options, name) for name in options.paths])
        options.run(spark, options)
    except InputError as error:
        print(f"moodtide: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full workflow: ingest, train, evaluate and report."""
    workflow = Workflow(
        spark, options.source, options.output, _build_training_settings(options)
    )
    workflow.run(options.start_at)
    _show(workflow.row_counts())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw exports into the clean tweet table."""
    result = (options.ingest or ingest_exports)(
        spark, options.source, options.output, options.rows_per_file
    )
    _show(clean_tweets(result.tweets).select("lang", "text_clean"), rows=5)


def _activity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw exports with author, likes and fetch time, and write the user activity analyses."""
    _show(
        analyse_activity(spark, options.source, options.output, options.rows_per_file)[
            "discussion_bursts"
        ]
    )


def _files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the ingestion status of each input file, and show the empty or unreadable exports."""
    check_inputs_outside_output(spark, [options.source], options.output)
    report = replace_table(
        file_report(open_exports(spark, options.source)), options.output
    )
    _show(report.filter("status IN ('empty', 'unreadable')"))


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate raw exports and write accepted and rejected records to separate partitions."""
    check_inputs_outside_output(spark, [options.source], options.output)
    validate_records(
        export_records(open_exports(spark, options.source), schemas.RECORD_POSITIONS),
        options.output,
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert raw exports into a stored tweet table."""
    store = TweetStore(spark, options.store)
    if options.start_from and not store.exists():
        store.create(
            read_table(
                spark, options.start_from, [*schemas.TWEET_FIELDS, "collected_at"]
            )
        )
    store.merge(export_records(open_exports(spark, options.source)))
    if options.compact:
        print(store.table.compact())


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a table of fetches into a store, then compact it into plain Parquet partitioned by month."""
    store = MonthlyStore(spark, options.store)
    store.upsert(_read_tweets(spark, options.tweets, *store.schema.names))
    store.compact(options.rows_per_file)
    _show(store.monthly_files().orderBy("month"))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, test and save a sentiment classifier on keyword labels."""
    examples = keyword_examples(_read_tweets(spark, options.tweets))
    train_and_test(
        examples, options.model, options.predictions, _build_training_settings(options)
    )


def _train_behaviour(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, test and save a classifier on stored labels, adding engagement and audience features."""
    labels = read_table(spark, options.labels, ["tweet_id", "sentiment"])
    examples = stored_label_examples(
        _read_tweets(spark, options.tweets, "collected_at", *BEHAVIOUR_COLUMNS), labels
    )
    settings = TrainingSettings(methods.words_and_behaviour, curves=True)
    train_and_test(examples, options.model, options.predictions, settings)


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune the classifier's regularisation by cross-validation, then refit and save the best model."""
    trials = tune_and_test(
        keyword_examples(_read_tweets(spark, options.tweets)), options.model
    )
    _show(
        trials.select("regularisation", "mix", "cv_f1", "chosen")
        .distinct()
        .orderBy("cv_f1")
    )


def _topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Discover topics and write their terms and daily sentiment."""
    assignments = find_topics(
        _read_tweets(spark, options.tweets, "collected_at", "created_at"),
        options.output,
        options.count,
    )
    _show(assignments.groupBy("topic", "terms").count().orderBy("topic"))


def _embed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save word vectors."""
    train_word_vectors(_read_tweets(spark, options.tweets), options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify tweets with a saved model."""
    tweets = _read_tweets(spark, options.tweets)
    if options.by_day:
        _show(score_by_day(labelled_tweets(tweets), options.model, options.output))
    else:
        _show(score_tweets(tweets, options.model, options.output))


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report evaluation metrics for stored predictions."""
    _show(evaluate_predictions(spark, options.predictions, options.output).report)


def _trends(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write sentiment by day, country and hashtag, along with retweet peaks."""
    trends = report_trends(spark, options.predictions, options.tweets, options.output)
    _show(trends.reports.engagement.filter("is_peak").orderBy("date"))


def _claims(spark: SparkSession, options: argparse.Namespace) -> None:
    """Track how false claims from a fact-check table spread across accounts and days."""
    claims = read_table(spark, options.claims, required=["claim_id", "claim"])
    tweets = _read_tweets(
        spark, options.tweets, "collected_at", "created_at", "user_id", "user_followers"
    )
    _show(replace_table(false_claim_spread(tweets, claims), options.output))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the sizes of the raw and processed directories."""
    _show(audit_folders(spark, options.raw, options.processed, options.suffixes))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a directory."""
    job, stream_df = _build_stream_job(spark, options)
    if options.compact and not isinstance(job, MergingJob):
        raise InputError(
            f"The job {options.job} writes plain Parquet, so there is nothing to compact."
        )
    if options.every:
        _run_until_stopped(spark, job, stream_df, options)
        return
    job.catch_up(stream_df)
    if options.compact:
        print(job.compact())


def _build_stream_job(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    """Build the selected streaming job and its input stream."""
    input_dir = options.inbox
    files_per_batch = options.files_per_batch
    if options.job == "ingest":
        job = appending.IngestExports(spark, options.output)
        files = open_exports(spark, input_dir)
        return job, export_queue.arriving_exports(
            files, job.queue, files_per_batch or EXPORT_FILES_PER_BATCH
        )
    if options.job == "score":
        job = appending.ScoreJsonFeed(
            spark, options.output, _get_required_option(options, "model")
        )
        return job, export_queue.arriving_json_lines(
            spark, input_dir, job.queue, files_per_batch
        )
    if options.job == "country-sentiment":
        tweets = (
            _read_tweets(spark, options.tweets, "collected_at", "location")
            if options.tweets
            else None
        )
        job = counting.CountrySentiment(spark, options.output, tweets)
        return job, arriving_rows(
            spark, input_dir, schemas.PREDICTIONS, files_per_batch
        )
    job = _TWEET_STREAMS[options.job](spark, options.output)
    return job, arriving_rows(spark, input_dir, schemas.TWEETS, files_per_batch)


def _run_until_stopped(
    spark: SparkSession,
    job: StreamJob,
    stream_df: DataFrame,
    options: argparse.Namespace,
) -> None:
    """Run until the query is stopped, periodically enqueuing new files for jobs that read from a queue."""
    query = job.follow(stream_df, options.every)
    poll_seconds = spark.sql(
        "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS INTERVAL))",
        [options.every],
    ).first()[0]
    while not query.awaitTermination(max(poll_seconds, 1)):
        if options.job == "ingest":
            export_queue.enqueue_exports(open_exports(spark, options.inbox), job.queue)
            clear_scratch(spark)
        elif options.job == "score":
            export_queue.enqueue_json_files(spark, options.inbox, job.queue)
            clear_scratch(spark)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result = named_queries()[options.name](spark, options.data_dir)
    _show(replace_table(result, options.output) if options.output else result)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodtide", description="Sentiment and trend analytics for tweets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *paths: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler, paths=paths)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    run = add_command("run", _run, "source", "output")
    run.add_argument(
        "--start-at",
        choices=STAGES,
        default=STAGES[0],
        help="reuse the output of earlier stages",
    )
    ingest = add_command("ingest", _ingest, "source", "output")
    add_ingest_mode = partial(
        ingest.add_mutually_exclusive_group().add_argument,
        dest="ingest",
        action="store_const",
    )
    add_ingest_mode(
        "--json", const=ingest_json, help="read JSON lines instead of compressed CSV"
    )
    add_ingest_mode(
        "--fetches", const=ingest_fetches, help="keep author, likes and fetch time"
    )
    activity = add_command("activity", _activity, "source", "output")
    for writer_parser in (
        ingest,
        activity,
        add_command("compact", _compact, "tweets", "store"),
    ):
        writer_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add_command("files", _files, "source", "output")
    add_command("validate", _validate, "source", "output")
    merge = add_command("merge", _merge, "source", "store")
    merge.add_argument(
        "--start-from",
        metavar="TWEETS",
        help="create a missing store from this tweet table",
    )
    merge.add_argument(
        "--compact",
        action="store_true",
        help="end with one plain Parquet folder and print its path",
    )

    train = add_command("train", _train, "tweets", "model", "predictions")
    for training_parser in (run, train):
        training_parser.add_argument("--method", choices=_METHODS, default="counts")
        training_parser.add_argument(
            "--sample",
            type=float,
            nargs="?",
            const=SAMPLE_FRACTION,
            help="use this share of ids",
        )
        training_parser.add_argument(
            "--max-fitted-rows",
            type=int,
            help="fit on a sample of this size, but score all rows",
        )
        training_parser.add_argument("--seed", type=int, default=SEED)
        training_parser.add_argument(
            "--curves", action="store_true", help="also report precision-recall areas"
        )
    add_command(
        "train-behaviour", _train_behaviour, "tweets", "labels", "model", "predictions"
    )
    add_command("tune", _tune, "tweets", "model")
    add_command("topics", _topics, "tweets", "output").add_argument(
        "--count", type=int, default=TOPICS
    )
    add_command("embed", _embed, "tweets", "output")
    score = add_command("score", _score, "tweets", "model", "output")
    score.add_argument(
        "--by-day",
        action="store_true",
        help="store daily counts instead of single tweets",
    )

    add_command("evaluate", _evaluate, "predictions", "output")
    add_command("trends", _trends, "predictions", "tweets", "output")
    add_command("claims", _claims, "tweets", "claims", "output")
    audit = add_command("audit", _audit, "raw", "processed")
    audit.add_argument(
        "--suffixes",
        nargs="*",
        default=COMPRESSED_SUFFIXES,
        help="raw file endings; none means all",
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=["ingest", "score", "country-sentiment", *_TWEET_STREAMS]
    )
    stream.add_argument("inbox")
    stream.add_argument("output")
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help=f"default: {EXPORT_FILES_PER_BATCH} for ingest, else all",
    )
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 minute", say',
    )
    mode_group.add_argument(
        "--compact",
        action="store_true",
        help="end with one plain Parquet folder and print its path",
    )
    stream.add_argument("--model", help="the saved model, for score")
    stream.add_argument(
        "--tweets",
        help="the stored tweets, for country-sentiment's first start or a refresh",
    )

    query_help = "\n".join(
        f"  {name}: {query_fn.__doc__}" for name, query_fn in named_queries().items()
    )
    query = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="store the whole result in this folder")
    return parser


def _check_distinct_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    if len({filesystem.qualify_path(spark, path) for path in paths}) < len(paths):
        raise InputError(
            f"Every input and output needs a path of its own, but they are {', '.join(paths)}."
        )


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    kwargs = {
        name: getattr(options, name) for name in ("seed", "curves", "max_fitted_rows")
    }
    return TrainingSettings(_METHODS[options.method], options.sample, **kwargs)


def _read_tweets(spark: SparkSession, path: str, *extra_required: str) -> DataFrame:
    return read_table(
        spark, path, required=["tweet_id", "lang", "text", *extra_required]
    )


def _get_required_option(options: argparse.Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise InputError(f"The job {options.job} needs --{name}.")
    return getattr(options, name)


def _show(df: DataFrame, rows: int = _PREVIEW_ROWS) -> None:
    df.show(rows, truncate=100)
