"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from moodtide.functions.text import clean
from moodtide.operators.latest import latest_dated_rows
from moodtide.plans import features, hashtags, ingest, opinion, tweets
from moodtide.plans.catalog import named_queries
from moodtide.sources.tables import load_table

# The JVM interprets methods with more bytecode than this instead of compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.type_export_rows,
        tweets.clean_text,
        tweets.label_sentiment,
        tweets.label_by_rule_table,
        tweets.locate_by_rule_table,
        tweets.normalize_location,
        tweets.normalize_time,
        hashtags.extract_hashtags,
        features.sample_tweets,
        features.split_train_test,
        features.tokenize_text,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, data_dir, plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query(spark, data_dir)))


def test_language_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir, plan):
    physical_plan = plan(tweets.label_sentiment(spark, data_dir))
    assert "PushedFilters: [In(lang, [de,en,pl,ru,uk])]" in physical_plan
    assert (
        "ReadSchema: struct<tweet_id:bigint,text:string,lang:string>" in physical_plan
    )


def test_compressed_exports_are_scanned_once(spark, data_dir, plan):
    assert (
        len(
            re.findall(
                "ReadSchema: .*content",
                plan(ingest.export_file_report(spark, data_dir)),
            )
        )
        == 1
    )


def test_text_cleaning_runs_once_and_skips_unneeded_steps(spark, data_dir, plan):
    last_step_marker = ",   +,  , 1)"
    assert (
        plan(
            load_table(spark, data_dir, "tweets").select(clean("text").alias("clean"))
        ).count(last_step_marker)
        == 1
    )
    assert plan(features.build_vocabulary(spark, data_dir)).count(last_step_marker) == 1
    assert plan(tweets.label_sentiment(spark, data_dir)).count(last_step_marker) == 0


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir, plan):
    assert "TakeOrderedAndProject" in plan(hashtags.top_hashtags(spark, data_dir))
    assert "row_number(), 10, Partial" in plan(
        hashtags.country_top_hashtags(spark, data_dir)
    )


def test_opinion_reports_prune_text_column(spark, data_dir, plan):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan(opinion.daily_sentiment(spark, data_dir))
    )
    assert sorted(schemas) == [
        "tweet_id:bigint,created_at:string",
        "tweet_id:bigint,sentiment:string",
    ]


def test_deduplicating_bucketed_tweets_avoids_shuffle(spark, awkward_dir, plan):
    load_table(spark, awkward_dir, "tweets").write.bucketBy(2, "tweet_id").saveAsTable(
        "bucketed_tweets"
    )
    assert "Exchange" not in plan(
        latest_dated_rows(spark.table("bucketed_tweets"), "text")
    )


def test_every_query_has_single_line_docstring():
    assert all(
        len(query.__doc__.splitlines()) == 1 for query in named_queries().values()
    )
