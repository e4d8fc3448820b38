"""Tests that check the corpus operators' physical plans for Python UDFs and shuffles."""

import re

import pytest

from moodtide import workspace
from moodtide.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.exact_duplicates,
        queries.license_mentions,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, data_dir, capsys, monkeypatch, query
):
    original_store = workspace._store
    monkeypatch.setattr(
        workspace, "_store", lambda df, path: df.explain() or original_store(df, path)
    )
    query(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.main_texts, queries.toxicity_scores]
)
def test_plan_evaluates_udf_once_without_shuffle(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
