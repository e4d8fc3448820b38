"""Tests for directory audits, layered tables, the tweet store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodtide import workspace
from moodtide.errors import InputError
from moodtide.functions.columns import sum_columns
from moodtide.jobs.reports import audit_folders
from moodtide.jobs.store import TweetStore
from moodtide.operators.storage import data_files
from moodtide.sources.layered import LayeredTable
from moodtide.sources.listing import list_files
from moodtide.sources.tables import compute_covering_ranges, filter_by_keys
from tests.builders import build_dataframe, record, tweet, write_files
from tests.compare import assert_same_rows, to_tuples

FILE_SIZES = {
    "a.gzip": 100,
    "x/y/_b.gz": 60,
    "x/empty.gz": 0,
    "x/c.csv": 7,
    "x/_SUCCESS": 0,
    "x/.c.csv.crc": 9,
}


@pytest.fixture
def tree(tmp_path):
    return write_files(
        tmp_path / "raw", {name: bytes(size) for name, size in FILE_SIZES.items()}
    )


def test_audit_reports_file_counts_and_sizes(spark, tree, tmp_path):
    audit = audit_folders(
        spark, tree, write_files(tmp_path / "clean", {"part": bytes(40)})
    ).first()
    assert (
        audit.raw_files,
        audit.raw_bytes,
        audit.processed_files,
        audit.reduction_pct,
    ) == (3, 160, 1, 75.0)


def test_audit_treats_missing_directory_as_empty(spark, tree, tmp_path):
    audit = audit_folders(spark, str(tmp_path / "nowhere"), tree).first()
    assert (
        audit.raw_files,
        audit.raw_bytes,
        audit.processed_bytes,
        audit.remaining_pct,
    ) == (0, 0, 167, None)


def test_suffix_filter_accepts_none_string_or_list(spark, tree):
    files_df = list_files(spark, tree)
    assert [
        data_files(files_df, suffixes).count()
        for suffixes in (None, ".gzip", [".gz", ".csv"])
    ] == [4, 1, 3]


def build_totals_table(spark, path, small=False):
    def sum_by_id(df):
        return df.groupBy("id").agg(*sum_columns("n"))

    return LayeredTable(spark, str(path), "id long, n long", ["id"], sum_by_id, small)


def build_unit_counts(spark, num_keys):
    return spark.range(num_keys, numPartitions=1).withColumn("n", F.lit(1))


def test_layers_are_compacted_and_writes_are_idempotent(spark, tmp_path):
    table = build_totals_table(spark, tmp_path)
    assert table.read().isEmpty()
    for batch_id in range(6):
        table.add(build_unit_counts(spark, batch_id + 1), batch_id)
        table.add(build_unit_counts(spark, batch_id + 1), batch_id)
    expected = [(key, 6 - key) for key in range(6)]
    assert_same_rows(table.read(), expected)
    assert len(list(tmp_path.iterdir())) == 3
    assert_same_rows(spark.read.parquet(table.compact()), expected)
    with pytest.raises(InputError, match="another writer"):
        table.add(build_unit_counts(spark, 1), 2)


def test_small_delta_is_merged_into_large_table_with_anti_join(spark, tmp_path, capsys):
    table = build_totals_table(spark, tmp_path)
    table.add(build_unit_counts(spark, 5000).filter("id > 0"), 0)
    table.add(build_unit_counts(spark, 2), 1)
    assert_same_rows(table.read(), [(key, 2 if key == 1 else 1) for key in range(5000)])
    table.read().explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_layers_from_previous_run_are_listed_as_outdated_but_not_deleted(
    spark, tmp_path
):
    build_totals_table(spark, tmp_path, small=True).add(build_unit_counts(spark, 1), 0)
    table = build_totals_table(spark, tmp_path, small=True)
    for batch_id in (1, 2, 3):
        table.add(build_unit_counts(spark, 1), batch_id)
    assert to_tuples(table.read()) == [(0, 4)]
    assert [path[-1] for path in table.outdated_folders()] == ["0", "2"]


def test_key_lookup_pushes_down_separate_range_for_outlier_key(spark, capsys):
    history_df = workspace.materialize(spark.range(100_000), "history")
    keys_df = spark.range(99_000, 99_010).union(spark.range(5, 6))
    assert compute_covering_ranges(keys_df, "id", most=2) == [(5, 5), (99_000, 99_009)]
    matched_df = filter_by_keys(history_df, keys_df, ["id"])
    assert_same_rows(matched_df, keys_df)
    matched_df.explain("formatted")
    assert (
        "Or(And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,5))"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "keys",
    [[], [None], [-(2**63), -1, 0, None, 2**63 - 1], [n**3 for n in range(-99, 99)]],
)
def test_key_lookup_finds_all_non_null_keys_for_any_distribution(spark, keys):
    keys_df = spark.createDataFrame(zip(keys), "id long")
    history_df = workspace.materialize(keys_df.union(spark.range(2, 8)), "history")
    assert_same_rows(
        filter_by_keys(history_df, keys_df, ["id"]),
        [(key,) for key in keys if key is not None],
    )


def build_export_rows(spark, *records):
    rows = [
        {f"c{position}": value for position, value in enumerate(fields)}
        for fields in records
    ]
    return build_dataframe(
        spark,
        "export_rows",
        [{"file_path": "f", "record_no": n} | row for n, row in enumerate(rows)],
    )


def test_merge_is_atomic_and_safe_to_retry(spark, tmp_path):
    store = TweetStore(spark, str(tmp_path))
    store.create(
        build_dataframe(
            spark,
            "tweets",
            [tweet(1, "old"), tweet(2, "first"), tweet(2, None, hour=1)],
        )
    )
    updates_df = build_export_rows(
        spark, record(1, "newer"), record(1, "newest"), record(3, "new")
    )
    with pytest.raises(Exception, match="lost executor"):
        store.merge(
            updates_df.withColumn(
                "c12",
                F.when(F.col("c9") == "3", F.raise_error("lost executor")).otherwise(
                    ""
                ),
            )
        )
    assert_same_rows(store.read().select("tweet_id", "text"), [(1, "old"), (2, None)])

    store.merge(updates_df)
    expected = [(1, "newest", "replaced"), (2, None, "kept"), (3, "new", "inserted")]
    assert_same_rows(store.read().select("tweet_id", "text", "origin"), expected)
    store.merge(updates_df)
    assert_same_rows(
        store.read().select("tweet_id", "text"), [row[:2] for row in expected]
    )
    with pytest.raises(InputError, match="already holds"):
        store.create(build_dataframe(spark, "tweets", []))


def test_iteration_checkpoints_use_shared_directory_and_delete_previous_checkpoint(
    spark,
):
    checkpoints = workspace.IterationCheckpoints("test")
    first_df = checkpoints.store(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert first_file.is_relative_to(
        workspace.get_shared_folder(spark).removeprefix("file:")
    )
    assert checkpoints.store(first_df.filter("id > 0")).count() == 2
    assert not first_file.exists()


def test_checkpoint_directory_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
