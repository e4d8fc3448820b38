"""Top-N rankings and running totals that never sort a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_columns
from moodtide.workspace import materialize


def top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows with a 1-based ``position``. ``order_by`` must define a total order.

    Each task keeps only its local top rows, so the window ranks at most ``count`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_col: str, count: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a large group shuffles at most ``count`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def running_totals(
    df: DataFrame, group_col: str, order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>``, the inclusive cumulative sum per group. ``order_by`` must define a total order.

    The rows are range-partitioned. Each partition is summed independently and then offset by the totals of the
    preceding partitions, so a group may be as large as the table. The partitions are materialized because their
    bounds come from a sample, and both sides of the join must see the same bounds.
    """
    partitioned = df.repartitionByRange(F.col(group_col), order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group_col, "range")
        .agg(*sum_columns(*columns))
        .select(
            group_col,
            "range",
            *[
                F.sum(name).over(offset_window).alias(f"running_{name}")
                for name in columns
            ],
        )
    )
    window = (
        Window.partitionBy(group_col, "range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(name).over(window)
        for name in columns
    }
    return (
        partitioned.join(offsets, [group_col, "range"])
        .withColumns(totals)
        .drop("range")
    )
