"""Equi-joins that handle skewed join keys.

Hot keys are detected by sampling. Their rows use a broadcast join, provided the matching lookup rows are measured to
be small enough; all other keys use a regular shuffle join. The sample only affects the join strategy, so the result
is always identical to that of a plain join.
"""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.sources.tables import estimate_size_bytes
from moodtide.workspace import Store

# A table below this size fits in a single task, so key skew is not a concern.
SMALL_TABLE_BYTES = 8 * 1024**2
MAX_BROADCAST_BYTES = 64 * 1024**2

# A hot key has at least this many rows and at least 1 / MAX_HOT_KEYS of the table, which caps the number of hot keys.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 1_000

TILE_ROWS = 256

_SAMPLE_FRACTION = 0.01


def hot_key_threshold(table_rows: float) -> float:
    """Return the minimum row count for a key to be considered hot."""
    return max(HOT_KEY_ROWS, table_rows / MAX_HOT_KEYS)


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, float]:
    """Return the hot keys with their estimated row counts.

    This evaluates the key column of ``rows`` once, so pass a materialized table or a simple projection of one.
    """
    if estimate_size_bytes(rows) < SMALL_TABLE_BYTES:
        return {}
    sampled_keys = (
        rows.select(key).filter(F.col(key).isNotNull()).sample(_SAMPLE_FRACTION, seed=0)
    )
    counts = sampled_keys.rollup(key).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("estimate")
    )
    top_counts = dict(
        counts.orderBy(F.desc("estimate")).limit(MAX_HOT_KEYS + 1).collect()
    )
    threshold = hot_key_threshold(table_rows=top_counts.pop(None, 0))
    return {
        value: estimate
        for value, estimate in top_counts.items()
        if estimate >= threshold
    }


def is_key_in(key: str, values: Collection) -> Column:
    """Check whether ``key`` is in ``values``. Null keys evaluate to false, so a negated filter keeps them."""
    return F.col(key).isNotNull() & F.col(key).isin(list(values))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Collection | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. Pass ``hot`` if the hot keys are already known.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    is_hot = is_key_in(key, hot)
    non_hot_joined = rows.filter(~is_hot).join(lookup, key, how)
    hot_joined = rows.filter(is_hot).join(
        _broadcast_if_small(lookup.filter(is_hot)), key, how
    )
    return non_hot_joined.unionByName(hot_joined)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    store: Store,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides. ``right`` must be materialized and distinct.

    Adaptive query execution detects skew from a task's input size, not its output size. So each key's right rows are
    salted into tiles of about ``tile_rows``, and each left row is replicated to every tile, which limits a task's
    fan-out to the tile size.
    """
    sizes = right.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    sizes = store(sizes.filter(F.col("tiles") > 1), "tiles")
    num_tiles = F.coalesce("tiles", F.lit(1))
    salted = right.join(sizes, list(key), "left").withColumn(
        "tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    )
    replicated = left.join(sizes, list(key), "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        replicated.drop("tiles")
        .join(salted.drop("tiles").hint("merge"), [*key, "tile"])
        .drop("tile")
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is within the size limit. Otherwise it is shuffled and AQE splits skewed partitions."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
