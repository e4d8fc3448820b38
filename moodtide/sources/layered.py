"""Upserts and incremental aggregates on plain Parquet directories.

Each batch is written to a new directory (a layer), which is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore has no effect, and write cost scales with the batch rather than the table. Layers are
merged on read. Recent layers are compacted every few batches, which keeps the layer count logarithmic.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide.errors import InputError
from moodtide.sources import filesystem
from moodtide.sources.tables import (
    STATIC_OVERWRITE_OPTIONS,
    estimate_size_bytes,
    filter_by_keys,
)

LAYERS_PER_COMPACTION = 4

_COMMITTED_LAYER_PATTERN = re.compile(r"/changes-(\d+)-(\d+)/_SUCCESS$")


class Layer(NamedTuple):
    """A directory holding the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int


class LayeredTable:
    """A keyed merge-on-read table that supports one writer at a time.

    ``combine`` reduces rows of the table's schema to one per ``key``. It must be associative and commutative, like a
    sum or selecting the latest record. A ``small`` table is fully compacted on every write; all other tables must
    have non-null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        small: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.combine = combine
        self.small = small
        self._own_layers: set[Layer] = set()

    def last_change(self) -> int:
        """Return the last committed batch ID, or -1 if nothing has been committed."""
        return max((layer.last for layer in self._finished_layers()), default=-1)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        layers = self._current_layers()
        if len(layers) <= 1:
            return self._scan(layers)
        base_df = self._scan(layers[:1])
        updates_df = self._scan(layers[1:])
        if estimate_size_bytes(
            updates_df
        ) * LAYERS_PER_COMPACTION > estimate_size_bytes(base_df):
            return self.combine(self._scan(layers))
        # Most keys are unchanged. If the updated keys are few enough to broadcast, the base layer is not shuffled.
        affected_df = base_df.join(updates_df, self.key, "left_semi").unionByName(
            updates_df
        )
        return self.combine(affected_df).unionByName(
            base_df.join(updates_df, self.key, "left_anti")
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the materialized ``keys_df``, merging only those rows."""
        layers = self._current_layers()
        matched_df = (
            filter_by_keys(self._scan(layers), keys_df, self.key)
            if layers
            else self._scan(layers)
        )
        return self.combine(matched_df) if len(layers) > 1 else matched_df

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df``, which has one row per key, as batch ``batch_id``. Streams pass their micro-batch ID.

        Repeating the last batch is a no-op, so retries are idempotent.
        """
        layers = self._current_layers()
        last_id = layers[-1].last if layers else -1
        if batch_id < last_id:
            raise InputError(
                f"{self.folder} already holds change {last_id}, so change {batch_id} is from another writer."
            )
        if batch_id > last_id:
            to_compact = [
                layer
                for layer in layers
                if self.small
                or layer.first > batch_id - _count_changes_to_compact(batch_id)
            ]
            if to_compact or self.small:
                df = self.combine(
                    self._scan(to_compact).unionByName(df, allowMissingColumns=True)
                )
            self._write(
                df,
                Layer(to_compact[0].first if to_compact else batch_id, batch_id),
                layers,
            )

    def compact(self) -> str:
        """Compact the table into a single layer and return its path, which any Parquet reader can open."""
        layers = self._current_layers()
        if not layers:
            raise InputError(f"{self.folder} holds no table.")
        compacted_layer = Layer(layers[0].first, layers[-1].last)
        if len(layers) > 1:
            self._write(self.read(), compacted_layer, layers)
        return self._path(compacted_layer)

    def outdated_folders(self) -> list[str]:
        """Return the paths of superseded layers. The table's owner must remove those left by earlier runs."""
        return [
            self._path(layer)
            for layer in sorted(
                set(self._finished_layers()) - set(self._current_layers())
            )
        ]

    def _write(
        self, df: DataFrame, layer: Layer, previous_layers: Sequence[Layer]
    ) -> None:
        """Write ``layer``. Retain ``previous_layers`` for active readers and delete older ones this instance wrote."""
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.write.options(**STATIC_OVERWRITE_OPTIONS).mode("overwrite").parquet(
            self._path(layer)
        )
        for stale_layer in self._own_layers.difference(previous_layers):
            filesystem.remove_tree(self.spark, self._path(stale_layer))
        self._own_layers = self._own_layers.intersection(previous_layers) | {layer}

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        if not layers:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, layers))

    def _finished_layers(self) -> list[Layer]:
        markers = filesystem.glob_paths(self.spark, self.folder, "changes-*/_SUCCESS")
        return [
            Layer(int(match[1]), int(match[2]))
            for match in map(_COMMITTED_LAYER_PATTERN.search, markers)
            if match
        ]

    def _current_layers(self) -> list[Layer]:
        current = []
        for layer in sorted(
            self._finished_layers(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not current or layer.first > current[-1].last:
                current.append(layer)
        return current

    def _path(self, layer: Layer) -> str:
        return f"{self.folder}/changes-{layer.first:08d}-{layer.last:08d}"


def _count_changes_to_compact(batch_id: int) -> int:
    """Return how many recent batches to compact: 4 on every 4th batch, 16 on every 16th, and so on; otherwise 1."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * LAYERS_PER_COMPACTION) == 0:
        num_batches *= LAYERS_PER_COMPACTION
    return num_batches
