"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodtide.plans import (
    activity,
    estimates,
    features,
    hashtags,
    ingest,
    models,
    network,
    opinion,
    quality,
    storage,
    streams,
    tweets,
)

type Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    ingest,
    tweets,
    features,
    models,
    quality,
    opinion,
    hashtags,
    activity,
    network,
    estimates,
    streams,
    storage,
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
