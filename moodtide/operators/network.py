"""Social network analysis of the mention graph and reply threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import extract_mentions
from moodtide.operators.graphs import (
    connected_components,
    find_roots,
    page_rank,
    canonicalize_edge,
)
from moodtide.operators.joins import find_hot_keys, lookup_join
from moodtide.operators.latest import latest_rows
from moodtide.workspace import materialize


def extract_mention_edges(tweets: DataFrame) -> DataFrame:
    """Return one edge per mention or repost, from author (``source``) to another handle (``target``), lower-cased."""
    candidates = tweets.filter((F.col("user_name") != "") & F.col("text").contains("@"))
    edges = candidates.select(
        F.lower("user_name").alias("source"),
        F.explode(extract_mentions("text")).alias("target"),
    )
    return edges.filter(F.col("source") != F.col("target"))


def account_influence(
    tweets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of every ``handle`` in the mention graph, and how many accounts mention it."""
    return page_rank(
        extract_mention_edges(tweets).distinct(), iterations, damping
    ).toDF("handle", "score", "mentioned_by")


def find_mention_circles(tweets: DataFrame) -> DataFrame:
    """Find the connected components of the mutual-mention graph, each identified by its smallest handle."""
    edges = materialize(
        extract_mention_edges(tweets)
        .groupBy(*canonicalize_edge("source", "target"))
        .agg(
            F.count("*").alias("links"),
            F.count_if(F.col("source") < F.col("target")).alias("forward"),
        )
        .filter((F.col("forward") > 0) & (F.col("forward") < F.col("links")))
        .select("a", "b"),
        "ties",
    )
    members = connected_components(edges)
    circles = members.groupBy("component").agg(
        F.min("node").alias("circle"), F.count("*").alias("circle_size")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("ties"))
    )
    enriched = lookup_join(members, circles, "component").join(degrees, "node")
    return enriched.select(
        F.col("node").alias("handle"), "ties", "circle", "circle_size"
    )


def resolve_reply_threads(tweets: DataFrame) -> DataFrame:
    """Return each tweet's thread ``root_id``, its ``depth`` from the root and the ``thread_size``.

    A reply to a missing tweet is the root of its own thread. Tweets in or descended from a reply cycle get nulls.
    """
    latest = materialize(
        latest_rows(tweets, "reply_to_id").toDF("node", "parent"), "reply-links"
    )
    is_reply = F.col("parent").isNotNull()
    parent_lookup = latest.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    replies = materialize(
        lookup_join(latest.filter(is_reply), parent_lookup, "parent", "left"), "replies"
    )

    ancestry = find_roots(replies.filter("has_parent"))
    resolved = ancestry.filter(F.col("root").isNotNull())
    unresolved = ancestry.filter(F.col("root").isNull())
    sizes = resolved.groupBy("root").agg((F.count("*") + 1).alias("thread_size"))
    roots = latest.filter(~is_reply).unionByName(
        replies.filter(F.col("has_parent").isNull()).drop("has_parent")
    )
    members = roots.select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    ).unionByName(resolved)
    joined = lookup_join(
        members, sizes, "root", "left", hot=find_hot_keys(resolved, "root")
    ).fillna(1, ["thread_size"])
    return joined.unionByName(unresolved, allowMissingColumns=True).select(
        F.col("node").alias("tweet_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "thread_size",
    )
