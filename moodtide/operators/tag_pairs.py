"""Hashtag co-occurrence analysis.

Pairs are generated within each tweet's tag set, which avoids a self-join on tweets. Identical sets are pre-aggregated,
so their pairs are generated only once. Tags too infrequent to be part of a frequent pair are pruned before pair
generation, and long sets are pruned further and split into blocks. The resulting counts are still exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_columns
from moodtide.functions.hashtags import extract_distinct_tags, may_have_tags
from moodtide.operators.joins import find_hot_keys, lookup_join
from moodtide.operators.latest import latest_rows
from moodtide.workspace import materialize

MIN_COOCCURRENCES = 5

# More tags than can fit in a 280-character tweet.
MAX_SHORT_SET_SIZE = 64


def frequent_tag_pairs(
    tweets: DataFrame,
    min_support: int = MIN_COOCCURRENCES,
    short_set: int = MAX_SHORT_SET_SIZE,
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_support`` tweets, with their ``lift``."""
    tag_sets = materialize(
        latest_rows(tweets, "hashtags")
        .filter(may_have_tags())
        .groupBy(F.sort_array(extract_distinct_tags("hashtags")).alias("tags"))
        .agg(F.count("*").alias("tweets")),
        "tag-sets",
    ).filter(F.size("tags") > 0)
    tagged_count, max_set_size = tag_sets.agg(
        F.sum("tweets"), F.max(F.size("tags"))
    ).first()

    tag_counts = (
        tag_sets.select(F.explode("tags").alias("tag"), "tweets")
        .groupBy("tag")
        .agg(*sum_columns("tweets"))
    )
    frequent_tags = materialize(
        tag_counts.filter(F.col("tweets") >= min_support), "frequent-tags"
    )

    is_short = F.size("tags") <= short_set
    pairs = _sum_pair_counts(
        _generate_pairs(
            _prune_infrequent_tags(tag_sets.filter(is_short), frequent_tags)
        )
    )
    if (max_set_size or 0) > short_set:
        pairs = _add_long_set_counts(
            pairs, tag_sets.filter(~is_short), min_support, short_set
        )
    pairs = materialize(
        pairs.filter(F.col("tweets") >= min_support).toDF("tag_a", "tag_b", "together"),
        "tag-pairs",
    )

    hot_keys = find_hot_keys(
        pairs.select(F.explode(F.array("tag_a", "tag_b")).alias("tag")), "tag"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            frequent_tags.toDF(f"tag_{side}", f"tweets_{side}"),
            f"tag_{side}",
            hot=hot_keys,
        )
    lift = (
        F.col("together")
        * float(tagged_count or 0)
        / (F.col("tweets_a").cast("double") * F.col("tweets_b"))
    )
    return pairs.select(
        "tag_a", "tag_b", "together", "tweets_a", "tweets_b", lift.alias("lift")
    )


def _explode_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Explode each sorted set into one row per ``tag``, keyed by a hash of the set. Tags never contain commas."""
    keyed_sets = tag_sets.withColumn(
        "set", F.unhex(F.sha2(F.array_join("tags", ","), 256))
    )
    return keyed_sets.select("set", F.explode("tags").alias("tag"), "tweets")


def _prune_infrequent_tags(tag_sets: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Keep only ``frequent_tags`` in each set. Sets of up to three yield no more pairs than tags and are not pruned."""
    should_prune = F.size("tags") > 3
    retained_tags = lookup_join(
        _explode_tag_sets(tag_sets.filter(should_prune)),
        frequent_tags,
        "tag",
        "left_semi",
    )
    pruned_sets = retained_tags.groupBy("set", "tweets").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )
    return tag_sets.filter(~should_prune).unionByName(pruned_sets.drop("set"))


def _generate_pairs(sorted_sets: DataFrame) -> DataFrame:
    exploded = sorted_sets.select(
        "tags", "tweets", F.posexplode("tags").alias("place", "tag_a")
    )
    remaining_tags = F.slice("tags", F.col("place") + 2, F.size("tags"))
    return exploded.select("tag_a", F.explode(remaining_tags).alias("tag_b"), "tweets")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("tag_a", "tag_b").agg(*sum_columns("tweets"))


def _add_long_set_counts(
    short_pairs: DataFrame, long_sets: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Add tweet counts from long tag sets to every pair that can reach ``min_support``.

    A tag is common if it reaches ``min_support`` in long sets alone. Only a pair of common tags can qualify without
    appearing in a short set. Any other qualifying pair is already in ``short_pairs``, so it is looked up instead of
    generated.
    """
    short_pairs = materialize(short_pairs, "short-pairs")
    members = materialize(_explode_tag_sets(long_sets), "set-members")
    tag_flags = members.groupBy("tag").agg(
        (F.sum("tweets") >= min_support).alias("is_common")
    )
    members = materialize(lookup_join(members, tag_flags, "tag"), "set-members")
    common_members = members.filter("is_common")
    rare_members = members.filter(~F.col("is_common"))

    def lookup_pairs(
        rare_col: str, other_col: str, other_members: DataFrame
    ) -> DataFrame:
        rare_tag_sets = rare_members.select(
            F.col("tag").alias(rare_col), "set", "tweets"
        )
        candidates = lookup_join(short_pairs.drop("tweets"), rare_tag_sets, rare_col)
        other_tag_sets = other_members.select("set", F.col("tag").alias(other_col))
        return candidates.join(other_tag_sets, ["set", other_col], "left_semi").drop(
            "set"
        )

    return _sum_pair_counts(
        short_pairs.unionByName(lookup_pairs("tag_a", "tag_b", members))
        .unionByName(lookup_pairs("tag_b", "tag_a", common_members))
        .unionByName(_pairs_by_block(common_members, block_size))
    )


def _pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    """Generate each set's pairs with a blockwise self-join, which distributes a large set across many tasks."""
    block_counts = members.groupBy("set").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(members, block_counts, "set")
        .groupBy(
            "set",
            "tweets",
            "blocks",
            F.pmod(F.xxhash64("tag"), "blocks").alias("block"),
        )
        .agg(F.collect_list("tag").alias("tags"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    join_keys = ["set", "block", "facing"]
    right_blocks = blocks.select("set", "facing", "block", "tags").toDF(
        *join_keys, "facing_tags"
    )
    # A block pair is small but yields many rows. An explicit partition count stops Spark from coalescing by size.
    num_partitions = members.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, *join_keys)
        .join(right_blocks.repartition(num_partitions, *join_keys), join_keys)
        .select(F.explode("tags").alias("tag_a"), "facing_tags", "tweets")
        .select("tag_a", F.explode("facing_tags").alias("tag_b"), "tweets")
        .filter(F.col("tag_a") < F.col("tag_b"))
    )
