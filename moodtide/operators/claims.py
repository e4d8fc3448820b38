"""Track the spread of claims that fact-checkers have found false.

Tweets carry no truth label, so false claims are supplied as a table of ``claim_id`` and ``claim``. A message matches
a claim if either contains most of the other's word bigrams. This tolerates deletions, insertions and substitutions,
and claims that quote several posts. A message that quotes a claim to deny it also matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.text import clean, strip_repost_marker
from moodtide.operators.joins import lookup_join
from moodtide.operators.spread import (
    MIN_ACCOUNTS,
    daily_spread,
    first_posts,
    message_adoptions,
)
from moodtide.workspace import materialize

MIN_OVERLAP = 0.6

# Fewer shared bigrams than this indicate a common phrase rather than a claim.
MIN_PAIRS = 4


def false_claim_spread(
    tweets: DataFrame,
    claims: DataFrame,
    min_accounts: int = MIN_ACCOUNTS,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Compute ``daily_spread`` for each claim, over the accounts that post any widely shared message matching it."""
    adoptions = materialize(message_adoptions(tweets), "adoptions")
    shared_messages = (
        adoptions.groupBy("message").count().filter(F.col("count") >= min_accounts)
    )
    matches = materialize(
        match_claims(shared_messages, claims, min_overlap), "claim-matches"
    )
    return daily_spread(
        first_posts(lookup_join(adoptions, matches, "message"), "claim_id"), "claim_id"
    )


def match_claims(
    messages: DataFrame, claims: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Similarity-join claims to distinct messages, returning ``claim_id``, ``message`` and ``overlap``.

    ``overlap`` is the overlap coefficient: the number of shared bigrams divided by the size of the smaller set.
    A match must reach ``min_overlap`` and share at least ``MIN_PAIRS`` bigrams.
    """
    if not 0 < min_overlap <= 1:
        raise InputError(
            f"The overlap must be above 0 and at most 1, not {min_overlap}."
        )
    messages_with_id = messages.select(
        F.monotonically_increasing_id().alias("number"), "message"
    )
    messages = materialize(
        messages_with_id.withColumn("held", _distinct_bigrams("message")), "messages"
    )
    cleaned_claims = claims.select(
        "claim_id", strip_repost_marker(clean("claim")).alias("claim")
    )
    claims = materialize(
        cleaned_claims.select("claim_id", _distinct_bigrams("claim").alias("wanted")),
        "claims",
    )

    claims_in_messages = _find_containment_candidates(
        claims, messages.drop("message"), min_overlap
    )
    messages_in_claims = _find_containment_candidates(
        messages.drop("message"), claims, min_overlap
    ).select("whole", "part")
    candidates = (
        claims_in_messages.union(messages_in_claims)
        .distinct()
        .toDF("claim_id", "number")
    )
    num_shared = F.size(F.array_intersect("wanted", "held"))
    overlap = F.try_divide(num_shared, F.least(F.size("wanted"), F.size("held")))
    joined = (
        candidates.join(claims, "claim_id")
        .join(messages, "number")
        .filter(num_shared >= MIN_PAIRS)
    )
    return joined.select("claim_id", "message", overlap.alias("overlap")).filter(
        F.col("overlap") >= min_overlap
    )


def _find_containment_candidates(
    queries: DataFrame, targets: DataFrame, min_overlap: float
) -> DataFrame:
    """Return candidate pairs of query id (``part``) and target id (``whole``) from two (id, bigrams) tables.

    Uses prefix filtering: a target missing at most k of a query's bigrams must contain one of its k + 1 rarest.
    Joining only on those avoids candidates from common phrases without missing any match (Chaudhuri, Ganti and
    Kaushik, ICDE 2006).
    """
    inverted_index = targets.toDF("whole", "pairs").select(
        "whole", F.explode("pairs").alias("pair")
    )
    max_missing = F.least(
        F.ceil(F.size("pairs") * (1 - min_overlap)), F.size("pairs") - MIN_PAIRS
    )
    bigrams = (
        queries.toDF("part", "pairs")
        .withColumn("may_lack", max_missing)
        .withColumn("pair", F.explode("pairs"))
    )
    frequencies = bigrams.drop("pairs").join(
        materialize(inverted_index.groupBy("pair").count(), "pair-counts"),
        "pair",
        "left",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("part").orderBy(F.asc_nulls_first("count"), "pair")
    )
    prefixes = frequencies.withColumn("rarity", rarity_rank).filter(
        F.col("rarity") <= F.col("may_lack") + 1
    )
    return prefixes.join(inverted_index, "pair").select("part", "whole")


def _distinct_bigrams(text_col: str) -> Column:
    """Return the distinct word bigrams of trimmed, cleaned text. A single word gives an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(r"(?<!\S)(?=(\S++ \S++))"), 1)
    )
