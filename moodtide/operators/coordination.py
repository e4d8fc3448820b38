"""Detect accounts that repeatedly post the same messages at nearly the same time.

This flags suspicious behaviour; it does not establish what is true.

Timestamps are bucketed into slots as long as the maximum gap, and posts are aggregated to one activity row per
message, account and slot. Slot counts show whether an account co-posts. An exact two-pass search then determines
whether it has a partner:

1. Compare each account only with the most active account in each of its slots. This resolves a synchronized campaign
   of any size.
2. Route each remaining account to the cheaper of two join strategies. An account with few posts and many neighbours
   enumerates pairs of its own posts and joins only to accounts with the same pair. An account with many posts uses
   prefix filtering to find candidates on its less popular messages. Partners share several messages, so its most
   popular ones only need checking against those candidates.

The cost per account is therefore the smaller of its neighbour count and the square of its post count, which avoids an
all-pairs join on hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.times import parse_utc_timestamp
from moodtide.operators.joins import tiled_join
from moodtide.operators.ranking import top_n_per_group
from moodtide.operators.spread import MIN_ACCOUNTS, latest_messages
from moodtide.workspace import Store, materialize, temporary_tables

CO_POST_WINDOW_HOURS = 3
MIN_PARTNER_MESSAGES = 2

_SLOT_KEY = ["number", "slot"]
_SECOND_SLOT_KEY = ["second", "second_slot"]
_CANDIDATE_JOIN_KEY = [*_SLOT_KEY, "decided"]
_POSTER_KEY = ["number", "user_id"]
_PAIR_KEY = ["user_id", "other"]


def coordinated_messages(
    tweets: DataFrame,
    window_hours: float = CO_POST_WINDOW_HOURS,
    min_messages: int = MIN_PARTNER_MESSAGES,
    min_accounts: int = MIN_ACCOUNTS,
) -> DataFrame:
    """Return each widely shared ``message`` with ``users``, ``close_users``, ``partnered_users`` and ``is_suspect``.

    Two accounts co-post a message if they post it at most ``window_hours`` apart, and are partners if they co-post at
    least ``min_messages`` messages. A message is suspect if at least half of its accounts co-post it with a partner.
    """
    max_gap = round(window_hours * 3_600_000_000)
    time_col = F.col("time")
    slot = F.call_function(
        "div", time_col - F.pmod(time_col, F.lit(max_gap + 1)), F.lit(max_gap + 1)
    ).alias("slot")
    posts = latest_messages(
        tweets, F.unix_micros(parse_utc_timestamp("created_at")).alias("time")
    ).dropna(subset=["user_id"])
    with temporary_tables(tweets.sparkSession) as store:
        activity = posts.groupBy("message", "user_id", slot).agg(
            F.min(time_col).alias("first"), F.max(time_col).alias("last")
        )
        activity = store(activity, "visits")
        messages = activity.groupBy("message").agg(
            F.count_distinct("user_id").alias("users")
        )
        messages = messages.filter(F.col("users") >= min_accounts).withColumn(
            "number", F.monotonically_increasing_id()
        )
        messages = store(messages, "shared-messages")
        activity = store(
            activity.dropna().join(messages.drop("users"), "message").drop("message"),
            "shared-visits",
        )

        co_posters = store(_find_co_posters(activity, max_gap, store), "close-accounts")
        partnered = (
            _find_partnered_posters(activity, co_posters, max_gap, min_messages, store)
            if min_messages > 1
            else co_posters
        )
        for name, accounts in {
            "close_users": co_posters,
            "partnered_users": partnered,
        }.items():
            messages = messages.join(
                accounts.groupBy("number").agg(F.count("*").alias(name)),
                "number",
                "left",
            )
        message_stats = materialize(messages.drop("number").fillna(0), "coordination")
    return message_stats.withColumn(
        "is_suspect", 2 * F.col("partnered_users") >= F.col("users")
    )


def _find_co_posters(activity: DataFrame, max_gap: int, store: Store) -> DataFrame:
    """Return the accounts that co-post each message. Only single-row slots need a join to adjacent slots."""
    with_counts = activity.join(
        store(activity.groupBy(_SLOT_KEY).count(), "slots"), _SLOT_KEY
    )
    cross_slot = _filter_co_posts(
        _explode_adjacent_slots(with_counts.filter(F.col("count") == 1)).join(
            _alias_as_other(activity), _SLOT_KEY
        ),
        max_gap,
    )
    return (
        cross_slot.select(_POSTER_KEY)
        .union(with_counts.filter(F.col("count") > 1).select(_POSTER_KEY))
        .distinct()
    )


def _find_partnered_posters(
    activity: DataFrame,
    co_posters: DataFrame,
    max_gap: int,
    min_messages: int,
    store: Store,
) -> DataFrame:
    """Return the accounts that co-post each message with a partner."""
    eligible = store(
        co_posters.groupBy("user_id").count().filter(F.col("count") >= min_messages),
        "regulars",
    )
    activity = store(
        activity.join(co_posters, _POSTER_KEY, "left_semi").join(eligible, "user_id"),
        "regular-visits",
    )

    most_active = activity.groupBy(_SLOT_KEY).agg(
        F.max(F.struct("count", "user_id", "first", "last")).alias("visit")
    )
    most_active = store(
        _alias_as_other(most_active.select(*_SLOT_KEY, "visit.*")), "busiest-accounts"
    )
    first_pass = _filter_partnered_posters(
        _filter_co_posts(
            _explode_adjacent_slots(activity).join(most_active, _SLOT_KEY), max_gap
        ),
        min_messages,
        store,
    )

    undecided = (
        activity.join(first_pass, _POSTER_KEY, "left_anti")
        .select("user_id", F.lit(False).alias("decided"))
        .distinct()
    )
    activity = (
        activity.drop("count")
        .join(store(undecided, "undecided"), "user_id", "left")
        .fillna(True, "decided")
    )
    candidates = _find_candidate_co_posts(
        _with_neighbour_counts(store(activity, "marked-visits"), store),
        max_gap,
        min_messages,
        store,
    )
    return first_pass.union(
        _filter_partnered_posters(candidates, min_messages, store)
    ).distinct()


def _with_neighbour_counts(activity: DataFrame, store: Store) -> DataFrame:
    """Keep rows that still have join candidates and add ``crowd``, their count in the same and adjacent slots."""
    slot_counts = _expand_candidate_keys(activity).groupBy(_CANDIDATE_JOIN_KEY).count()
    neighbour_counts = store(
        _explode_adjacent_slots(slot_counts)
        .groupBy(_CANDIDATE_JOIN_KEY)
        .agg(F.sum("count").alias("crowd")),
        "crowds",
    )
    return store(activity.join(neighbour_counts, _CANDIDATE_JOIN_KEY), "open-visits")


def _find_candidate_co_posts(
    activity: DataFrame, max_gap: int, min_messages: int, store: Store
) -> DataFrame:
    """Return a superset of the co-posts between partners where at least one account is not yet ``decided``."""
    num_pairs = F.count("*") * (F.count("*") - 1) / 2
    strategies = activity.groupBy("user_id").agg(
        (num_pairs < F.sum("crowd") - F.max("crowd")).alias("lists")
    )
    activity = store(
        activity.join(store(strategies, "ways"), "user_id"), "routed-visits"
    )
    pair_matches = _co_posts_by_slot_pairs(
        activity.filter("lists"), max_gap, min_messages, store
    )
    return pair_matches.union(
        _co_posts_by_prefix_filter(
            activity.filter(~F.col("lists")), activity, max_gap, min_messages, store
        )
    )


def _co_posts_by_slot_pairs(
    activity: DataFrame, max_gap: int, min_messages: int, store: Store
) -> DataFrame:
    """Return co-posts between accounts in ``activity`` that co-post at least two messages with each other.

    When ``min_messages`` is 2, all accounts with the same slot pair are partners, so it is enough to match each to one
    representative (``host``).
    """
    second_posts = activity.select(
        "user_id", *_SLOT_KEY, F.struct("first", "last")
    ).toDF("user_id", *_SECOND_SLOT_KEY, "then")
    pairs = activity.join(second_posts, "user_id").filter(
        F.col("number") < F.col("second")
    )
    pairs = store(pairs.drop("crowd", "lists"), "own-pairs")
    slot_pair_key = [*_SLOT_KEY, *_SECOND_SLOT_KEY]
    representatives = pairs.groupBy(slot_pair_key).agg(
        F.min("user_id").alias("host"), F.count("*").alias("count")
    )
    representatives = store(
        representatives.filter((F.col("count") > 1) & F.lit(min_messages == 2)).drop(
            "count"
        ),
        "hosts",
    )
    exact_matches = (
        pairs.join(representatives, slot_pair_key)
        .filter("user_id != host")
        .select("number", "user_id", "host", "second")
    )

    probes = _explode_adjacent_slots(
        pairs.filter(~F.col("decided")).join(
            representatives, slot_pair_key, "left_anti"
        )
    )
    joined = tiled_join(
        probes,
        _alias_as_other(pairs, "second", F.col("then").alias("other_then")),
        [*_SLOT_KEY, "second"],
        store,
    )
    second_gap = F.greatest(
        F.col("then.first") - F.col("other_then.last"),
        F.col("other_then.first") - F.col("then.last"),
    )
    pair_matches = _filter_co_posts(
        joined.filter(second_gap <= max_gap), max_gap, "second"
    ).union(exact_matches)
    return pair_matches.select(
        F.explode(F.array("number", "second")).alias("number"), *_PAIR_KEY
    )


def _co_posts_by_prefix_filter(
    probes: DataFrame,
    activity: DataFrame,
    max_gap: int,
    min_messages: int,
    store: Store,
) -> DataFrame:
    """Return co-posts between each account in ``probes`` and candidates found outside its most popular messages."""
    neighbour_counts = probes.groupBy(_POSTER_KEY).agg(F.sum("crowd").alias("crowd"))
    hot_messages = store(
        top_n_per_group(
            neighbour_counts, "user_id", min_messages - 1, F.desc("crowd"), "number"
        ),
        "loudest",
    )
    prefix, suffix = (
        _explode_adjacent_slots(probes.join(hot_messages, _POSTER_KEY, how))
        for how in ("left_anti", "left_semi")
    )

    prefix_matches = store(
        _filter_co_posts(
            tiled_join(
                prefix, _expand_candidate_keys(activity), _CANDIDATE_JOIN_KEY, store
            ),
            max_gap,
        ),
        "quiet-co-posts",
    )
    lookup_keys = (
        prefix_matches.select(_PAIR_KEY)
        .distinct()
        .join(hot_messages.select(_POSTER_KEY), "user_id")
    )
    candidate_activity = lookup_keys.join(
        _alias_as_other(activity), ["number", "other"]
    )
    return prefix_matches.union(
        _filter_co_posts(
            candidate_activity.join(suffix, [*_SLOT_KEY, "user_id"]), max_gap
        )
    )


def _filter_partnered_posters(
    co_posts: DataFrame, min_messages: int, store: Store
) -> DataFrame:
    """Return ``number`` and ``user_id`` for both accounts of each pair with at least ``min_messages`` co-posts."""
    co_posts = store(co_posts.distinct(), "co-posts")
    partners = (
        co_posts.groupBy(_PAIR_KEY).count().filter(F.col("count") >= min_messages)
    )
    partner_posts = co_posts.join(partners, _PAIR_KEY, "left_semi")
    return store(
        partner_posts.select(
            "number", F.explode(F.array(*_PAIR_KEY)).alias("user_id")
        ).distinct(),
        "partnered",
    )


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    """Replicate each row to its own slot and both adjacent slots."""
    return df.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )


def _alias_as_other(activity: DataFrame, *extra_cols: Column | str) -> DataFrame:
    aliases = {"user_id": "other", "first": "other_first", "last": "other_last"}
    return activity.select(*_SLOT_KEY, *aliases, *extra_cols).withColumnsRenamed(
        aliases
    )


def _expand_candidate_keys(activity: DataFrame) -> DataFrame:
    """Replicate each row for every ``decided`` value it must join to. Pairs of two decided accounts are skipped."""
    join_values = F.when(F.col("decided"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return _alias_as_other(activity, F.explode(join_values).alias("decided"))


def _filter_co_posts(joined: DataFrame, max_gap: int, *extra_cols: str) -> DataFrame:
    """Return ``number``, ``user_id`` and ``other`` where two accounts posted at most ``max_gap`` microseconds apart."""
    time_gap = F.greatest(
        F.col("first") - F.col("other_last"), F.col("other_first") - F.col("last")
    )
    return joined.filter(
        (time_gap <= max_gap) & (F.col("user_id") != F.col("other"))
    ).select("number", *_PAIR_KEY, *extra_cols)
