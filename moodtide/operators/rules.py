"""Tweet labelling with a user-supplied, ordered table of keyword rules.

The keywords are compiled into a single trie-based regular expression that finds all matches in one pass over a text.
Tweets are neither shuffled nor passed to Python. The rule table is sized before it is collected; a table that is too
large is applied in batches, with the same result.
"""

import json
import math
import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.lexicon import NEUTRAL, OTHER_COUNTRY
from moodtide.operators.cleaning import clean_tweets
from moodtide.workspace import materialize

MAX_RULE_BYTES = 256 * 1024

_BYTES_PER_RULE_ID = 8
_RULE_MATCH_SCHEMA = "struct<rule_id: bigint, outcome: string>"


def label_with_rules(tweets: DataFrame, sentiment_rules: DataFrame) -> DataFrame:
    """Return each clean tweet's ``sentiment`` and ``rule_id``. Rules with a null ``lang`` apply to all languages."""
    texts = clean_tweets(tweets).select(
        "tweet_id", F.col("text_clean").alias("text"), F.col("lang").alias("scope")
    )
    rules = sentiment_rules.withColumnsRenamed(
        {"lang": "scope", "sentiment": "outcome"}
    )
    labelled = apply_first_matching_rule(texts, rules)
    return labelled.select(
        "tweet_id", F.coalesce("outcome", F.lit(NEUTRAL)).alias("sentiment"), "rule_id"
    )


def locate_with_rules(tweets: DataFrame, place_rules: DataFrame) -> DataFrame:
    """Return the ``country`` and matching ``rule_id`` for each row, based on its free-text location."""
    global_scope = F.lit(None).cast("string").alias("scope")
    texts = tweets.select("tweet_id", F.lower("location").alias("text"), global_scope)
    rules = place_rules.select(
        "rule_id", "keyword", global_scope, F.col("country").alias("outcome")
    )
    labelled = apply_first_matching_rule(texts, rules)
    return labelled.select(
        "tweet_id",
        F.coalesce("outcome", F.lit(OTHER_COUNTRY)).alias("country"),
        "rule_id",
    )


def apply_first_matching_rule(
    texts: DataFrame, rules: DataFrame, max_rule_bytes: int = MAX_RULE_BYTES
) -> DataFrame:
    """Add the ``rule_id`` and ``outcome`` of the matching rule with the lowest id; both are null if none matches.

    A rule matches if its lower-cased ``keyword`` is a literal substring of ``text``, even within a word, and its
    ``scope`` is null or equals the row's scope. Null and empty keywords never match.
    """
    normalized = rules.select(
        F.lower("keyword").alias("keyword"), "scope", "rule_id", "outcome"
    )
    valid_rules = normalized.filter(F.col("keyword") != "")
    rule_bytes = (
        F.octet_length(F.concat_ws("", "keyword", "scope", "outcome"))
        + _BYTES_PER_RULE_ID
    )
    num_batches = math.ceil(
        (valid_rules.agg(F.sum(rule_bytes)).first()[0] or 1) / max_rule_bytes
    )

    labelled = texts.withColumn("decision", F.lit(None).cast(_RULE_MATCH_SCHEMA))
    for batch in range(num_batches):
        if batch > 0:
            labelled = materialize(labelled, "rule-decisions")
        batch_match = _best_rule(
            valid_rules.filter(
                F.pmod(F.xxhash64("rule_id"), F.lit(num_batches)) == batch
            )
        )
        labelled = labelled.withColumn("decision", F.least("decision", batch_match))
    return labelled.select(*texts.columns, "decision.*")


def _best_rule(rules: DataFrame) -> Column:
    by_scope: dict[str | None, dict[str, tuple[int, str]]] = defaultdict(dict)
    for keyword, scope, rule_id, outcome in sorted(
        rules.collect(), key=lambda rule: rule.rule_id
    ):
        by_scope[scope].setdefault(keyword, (rule_id, outcome))
    global_match = scoped_match = F.lit(None).cast(_RULE_MATCH_SCHEMA)
    if None in by_scope:
        global_match = _best_keyword_match(by_scope.pop(None))
    if by_scope:
        scoped_match = F.coalesce(
            *[
                F.when(F.col("scope") == scope, _best_keyword_match(scope_rules))
                for scope, scope_rules in by_scope.items()
            ]
        )
    return F.least(global_match, scoped_match)


def _best_keyword_match(rule_map: dict[str, tuple[int, str]]) -> Column:
    """Return the best match. Only the longest keyword matches at each position, so its prefixes are checked too."""

    def resolve_rule(keyword: str) -> dict:
        prefixes = (keyword[:end] for end in range(len(keyword) + 1))
        return dict(
            zip(("rule_id", "outcome"), min(filter(None, map(rule_map.get, prefixes))))
        )

    lookup = F.from_json(
        F.lit(json.dumps({kw: resolve_rule(kw) for kw in rule_map})),
        f"map<string, {_RULE_MATCH_SCHEMA}>",
    )
    matches = F.regexp_extract_all(
        "text", F.lit(f"(?=({_build_trie_pattern(sorted(rule_map))}))"), 1
    )
    return F.array_min(
        F.transform(F.array_distinct(matches), lambda keyword: lookup[keyword])
    )


def _build_trie_pattern(keywords: list[str]) -> str:
    """Build a longest-match regex from the sorted ``keywords`` that tests each common prefix only once."""
    branches = []
    for _, group in groupby(filter(None, keywords), itemgetter(0)):
        prefix = commonprefix(members := list(group))
        branches.append(
            re.escape(prefix)
            + _build_trie_pattern([keyword[len(prefix) :] for keyword in members])
        )
    return (
        f"(?:{'|'.join(branches)}){'?' if '' in keywords else ''}" if branches else ""
    )
