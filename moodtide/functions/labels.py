"""Labelling with short, ordered keyword lists. Keywords match as literal substrings, including inside words.

For more than about a hundred keywords, use a rule table; see ``moodtide.operators.rules``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.lexicon import (
    COUNTRY_KEYWORDS,
    NEUTRAL,
    OTHER_COUNTRY,
    SENTIMENT_KEYWORDS,
)

KeywordLists = Mapping[str, Sequence[str]]

_CYRILLIC_LEAD_BYTE = b"\xd0"


def keyword_sentiment(
    text_clean: str = "text_clean", keywords: KeywordLists = SENTIMENT_KEYWORDS
) -> Column:
    """Label text as positive, negative or neutral. Positive takes precedence, so "war and peace" is positive."""
    return _first_matching_label(f"`{text_clean}`", keywords, NEUTRAL)


def country(
    location: str = "location", keywords: KeywordLists = COUNTRY_KEYWORDS
) -> Column:
    """Map a free-text location to a tracked country, or "Other".

    Short keywords cause false positives: "Germany" contains ``ny`` and maps to USA. Pass custom ``keywords``
    to change that.
    """
    return _first_matching_label(f"lower(`{location}`)", keywords, OTHER_COUNTRY)


def _first_matching_label(
    text_sql: str, keywords: KeywordLists, default: str
) -> Column:
    """Return the first label with a keyword in ``text_sql``. Built as SQL so all conditions reach Spark in one call."""
    # A null check per keyword would make the generated method too long for the JVM to compile.
    text_sql = f"coalesce({text_sql}, '')"
    cases = [
        f"WHEN {_contains_any(text_sql, words)} THEN {_quote_sql_string(label)}"
        for label, words in keywords.items()
        if words
    ]
    return (
        F.expr(f"CASE {' '.join(cases)} ELSE {_quote_sql_string(default)} END")
        if cases
        else F.lit(default)
    )


def _contains_any(text_sql: str, words: Sequence[str]) -> str:
    """Build a SQL predicate from substring checks, which scan bytes directly and are much faster than one regex.

    Most Cyrillic words share a UTF-8 lead byte, so one scan for it short-circuits their checks on non-Cyrillic text.
    """
    conditions = {
        word: f"contains({text_sql}, {_quote_sql_string(word)})" for word in words
    }
    cyrillic = [
        conditions.pop(word)
        for word in list(conditions)
        if word.encode().startswith(_CYRILLIC_LEAD_BYTE)
    ]
    may_be_cyrillic = f"contains(binary({text_sql}), X'{_CYRILLIC_LEAD_BYTE.hex()}')"
    guarded_conditions = (
        [f"{may_be_cyrillic} AND ({' OR '.join(cyrillic)})"] if cyrillic else []
    )
    return " OR ".join([*conditions.values(), *guarded_conditions])


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
