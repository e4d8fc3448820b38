"""Tag extraction from stored hashtag markup, such as ``[{'text': 'AidConvoy', 'indices': [3, 13]}]``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup to strip from around the tag text, and the field names left over when the markup is malformed.
_MARKUP = r"\{text:|'text':|'indices':|[{}\[\]':]|\d+"
_MEMBER_NAMES = ("text", "indices")
_MIN_TAG_LENGTH = 3

# Two regex optimisations that don't affect the result. The lookahead skips non-markup characters with one table
# lookup, and the well-formed end of an entry, which would only yield blank tokens, is consumed in a single match.
_STARTS_MARKUP = rf"(?=[{{}}\[\]':{string.digits}])"
_END_OF_ENTRY = r"', 'indices': \[\d+, \d+\]\}(?=,|\]\z)"


def extract_tags(hashtags: Column | str) -> Column:
    """Extract a tweet's lower-cased tags, including duplicates. Return null for null markup.

    The markup is not JSON and is often malformed, so it is replaced with spaces rather than parsed. Digits are
    replaced too: ``Covid19News`` becomes ``covid news``, and ``G20`` is dropped as too short.
    """
    tokens = F.split(
        F.regexp_replace(
            hashtags, f"{_STARTS_MARKUP}(?:{_END_OF_ENTRY}|{_MARKUP})", " "
        ),
        ",",
    )
    candidates = F.transform(tokens, lambda token: F.lower(F.trim(token)))
    return F.filter(
        candidates,
        lambda tag: (F.length(tag) >= _MIN_TAG_LENGTH) & ~tag.isin(*_MEMBER_NAMES),
    )


def extract_distinct_tags(hashtags: Column | str) -> Column:
    """Extract a tweet's distinct tags."""
    return F.array_distinct(extract_tags(hashtags))


def may_have_tags(hashtags: str = "hashtags") -> Column:
    """Return a predicate that can be pushed down to the Parquet scan to skip empty or null tag lists."""
    return F.col(hashtags) != "[]"
