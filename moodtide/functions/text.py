"""Tweet text cleaning and tokenization."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns removed during cleaning, and the non-ASCII letter ranges that are allowed.
LINK = r"http\S+"
MENTION = r"@(\w+)"
ACCENTED_LATIN = r"\u00C0-\u024F"
CYRILLIC = r"\u0400-\u04FF"

# Java's regex engine checks individually listed characters with one bitmap lookup, but needs a call per range.
# Enumerating ASCII and using lookbehinds for the two ranges is faster than one character class of ranges.
_DISALLOWED_CHARACTER = (
    f"[^{string.ascii_letters}{string.digits} ](?<![{CYRILLIC}])(?<![{ACCENTED_LATIN}])"
)


def clean(text: Column | str) -> Column:
    """Lower-case text, remove links and mentions, and collapse each run of non-alphanumeric characters to one space.

    The result is not trimmed: ``"@bob hi"`` becomes ``" hi"`` and ``"!!!"`` becomes ``" "``.
    """
    return replace_non_alphanumeric(remove_links_and_mentions(text))


def remove_links_and_mentions(text: Column | str) -> Column:
    """Trim and lower-case text, then remove links and mentions. This is the first step of ``clean``."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(F.trim(text)), LINK, ""), MENTION, ""
    )


def replace_non_alphanumeric(text: Column | str) -> Column:
    """Replace each run of characters other than allowed letters and digits with one space (step two of ``clean``)."""
    return F.regexp_replace(
        F.regexp_replace(text, _DISALLOWED_CHARACTER, " "), "  +", " "
    )


def is_plain_word(keyword: str) -> bool:
    """Check that a keyword has only allowed letters and digits, so ``replace_non_alphanumeric`` can't affect matches."""
    return re.fullmatch(f"[a-z0-9{ACCENTED_LATIN}{CYRILLIC}]+", keyword) is not None


def is_nonempty_after_cleaning(text: Column | str) -> Column:
    """Return whether ``clean(text)`` is non-empty, or null for null text.

    Cleaning always leaves a space if the text has an interior one, so nearly all rows short-circuit before the regex.
    """
    return F.trim(text).contains(" ") | (remove_links_and_mentions(text) != "")


def tokenize(text_clean: Column | str) -> Column:
    """Split cleaned text into tokens. A leading space yields a leading empty token; a lone space yields no tokens."""
    trimmed = F.rtrim(text_clean)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def extract_mentions(text: Column | str) -> Column:
    """Extract the lower-cased handles that follow an ``@`` in raw text, in order of appearance."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(MENTION), 1), lambda handle: F.lower(handle)
    )


def is_repost(text: Column | str) -> Column:
    """Return whether raw text starts with the repost marker, or false for null text."""
    return F.coalesce(F.startswith(text, F.lit("RT @")), F.lit(False))


def strip_repost_marker(text_clean: Column | str) -> Column:
    """Trim cleaned text and strip one leading repost marker, so a repost matches its original."""
    return F.regexp_replace(F.trim(text_clean), "^rt ", "")
