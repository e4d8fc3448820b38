"""Detect and mask personal data (PII).

Regular expressions find candidate spans. That step runs in Python, because Spark's built-in functions only return the
position of the first match. Checksum and range validation and context scoring are column expressions.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.arrays import map_texts
from moodtide.llm.rows import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5

_CANDIDATES_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, value: string, context: string>>"
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rank": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "context": pa.string(),
    }
)


@dataclass(frozen=True)
class Recognizer:
    """Rules for matching, validating and scoring one kind of personal data.

    ``pattern`` must be valid in both RE2 and Python. If it starts with a repeated character class, pass that class as
    ``lead`` so the search skips positions inside such runs and stays linear. A nearby ``supporting`` keyword raises the
    ``score``, and an ``opposing`` one lowers it. Valid spans of a ``conclusive`` kind are reported regardless of score.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|sku"
    conclusive: bool = False
    lead: str | None = None


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn (mod 10) checksum."""
    digits = F.reverse(
        F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")
    )
    terms = F.transform(
        digits,
        lambda digit, index: digit
        + index % 2 * F.when(digit > 4, digit - 9).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check the IBAN checksum: move the first four characters to the end, map letters to 10-35 and expect 1 mod 97."""
    rotated = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _has_digits(fewest: int, most: int, value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(fewest, most)


def _is_card(value: Column) -> Column:
    return _has_digits(14, 19, value) & passes_luhn(value)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) <= 255,
    )


def _is_ipv6(value: Column) -> Column:
    num_groups = F.regexp_count(value, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(value, F.lit("::"))
    return F.when(num_double_colons == 0, num_groups == 8).otherwise(
        (num_double_colons == 1) & (num_groups < 8)
    )


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        F.isnotnull,
        score=0.8,
        supporting="e-?mail|mailto|contact",
        opposing="example|placeholder",
        conclusive=True,
        lead="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _is_ipv4,
        score=0.6,
        supporting="ip|address|host|server|client",
        opposing="version|release|section",
        conclusive=True,
        lead="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _is_card,
        score=0.6,
        supporting="card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
        conclusive=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        partial(_has_digits, 10, 15),
        score=0.6,
        supporting="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        conclusive=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}[0-9][A-Z]?)?\b",
        passes_mod_97,
        score=0.8,
        supporting="iban|bank|account|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,}\b",
        _is_ipv6,
        score=0.6,
        supporting="ip|ipv6|address|host|server|client",
        opposing="fingerprint|checksum",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_valid_ssn,
        score=0.4,
        supporting="ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
        partial(_has_digits, 9, 12),
        score=0.3,
        supporting="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
)


def find_personal_data(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return each document's ``doc_id`` and detected ``spans``, each with ``kind``, ``start``, ``end`` and ``score``.

    Each recognizer finds its leftmost non-overlapping matches; a match that fails validation is dropped without
    retrying its substrings. Offsets are in code points, and the end is exclusive. Spans are sorted by start, with ties
    broken by the order of ``recognizers``. Spans of different kinds may overlap.

    A null or empty text has no spans. Each input row yields one output row, including duplicates and null ids.
    """
    return docs.select("doc_id", _detect_spans(recognizers).alias("spans"))


def mask_personal_data(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``. Overlapping spans are merged."""
    return docs.withColumn(
        "text", F.arrow_udf(_mask, "string")("text", _detect_spans(recognizers))
    )


def _detect_spans(recognizers: Sequence[Recognizer]) -> Column:
    def apply_recognizer(candidate: Column) -> Column:
        return F.coalesce(
            *[
                F.when(candidate.rank == rank, _score_candidate(candidate, recognizer))
                for rank, recognizer in enumerate(recognizers)
            ]
        )

    searches = [(recognizer.pattern, recognizer.lead) for recognizer in recognizers]
    return F.array_compact(
        F.transform(
            map_texts(
                text_or_empty(), partial(_find_candidates, searches), _CANDIDATES_SCHEMA
            ),
            apply_recognizer,
        )
    )


def _score_candidate(candidate: Column, recognizer: Recognizer) -> Column:
    """Return the scored span, or null if it is invalid or, for non-conclusive kinds, scores below ``MIN_SCORE``."""

    def match_context(keywords: str) -> Column:
        return candidate.context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    raw_score = recognizer.score + CONTEXT_WEIGHT * (
        match_context(recognizer.supporting) - match_context(recognizer.opposing)
    )
    score = F.round(F.least(F.greatest(raw_score, F.lit(0.0)), F.lit(1.0)), 2)
    bounds = candidate.start.alias("start"), candidate.end.alias("end")
    span = F.struct(F.lit(recognizer.kind).alias("kind"), *bounds, score.alias("score"))
    return F.when(
        recognizer.is_valid(candidate.value)
        & (F.lit(recognizer.conclusive) | (score >= MIN_SCORE)),
        span,
    )


def _find_candidates(
    searches: list[tuple[str, str | None]], texts: pa.Array
) -> pa.Array:
    """Find candidate spans, prefiltering in Arrow so that most texts are never converted to Python strings."""
    candidates = [[] for _ in range(len(texts))]
    for rank, (pattern, lead) in enumerate(searches):
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            text = texts[index].as_py()
            for start, end in _iter_matches(pattern, lead, text):
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                candidates[index].append((start, rank, end, text[start:end], context))
    return pa.array(map(sorted, candidates), pa.list_(_CANDIDATE_ARROW_TYPE))


def _iter_matches(
    pattern: str, lead: str | None, text: str
) -> Iterator[tuple[int, int]]:
    """Yield the spans that ``finditer`` would match.

    A leftmost match can start inside a run of ``lead`` characters only where the previous match ended.
    """
    regex = re.compile(pattern, re.ASCII)
    guarded_regex = re.compile(f"(?<!{lead}){pattern}" if lead else pattern, re.ASCII)
    end = 0
    while match := regex.match(text, end) or guarded_regex.search(text, end):
        yield match.span()
        end = match.end()


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, text_spans: list[dict]) -> str:
        parts, end = [], 0
        for span in text_spans:
            if span["start"] >= end:
                parts += text[end : span["start"]], f"<{span['kind'].upper()}>"
            end = max(end, span["end"])
        return "".join([*parts, text[end:]])

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            mask_text(text, text_spans) if text_spans else text
            for text, text_spans in rows
        ],
        pa.string(),
    )
