"""Detect licence names and notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency (IDF) become a template's anchors, and the index records their offsets. The second pass looks up each document
word in that index. A hit implies a start position for the template, and becomes a match if enough anchors occur at
their expected offsets and the template's key phrases are verified there. Only matches are shuffled.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.columns import with_column_no_pushdown
from moodtide.llm.license_templates import TEMPLATES, Template
from moodtide.llm.rows import keyed_texts
from moodtide.llm.words import WORD, word_count, word_positions, words

WORDS_PER_ANCHOR = 4
AGREEING_ANCHORS = 2

# Maximum number of words a notice may add or omit relative to its template.
SLACK_WORDS = 12

_POSTINGS = """word string, offset int, template int, label string, weight double, length int, slack int,
    anchors array<struct<word: string, offset: int>>, phrases array<string>, shares map<string, double>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, their sorted ``labels`` and the best ``score`` for each document.

    A match has ``start`` (the zero-based word offset of its first key phrase), the ``template`` index, ``label`` and
    ``score`` (the template's weight times the IDF-weighted fraction of its words that are present). Matches are sorted
    by start, then by template. Every word-for-word occurrence is found, regardless of word frequencies.

    A null or empty text has no words, no matches and a score of 0. Every input row produces one output row and counts
    towards the frequencies, including duplicate rows and rows with a null id.
    """
    if not templates or not all(_split_words(template.text) for template in templates):
        raise InputError("A licence scan needs templates, each with at least one word.")
    texts = keyed_texts(docs)
    idf = _compute_idf(
        texts,
        sorted(
            {word for template in templates for word in _split_words(template.text)}
        ),
    )
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template_id, template, idf)
    ]
    index = F.broadcast(
        docs.sparkSession.createDataFrame(postings, _POSTINGS)
    )  # Only a few rows per template.

    context_words = (
        max(len(_split_words(template.text)) for template in templates) + SLACK_WORDS
    )
    hits = word_positions(texts, context_words, context_words).join(
        index, F.get("around", "index") == F.col("word")
    )
    matches = (
        _verified(hits)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )

    doc_matches = texts.select("row", word_count("text").alias("n_words")).join(
        matches, "row", "left"
    )
    return doc_matches.withColumn(
        "matches", F.coalesce(_deduplicate_matches(F.col("matches")), F.array())
    ).select(
        F.col("row.id").alias("doc_id"),
        "n_words",
        "matches",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _compute_idf(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each vocabulary word's IDF. An empty-string token is added to every document to count the documents."""
    doc_terms = F.array_append(F.array_intersect(words("text"), F.lit(vocabulary)), "")
    doc_freqs = dict(
        texts.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_id: int, template: Template, idf: dict[str, float]
) -> list[tuple]:
    """Build one index row per template anchor, with all the fields needed to verify a hit."""
    tokens = _split_words(template.text)
    rarest_first = sorted(
        zip(tokens, range(len(tokens))), key=lambda anchor: -idf[anchor[0]]
    )
    anchors = rarest_first[: math.ceil(len(tokens) / WORDS_PER_ANCHOR)]
    phrases = [
        f" {' '.join(_split_words(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]
    total_idf = sum(idf[word] for word in dict.fromkeys(tokens))
    word_weights = {word: idf[word] / total_idf for word in tokens}
    slack = SLACK_WORDS if template.key_phrases else 0
    template_fields = (
        template_id,
        template.label,
        float(template.weight),
        len(tokens),
        slack,
        anchors,
        phrases,
        word_weights,
    )
    return [(*anchor, *template_fields) for anchor in anchors]


def _verified(hits: DataFrame) -> DataFrame:
    """Return ``row`` and ``match`` for the hits where enough anchors align and all key phrases occur."""
    template_start = F.col("index") - F.col("offset")
    region_start = F.greatest(template_start - F.col("slack"), F.lit(0))
    region = F.slice(
        "around",
        region_start + 1,
        template_start + F.col("length") + F.col("slack") - region_start,
    )
    # All later steps only read the words within the region.
    hits = with_column_no_pushdown(
        hits.withColumns(
            {"lead": template_start - region_start, "first": region_start}
        ),
        "region",
        region,
    )

    aligned_anchors = F.filter(
        "anchors",
        lambda anchor: F.get("region", F.col("lead") + anchor.offset) == anchor.word,
    )
    aligned_hits = hits.filter(
        F.size(aligned_anchors) >= F.least(F.size("anchors"), F.lit(AGREEING_ANCHORS))
    )
    region_text = F.concat_ws(" ", F.lit(""), "region", F.lit(""))
    verified_hits = aligned_hits.filter(
        F.forall("phrases", lambda phrase: F.contains(region_text, phrase))
    )

    words_before = F.regexp_count(
        F.split_part(region_text, F.col("phrases")[0], F.lit(1)), F.lit(" ")
    )
    start = F.col("position") - F.col("index") + F.col("first") + words_before
    matched_weights = F.map_values(
        F.map_filter("shares", lambda word, _: F.array_contains("region", word))
    )
    score = F.round(
        F.col("weight")
        * F.aggregate(matched_weights, F.lit(0.0), lambda acc, weight: acc + weight),
        4,
    )
    match = F.struct(
        start.cast("bigint").alias("start"), "template", "label", score.alias("score")
    )
    return verified_hits.select("row", match.alias("match"))


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the last (highest-scoring) match per start and template. Added or omitted words allow several alignments."""

    def is_last(match: Column, index: Column) -> Column:
        next_match = F.get(matches, index + 1)
        return (
            next_match.isNull()
            | (next_match.start != match.start)
            | (next_match.template != match.template)
        )

    return F.filter(matches, is_last)
