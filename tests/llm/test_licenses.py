"""Tests for license detection against a brute-force phrase search and on edited notices."""

import random

from moodtide.llm import queries
from moodtide.llm.license_templates import FAMILY_NAMES, NOTICES, OTHER_NAMES
from moodtide.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_rows,
    build_documents,
    generate_text,
    split_words,
    stored_rows,
)


def find_template_matches(text, templates):
    words = split_words(text)
    phrases = [(split_words(template.text), template.label) for template in templates]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def scan_texts(spark, texts):
    return (
        scan_licenses(build_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_license_mentions_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text"):
        matches = dict(find_template_matches(text, FAMILY_NAMES))
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(split_words(text)), len(matches), *bounds, labels))
    assert_rows(
        queries.license_mentions(spark, data_dir).drop("labels", "score"), expected
    )


def test_finds_all_matches_in_random_license_terms(spark):
    rng = random.Random(0)
    terms = [
        "CC",
        "by",
        "-NC",
        "MIT",
        "License.",
        "apache",
        "GNU general\npublic",
        "é",
        "version 3",
    ]
    texts = [
        " ".join(rng.choices(terms, k=rng.choice([2, 3, 30, 1500]))) for _ in range(60)
    ]
    matches = [
        [(match.start, match.label) for match in row.matches]
        for row in scan_texts(spark, texts)
    ]
    assert matches == [
        find_template_matches(text, FAMILY_NAMES + OTHER_NAMES) for text in texts
    ]


def test_detects_every_notice_embedded_in_other_text(spark):
    for notice, row in zip(
        NOTICES,
        scan_texts(
            spark,
            [
                f"{generate_text(1, 500)}\n{template.text}\n{generate_text(2, 9)}"
                for template in NOTICES
            ],
        ),
    ):
        assert [match.label for match in row.matches if match.score == 1] == [
            notice.label
        ]


def test_notice_matching_tolerates_edits_except_in_key_phrases(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    edited = notice.replace("any person", "every natural or legal entity").replace(
        "merge, ", ""
    )
    edited_row, negated_row = scan_texts(
        spark, [edited, notice.replace("without restriction", "with restriction")]
    )
    assert [(match.start, match.label) for match in edited_row.matches] == [(0, "mit")]
    assert 0.7 < edited_row.score < 1
    assert (negated_row.labels, negated_row.score) == ([], 0)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 200_000)} mit license"
    docs = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc by"),
        (3, "cc by"),
        (3, "cc"),
        (4, long_text),
    ]
    cc_by_result = 2, [(0, 2, "cc-by", 0.5)], ["cc-by"], 0.5
    expected = [
        (1, 0, [], [], 0),
        (2, 0, [], [], 0),
        (None, *cc_by_result),
        (3, *cc_by_result),
        (3, *cc_by_result),
        (3, 1, [], [], 0),
    ]
    expected += [(4, 200_002, [(200_000, 3, "mit", 0.5)], ["mit"], 0.5)]
    assert_rows(scan_licenses(build_documents(spark, docs)), expected)
    assert_rows(scan_licenses(build_documents(spark, [])), [])
