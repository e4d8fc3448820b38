"""Tests for induced suffix sorting against a naive sort, and span removal against a brute-force sliding window."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.induced_sorting import permuted_lcp_array, suffix_array
from moodtide.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import assert_rows, build_documents, generate_text, stored_rows


def brute_force_repeated_spans(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            len(data) - len(retained_bytes),
            spans,
            retained_bytes,
        )
    return [results[doc_id] for doc_id, _ in docs]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"abaab", b"\x00", b"\xff"]),
        max_size=60,
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(data).tolist() == suffix_order
    expected_lcp = [
        len(os.path.commonprefix([text[start:], text[prev_start:]]))
        for prev_start, start in zip([len(text), *suffix_order], suffix_order)
    ]
    assert (
        permuted_lcp_array(data, suffix_array(data))[suffix_order].tolist()
        == expected_lcp
    )


def test_repeated_spans_query_matches_brute_force(spark, data_dir):
    expected = brute_force_repeated_spans(
        stored_rows(data_dir, "documents", "doc_id", "text"), 100
    )
    digests = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in expected
    ]
    assert_rows(queries.repeated_spans(spark, data_dir), digests)


def test_edge_case_rows_match_brute_force(spark):
    passage = "".join(random.Random(0).choices("abcdef", k=100))
    long_text = generate_text("long", 100_000)
    docs = [
        (5, passage),
        (4, passage[:99]),
        (3, passage[:50]),
        (6, f"é{passage}ü"),
        (None, passage),
    ]
    docs += [
        (9, "z" * 101),
        (10, "xy" * 80_000),
        (11, generate_text(1, 40)),
        (11, generate_text(1, 40)),
        (-1, passage[50:]),
    ]
    docs += [
        (12, long_text + long_text[1000:1300]),
        (13, long_text[-150:]),
        (7, None),
        (8, ""),
    ]
    assert_rows(
        remove_repeated_spans(build_documents(spark, docs)),
        brute_force_repeated_spans(docs, 100),
    )


@pytest.mark.parametrize("match_bytes", [12, 45])
def test_handles_many_shards_and_skewed_anchors(spark, match_bytes):
    rng = random.Random(1)
    repeated_line = "the same line stands in very many texts"
    noise = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(600)]
    docs = [
        (doc_id, f"{noise[doc_id]}{repeated_line * (doc_id % 3)}{noise[-doc_id]}")
        for doc_id in range(300)
    ]
    deduplicated_df = remove_repeated_spans(
        build_documents(spark, docs), match_bytes, shard_bytes=1000
    )
    assert_rows(deduplicated_df, brute_force_repeated_spans(docs, match_bytes))


def test_handles_empty_input_and_null_text(spark):
    assert_rows(remove_repeated_spans(build_documents(spark, [])), [])
    assert_rows(
        remove_repeated_spans(build_documents(spark, [(1, None)])), [(1, 0, 0, [], b"")]
    )
