"""Tests for BagMinHash and near-duplicate clustering against exact weighted Jaccard similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from moodtide.errors import InputError
from moodtide.llm import linking, queries
from moodtide.llm.bag_minhash import Bags, compute_bag_signatures, build_shingle_bags
from moodtide.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    assert_retained_documents,
    assert_rows,
    build_documents,
    generate_text,
    split_words,
    stored_rows,
)

LONG_TEXT = generate_text("long", 150_000)
BOUNDARY_WORDS = generate_text("edge", 54).split()
REPEATED_PHRASE = generate_text("refrain", 8) + " "

# Input doc_id and text, followed by the expected cluster ID, cluster size and kept flag.
CASES = [
    (1, None, 1, 2, True),
    (2, "", 1, 2, False),
    (3, "!!!", 3, 1, True),
    (4, "Short text", 4, 2, True),
    (None, "short, TEXT!", 4, 2, False),
    (5, "text short", 5, 1, True),
    (6, "twice", 6, 2, True),
    (6, "twice", 6, 2, False),
    (7, LONG_TEXT, 7, 2, True),
    (8, f"{LONG_TEXT} and some more", 7, 2, False),
    (9, " ".join(BOUNDARY_WORDS), 9, 2, True),
    (10, " ".join(BOUNDARY_WORDS[:44]), 9, 2, False),
    (11, " ".join(BOUNDARY_WORDS[11:]), 11, 1, True),
    (12, REPEATED_PHRASE * 10, 12, 2, True),
    (13, REPEATED_PHRASE * 11, 12, 2, False),
    (14, REPEATED_PHRASE * 30, 14, 1, True),
]
DOCS = [case[:2] for case in CASES]


def brute_force_clusters(docs):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in docs:
        words = split_words(text) or [text or ""]
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            right not in clusters[left]
            and 5 * (bags[left] & bags[right]).total()
            >= 4 * (bags[left] | bags[right]).total()
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [3]),
        ([5, 1], [7, 1]),
        ([9] * 9, [12] * 9),
        ([1] * 60, [1] * 45 + [2] * 15),
        ([1000, 3, 20], [700, 300, 20]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    trials, num_hashes = 200, 128
    shingles = np.random.default_rng(0).integers(
        0, 2**64, (trials, len(one)), np.uint64
    )
    bag_indices = np.repeat(np.arange(2 * trials), len(one))
    signatures = compute_bag_signatures(
        Bags(bag_indices, np.tile(shingles, 2).ravel(), np.tile(one + other, trials)),
        num_hashes,
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact_jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert estimates.mean() == pytest.approx(exact_jaccard, abs=0.012)
    assert estimates.var() == pytest.approx(
        exact_jaccard * (1 - exact_jaccard) / num_hashes, rel=0.4
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(1, 300), "one", REPEATED_PHRASE * 40, ""])
    batch_signatures = compute_bag_signatures(build_shingle_bags(texts, 5), 64)
    for i in range(len(texts)):
        assert (
            compute_bag_signatures(build_shingle_bags(texts[i : i + 1], 5), 64)
            == batch_signatures[i]
        ).all()


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicates(spark, data_dir), expected)


def test_clusters_match_brute_force_with_large_lsh_buckets(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 100)
    base = generate_text("base", 200)
    chain = generate_text("chain", 400)
    texts = [
        f"{passage} {generate_text(seed, rng.randrange(5, 60))}" for seed in range(100)
    ]
    texts += [
        " ".join(f"x{n}" if rng.random() < 0.03 else word for word in base.split())
        for n in range(100)
    ]
    texts += [
        " ".join(chain.split()[start : start + 104]) for start in range(0, 290, 10)
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    assert_rows(
        near_duplicate_classes(build_documents(spark, docs)), brute_force_clusters(docs)
    )


def test_lsh_banding_adapts_to_lower_threshold(spark):
    def build_text_pair(prefix_length, seed):
        """Build two 60-shingle texts with a shared prefix. A 44-word prefix gives a Jaccard similarity of exactly 0.5."""
        return [
            f"{generate_text(seed, prefix_length)} {side} {generate_text(f'{side} {seed}', 63 - prefix_length)}"
            for side in ("one", "other")
        ]

    texts = [
        text
        for seed in range(40)
        for text in build_text_pair(44 if seed < 30 else 43, seed)
    ]
    clusters_df = near_duplicate_classes(
        build_documents(spark, list(enumerate(texts))), SimilaritySettings.at(0.5)
    )
    assert_rows(
        clusters_df.select("doc_id", "class_id"),
        [(n, n - n % 2 if n < 60 else n) for n in range(80)],
    )


def test_validates_threshold_range():
    assert SimilaritySettings.at(0.8) == SimilaritySettings()
    assert [SimilaritySettings.at(threshold).bands for threshold in (0.05, 1)] == [
        192,
        1,
    ]
    for threshold in (-1, 0, 0.04, 1.1):
        with pytest.raises(InputError):
            SimilaritySettings.at(threshold)


def test_clusters_edge_case_rows(spark):
    assert_rows(
        near_duplicate_classes(build_documents(spark, DOCS)),
        [(case[0], *case[2:]) for case in CASES],
    )


def test_deduplication_retains_one_row_per_cluster(spark):
    assert_retained_documents(
        drop_near_duplicates(build_documents(spark, DOCS)),
        [case[:2] for case in CASES if case[-1]],
    )


def test_handles_empty_input(spark):
    assert_rows(near_duplicate_classes(build_documents(spark, [])), [])


def test_long_shared_passage_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = linking.SimilarityLinker._verified

    def count_and_verify_pairs(linker, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(linker, pairs_df)

    monkeypatch.setattr(linking.SimilarityLinker, "_verified", count_and_verify_pairs)
    # The footer is more frequent than the passage, so texts with both have the most potential matches despite being dissimilar to the rest.
    passage = generate_text("passage", 300)
    footer = generate_text("footer", 45)
    texts = [f"{generate_text(seed, 5 + seed % 110)} {passage}" for seed in range(400)]
    texts += [
        f"{generate_text(seed, 25 + seed % 70)} {passage} {footer}"
        for seed in range(400, 460)
    ]
    texts += [f"{generate_text(seed, 6)} {footer}" for seed in range(500, 1000)]
    docs = list(enumerate(texts))
    assert_rows(
        near_duplicate_classes(build_documents(spark, docs)), brute_force_clusters(docs)
    )
    assert sum(pair_counts) < 4 * len(docs)
