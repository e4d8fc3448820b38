"""Near-duplicate clustering by weighted Jaccard similarity of word shingles.

Texts with identical shingle multisets collapse into one node. The nodes' BagMinHash signatures are split into LSH
bands, and only texts that share a band with another are reread to verify their exact multiset overlap.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.llm.arrays import map_texts, mix64, counts_to_offsets
from moodtide.llm.bag_minhash import compute_bag_signatures, build_shingle_bags
from moodtide.llm.linking import SimilarityLinker
from moodtide.llm.rows import (
    select_canonical_rows,
    keep_canonical_rows,
    keyed_texts,
    flag_candidate_rows,
)
from moodtide.llm.words import WORD
from moodtide.workspace import materialize, release_shuffles, temporary_tables

MAX_MISS_RATE = 1e-4


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_slots) ** bands. With the defaults, this
    false negative rate is 6 in 100,000 at the threshold, and below one in a million at 0.85 or higher.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    @classmethod
    def at(cls, threshold: float, shingle_words: int = shingle_words) -> Self:
        """Choose the most selective banding of the default signature that meets ``MAX_MISS_RATE`` at ``threshold``."""
        num_slots = cls.bands * cls.band_slots
        for band_slots in range(num_slots, 0, -1):
            bands = num_slots // band_slots
            if (
                0 < threshold <= 1
                and (1 - threshold**band_slots) ** bands <= MAX_MISS_RATE
            ):
                return cls(threshold, shingle_words, bands, band_slots)
        raise InputError(
            f"Near copies cannot be sought at a similarity of {threshold}; choose one from 0.05 to 1."
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    Two texts are linked if the Jaccard similarity of their shingle multisets is at least the threshold. A class is a
    connected component of these links. Its id is the smallest document id in it, and that document is kept.

    A text shorter than a shingle counts as one shingle. A text without words matches only identical texts, and null is
    treated as empty. Null ids sort last. Each input row yields one output row; only one of any duplicate rows is kept.
    """
    return _select_canonical_docs(docs, similarity).select(
        F.col("row.id").alias("doc_id"),
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the canonical document of each class from ``near_duplicate_classes``, with all its columns."""
    return keep_canonical_rows(docs, _select_canonical_docs(docs, similarity))


def sketch(text: Column, similarity: SimilaritySettings) -> Column:
    """Return a struct with the 128-bit ``digest`` of a text's shingle multiset and the keys of its LSH ``bands``."""
    return map_texts(
        _text_or_hash(text),
        partial(_compute_sketches, similarity),
        "struct<digest: binary, bands: array<bigint>>",
    )


def _select_canonical_docs(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    texts = keyed_texts(docs)
    with temporary_tables(docs.sparkSession) as store:
        sketches = texts.select(
            "row", sketch(F.col("text"), similarity).alias("sketch")
        ).select("row", "sketch.*")
        sketches = store(sketches, "signatures")
        nodes = sketches.groupBy("digest").agg(
            F.min("row").alias("row"), F.first("bands").alias("bands")
        )
        nodes = store(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        postings = nodes.select("node", F.explode("bands").alias("key"))
        buckets = postings.groupBy("key").agg(
            F.min("node").alias("pivot"), F.count("*").alias("count")
        )
        members = store(
            postings.join(store(buckets.filter(F.col("count") > 1), "buckets"), "key"),
            "members",
        )

        candidate_keys = store(
            nodes.join(members, "node", "left_semi").select("row", "node"), "candidates"
        )
        units = map_texts(
            _text_or_hash(F.col("text")),
            partial(_compute_bag_units, similarity),
            "array<bigint>",
        )
        candidates = (
            flag_candidate_rows(texts, candidate_keys)
            .filter("suspect")
            .join(candidate_keys, "row")
            .dropDuplicates(["row"])
        )
        bags = store(candidates.select("node", units.alias("units")), "bags")
        release_shuffles(docs.sparkSession)

        components = SimilarityLinker(bags, similarity.threshold, store).classes(
            members
        )
        groups = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("group")
        )
        rows = (
            sketches.join(groups, "digest")
            .groupBy("row", "group")
            .agg(F.count("*").alias("copies"))
        )
        return select_canonical_rows(materialize(rows, "near-duplicate-classes"))


def _text_or_hash(text: Column) -> Column:
    """Replace a text that has no words with its hex digest, which tokenizes as a single word."""
    return F.when(text.rlike(WORD), text).otherwise(F.sha2(text, 256))


def _compute_sketches(similarity: SimilaritySettings, texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    units = bags.units()
    bounds = pairwise(counts_to_offsets(bags.sizes()))
    digests = [
        hashlib.blake2b(units[start:end], digest_size=16).digest()
        for start, end in bounds
    ]
    signatures = compute_bag_signatures(bags, similarity.bands * similarity.band_slots)
    band_keys = (
        mix64(signatures).reshape(-1, similarity.band_slots).sum(axis=1).view(np.int64)
    )
    bands = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * similarity.bands, band_keys
    )
    return pa.StructArray.from_arrays([digests, bands], ["digest", "bands"])


def _compute_bag_units(similarity: SimilaritySettings, texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    return pa.ListArray.from_arrays(
        counts_to_offsets(bags.sizes()), bags.units().view(np.int64)
    )
