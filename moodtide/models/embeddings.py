"""Word embeddings built from corpus co-occurrence counts.

Each term is represented by its positive pointwise mutual information (PPMI) with every context term. Levy and Goldberg
(NeurIPS 2014) show that skip-gram factorises the same matrix. Signed feature hashing projects each full row to a
fixed-width context profile, and the profiles are reduced to their principal axes. Counting is a plain aggregation, so
unlike with Spark's ``Word2Vec``, no single machine has to hold the vocabulary.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.sampling import SEED
from moodtide.operators.ranking import top_n_per_group
from moodtide.workspace import Store, materialize, temporary_tables

DIMENSIONS = 96
WINDOW = 2
MIN_OCCURRENCES = 5

_VECTOR_SCHEMA = "term string, occurrences bigint, vector array<float>"
_CONTEXT_SMOOTHING = 0.75
_PROFILE_WIDTH = 1024
_HASHES_PER_CONTEXT = 2

# Each term is its own context with a small weight, so terms with no co-occurrences still get a distinct nonzero vector.
_SELF_WEIGHT = 0.01

# A third of the dimensions hold a random projection of the residual outside the principal axes, scaled by this weight.
_REMAINDER_WEIGHT = 0.25


def word_vectors(
    df: DataFrame,
    dimensions: int = DIMENSIONS,
    window: int = WINDOW,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return ``term``, exact ``occurrences`` and a unit ``vector`` for each term with at least ``min_occurrences``."""
    with temporary_tables(df.sparkSession) as store:
        profiles = _build_context_profiles(
            store(_count_cooccurrences(df, window), "meetings"), min_occurrences, store
        )
        profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return df.sparkSession.createDataFrame([], _VECTOR_SCHEMA)
    return profiles.mapInArrow(
        partial(_project, axes=_compute_principal_axes(profiles, dimensions)),
        _VECTOR_SCHEMA,
    )


def nearest_terms(
    vectors: DataFrame, words: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the nearest other terms by cosine ``similarity`` for a short list of ``words``, skipping unknown words."""
    query_vectors = (
        vectors.filter(F.col("term").isin(list(words)))
        .select("term", "vector")
        .toArrow()
    )
    candidates = vectors.select("term", "vector").mapInArrow(
        partial(_nearest_in_batches, known=query_vectors, count=count),
        "word string, term string, similarity double",
    )
    ranked = top_n_per_group(candidates, "word", count, F.desc("similarity"), "term")
    return ranked.select("word", "position", "term", "similarity")


def _count_cooccurrences(df: DataFrame, window: int) -> DataFrame:
    """Count (``term``, ``context``) pairs within the window. Rows with a null context hold the term frequency."""
    words = df.select(F.array_remove(F.split("text_clean", " "), "").alias("words"))
    tokens = words.select("words", F.posexplode("words").alias("place", "term"))
    with_offsets = tokens.withColumn(
        "step", F.explode(F.lit(list(range(-window, window + 1))))
    )
    pairs = with_offsets.withColumn(
        "context", F.get("words", F.col("place") + F.col("step"))
    ).dropna(subset=["context"])
    return pairs.groupBy(
        "term", F.when(F.col("step") != 0, F.col("context")).alias("context")
    ).count()


def _build_context_profiles(
    cooccurrences: DataFrame, min_occurrences: int, store: Store
) -> DataFrame:
    """Return each term's ``occurrences`` and sparse PPMI profile ``near``, with at most one weight per hash bucket."""
    is_self = F.col("context").isNull()
    count = F.col("count")
    totals = cooccurrences.groupBy("term").agg(
        F.sum(F.when(is_self, count)).alias("occurrences"),
        F.sum(F.when(~is_self, count)).alias("met"),
    )
    totals = store(
        totals.withColumn("chance", F.col("met") ** _CONTEXT_SMOOTHING), "term-totals"
    )
    smoothed_total = totals.agg(F.sum("chance")).first()[0] or 1.0

    terms = totals.filter(F.col("occurrences") >= min_occurrences).drop("chance")
    contexts = totals.select(F.col("term").alias("other"), "chance")
    pairs = (
        cooccurrences.join(terms, "term")
        .withColumn("other", F.coalesce("context", "term"))
        .join(contexts, "other")
    )
    weight = F.when(is_self, _SELF_WEIGHT).otherwise(
        F.log(count / F.col("met") * smoothed_total / F.col("chance"))
    )
    hashes = F.array(
        *[F.xxhash64(F.lit(seed), "other") for seed in range(_HASHES_PER_CONTEXT)]
    )
    hashed = pairs.filter(weight > 0).withColumn("hash", F.explode(hashes))
    by_bucket = hashed.groupBy(
        "term", "occurrences", F.pmod("hash", F.lit(_PROFILE_WIDTH)).alias("place")
    )
    bucket_weights = by_bucket.agg(F.sum(F.signum("hash") * weight).alias("weight"))
    return bucket_weights.groupBy("term", "occurrences").agg(
        F.collect_list(F.struct("place", "weight")).alias("near")
    )


def _compute_principal_axes(profiles: DataFrame, count: int) -> np.ndarray:
    """Compute projection axes from the eigenvectors of the profiles' Gram matrix, summed across partitions."""
    partial_grams = profiles.select("near").mapInArrow(
        _compute_partial_gram, "row bigint, sums array<double>"
    )
    sums = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    gram = _to_matrix(
        partial_grams.groupBy("row").agg(sums).toArrow().sort_by("row")["sums"]
    )
    n_random = count // 3
    principal = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, : count - n_random]
    principal = principal * np.where(principal.sum(axis=0) < 0, -1, 1)
    random_axes = (
        np.random.default_rng(SEED).normal(size=(_PROFILE_WIDTH, n_random))
        * _REMAINDER_WEIGHT
        / np.sqrt(n_random)
    )
    return np.hstack((principal, random_axes - principal @ (principal.T @ random_axes)))


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((_PROFILE_WIDTH, _PROFILE_WIDTH))
    for batch in batches:
        profiles = _to_dense_profiles(batch["near"])
        gram += profiles.T @ profiles
    yield pa.record_batch({"row": np.arange(len(gram)), "sums": list(gram)})


def _project(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        projected = _l2_normalize(_to_dense_profiles(batch["near"]) @ axes).astype(
            np.float32
        )
        vectors = pa.array(list(projected), pa.list_(pa.float32()))
        yield pa.record_batch(
            {
                "term": batch["term"],
                "occurrences": batch["occurrences"],
                "vector": vectors,
            }
        )


def _to_dense_profiles(sparse_profiles: pa.ListArray) -> np.ndarray:
    """Convert sparse profiles to a dense matrix with one L2-normalized row per term."""
    buckets, weights = (
        field.to_numpy() for field in sparse_profiles.flatten().flatten()
    )
    profiles = np.zeros((len(sparse_profiles), _PROFILE_WIDTH))
    profiles[pc.list_parent_indices(sparse_profiles).to_numpy(), buckets] = weights
    return _l2_normalize(profiles)


def _nearest_in_batches(
    batches: Iterator[pa.RecordBatch], known: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("term")
        vectors = _to_matrix(batch["vector"]).astype(np.float64)
        for word, vector in zip(known["term"].to_pylist(), known["vector"].to_pylist()):
            similarity = vectors @ vector
            top_idx = np.argsort(-similarity, kind="stable")[: count + 1]
            matches = {
                "word": [word] * len(top_idx),
                "term": batch["term"].take(top_idx),
                "similarity": similarity[top_idx],
            }
            yield pa.record_batch(matches).filter(pc.not_equal(matches["term"], word))


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
