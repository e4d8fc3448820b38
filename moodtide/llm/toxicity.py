"""Toxicity scoring based on the maximal-scoring segments of a text.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, minus a fixed penalty. The odds
are smoothed with hierarchical Dirichlet priors: a rare word backs off to its prefixes, and those to the corpus prior.
A linear scan (Ruzzo and Tompa, ISMB 1999) finds all maximal segments. In clean text their scores follow an
extreme-value distribution (Karlin and Altschul, 1990 and 1993), which gives each segment a surprise score adjusted for
document length. Surprise is summed over the significant segments, so a long text neither dilutes a short insult nor
accumulates evidence from random matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero
from moodtide.llm.arrays import map_texts, mix64, slice_batches
from moodtide.llm.near_duplicates import SimilaritySettings, sketch
from moodtide.llm.rows import broadcast_if_small, text_or_empty
from moodtide.llm.words import HashedWords, hash_words
from moodtide.sources.tables import read_table, replace_table
from moodtide.workspace import Store, temporary_tables

MAX_EXAMPLES = 1_000_000
DECISION_THRESHOLD = 0.5

# Hash buckets per class for stems and words. This fixes the model size at 32 MB regardless of vocabulary size.
BUCKETS = 2**22
STEM_BYTES = (5, 7)
PRIOR_WORDS = 10
WORD_PENALTY = 2.0

_SCALAR_PARAMS = ("toxic_share", "decay", "density", "intercept", "slope")
_NEAR_DUPLICATE_SETTINGS = SimilaritySettings(bands=8, band_slots=4)
_SCAN_SCHEMA = "struct<n_words: bigint, segments: array<struct<start: bigint, end: bigint, log_odds: double>>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())])
)


class WordCounts(NamedTuple):
    """Per-bucket counts for clean (row 0) and toxic (row 1) documents, and the toxic fraction of the total count."""

    table: np.ndarray
    toxic_share: float

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the counts as a plain tuple, so executors can deserialize them without this package."""
        return spark.sparkContext.broadcast(tuple(self))


class NullDistribution(NamedTuple):
    """Segment scores in clean text: n words yield about ``density * n * exp(-decay * s)`` segments scoring above s."""

    decay: float
    density: float


@dataclass(frozen=True)
class ToxicityModel:
    """Word counts, the null distribution of segment scores, and a logistic calibration from evidence to probability."""

    counts: WordCounts
    chance: NullDistribution
    intercept: float
    slope: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        row = read_table(spark, path, required=["counts", *_SCALAR_PARAMS]).first()
        counts = WordCounts(
            np.frombuffer(row.counts, "<i4").reshape(2, BUCKETS), row.toxic_share
        )
        return cls(
            counts, NullDistribution(row.decay, row.density), row.intercept, row.slope
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing model."""
        params = dict(
            zip(
                _SCALAR_PARAMS,
                (self.counts.toxic_share, *self.chance, self.intercept, self.slope),
            )
        )
        row = {"counts": self.counts.table.astype("<i4").tobytes(), **params}
        replace_table(spark.createDataFrame(pa.Table.from_pylist([row])), path)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or clean (0).

    At most ``max_examples`` labels are used, sampled by a hash of the id. Near-duplicates in the sample are counted
    once; otherwise the harmless words in a frequently copied insult would look toxic. Calibration uses leave-one-out
    scores.

    Labels with a null id or value, or with no matching document, are ignored. Conflicting labels resolve to toxic. With
    no training examples, the model predicts every text as clean.
    """
    with temporary_tables(docs.sparkSession) as store:
        examples = _examples(docs, labels, max_examples, store)
        counts = _count_words(examples)
        counts_bc = counts.broadcast(docs.sparkSession)
        scans = store(
            examples.mapInArrow(
                partial(_scan_leave_one_out, counts_bc),
                f"toxic int, scan {_SCAN_SCHEMA}",
            ),
            "scans",
        )
        counts_bc.unpersist()
        null_dist = _fit_null_distribution(scans.filter(F.col("toxic") == 0))
        evidence = F.round(
            _evidence(_significant_passages(F.col("scan"), null_dist)), 2
        )
        return ToxicityModel(
            counts,
            null_dist,
            *_fit_logistic(scans.groupBy(evidence, "toxic").count().collect()),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and toxic ``passages`` per document.

    Each passage has zero-based word offsets ``start`` and ``end`` (exclusive), ``log_odds`` and ``surprise``. Scoring
    uses only the text. A text with no passages, such as a null or empty one, gets the model's zero-evidence score. Each
    input row produces one output row, including duplicates and rows with a null id.
    """
    scored = _score_scans(
        docs.select("doc_id", _scan_column(docs.sparkSession, model)), model
    )
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that ``score_toxicity`` predicts as clean, with all their columns. Requires no shuffle."""
    scored = _score_scans(
        docs.select(
            F.struct("*").alias("whole"), _scan_column(docs.sparkSession, model)
        ),
        model,
    )
    return scored.filter(F.col("score") < DECISION_THRESHOLD).select("whole.*")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) for every segment that cannot be improved by trimming it or merging it with neighbours.

    Each candidate segment points to the nearest earlier one that starts at a lower cumulative sum, so the search for a
    segment to merge with can skip those in between.
    """
    positive = np.flatnonzero(scores > 0)
    cumsum = np.concatenate(([0], np.cumsum(scores)))
    segments: list[_Segment] = []
    for index, floor, peak in zip(
        positive.tolist(), cumsum[positive].tolist(), cumsum[positive + 1].tolist()
    ):
        start, lower = index, len(segments) - 1
        while lower >= 0 and (
            segments[lower].floor >= floor or segments[lower].peak < peak
        ):
            previous = segments[lower]
            if previous.floor < floor:
                start, floor = previous.start, previous.floor
                del segments[lower:]
            lower = previous.lower
        segments.append(_Segment(start, index + 1, floor, peak, lower))
    return [
        (segment.start, segment.end, segment.peak - segment.floor)
        for segment in segments
    ]


class _Segment(NamedTuple):
    start: int
    end: int
    floor: float
    peak: float
    lower: int


def _examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a deduplicated sample: documents with the lowest id in all their LSH bands."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(sample_key < max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = store(sample.orderBy(sample_key, "doc_id").limit(max_examples), "labels")

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast_if_small(sample), "doc_id")
    bands = labelled.select(
        "doc_id",
        "toxic",
        sketch(F.col("text"), _NEAR_DUPLICATE_SETTINGS)["bands"].alias("bands"),
    )
    min_ids = (
        bands.withColumn("band", F.explode("bands"))
        .groupBy("band", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated = (
        min_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(F.col("count") >= _NEAR_DUPLICATE_SETTINGS.bands)
    )
    return texts.join(
        broadcast_if_small(store(deduplicated, "originals")), "doc_id"
    ).select("text", "toxic")


def _count_words(examples: DataFrame) -> WordCounts:
    """Count words by class and bucket, collecting at most one row per table cell to the driver."""
    totals = (
        examples.mapInArrow(_count_cells, "cell int, uses int")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    table = np.zeros((2, BUCKETS), np.int32)
    table.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return WordCounts(table, float((table[1].sum() + 1) / (table.sum() + 2)))


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit to clean segments by maximum likelihood, adding one pseudo-segment of score 1 in case there are none."""
    doc_score = F.aggregate(
        "scan.segments.log_odds", F.lit(0.0), lambda acc, score: acc + score
    )
    n_segments, score_sum, n_words = clean_scans.agg(
        *map(sum_or_zero, (F.size("scan.segments"), doc_score, "scan.n_words"))
    ).first()
    return NullDistribution(
        decay=(n_segments + 1) / (score_sum + 1),
        density=(n_segments + 1) / (n_words + 1),
    )


def _fit_logistic(grouped_counts: list[tuple[float, int, int]]) -> list[float]:
    """Fit the intercept and slope with Newton's method, given example counts grouped by evidence and class.

    A small L2 penalty keeps the weights finite for separable classes. One clean, zero-evidence example is always added.
    """
    evidence, toxic, count = np.array([*sorted(grouped_counts), (0, 0, 1)], float).T
    features = np.column_stack((np.ones(len(evidence)), evidence))
    weights = np.zeros(2)
    penalty = 0.1
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            count * probs * (1 - probs)
        ) @ features + penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (count * (toxic - probs)) - penalty * weights
        )
    return weights.tolist()


def _scan_column(spark: SparkSession, model: ToxicityModel) -> Column:
    return map_texts(
        text_or_empty(), partial(_scan, model.counts.broadcast(spark)), _SCAN_SCHEMA
    ).alias("scan")


def _score_scans(scans: DataFrame, model: ToxicityModel) -> DataFrame:
    logit = model.intercept + model.slope * _evidence(F.col("passages"))
    with_passages = scans.withColumn(
        "passages", _significant_passages(F.col("scan"), model.chance)
    )
    return with_passages.withColumn("score", 1 / (1 + F.exp(-logit)))


def _significant_passages(scan: Column, null_dist: NullDistribution) -> Column:
    """Return the segments that score above the most likely maximum for a clean text of the same length."""
    baseline = F.log1p(null_dist.density * scan["n_words"])
    scored = F.transform(
        scan["segments"],
        lambda s: s.withField("surprise", null_dist.decay * s.log_odds - baseline),
    )
    return F.filter(scored, lambda s: s.surprise > 0)


def _evidence(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(passages, F.lit(0.0), lambda acc, passage: acc + passage.surprise)
    )


def _hash_to_buckets(words: HashedWords) -> list[np.ndarray]:
    """Return each word's bucket index at every backoff level, from the shortest stem to the whole word."""
    keys = [*(words.stems(length) for length in STEM_BYTES), words.hashes]
    return [
        (mix64(mix64(key) + np.uint64(level)) % np.uint64(BUCKETS)).view(np.int64)
        for level, key in enumerate(keys)
    ]


def _find_first_occurrences(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document index and the indices of first occurrences per document. Repeats are not counted."""
    doc_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return (
        doc_idx,
        np.unique(words.hashes + mix64(doc_idx.view(np.uint64)), return_index=True)[1],
    )


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2 * BUCKETS, np.int32)
    for batch in slice_batches(batches, "text"):
        words = hash_words(batch["text"])
        doc_idx, first_idx = _find_first_occurrences(words)
        for buckets in _hash_to_buckets(words):
            np.add.at(
                table,
                batch["toxic"].to_numpy()[doc_idx[first_idx]] * BUCKETS
                + buckets[first_idx],
                np.int32(1),
            )
    cells = np.flatnonzero(table)
    yield pa.record_batch({"cell": cells.astype(np.int32), "uses": table[cells]})


def _scan_leave_one_out(
    counts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        scans = _scan(counts, batch["text"], counted_as=batch["toxic"].to_numpy())
        yield pa.record_batch({"toxic": batch["toxic"], "scan": scans})


def _scan(
    counts: Broadcast, texts: pa.Array, counted_as: np.ndarray | None = None
) -> pa.Array:
    """Return each text's word count and maximal segments. Pass training labels as ``counted_as`` for leave-one-out."""
    words, (table, prior) = hash_words(texts), counts.value
    doc_idx, first_idx = (
        (None, None) if counted_as is None else _find_first_occurrences(words)
    )
    probs = np.array([[1 - prior], [prior]])
    for buckets in _hash_to_buckets(words):
        freqs = table.take(buckets, axis=1)
        if counted_as is not None:
            cells = np.unique(doc_idx * BUCKETS + buckets, return_inverse=True)[1]
            freqs[counted_as[doc_idx], np.arange(len(doc_idx))] -= np.bincount(
                cells[first_idx], minlength=len(cells)
            )[cells]
        probs = (freqs + PRIOR_WORDS * probs) / (freqs.sum(axis=0) + PRIOR_WORDS)
    scores = np.log(probs[1] / probs[0] * ((1 - prior) / prior)) - WORD_PENALTY
    segments = [
        maximal_segments(scores[start:end])
        for start, end in pairwise(words.offsets.tolist())
    ]
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), pa.array(segments, _SEGMENTS_ARROW_TYPE)],
        ["n_words", "segments"],
    )
