"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, NIPS 2010), for large corpora.

Priors, learning rates and tolerance match Spark ML's ``LDA``. Spark ML infers one document at a time, which is mostly
overhead for short documents; here each task vectorizes inference over thousands. Only the model, whose size is
configurable, is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_columns

_DECAY = 0.51
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0

# Lower bound on log weights, so that the product of two weights does not underflow float32.
_LOG_FLOOR = -40.0

# The sufficient statistics have one row per term, followed by the summed log topic proportions and the document count.
_LOG_SHARES, _TEXTS = -2, -1


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: ``weights`` of shape (terms, topics) and the Dirichlet ``prior`` on document-topic proportions."""

    weights: np.ndarray
    prior: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        vocab_size: int,
        num_topics: int,
        num_steps: int,
        offset: float,
        seed: int,
    ) -> Self:
        """Fit on the ``bag`` column of materialized ``docs``, cycling through the mini-batches given by ``part``."""
        batch_sizes = sorted(docs.groupBy("part").count().collect())
        init_weights = np.random.default_rng(seed).gamma(
            _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, (vocab_size, num_topics)
        )
        model = cls(init_weights, np.full(num_topics, 1 / num_topics))
        num_docs = sum(size for _, size in batch_sizes)
        for step in range(num_steps):
            batch_id, size = batch_sizes[step % len(batch_sizes)]
            stats = model._totals(docs.filter(F.col("part") == batch_id))
            model = model._updated(
                stats, scale=num_docs / size, rate=(offset + step + 1) ** -_DECAY
            )
        return model

    def best_topic(self, spark: SparkSession, bag: Column | str) -> Column:
        """Return the dominant topic of a bag of words, or null if ``bag`` is empty."""
        shared = self._broadcast(spark)

        def predict_topics(bags: pa.Array) -> pa.Array:
            topics = np.full(len(bags), -1, np.int32)
            for row_indices, _, _, mixtures in _infer_blocks(bags, *shared.value):
                topics[row_indices] = mixtures.argmax(axis=1)
            return pa.array(topics, mask=topics < 0)

        return F.arrow_udf(predict_topics, "int")(bag)

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the term-topic affinities, normalized by each term's maximum, and the prior."""
        log_affinities = _digamma(self.weights) - _digamma(self.weights.sum(axis=0))
        affinities = np.exp(
            np.maximum(
                log_affinities - log_affinities.max(axis=1, keepdims=True), _LOG_FLOOR
            )
        )
        return spark.sparkContext.broadcast(
            (affinities.astype(np.float32), self.prior.astype(np.float32))
        )

    def _totals(self, docs: DataFrame) -> np.ndarray:
        shared = self._broadcast(docs.sparkSession)
        names = [f"topic_{topic}" for topic in range(len(self.prior))]
        schema = ", ".join(["row bigint", *(f"{name} double" for name in names)])
        partition_stats = docs.select("bag").mapInArrow(
            partial(_compute_partition_stats, shared, ["row", *names]), schema
        )
        row_indices, *columns = (
            partition_stats.groupBy("row").agg(*sum_columns(*names)).toArrow().columns
        )
        shared.destroy()
        stats = np.zeros((len(self.weights) + 2, len(names)))
        stats[row_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in columns]
        )
        return stats

    def _updated(self, stats: np.ndarray, scale: float, rate: float) -> Self:
        """Return the model after an online update of the weights and a damped Newton step on the prior."""
        if not stats[_TEXTS].any():
            return self
        weights = (1 - rate) * self.weights + rate * (
            scale * stats[:_LOG_SHARES] + 1 / len(self.prior)
        )
        if len(self.prior) == 1:
            return type(self)(weights, self.prior)
        gradient = (
            stats[_LOG_SHARES] / stats[_TEXTS]
            - _digamma(self.prior)
            + _digamma(self.prior.sum())
        )
        hessian_diag = -_trigamma(self.prior)
        correction = (gradient / hessian_diag).sum() / (
            1 / _trigamma(self.prior.sum()) + (1 / hessian_diag).sum()
        )
        prior = self.prior - rate * (gradient - correction) / hessian_diag
        return type(self)(weights, prior if (prior > 0).all() else self.prior)


def to_bag_of_words(counts: Column | str) -> Column:
    """Convert a sparse vector of term counts to a struct of ``indices`` and ``values``."""
    return F.unwrap_udt(counts).dropFields("type", "size")


def _compute_partition_stats(
    shared: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    affinities, prior = shared.value
    stats = np.zeros((len(affinities) + 2, len(prior)))
    for batch in batches:
        for _, term_ids, counts, mixtures in _infer_blocks(
            batch["bag"], affinities, prior
        ):
            shares = _expected_shares(mixtures)
            scaled_counts = counts / np.einsum(
                "nlk,nk->nl", affinities[term_ids], shares
            )
            for topic, share in enumerate(shares.T):
                stats[:, topic] += np.bincount(
                    term_ids.ravel(),
                    (scaled_counts * share[:, None]).ravel(),
                    len(stats),
                )
            log_shares = _digamma(mixtures) - _digamma(
                mixtures.sum(axis=1, keepdims=True)
            )
            stats[_LOG_SHARES] += log_shares.sum(axis=0, dtype=np.float64)
            stats[_TEXTS] += len(mixtures)
    stats[:_LOG_SHARES] *= affinities
    row_indices = np.flatnonzero(stats.any(axis=1))
    yield pa.record_batch([row_indices, *stats[row_indices].T], names)


def _infer_blocks(
    bags: pa.Array, affinities: np.ndarray, prior: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, term ids, counts and topic mixtures of the non-empty bags, bucketed by padded length."""
    indices, values = bags.flatten()
    lengths = indices.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    widths = -(-lengths // 8) * 8
    indices = indices.flatten().to_numpy()
    values = values.flatten().to_numpy().astype(np.float32)
    for width in np.unique(widths[widths > 0]):
        row_indices = np.flatnonzero(widths == width)
        valid_mask = np.arange(width) < lengths[row_indices, None]
        positions = offsets[row_indices, None] + np.arange(width) * valid_mask
        term_ids = indices[positions]
        counts = values[positions] * valid_mask
        yield row_indices, term_ids, counts, _infer_topic_mixtures(
            affinities[term_ids], counts, prior
        )


def _infer_topic_mixtures(
    affinities: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return each document's Dirichlet parameters at its first convergence, independent of the rest of the block."""
    gamma = np.ones((len(counts), len(prior)), np.float32)
    result = np.empty_like(gamma)
    rows = np.arange(len(counts))
    is_active = np.ones(len(counts), bool)
    # The second bound accounts for limited float32 precision on very long documents.
    tolerance = np.maximum(_TOLERANCE * len(prior), 1e-5 * counts.sum(axis=1))
    while len(rows):
        shares = _expected_shares(gamma)
        scaled_counts = counts / (affinities @ shares[:, :, None])[:, :, 0]
        prev_gamma = gamma
        gamma = prior + shares * (scaled_counts[:, None] @ affinities)[:, 0]
        converged = is_active & ~(
            np.einsum("nk->n", np.abs(gamma - prev_gamma)) > tolerance[rows]
        )
        result[rows[converged]] = gamma[converged]
        is_active &= ~converged
        if 4 * is_active.sum() < 3 * len(rows):
            rows = rows[is_active]
            affinities = affinities[is_active]
            counts = counts[is_active]
            gamma = gamma[is_active]
            is_active = is_active[is_active]
    return result


def _expected_shares(mixtures: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each topic proportion, up to a per-document factor that cancels downstream."""
    return np.exp(np.maximum(_digamma(mixtures), _LOG_FLOOR))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to about four decimal places using three recurrence steps and an asymptotic series."""
    shifted = x + 2.5
    return np.log(shifted + 1 / (24 * shifted + 3.7 / shifted)) - (
        1 / x + 1 / (x + 1) + 1 / (x + 2)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    return 1 / (x + 5.5) + sum(1 / (x + step) ** 2 for step in range(6))
