"""Bag-of-words features and label indexing. Inputs need ``text_clean``; ties are broken deterministically."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.text import tokenize
from moodtide.operators.ranking import top_n
from moodtide.workspace import materialize

VOCABULARY_SIZE = 1000
MIN_DOC_FREQUENCY = 5


def vocabulary(
    texts: DataFrame, size: int = VOCABULARY_SIZE, min_doc_freq: int = MIN_DOC_FREQUENCY
) -> DataFrame:
    """Return the ``size`` most frequent terms found in at least ``min_doc_freq`` rows, with a 0-based ``term_index``."""
    return _select_top_terms(term_frequencies(texts), size, min_doc_freq)


def term_frequencies(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Count total ``occurrences`` and document frequency (``rows_with_term``) per ``term`` and ``group_cols``.

    Each row's tokens are concatenated with its distinct tokens, so one aggregation gives both counts.
    """
    tokenized = texts.select(*group_cols, tokenize("text_clean").alias("words"))
    exploded = tokenized.select(
        *group_cols,
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "place", "term"
        ),
    )
    return exploded.groupBy(*group_cols, "term").agg(
        F.count_if(F.col("place") < F.col("length")).alias("occurrences"),
        F.count_if(F.col("place") >= F.col("length")).alias("rows_with_term"),
    )


def _select_top_terms(counts: DataFrame, size: int, min_doc_freq: int) -> DataFrame:
    top_terms = top_n(
        counts.filter(F.col("rows_with_term") >= min_doc_freq),
        size,
        F.desc("occurrences"),
        "term",
    )
    return top_terms.select(
        "term",
        (F.col("position") - 1).alias("term_index"),
        "occurrences",
        "rows_with_term",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary in index order. Its size is capped, so it is safe to hold in memory and broadcast."""

    terms: Sequence[str]
    rows_with_term: Sequence[int]

    @classmethod
    def learn(
        cls,
        texts: DataFrame,
        size: int = VOCABULARY_SIZE,
        min_doc_freq: int = MIN_DOC_FREQUENCY,
    ) -> Self:
        return cls.from_frequencies(term_frequencies(texts), size, min_doc_freq)

    @classmethod
    def from_frequencies(
        cls,
        frequencies: DataFrame,
        size: int = VOCABULARY_SIZE,
        min_doc_freq: int = MIN_DOC_FREQUENCY,
    ) -> Self:
        """Build a vocabulary from precomputed ``term_frequencies`` with one row per term."""
        rows = sorted(
            _select_top_terms(frequencies, size, min_doc_freq).collect(),
            key=lambda row: row.term_index,
        )
        if not rows:
            # Spark vectors need at least one dimension. A space is never a token, so this placeholder's count stays 0.
            return cls([" "], [0])
        return cls([row.term for row in rows], [row.rows_with_term for row in rows])

    def inverse_frequencies(self, num_docs: int) -> list[float]:
        """Return each term's smoothed inverse document frequency for a corpus of ``num_docs`` documents."""
        return [
            math.log((num_docs + 1) / (doc_freq + 1))
            for doc_freq in self.rows_with_term
        ]


def build_count_vectorizer(
    terms: Sequence[str], output_col: str
) -> CountVectorizerModel:
    """Build the pipeline stage that converts ``words`` to a sparse vector of raw counts over ``terms``."""
    return CountVectorizerModel.from_vocabulary(
        list(terms), inputCol="words", outputCol=output_col
    )


def term_counts(cleaned_tweets: DataFrame) -> DataFrame:
    """Return each row's vocabulary ``indices`` in ascending order and their ``counts``. Both may be empty."""
    texts = materialize(cleaned_tweets.select("tweet_id", "text_clean"), "texts")
    return _count_terms(texts, Vocabulary.learn(texts))


def tfidf_weights(cleaned_tweets: DataFrame) -> DataFrame:
    """Return the ``term_count`` and unnormalised TF-IDF ``weight`` of each vocabulary term in each input row."""
    texts = materialize(cleaned_tweets.select("tweet_id", "text_clean"), "texts")
    vocab = Vocabulary.learn(texts)
    terms = _array_literal(vocab.terms, "string")
    idf = _array_literal(vocab.inverse_frequencies(texts.count()), "double")
    entries = _count_terms(texts, vocab).select(
        "tweet_id", "counts", F.posexplode_outer("indices")
    )
    term_count = F.get("counts", F.col("pos"))
    return entries.filter(F.col("pos").isNotNull()).select(
        "tweet_id",
        F.get(terms, F.col("col")).alias("term"),
        term_count.alias("term_count"),
        (term_count * F.get(idf, F.col("col"))).alias("weight"),
    )


def index_classes(labelled: DataFrame) -> DataFrame:
    """Index the observed sentiments from 0.0 by descending frequency, with their ``tweets`` count and ``share``."""
    counts = labelled.groupBy("sentiment").agg(F.count("*").alias("tweets"))
    label = F.row_number().over(Window.orderBy(F.desc("tweets"), "sentiment")) - 1.0
    share = F.col("tweets") / F.sum("tweets").over(Window.partitionBy())
    return counts.select(
        "sentiment", label.alias("label"), "tweets", share.alias("share")
    )


def _count_terms(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    vectors = build_count_vectorizer(vocab.terms, "vector").transform(
        texts.withColumn("words", tokenize("text_clean"))
    )
    unwrapped = vectors.select("tweet_id", F.unwrap_udt("vector").alias("vector"))
    return unwrapped.select(
        "tweet_id",
        "vector.indices",
        F.col("vector.values").cast("array<int>").alias("counts"),
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string rather than one Spark literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
