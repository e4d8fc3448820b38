"""Sentiment classifier training methods. Each returns the stages from ``words`` to ``features``, then an estimator."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    ElementwiseProduct,
    IndexToString,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.sampling import SEED
from moodtide.functions.text import tokenize
from moodtide.models.classifier import Classifier, with_label_index
from moodtide.models.examples import ENGAGEMENT_COUNTS
from moodtide.operators.features import Vocabulary, build_count_vectorizer
from moodtide.workspace import cached, materialize

# Default logistic regression hyperparameters.
LOGISTIC_SETTINGS = {"maxIter": 10, "regParam": 0.01, "elasticNetParam": 0.8}

# Stored labels depend on many weak features, which the strong L1 penalty above would zero out.
BEHAVIOUR_SETTINGS = {"maxIter": 20, "regParam": 0.003, "elasticNetParam": 0.8}

# A tree splits on one term per level, so depth matters more than the number of trees. Term counts above 3 are rare.
FOREST_SETTINGS = {
    "numTrees": 16,
    "maxDepth": 20,
    "maxBins": 4,
    "featureSubsetStrategy": "onethird",
    "seed": SEED,
}

# Duplicate training rows are aggregated into at most this many weighted rows, so bagging can still sample a subset.
_SALT_BUCKETS = 16

# Trees store features densely, at four bytes per feature per row. This limit corresponds to 128 MB per task.
TREE_CELLS_PER_TASK = 32_000_000

# Each concurrent fit holds its own copy of the training data.
PARALLEL_FITS = 3


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``text_clean`` and ``sentiment``, their count per class, and their vocabulary."""

    rows: DataFrame
    class_rows: Mapping[str, int]
    vocabulary: Vocabulary

    @property
    def size(self) -> int:
        return sum(self.class_rows.values())


type Stages = list[Transformer | Estimator]
type Method = Callable[[TrainingSet], Stages]


def word_counts(training: TrainingSet, **settings: float) -> Stages:
    """Build logistic regression stages on raw term counts. ``settings`` override the default hyperparameters."""
    return [
        build_count_vectorizer(training.vocabulary.terms, "features"),
        LogisticRegression(**LOGISTIC_SETTINGS | settings),
    ]


def tfidf(training: TrainingSet) -> Stages:
    """Build logistic regression stages on TF-IDF, reusing the vocabulary's document frequencies to save a pass."""
    idf_weights = Vectors.dense(training.vocabulary.inverse_frequencies(training.size))
    return [
        build_count_vectorizer(training.vocabulary.terms, "counts"),
        ElementwiseProduct(
            scalingVec=idf_weights, inputCol="counts", outputCol="features"
        ),
        LogisticRegression(**LOGISTIC_SETTINGS),
    ]


def forest(training: TrainingSet) -> Stages:
    """Build random forest stages on raw term counts.

    Spark's trees store features densely, so duplicates such as reposts are aggregated into weighted rows.
    """
    vectorizer = build_count_vectorizer(training.vocabulary.terms, "features")
    return [vectorizer, RandomForestClassifier(weightCol="rows", **FOREST_SETTINGS)]


def words_and_behaviour(training: TrainingSet) -> Stages:
    """Build logistic regression stages on term counts, log-scaled engagement and audience, and missing-value flags."""
    feature_exprs = {"is_verified": "coalesce(user_verified, false)"}
    for count_col in ENGAGEMENT_COUNTS:
        feature_exprs[f"log_{count_col}"] = f"log1p(greatest({count_col}, 0))"
        feature_exprs[f"unknown_{count_col}"] = f"coalesce({count_col} < 0, true)"
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    return [
        build_count_vectorizer(training.vocabulary.terms, "counts"),
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=["counts", *feature_exprs], outputCol="features"),
        LogisticRegression(**BEHAVIOUR_SETTINGS),
    ]


def fit_classifiers(
    rows: DataFrame,
    class_counts: Mapping[str, int],
    variants: Sequence[Method],
    max_rows: int | None = None,
    vocabulary: Vocabulary | None = None,
) -> list[Classifier]:
    """Fit one classifier per variant on materialized training ``rows``, given their ``class_counts``.

    The ``variants`` differ only in their estimators, so they share one vocabulary and one set of features. Classes are
    indexed by descending frequency, with ties broken alphabetically. If ``max_rows`` is given, estimators are fitted on
    a hash sample of about that many rows; the vocabulary and classes always come from the full data. Pass
    ``vocabulary`` if it has already been computed for these rows.
    """
    if not any(class_counts.values()):
        raise InputError(
            "After sampling and splitting, there are no clean tweets to train on."
        )
    classes = sorted(SENTIMENTS, key=lambda name: (-class_counts[name], name))
    training = TrainingSet(rows, class_counts, vocabulary or Vocabulary.learn(rows))
    pipelines = [method(training) for method in variants]
    *feature_stages, estimator = pipelines[0]
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )

    if max_rows is not None:
        rows = rows.filter(
            F.pmod(F.xxhash64(F.lit("fit"), "tweet_id"), F.lit(training.size))
            < max_rows
        )
    featurized = PipelineModel(feature_stages).transform(
        rows.withColumn("words", tokenize("text_clean"))
    )
    labelled = with_label_index(featurized, classes)
    train_df = (
        _aggregate_duplicate_rows(labelled)
        if estimator.isSet("weightCol")
        else labelled.select("features", "label")
    )
    if isinstance(estimator, RandomForestClassifier):
        train_df = _repartition_for_trees(train_df, len(training.vocabulary.terms))
    # Cache the input, since estimators scan it several times before they start iterating.
    with cached(train_df):
        models = _fit_in_parallel([stages[-1] for stages in pipelines], train_df)
    return [
        Classifier(PipelineModel([*feature_stages, model, label_converter]))
        for model in models
    ]


def _fit_in_parallel(
    estimators: Sequence[Estimator], train_df: DataFrame
) -> list[Transformer]:
    """Fit the first estimator to warm the cache, then the rest concurrently to avoid idle cores between iterations."""
    first_model = estimators[0].fit(train_df)
    spark = train_df.sparkSession
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(est.fit), train_df)
            for est in estimators[1:]
        ]
        return [first_model, *(future.result() for future in futures)]


def _aggregate_duplicate_rows(labelled: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64("tweet_id"), F.lit(_SALT_BUCKETS)).alias("bundle")
    return materialize(
        labelled.groupBy("features", "label", salt).agg(F.count("*").alias("rows")),
        "merged-rows",
    )


def _repartition_for_trees(train_df: DataFrame, num_features: int) -> DataFrame:
    """Repartition materialized sparse rows by their dense size in tree training, hundreds of times the size on disk."""
    num_tasks = math.ceil(train_df.count() * num_features / TREE_CELLS_PER_TASK)
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    return (
        train_df.repartition(math.ceil(num_tasks / num_cores) * num_cores)
        if num_tasks > 1
        else train_df
    )
