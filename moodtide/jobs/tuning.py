"""Hyperparameter tuning for the word-count classifier with k-fold cross-validation."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero, sum_columns
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.sampling import assign_fold, assign_split
from moodtide.models import methods
from moodtide.models.classifier import MODEL_MARKER, Classifier, predict_all
from moodtide.operators.features import Vocabulary, term_frequencies
from moodtide.sources.tables import check_safe_to_overwrite
from moodtide.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

# Parameter grid of (regParam, elasticNetParam) pairs.
CANDIDATES = tuple(product((0.001, 0.01, 0.1), (0.0, 0.8)))
FOLDS = 3
TEST_FOLD = 0

_HYPERPARAMETER_COLUMNS = ["regularisation", "mix"]

type Candidate = tuple[float, float]


def tune_and_test(
    examples: DataFrame,
    model_path: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = FOLDS,
) -> DataFrame:
    """Refit, test and save the candidate with the best mean macro F1 across the cross-validation folds.

    Ties go to stronger regularisation. Returns ``support``, ``predicted`` and ``correct`` counts per candidate, fold
    and sentiment, with the candidate's ``cv_f1``. Only the ``chosen`` candidate is evaluated on the test set (fold 0).
    """
    check_safe_to_overwrite(examples.sparkSession, model_path, MODEL_MARKER)
    fold = F.when(
        assign_split("tweet_id") == "train", assign_fold("tweet_id", folds)
    ).otherwise(TEST_FOLD)
    with temporary_tables(examples.sparkSession) as store:
        examples = store(examples.withColumn("fold", fold), "examples")
        frequencies = store(
            term_frequencies(examples.filter(F.col("fold") != TEST_FOLD), "fold"),
            "term-frequencies",
        )
        evaluate_fold = partial(_fit_and_evaluate_fold, examples, frequencies)
        cv_counts = [
            store(evaluate_fold(fold_id, candidates)[1], "trial")
            for fold_id in range(1, folds + 1)
        ]
        cv_counts = reduce(DataFrame.union, cv_counts)
        cv_scores = store(
            _macro_f1(cv_counts)
            .groupBy(*_HYPERPARAMETER_COLUMNS)
            .agg(F.avg("macro_f1").alias("cv_f1")),
            "scores",
        )
        _, *best_params = max(
            cv_scores.select("cv_f1", *_HYPERPARAMETER_COLUMNS).collect()
        )

        [classifier], test_counts = evaluate_fold(TEST_FOLD, [best_params])
        classifier.save(model_path)
        is_best = F.array(*_HYPERPARAMETER_COLUMNS) == F.lit(best_params)
        result = materialize(
            cv_counts.union(test_counts)
            .join(cv_scores, _HYPERPARAMETER_COLUMNS)
            .withColumn("chosen", is_best),
            "tuning",
        )
    test_f1 = _macro_f1(result.filter(F.col("fold") == TEST_FOLD)).first().macro_f1
    log.info(
        "Saved regularisation %s with mix %s to %s; test macro F1 is %s",
        *best_params,
        model_path,
        test_f1,
    )
    return result


def _fit_and_evaluate_fold(
    examples: DataFrame,
    frequencies: DataFrame,
    fold: int,
    candidates: Sequence[Candidate],
) -> tuple[list[Classifier], DataFrame]:
    """Fit each candidate on the training rows outside ``fold``; return the models and held-out prediction counts."""
    is_train = ~F.col("fold").isin(TEST_FOLD, fold)
    train_df = examples.filter(is_train)
    held_out_df = examples.filter(F.col("fold") == fold)
    class_counts = dict.fromkeys(SENTIMENTS, 0) | dict(
        train_df.groupBy("sentiment").count().collect()
    )
    frequencies = (
        frequencies.filter(is_train)
        .groupBy("term")
        .agg(*sum_columns("occurrences", "rows_with_term"))
    )
    candidate_methods = [
        partial(methods.word_counts, regParam=reg_param, elasticNetParam=l1_ratio)
        for reg_param, l1_ratio in candidates
    ]
    classifiers = methods.fit_classifiers(
        train_df,
        class_counts,
        candidate_methods,
        vocabulary=Vocabulary.from_frequencies(frequencies),
    )
    prediction_counts = (
        predict_all(classifiers, held_out_df)
        .groupBy("sentiment", "predictions")
        .count()
    )
    return classifiers, _class_counts(
        prediction_counts, classifiers[0].classes, fold, candidates
    )


def _class_counts(
    prediction_counts: DataFrame,
    classes: list[str],
    fold: int,
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Return one row of counts per candidate and sentiment class, including classes absent from the fold."""
    count_structs = []
    for (candidate_index, (reg_param, l1_ratio)), sentiment in product(
        enumerate(candidates), SENTIMENTS
    ):
        is_actual, is_predicted = F.col("sentiment") == sentiment, F.col("predictions")[
            candidate_index
        ] == classes.index(sentiment)
        counts = [
            sum_or_zero(F.when(condition, F.col("count")))
            for condition in (is_actual, is_predicted, is_actual & is_predicted)
        ]
        count_structs.append(
            F.struct(
                *map(F.lit, (float(reg_param), float(l1_ratio), fold, sentiment)),
                *counts,
            )
        )
    columns = (
        *_HYPERPARAMETER_COLUMNS,
        "fold",
        "sentiment",
        "support",
        "predicted",
        "correct",
    )
    return (
        prediction_counts.agg(F.array(*count_structs).alias("cells"))
        .select(F.inline("cells"))
        .toDF(*columns)
    )


def _macro_f1(counts: DataFrame) -> DataFrame:
    """Compute macro F1 per candidate and fold over the classes with nonzero support. An empty fold scores 0."""
    f1 = F.when(
        F.col("support") > 0,
        2 * F.col("correct") / (F.col("support") + F.col("predicted")),
    )
    return counts.groupBy(*_HYPERPARAMETER_COLUMNS, "fold").agg(
        F.coalesce(F.avg(f1), F.lit(0.0)).alias("macro_f1")
    )
