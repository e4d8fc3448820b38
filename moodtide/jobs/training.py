"""Jobs that train and evaluate sentiment classifiers and train word vectors."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.sampling import SEED, SPLIT_WEIGHTS, in_sample, assign_split
from moodtide.models import methods
from moodtide.models.classifier import MODEL_MARKER, Classifier, with_label_index
from moodtide.models.embeddings import word_vectors
from moodtide.operators import metrics
from moodtide.operators.cleaning import clean_tweets
from moodtide.sources.schemas import PREDICTION_FIELDS
from moodtide.sources.tables import check_safe_to_overwrite, replace_table
from moodtide.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. ``curves`` also saves class probabilities and reports per-class precision-recall AUC.

    ``max_fitted_rows`` limits the estimator's memory use by downsampling the training set. Every row is still scored.
    """

    method: methods.Method = methods.word_counts
    sample_fraction: float | None = None
    split_weights: tuple[float, float] = SPLIT_WEIGHTS
    seed: int = SEED
    curves: bool = False
    max_fitted_rows: int | None = None


@dataclass(frozen=True)
class TrainingResult:
    """A fitted classifier and its materialized ``examples``, whose ``split`` column marks train and test rows."""

    classifier: Classifier
    examples: DataFrame
    rows: int

    def scored(self, split: str | None = None) -> DataFrame:
        """Score the examples, optionally filtered to one ``split``, and add the class index as ``label``."""
        examples = (
            self.examples
            if split is None
            else self.examples.filter(F.col("split") == split)
        )
        return with_label_index(
            self.classifier.score(examples), self.classifier.classes
        )


@dataclass(frozen=True)
class Tested(TrainingResult):
    """A training result with saved test-set ``predictions`` and evaluation metrics such as ``accuracy``."""

    predictions: DataFrame
    figures: dict[str, float | None]

    def all_predictions(self) -> DataFrame:
        """Return predictions for all examples with their ``split``. Test predictions are read back, not recomputed."""
        train_predictions = self.scored("train").select(
            *self.predictions.columns, "split"
        )
        return train_predictions.unionByName(
            self.predictions.withColumn("split", F.lit("test"))
        )


def learn(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TrainingResult:
    """Sample and split ``examples``, then fit a classifier on the training set. Cleaning and labelling run once."""
    if settings.sample_fraction is not None:
        examples = examples.filter(
            in_sample("tweet_id", settings.sample_fraction, settings.seed)
        )
    split_col = assign_split("tweet_id", settings.split_weights, settings.seed)
    examples = materialize(examples.withColumn("split", split_col), "examples")
    counts = {
        (split, sentiment): count
        for split, sentiment, count in examples.groupBy("split", "sentiment")
        .count()
        .collect()
    }
    class_counts = {
        sentiment: counts.get(("train", sentiment), 0) for sentiment in SENTIMENTS
    }
    train_df = examples.filter(F.col("split") == "train")
    [classifier] = methods.fit_classifiers(
        train_df, class_counts, [settings.method], settings.max_fitted_rows
    )
    return TrainingResult(classifier, examples, sum(counts.values()))


def train_and_test(
    examples: DataFrame,
    model_path: str,
    predictions_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> Tested:
    """Train and save a classifier, write its test-set predictions and compute evaluation metrics."""
    # Training is slow, so fail fast if either output path cannot be overwritten.
    check_safe_to_overwrite(examples.sparkSession, model_path, MODEL_MARKER)
    check_safe_to_overwrite(examples.sparkSession, predictions_path)
    result = learn(examples, settings)
    result.classifier.save(model_path)
    columns = (
        [*PREDICTION_FIELDS, "probability"] if settings.curves else PREDICTION_FIELDS
    )
    predictions = replace_table(
        result.scored("test").select(*columns), predictions_path
    )

    summary_df = metrics.summary_scores(metrics.confusion_counts(predictions))
    test_metrics = (
        summary_df.select("accuracy", "weighted_f1", "macro_f1").first().asDict()
    )
    if settings.curves:
        for row in metrics.area_under_precision_recall(predictions).collect():
            test_metrics[f"auc_pr_{result.classifier.classes[int(row.label)]}"] = (
                row.auc_pr
            )
    log.info(
        "Saved a model to %s; %d input rows, test figures %s",
        model_path,
        result.rows,
        test_metrics,
    )
    return Tested(
        result.classifier, result.examples, result.rows, predictions, test_metrics
    )


def train_word_vectors(tweets: DataFrame, output: str) -> DataFrame:
    """Train word vectors on the cleaned tweets and write them as a lookup table for feature joins."""
    vectors = replace_table(word_vectors(clean_tweets(tweets)), output)
    log.info("Saved word vectors to %s", output)
    return vectors
