"""Tests for classifiers and word embeddings, including evaluation on held-out data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StringIndexer, Tokenizer
from pyspark.sql import functions as F

from moodtide import workspace
from moodtide.errors import InputError
from moodtide.functions.lexicon import SENTIMENT_KEYWORDS, SENTIMENTS
from moodtide.functions.sampling import assign_fold, assign_split
from moodtide.functions.text import tokenize
from moodtide.jobs.topics import find_topics
from moodtide.jobs.training import TrainingSettings, learn, train_and_test
from moodtide.jobs.tuning import tune_and_test
from moodtide.models import methods
from moodtide.models.classifier import PROBABILITY_COLUMNS, Classifier
from moodtide.models.embeddings import DIMENSIONS, nearest_terms, word_vectors
from moodtide.models.examples import keyword_examples, stored_label_examples
from moodtide.operators.features import Vocabulary
from moodtide.plans import models
from moodtide.plans.common_sql import CLEAN, LATEST
from moodtide.plans.ingest_sql import CLEAN_JSON_TWEETS_SQL, RECORD_VERDICTS_SQL
from moodtide.sources.tables import load_table
from moodtide.workspace import materialize
from tests.builders import build_dataframe, tweet, write_files
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql

LABELS_SQL = f"SELECT tweet_id, sentiment FROM {CLEAN}"
STORED_LABELS_SQL = f"""SELECT tweet_id, min(sentiment) AS sentiment FROM predictions JOIN {LATEST} USING (tweet_id)
    WHERE is_clean AND sentiment IN {SENTIMENTS} GROUP BY tweet_id"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def trained(spark, data_dir, folder):
    examples = keyword_examples(load_table(spark, data_dir, "tweets"))
    return train_and_test(
        examples,
        f"{folder}/model",
        f"{folder}/predictions",
        TrainingSettings(curves=True),
    )


def compute_error_ratio_to_baseline(scored_pdf):
    """Return the classifier's error count divided by that of a majority-class baseline."""
    return (scored_pdf.predicted != scored_pdf.sentiment).sum() / (
        len(scored_pdf) - scored_pdf.sentiment.value_counts().max()
    )


def assert_valid_scores(scored_pdf):
    probabilities = scored_pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert not scored_pdf.isna().any(axis=None)
    assert probabilities.min() >= 0 and np.allclose(probabilities.sum(axis=1), 1)
    predicted_class_probs = probabilities[
        np.arange(len(scored_pdf)), scored_pdf.predicted.map(SENTIMENTS.index)
    ]
    assert (predicted_class_probs == probabilities.max(axis=1)).all()


def test_vocabulary_and_label_indices_are_fit_on_train_split_only(trained):
    train_df = trained.examples.where("split = 'train'")
    assert (
        trained.classifier.terms
        == Vocabulary.learn(train_df).terms
        != Vocabulary.learn(trained.examples).terms
    )
    assert (
        trained.classifier.classes
        == StringIndexer(inputCol="sentiment").fit(train_df).labels
    )


def test_saved_test_predictions_match_rescoring(trained):
    columns = [
        "tweet_id",
        "split",
        "label",
        "prediction",
        "predicted",
        *PROBABILITY_COLUMNS,
    ]
    predictions_df = trained.classifier.with_names(trained.all_predictions())
    assert_same_rows(predictions_df.select(columns), trained.scored().select(columns))


def test_tokenize_matches_spark_tokenizer(trained):
    tokenized_df = Tokenizer(inputCol="text_clean", outputCol="words").transform(
        trained.examples
    )
    assert tokenized_df.where(F.col("words") != tokenize("text_clean")).isEmpty()


def test_reported_metrics_match_spark_evaluators(spark, trained, folder):
    predictions_df = spark.read.parquet(f"{folder}/predictions")
    assert_same_rows(
        predictions_df.select("tweet_id"),
        trained.examples.where("split = 'test'").select("tweet_id"),
    )
    for metric_key, spark_metric in (("accuracy", "accuracy"), ("weighted_f1", "f1")):
        expected = MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(
            predictions_df.drop("probability")
        )
        assert trained.figures[metric_key] == pytest.approx(expected)
    one_vs_rest_df = predictions_df.selectExpr(
        "probability[0] AS rawPrediction", "double(label = 0) AS label"
    )
    auc_pr = BinaryClassificationEvaluator(
        metricName="areaUnderPR", numBins=0
    ).evaluate(one_vs_rest_df)
    assert trained.figures[f"auc_pr_{trained.classifier.classes[0]}"] == pytest.approx(
        auc_pr
    )


def test_loaded_model_matches_original_on_unlabelled_input(spark, trained, folder):
    unlabelled_df = trained.examples.select("text_clean").union(
        spark.createDataFrame([(" ",), ("neverseen",)])
    )
    assert_same_rows(
        Classifier.load(spark, f"{folder}/model")
        .score(unlabelled_df)
        .drop("probability"),
        trained.classifier.score(unlabelled_df).drop("probability"),
    )
    with pytest.raises(InputError, match="Cannot read"):
        Classifier.load(spark, f"{folder}/nowhere")


def test_word_count_model(spark, data_dir):
    result = models.train_sentiment_model(spark, data_dir)
    assert_matches_sql(result.select("tweet_id", "sentiment"), LABELS_SQL, data_dir)
    test_pdf = (
        result.where("split = 'test'")
        .selectExpr("label AS sentiment", "prediction AS predicted")
        .toPandas()
    )
    assert compute_error_ratio_to_baseline(test_pdf) < 0.1


@pytest.mark.parametrize(
    ("query", "labels", "error_share"),
    [
        (models.train_tfidf_model, LABELS_SQL, 0.1),
        (models.train_forest_model, LABELS_SQL, 0.4),
        (models.train_behaviour_model, STORED_LABELS_SQL, 0.3),
    ],
    ids=["tfidf", "forest", "behaviour"],
)
def test_alternative_models(spark, data_dir, query, labels, error_share):
    result = query(spark, data_dir)
    assert_matches_sql(result.select("tweet_id", "sentiment"), labels, data_dir)
    scored_pdf = result.toPandas()
    assert_valid_scores(scored_pdf)
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert set(test_pdf.predicted) == set(SENTIMENTS)
    assert compute_error_ratio_to_baseline(test_pdf) < error_share


@pytest.mark.parametrize("method", [methods.word_counts, methods.tfidf, methods.forest])
def test_trains_on_edge_cases_and_scores_identical_texts_equally(
    spark, awkward_dir, method
):
    examples = keyword_examples(load_table(spark, awkward_dir, "tweets"))
    scored_pdf = learn(examples, TrainingSettings(method)).scored().toPandas()
    assert_valid_scores(scored_pdf)
    assert compute_error_ratio_to_baseline(scored_pdf[scored_pdf.split == "test"]) < 0.1
    assert (scored_pdf.groupby("text_clean").p_positive.nunique() == 1).all()


def test_null_and_negative_behaviour_features_do_not_drop_rows(spark, awkward_dir):
    tables = [
        load_table(spark, awkward_dir, name) for name in ("tweets", "predictions")
    ]
    training_run = learn(
        stored_label_examples(*tables), TrainingSettings(methods.words_and_behaviour)
    )
    assert_matches_sql(
        training_run.scored().select("tweet_id", "sentiment"),
        STORED_LABELS_SQL,
        awkward_dir,
    )
    assert_valid_scores(
        training_run.scored().select("predicted", *PROBABILITY_COLUMNS).toPandas()
    )
    with pytest.raises(InputError, match="has no column like_count"):
        training_run.classifier.score(training_run.examples.drop("like_count"))


def test_behaviour_features_separate_classes_when_text_is_uninformative(spark):
    tweets = [tweet(i, like_count=[0, 500, None][i % 3]) for i in range(150)]
    labels = [{"tweet_id": i, "sentiment": SENTIMENTS[i % 3]} for i in range(150)]
    examples = stored_label_examples(
        build_dataframe(spark, "tweets", tweets),
        build_dataframe(spark, "predictions", labels),
    )
    test_pdf = (
        learn(examples, TrainingSettings(methods.words_and_behaviour))
        .scored("test")
        .toPandas()
    )
    assert compute_error_ratio_to_baseline(test_pdf) == 0


def test_top_terms_are_mostly_keywords(spark, data_dir):
    terms_pdf = models.model_top_terms(spark, data_dir).orderBy("position").toPandas()
    for sentiment, keywords in SENTIMENT_KEYWORDS.items():
        class_terms = terms_pdf[terms_pdf.sentiment == sentiment]
        assert (
            list(class_terms.position) == list(range(1, 11))
            and class_terms.weight.is_monotonic_decreasing
        )
        assert class_terms.term.str.contains("|".join(keywords)).sum() >= 8


def test_saved_model_scores_incoming_batch(spark, data_dir):
    result = models.score_with_saved_model(spark, data_dir)
    valid_records_sql = (
        f"SELECT file_path, record_no FROM ({RECORD_VERDICTS_SQL}) WHERE verdict = 'ok'"
    )
    assert_matches_sql(
        result.select("file_path", "record_no"), valid_records_sql, data_dir
    )
    assert_valid_scores(result.toPandas())
    assert compute_error_ratio_to_baseline(result.toPandas()) < 0.1


def test_predicted_trend_covers_all_clean_tweets(spark, data_dir):
    result = models.predicted_sentiment_trend(spark, data_dir)
    daily_counts_sql = f"SELECT date, count(*) AS tweets FROM {CLEAN} GROUP BY date"
    assert_matches_sql(result.select("date", "tweets"), daily_counts_sql, data_dir)
    daily_pdf = result.toPandas()
    assert (daily_pdf[list(SENTIMENTS)].sum(axis=1) == daily_pdf.tweets).all()
    assert (
        0.95 * daily_pdf.tweets.sum()
        < daily_pdf.agreeing.sum()
        <= daily_pdf.tweets.sum()
    )


@pytest.mark.parametrize(
    "texts", [["war"], ["war", "war", "peace"]], ids=["one class", "two classes"]
)
def test_training_on_fewer_than_three_classes(spark, texts):
    tweets_df = build_dataframe(
        spark, "tweets", [tweet(i, text) for i, text in enumerate(texts * 20)]
    )
    training_run = learn(keyword_examples(tweets_df))
    scored_pdf = training_run.scored().toPandas()
    assert_valid_scores(scored_pdf)
    assert (scored_pdf.predicted == scored_pdf.sentiment).all()
    top_term_by_class = dict(
        training_run.classifier.top_terms(spark).select("sentiment", "term").collect()
    )
    assert top_term_by_class == (
        {"negative": "war", "positive": "peace"} if "peace" in texts else {}
    )


def test_training_without_any_frequent_term(spark):
    tweets_df = build_dataframe(
        spark,
        "tweets",
        [tweet(i, text) for i, text in enumerate(["war", "hope", "a", "b", "c"])],
    )
    assert_valid_scores(learn(keyword_examples(tweets_df)).scored().toPandas())


def test_training_on_empty_sample_raises_input_error(spark):
    with pytest.raises(InputError, match="no clean tweets"):
        learn(
            keyword_examples(build_dataframe(spark, "tweets", [tweet(1)])),
            TrainingSettings(sample_fraction=0.0),
        )


@pytest.mark.parametrize("occupied", ["model", "predictions"])
def test_non_empty_output_directory_is_rejected_before_training(
    spark, tmp_path, occupied
):
    write_files(tmp_path / occupied, {"notes.txt": b"keep"})
    empty_examples = keyword_examples(build_dataframe(spark, "tweets", []))
    with pytest.raises(InputError, match=f"{occupied} is neither empty"):
        train_and_test(empty_examples, f"{tmp_path}/model", f"{tmp_path}/predictions")


def test_word_vectors_cluster_by_language(spark, data_dir):
    vectors_df = models.train_word_embeddings(spark, data_dir)
    tokens_sql = f"(SELECT lang, unnest(words) AS term FROM {CLEAN})"
    term_counts_sql = f"SELECT term, count(*) AS occurrences FROM {tokens_sql} WHERE term <> '' GROUP BY term HAVING count(*) >= 5"
    assert_matches_sql(vectors_df.drop("vector"), term_counts_sql, data_dir)

    language_specific_terms_sql = f"""SELECT term, lang FROM {tokens_sql} WHERE term <> '' GROUP BY term, lang
        QUALIFY count(*) >= 20 AND count(*) >= 0.9 * sum(count(*)) OVER (PARTITION BY term)"""
    terms, languages = map(
        np.array, zip(*to_tuples(run_sql(language_specific_terms_sql, data_dir)))
    )
    vector_by_term = dict(to_tuples(vectors_df.select("term", "vector")))
    embeddings = np.array([vector_by_term[term] for term in terms])
    nearest_indices = (embeddings @ embeddings.T - 2 * np.eye(len(terms))).argmax(
        axis=1
    )
    assert (languages[nearest_indices] == languages).mean() > 0.9

    similarity = {
        term: float(np.dot(vector, vector_by_term["war"]))
        for term, vector in vector_by_term.items()
        if term != "war"
    }
    top_terms = sorted(similarity, key=similarity.get, reverse=True)[:3]
    expected = [
        ("war", rank, term, similarity[term])
        for rank, term in enumerate(top_terms, start=1)
    ]
    assert_same_rows(
        nearest_terms(vectors_df.repartition(3), ["war", "neverseen"], 3), expected
    )


def test_word_without_context_gets_unit_vector(spark):
    (row,) = word_vectors(
        spark.createDataFrame([("alone",), (" ",)] * 5, ["text_clean"])
    ).collect()
    assert (row.term, row.occurrences, len(row.vector)) == ("alone", 5, DIMENSIONS)
    assert np.linalg.norm(row.vector) == pytest.approx(1)


def test_keyword_neighbours(spark, awkward_dir, empty_dir):
    neighbours = models.keyword_neighbours(spark, awkward_dir).toPandas()
    assert set(neighbours.keyword) == {
        "war",
        "peace",
        "hope",
        "мир",
        "війна",
        "pokój",
        "töten",
    }
    assert (neighbours.groupby("keyword").size() == 10).all() and (
        neighbours.term != neighbours.keyword
    ).all()
    assert models.keyword_neighbours(spark, empty_dir).isEmpty()


def test_subsampled_random_forest_uses_full_vocabulary_and_scores_all_rows(spark):
    texts = [f"{'war' if i % 2 else 'hope'} term{i % 150}" for i in range(3000)]
    examples = keyword_examples(
        build_dataframe(spark, "tweets", map(tweet, range(3000), texts))
    )
    training_run = learn(
        examples, TrainingSettings(methods.forest, max_fitted_rows=500)
    )
    assert (
        training_run.classifier.terms
        == Vocabulary.learn(training_run.examples.where("split = 'train'")).terms
    )
    assert len(training_run.classifier.terms) == 152
    assert training_run.scored().where("predicted = sentiment").count() == 3000


def test_rare_word_vectors_reflect_low_frequency_contexts(spark):
    rng = np.random.default_rng(0)
    common_texts = [
        " ".join(f"w{i}" for i in rng.integers(900, size=10)) for _ in range(3000)
    ]
    rare_texts = ["mały kot śpi", "mały pies śpi", "sehr schnell fahren"] * 5
    vectors_df = word_vectors(
        spark.createDataFrame(zip(common_texts + rare_texts), ["text_clean"])
    )
    vector_by_term = dict(to_tuples(vectors_df.select("term", "vector")))
    assert np.dot(vector_by_term["kot"], vector_by_term["pies"]) > 0.95
    assert abs(np.dot(vector_by_term["kot"], vector_by_term["schnell"])) < 0.5


def test_tuning_refits_and_saves_the_best_candidate(spark, trained, tmp_path):
    examples = trained.examples.drop("split")
    metrics = tune_and_test(
        examples, str(tmp_path), candidates=[(0.01, 0.8), (5.0, 0.8)], folds=2
    ).toPandas()
    metrics["f1"] = 2 * metrics.correct / (metrics.support + metrics.predicted)
    cv_metrics = metrics[metrics.fold > 0].groupby("regularisation")
    test_metrics = metrics[metrics.fold == 0]
    assert np.allclose(cv_metrics.f1.mean(), cv_metrics.cv_f1.max()) and list(
        cv_metrics.size()
    ) == [6, 6]
    assert (
        metrics.chosen == (metrics.regularisation == 0.01)
    ).all() and test_metrics.chosen.all()
    assert (
        test_metrics.support.sum() == trained.examples.where("split = 'test'").count()
    )
    assert (cv_metrics.support.sum() + test_metrics.support.sum() == trained.rows).all()
    assert Classifier.load(spark, str(tmp_path)).terms == trained.classifier.terms


def test_topics_separate_two_vocabularies(spark, tmp_path, empty_dir):
    vocabularies = [[f"{prefix}{i}" for i in range(10)] for prefix in ("crop", "ball")]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(vocabularies[i % 2], 6)) for i in range(400)] + [
        "unheard",
        "!!!",
    ]
    topics_df = find_topics(
        build_dataframe(spark, "tweets", map(tweet, range(402), texts)),
        str(tmp_path),
        topics=2,
    )
    topic_terms_df = topics_df.select(
        F.when(F.col("tweet_id") < 400, F.col("tweet_id") % 2), F.sort_array("terms")
    )
    assert_same_rows(
        topic_terms_df.distinct(), [*enumerate(vocabularies), (None, None)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/daily").select("tweets"), [(200,), (200,), (2,)]
    )
    assert models.discover_topics(spark, empty_dir).isEmpty()


def test_random_forest_partitions_respect_cells_per_task_limit(spark, monkeypatch):
    partition_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(methods, "TREE_CELLS_PER_TASK", 52 * 50, raising=False)
    texts = [f"{'war' if i % 2 else 'hope'} a{i % 23} b{i % 27}" for i in range(2000)]
    examples = keyword_examples(
        build_dataframe(spark, "tweets", map(tweet, range(2000), texts))
    ).coalesce(1)
    training_run = learn(examples, TrainingSettings(methods.forest))
    assert len(training_run.classifier.terms) == 52 and max(partition_sizes) <= 55
    assert training_run.scored().where("predicted = sentiment").count() == 2000


def test_tuning_scans_each_fold_once_and_matches_separately_fitted_models(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["war", "hope", *(f"w{i}" for i in range(12))], 4))
        for _ in range(600)
    ]
    examples = materialize(
        keyword_examples(
            build_dataframe(spark, "tweets", map(tweet, range(600), texts))
        ),
        "examples",
    )
    scan_counts, original_store = [], workspace._store

    def spy_store(df, folder):
        if "/trial-" in folder:
            scan_counts.append(
                df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
            )
        return original_store(df, folder)

    monkeypatch.setattr(workspace, "_store", spy_store)
    candidates = [(0.01, 0.8), (0.5, 0.0), (5.0, 0.8)]
    result = tune_and_test(examples, str(tmp_path), candidates, folds=2)
    assert scan_counts == [1, 1]

    cv_df = examples.where(assign_split("tweet_id") == "train")
    validation_df, train_df = (
        cv_df.where(assign_fold("tweet_id", 2) == fold) for fold in (1, 2)
    )
    class_counts = dict(train_df.groupBy("sentiment").count().collect())
    expected = []
    for reg_param, elastic_net_param in candidates:
        method = partial(
            methods.word_counts, regParam=reg_param, elasticNetParam=elastic_net_param
        )
        [classifier] = methods.fit_classifiers(train_df, class_counts, [method])
        scored_pdf = (
            classifier.score(validation_df).select("sentiment", "predicted").toPandas()
        )
        for sentiment in SENTIMENTS:
            class_mask = scored_pdf == sentiment
            expected.append(
                (
                    reg_param,
                    elastic_net_param,
                    1,
                    sentiment,
                    *class_mask.sum().tolist(),
                    int(class_mask.all(axis=1).sum()),
                )
            )
    assert_same_rows(result.where("fold = 1").drop("cv_f1", "chosen"), expected)
