"""Training corpus pipeline: toxicity filtering, exact and near deduplication, decontamination and sequence packing.

Each stage takes a session, the previous stage's output, and the data directory containing ``documents``, ``labels``
and ``benchmark``. The four filter stages only drop rows; all input columns and values pass through unchanged.

Null text is treated as empty, and empty texts are deduplicated to one row. Null ids sort last. Duplicate rows pass
the toxicity and benchmark filters, and either deduplication stage keeps one of them. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.arrays import use_small_batches
from moodtide.llm.decontamination import drop_contaminated
from moodtide.llm.exact_duplicates import drop_exact_duplicates
from moodtide.llm.inputs import (
    read_corpus_table,
    train_toxicity_model_from_folder,
    load_word_vocabulary,
)
from moodtide.llm.near_duplicates import drop_near_duplicates
from moodtide.llm.packing import pack_documents
from moodtide.llm.toxicity import drop_toxic
from moodtide.workspace import IterationCheckpoints, release_shuffles


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity_model_from_folder(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (five-word shingle similarity of at least 0.8)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids and their checksum."""
    use_small_batches(spark)
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints("corpus")
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs
