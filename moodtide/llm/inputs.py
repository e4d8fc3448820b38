"""Input tables and settings shared by the named corpus queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.llm.packing import Vocabulary
from moodtide.llm.toxicity import ToxicityModel, train_toxicity_model
from moodtide.sources.tables import read_table, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables listed in ``REQUIRED_COLUMNS`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), REQUIRED_COLUMNS[name])


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model_from_folder(
    spark: SparkSession, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary of 49,000 subword tokens from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json."
        )
    return Vocabulary(
        os.path.join(folder, "word_bpe_49k.json"), end_id=2, wordwise=True
    )
