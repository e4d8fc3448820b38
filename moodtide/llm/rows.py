"""Row keys for identifying documents without shuffling their text, and helpers for filtering the corpus by key.

A row key combines the id with a hash of the text. Keys are null-safe in joins and sort by id, with null ids last.
Rows with the same id but different text count as different documents, ordered by hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.operators.joins import MAX_BROADCAST_BYTES
from moodtide.sources.tables import estimate_size_bytes
from moodtide.workspace import materialize

ROW_KEY_TYPE = "struct<unnamed: boolean, id: bigint, text_hash: bigint>"
BITMAP_WORDS = 2**20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a document's row key from its id and text hash."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and non-null ``text`` of each document."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small enough. Larger tables use a shuffle join."""
    return F.broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def select_canonical_rows(members: DataFrame) -> DataFrame:
    """Select the row with the smallest key in each ``group`` of a materialized table of distinct ``row`` keys.

    Each row is returned ``copies`` times, with ``keep_id``, ``group_size`` and ``kept``. Groups are counted before the
    shuffle, and the counts are materialized so that adaptive query execution can split the join for a skewed group.
    """
    groups = members.groupBy("group").agg(
        F.min("row").alias("survivor"), F.sum("copies").alias("group_size")
    )
    groups = materialize(groups.filter(F.col("group_size") > 1), "groups")
    canonical_key = F.coalesce("survivor", "row")
    rows = members.join(groups, "group", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return rows.select(
        *[column for column in members.columns if column != "group"],
        canonical_key["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        ((canonical_key == F.col("row")) & (F.col("copy") == 1)).alias("kept"),
    )


def keep_canonical_rows(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by ``select_canonical_rows``, with all columns. Duplicate rows appear once."""
    duplicate_keys = selection.filter(~F.col("kept") | (F.col("copies") > 1)).select(
        "row", "kept"
    )
    duplicate_keys = materialize(duplicate_keys.distinct(), "contested-rows")
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept").select("row")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = (
        flag_candidate_rows(to_keyed_structs(docs), repeated_keys)
        .filter("suspect")
        .join(repeated_keys, "row", "left_semi")
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["row"]).select("whole.*"))


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``row`` key is in the materialized ``keys``. Only candidates are joined; others skip the shuffle."""
    rows = flag_candidate_rows(to_keyed_structs(docs), keys)
    false_positives = rows.filter("suspect").join(keys, "row", "left_anti")
    return (
        rows.filter(~F.col("suspect"))
        .select("whole.*")
        .union(false_positives.select("whole.*"))
    )


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key with all original columns nested in a ``whole`` struct to avoid name collisions."""
    return docs.select(row_key().alias("row"), F.struct("*").alias("whole"))


def flag_candidate_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag, true for every ``row`` in ``keys`` and a few false positives, without shuffling ``rows``.

    The keys are hashed into a bitmap of ``BITMAP_WORDS`` words, which bounds the broadcast size for any number of keys.
    """
    key_hash = F.xxhash64("row")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_candidate = F.coalesce(F.col("bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return (
        rows.withColumn("word", word_index)
        .join(bitmap, "word", "left")
        .select(*rows.columns, is_candidate.alias("suspect"))
    )
