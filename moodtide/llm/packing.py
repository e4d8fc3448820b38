"""Packing tokenized documents into training sequences by concatenating and cutting.

The first pass tokenizes and stores each document with its offset in its partition. Prefix sums over the partitions'
totals turn these into offsets in one long stream, and the second pass cuts that at multiples of the sequence length.
No token is shuffled, and because the offsets are stored with the tokens, a task that runs again cannot shift them.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodtide.llm.arrays import (
    to_binary_array,
    map_texts,
    counts_to_offsets,
    raw_bytes,
    slice_batches,
)
from moodtide.llm.rows import broadcast_if_small, text_or_empty
from moodtide.workspace import materialize

SEQUENCE_TOKENS = 4096
ID_BYTES = 4

_WORDWISE_BYTES = 2 * 1024**2
_SLICES_PER_GROUP = 24
_LENGTH_BUCKETS = 8
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = " \0 "
_TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary"
)

_DocumentBatch = tuple[pa.Array, pa.ListArray]


@dataclass(frozen=True)
class Vocabulary:
    """A file of the ``tokenizers`` library, which executors need no copy of, and the id that ends every document.

    Set ``wordwise`` if the tokenizer splits at white space and drops it. Each distinct word of a batch is then encoded
    only once, which gives the same ids in a fraction of the time.
    """

    path: str
    end_id: int
    wordwise: bool = False


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One boundary record for each piece of a document that lies in one sequence. Only the last sequence is not full.

    A piece has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``, its ``offset``
    there, and its ``ids`` as little-endian 32-bit numbers. Documents follow each other as they lie in ``docs``; sort or
    shuffle that first for another order.

    A null or empty text is the end id alone. Every row is packed, also if it is repeated or its id is null.
    """
    tokenize = partial(
        _tokenize, Path(vocabulary.path).read_text(encoding="utf-8"), vocabulary
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    tokenized = materialize(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA), "tokens")

    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    part_start = F.sum("total").over(Window.orderBy("part")) - F.col(
        "total"
    )  # One row per partition.
    part_starts = materialize(
        totals.select("part", part_start.alias("part_start")), "partition-offsets"
    )
    placed = tokenized.join(broadcast_if_small(part_starts), "part")

    first = F.col("part_start") + F.col("before")
    end = first + F.col("doc_tokens")
    window = F.col("window")
    windows = F.sequence(
        first - first % sequence_tokens, end - 1, F.lit(sequence_tokens)
    )
    start = F.greatest(first, window) - first
    length = F.least(end, window + sequence_tokens) - first - start
    return placed.withColumn("window", F.explode(windows)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        F.call_function("div", window, F.lit(sequence_tokens)).alias("sequence_id"),
        (first + start - window).alias("offset"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The pieces as ``sequence_id``, ``n_tokens``, ``boundaries`` and ``input_ids``, ready for training.

    A short sequence is filled up with ``pad_id``, unless its length is a power of two.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered.alias("pieces")
    )
    packed = F.aggregate(
        "pieces", F.lit(b""), lambda so_far, piece: F.concat(so_far, piece.ids)
    )
    padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - F.col("n_tokens"))
        .cast("int")
    )
    ids = map_texts(packed, _unpack_token_ids, "array<int>")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
        F.concat(ids, F.array_repeat(F.lit(pad_id), padding)).alias("input_ids"),
    )


def _tokenize(
    definition: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
    tokenizer = Tokenizer.from_str(definition)
    before = 0
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc_ids, encoded in (
        _encode_wordwise if vocabulary.wordwise else _encode_whole_texts
    )(tokenizer, batches):
        counts = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(counts), vocabulary.end_id
        )
        offsets = counts_to_offsets(counts + 1)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "part": np.full(
                    len(doc_ids), TaskContext.get().partitionId(), np.int32
                ),
                "before": before + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype("<u4", copy=False), offsets),
            }
        )
        before += len(ids)
        pa.default_memory_pool().release_unused()


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _encode_whole_texts(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[_DocumentBatch]:
    return (
        (docs["doc_id"], _encode(tokenizer, docs["text"]))
        for docs in slice_batches(batches, "text")
    )


def _encode_wordwise(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[_DocumentBatch]:
    """Slices wait as word numbers, without their text, until enough have gathered to encode their words together."""
    closing = _end_of_word_mask(tokenizer)
    for group in batched(
        map(_dictionary_encode_words, slice_batches(batches, "text", _WORDWISE_BYTES)),
        _SLICES_PER_GROUP,
    ):
        spellings = [words.values.dictionary for _, words in group]
        known, places = _encode_distinct(
            tokenizer, closing, pa.chunked_array(spellings)
        )
        for (doc_ids, words), (start, end) in zip(
            group, pairwise(counts_to_offsets([*map(len, spellings)]))
        ):
            ids = known.take(places[start:end]).take(words.values.indices)
            yield doc_ids, pa.ListArray.from_arrays(
                ids.offsets.take(words.offsets), ids.values
            )


def _encode_distinct(
    tokenizer: Tokenizer, closing: np.ndarray, words: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray]:
    """The ids of each distinct word, and the place of every word among those.

    Equal words are equally long, so they are sought in one class of lengths at a time, with a much smaller hash table.
    """
    only_letters = pc.utf8_is_alpha(words).to_numpy() & closing.any()
    classes = (
        2 * (pc.binary_length(words).to_numpy().astype(np.uint8) % _LENGTH_BUCKETS)
        + only_letters
    )
    known, places = [], np.empty(len(words), np.int32)
    for number in np.flatnonzero(np.bincount(classes)):
        chosen = classes == number
        encode = (
            partial(_encode_alphabetic_words, closing) if number % 2 else _encode_words
        )
        numbered = words.filter(chosen).combine_chunks().dictionary_encode()
        places[chosen] = sum(map(len, known)) + numbered.indices.to_numpy()
        for at in range(0, len(numbered.dictionary), _WORDS_PER_CALL):
            known.append(
                encode(tokenizer, numbered.dictionary.slice(at, _WORDS_PER_CALL))
            )
    return pa.concat_arrays(known), places


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Whether each id is a piece that closes a word. None is, unless the model has a suffix for those."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
    pieces = tokenizer.get_vocab()
    closing = np.zeros(max(pieces.values()) + 1, bool)
    closing[[number for piece, number in pieces.items() if piece.endswith(suffix)]] = (
        True
    )
    return closing


def _dictionary_encode_words(docs: pa.RecordBatch) -> _DocumentBatch:
    """The ids are copied, because a view of them would keep the whole batch in memory."""
    pa.default_memory_pool().release_unused()
    words = pc.ascii_split_whitespace(docs["text"])
    return pa.concat_arrays([docs["doc_id"]]), pa.ListArray.from_arrays(
        words.offsets, words.values.dictionary_encode()
    )


def _encode_alphabetic_words(
    closing: np.ndarray, tokenizer: Tokenizer, words: pa.Array
) -> pa.ListArray:
    """Words of letters need no marks. Each ends in a closing piece, so if there are no more, those are their ends."""
    ids = _encode(
        tokenizer, pa.array([" ".join(words.to_numpy(zero_copy_only=False))])
    ).values
    ends = np.flatnonzero(closing[ids.to_numpy()]) + 1
    if len(ends) != len(words):
        return _encode_words(tokenizer, words)
    return pa.ListArray.from_arrays(np.append(0, ends), ids)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encodes the words as one text with a mark after each, or one by one if that leaves their ends in doubt."""
    marked = _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
    mark, ids = (
        each.values.to_numpy()
        for each in _encode(tokenizer, pa.array([_WORD_SEPARATOR, marked]))
    )
    ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ()
    if len(ends) != len(words):
        return _encode(tokenizer, words)
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(packed)
    return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))
