"""Tests that sequence packing round-trips the tokenizer's token IDs exactly."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodtide.llm import queries
from moodtide.llm.inputs import load_word_vocabulary
from moodtide.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import assert_rows, build_documents, generate_text, stored_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def sort_and_assert_contiguous(pieces, sequence_length):
    """Assert that the pieces fill consecutive sequences without gaps or overlaps, and return them in order."""
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


def test_packed_pieces_query_covers_every_token_once(spark, data_dir, ids_of):
    token_ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text")
    }
    packed_token_counts = Counter()
    for piece in sort_and_assert_contiguous(
        queries.packed_pieces(spark, data_dir), 4096
    ):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


@pytest.mark.parametrize("wordwise", [True, False])
def test_edge_case_rows_round_trip(spark, ids_of, wordwise):
    rng = random.Random(0)
    symbols = [*" \t\n\x0b\x1c\x00\xa0\u0301eΣİ'.7😀漢", "'s", "<|endoftext|>"]
    docs = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " \n "),
        (5, generate_text(1, 100_000)),
    ]
    docs += [(doc_id, "".join(rng.choices(symbols, k=30))) for doc_id in range(10, 300)]
    unpacked_docs = []
    vocabulary = replace(load_word_vocabulary(), wordwise=wordwise)
    for piece in sort_and_assert_contiguous(
        pack_documents(build_documents(spark, docs), vocabulary, 512), 512
    ):
        if piece.start == 0:
            unpacked_docs.append([piece.doc_id])
        unpacked_docs[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    assert Counter(map(tuple, unpacked_docs)) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in docs
    )


@pytest.mark.parametrize("words, padding", [(10, 5), (11, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    token_ids = ids_of("a " * words)
    pieces_df = pack_documents(
        build_documents(spark, [(7, "a " * words)]), load_word_vocabulary(), 8
    )
    last_sequence = (
        1,
        len(token_ids) - 8,
        [(0, 7, 8, len(token_ids) - 8)],
        [*token_ids[8:], *[9] * padding],
    )
    assert_rows(
        assemble_sequences(pieces_df, pad_id=9, sequence_tokens=8),
        [(0, 8, [(0, 7, 0, 8)], token_ids[:8]), last_sequence],
    )


def test_handles_empty_input(spark):
    assert_rows(
        assemble_sequences(
            pack_documents(build_documents(spark, []), load_word_vocabulary()), pad_id=0
        ),
        [],
    )
