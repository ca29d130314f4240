"""Tests that token IDs match the ``tokenizers`` library and that sequence packing round-trips exactly."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import executed_plan, sort_rows
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import VOCABULARY_FILE, load_vocabulary

END, PAD = 1, 50_256
FRAGMENTS = [
    *"a'1.é中\N{GRINNING FACE}\N{ZERO WIDTH SPACE}\0",
    *(character for character in map(chr, range(0x3001)) if character.isspace()),
    *[" ", "\n"] * 8,
    *("'s", "the", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join))
def test_token_ids_match_tokenizers_library(vocabulary, ids_of, text):
    assert vocabulary.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_both_formats_load_same_ranks_and_unsupported_tokenizer_raises(vocabulary):
    assert load_vocabulary("byte_bpe_50k.tiktoken").ranks == vocabulary.ranks
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


@pytest.mark.parametrize("length", [100, 2048])
def test_packing_fills_sequences_and_round_trips_documents(
    spark, vocabulary, ids_of, length
):
    chunks_df = pack_documents(
        create_documents_df(spark, edge_case_documents()), vocabulary, length, END
    )
    position, restored = 0, []
    for chunk in sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, length)
        assert 0 < chunk.length == len(unpack_ids(chunk.ids)) <= length - chunk.offset
        if chunk.start == 0:
            restored.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(restored[-1][2])
        restored[-1][2].extend(unpack_ids(chunk.ids))
        position += chunk.length
    expected = [
        (doc_id, [*ids_of(text), END]) for doc_id, text in edge_case_documents()
    ]
    assert sort_rows(restored) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert "Exchange hashpartitioning" not in executed_plan(chunks_df)


@pytest.mark.parametrize("words, last_length", [(10, 8), (11, 4), (15, 8)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, ids_of, words, last_length
):
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, " the" * words)]), vocabulary, 8, END
    )
    first, last = assemble_sequences(chunks_df, 8, PAD).orderBy("sequence_id").collect()
    assert (
        unpack_ids(first.ids + last.ids)
        == [*ids_of(" the" * words), END, *[PAD] * 8][: 8 + last_length]
    )
    assert (last.n_tokens, last.boundaries) == (words - 7, [(0, words - 7, 1, 8)])


def test_empty_input_produces_no_chunks(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary, 8, END).isEmpty()
