"""Tests for sequence packing: Hilbert curve ordering, tokenization and lossless round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from admart.llm.hilbert import hilbert_keys
from admart.llm.jobs import packing_manifest
from admart.llm.packing import assemble_sequences, pack_documents
from admart.llm.tables import read_table
from admart.llm.tokens import Encoder, read_tokenizer
from tests.data import values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_words):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.goes_by_words == by_words
    characters = " \n\t\x0b\x1c\x85\xa0́Σİ1.,!eÉßÿ×"
    edge_cases = st.sampled_from([*characters, "'s", "<|endoftext|>", "the"])

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=3)).map("".join),
            min_size=2,
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts).slice(1))
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    rows = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(60)]
    rows += [
        (None, "no id"),
        (60, None),
        (61, generate_text(0, 40_000)),
        *[(62, "thrice 🎉")] * 3,
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), sequence_length=256
    )
    sequence_rows = assemble_sequences(chunks_df, 256, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequence_rows
    }

    restored = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        token_ids = restored[chunk.doc_id, chunk.copy]
        assert chunk.start == len(token_ids)
        token_ids += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert Counter((doc_id, *ids) for (doc_id, _), ids in restored.items()) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in rows
    )
    stream = np.concatenate(
        [sequences[sequence_id] for sequence_id in range(len(sequences))]
    )
    padding = stream[sum(map(len, restored.values())) :]
    assert (
        len(stream) == 256 * len(sequences)
        and len(padding) < 256
        and (padding == 7).all()
    )


def test_packing_groups_documents_by_topic_and_separates_copies(spark):
    rng = random.Random(3)
    topics = [random.Random(n).sample(sorted(dir(os) + dir(np)), 30) for n in range(5)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 5], k=300)))
        for doc_id in range(200)
    ]
    first_chunks_df = pack_documents(make_documents_df(spark, rows * 2)).filter(
        "start = 0"
    )
    order = [
        doc_id
        for *_, doc_id in values(first_chunks_df, "sequence_id", "offset", "doc_id")
    ]
    assert order[:200] == order[200:]
    assert (
        np.mean([prev_id % 5 == next_id % 5 for prev_id, next_id in pairwise(order)])
        > 0.8
    )


def test_manifest_has_contiguous_sequences_and_correct_checksums(
    spark, small_dir, ids_of
):
    docs = read_table(spark, small_dir, "documents").collect()
    tokens_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in docs}
    position = 0
    for chunk in (
        packing_manifest(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert divmod(position, 4096) == (chunk.sequence_id, chunk.offset)
        assert chunk.offset + chunk.length <= 4096 and chunk.doc_tokens == len(
            token_ids
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        position += chunk.length
    assert position == sum(map(len, tokens_by_doc.values()))


@pytest.mark.parametrize("tokens, stored", [(8, 8), (9, 4096)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, tokens, stored):
    chunks_df = pack_documents(
        make_documents_df(spark, [(doc_id, "") for doc_id in range(tokens)])
    )
    assert len(assemble_sequences(chunks_df).first().token_ids) == 4 * stored


def test_empty_input(spark):
    assert assemble_sequences(pack_documents(make_documents_df(spark, []))).isEmpty()
