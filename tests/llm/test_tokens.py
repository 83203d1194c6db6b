"""Tests for per-word encoding, the token store and sequence packing against the reference tokenizer."""

import json
import math
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text
from tillroll.llm import packing
from tillroll.llm.packing import (
    assemble_sequences,
    pack_documents,
    sum_of_squares_packing,
)
from tillroll.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from tillroll.llm.token_store import read_token_store, write_token_store
from tillroll.llm.tokenizing import Encoder

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0.,!'1aAΣé日\0",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "\U0001f600",
]
TEXT_FRAGMENTS += [
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module", params=[STORE_TOKENIZER, PACKING_TOKENIZER])
def both_ways(request, tokenization_named):
    tokenizer_json = Path(tokenization_named(request.param).file).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture
def tokenization(tokenization_named):
    return tokenization_named(STORE_TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    assert encoder.by_word and encode_to_lists(encoder, texts) == reference_token_ids(
        tokenizer, texts
    )


def test_falls_back_to_full_text_encoding_for_prefix_space_tokenizer(tokenization):
    tokenizer = Tokenizer.from_file(tokenization.file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    texts = ["one, two.", "", "three"]
    assert not encoder.by_word and encode_to_lists(
        encoder, texts
    ) == reference_token_ids(tokenizer, texts)


def test_store_round_trips_all_rows_in_order(
    spark, as_if_large, tmp_path, tokenization, odd_documents, odd_rows
):
    write_token_store(odd_documents, str(tmp_path / "a store"), tokenization)
    rows = read_token_store(spark, str(tmp_path / "a store")).orderBy("start").collect()
    expected_ids = reference_token_ids(
        Tokenizer.from_file(tokenization.file), [text for _, text in odd_rows]
    )
    expected = [
        (doc_id, token_ids) for (doc_id, _), token_ids in zip(odd_rows, expected_ids)
    ]
    assert_same_rows([(row.doc_id, unpack_ids(row.ids)) for row in rows], expected)
    sort_keys = [-math.inf if row.doc_id is None else row.doc_id for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_short_documents_use_shared_dictionary_and_support_random_access(
    spark, tmp_path, tokenization
):
    texts = [generate_text(n % 40, 15) + generate_text(n, 2) for n in range(1_500)]
    write_token_store(documents(spark, enumerate(texts)), str(tmp_path), tokenization)
    expected_ids = reference_token_ids(Tokenizer.from_file(tokenization.file), texts)
    (shard,) = (tmp_path / "shards").iterdir()
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(token_ids, "<u2").tobytes()))
        for token_ids in expected_ids
    )
    assert zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    ).dict_id()
    assert shard.stat().st_size < size_without_dictionary / 2

    # Deliberately corrupt the last frame, then the dictionary.
    shard.write_bytes(shard.read_bytes()[:-4] + b"oops")
    selected_rows = read_token_store(
        spark, str(tmp_path), col("doc_id").isin(7, 8, 900)
    ).collect()
    assert {row.doc_id: unpack_ids(row.ids) for row in selected_rows} == {
        n: expected_ids[n] for n in (7, 8, 900)
    }
    with pytest.raises(Exception, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"another one")
    with pytest.raises(ValueError, match="isn't the dictionary"):
        read_token_store(spark, str(tmp_path))


def test_rejects_overwriting_files_and_reading_incomplete_store(
    spark, tmp_path, tokenization
):
    (tmp_path / "notes.json").write_text(json.dumps("mine"))
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), tokenization)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))


@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_gap_minimizes_sum_of_squares(gap_counts, length):
    def compute_placement_cost(gap):
        updated_counts = Counter(dict(enumerate(gap_counts, start=1)))
        updated_counts.subtract([gap])
        updated_counts.update([gap - length])
        return sum(updated_counts[gap_size] ** 2 for gap_size in range(1, 12))

    candidate_gaps = [gap for gap in range(length, 12) if gap_counts[gap - 1]] + [12]
    best_gap = packing._best_gap(np.array([0, *gap_counts]), length, may_open=True)
    assert best_gap == min(candidate_gaps, key=compute_placement_cost)


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [(np.random.default_rng(1).integers(1, 1_200, 2_000), 2_048), ([3, 2, 2] * 700, 7)],
    ids=["many lengths", "few lengths"],
)
def test_packed_sequence_count_is_near_optimal(lengths, capacity):
    sequence_ids, _ = sum_of_squares_packing(np.array(lengths), capacity)
    assert np.bincount(sequence_ids, lengths).max() <= capacity
    assert sequence_ids.max() + 1 <= 1.005 * math.ceil(sum(lengths) / capacity)


def test_packing_preserves_all_tokens_without_gaps(
    tokenization_named, odd_documents, odd_rows
):
    tokenization = tokenization_named(PACKING_TOKENIZER)
    packed_df = pack_documents(
        odd_documents, tokenization, capacity=500, group_pieces=100
    )
    expected_ids = reference_token_ids(
        Tokenizer.from_file(tokenization.file), [text for _, text in odd_rows]
    )
    expected = [
        (doc_id, start // 500, start, token_ids[start : start + 500])
        for (doc_id, _), token_ids in zip(odd_rows, expected_ids)
        for start in range(0, len(token_ids), 500)
    ]
    chunks = packed_df.collect()
    assert_same_rows([(*row[:3], unpack_ids(row.ids)) for row in chunks], expected)
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(sequence) <= 500 for sequence in sequences.values())
    assert sum(map(len, sequences.values())) == sum(map(len, expected_ids))
    for row in chunks:
        assert sequences[row.sequence_id][row.offset :][: row.length] == unpack_ids(
            row.ids
        )
