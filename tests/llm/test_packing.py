"""Test that chunking preserves token IDs and sequence packing preserves chunks."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from longfolio.llm.packing import assemble_sequences, best_two_fit, pack
from longfolio.llm.pieces import Encoder, tokenize_and_chunk
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)


def tokenizer_path(name="word_bpe_49k"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(0, 30), max_size=40))
@settings(deadline=None, max_examples=300)
def test_bin_utilization_matches_exhaustive_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    bins = list(best_two_fit(lengths, 30))
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )
    for indices in bins:
        greedy_bin, skipped = [], []
        for length in remaining:
            (greedy_bin if sum(greedy_bin) + length <= 30 else skipped).append(length)
        pair_sums = (
            [a + b for i, a in enumerate(skipped) for b in skipped[:i]]
            if len(greedy_bin) > 1
            else []
        )
        totals = [sum(greedy_bin[:-1]) + last for last in (greedy_bin[-1], *pair_sums)]
        assert sum(lengths[index] for index in indices) == max(
            total for total in totals if total <= 30
        )
        for index in indices:
            remaining.remove(lengths[index])


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="longer than the capacity"):
        list(best_two_fit([11], 10))


def test_cached_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = Encoder(tokenizer.to_str())
    fragments = [
        *"aAsSΣİéß1 \n ̸́\x1c'!=<.,語😀",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_tokenizer()


def test_multiword_token_is_not_split():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_tokens(["new york"])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["new york"]))
    assert ids.tolist() == [tokenizer.token_to_id("new york")]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_packed_sequences_preserve_all_chunks(spark, name):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(make_random_text(rng, n) for n in (*range(40), 30_000)),
    ]
    rows = [*enumerate(texts), *[(None, "twice the same")] * 2]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    chunks_df = tokenize_and_chunk(
        with_colliding_columns(documents(spark, rows)),
        tokenizer_path(name),
        64,
        end_id=1,
    )
    packed_df = pack(chunks_df, 64).checkpoint()
    packed_rows = packed_df.collect()
    decoded = [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows
    ]
    assert_same_rows(decoded, expected)
    assert_contiguous_packing(packed_rows, 64)
    unpacked = [
        (doc_id, ids.tolist())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.documents,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)),
        )
    ]
    assert_same_rows(unpacked, [(doc_id, ids) for doc_id, _, _, ids in expected])


def test_packing_in_separate_pools_stays_near_lower_bound(spark):
    lengths = (
        np.random.default_rng(9).lognormal(6, 1, 40_000).clip(1, 4096).astype(np.int64)
    )
    chunks_df = spark.createDataFrame(
        pa.table({"number": range(len(lengths)), "length": lengths})
    )
    packed_rows = pack(chunks_df, 4096, pool_pieces=5000).collect()
    assert len(packed_rows) == len(lengths)
    assert assert_contiguous_packing(packed_rows, 4096) <= 1.002 * math.ceil(
        lengths.sum() / 4096
    )


def test_pack_handles_extra_columns_null_lengths_and_empty_input(spark):
    chunks_df = with_colliding_columns(spark.range(1)).drop("length")
    chunks_df = chunks_df.selectExpr("*", "explode(array(3, 3, 3, NULL)) AS length")
    packed_rows = pack(chunks_df, 6).collect()
    assert len(packed_rows) == 4 and assert_contiguous_packing(packed_rows, 6) == 2
    assert_colliding_columns_preserved(packed_rows, "length", "offset")
    assert (
        pack(
            tokenize_and_chunk(documents(spark, []), tokenizer_path(), 64, 1), 64
        ).collect()
        == []
    )
