"""Test vectorised word splitting and hashing against plain Python implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from longfolio.llm.batches import find_words, ngram_hashes, slice_by_bytes, split_words
from tests.llm.rows import words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x00é 😀", max_size=60), min_size=1)


def decode_spans(spans):
    return [
        spans.data[start : start + n].tobytes().decode()
        for start, n in zip(spans.starts, spans.lengths)
    ]


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None)
def test_split_words_and_find_words_match_reference(texts, offset):
    array = pa.array(["skipped text"] * offset + texts, pa.string())[offset:]
    tokens, bounds = split_words(array)
    assert [tokens[a:b].to_pylist() for a, b in zip(bounds, bounds[1:])] == list(
        map(words, texts)
    )
    spans = find_words(array)
    assert decode_spans(spans) == tokens.to_pylist() and list(spans.bounds) == list(
        bounds
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    spans = find_words(pa.array(texts, pa.string()))
    hashes, _ = ngram_hashes(spans.hashes(), spans.bounds, n)
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in filter(None, map(words, texts))
        for start in range(max(1, len(tokens) - n + 1))
    ]
    assert len(ngrams) == len(hashes)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(TEXTS, st.integers(1, 100))
@settings(deadline=None)
def test_slices_cover_every_text_once(texts, max_bytes):
    slices = slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts


def test_ascii_and_multibyte_punctuation_separates_words():
    spans = find_words(pa.array(["«é1»—“x”, y!"]), drop_punctuation=True)
    assert decode_spans(spans) == ["é1", "x", "y"]
