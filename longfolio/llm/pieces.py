"""Tokenize documents and split them into chunks that fit a model's context window."""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from longfolio.llm.batches import (
    binary_array,
    lengths_to_offsets,
    segment_positions,
    slice_by_bytes,
    spans,
    split_words,
)
from longfolio.shipping import broadcast_with_code, register_module_by_value
from longfolio.sources.filesystem import FileSystem

register_module_by_value(__name__)

MAX_TOKENIZER_BYTES = 128 * 2**20

_CACHE_BYTES = 48 * 2**20
_SLICE_BYTES = 4 * 2**20
_WORDS_PER_CALL = 512
_PROBE_TEXT = "One two\tthree,\n\n4  5 (six) é . a's"


class Encoder:
    """Encodes texts as token ids, with a per-worker word cache if the tokenizer drops whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and per-text offsets."""
        if not self._works_by_word:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
        return (
            self._known_ids[spans(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        return np.array_equal(self._ids(_PROBE_TEXT), per_word_ids)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return cache indices for the distinct ``words``, encoding and caching any misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = [self._known_ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per chunk: id, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized with a ``tokenizer.json`` file and terminated with ``end_id``; null
    or empty text yields only that token. Only documents longer than ``max_tokens`` are split.
    ``ids`` holds little-endian 32-bit integers. Rows are chunked independently, including
    duplicates and rows with null ids. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs at least one token")
    fs = FileSystem(docs_df.sparkSession, tokenizer_path)
    tokenizer_json = fs.read_bytes(tokenizer_path, MAX_TOKENIZER_BYTES).decode()
    encoder = broadcast_with_code(Encoder(tokenizer_json))

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                chunk_counts = -(-token_counts // max_tokens)
                doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_indices = segment_positions(chunk_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
                )
                columns = {
                    "id": batch["id"][row_slice].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
                yield pa.record_batch(columns)

    texts_df = docs_df.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(chunk_partition, schema).withColumnRenamed("id", id_col)
