"""Corpus-wide token counts and the size-limited vocabulary that is broadcast to tasks.

A token is either a word (split on ASCII whitespace and ASCII-lowercased) or an end-of-text marker.
Words are stored as 64-bit hashes; a billion distinct words have a 3% chance of any collision.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from longfolio.llm.batches import find_words, slice_by_bytes
from longfolio.shipping import register_module_by_value
from longfolio.workspace import materialize

register_module_by_value(__name__)

END_TOKEN = 0


class Tokens(NamedTuple):
    """A tokenized batch: each token's lexicon index, the text offsets and each text's rare words."""

    entries: np.ndarray
    bounds: np.ndarray
    rare_words: pa.ListArray


class Lexicon:
    """A vocabulary of the end token, the most frequent words and one entry for all "rare" words.

    The first ``shortlist`` entries each get their own symbol and are grouped into classes of
    increasing size. The remaining entries share one symbol and class per frequency bucket, with the
    last reserved for rare words. ``shares`` is each entry's probability given its symbol.
    """

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, rare_count: int, shortlist: int
    ):
        self.words = words
        self.counts = np.append(counts, 0)
        head_size = min(shortlist, len(words))
        _, buckets = np.unique(
            np.frexp(counts[head_size:])[1] // 2, return_inverse=True
        )
        symbols = np.concatenate([np.arange(head_size), head_size + buckets])
        self.symbols = np.append(symbols, symbols.max() + 1).astype(np.int32)
        weights = np.append(counts, rare_count).clip(0.5)
        self.symbol_counts = np.bincount(self.symbols, weights)
        self.shares = weights / self.symbol_counts[self.symbols]
        head_bounds = 4 * np.arange(head_size) ** 2
        tail_bounds = np.arange(head_size, len(self.symbol_counts) + 1)
        self.class_bounds = np.concatenate(
            [head_bounds[head_bounds < head_size], tail_bounds]
        )

    def look_up(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts and look up each token. A null text yields only the end token."""
        tokens, bounds = _tokenize(texts)
        entries = (
            pc.index_in(tokens, pa.array(self.words))
            .fill_null(len(self.words))
            .to_numpy()
        )
        rare_indices = np.flatnonzero(entries == len(self.words))
        rare_words = pa.ListArray.from_arrays(
            rare_indices.searchsorted(bounds), tokens[rare_indices]
        )
        return Tokens(entries, bounds, rare_words)

    def symbols_of(self, texts: pa.Array) -> np.ndarray:
        """Encode the texts as one concatenated array of symbols."""
        return self.symbols[self.look_up(texts).entries]


class TokenCounts:
    """A materialized ``table`` of the ``count`` per ``word``, with summary statistics."""

    def __init__(self, table: DataFrame):
        self.table = table
        # Safe to collect: N tokens have at most sqrt(2 N) distinct counts.
        histogram = self.table.groupBy("count").agg(count("*").alias("words")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        self._counts, self._words = (column.to_numpy() for column in histogram.columns)
        self.tokens, self.distinct = int(self._counts @ self._words), int(
            self._words.sum()
        )
        self.seen_once = int(self._words[self._counts == 1].sum())

    @classmethod
    def of_texts(cls, texts: DataFrame) -> "TokenCounts":
        """Count all tokens in the ``text`` column."""
        batch_counts = texts.mapInArrow(_count_batches, "word bigint, count bigint")
        return cls(
            materialize(batch_counts.groupBy("word").agg(F.sum("count").alias("count")))
        )

    def lexicon(self, max_words: int, shortlist: int) -> Lexicon:
        """Build a lexicon of up to ``max_words`` most frequent words, excluding those seen once."""
        max_rare_count = int(
            self._counts[np.cumsum(self._words) > max_words].max(initial=1)
        )
        vocab_df = self.table.filter(
            (col("count") > max_rare_count) | (col("word") == END_TOKEN)
        )
        words, counts = (column.to_numpy() for column in vocab_df.toArrow().columns)
        if not len(words):
            words = np.array([END_TOKEN])
            counts = np.array([0])
        order = np.lexsort((words, -counts, words != END_TOKEN))
        return Lexicon(
            words[order], counts[order], self.tokens - int(counts.sum()), shortlist
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offsets that delimit each text."""
    chunks = (
        find_words(pc.ascii_lower(texts[chunk]))
        for chunk in slice_by_bytes(texts, 2**18)
    )
    tokens = np.concatenate(
        [np.insert(w.hashes(), w.bounds[1:], END_TOKEN) for w in chunks]
    )
    return tokens.view(np.int64), np.insert(
        np.flatnonzero(tokens == END_TOKEN) + 1, 0, 0
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
        yield from pa.table(list(word_counts), ["word", "count"]).to_batches(2**16)
