"""Count the tokens of whole texts, one Arrow batch at a time.

LED and PX tokens never span two words, so a text's token count is the sum of its words' counts.
Each batch is split into words with vectorized operations, and only words missing from the worker's
cache are passed to the tokenizer. Counting therefore needs no shuffle, and a frequent word costs
less than a rare one instead of becoming a hot key.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import LongType, StructField, StructType

from longfolio.functions.tokenizers import Tokenizer
from longfolio.shipping import broadcast_with_code, register_module_by_value

register_module_by_value(__name__)

# Maximum number of words that a worker caches per tokenizer (about 50 MB).
MAX_REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 64


def token_counts(
    texts: Mapping[str, Column], tokenizers: Mapping[str, Tokenizer]
) -> Column:
    """Count the tokens of every text column with every tokenizer in a single Arrow UDF.

    Returns a struct with one bigint field ``{tokenizer}_{text}`` per pair. Null counts as empty.
    """
    fields = [f"{model}_{text}" for text in texts for model in tokenizers]
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    counter = broadcast_with_code(BatchCounter(tokenizers.values()))

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [
                counts
                for text in batch.flatten()
                for counts in counter.value.count(text)
            ]
            yield pa.StructArray.from_arrays(columns, fields)

    schema = StructType([StructField(name, LongType()) for name in fields])
    # Mark the UDF nondeterministic, or the optimizer would inline it into filters and run it twice.
    count_udf = arrow_udf(count_tokens, schema).asNondeterministic()
    return count_udf(struct(*(text.alias(name) for name, text in texts.items())))


class BatchCounter:
    """Counts tokens in Arrow text arrays using several lazily loaded tokenizers."""

    def __init__(self, tokenizers: Iterable[Tokenizer]):
        self._tokenizers = list(tokenizers)
        self._loaded: list[_LoadedTokenizer] = []

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of token counts per tokenizer, including special tokens."""
        if not self._loaded:
            self._loaded = [
                _LoadedTokenizer(tokenizer) for tokenizer in self._tokenizers
            ]
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        words = _split_into_words(texts)
        return [tokenizer.count(texts, words) for tokenizer in self._loaded]


class _DictionaryEncodedWords(NamedTuple):
    """The words of text ``i`` are ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def _split_into_words(texts: pa.LargeBinaryArray) -> _DictionaryEncodedWords:
    """Split before each space that follows a word, so that words keep their leading whitespace.

    The split is zero-copy: words are new offsets into the original text buffer.
    """
    _, offsets, content = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[: starts[-1]]
    is_boundary = _spaces_after_words(data)
    is_boundary[starts] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        texts.type, len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), content]
    )
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return _DictionaryEncodedWords(
        distinct, encoded.indices.to_numpy(), np.searchsorted(word_offsets, starts)
    )


def _spaces_after_words(utf8: np.ndarray) -> np.ndarray:
    """Flag spaces known to follow non-whitespace. A false negative only yields a longer word."""
    mask = np.zeros(len(utf8) + 1, bool)
    current = utf8[3:]
    prev1 = utf8[2:-1]
    prev2 = utf8[1:-2]
    prev3 = utf8[:-3]
    mask[3:-1] = (current == ord(" ")) & (prev1 > ord(" "))
    # Non-ASCII whitespace is two bytes starting with C2 or three bytes starting with E1 to E3.
    mask[3:-1] &= (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    return mask


class _TokenCountCache(dict):
    """Maps UTF-8 texts to token counts, computing them on a miss and caching only short texts."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, text: bytes) -> int:
        count = self._count(text.decode(errors="replace"))
        if len(text) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_REMEMBERED_WORDS:
                self._forget_later_half()
            self[text] = count
        return count

    def of(self, texts: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since the words seen first tend to be frequent."""
        while len(self) > MAX_REMEMBERED_WORDS // 2:
            self.popitem()


class _LoadedTokenizer:
    """A tokenizer loaded on a worker, with its cache of per-word token counts."""

    def __init__(self, tokenizer: Tokenizer):
        count = tokenizer.load()
        self._special_tokens = tokenizer.special_tokens
        self._by_word = tokenizer.counts_by_word()
        self._at_start = self._after_word = _TokenCountCache(count)
        if tokenizer.marks_start:
            prefix_count = count("a")
            self._after_word = _TokenCountCache(
                lambda word: count("a" + word) - prefix_count
            )

    def count(self, texts: pa.Array, words: _DictionaryEncodedWords) -> np.ndarray:
        if not self._by_word:
            return (
                self._at_start.of(texts.to_numpy(zero_copy_only=False))
                + self._special_tokens
            )
        has_words = np.diff(words.bounds) > 0
        text_starts = words.bounds[:-1][has_words]
        tokens_per_word = self._after_word.of(words.distinct)[words.codes]
        tokens_per_word[text_starts] = self._at_start.of(
            words.distinct[words.codes[text_starts]]
        )
        totals = np.full(len(texts), self._special_tokens, np.int64)
        totals[has_words] += np.add.reduceat(tokens_per_word, text_starts)
        return totals
