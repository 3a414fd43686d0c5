"""Detect license texts in documents, including reflowed or lightly edited copies.

The templates' winnowed fingerprints (Schleimer et al. 2003) are broadcast as an inverted index, and
every word trigram of a document is looked up in it. Each hit identifies a candidate template and a
diagonal; a banded local alignment around that diagonal then gives the coverage and the span.
Matching ignores case, whitespace and punctuation, and requires no shuffle.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from longfolio.llm.batches import WordSpans, find_words, ngram_hashes, slice_by_bytes
from longfolio.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from longfolio.shipping import broadcast_with_code, register_module_by_value

register_module_by_value(__name__)

NGRAM_SIZE = 3
MAX_TEMPLATE_BYTES = 16 * 2**20

_MAX_WINDOW = 4
_FILTER_BITS = 20
_MATCH, _PENALTY = 2, 1

_MATCHES_SCHEMA = (
    "array<struct<license string, coverage double, start bigint, end bigint>>"
)
_MATCH_FIELDS = {
    "license": pa.string(),
    "coverage": "double",
    "start": "int64",
    "end": "int64",
}


class Alignment(NamedTuple):
    """An alignment of document words ``first`` to ``last`` (inclusive) with a template.

    ``matched`` is a bitmask of the matched template words.
    """

    score: int = 0
    matched: int = 0
    first: int = 0
    last: int = 0


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``licenses`` column with each text's matches, ordered by position.

    A match has ``license``, ``coverage`` (the fraction of template words aligned) and the zero-based
    character offsets ``start`` and ``end`` (exclusive). When matches overlap, the highest-scoring
    one is kept, with ties going to the earlier template. Null and empty texts have no matches, and
    long texts are not truncated. All rows are preserved, including duplicates; empty input gives
    empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"templates of more than {MAX_TEMPLATE_BYTES:,} bytes can't be broadcast"
        )
    index = broadcast_with_code(TemplateIndex(templates, min_coverage))

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                matches
                for chunk in slice_by_bytes(texts)
                for matches in index.value.scan(texts[chunk])
            ]
            yield pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))

    return docs.withColumn("licenses", scan.asNondeterministic()(text_col))


class TemplateIndex:
    """Template word hashes and an inverted index from winnowed fingerprint to template positions."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._licenses = [template.license for template in templates]
        self._words = []
        self._required = []
        self._postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            hashes, required = (
                _words(pa.array([text])).hashes() for text in template[1:]
            )
            if len(hashes) < NGRAM_SIZE:
                raise ValueError(
                    f"a template of {template.license} has under {NGRAM_SIZE} words"
                )
            self._words.append(hashes.tolist())
            self._required.append(
                sum({1 << self._words[-1].index(word) for word in required})
            )
            ngrams, _ = ngram_hashes(hashes, np.array([0, len(hashes)]), NGRAM_SIZE)
            # One edit can change most trigrams of a short notice, so a smaller window keeps more.
            for position in winnow(
                ngrams, min(_MAX_WINDOW, 1 + len(ngrams) // 10)
            ).tolist():
                self._postings[int(ngrams[position])].append((template_idx, position))
        self._may_hit = np.zeros(2**_FILTER_BITS, bool)
        self._may_hit[[ngram >> (64 - _FILTER_BITS) for ngram in self._postings]] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        words = _words(texts)
        hashes = words.hashes()
        ngrams, bounds = ngram_hashes(hashes, words.bounds, NGRAM_SIZE)
        hits = np.flatnonzero(
            self._may_hit[(ngrams >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        candidates = defaultdict(set)
        for hit, text_idx in zip(hits, bounds.searchsorted(hits, "right") - 1):
            for template_idx, position in self._postings.get(int(ngrams[hit]), ()):
                candidates[text_idx].add(
                    (template_idx, int(hit - bounds[text_idx]) - position)
                )
        results = [[] for _ in range(len(texts))]
        for text_idx, diagonals in candidates.items():
            text_hashes = hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ].tolist()
            results[text_idx] = self._describe(
                self._best_alignments(text_hashes, diagonals), words, text_idx
            )
        return results

    def _best_alignments(
        self, words: list[int], diagonals: set
    ) -> list[tuple[Alignment, int]]:
        """Align the candidates and return the best non-overlapping alignments in text order."""
        accepted = set()
        for template_idx, diagonal in diagonals:
            template_words, required_mask = (
                self._words[template_idx],
                self._required[template_idx],
            )
            band = max(4, len(template_words) // 8)
            min_matched = self._min_coverage * len(template_words) - 1e-9
            nearby_words = set(
                words[max(0, diagonal - band) : diagonal + len(template_words) + band]
            )
            if sum(word in nearby_words for word in template_words) >= min_matched:
                best = align(template_words, words, diagonal, band)
                if (
                    best.matched.bit_count() >= min_matched
                    and best.matched & required_mask == required_mask
                ):
                    accepted.add((best, template_idx))
        selected = []
        for best, template_idx in sorted(
            accepted, key=lambda pair: (-pair[0].score, pair[1], pair[0])
        ):
            insert_idx = bisect_left(
                selected, best.first, key=lambda pair: pair[0].last
            )
            if insert_idx == len(selected) or selected[insert_idx][0].first > best.last:
                selected.insert(insert_idx, (best, template_idx))
        return selected

    def _describe(
        self, alignments: list[tuple[Alignment, int]], words: WordSpans, text_idx: int
    ) -> list[dict]:
        text_start = words.text_starts[text_idx]
        first_word = words.bounds[text_idx]
        utf8_continuations = np.flatnonzero(
            words.data[text_start : words.text_starts[text_idx + 1]] >> 6 == 2
        )
        matches = []
        for alignment, template_idx in alignments:
            first = first_word + alignment.first
            last = first_word + alignment.last
            span = (
                np.array(
                    [words.starts[first], words.starts[last] + words.lengths[last]]
                )
                - text_start
            )
            coverage = alignment.matched.bit_count() / len(self._words[template_idx])
            values = (
                self._licenses[template_idx],
                coverage,
                *(span - utf8_continuations.searchsorted(span)),
            )
            matches.append(dict(zip(_MATCH_FIELDS, values)))
        return matches


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of the rightmost minimum in each sliding window."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Find the best local alignment (Smith-Waterman) within ``band`` words of a diagonal.

    On the diagonal, template word ``i`` aligns with document word ``diagonal + i``. An exact match
    there is the common case and has the highest possible score, so it skips the search.
    """
    size = len(template)
    if diagonal >= 0 and words[diagonal : diagonal + size] == template:
        return Alignment(_MATCH * size, 2**size - 1, diagonal, diagonal + size - 1)
    best = empty = Alignment()
    prev_row = {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(
            max(0, diagonal + i - band), min(len(words), diagonal + i + band + 1)
        ):
            diag_cell = prev_row.get(j - 1, empty)
            if words[j] == template_word:
                first = diag_cell.first if diag_cell.score else j
                row[j] = Alignment(
                    diag_cell.score + _MATCH, diag_cell.matched | 1 << i, first, j
                )
                best = row[j] if row[j].score > best.score else best
            else:
                predecessor = max(
                    diag_cell, prev_row.get(j, empty), row.get(j - 1, empty)
                )
                if predecessor.score > _PENALTY:
                    row[j] = Alignment(predecessor.score - _PENALTY, *predecessor[1:])
        prev_row = row
    return best


def _words(texts: pa.Array) -> WordSpans:
    return find_words(pc.ascii_lower(texts), drop_punctuation=True)
