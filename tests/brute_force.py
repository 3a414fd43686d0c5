"""Brute-force Python reference implementations used to verify the Spark jobs."""

import functools
import itertools
import re
import statistics
import unicodedata
from fractions import Fraction

import regex

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LED_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)


def make_led_counter(merges):
    """Return a BPE token counter that merges the best-ranked pair, one at a time."""
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    @functools.cache
    def count_bpe_tokens(pretoken):
        symbols = [bytes([byte]) for byte in pretoken.encode()]
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(itertools.pairwise(symbols))
            if pair in ranks
        ]:
            _, index = min(candidates)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return len(symbols)

    return lambda text: 2 + sum(map(count_bpe_tokens, LED_PATTERN.findall(text)))


def make_px_counter(pieces):
    """Return a unigram token counter that tries every segmentation, using exact scores."""
    scores = {piece: Fraction(score) for piece, score in pieces}

    @functools.cache
    def find_best_segmentation(span):
        if not span:
            return 0, 0
        candidates = (
            (scores[span[:end]], find_best_segmentation(span[end:]))
            for end in range(1, len(span) + 1)
            if span[:end] in scores
        )
        return min(
            (cost - score, n_tokens + 1) for score, (cost, n_tokens) in candidates
        )

    @functools.cache
    def count_word_tokens(word):
        runs = itertools.groupby("▁" + word, scores.__contains__)
        return sum(
            find_best_segmentation("".join(run))[1] if in_vocab else 1
            for in_vocab, run in runs
        )

    def count_tokens(text):
        pretokens = re.findall(
            f"[^{WHITE_SPACE}]+", unicodedata.normalize("NFKC", text)
        )
        return 1 + sum(map(count_word_tokens, pretokens))

    return count_tokens


def joined(sentences):
    return " ".join(sentence for sentence in sentences or [] if sentence is not None)


def untagged(sentences):
    return "".join(re.split("<S>|</S>", joined(sentences)))


def replace_punctuation(heading):
    return heading and "".join(" " if c in '.,;:!?*&()[]{}|"' else c for c in heading)


def replace_punctuation_in_headings(headings):
    return headings and [replace_punctuation(heading) for heading in headings]


def words(heading):
    return (heading or "").lower().split()


def heading_class(heading, keywords):
    return next(
        (keywords[word] for word in reversed(words(heading)) if word in keywords), None
    )


def recognised(headings, keywords):
    return any(heading_class(heading, keywords) for heading in headings or [])


def iter_sections(paper, keywords):
    """Yield the position, sentences and heading class of each non-null section."""
    pairs = itertools.zip_longest(paper["sections"] or [], paper["section_names"] or [])
    for position, (sentences, heading) in enumerate(pairs, start=1):
        if sentences is not None:
            yield position, sentences, heading_class(
                replace_punctuation(heading), keywords
            )


def fits_budget(paper, budget):
    return all(
        paper[c] is not None and paper[c] <= budget for c in ("led_tokens", "px_tokens")
    )


def id_sort_key(paper):
    return (
        paper["article_id"] is None,
        (paper["article_id"] or "").encode(),
        paper["line_id"],
    )


def longest(papers, k):
    ordered = sorted(
        papers, key=lambda p: (-p["led_tokens"], -p["px_tokens"], id_sort_key(p))
    )
    return [
        {**paper, "length_rank": rank}
        for rank, paper in enumerate(ordered[:k], start=1)
    ]


def selection(papers, keywords, budget=16_384, k=5_000):
    eligible = (
        p
        for p in papers
        if fits_budget(p, budget) and recognised(p["section_names"], keywords)
    )
    return longest(eligible, k)


def figures(values):
    """Return the mean, median, minimum and maximum."""
    if not values:
        return None, None, None, None
    return (
        sum(values) / len(values),
        float(statistics.median(values)),
        min(values),
        max(values),
    )


def get_latest_revisions(revisions):
    ordered = sorted(revisions, key=lambda r: (r["revised_at"], r["revision_id"]))
    return {r["article_id"]: r for r in ordered if r["article_id"] is not None}


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return groups
