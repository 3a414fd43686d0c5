"""Test that corpus mixing meets its source targets overall and in every schedule prefix."""

import random
from collections import Counter, defaultdict

import pytest

from longfolio.llm.mixing import (
    CorpusMix,
    MixtureSettings,
    cycled_weights,
    named_weights,
)
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
    words,
)

MIXTURE = MixtureSettings(
    cycled_weights([5, 2, 1]), share=1.5, max_epochs=2, block_tokens=16
)
WEIGHTS = {"": 5, "Zed": 2, "hot": 1, "～": 5, "😀": 2, None: 1}


def make_corpus_rows():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 20_000,
        *(make_random_text(rng, rng.randint(1, 90)) for _ in range(400)),
    ]
    return [
        (n, text, "en", rng.choice([*WEIGHTS, "hot", "hot"]))
        for n, text in enumerate(texts)
    ]


ROWS = make_corpus_rows()


def compute_expected_targets(sizes):
    targets, uncapped_sources, budget = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        scale = (budget - sum(targets.values())) / sum(
            WEIGHTS[name] for name in uncapped_sources
        )
        capped_sources = {
            name for name in uncapped_sources if scale * WEIGHTS[name] > 2 * sizes[name]
        }
        if not capped_sources:
            return targets | {name: scale * WEIGHTS[name] for name in uncapped_sources}
        targets |= {name: 2.0 * sizes[name] for name in capped_sources}
        uncapped_sources -= capped_sources


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(with_colliding_columns(documents(spark, ROWS)), MIXTURE)


@pytest.fixture(scope="module")
def usage(mix):
    return sorted(mix.usage().collect())


def test_sources_meet_redistributed_targets(usage):
    sizes, sampled_tokens = Counter(), Counter()
    for (_, text, _, source), row in zip(ROWS, usage, strict=True):
        sizes[source] += len(words(text))
        sampled_tokens[source] += row.taken
        assert row.size == len(words(text)) and 0 <= row.taken <= 2 * row.size
    targets = compute_expected_targets(sizes)
    assert 0 < sum(targets[name] == 2 * sizes[name] for name in sizes) < len(sizes)
    for (*_, source), row in zip(ROWS, usage):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_tokens[source] - row.target) <= 0.5


def test_mix_is_independent_of_row_order_and_partitioning(spark, usage):
    assert (
        sorted(CorpusMix(documents(spark, ROWS[::-1], 7), MIXTURE).usage().collect())
        == usage
    )


def test_every_schedule_prefix_approximates_source_proportions(mix):
    slots = sorted(mix.schedule().select("slot", "source_no", "block").collect())
    assert [row.slot for row in slots] == list(range(len(slots))) and len(slots) > 3000
    totals = Counter(row.source_no for row in slots)
    seen = Counter()
    for slot, source, block in slots:
        assert (
            block == seen[source]
            and abs(block - slot * totals[source] / len(slots)) < 5
        )
        seen[source] += 1


def test_chunks_fill_single_source_blocks_contiguously(mix):
    blocks = defaultdict(list)
    for chunk in sorted(mix.pieces().collect()):
        assert chunk.offset == sum(previous.tokens for previous in blocks[chunk.slot])
        blocks[chunk.slot].append(chunk)
    assert all(
        len({ROWS[chunk.doc_id][3] for chunk in block}) == 1
        for block in blocks.values()
    )
    size_counts = Counter(
        sum(chunk.tokens for chunk in block) for block in blocks.values()
    )
    assert max(size_counts) == 16 and len(blocks) - size_counts[16] <= len(WEIGHTS)


def test_emits_full_documents_once_per_epoch(mix, usage):
    rows = mix.documents().collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert doc_counts == Counter(
        {row.doc_id: -(-row.taken // row.size) for row in usage if row.taken}
    )
    assert all(row.text == ROWS[row.doc_id][1] for row in rows)
    assert_colliding_columns_preserved(rows, "mix_slot")


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (None, "a b", None, "x"),
        *[(1, "c d", None, "x")] * 2,
        (2, "e f", None, "y"),
    ]
    mix = CorpusMix(
        documents(spark, rows),
        MixtureSettings(named_weights({"x": 1}), share=5, max_epochs=2),
    )
    expected = [(None, 12.0, 4), (1, 12.0, 4), (1, 12.0, 4), (2, 0.0, 0)]
    assert_same_rows(mix.usage().select("doc_id", "target", "taken"), expected)
    assert Counter(row.doc_id for row in mix.documents().collect()) == {None: 2, 1: 4}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    usage = CorpusMix(documents(spark, texts), MIXTURE).usage()
    assert_same_rows(
        usage, [(doc_id, 0, 0, 0.0, 0, None) for doc_id in range(len(texts))]
    )
