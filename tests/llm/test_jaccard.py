"""Test the tiled Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from longfolio.llm import jaccard
from longfolio.llm.components import connected_components
from longfolio.llm.jaccard import drop_near_duplicates, similar_groups, similar_pairs
from longfolio.llm.shingles import (
    SimilaritySettings,
    band_keys,
    bitmap_signatures,
    shingle_sets,
)
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    ascii_lower,
    make_random_text,
    with_colliding_columns,
    words,
)


def shingles(text, n):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1)) if tokens
    }


def find_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= similarity.percent * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(texts, similarity):
    component_ids = np.arange(len(texts))
    for edge in find_similar_pairs(texts, similarity):
        min_id, max_id = sorted(component_ids[list(edge)])
        component_ids[component_ids == max_id] = min_id
    sizes = (len(shingles(text, similarity.words)) for text in texts)
    return list(zip(range(len(texts)), sizes, component_ids.tolist()))


def make_near_duplicates(seed, lengths=(2, 4, 9, 17, 33, 62, 66, 130, 260), members=25):
    """Generate lightly edited variants of a few texts, with many pairs near the threshold."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        variants = [make_random_text(rng, length).split()]
        for _ in range(members):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                start = rng.randrange(len(variant) + 1)
                variant[start : start + rng.randint(0, 2)] = make_random_text(
                    rng, rng.randint(0, 2)
                ).split()
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (SimilaritySettings(3, 90), 256),
        (SimilaritySettings(), 3),
        (SimilaritySettings(1, 60), 2),
    ],
)
def test_clusters_match_brute_force(spark, similarity, block_sets):
    texts = [
        *make_near_duplicates(block_sets),
        *EDGE_CASE_TEXTS * 2,
        "one two",
        "école école İstanbul straße",
    ]
    docs_df = with_colliding_columns(documents(spark, texts))
    clusters_df = similar_groups(docs_df, similarity, block_sets=block_sets)
    assert_same_rows(clusters_df, brute_force_clusters(texts, similarity))


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilaritySettings(3, 90), 64), (SimilaritySettings(), 3)],
)
def test_pairs_and_degrees_match_brute_force(spark, similarity, block_sets):
    texts = [*make_near_duplicates(block_sets), *EDGE_CASE_TEXTS * 2]
    sets = [shingles(text, similarity.words) for text in texts]
    edges = find_similar_pairs(texts, similarity)
    canonical_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    degrees = Counter(node for edge in edges for node in edge)
    result = similar_pairs(
        with_colliding_columns(documents(spark, texts)),
        similarity,
        block_sets=block_sets,
    )
    assert_same_rows(
        result.members,
        [(n, len(s), canonical_ids[n], degrees[n]) for n, s in enumerate(sets)],
    )
    canonical_pairs = [
        (i, j, len(sets[i] & sets[j]))
        for i, j in edges
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    assert 0 < len(canonical_pairs) < len(edges)
    assert_same_rows(
        result.pairs,
        [(i, j, n, n / len(sets[i] | sets[j])) for i, j, n in canonical_pairs],
    )


def test_similarity_join_includes_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d e"), (7, "a b c d e"), (8, None), (8, None)]
    result = similar_pairs(documents(spark, rows), SimilaritySettings(1, 80))
    assert_same_rows(
        result.members, [(None, 4, None, 2), *[(7, 5, 7, 2), (8, 0, 8, 0)] * 2]
    )
    assert_same_rows(result.pairs, [(None, 7, 4, 0.8)])


@pytest.mark.parametrize("percent", [10, 50, 80, 90, 100])
def test_similar_sets_always_share_a_band_key(percent):
    texts = make_near_duplicates(percent)
    similarity = SimilaritySettings(2, percent)
    keys = band_keys(*shingle_sets(pa.array(texts), 2), similarity).to_pylist()
    edges = find_similar_pairs(texts, similarity)
    assert edges and all(set(keys[i]) & set(keys[j]) for i, j in edges)


def test_boilerplate_line_does_not_cause_band_key_collisions():
    rng = random.Random(10)
    texts = [
        f"the very same line in each text {make_random_text(rng, 200)}"
        for _ in range(500)
    ]
    keys = (
        band_keys(*shingle_sets(pa.array(texts), 3), SimilaritySettings(3, 90))
        .flatten()
        .to_numpy()
    )
    assert len(np.unique(keys)) == len(keys)


def test_templated_texts_have_bounded_tile_replication(spark, monkeypatch):
    rng = random.Random(18)
    template = make_random_text(rng, 200)
    texts = [f"{template} {make_random_text(rng, 30 + n % 20)}" for n in range(300)] + [
        template
    ]
    captured_tiles = []
    open_tiles = jaccard._open_tiles
    monkeypatch.setattr(
        jaccard,
        "_open_tiles",
        lambda *args: captured_tiles.append(open_tiles(*args)) or captured_tiles[0],
    )
    clusters_df = similar_groups(documents(spark, texts), block_sets=10)
    assert_same_rows(clusters_df, brute_force_clusters(texts, SimilaritySettings()))
    assignments_df = captured_tiles[0].select("band", "anchor", "node")
    assert assignments_df.count() < 1.5 * assignments_df.distinct().count()


def test_hamming_distance_is_a_close_lower_bound_on_symmetric_difference():
    hashes, bounds = shingle_sets(pa.array(make_near_duplicates(11, [120, 120])), 3)
    sets = np.split(hashes, bounds[1:-1])
    for (a, a_bits), (b, b_bits) in combinations(
        zip(sets, bitmap_signatures(sets, 512)), 2
    ):
        difference = len(np.setxor1d(a, b))
        assert (
            difference / 2 - 2 <= np.bitwise_count(a_bits ^ b_bits).sum() <= difference
        )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_text = "a b c d e f g h i j"
    rng = random.Random(12)
    tokens = [f"w{rng.random()}" for _ in range(40_000)]
    texts = [
        short_text,
        short_text[:-2],
        f"{short_text[:-4]} y z",
        *map(" ".join, (tokens, tokens[100:], tokens[:30_000])),
    ]
    result = similar_groups(
        documents(spark, texts), SimilaritySettings(1, 90)
    ).collect()
    assert [row.component_id for row in sorted(result)] == [0, 0, 2, 3, 3, 5]


def test_dedup_keeps_one_full_row_per_cluster(spark):
    text, other_text = (make_random_text(random.Random(seed), 100) for seed in (13, 14))
    rows = [
        (7, text),
        (7, text),
        (8, f"{text} more"),
        (8, other_text),
        (None, other_text.upper()),
        (1, None),
    ]
    deduped_rows = drop_near_duplicates(
        with_colliding_columns(documents(spark, [*rows, (2, "")]))
    ).collect()
    expected = [(7, text), (None, other_text.upper()), (1, None), (2, "")]
    assert_same_rows([(row.doc_id, row.text) for row in deduped_rows], expected)
    assert_colliding_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(documents(spark, [])).collect() == []
    assert [df.collect() for df in similar_pairs(documents(spark, []))] == [[], []]


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(15).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (7, 7),
        (70, 70),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 600), 999)
    ]
    assert_same_rows(components_df, expected)
