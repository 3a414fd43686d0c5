"""Group documents by an exact Jaccard self-join on word shingles, in size-banded tiles.

Only sets of similar size can match, so sets are compared within size bands. Tiling a whole band
would take quadratic time, so it is split into cells of sets that share a blocking key; the keys
produce no false negatives. Cells are split into tiles of bounded size. Within a tile, popcounts of
hashed bitmap signatures give an upper bound on each overlap, and the few pairs that pass this
filter are intersected as sorted arrays.

Identical sets collapse into one node, so exact duplicates are never paired. Grouping does not
enumerate pairs: each tile emits only its connected components, and nodes already known to be
connected are not compared again.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from longfolio.llm.batches import mix, segment_sums, slice_by_bytes
from longfolio.llm.columns import document_key
from longfolio.llm.components import connected_components
from longfolio.llm.shingles import (
    BANDS,
    SimilaritySettings,
    band_keys,
    tile_components,
    shingle_sets,
    iter_similar_pairs,
)
from longfolio.llm.skew import with_group_aggregates
from longfolio.operators.joins import join_lookup
from longfolio.schema import make_unique_column_name
from longfolio.shipping import register_module_by_value
from longfolio.workspace import materialize

register_module_by_value(__name__)

DEFAULT_BLOCK_SETS = 256

# Caps a block at about 16 MB, so blocks of long texts hold fewer sets.
_BLOCK_SHINGLES = 2**21
_CELL_KEY = ["band", "anchor"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]

# Bit flags for nodes in large cells. Two nodes that share a flag need not be compared.
_IN_LARGEST, _NEVER_SMALLER, _KINDS = 1, 2, 4


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus. Documents with equal sets use their smallest id as ``set_id``.

    ``members`` holds each row's id, ``n_shingles``, ``set_id`` and ``n_links``, the number of other
    rows it matches. ``pairs`` holds ``set_id``, the larger ``other_id``, ``overlap`` and
    ``jaccard`` for each matching pair of distinct sets.
    """

    members: DataFrame
    pairs: DataFrame


def similar_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are split on ASCII whitespace and ASCII lower-cased. A text shorter than the shingle size
    forms a single shingle, and long texts are not truncated. Null or blank texts have no shingles
    and never match. Duplicate rows are preserved, null ids are skipped when taking the minimum,
    other columns are ignored, and empty input produces an empty result. ``block_sets``, the number
    of sets per tile side, affects only the query plan.
    """
    members = _members(docs, similarity, id_col, text_col, block_sets)
    labelled = with_group_aggregates(
        members, "group", {"component_id": F.min("document.id")}
    )
    return labelled.select(
        col("document.id").alias(id_col), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls first) from each near-duplicate group.

    Texts without words never match and are kept. Rows with the same id and text are deduplicated.
    """
    members = _members(docs, similarity, id_col, text_col, block_sets)
    labelled = with_group_aggregates(members, "group", {"winner": F.min("document")})
    key_col = make_unique_column_name(docs, "key")
    is_canonical = col("document") == col("winner")
    key_counts = labelled.groupBy(
        col("document").alias(key_col), is_canonical.alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    unique_docs = join_lookup(
        keyed_docs, duplicate_keys.select(key_col), key_col, "left_anti"
    )
    repeated_docs = join_lookup(
        keyed_docs, duplicate_keys.filter("stays").select(key_col), key_col, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col])).drop(key_col)


def similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> SimilarPairs:
    """Return every matching pair with its similarity, and the match count for each row.

    Edge cases are handled as in :func:`similar_groups`. Duplicate rows match each other, and a set
    with only null ids gets a null ``set_id``, which sorts first. Exact duplicates add no pairs, but
    the pair count can grow quadratically with the number of distinct near-duplicates. Use
    :func:`similar_groups` if only the groups are needed.
    """
    rows, cells, texts = _find_candidates(
        docs, similarity, id_col, text_col, block_sets
    )
    nodes = cells.select(
        *_CELL_KEY, explode(array("anchor", "node")).alias("node")
    ).distinct()
    singletons = nodes.withColumns({"label": col("node"), "in_largest": lit(False)})
    tiles = _open_tiles(
        _prune_and_classify_nodes(singletons, texts, similarity), block_sets
    )
    overlaps = materialize(_compute_overlaps(tiles, texts, similarity).distinct())

    set_summary = struct(F.min("document.id").alias("id"), count("*").alias("copies"))
    sets = materialize(rows.groupBy("node").agg(set_summary.alias("own")))
    edges = materialize(
        overlaps.join(sets, "node").join(sets.toDF("other", "partner"), "other")
    )
    pairs = edges.select(
        least("own", "partner")["id"].alias("set_id"),
        greatest("own", "partner")["id"].alias("other_id"),
        "overlap",
        (col("overlap") / col("union")).alias("jaccard"),
    )
    endpoints = edges.select("node", "partner.copies").union(
        edges.select("other", "own.copies")
    )
    degrees = sets.join(
        endpoints.groupBy("node").agg(F.sum("copies").alias("linked")), "node", "left"
    )
    n_links = (col("own.copies") - 1 + zeroifnull("linked")).alias("n_links")
    link_counts = materialize(
        degrees.select("node", col("own.id").alias("set_id"), n_links)
    )
    columns = col("document.id").alias(id_col), "n_shingles", "set_id", "n_links"
    return SimilarPairs(
        join_lookup(rows, link_counts, "node", "inner").select(*columns), pairs
    )


def _members(
    docs: DataFrame,
    similarity: SimilaritySettings,
    id_col: str,
    text_col: str,
    block_sets: int,
) -> DataFrame:
    """Return ``document``, ``n_shingles`` and a numeric ``group`` id for each row."""
    rows, cells, candidates = _find_candidates(
        docs, similarity, id_col, text_col, block_sets
    )
    roots = connected_components(
        _compute_edges(_diagonal_tiles(cells), candidates, similarity)
    )
    unresolved = materialize(_find_unresolved_cells(cells, roots))
    if not unresolved.isEmpty():
        texts = materialize(
            join_lookup(candidates, unresolved.select("node"), "node", "left_semi")
        )
        tiles = _open_tiles(
            _prune_and_classify_nodes(unresolved, texts, similarity), block_sets
        )
        roots = connected_components(
            roots.union(_compute_edges(tiles, texts, similarity))
        )

    group = coalesce("root", "node").alias("group")
    return materialize(
        rows.join(roots, "node", "left").select("document", "n_shingles", group)
    )


def _find_candidates(
    docs: DataFrame,
    similarity: SimilaritySettings,
    id_col: str,
    text_col: str,
    block_sets: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their ``node``, the cells of candidate nodes, and those nodes' texts."""
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), col(text_col).alias("text")
    )
    sets = materialize(
        _summarize_shingle_sets(texts, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    digests = sets.select("digest", "row", "document", "n_shingles")
    has_words = col("n_shingles") > 0
    rows = with_group_aggregates(materialize(digests), "digest", {"node": F.min("row")})
    node = when(has_words, col("node")).otherwise(col("row"))
    rows = materialize(rows.withColumn("node", node).drop("digest"))
    nodes = rows.filter(col("node") == col("row")).select(
        "node", "document", "n_shingles"
    )

    cells = _assign_cells(sets, nodes, block_sets)
    return rows, cells, _get_candidate_texts(cells, nodes, texts)


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replace ``text`` with its shingle count, a 128-bit set ``digest`` and blocking ``keys``."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, offsets in _iter_shingled_slices(batches, similarity):
            sums = np.stack(
                [segment_sums(h, offsets) for h in (hashes, mix(hashes))], axis=1
            )
            columns = {
                "document": rows["document"],
                "n_shingles": np.diff(offsets),
                "digest": [pair.tobytes().hex() for pair in sums],
                "keys": band_keys(hashes, offsets, similarity),
            }
            yield pa.record_batch(columns)

    document_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {document_type}, n_shingles bigint, digest string, keys array<bigint>"
    return texts.mapInArrow(summarize, schema)


def _assign_cells(sets: DataFrame, nodes: DataFrame, block_sets: int) -> DataFrame:
    """Return ``band``, ``anchor``, ``node`` and the cell's number of ``blocks``.

    A blocking key's anchor is the smallest node with that key. Sets that share a key share its
    anchor, so near-duplicates with hundreds of keys in common have only a few anchors. An anchor
    gets no row in its own cell.
    """
    keys = sets.select(explode("keys").alias("key"), col("row").alias("node"))
    anchored = with_group_aggregates(keys, "key", {"anchor": F.min("node")})
    members = materialize(
        anchored.filter(col("node") != col("anchor"))
        .select(pmod("key", lit(BANDS)).cast("int").alias("band"), "anchor", "node")
        .distinct()
        .join(nodes, "node", "left_semi")
    )
    block_counts = members.groupBy(_CELL_KEY).agg(
        _num_blocks(count("*"), block_sets).alias("blocks")
    )
    return materialize(members.join(materialize(block_counts), _CELL_KEY))


def _get_candidate_texts(
    cells: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``text`` for nodes that belong to a cell (most do not).

    Texts are shuffled instead of shingle sets, which are twice as large and cheap to recompute.
    """
    candidate_ids = cells.select(
        explode(array("anchor", "node")).alias("node")
    ).distinct()
    candidate_nodes = materialize(nodes.join(candidate_ids, "node", "left_semi"))
    candidate_texts = join_lookup(texts, candidate_nodes, "document", "inner")
    return materialize(candidate_texts.drop("document").dropDuplicates(["node"]))


def _diagonal_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block, including the cell's anchor. Most cells have a single block."""
    blocks = cells.select(
        *_CELL_KEY, _block_id("node", col("blocks")).alias("block"), "node"
    )
    anchors = blocks.withColumn("node", col("anchor")).distinct()
    block = col("block")
    return blocks.union(anchors).withColumns(
        {"low": block, "high": block, "label": col("node")}
    )


def _find_unresolved_cells(cells: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of multi-block cells that span several components after the diagonal pass.

    ``label`` is the node's component, and ``in_largest`` marks the cell's largest component.
    """
    large_cells = cells.filter(col("blocks") > 1).join(roots, "node", "left")
    labelled = materialize(
        large_cells.select(*_CELL_KEY, "node", coalesce("root", "node").alias("label"))
    )
    largest = F.max(struct("count", "label"))["label"].alias("largest")
    counts = labelled.groupBy(*_CELL_KEY, "label").count()
    unresolved = (
        counts.groupBy(_CELL_KEY)
        .agg(largest, count("*").alias("labels"))
        .filter("labels > 1")
    )
    in_largest = (col("label") == col("largest")).alias("in_largest")
    return labelled.join(materialize(unresolved), _CELL_KEY).select(
        *labelled.columns, in_largest
    )


def _prune_and_classify_nodes(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop nodes that cannot match within their cell, and assign a ``kind`` bitmask to the rest.

    Templated texts can fill a cell without being similar enough to match. The number of shingles a
    set shares with any other set is an upper bound on its overlap, which prunes most of them before
    pairing. The smaller set of a matching pair must lie in the band, and would also meet the
    threshold if the other set were the same size.
    """
    node_stats = materialize(
        unresolved.join(_count_shared_shingles(texts, similarity), "node")
    )
    size = col("n_shingles")
    shared = col("shared")
    may_be_smaller = similarity.holds(shared, 2 * size) & (size < F.pow(2.0, "band"))
    min_sizes = (
        node_stats.filter(may_be_smaller)
        .groupBy(_CELL_KEY)
        .agg(F.min(size).alias("least"))
    )
    in_largest = when(col("in_largest"), _IN_LARGEST).otherwise(0)
    kind = in_largest + when(may_be_smaller, 0).otherwise(_NEVER_SMALLER)
    candidates = node_stats.join(materialize(min_sizes), _CELL_KEY).filter(
        (size >= col("least"))
        & similarity.holds(shared, size + greatest("least", shared))
    )
    return materialize(
        candidates.select(*_CELL_KEY, "node", "label", kind.alias("kind"))
    )


def _count_shared_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Count how many of each node's ``n_shingles`` are ``shared`` with at least one other node."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, offsets in _iter_shingled_slices(batches, similarity):
            unique = np.unique_all(hashes.view(np.int64))
            nodes = rows["node"].take(offsets.searchsorted(unique.indices, "right") - 1)
            yield pa.record_batch(
                {"shingle": unique.values, "sets": unique.counts, "node": nodes}
            )

    unshared_counts = (
        texts.mapInArrow(count_shingles, "shingle bigint, sets bigint, node bigint")
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"), F.min("node").alias("node"))
        .filter(col("sets") == 1)
        .groupBy("node")
        .count()
    )
    shared = (col("n_shingles") - zeroifnull("count")).alias("shared")
    return texts.join(unshared_counts, "node", "left").select(
        "node", "n_shingles", shared
    )


def _open_tiles(nodes: DataFrame, block_sets: int) -> DataFrame:
    """Split cells into blocks by ``kind``, and build a tile per block pair with no shared flag."""
    kind = col("kind")
    blocks_per_kind = col("per_kind")
    counts = array(
        *(_num_blocks(count_if(kind == k), block_sets) for k in range(_KINDS))
    )
    block_counts = materialize(nodes.groupBy(_CELL_KEY).agg(counts.alias("per_kind")))

    def is_partner(block: Column) -> Column:
        exists = floor(block / _KINDS) < blocks_per_kind[block % _KINDS]
        return exists & (kind.bitwiseAND(block % _KINDS) == 0)

    node_block = _block_id("node", blocks_per_kind[kind]) * _KINDS + kind
    partners = F.filter(
        sequence(lit(0), array_max(blocks_per_kind) * _KINDS - 1), is_partner
    )
    return (
        nodes.join(block_counts, _CELL_KEY)
        .select(
            *_CELL_KEY,
            "node",
            "label",
            node_block.alias("block"),
            explode(partners).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _compute_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare sets per tile and emit edges from each ``label`` to the smallest in its component."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, labels, n_low in _iter_tiles(batches, similarity):
            roots = tile_components(sets, labels, n_low, similarity)
            if (changed := roots != labels).any():
                yield pa.record_batch({"node": labels[changed], "root": roots[changed]})

    return _join_tile_texts(tiles, texts).mapInArrow(
        emit_edges, "node bigint, root bigint"
    )


def _compute_overlaps(
    tiles: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return matching pairs per tile: ``node``, the larger ``other``, ``overlap`` and ``union``."""
    columns = ["node", "other", "overlap", "union"]

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, labels, n_low in _iter_tiles(batches, similarity):
            pairs = [
                (
                    *sorted((labels[a], labels[b])),
                    overlap,
                    len(sets[a]) + len(sets[b]) - overlap,
                )
                for a, b, overlap in iter_similar_pairs(sets, labels, n_low, similarity)
            ]
            if pairs:
                yield pa.record_batch(list(np.array(pairs, np.int64).T), columns)

    return _join_tile_texts(tiles, texts).mapInArrow(
        emit_pairs, ", ".join(f"{c} bigint" for c in columns)
    )


def _join_tile_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to tiles and repartition by tile, sorting each tile's lower block first."""
    tile_texts = tiles.join(texts, "node").select(*_TILE_KEY, "block", "label", "text")
    return tile_texts.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "label"
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[tuple]:
    """Yield each tile's shingle sets, their labels and the number of sets in its lower block."""
    members = (
        row | {"set": hashes[start:end]}
        for rows, hashes, offsets in _iter_shingled_slices(batches, similarity)
        for row, start, end in zip(rows.to_pylist(), offsets, offsets[1:])
    )
    for _, tile in groupby(members, itemgetter(*_TILE_KEY)):
        tile = list(tile)
        labels = np.array([row["label"] for row in tile], np.int64)
        yield [row["set"] for row in tile], labels, sum(
            row["block"] == row["low"] for row in tile
        )


def _iter_shingled_slices(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[tuple]:
    """Yield each batch slice's rows (without ``text``), shingle hashes and per-row offsets."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            sets = shingle_sets(batch["text"][row_slice], similarity.words)
            yield batch[row_slice].drop_columns("text"), *sets


def _num_blocks(sets: Column, block_sets: int) -> Column:
    sets_per_block = least(lit(block_sets), ceil(_BLOCK_SHINGLES / F.pow(2.0, "band")))
    return ceil(sets / sets_per_block).cast("int")


def _block_id(node: str, n_blocks: Column) -> Column:
    return pmod(xxhash64(node), n_blocks).cast("int")
