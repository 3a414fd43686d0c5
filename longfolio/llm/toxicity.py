"""Score toxicity with a convolutional network over hashed words, with per-language thresholds.

Max pooling is global, so a few abusive words have the same effect regardless of document length.
The score depends only on the text; the language is used only to select the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    sqrt,
    struct,
)

from longfolio.llm.batches import lengths_to_offsets, find_words, mix, slice_by_bytes
from longfolio.llm.columns import text_or_empty
from longfolio.llm.convnet import ConvNet, ConvSettings
from longfolio.llm.samples import SampleLimit, sample_texts
from longfolio.operators.joins import join_lookup
from longfolio.schema import make_unique_column_name
from longfolio.shipping import broadcast_with_code, register_module_by_value
from longfolio.workspace import materialize

register_module_by_value(__name__)

DEFAULT_THRESHOLD = 0.3
DEFAULT_SAMPLE = SampleLimit(texts=6000, bytes=24 * 2**20)
DEFAULT_NETWORK = ConvSettings(
    widths=(1, 2, 3),
    filters=8,
    dimensions=4,
    window=64,
    steps=400,
    batch=32,
    embedding_rate=0.002,
)

BUCKETS = 2**20

# Hash each word in full and by prefix, so unseen forms of a known stem share features with it.
_PREFIX_BYTES = (None, 4, 6)
_MAX_COUNTED_REPEATS = 4
_THRESHOLD_STEPS = 20


def with_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic"
) -> DataFrame:
    """Inner join documents to their non-null labels, replacing any existing ``label_col``.

    If an id has conflicting labels, the maximum is used.
    """
    unique_labels = (
        labels.groupBy(id_col).agg(F.max(label_col).alias(label_col)).dropna()
    )
    return join_lookup(
        docs.drop(label_col), materialize(unique_labels), id_col, "inner"
    )


def fit_toxicity(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample: SampleLimit = DEFAULT_SAMPLE,
    settings: ConvSettings = DEFAULT_NETWORK,
) -> ConvNet:
    """Fit the network on labelled texts up to the ``sample`` limit, class-balanced if possible.

    Any nonzero label is toxic, and unlabelled rows are ignored. If there are no labelled rows, or
    no toxic ones, the model classifies nothing as toxic.
    """
    text = make_valid_utf8(text_or_empty(text_col)).alias("text")
    examples = sample_texts(
        labelled_df.select(text, _is_toxic(label_col).alias("label")).dropna(), sample
    )
    # Always include the empty string as a negative example.
    texts = pa.chunked_array([*examples["text"].chunks, [""]], pa.string())
    labels = np.array([*examples["label"].to_pylist(), False], np.int64)
    return _fit_network(texts, labels, settings)


def toxicity_score(network: ConvNet, text: Column | str = "text") -> Column:
    """Return the toxicity score, from 0 to 1, of a text column. Nulls are scored as empty strings.

    The network is broadcast; it has ``BUCKETS`` embeddings regardless of corpus size.
    """
    network_bc = broadcast_with_code(network)

    def score_slice(texts: pa.Array) -> np.ndarray:
        windows, offsets = network_bc.value.windows(*_hashed_words(texts))
        pooled = np.maximum.reduceat(network_bc.value.peaks(windows), offsets[:-1])
        return network_bc.value.probabilities(pooled)[:, 1].astype(np.float64)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [score_slice(texts[chunk]) for chunk in slice_by_bytes(texts)]
                )
            )

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF in a filter on the score.
    return toxicity.asNondeterministic()(make_valid_utf8(text))


def calibrate_thresholds(
    scored_df: DataFrame,
    lang_col: str = "lang",
    label_col: str = "toxic",
    score_col: str = "score",
    default: float = DEFAULT_THRESHOLD,
    min_per_class: int = 20,
) -> DataFrame:
    """Return a ``threshold`` per ``lang`` with low classification error on all its labelled rows.

    Candidates are the multiples of 0.05 whose error count is within one standard error of the
    minimum. The one closest to ``default`` is chosen, for robustness to label noise. Null languages
    and languages with fewer than ``min_per_class`` rows in either class are omitted.
    """
    score_bin = floor(col(score_col) * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored_df.select(
            col(lang_col).alias("lang"), _is_toxic(label_col).alias("toxic"), score_bin
        )
        .dropna()
        .groupBy("lang", "toxic", "step")
        .count()
    )
    is_toxic = col("toxic")
    row_count = col("count")
    candidates = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(
                row_count * ((col("step") >= col("cut")) != is_toxic).cast("int")
            ).alias("errors"),
            least(
                *(F.sum(row_count * mask.cast("int")) for mask in (is_toxic, ~is_toxic))
            ).alias("fewer"),
        )
    )
    min_errors = F.min("errors").over(Window.partitionBy("lang"))
    distance_key = struct(F.abs(col("threshold") - default), "threshold")
    return materialize(
        candidates.withColumn("is_good", col("errors") <= min_errors + sqrt(min_errors))
        .filter(col("is_good") & (col("fewer") >= min_per_class))
        .groupBy("lang")
        .agg(min_by("threshold", distance_key).alias("threshold"))
    )


def apply_thresholds(
    scored_df: DataFrame,
    thresholds: DataFrame,
    lang_col: str = "lang",
    score_col: str = "score",
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the language's ``threshold`` (or ``default``) and ``rejected`` (score >= threshold).

    Existing columns with these two names are replaced. All rows and other columns are preserved.
    """
    join_key = make_unique_column_name(scored_df, "language")
    lookup_col = make_unique_column_name(scored_df, "found")
    keyed_df = scored_df.withColumn(join_key, col(lang_col))
    threshold = coalesce(lookup_col, lit(default))
    output_cols = {"threshold": threshold, "rejected": col(score_col) >= threshold}
    joined_df = join_lookup(
        keyed_df, thresholds.toDF(join_key, lookup_col), join_key, "left"
    )
    return joined_df.withColumns(output_cols).drop(join_key, lookup_col)


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimit = DEFAULT_SAMPLE,
    settings: ConvSettings = DEFAULT_NETWORK,
) -> DataFrame:
    """Fit and calibrate on ``labels``; add ``score``, ``threshold`` and ``rejected`` to ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``toxic``. Rows
    are scored independently, so null ids and duplicates are kept. Empty input gives empty output.
    """
    labelled_df = with_labels(docs.select("doc_id", "text", "lang"), labels)
    score = toxicity_score(fit_toxicity(labelled_df, sample=sample, settings=settings))
    thresholds = calibrate_thresholds(labelled_df.withColumn("score", score))
    return apply_thresholds(docs.withColumn("score", score), thresholds)


def _fit_network(
    texts: pa.ChunkedArray, labels: np.ndarray, settings: ConvSettings
) -> ConvNet:
    rng = np.random.default_rng(settings.seed)
    shape = (BUCKETS, settings.dimensions)
    network = ConvNet(rng.standard_normal(shape, np.float32) * 0.01, 2, settings)
    chunks = [
        network.windows(*_hashed_words(texts[s].combine_chunks()))
        for s in slice_by_bytes(texts)
    ]
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in chunks])
    )
    windows = np.concatenate([chunks.pop(0)[0] for _ in range(len(chunks))])
    buckets, lower_bounds = _log_odds_lower_bounds(
        windows[:, : settings.window], offsets, labels
    )
    network.embeddings[:, 0] = 0
    network.embeddings[buckets, 0] = lower_bounds
    network.fit(windows, offsets, labels)
    return network


def _is_toxic(label_col: str) -> Column:
    return col(label_col).cast("int") != 0


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash buckets (starting at 1) and the word offsets of the texts."""
    words = find_words(pc.utf8_lower(texts), drop_punctuation=True)
    hashes = [
        mix(words.hashes(size) + np.uint64(salt))
        for salt, size in enumerate(_PREFIX_BYTES)
    ]
    buckets = (np.stack(hashes, axis=1) & np.uint64(BUCKETS - 1)).astype(np.int32)
    return np.maximum(buckets, 1), words.bounds


def _log_odds_lower_bounds(
    windows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the buckets seen in toxic texts and lower confidence bounds on their log odds ratios.

    Used to initialize the embeddings. Max pooling propagates gradients only to the top activations
    among a text's thousands of words, so random initialization would rarely find the relevant ones.

    Abusive words are bursty, so repeats within a text count up to a cap. For each bucket, the toxic
    text with the most repeats counts only once, so a single text cannot make a word look toxic.
    """
    counts = np.zeros((2, BUCKETS), np.float32)
    max_repeats = np.ones(BUCKETS, np.float32)
    for start, end, label in zip(offsets, offsets[1:], labels):
        text_buckets, repeats = np.unique(windows[start:end], return_counts=True)
        repeats = np.minimum(repeats, _MAX_COUNTED_REPEATS)
        counts[label, text_buckets] += repeats
        max_repeats[text_buckets] = np.maximum(
            max_repeats[text_buckets], repeats * label
        )
    counts[1] -= max_repeats - 1
    buckets = 1 + np.flatnonzero(counts[1, 1:])
    present = counts[:, buckets] + 0.5
    absent = (
        _MAX_COUNTED_REPEATS * np.bincount(labels, minlength=2)[:, None] + 1 - present
    )
    log_odds = np.log(present / absent)
    std_error = np.sqrt((1 / present + 1 / absent).sum(axis=0))
    # Repeats within a text are not independent, so use three standard errors rather than two.
    return buckets, np.maximum(log_odds[1] - log_odds[0] - 3 * std_error, 0)
