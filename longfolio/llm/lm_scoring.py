"""Score documents with a recurrent language model trained on the full corpus.

Token probabilities are class-factored: the network predicts the class and, for frequent-word
classes, the word within it. In the other classes, word probabilities come from exact corpus counts.
A size-limited lexicon is broadcast to tasks; counts for rarer words are looked up with a join.

Training is data-parallel. From a shared warm start, each task runs truncated backpropagation on its
partition, and Spark averages the parameters, weighted by token count (McDonald et al. 2010).
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from longfolio.llm.batches import segment_sums
from longfolio.llm.columns import text_or_empty
from longfolio.llm.gru import Gru, GruSettings
from longfolio.llm.lexicon import Lexicon, TokenCounts
from longfolio.llm.optimizer import Adam
from longfolio.llm.samples import SampleLimit, sample_texts
from longfolio.shipping import broadcast_with_code, register_module_by_value
from longfolio.workspace import materialize

register_module_by_value(__name__)

BASE_SMOOTHING = 0.1

_WARM_START_BATCH_SIZE = 64
_WARM_START_LEARNING_RATES = (0.01, 0.005)


@dataclass(frozen=True)
class LmSettings:
    """Model settings. ``lexicon_words`` caps the broadcast size, ``warm_start`` the sample size."""

    network: GruSettings = GruSettings()
    shortlist: int = 1024
    lexicon_words: int = 2**18
    warm_start: SampleLimit = SampleLimit(texts=2000, bytes=4 * 2**20)
    epochs: int = 1
    rate: float = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """The training token counts, their lexicon and the network that predicts its symbols."""

    counts: TokenCounts
    lexicon: Lexicon
    network: Gru
    settings: LmSettings

    @classmethod
    def untrained(cls, counts: TokenCounts, settings: LmSettings) -> "LanguageModel":
        """Build the lexicon and initialize a network near the unigram distribution of ``counts``."""
        lexicon = counts.lexicon(settings.lexicon_words, settings.shortlist)
        network = Gru(lexicon.class_bounds, lexicon.symbol_counts, settings.network)
        return cls(counts, lexicon, network, settings)


def fit_language_model(
    docs: DataFrame, text_col: str = "text", settings: LmSettings = LmSettings()
) -> LanguageModel:
    """Count the tokens in ``docs`` and train on all of them for ``settings.epochs`` epochs."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    model = LanguageModel.untrained(TokenCounts.of_texts(texts), settings)
    lexicon, network = model.lexicon, model.network
    sample = sample_texts(texts.withColumn("label", lit(0)), settings.warm_start)
    if len(sample):
        symbols = lexicon.symbols_of(sample["text"].combine_chunks())
        optimizer = Adam(network.weights)
        for learning_rate in _WARM_START_LEARNING_RATES:
            network.learn(symbols, optimizer, learning_rate, _WARM_START_BATCH_SIZE)
    for _ in range(settings.epochs if model.counts.tokens else 0):
        network.weights = _train_averaged_epoch(texts, lexicon, network, settings.rate)
    return model


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``train_tokens`` and two scores for each row.

    ``score`` is the model's log10 probability of all words plus the end token; ``base_score`` is the
    same under a unigram model with additive smoothing of 0.1. Unknown words belong to the rare
    class. Their total probability is that of the words seen once, split evenly on the assumption
    that there are as many unknown words as known ones.

    Null texts are treated as empty, and long texts are not truncated. Each row is scored
    independently, including null ids and duplicates. Other columns are ignored, and empty input
    gives empty output. A model fit on no data treats all tokens as unknown but gives finite scores.
    """
    counts = model.counts
    base_total = counts.tokens + BASE_SMOOTHING * (counts.distinct + 1)
    unknown_count = counts.seen_once + 1
    rare_total = counts.tokens - int(model.lexicon.counts.sum()) + unknown_count

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    partial_scores = _compute_partial_scores(
        texts, model.lexicon, model.network, base_total
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    count = col("count").cast("double")
    base_prob = (coalesce(count, lit(0.0)) + BASE_SMOOTHING) / base_total
    within_class_prob = (
        coalesce(count, lit(unknown_count / (counts.distinct + 1))) / rare_total
    )
    rare_scores = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(counts.table, "word", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(log10(base_prob)).alias("rare_base"),
            F.sum(log10(within_class_prob)).alias("rare_score"),
        )
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(counts.tokens).cast("bigint").alias("train_tokens"),
        (col("base") + zeroifnull("rare_base")).alias("base_score"),
        (col("score") + zeroifnull("rare_score")).alias("score"),
    )


def _train_averaged_epoch(
    texts: DataFrame, lexicon: Lexicon, network: Gru, learning_rate: float
) -> np.ndarray:
    """Train one network replica per partition and return their token-weighted mean weights."""
    broadcast_model = broadcast_with_code((lexicon, network))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_model.value[0]
        replica = copy.deepcopy(broadcast_model.value[1])
        optimizer, num_tokens = Adam(replica.weights), 0
        for batch in batches:
            symbols = vocab.symbols_of(batch["text"])
            replica.learn(symbols, optimizer, learning_rate, replica.settings.lanes)
            num_tokens += len(symbols)
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [float(num_tokens)], "weights": [replica.weights]}
            )

    mean_weights = (
        texts.mapInArrow(train_partition, "tokens double, weights array<float>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("weight"))
    )
    return (
        mean_weights.toArrow().sort_by("place")["weight"].to_numpy().astype(np.float32)
    )


def _compute_partial_scores(
    texts: DataFrame, lexicon: Lexicon, network: Gru, base_total: float
) -> DataFrame:
    """Compute the score terms that need no join (including the rare class) and list rare words."""
    broadcast_model = broadcast_with_code((lexicon, network))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, gru = broadcast_model.value
        base_log_probs = np.append(
            np.log10((vocab.counts[:-1] + BASE_SMOOTHING) / base_total), 0
        )
        terms = np.sign(vocab.counts), base_log_probs, np.log10(vocab.shares)
        for batch in batches:
            entries, bounds, rare_words = vocab.look_up(batch["text"])
            known_counts, base_scores, entry_scores = (
                segment_sums(term[entries], bounds) for term in terms
            )
            symbol_scores = gru.log_likelihoods(
                vocab.symbols[entries], bounds
            ) / math.log(10)
            columns = {
                "id": batch["id"],
                "n_tokens": np.diff(bounds),
                "known": known_counts,
                "base": base_scores,
                "score": symbol_scores + entry_scores,
                "rare_words": rare_words,
            }
            yield pa.record_batch(columns)

    score_fields = "n_tokens bigint, known bigint, base double, score double"
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        score_partition, f"id {id_type}, {score_fields}, rare_words array<bigint>"
    )
