"""Identify languages with a convolutional network over UTF-8 bytes.

Each fixed-length window of a text is classified independently, and the probabilities are averaged,
weighted by byte count. A mixed-language text is therefore assigned its dominant language.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, when

from longfolio.llm.batches import slice_by_bytes, text_bytes
from longfolio.llm.convnet import ConvNet, ConvSettings
from longfolio.llm.samples import SampleLimit, sample_texts
from longfolio.schema import make_unique_column_name
from longfolio.shipping import broadcast_with_code, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

DEFAULT_SAMPLE = SampleLimit(texts=4000, bytes=16 * 2**20)
DEFAULT_NETWORK = ConvSettings(
    widths=(2, 3, 4), filters=16, dimensions=8, window=128, steps=600, batch=64
)


class LanguageIdentifier:
    """A fitted network and its class labels, ``languages``."""

    def __init__(self, network: ConvNet, languages: list[str]):
        self.network, self.languages = network, languages

    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's ``language`` and its ``probability``; both are null for null text."""
        windows, offsets = _byte_windows(self.network, texts)
        byte_counts = np.count_nonzero(
            windows[:, : self.network.settings.window], axis=1
        ).clip(1)
        weighted_probs = (
            self.network.probabilities(self.network.peaks(windows)) * byte_counts
        )
        scores = np.add.reduceat(weighted_probs, offsets[:-1])
        null_mask = texts.is_null().to_numpy(zero_copy_only=False) | (
            not self.languages
        )
        class_ids = pa.array(scores.argmax(axis=1), mask=null_mask)
        probs = pa.array(scores.max(axis=1) / scores.sum(axis=1), mask=null_mask)
        languages = pa.array(self.languages, pa.string()).take(class_ids)
        return pa.StructArray.from_arrays(
            [languages, probs], ["language", "probability"]
        )


def fit_language_identifier(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_limit: SampleLimit = DEFAULT_SAMPLE,
    settings: ConvSettings = DEFAULT_NETWORK,
) -> LanguageIdentifier:
    """Fit the network on windows from a balanced sample of texts, capped by ``sample_limit``.

    Rows with a null language or no letters are ignored.
    """
    examples = labelled_docs.filter(_has_letter(text_col)).select(
        make_valid_utf8(text_col).alias("text"),
        col(lang_col).cast("string").alias("label"),
    )
    sample = sample_texts(examples.dropna(), sample_limit)
    languages = sorted(set(sample["label"].to_pylist()))
    embeddings = np.random.default_rng(settings.seed).normal(
        size=(257, settings.dimensions)
    )
    network = ConvNet(embeddings, max(1, len(languages)), settings)
    if len(languages) > 1:
        windows, offsets = _byte_windows(network, sample["text"].combine_chunks())
        labels = [languages.index(language) for language in sample["label"].to_pylist()]
        network.fit(
            windows, np.arange(len(windows) + 1), np.repeat(labels, np.diff(offsets))
        )
    return LanguageIdentifier(network, languages)


def with_language_predictions(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability as ``score``, overwriting columns with those names.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the
    model has no languages. Ties are broken by language sort order. Long texts are not truncated.
    All rows are preserved, including duplicates, and empty input produces an empty result.
    """
    broadcast_model = broadcast_with_code(model)

    @arrow_udf("language string, probability double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_model.value.identify_batch(texts[s])
                    for s in slice_by_bytes(texts)
                ]
            )

    prediction_col = make_unique_column_name(docs, "found")
    output_columns = {
        "lang_pred": coalesce(col(prediction_col)["language"], lit(UNDETERMINED)),
        "score": coalesce(col(prediction_col)["probability"], lit(0.0)),
    }
    text = when(_has_letter(text_col), col(text_col))
    predictions = docs.withColumn(prediction_col, identify.asNondeterministic()(text))
    return predictions.withColumns(output_columns).drop(prediction_col)


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _byte_windows(network: ConvNet, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return network.windows(data.astype(np.int16)[:, None] + 1, offsets)
