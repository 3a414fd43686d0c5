"""Persist fitted models as Parquet so they can be trained once and applied to many corpora.

Each model directory contains a ``parts`` table with the weights in NumPy format and the settings as
JSON. No code is serialized, so loading a model never executes any. Language models also have a
``counts`` table, which grows with the corpus and is written and read on the executors.
"""

import io
import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from longfolio.llm.convnet import ConvNet, ConvSettings
from longfolio.llm.gru import GruSettings
from longfolio.llm.language_id import LanguageIdentifier
from longfolio.llm.lexicon import TokenCounts
from longfolio.llm.lm_scoring import LanguageModel, LmSettings
from longfolio.llm.samples import SampleLimit

Model = ConvNet | LanguageIdentifier | LanguageModel

_DESCRIPTION = "description"
_CONV_WEIGHTS = ("embeddings", "filters", "filter_bias", "output", "output_bias")


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a toxicity classifier, language identifier or language model to a new directory."""
    if isinstance(model, LanguageModel):
        model.counts.table.write.parquet(f"{path}/counts")
        metadata = {"kind": "recurrent", "settings": asdict(model.settings)}
        weights = {"weights": model.network.weights}
    else:
        network = model if isinstance(model, ConvNet) else model.network
        metadata = {"kind": "convolutional", "settings": asdict(network.settings)}
        if isinstance(model, LanguageIdentifier):
            metadata["languages"] = model.languages
        weights = {name: getattr(network, name) for name in _CONV_WEIGHTS}
    contents = [json.dumps(metadata).encode(), *map(_serialize_array, weights.values())]
    parts = pa.table({"name": [_DESCRIPTION, *weights], "content": contents})
    spark.createDataFrame(parts).write.parquet(f"{path}/parts")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved by :func:`save_model`. It produces the same scores as the original."""
    parts = dict(spark.read.parquet(f"{path}/parts").collect())
    metadata = json.loads(parts.pop(_DESCRIPTION))
    weights = {name: np.load(io.BytesIO(content)) for name, content in parts.items()}
    settings = metadata["settings"]
    if metadata["kind"] == "recurrent":
        settings["network"] = GruSettings(**settings["network"])
        settings["warm_start"] = SampleLimit(**settings["warm_start"])
        counts = TokenCounts(spark.read.parquet(f"{path}/counts"))
        model = LanguageModel.untrained(counts, LmSettings(**settings))
        model.network.weights = weights["weights"]
        return model
    settings["widths"] = tuple(settings["widths"])
    network = ConvNet(
        weights["embeddings"], len(weights["output_bias"]), ConvSettings(**settings)
    )
    for name in _CONV_WEIGHTS:
        setattr(network, name, weights[name])
    if "languages" in metadata:
        return LanguageIdentifier(network, metadata["languages"])
    return network


def _serialize_array(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
