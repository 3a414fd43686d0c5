"""Predict a section's class from its text, for sections whose heading has no keyword."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    lower,
    md5,
    pmod,
    split,
    struct,
    transform,
    unhex,
    when,
)

from longfolio.functions.text import join_sentences
from longfolio.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from longfolio.workspace import materialize

# Feature hashing keeps the model at 1 MB per class regardless of corpus size.
BUCKETS = 2**18

# Extra bucket, emitted once per section, that counts the sections in each class (the class prior).
_SECTION_COUNT_BUCKET = BUCKETS

# Pseudocount per word, distributed across classes in proportion to their size, so that rare words
# carry little weight.
_SMOOTHING = 8.0

_SCHEMA = "section_class string, bucket int, n bigint"


def _feature_buckets(sentences: Column | str) -> Column:
    """Return the distinct hash buckets of a section's words, then the section count bucket."""
    words = split(lower(join_sentences(sentences)), " ")
    buckets = transform(words, lambda word: pmod(F.hash(word), lit(BUCKETS)))
    return concat(array_distinct(buckets), array(lit(_SECTION_COUNT_BUCKET)))


class SectionClassifier:
    """Naive Bayes classifier over hashed word presence features.

    The model is a table of section counts per class and word bucket. Grouping by both distributes
    training evenly; MLlib's ``NaiveBayes`` would send a dense vector from every input split to one
    task per class.
    """

    def __init__(self, counts: DataFrame):
        self._counts = counts

    @classmethod
    def fit(cls, sections: DataFrame) -> "SectionClassifier":
        """Train on the ``sentences`` of sections with a non-null ``section_class``."""
        labelled_df = sections.filter(col("section_class").isNotNull())
        features = labelled_df.select(
            "section_class", explode(_feature_buckets("sentences")).alias("bucket")
        )
        return cls(
            features.groupBy("section_class", "bucket").agg(count("*").alias("n"))
        )

    def save(self, path: str) -> None:
        """Save the model as a Parquet table."""
        self._counts.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SectionClassifier":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def with_predictions(
        self, sections: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``predicted_class``, the most likely class for ``sentences``; null for an empty model.

        The model is broadcast if it fits in ``max_broadcast_bytes``, and joined on bucket otherwise.
        Ties are broken by ascending class name.
        """
        num_classes = self._counts.filter(
            col("bucket") == _SECTION_COUNT_BUCKET
        ).count()
        if not num_classes:
            return sections.withColumn("predicted_class", lit(None).cast("string"))
        if num_classes * (BUCKETS + 1) * np.float32().nbytes <= max_broadcast_bytes:
            return sections.withColumn(
                "predicted_class", _predict_by_broadcast(self._weights(num_classes))
            )
        return _predict_by_join(
            sections, self._weights(num_classes), max_broadcast_bytes
        )

    def _weights(self, num_classes: int) -> DataFrame:
        """Return the log odds weight of each observed (class, bucket) pair.

        The smoothed weight of an unseen pair is the same for all classes, so it is omitted.
        """
        is_word = col("bucket") != _SECTION_COUNT_BUCKET
        word_count = F.sum(when(is_word, col("n")).otherwise(0))
        (total_words,) = self._counts.agg(word_count).first()
        share = ((word_count + 1) / (total_words + num_classes)).alias("share")
        class_shares = self._counts.groupBy("section_class").agg(share)
        odds = when(is_word, 1 + col("n") / (_SMOOTHING * col("share"))).otherwise(
            col("n")
        )
        weight = log(odds).cast("float").alias("weight")
        return self._counts.join(class_shares, "section_class").select(
            "section_class", "bucket", weight
        )


def _predict_by_broadcast(weights: DataFrame) -> Column:
    entries = weights.toArrow()
    class_names, class_indices = np.unique(
        entries["section_class"].to_numpy(), return_inverse=True
    )
    weight_matrix = np.zeros((len(class_names), BUCKETS + 1), np.float32)
    weight_matrix[class_indices, entries["bucket"].to_numpy()] = entries[
        "weight"
    ].to_numpy()
    classes = pa.array(class_names, pa.string())
    weights_bc = weights.sparkSession.sparkContext.broadcast(weight_matrix)

    def predict_class(buckets: pa.Array) -> pa.Array:
        flat_buckets = buckets.flatten().to_numpy()
        starts = buckets.offsets.to_numpy()[:-1]
        scores = [
            np.add.reduceat(w[flat_buckets], starts - starts[0], dtype=float)
            for w in weights_bc.value
        ]
        return classes.take(np.argmax(scores, axis=0))

    return arrow_udf(predict_class, "string")(_feature_buckets("sentences"))


def _predict_by_join(
    sections: DataFrame, weights: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Score each distinct text once, using joins that salt skewed buckets and texts."""
    keyed_df = sections.withColumn("_text", unhex(md5(join_sentences("sentences"))))
    features = keyed_df.select(
        "_text", explode(_feature_buckets("sentences")).alias("bucket")
    ).distinct()
    top_class = F.min(struct(-col("score"), "section_class"))["section_class"]
    predictions = (
        join_lookup(
            features, materialize(weights), "bucket", "inner", max_broadcast_bytes
        )
        .groupBy("_text", "section_class")
        .agg(F.sum("weight").alias("score"))
        .groupBy("_text")
        .agg(top_class.alias("predicted_class"))
    )
    joined_df = join_lookup(
        keyed_df, materialize(predictions), "_text", "left", max_broadcast_bytes
    )
    return joined_df.drop("_text")
