"""Toxicity scoring with a convolutional classifier, and document filtering with per-language thresholds.

``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a document
with conflicting labels is treated as toxic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from cartlake.llm.arrays import map_texts
from cartlake.llm.convnet import CHUNK_BYTES, ConvNet, ConvNetConfig
from cartlake.llm.corpus import (
    document_key,
    hint_shuffle_hash,
    to_keyed_rows,
    checkpoint_to_storage,
    from_keyed_rows,
    to_valid_text,
)
from cartlake.operators.joins import lookup

# Thresholds are searched in steps of 0.01. Languages without labels default to 0.5.
_THRESHOLD_STEPS = 100
_DEFAULT_THRESHOLD_STEP = 50


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    return valid_labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3_000,
    bytes_per_label: int = 10 * 2**20,
    config: ConvNetConfig = ConvNetConfig(),
) -> ConvNet:
    """Train the classifier on a deterministic sample of the labelled documents.

    Toxic and non-toxic documents are sampled separately, each capped at ``examples_per_label`` distinct full texts
    and ``bytes_per_label``. Only the sample is collected to the driver. The class prior is estimated from all labels.
    """
    doc_sizes = docs.select(
        "doc_id", document_key(), octet_length(to_valid_text()).alias("bytes")
    )
    labelled = checkpoint_to_storage(
        doc_sizes.join(_clean_labels(labels), "doc_id")
        .groupBy("key.version", "toxic", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    label_counts = dict(labelled.groupBy("toxic").agg(F.sum("copies")).collect())
    toxic_prior = (label_counts.get(1, 0) + 0.5) / (sum(label_counts.values()) + 2)

    negatives, positives = (
        labelled.filter((col("toxic") == label) & (col("bytes") <= bytes_per_label))
        .orderBy("version")
        .limit(examples_per_label)
        for label in (0, 1)
    )
    sampled_keys = (
        negatives.union(positives)
        .withColumn(
            "bytes", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("version"))
        )
        .filter(col("bytes") <= bytes_per_label)
        .select(struct("doc_id", "version").alias("key"), "toxic")
    )
    sample = (
        docs.select(document_key(), to_valid_text().alias("text"))
        .join(broadcast(sampled_keys), "key")
        .select("key.version", "toxic", "text")
        .distinct()
        .toArrow()
        .sort_by([("version", "ascending"), ("toxic", "ascending")])
    )
    return ConvNet(config).fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_prior
    )


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. The score depends only on the text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        # Round because the trailing digits vary with how the matrix multiplication is blocked.
        return pa.array(np.round(model.scores(texts), 5))

    return docs.withColumn(
        "score", map_texts(score_batch, pa.float64(), chunk_bytes=CHUNK_BYTES)
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, false_positive_cost: float = 1.0
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes misclassification cost over its labelled documents.

    A false negative costs 1. Ties are broken by the threshold closest to 0.5.
    """
    histogram = (
        scored.select(
            "doc_id",
            "lang",
            floor(col("score") * _THRESHOLD_STEPS).cast("int").alias("step"),
        )
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(
            F.sum(when(col("toxic") == 1, 1.0).otherwise(-false_positive_cost)).alias(
                "cost_if_kept"
            )
        )
    )
    candidates = (
        histogram.select("lang")
        .distinct()
        .withColumn("step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
    )
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.unionByName(histogram, allowMissingColumns=True)
        .withColumn(
            "cost", coalesce(F.sum("cost_if_kept").over(preceding_window), lit(0.0))
        )
        .filter(col("cost_if_kept").isNull())
        .groupBy("lang")
        .agg(
            F.min(
                struct("cost", F.abs(col("step") - _DEFAULT_THRESHOLD_STEP), "step")
            ).alias("best")
        )
        .select("lang", (col("best.step") / _THRESHOLD_STEPS).alias("threshold"))
    )


def _compute_predictions(
    docs: DataFrame, model: ConvNet, labels: DataFrame
) -> DataFrame:
    scored = checkpoint_to_storage(
        score_toxicity(
            docs.select(document_key(), "doc_id", "lang", "text"), model
        ).drop("text")
    )
    return (
        lookup(
            scored,
            checkpoint_to_storage(calibrate_thresholds(scored, labels)),
            ["lang"],
        )
        .fillna({"threshold": _DEFAULT_THRESHOLD_STEP / _THRESHOLD_STEPS})
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def classify_toxicity(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and a ``rejected`` flag for each document.

    Null languages and languages without labels use a threshold of 0.5. Scores at or above the threshold are
    rejected. Null and empty texts are scored as having no words. Every row is classified, including duplicates and
    rows without an id. Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_predictions(docs, model, labels).select(
        "doc_id", "lang", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Filter out the rows of ``docs`` that ``classify_toxicity`` rejects, leaving the rest unchanged."""
    rejected_keys = (
        _compute_predictions(docs, model, labels)
        .filter("rejected")
        .select(struct("key", "lang").alias("key"))
    )
    keyed_rows = to_keyed_rows(docs).withColumn("key", struct("key", "row.lang"))
    return from_keyed_rows(
        keyed_rows.join(
            hint_shuffle_hash(checkpoint_to_storage(rejected_keys.distinct())),
            "key",
            "left_anti",
        )
    )
