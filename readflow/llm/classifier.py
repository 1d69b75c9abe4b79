"""A document quality classifier that learns passage weights from document-level labels.

This is the gated attention of Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
A document is a bag of passages. Each passage is encoded, a gated attention layer weights the encodings, and their
weighted mean is scored. Unlike mean pooling, this lets a short low-quality section dominate a long document's score.

The small network is trained on a bounded sample of labelled documents, with sampling and feature extraction done in
Spark. Scoring then processes every passage of every document in the scan task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readflow.llm.kernels import attention, passages
from readflow.llm.kernels.scoring import Classifier
from readflow.llm.text import map_texts, use_small_batches

_PASSAGE_BYTES = 2 * passages.N_FEATURES


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_passages: int = 120_000,
    passage_words: int = 64,
    steps: int = 1000,
    seed: int = 0,
) -> Classifier:
    """Train a binary classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    Labelled documents are sampled in a random order determined by ``seed``, up to ``max_documents`` documents and
    ``max_passages`` passages (33 MB at the default). Documents are never truncated, so any that exceed a tenth of the
    passage limit are excluded. Features come only from the text; ids are used to join labels and order the sample.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Multiple labels for a document
    are averaged, and duplicate ids use the minimum text. If there are no labels, every score is 0.5.
    """
    use_small_batches(docs.sparkSession)
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = map_texts(
        partial(passages.packed_features, passage_words=passage_words), "binary", "text"
    )
    n_passages = F.length("features") / _PASSAGE_BYTES
    sample = (
        texts.groupBy("draw", "doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("draw", "doc_id", "label", features.alias("features"))
        .where(n_passages <= max_passages / 10)
        .withColumn(
            "so_far",
            F.sum(n_passages).over(
                Window.partitionBy(F.lit(0)).orderBy("draw", "doc_id")
            ),
        )
        .where(F.col("so_far") <= max_passages)
        .orderBy("so_far")
    )
    buffer, end_offsets, targets = bytearray(), [], []
    for label, feature_bytes in sample.select("label", "features").toLocalIterator():
        buffer += feature_bytes
        end_offsets.append(len(buffer) // _PASSAGE_BYTES)
        targets.append(label)
    rows = np.frombuffer(buffer, "<f2").reshape(-1, passages.N_FEATURES)
    return Classifier(
        attention.train(
            rows, np.array([0, *end_offsets]), np.array(targets), steps, seed
        ),
        passage_words,
    )


def score_documents(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.7
) -> DataFrame:
    """Add the columns ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and ``attention``.

    ``attention`` holds the weight of each passage, in order. A null or empty text is scored as one empty passage, and
    long texts are not truncated. Identical texts get identical scores. Empty input returns an empty DataFrame.
    """
    use_small_batches(docs.sparkSession)
    scored = docs.withColumn(
        "score",
        map_texts(classifier.judge, "score double, attention array<float>", "text"),
    )
    score = F.col("score.score")
    weights = F.col("score.attention")
    return scored.withColumns(
        {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "attention": weights,
        }
    )


def filter_by_score(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        score_documents(rows, classifier, threshold)
        .where("predicted = 1")
        .select("row.*")
    )


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Write the weights as a Parquet table to a new directory."""
    rows = [
        {
            "name": name,
            "shape": weights.shape,
            "weights": weights.ravel(),
            "passage_words": classifier.passage_words,
        }
        for name, weights in classifier.network._asdict().items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    rows = spark.read.parquet(path).collect()
    network = attention.Network(
        **{row["name"]: np.reshape(row["weights"], row["shape"]) for row in rows}
    )
    return Classifier(network, rows[0]["passage_words"])
