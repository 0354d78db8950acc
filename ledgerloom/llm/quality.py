"""A k-nearest-neighbours (k-NN) quality classifier over latent semantic analysis (LSA) embeddings.

A truncated SVD of the labelled documents' term weights (see `terms`) defines the latent space,
and their normalized embeddings are broadcast. Every document is compared with all of them by
exact cosine similarity, one block at a time, and the labels of its nearest neighbours are weighted
by similarity. Scoring is map-only, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, xxhash64

from ledgerloom.llm.batches import to_binary_array, split_batches
from ledgerloom.llm.corpus import select_id_and_text, sanitize_text
from ledgerloom.llm.terms import NUM_FEATURES, compute_term_weights

# Maximum training set size. Bounds the data that is collected (2 KB per document) or broadcast.
MAX_LABELLED = 8192
DIMENSIONS = 64
NEIGHBOURS = 15
MIN_SCORE = 0.7

# Votes are weighted by cosine similarity to this power, so a few close neighbours outweigh many distant ones.
SIMILARITY_EXPONENT = 8

# Vectors are quantized to this step so that dot products are exact and scores do not depend on batching.
QUANTIZATION_STEP = 2.0**-11
BLOCK_ROWS = 256


class QualityModel(NamedTuple):
    """The projection from term weights to the latent space, plus the training `vectors` and `labels`."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(
        cls, weights: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "QualityModel":
        """Fit the model by decomposing the centred, IDF-scaled term `weights` of the labelled documents."""
        blocks = np.array_split(weights, len(weights) // BLOCK_ROWS + 1)
        idf = 1 + np.log(
            (1 + len(weights))
            / (1 + sum(np.count_nonzero(block, axis=0) for block in blocks))
        )
        centre = weights.sum(axis=0, dtype=np.float64) / max(len(weights), 1)
        covariance = np.zeros((NUM_FEATURES, NUM_FEATURES))
        for block in blocks:
            centred = (block - centre) * idf
            covariance += centred.T @ centred
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
        model = cls(
            centre, idf[:, None] * eigenvectors[:, top_indices], np.empty(0), labels
        )
        return model._replace(
            vectors=np.vstack([model.embed(block) for block in blocks])
        )

    def embed(self, weights: np.ndarray) -> np.ndarray:
        """Project term weights to unit vectors in the latent space. A text without words maps to the zero vector."""
        latent = (
            (weights - self.centre) @ self.axes * weights.any(axis=1, keepdims=True)
        )
        norms = np.linalg.norm(latent, axis=1, keepdims=True)
        return (
            np.round(latent / np.where(norms > 0, norms, 1) / QUANTIZATION_STEP)
            * QUANTIZATION_STEP
        ).astype(np.float32)

    def vote(self, weights: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest `neighbours`, including ties at the cutoff."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        cosines = self.embed(weights) @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        rows, cols = np.nonzero(
            cosines
            >= np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth, None], QUANTIZATION_STEP
            )
        )
        votes = cosines[rows, cols].astype(np.float64) ** SIMILARITY_EXPONENT
        positive_votes, total_votes = (
            np.bincount(rows, values, len(weights))
            for values in (votes * self.labels[cols], votes)
        )
        return np.divide(
            positive_votes,
            total_votes,
            out=np.full(len(weights), self.labels.mean()),
            where=total_votes > 0,
        )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set used for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on the texts of up to `max_labelled` documents whose `quality` in `labels` is 0 or 1.

    Documents are sampled by a hash of their id. Null labels, null ids and labels without a matching
    document are skipped, conflicting labels are averaged, and duplicate rows count once.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            weights = compute_term_weights(batch["text"]).astype(np.float16)
            packed = to_binary_array(
                weights.view(np.uint8).ravel(),
                np.arange(len(batch) + 1) * weights[0].nbytes,
            )
            yield batch.drop_columns("text").append_column(
                "weights", packed.cast(pa.binary())
            )

    texts = select_id_and_text(docs)
    sample_order = (xxhash64("doc_id"), "doc_id")
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).where("quality IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    examples = texts.join(
        broadcast(valid_labels.orderBy(*sample_order).limit(max_labelled)), "doc_id"
    ).distinct()
    features = examples.mapInArrow(
        featurize, "doc_id long, label double, weights binary"
    )
    weights, targets = bytearray(), []
    for example in (
        features.orderBy(*sample_order, "weights").limit(max_labelled).toLocalIterator()
    ):
        weights += example.weights
        targets.append(example.label)
    return QualityModel.learn(
        np.frombuffer(weights, np.float16).reshape(-1, NUM_FEATURES),
        np.array(targets),
        dimensions,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add or replace a `score` column from 0 to 1, computed only from each row's full text.

    A text that is null, has no words or has no similar training document gets the mean label. A model
    without labels scores 0.5. Null ids, duplicate rows and empty tables are preserved.
    """
    return docs.withColumn("score", _score(docs, model, neighbours))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. A model without labels keeps every row."""
    return (
        docs.where(_score(docs, model, neighbours) >= min_score)
        if len(model.labels)
        else docs
    )


def _score(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        scores = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            weights = compute_term_weights(batch["text"])
            scores += [
                local_model.vote(weights[i : i + BLOCK_ROWS], neighbours)
                for i in range(0, len(batch), BLOCK_ROWS)
            ]
        return pa.array(np.concatenate(scores))

    return quality_score(sanitize_text("text"))
