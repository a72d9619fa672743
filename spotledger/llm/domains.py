"""Naive Bayes classifier over hashed word features that estimates a text's domain probabilities."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from spotledger.llm.arrays import split_words
from spotledger.llm.batches import broadcast, map_slices, with_computed_columns
from spotledger.llm.frames import sanitize_text

NUM_FEATURES = 1 << 16
# Interpolation weight for smoothing each domain's word frequencies towards the pooled frequencies.
SMOOTHING = 0.1
DOMAIN_FIELDS = "posterior array<double>, domain string"


class DomainModel(NamedTuple):
    """Fitted model with a log prior and a row of log word frequencies for each domain."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_frequencies: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of posterior probabilities per text.

        Words are far from independent, so log-likelihoods are divided by the square root of the
        word count. Otherwise even an equal mix of two domains would be assigned entirely to one.
        """
        features, row_indices, n_words = _extract_features(texts)
        log_likelihoods = np.array(
            [
                np.bincount(row_indices, log_freqs[features], len(texts))
                for log_freqs in self.log_frequencies
            ]
        )
        scores = self.log_priors + (log_likelihoods / np.sqrt(np.maximum(n_words, 1))).T
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domains(labelled_df: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit the model on rows whose ``domain`` is in ``domains``, ignoring null or other labels.

    Word counts over ``text`` are aggregated in Spark, and at most ``NUM_FEATURES + 1`` counts per
    domain are collected to the driver. A domain with no labelled rows is never predicted, unless
    no domain has any.
    """
    domain_index = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    training_df = labelled_df.select(
        domain_index.alias("place"), sanitize_text().alias("text")
    ).filter("place >= 0")
    partial_counts_df = map_slices(
        training_df, "cell long, count long", _count_features
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    count_matrix = np.zeros((len(domains), NUM_FEATURES + 1))
    count_matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    word_counts = count_matrix[:, :NUM_FEATURES]
    doc_counts = count_matrix[:, NUM_FEATURES]

    pooled_freqs = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + NUM_FEATURES)
    domain_freqs = word_counts / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)
    with np.errstate(divide="ignore"):
        log_priors = np.log(doc_counts) if doc_counts.any() else doc_counts
    smoothed_freqs = (1 - SMOOTHING) * domain_freqs + SMOOTHING * pooled_freqs
    return DomainModel(
        tuple(domains), log_priors, np.log(smoothed_freqs).astype(np.float32)
    )


def predict_domains(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add the ``posterior`` distribution and most likely ``domain`` for each full ``text``.

    Null or empty text gets the priors. Ties go to the first domain in the model's order.
    """
    predictor = make_domain_predictor(documents.sparkSession, model)
    return with_computed_columns(documents, sanitize_text(), DOMAIN_FIELDS, predictor)


def make_domain_predictor(
    spark: SparkSession, model: DomainModel
) -> Callable[[pa.Array], list]:
    """Broadcast the model and return the batch prediction function used by ``predict_domains``."""
    model_bc = broadcast(spark, model)

    def predict_batch(texts: pa.Array) -> list:
        posteriors = model_bc.value.posteriors(texts)
        return [
            posteriors.tolist(),
            np.take(model_bc.value.domains, posteriors.argmax(axis=1)),
        ]

    return predict_batch


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's feature index and row index, and the word count per row."""
    words = split_words(texts, lower=True)
    n_words = np.diff(words.bounds)
    features = (words.hashes() % NUM_FEATURES).astype(np.int64)
    return features, np.repeat(np.arange(len(texts)), n_words), n_words


def _count_features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the flat indices and values of the nonzero cells in the domain-feature count matrix.

    An extra column after the features holds each domain's document count.
    """
    features, row_indices, _ = _extract_features(batch["text"])
    domain_offsets = batch["place"].to_numpy() * (NUM_FEATURES + 1)
    counts = np.bincount(
        np.concatenate(
            [domain_offsets[row_indices] + features, domain_offsets + NUM_FEATURES]
        )
    )
    nonzero_indices = np.flatnonzero(counts)
    return [nonzero_indices, counts[nonzero_indices]]
