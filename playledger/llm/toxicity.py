"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Features
are log-scaled counts and are not normalized by text length, so an insult has the same weight in a
long text as in a short one. An L1 penalty prevents harmless n-grams from inflating the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.ragged import RaggedArray
from playledger.llm.tasks import apply_text_kernel, slice_texts
from playledger.llm.training import SampleLimits, collect_labelled_sample
from playledger.llm.words import split_words, hash_subwords

BUCKET_BITS = 21
NGRAM_SIZES = (3, 4, 5, 6, 7, 8)


def count_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's case-folded n-gram buckets and counts, filtered by any ``bucket_mask``."""
    word_ids, words = split_words(texts)
    word_buckets = hash_subwords(
        list(map(str.casefold, words)), NGRAM_SIZES, BUCKET_BITS
    )
    if bucket_mask is not None:
        word_buckets = word_buckets.where(bucket_mask[word_buckets.values])
    return word_ids.expand(word_buckets).counted()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket weights (coefficient times log-count ratio) and an intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic (label 1)."""
        buckets, counts = count_ngrams(texts, self.weights != 0)
        terms = buckets.with_values(self.weights[buckets.values] * np.log2(1 + counts))
        return pa.array(_sigmoid(terms.sums() + self.intercept))


def count_buckets_by_class(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the document frequency of each bucket per class, indexed as ``[label, bucket]``."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for batch_slice in slice_texts(texts):
        batch_buckets, _ = count_ngrams(texts[batch_slice])
        for label, buckets in zip(labels[batch_slice], batch_buckets):
            counts[label, buckets] += 1
    return counts


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log-likelihood ratio of label 1 to label 0.

    Smoothing is proportional to class size, so an unseen bucket has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean_log_probs, toxic_log_probs = np.log(counts / totals + 2 / totals.sum())
    return toxic_log_probs - clean_log_probs


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l1: float, l2: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression using accelerated proximal gradient descent."""
    feature_means = features.mean(axis=0)
    design = np.column_stack(
        [features - feature_means, np.ones(len(labels), np.float32)]
    )
    penalty_mask = np.arange(design.shape[1]) < len(feature_means)
    step_size = 1 / (np.linalg.eigvalsh(design.T @ design)[-1] / 4 + l2)
    weights = lookahead = np.zeros(design.shape[1], np.float32)
    for step in range(steps):
        errors = (_sigmoid(design @ lookahead) - labels).astype(np.float32)
        updated = lookahead - step_size * (
            errors @ design + l2 * lookahead * penalty_mask
        )
        proximal = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        weights, lookahead = proximal, proximal + step / (step + 3) * (
            proximal - weights
        )
    return weights[:-1], float(weights[-1] - weights[:-1] @ feature_means)


def fit_toxicity(
    texts: pa.Array,
    labels: np.ndarray,
    max_features: int = 768,
    l1: float = 0.3,
    l2: float = 0.3,
    steps: int = 1000,
) -> ToxicityModel:
    """Fit a model on the ``max_features`` most discriminative n-gram buckets.

    The intercept is adjusted to a balanced class prior, so scores do not depend on the fraction of
    toxic texts in the training data.
    """
    weights = np.zeros(2**BUCKET_BITS, np.float32)
    if not len(labels):
        return ToxicityModel(weights, 0.0)
    counts = count_buckets_by_class(texts, labels)
    ratios = log_count_ratios(counts)
    frequencies = counts / (counts.sum(axis=1, keepdims=True) + 1)
    feature_scores = (frequencies[1] - frequencies[0]) * ratios
    selected_buckets = np.sort(
        np.argsort(-feature_scores, kind="stable")[:max_features]
    )
    bucket_mask = np.zeros(len(weights), bool)
    bucket_mask[selected_buckets] = True
    features = np.zeros((len(labels), len(selected_buckets)), np.float32)
    for batch_slice in slice_texts(texts):
        buckets, ngram_counts = count_ngrams(texts[batch_slice], bucket_mask)
        columns = np.searchsorted(selected_buckets, buckets.values)
        features[batch_slice.start + buckets.owners, columns] = ratios[
            buckets.values
        ] * np.log2(1 + ngram_counts)
    coefficients, intercept = _fit_logistic(features, labels, l1, l2, steps)
    weights[selected_buckets] = coefficients * ratios[selected_buckets]
    clean_count, toxic_count = np.bincount(labels, minlength=2) + 1
    return ToxicityModel(weights, intercept - float(np.log(toxic_count / clean_count)))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on a sample from :func:`collect_labelled_sample`, limited by ``bound``.

    Training is deterministic. If there are no labelled documents, every text scores 0.5.
    """
    return fit_toxicity(*collect_labelled_sample(documents, labels, label, bound))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the toxicity probability of the full ``text``.

    Scoring is map-only and uses an 8 MB model. Null texts are scored as empty strings, and identical
    texts get identical scores. Empty input is supported. All rows and other columns are preserved,
    regardless of column names or null values.
    """
    score = apply_text_kernel(documents.sparkSession, model.probabilities, "double")
    return documents.withColumn(column, score)
