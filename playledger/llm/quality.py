"""A text quality classifier based on supervised subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): each
hashed word, word bigram and character n-gram has a learned embedding, and a softmax layer classifies
the document's mean embedding. Case and punctuation are kept because they help detect low-quality text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.ragged import RaggedArray
from playledger.llm.tasks import apply_text_kernel, release_freed_memory, slice_texts
from playledger.llm.training import SampleLimits, collect_labelled_sample
from playledger.llm.words import hash_words, split_words, hash_subwords, to_buckets

BUCKET_BITS = 19
SUBWORD_SIZES = (2, 3, 4)
# This feature occurs once per text, so its weight in the mean encodes the text length.
_END_OF_TEXT = 1
# Expanded features take about 100x the memory of the text, so training reads small batches.
_TRAINING_BATCH_BYTES = 2**16


def _append_to_rows(rows: RaggedArray, values: np.ndarray | int) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.insert(rows.values, rows.offsets[1:], values), rows.lengths + 1
    )


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
    """Return word ids per text, hash buckets per word, and bigram and end-of-text buckets per text.

    Bigrams are hashed by the difference of their word hashes, so all repeated-word bigrams
    ("the the") share one embedding.
    """
    word_ids, words = split_words(texts)
    hashes = hash_words(words)
    ngrams = hash_subwords(words, SUBWORD_SIZES, BUCKET_BITS)
    word_buckets = _append_to_rows(ngrams, to_buckets(hashes, BUCKET_BITS))
    hash_deltas = np.diff(hashes[word_ids.values], prepend=np.uint64(0))
    bigrams = word_ids.with_values(to_buckets(hash_deltas, BUCKET_BITS))
    has_previous_word = np.diff(word_ids.owners, prepend=-1) == 0
    return (
        word_ids,
        word_buckets,
        _append_to_rows(bigrams.where(has_previous_word), _END_OF_TEXT),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``logits[label, bucket]`` is a bucket's embedding times the output layer.

    Mean pooling and the output layer are both linear, so a document's logits are the mean of its
    buckets' logits.
    """

    logits: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        word_ids, word_buckets, text_buckets = _extract_features(texts)

        def sum_by_text(per_word: np.ndarray, per_text: np.ndarray) -> np.ndarray:
            return word_ids.look_up(per_word).sums() + per_text

        def sum_logits(logits: np.ndarray) -> np.ndarray:
            return sum_by_text(
                word_buckets.look_up(logits).sums(), text_buckets.look_up(logits).sums()
            )

        means = np.stack(list(map(sum_logits, self.logits))) / sum_by_text(
            word_buckets.lengths, text_buckets.lengths
        )
        return pa.array(_softmax(means)[1])


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def build_feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's delta-encoded distinct buckets and counts, at about 3 bytes per bucket."""
    bags = []
    for rows in slice_texts(texts, _TRAINING_BATCH_BYTES):
        word_ids, word_buckets, text_buckets = _extract_features(texts[rows])
        for bucket_arrays in zip(word_ids.expand(word_buckets), text_buckets):
            buckets, counts = np.unique(
                np.concatenate(bucket_arrays), return_counts=True
            )
            bags.append((_downcast(np.diff(buckets, prepend=0)), _downcast(counts)))
    return bags


def fit_embeddings(
    texts: pa.Array,
    labels: np.ndarray,
    dimensions: int = 8,
    epochs: int = 5,
    min_steps: int = 3000,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, np.ndarray]:
    """Learn the bucket embeddings and the output layer by stochastic gradient descent.

    Trains for ``epochs`` epochs, or more if needed to reach about ``min_steps`` steps. The learning
    rate decays linearly to zero. Embedding updates are scaled so that the change in a document's
    mean embedding is independent of its length.
    """
    bags = build_feature_bags(texts)
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    output_layer = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    effective_epochs = max(epochs, min_steps // max(len(bags), 1))
    example_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(effective_epochs)]
    )
    for step, example in enumerate(example_order):
        deltas, counts = bags[example]
        buckets = deltas.cumsum(dtype=np.intp)
        weights = (counts / counts.sum()).astype(np.float32)
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ bag_embeddings
        error = _softmax(output_layer @ mean_embedding)
        error[labels[example]] -= 1
        error *= learning_rate * (1 - step / len(example_order))
        embeddings[buckets] = bag_embeddings - np.outer(
            weights / (weights @ weights), error @ output_layer
        )
        output_layer -= np.outer(error, mean_embedding)
    return embeddings, output_layer


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a model on a sample from :func:`collect_labelled_sample`, limited by ``bound``.

    Training is deterministic. Without labelled documents, every text scores 0.5.
    """
    embeddings, output_layer = fit_embeddings(
        *collect_labelled_sample(documents, labels, label, bound)
    )
    model = QualityModel(output_layer @ embeddings.T)
    del embeddings
    release_freed_memory()
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability of label 1, computed from the full ``text``.

    This is a map-only transformation with a 4 MB model. Null text is scored as empty, and identical
    texts get identical scores. All rows and other columns are preserved, regardless of column names
    or null values. Empty input returns an empty result.
    """
    score = apply_text_kernel(documents.sparkSession, model.probabilities, "double")
    return documents.withColumn(column, score)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, with all columns."""
    score = apply_text_kernel(documents.sparkSession, model.probabilities, "double")
    return documents.where(score >= threshold)
