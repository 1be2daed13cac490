"""Tokenization, shingling and subword hashing for batches of texts.

Words repeat often, so expensive Python operations run once per distinct word.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playledger.llm.ragged import RaggedArray, concat_ranges

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    empty_id = encoded.dictionary.index("").as_py()
    return word_ids.where(word_ids.values != empty_id), encoded.dictionary.cast(
        pa.string()
    )


def _as_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[RaggedArray, list[str]]:
    """Split on ASCII whitespace and return each text's word ids and the vocabulary."""
    word_ids, vocabulary = _dictionary_encode_words(texts)
    return word_ids, _as_list(vocabulary)


class WordCache:
    """Map each word of a text to the packed values returned by ``compute``, with caching.

    Results are cached in flat arrays, using a fifth of the memory of a dict. When the cache exceeds
    ``CAPACITY_BYTES``, the newer half is evicted, since frequent words tend to appear early.
    """

    CAPACITY_BYTES = 48 * 2**20

    def __init__(self, compute: Callable[[str], bytes], dtype):
        self.compute, self.dtype = compute, dtype
        self.words = pa.array([], pa.string())
        self.results = RaggedArray.of_buffers([], dtype).to_arrow()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        word_ids, vocabulary = _dictionary_encode_words(texts)
        while self.words.nbytes + self.results.nbytes > self.CAPACITY_BYTES:
            midpoint = len(self.words) // 2
            self.words, self.results = self.words[:midpoint], self.results[:midpoint]
        cached_ids = pc.index_in(self.words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[cached_ids.drop_null().to_numpy()] = np.flatnonzero(
            cached_ids.is_valid()
        )
        missing_ids = np.flatnonzero(cache_indices < 0)
        cache_indices[missing_ids] = len(self.words) + np.arange(len(missing_ids))
        new_words = vocabulary.take(missing_ids)
        computed = RaggedArray.of_buffers(
            list(map(self.compute, _as_list(new_words))), self.dtype
        )
        self.words = pa.concat_arrays([self.words, new_words])
        self.results = pa.concat_arrays([self.results, computed.to_arrow()])
        return word_ids.expand(RaggedArray.of_arrow(self.results.take(cache_indices)))


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return each sequence's hash combined with its next element."""
    mixed = (hashes + next_values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` word hashes, in text order.

    A row shorter than ``width`` produces one shingle, and an empty row produces none.
    """
    lengths = word_hashes.lengths
    padded_lengths = np.maximum(lengths, width)
    starts = np.cumsum(padded_lengths) - padded_lengths
    total = padded_lengths.sum()
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes.values
    hashes = np.zeros(total, np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, padded[shift : shift + total])
    counts = np.where(lengths > 0, padded_lengths - width + 1, 0)
    return RaggedArray.of_lengths(hashes[concat_ranges(starts, counts)], counts)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to bucket indices below ``2**bits``."""
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).astype(np.int32)


def hash_subwords(words: Sequence[str], sizes: Sequence[int], bits: int) -> RaggedArray:
    """Return each word's character n-gram buckets, using spaces as word boundary markers."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    padded_text = " " + "  ".join(words) + " " * max(sizes)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    total = lengths.sum()
    hashes, by_size = np.zeros(total, np.uint64), {}
    for shift in range(max(sizes)):
        hashes = by_size[shift + 1] = combine_hashes(
            hashes, code_points[shift : shift + total]
        )
    buckets = np.stack([to_buckets(by_size[size], bits) for size in sizes], axis=1)
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return RaggedArray.of_lengths(
        buckets[remaining[:, None] >= np.array(sizes)], counts
    )
