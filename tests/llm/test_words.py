"""The NumPy helpers match pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.ragged import RaggedArray
from playledger.llm.shingle_census import build_shingle_sets
from playledger.llm.tasks import slice_by_size
from playledger.llm.words import WordCache, split_words, hash_subwords

TEXTS = st.lists(
    st.text("abAé \t\n\x0b\x0c\r\x1c ", max_size=30), min_size=1, max_size=5
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    word_ids, vocabulary = split_words(pa.array(texts))
    actual = [[vocabulary[word_id] for word_id in row] for row in word_ids]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@fast_settings
@given(TEXTS)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    words = [text.encode().lower().split() for text in texts]
    unhashed = [
        {tuple(row[i : i + 3]) for i in range(max(len(row) - 2, 1)) if row}
        for row in words
    ]
    hashed = list(map(set, build_shingle_sets(pa.array(texts), 3)))
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_subwords_respect_and_mark_word_boundaries():
    ngrams = hash_subwords(["abc", "é", "xabc"], (3, 4), 20)
    assert ngrams.lengths.tolist() == [5, 1, 7]
    assert len(set(ngrams[0]) & set(ngrams[2])) == len({"abc", "bc ", "abc "})
    assert len(hash_subwords([], (3, 4), 20)) == 0


def test_ragged_array_counts_and_sums_handle_empty_rows():
    rows = RaggedArray.of_lengths(np.array([2, 1, 2, 2]), [0, 3, 0, 1, 0])
    distinct, counts = rows.counted()
    assert [row.tolist() for row in distinct] == [[], [1, 2], [], [2], []]
    assert counts.tolist() == [1, 2, 1]
    assert rows.sums().tolist() == [0, 5, 0, 2, 0]


def test_slices_cover_every_row_once():
    slices = list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slice_by_size(np.array([], int))) == []


def test_full_cache_evicts_later_words_without_changing_results(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY_BYTES", 35)
    misses = []
    cache = WordCache(lambda word: misses.append(word) or word.encode(), np.uint8)
    actual = [
        cache(pa.array([text]))[0].tobytes() for text in ("a b a", "b c d", "d a", " ")
    ]
    assert actual == [b"aba", b"bcd", b"da", b""] and misses == [
        "a",
        "b",
        "c",
        "d",
        "d",
        "",
    ]
