"""Prefix filtering on token combinations: sets with high Jaccard similarity always share a signature.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). Tokens are sorted by frequency and assigned to classes 1, 2, 3 and so on, and each
class is hash-partitioned. A signature combines k tokens from one partition of class k: a rare token
is selective on its own, while frequent tokens are selective only in combination.

A candidate that shares no signature in a partition has at most k - 1 of the set's tokens there. Each
token from the k-th onwards in a partition therefore implies one missing token, and the prefix is
extended until more tokens would be missing than the similarity threshold allows.
"""

from dataclasses import dataclass

import numpy as np

from playledger.llm.ragged import concat_ranges
from playledger.llm.words import combine_hashes


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` percent.

    ``class_bounds`` holds the maximum token frequency for class 1, class 2 and so on. The bounds
    affect only performance, not the join result.
    """

    percent: int = 75
    class_bounds: tuple[int, ...] = (16, 1024)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of ``size`` tokens needs to meet the threshold."""
        return -(-self.percent * size // 100)

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the signatures of a non-empty set and the overlap bound (``reach``) of each.

        The bound is the maximum overlap with a set that shares no earlier signature. Two sets are
        matched using the smaller set's partitioning, which depends on its power-of-two size tier.
        """
        order = np.lexsort((tokens, frequencies))
        sorted_tokens = tokens[order].view(np.uint64)
        classes = 1 + np.searchsorted(self.class_bounds, frequencies[order])
        tiers = range(
            self.least_overlap(len(tokens)).bit_length() - 1, len(tokens).bit_length()
        )
        tier_results = [
            self._in_lanes(sorted_tokens, classes, self._lanes(2**tier))
            for tier in tiers
        ]
        signatures, overlap_bounds = map(np.concatenate, zip(*tier_results))
        bound_order = np.argsort(-overlap_bounds)
        unique_signatures, first_indices = np.unique(
            signatures[bound_order], return_index=True
        )
        return (
            unique_signatures.view(np.int64),
            overlap_bounds[bound_order][first_indices],
        )

    def _lanes(self, min_size: int) -> np.ndarray:
        """Return the number of partitions for each class.

        The counts are low enough that any qualifying overlap completes a signature in at least one
        partition. Higher classes get more partitions, keeping their combinations near one per token.
        """
        class_indices = np.arange(len(self.class_bounds) + 1)
        return (
            3
            * self.least_overlap(min_size)
            * class_indices**2
            // (4 * max((class_indices**3).sum(), 1))
        )

    def _in_lanes(
        self, tokens: np.ndarray, classes: np.ndarray, partitions_per_class: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        size = len(tokens)
        num_partitions = partitions_per_class[classes - 1]
        arity = np.where(num_partitions > 0, classes, 1)
        partition = classes * size + (tokens >> np.uint64(1)).astype(
            np.int64
        ) % np.maximum(num_partitions, 1)
        partition_order = np.argsort(partition, kind="stable")
        partition_start = np.searchsorted(partition[partition_order], partition)
        sorted_pos = np.argsort(partition_order)
        ends_signature = sorted_pos - partition_start >= arity - 1
        max_overlap = size - np.cumsum(ends_signature) + ends_signature

        # Build each combination from its last token, adding earlier tokens from the same partition.
        last_indices = np.flatnonzero(
            ends_signature & (max_overlap >= self.least_overlap(size))
        )
        hashes = combine_hashes(np.uint64(0), tokens[last_indices])
        earliest_pos = sorted_pos[last_indices]
        signatures, overlap_bounds = [], []
        for combination_size in range(1, arity.max() + 1):
            is_complete = arity[last_indices] == combination_size
            signatures.append(hashes[is_complete])
            overlap_bounds.append(max_overlap[last_indices[is_complete]])
            num_choices = np.where(
                is_complete, 0, earliest_pos - partition_start[last_indices]
            )
            earliest_pos = concat_ranges(partition_start[last_indices], num_choices)
            hashes = combine_hashes(
                np.repeat(hashes, num_choices), tokens[partition_order[earliest_pos]]
            )
            last_indices = np.repeat(last_indices, num_choices)
        return np.concatenate(signatures), np.concatenate(overlap_bounds)
