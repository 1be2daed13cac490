"""64-bit SimHash fingerprints of sliding windows, and an index for Hamming radius search."""

from itertools import combinations

import numpy as np

from playledger.llm.ragged import find_matching_indices, concat_ranges
from playledger.llm.words import combine_hashes

_BLOCKS, _BLOCK_BITS = 4, 16


def fingerprints(
    hashes: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    width: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute the weighted SimHash of the window of ``width`` hashes at each of ``starts``.

    ``starts`` must be sorted ascending. Prefix sums make the cost per window independent of its
    width. Each ``seed`` produces an independent fingerprint.
    """
    covered_indices = concat_ranges(
        starts, np.minimum(np.diff(starts, append=len(hashes)), width)
    )
    seeded_hashes = combine_hashes(
        combine_hashes(hashes[covered_indices].view(np.uint64), np.uint64(seed)),
        np.uint64(seed),
    )
    bits = np.unpackbits(seeded_hashes.view(np.uint8)).reshape(-1, 64)
    signed_weights = (2 * bits.astype(np.int8) - 1) * weights[covered_indices, None]
    prefix_sums = np.cumulative_sum(signed_weights, axis=0, include_initial=True)
    offsets = np.searchsorted(covered_indices, starts)
    return np.packbits(prefix_sums[offsets + width] > prefix_sums[offsets]).view(
        np.uint64
    )


def _bit_flip_masks(max_flips: int) -> np.ndarray:
    """Return every block-sized mask with at most ``max_flips`` bits set."""
    bit_sets = (
        bits
        for n in range(max_flips + 1)
        for bits in combinations(range(_BLOCK_BITS), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int32)


def _block_keys(simhashes: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
    """Build each fingerprint's keys: every block, tagged with its index, XORed with every mask."""
    block_prefixes = np.arange(_BLOCKS, dtype=np.int32) << _BLOCK_BITS
    blocks = simhashes.view(np.uint16).reshape(-1, _BLOCKS) | block_prefixes
    return (blocks[:, :, None] ^ flip_masks).reshape(
        len(simhashes), _BLOCKS * len(flip_masks)
    )


class HammingIndex:
    """Multi-index hashing, based on Norouzi et al., "Fast Search in Hamming Space" (2012).

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of four
    blocks. The index enumerates all bit flips up to half that distance and each probe enumerates
    the other half, so every matching pair shares a key.
    """

    def __init__(self, simhashes: np.ndarray, radius: int):
        self.prints, self.radius = simhashes, radius
        block_radius = radius // _BLOCKS
        self.probe_flips = _bit_flip_masks(block_radius // 2)
        keys = _block_keys(simhashes, _bit_flip_masks(block_radius - block_radius // 2))
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = (order // keys.shape[1]).astype(
            np.min_scalar_type(len(simhashes))
        )

    def near(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (probe, indexed fingerprint) pairs within the radius."""
        keys = _block_keys(probes, self.probe_flips)
        probe_positions, index_positions = find_matching_indices(
            self.keys, keys.ravel()
        )
        pairs = np.unique(
            probe_positions // keys.shape[1] * len(self.prints)
            + self.owners[index_positions]
        )
        probe_ids, candidate_ids = np.divmod(pairs, len(self.prints))
        within_radius = (
            np.bitwise_count(probes[probe_ids] ^ self.prints[candidate_ids])
            <= self.radius
        )
        return probe_ids[within_radius], candidate_ids[within_radius]
