"""A static membership filter for 64-bit keys: under ten bits per key, about 1/256 false positives.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). Each key maps
to one cell in each of three consecutive segments, and the three cells XOR to its fingerprint.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import mix64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with rare false positives and no false negatives."""
        cell_indices, fingerprints = self.locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three cell indices and the fingerprint of each key."""
        key_hash = mix64(mix64(keys.astype(np.uint64)) + np.uint64(self.seed))
        offset_hash = mix64(key_hash).view(np.int64)
        num_segments = len(self.cells) // self.segment_length - 2
        segment = (key_hash >> np.uint64(8)).view(np.int64) % num_segments
        steps = np.arange(3)
        offsets = (offset_hash[:, None] >> (21 * steps)) & (self.segment_length - 1)
        return (
            segment[:, None] + steps
        ) * self.segment_length + offsets, key_hash.astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``. Duplicates and key order do not affect the result."""
    keys = np.unique(keys)
    # Sizing formulas from the paper for a 3-wise filter.
    size = max(len(keys), 2)
    segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
    capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    cell_count = max(math.ceil(capacity / segment_length), 3) * segment_length

    for seed in itertools.count():
        fuse = FuseFilter(seed, segment_length, np.zeros(cell_count, np.uint8))
        cell_indices, fingerprints = fuse.locate(keys)
        layers = _peel(cell_indices, cell_count)
        if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
            for key_indices, singleton_cells in reversed(layers):
                partial_xor = np.bitwise_xor.reduce(
                    fuse.cells[cell_indices[key_indices]], axis=1
                )
                fuse.cells[singleton_cells] = fingerprints[key_indices] ^ partial_xor
            return fuse


def _peel(
    cell_indices: np.ndarray, cell_count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton cells, returning the key and cell indices per layer."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=cell_count)
    key_index_sums = np.zeros(cell_count, np.int64)
    np.add.at(
        key_index_sums, cell_indices.ravel(), np.arange(len(cell_indices)).repeat(3)
    )
    layers, changed_cells = [], np.arange(cell_count)
    while len(singleton_cells := changed_cells[key_counts[changed_cells] == 1]):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((key_indices, singleton_cells[first_indices]))
        changed_cells = cell_indices[key_indices].ravel()
        np.subtract.at(key_counts, changed_cells, 1)
        np.subtract.at(key_index_sums, changed_cells, key_indices.repeat(3))
    return layers
