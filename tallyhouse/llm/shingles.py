"""Word shingle sets, bottom-k sketches and in-memory clustering by Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import extend_hash, mix64, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. ``percent`` is the minimum shingle Jaccard similarity.

    A sketch holds a set's ``sketch_size`` smallest hashes. ``miss_rate`` bounds the sketch filter's
    false negative rate for pairs at the threshold; the rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-5

    def lowest_estimate(self) -> float:
        """Return the Jaccard estimate below which a pair is pruned, using a Chernoff bound."""
        threshold = min(self.percent / 100, 0.999)
        for overlap in range(math.floor(threshold * self.sketch_size), 0, -1):
            estimate = overlap / self.sketch_size
            kl_divergence = estimate * math.log(estimate / threshold) + (
                1 - estimate
            ) * math.log((1 - estimate) / (1 - threshold))
            if math.exp(-self.sketch_size * kl_divergence) <= self.miss_rate:
                return estimate
        raise ValueError("sketch_size is too small for this percent and miss_rate")


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII case is ignored. A text shorter than ``width`` has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(words.owners) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.owners)) + words.owners * width] = words.hashes[
        words.indices
    ]
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = extend_hash(hashes, padded[offset : offset - width])
    hashes = mix64(hashes).view(np.int64)
    starts = np.cumsum(lengths + width) - lengths - width
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [_sorted_unique(hashes[start:end]) for start, end in zip(starts, ends)]


def merge_similar(
    sets: list[np.ndarray],
    labels: np.ndarray,
    similarity: SimilarityConfig,
    leaders: int = 0,
) -> np.ndarray:
    """Assign each connected component of similar sets its smallest label.

    Sets that already share a label are skipped, so a cluster of near-duplicates takes linear time.
    If ``leaders`` is nonzero, only the first ``leaders`` sets are compared, and only with the rest.
    """
    comparator = _ShingleSetComparator(sets, similarity)
    labels = labels.copy()
    for index in range(leaders or len(sets) - 1):
        start = max(index + 1, leaders)
        candidates = start + np.flatnonzero(labels[start:] != labels[index])
        for predicate in (
            comparator.sizes_allow,
            comparator.sketches_allow,
            comparator.are_similar,
        ):
            if len(candidates):
                candidates = candidates[predicate(index, candidates)]
        if len(candidates):
            matched_labels = labels[np.append(candidates, index)]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


class _ShingleSetComparator:
    """One-to-many set comparison. Hashes are mapped to dense ranks so they can index a mask."""

    def __init__(self, sets: list[np.ndarray], similarity: SimilarityConfig):
        self.percent = similarity.percent
        self.lowest = similarity.lowest_estimate()
        self.sizes = np.array([len(shingles) for shingles in sets])
        unique_hashes, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ranks, np.cumsum(self.sizes)[:-1])
        self.padding = len(unique_hashes)
        self.mask = np.zeros(self.padding + 1, bool)
        self.sketches = np.full((len(sets), similarity.sketch_size), self.padding)
        for sketch, members in zip(self.sketches, self.sets):
            sketch[: len(members)] = members[: len(sketch)]

    def sizes_allow(self, index: int, candidates: np.ndarray) -> np.ndarray:
        size = self.sizes[index]
        sizes = self.sizes[candidates]
        return 100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)

    def sketches_allow(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Check the Jaccard estimate, using values up to the smaller of the two sketch maxima."""
        sketch = self.sketches[index]
        sketches = self.sketches[candidates]
        limits = np.minimum(sketches[:, -1], min(sketch[-1], self.padding - 1))
        overlap = self._among(sketch[sketch < self.padding], sketches).sum(axis=1)
        combined_sizes = np.searchsorted(sketch, limits, "right")
        combined_sizes += (sketches <= limits[:, None]).sum(axis=1)
        return overlap >= self.lowest * (combined_sizes - overlap)

    def are_similar(self, index: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self.sizes[candidates]
        hits = self._among(
            self.sets[index],
            np.concatenate([self.sets[i] for i in candidates.tolist()]),
        )
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * overlap >= self.percent * (self.sizes[index] + sizes - overlap)

    def _among(self, members: np.ndarray, values: np.ndarray) -> np.ndarray:
        self.mask[members] = True
        is_member = self.mask[values]
        self.mask[members] = False
        return is_member


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
