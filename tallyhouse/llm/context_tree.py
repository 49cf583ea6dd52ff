"""Byte-level prediction by partial matching (PPM) with static counts.

Escapes follow method C with full exclusion; see Moffat, "Implementing the PPM Data Compression
Scheme" (1990). An *n-gram* packs a byte and its preceding context into an integer, using nine bits
per symbol, with the latest in the lowest bits and 0 as padding before the start of a text. A *key*
is an n-gram suffix prefixed with a 1 bit, so that keys of different orders never collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import CHUNK_SIZE, get_bytes_and_offsets

SYMBOL_BITS = 9
MAX_ORDER = 5


def leading_bit(order: int) -> int:
    """Return the prefix bit for the key of a byte with ``order`` bytes of context."""
    return 1 << SYMBOL_BITS * (order + 1)


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, with each chunk's count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), 2 * CHUNK_SIZE):
        size = min(2 * CHUNK_SIZE, len(data) - start)
        symbols = padded[start : start + size + order].astype(np.int16) + 1
        ngrams = np.zeros(size, np.int64)
        for step in range(order + 1):
            ngrams <<= SYMBOL_BITS
            ngrams |= symbols[step : step + size]
        for context_length in range(order):
            indices = offsets + context_length - start
            ngrams[indices[(indices >= 0) & (indices < size)]] &= (
                leading_bit(context_length) - 1
            )
        yield ngrams, np.diff(np.clip(offsets, start, start + size))


class ContextTree:
    """One language's contexts of every order and their next-byte counts, stored as sorted arrays.

    For each key, ``keys`` must also contain the key with one less byte of context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(keys)
        self.order = order
        self.keys = keys[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, context_ids = np.unique(
            self.keys >> SYMBOL_BITS, return_inverse=True
        )
        self.totals = np.bincount(context_ids, self.counts)
        self.escapes = np.bincount(context_ids)
        self.unseen_bytes = 256 - np.count_nonzero(self.keys < 2 * leading_bit(0))
        # Counts of each context's bytes at the next lower order, which are excluded after an escape.
        lower_order_counts = np.zeros(len(keys))
        for current_order in range(1, order + 1):
            mask = self.keys // leading_bit(current_order) == 1
            indices, _ = _search_sorted(
                self.keys, _encode_ngram_keys(self.keys[mask], current_order - 1)
            )
            lower_order_counts[mask] = self.counts[indices]
        self.ruled_out = np.bincount(context_ids, lower_order_counts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits, excluded = np.zeros((2, len(ngrams)))
        is_coded = np.zeros(len(ngrams), bool)
        for order in range(self.order, -1, -1):
            pending = np.flatnonzero(~is_coded)
            keys = _encode_ngram_keys(ngrams[pending], order)
            context_ids, has_context = _search_sorted(
                self.contexts, keys >> SYMBOL_BITS
            )
            pending = pending[has_context]
            context_ids = context_ids[has_context]
            indices, is_seen = _search_sorted(self.keys, keys[has_context])
            total_counts = (
                self.totals[context_ids] - excluded[pending] + self.escapes[context_ids]
            )
            symbol_counts = np.where(
                is_seen, self.counts[indices], self.escapes[context_ids]
            )
            bits[pending] += np.log2(total_counts / symbol_counts)
            excluded[pending], is_coded[pending] = self.ruled_out[context_ids], is_seen
        bits[~is_coded] += np.log2(self.unseen_bytes)
        return bits


def _encode_ngram_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (leading_bit(order) - 1) | leading_bit(order)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
