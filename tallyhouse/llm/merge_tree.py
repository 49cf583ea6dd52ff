"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a text piece.

The leaf at a token's first byte stores the rank of its pair with the next active token, with the
leaf's position in the low bits. Internal nodes store minima, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves and their paths to the root, so n bytes take
O(n log n) time.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

# The dtype used to pack token ids into bytes.
ID_TYPE = np.dtype("<u4")

_NO_RANK = 2**30
_SHIFT = 32
_LOW_BITS = 2**_SHIFT - 1
# Minimum number of similar-length pieces for which the vectorised NumPy merge is faster.
_CROWD = 24
_LEAVES_PER_BATCH = 2**16


class PairMerger:
    """Encodes text pieces as token ids. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << _SHIFT | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)]
        ).T.copy()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed token ids. Pieces already in the vocabulary are not split."""
        packed = {b"": b""}
        pieces_by_width = defaultdict(list)
        for piece in filter(None, pieces):
            if piece in self._ranks:
                packed[piece] = self._ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            else:
                pieces_by_width[1 << (len(piece) + 1).bit_length()].append(piece)
        for width, bucket in pieces_by_width.items():
            batch_size = max(_LEAVES_PER_BATCH // width, 1)
            for batch in (
                bucket[i : i + batch_size] for i in range(0, len(bucket), batch_size)
            ):
                if len(batch) >= _CROWD:
                    packed.update(zip(batch, self._merge_together(batch, width)))
                else:
                    packed.update(zip(batch, map(self._merge_alone, batch)))
        return [packed[piece] for piece in pieces]

    def _merge_alone(self, piece: bytes) -> bytes:
        size, get_rank = len(piece), self._ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def compute_leaf(start: int) -> int:
            end = next_pos[next_pos[start]]
            rank = get_rank(piece[start:end], _NO_RANK) if end <= size else _NO_RANK
            return rank << _SHIFT | start

        def update_tree(position: int, value: int) -> None:
            node = size + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        tree = [0] * size + [compute_leaf(start) for start in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> _SHIFT != _NO_RANK:
            left = tree[1] & _LOW_BITS
            right = next_pos[left]
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_tree(right, _NO_RANK << _SHIFT)
            update_tree(left, compute_leaf(left))
            if left:
                update_tree(prev_pos[left], compute_leaf(prev_pos[left]))

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return np.array(ids, ID_TYPE).tobytes()

    def _merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Run a vectorised merge over many pieces, storing their trees as subtrees of one array.

        Each piece has ``width`` positions, of which the first and the last are always padding.
        """
        lengths = np.array([len(piece) for piece in pieces])
        first_root = 1 << len(pieces).bit_length()
        first_leaf = first_root * width
        ids = np.full((len(pieces), width), _NO_RANK)
        is_filled = np.arange(width - 1) < lengths[:, None]
        ids[:, 1:][is_filled] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        ids, positions = ids.ravel(), np.arange(ids.size)
        next_pos, prev_pos = positions + 1, positions - 1

        def compute_leaves(starts: np.ndarray) -> np.ndarray:
            pairs = ids[starts] << _SHIFT | ids[next_pos[starts]]
            indices = np.searchsorted(self._pairs, pairs)
            ranks = np.where(
                self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
            )
            return ranks << _SHIFT | starts

        def update_tree(starts: np.ndarray) -> None:
            nodes = first_leaf + starts
            tree[nodes] = compute_leaves(starts)
            for _ in range(width.bit_length() - 1):
                minima = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = minima

        tree = np.full(first_leaf + ids.size, _NO_RANK << _SHIFT)
        update_tree(positions[ids != _NO_RANK])
        roots = first_root + np.arange(len(pieces))
        while len(roots := roots[tree[roots] >> _SHIFT != _NO_RANK]):
            left = tree[roots] & _LOW_BITS
            right = next_pos[left]
            ids[left], ids[right] = tree[roots] >> _SHIFT, _NO_RANK
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_tree(np.concatenate([prev_pos[left], left, right]))

        is_active = ids != _NO_RANK
        packed = ids[is_active].astype(ID_TYPE).tobytes()
        ends = (np.cumsum(is_active)[width - 1 :: width] * ID_TYPE.itemsize).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]
