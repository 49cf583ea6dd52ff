"""Byte-level BPE encoding and decoding using a given table of merge ranks."""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    add_computed_columns,
    get_bytes_and_offsets,
    text_or_empty,
)
from tallyhouse.llm.merge_tree import ID_TYPE, PairMerger

# Pre-tokenisation pattern of the common 50k byte-level vocabularies. Pieces are merged separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its cache of token ids once it exceeds this many pieces.
_PIECE_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token's bytes to its rank, which is also its id. All single bytes must be tokens."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Executors do not need the file."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenise each full text, adding ``token_ids`` and ``n_tokens``. No special tokens are used.

    The ids are an array or, if ``packed``, binary little-endian 32-bit integers as stored in
    training shards. A null or empty text has no tokens. Other columns and duplicate rows are
    preserved, and no shuffle is required.
    """
    merger = PairMerger(vocabulary.ranks)
    splitter = regex.compile(vocabulary.pattern)
    cache: dict[str, bytes] = {}

    def encode_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        split_texts = [
            splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        if len(cache) > _PIECE_CACHE_SIZE:
            cache.clear()
        uncached = set(
            filterfalse(cache.__contains__, chain.from_iterable(split_texts))
        )
        cache.update(
            zip(uncached, merger.merge([piece.encode() for piece in uncached]))
        )
        ids = pa.array(
            [b"".join(map(cache.__getitem__, pieces)) for pieces in split_texts],
            pa.binary(),
        )
        return ids if packed else _unpack_token_ids(ids), pc.binary_length(
            ids
        ).to_numpy() // ID_TYPE.itemsize

    schema_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return add_computed_columns(
        documents, text_or_empty(text_column), encode_texts, schema_ddl
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode an array of token ids, or packed ids, into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. An empty sequence gives
    empty bytes. The result is null if the sequence is null, or any id is null or out of vocabulary.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())

    def decode_ids(values: pa.Array) -> tuple[pa.Array]:
        id_lists = (
            values if pa.types.is_list(values.type) else _unpack_token_ids(values)
        )
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        grouped = pa.ListArray.from_arrays(
            np.append(0, end_offsets), token_bytes, mask=values.is_null()
        )
        return (pc.binary_join(grouped, b""),)

    return add_computed_columns(encoded, col(ids_column), decode_ids, "decoded binary")


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    ids = data.view(ID_TYPE).astype(np.int32)
    return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, ids)
