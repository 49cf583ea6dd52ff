"""Running NumPy code over Arrow columns inside tasks, a bounded chunk at a time."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 2 * 2**20


def text_or_empty(column: str) -> Column:
    """A column as text, empty for null, with U+FFFD for any bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def add_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
) -> DataFrame:
    """Add the columns that ``fields`` declares, replacing any of the same names.

    ``compute`` gets a chunk of ``source`` values and returns a sequence of results per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(values):
                results = zip(compute(values[chunk]), arrow_fields, strict=True)
                columns = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Without this mark, a filter on one of the new columns would compute them a second time.
    once = arrow_udf(derive, schema).asNondeterministic()
    holder = f"derived_{uuid.uuid4().hex}"
    derived = rows.select("*", once(source).alias(holder)).drop(*schema.names)
    return derived.select("*", f"{holder}.*").drop(holder)


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Cut texts or lists into runs of at most ``CHUNK_SIZE`` bytes or items, plus one value."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // CHUNK_SIZE, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(values)]))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some texts or binary values, and the offsets at which each starts and ends."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that mixes all bits: the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hash(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element each."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + following


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of some texts in order: the n-th is ``distinct[indices[n]]`` in ``owners[n]``."""

    distinct: list[str]
    hashes: np.ndarray
    indices: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split at ASCII white space. Each distinct word is hashed once."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, distinct)), np.uint64
    )
    owners = pc.list_parent_indices(lists).filter(is_word)
    return TokenisedTexts(
        distinct, hashes, encoded.indices.to_numpy(), owners.to_numpy()
    )
