"""Tests for BPE encoding against tiktoken and a brute-force reference, and for exact round trips."""

import hashlib
import itertools
import random
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from tallyhouse.llm import bpe
from tallyhouse.llm.merge_tree import ID_TYPE, PairMerger
from tallyhouse.llm.queries import read_default_vocabulary, token_digests
from tests.compare import collect_rows
from tests.llm.builders import collect_by_doc_id, make_corpus, generate_text, table


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return read_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in itertools.pairwise(parts)]
        candidates = [
            (ranks[token], idx) for idx, token in enumerate(pairs) if token in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, idx = min(candidates)
        parts[idx : idx + 2] = [pairs[idx]]


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first_for_single_and_batched_input(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(t) for size in (2, 3, 4, 5) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [bytes(rng.choices(b"aab", k=rng.randrange(70))) for _ in range(600)]
    expected = [
        np.array(reference_bpe_encode(piece, ranks), ID_TYPE).tobytes()
        for piece in pieces
    ]
    merger = PairMerger(ranks)
    assert merger.merge(pieces) == expected
    assert [merger.merge([piece])[0] for piece in pieces] == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "it's  I'LL \n\n x \t",
        "<|endoftext|>",
        "😀東京 ٣²",
        "\0\x1c \x1f\x85a",
    ]
    texts += [
        "a" * 20_000,
        " " * 999,
        generate_text(rng, 300_000, "east"),
        "same",
        "same",
    ]
    texts += ["".join(f"a{chr(n)} {chr(n)}1" for n in range(0x860))]
    encoded = bpe.encode(
        make_corpus(spark, texts).selectExpr("*", "'x' AS token_ids"), vocabulary
    )
    rows = bpe.decode(encoded, vocabulary).toArrow().sort_by("doc_id").to_pylist()
    for text, row in zip(texts, rows, strict=True):
        assert row["token_ids"] == expected_ids(text or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == (text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [50_256], [10**9], [127]]
    df = table(
        spark, "doc_id bigint, token_ids array<int>", list(enumerate(token_id_lists))
    )
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == [
        b"ab",
        b"",
        *[None] * 5,
        b"\xc3",
    ]


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(make_corpus(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_token_digests_match_reference_on_sample_data(spark, sample_data, expected_ids):
    expected = {}
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        packed_ids, text_bytes = (
            struct.pack(f"<{len(ids)}I", *ids),
            row["text"].encode(),
        )
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text_bytes)
        )
        expected[row["doc_id"], len(ids), *digests] = 1
    assert collect_rows(token_digests(spark, sample_data)) == expected
