"""Tokenisation, term extraction and text scoring by term log-odds.

A token is a lowercased run of letters and digits. Its *terms* are the token itself and its *stems*:
shorter prefixes of given lengths, which let the model generalise to unseen inflections.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import TokenisedTexts, split_words
from tallyhouse.llm.segments import Segment, find_maximal_segments

STEM_MARKER = "-"

_TOKEN_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Discriminative terms with their log-odds, and a background log-odds for unmatched tokens."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float
    stem_lengths: tuple[int, ...]

    def scan(self, texts: pa.Array) -> list[tuple[int, list[Segment]]]:
        """Return each text's token count and maximal segments.

        Each token takes the score of its highest-scoring term.
        """
        tokens = tokenise(texts)
        scores = np.full(len(tokens.distinct), self.background)
        log_odds = np.append(self.log_odds, self.background)
        for terms in _iter_terms(tokens, self.stem_lengths):
            term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            scores = np.maximum(scores, log_odds[term_indices])
        bounds = np.searchsorted(tokens.owners, np.arange(len(texts) + 1)).tolist()
        scores_by_text = (
            scores[tokens.indices[start:end]] for start, end in pairwise(bounds)
        )
        return [
            (len(token_scores), find_maximal_segments(token_scores))
            for token_scores in scores_by_text
        ]


def tokenise(texts: pa.Array) -> TokenisedTexts:
    """Split texts into lowercase alphanumeric tokens using a lookup table of their code points."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = ord(
            chr(code_point).lower()[0] if chr(code_point).isalnum() else " "
        )
    normalised = char_map[code_points].tobytes().decode("utf-32-le")
    spans = pairwise(accumulate(map(len, strings), initial=0))
    return split_words(
        pa.array([normalised[start:end] for start, end in spans], pa.string())
    )


def find_token_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end character offsets of each token."""
    return [token.span() for token in _TOKEN_PATTERN.finditer(text)]


def count_terms(
    texts: pa.Array, groups: np.ndarray, group_count: int, stem_lengths: Sequence[int]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield terms and their term-by-group count matrix, for full tokens and then each stem length.

    A text counts once per term, or twice for a stem that occurs with multiple suffixes. This cap
    prevents a single text from dominating the counts.
    """
    tokens = tokenise(texts)
    text_token_pairs = pc.unique(
        tokens.owners * len(tokens.distinct) + tokens.indices
    ).to_numpy()
    text_ids, token_ids = np.divmod(text_token_pairs, max(len(tokens.distinct), 1))
    for terms in _iter_terms(tokens, stem_lengths):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[token_ids]
        pairs, pair_counts = np.unique(
            (term_ids * len(texts) + text_ids)[term_ids >= 0], return_counts=True
        )
        flat_indices = pairs // len(texts) * group_count + groups[pairs % len(texts)]
        counts = np.bincount(
            flat_indices,
            np.minimum(pair_counts, 2),
            len(encoded.dictionary) * group_count,
        )
        yield encoded.dictionary, counts.astype(np.int64).reshape(-1, group_count)


def _iter_terms(
    tokens: TokenisedTexts, stem_lengths: Sequence[int]
) -> Iterator[pa.Array]:
    """Yield the distinct tokens, then their stems of each length (null if a token is too short)."""
    words = pa.array(tokens.distinct, pa.string())
    yield words
    lengths = pc.utf8_length(words)
    for length in stem_lengths:
        stemmable = pc.if_else(pc.greater(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(stemmable, 0, length), STEM_MARKER, ""
        )
