"""Main text extraction from web pages using two-pass block classification.

The method follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
The first pass labels each block by its length, link density and stop-word density. The second
resolves undecided blocks from the labels of their nearest decided neighbours. Markup that
identifies boilerplate or the article narrows down the blocks considered in the second pass.
"""

import enum
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import add_computed_columns, text_or_empty
from tallyhouse.llm.page_blocks import HEADINGS, Block, split_page
from tallyhouse.llm.page_layout import find_article, find_boilerplate

# The most common function words in English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his
    if in into is it its more not of on or she so than that the their there they this to was we were
    when which who will with would you

    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wird zu zum zur

    à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas
    plus pour que qui sa se ses son sont sur un une vous

    a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se
    sin sobre son su sus un una y""".split()
)
_PUNCTUATION = ".,;:!?¡¿\"'()«»“”„"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters, and stop words must be lowercase."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    low_link_density: float = 0.25
    high_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(enum.Enum):
    BAD = enum.auto()
    DOUBTFUL = enum.auto()
    LIKELY = enum.auto()
    GOOD = enum.auto()


def extract_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, each page's article blocks joined by spaces, and its length ``n_chars``.

    Each page is processed independently and in full, without a shuffle. Null or empty HTML and
    pages with no article produce an empty string. Other columns and duplicate rows are preserved.
    """

    def extract_batch(html: pa.Array) -> tuple[list[str], list[int]]:
        texts = [extract_page_text(page, thresholds) for page in html.to_pylist()]
        return texts, [len(text) for text in texts]

    return add_computed_columns(
        pages, text_or_empty(html_column), extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single page."""
    blocks, elements = split_page(html)
    is_boilerplate = find_boilerplate(blocks, elements)
    labels = [
        BlockLabel.BAD if excluded else classify_block(block, thresholds)
        for block, excluded in zip(blocks, is_boilerplate)
    ]
    content_lengths = [
        0 if label is BlockLabel.BAD else len(block.text)
        for block, label in zip(blocks, labels)
    ]
    if article := find_article(blocks, elements, content_lengths):
        content_indices = [i for i in article if not is_boilerplate[i]]
        blocks, labels = [blocks[i] for i in content_indices], [
            labels[i] for i in content_indices
        ]
    labels = propagate_labels(blocks, labels, within_article=bool(article))
    return " ".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def classify_block(block: Block, thresholds: BlockThresholds) -> BlockLabel:
    """Classify a block using only its own features (first pass)."""
    if block.link_density > thresholds.high_link_density:
        return BlockLabel.BAD
    if len(block.text) < thresholds.short_length:
        return BlockLabel.DOUBTFUL
    words = [word.strip(_PUNCTUATION) for word in block.text.lower().split()]
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if stop_density < thresholds.low_stop_density:
        return BlockLabel.DOUBTFUL
    is_good = (
        len(block.text) >= thresholds.long_length
        and stop_density >= thresholds.high_stop_density
        and block.link_density <= thresholds.low_link_density
    )
    return BlockLabel.GOOD if is_good else BlockLabel.LIKELY


def propagate_labels(
    blocks: list[Block], labels: list[BlockLabel], within_article: bool
) -> list[BlockLabel]:
    """Label undecided blocks from the nearest decided block on either side (second pass).

    A likely block, or a sibling of a good one, is kept if it has a good neighbour or is inside an
    article. A doubtful block needs two good neighbours, or only the following one if it is a
    heading. Article boundaries count as good neighbours, and page boundaries as bad ones.
    """
    labels, boundary_label = list(labels), (
        BlockLabel.GOOD if within_article else BlockLabel.BAD
    )
    candidate_labels = (
        (BlockLabel.LIKELY, BlockLabel.DOUBTFUL)
        if within_article
        else (BlockLabel.LIKELY,)
    )
    seed_candidates = [i for i, label in enumerate(labels) if label in candidate_labels]
    if seed_candidates and BlockLabel.GOOD not in labels:
        labels[max(seed_candidates, key=lambda i: (len(blocks[i].text), i))] = (
            BlockLabel.GOOD
        )

    sibling_keys = [(block.element.parent, block.element.tag) for block in blocks]
    good_sibling_keys = {
        key for key, label in zip(sibling_keys, labels) if label is BlockLabel.GOOD
    }
    for i, neighbours in _find_undecided_blocks(labels, boundary_label):
        if (
            labels[i] is BlockLabel.LIKELY
            or sibling_keys[i] in good_sibling_keys
            or blocks[i].element.tag == "h1"
        ):
            labels[i] = (
                BlockLabel.GOOD
                if within_article or BlockLabel.GOOD in neighbours
                else BlockLabel.BAD
            )
    for i, (before, after) in _find_undecided_blocks(labels, boundary_label):
        inherits_next_label = (
            before is BlockLabel.GOOD or blocks[i].element.tag in HEADINGS
        )
        labels[i] = after if inherits_next_label else BlockLabel.BAD
    return labels


def _find_undecided_blocks(
    labels: list[BlockLabel], boundary_label: BlockLabel
) -> list[tuple[int, tuple[BlockLabel, BlockLabel]]]:
    """Return each undecided block's index with the nearest decided labels before and after it."""
    decided = (BlockLabel.GOOD, BlockLabel.BAD)

    def forward_fill(sequence: list[BlockLabel]) -> list[BlockLabel]:
        return list(
            accumulate(
                [boundary_label, *sequence],
                lambda last, label: label if label in decided else last,
            )
        )

    before = forward_fill(labels)
    after = forward_fill(labels[::-1])[::-1]
    return [
        (i, (before[i], after[i]))
        for i, label in enumerate(labels)
        if label not in decided
    ]
