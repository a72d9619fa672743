"""Extract the main text of web pages by finding the maximum-scoring subsequence.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009): words score positive and tags negative, and one linear scan finds the
contiguous region with the highest sum. Regions are aligned to block boundaries. Separate weights
apply to words *outside* the page's article markup and, on pages without such markup, to *stray*
words: those whose container type differs from that of the container with the most text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from spotledger.llm.batches import with_computed_columns
from spotledger.llm.frames import deterministic_uniform, sanitize_text
from spotledger.llm.html_blocks import Block, Token, parse_blocks
from spotledger.operators.sizing import known_input_bytes

Weights = Mapping[Token, float]

# Initial weights, relative to one word. Token types with no training errors keep these values.
PRIOR_WEIGHTS: Weights = {
    Token.WORD: 1.0,
    Token.TITLE_WORD: 5.0,
    Token.LINK_WORD: 0.05,
    Token.STRAY_WORD: 0.06,
    Token.OUTSIDE_WORD: 0.001,
    Token.INLINE_TAG: -0.05,
    Token.LINK_TAG: -0.5,
    Token.TEXT_TAG: -0.25,
    Token.LIST_TAG: -0.25,
    Token.LAYOUT_TAG: -4.0,
    Token.FURNITURE_TAG: -2.0,
    Token.OUTSIDE_TAG: -8.0,
}
MIN_WEIGHT = 0.001
# Multiplier for the containers of the title and the next block when choosing the main container.
_TITLE_BOOST = 4
_PROSE_TOKENS = frozenset([Token.WORD, Token.TITLE_WORD, Token.STRAY_WORD])


class _Step(NamedTuple):
    """Token counts for the gap before a block and for the block itself."""

    gap: Mapping[Token, int]
    tokens: Mapping[Token, int]


def extract_main_text(pages: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its ``n_chars``, without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. Null and
    boilerplate-only pages produce empty text. Ties are resolved in favour of the first region.
    """

    def extract_batch(batch: pa.Array) -> list[list]:
        texts = [extract_page_text(html, weights) for html in batch.to_pylist()]
        return [texts, list(map(len, texts))]

    return with_computed_columns(
        pages, sanitize_text("html"), "text string, n_chars long", extract_batch
    )


def extract_page_text(html: str, weights: Weights = PRIOR_WEIGHTS) -> str:
    """Extract the main text of one page. Link-only blocks are always dropped as navigation."""
    blocks = parse_blocks(html)
    steps = _build_steps(blocks)
    region = _find_best_region(steps, weights)
    return " ".join(
        blocks[i].text for i in region if not _PROSE_TOKENS.isdisjoint(steps[i].tokens)
    )


def fit_weights(
    pages: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 100_000,
    epochs: int = 5,
) -> Weights:
    """Learn weights from at most ``max_pages`` labelled pages, sampled by a hash of their ``html``.

    Labels come from the ``main_text`` column or, if it is missing, from each page's ``article`` or
    ``main`` element. Each page is also trained on with that markup ignored, so that the weights
    generalise to pages without it. Returns ``PRIOR_WEIGHTS`` if no page has a label.
    """
    html = sanitize_text("html")
    if "main_text" in pages.columns:
        labelled = pages.filter(col("main_text").isNotNull())
        label = sanitize_text("main_text")
    else:
        labelled = pages.filter(html.rlike(r"(?i)<(article|main)\b"))
        label = lit(None)
    # Downsample large tables first, since every task returns its own top-N pages.
    sample_fraction = max_pages * max_page_bytes / max(known_input_bytes(pages), 1)
    sample = (
        labelled.filter(octet_length(html) <= max_page_bytes)
        .select(html.alias("html"), label.cast("string").alias("label"))
        .withColumn("lot", deterministic_uniform(col("html")))
        .filter(col("lot") < sample_fraction)
        .orderBy("lot", "label")
        .take(max_pages)
    )
    examples = []
    for page in sample:
        blocks = parse_blocks(page.html)
        if true_region := _find_labelled_region(blocks, page.label):
            examples += [
                (_build_steps(blocks), true_region),
                (_build_unmarked_steps(blocks), true_region),
            ]
    return _train_perceptron(examples * epochs)


def _build_steps(blocks: Sequence[Block]) -> list[_Step]:
    best_mark = max((block.mark for block in blocks), default=0)
    if not best_mark:
        return _build_unmarked_steps(blocks)
    steps, was_inside = [], False
    for block in blocks:
        tokens, is_inside = block.tokens, block.mark == best_mark
        if not is_inside:
            n_words = sum(count for token, count in tokens.items() if _is_word(token))
            tokens = {
                Token.OUTSIDE_WORD: n_words,
                Token.OUTSIDE_TAG: 1 + tokens.total() - n_words,
            }
        # Layout tags inside a marked article do not signal the end of the article.
        is_gap_inside = is_inside and was_inside
        gap = (
            {Token.TEXT_TAG: 1}
            if is_gap_inside
            else {Token.OUTSIDE_TAG: block.gap.total()}
        )
        steps.append(_Step(gap, tokens))
        was_inside = is_inside
    return steps


def _build_unmarked_steps(blocks: Sequence[Block]) -> list[_Step]:
    container_scores: Counter[tuple[int, int]] = Counter()
    title_indices = [
        i for i, block in enumerate(blocks) if Token.TITLE_WORD in block.tokens
    ]
    title_containers = {
        block.container for i in title_indices for block in blocks[i : i + 2]
    }
    for block in blocks:
        boost = _TITLE_BOOST if block.container in title_containers else 1
        container_scores[block.container] += boost * block.tokens[Token.WORD]
    main_container_type, _ = max(
        container_scores, key=container_scores.get, default=(0, 0)
    )
    steps = []
    for block in blocks:
        tokens = dict(block.tokens)
        if block.container[0] != main_container_type and Token.WORD in tokens:
            tokens[Token.STRAY_WORD] = tokens.pop(Token.WORD)
        steps.append(_Step(block.gap, tokens))
    return steps


def _find_best_region(steps: Sequence[_Step], weights: Weights) -> range:
    """Find the top-scoring region with Kadane's algorithm. It is empty if no score is positive."""
    best_region = range(0)
    best_score = 0.0
    start = 0
    score = 0.0
    for i, step in enumerate(steps):
        score += _score(step.gap, weights)
        if score <= 0:
            start, score = i, 0.0
        score += _score(step.tokens, weights)
        if score > best_score:
            best_region = range(start, i + 1)
            best_score = score
    return best_region


def _find_labelled_region(blocks: Sequence[Block], label: str | None) -> range:
    """Find the longest run of blocks in the label, or in the article markup if there is no label."""
    if label is None:
        best_mark = max([1, *(block.mark for block in blocks)])
        content_mask = [block.mark == best_mark for block in blocks]
    else:
        padded_label = f" {' '.join(label.split())} "
        content_mask = [f" {block.text} " in padded_label for block in blocks]
    steps = [
        _Step(
            {}, {Token.WORD: len(block.text)} if is_content else {Token.OUTSIDE_TAG: 1}
        )
        for block, is_content in zip(blocks, content_mask)
    ]
    return _find_best_region(steps, {Token.WORD: 1.0, Token.OUTSIDE_TAG: float("-inf")})


def _train_perceptron(examples: Sequence[tuple[Sequence[_Step], range]]) -> Weights:
    """Train an averaged passive-aggressive perceptron, keeping words positive and tags negative."""
    weights = dict(PRIOR_WEIGHTS)
    weight_sums = Counter(PRIOR_WEIGHTS)
    for steps, true_region in examples:
        count_diff = _count_region_tokens(steps, true_region)
        count_diff.subtract(
            _count_region_tokens(steps, _find_best_region(steps, weights))
        )
        if squared_norm := sum(count**2 for count in count_diff.values()):
            learning_rate = (0.1 - _score(count_diff, weights)) / squared_norm
            for token, count in count_diff.items():
                sign = 1 if _is_word(token) else -1
                weights[token] = sign * max(
                    sign * (weights[token] + learning_rate * count), MIN_WEIGHT
                )
        weight_sums.update(weights)
    return {token: weight_sums[token] / (len(examples) + 1) for token in Token}


def _count_region_tokens(steps: Sequence[_Step], region: range) -> Counter[Token]:
    token_counts: Counter[Token] = Counter()
    for i in region:
        token_counts.update(steps[i].tokens)
        if i > region.start:
            token_counts.update(steps[i].gap)
    return token_counts


def _score(token_counts: Mapping[Token, int], weights: Weights) -> float:
    return sum(weights[token] * count for token, count in token_counts.items())


def _is_word(token: Token) -> bool:
    return token <= Token.OUTSIDE_WORD
