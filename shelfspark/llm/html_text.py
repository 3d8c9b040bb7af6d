"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Blocks of the same type share a tag path. Article paths contain long, punctuated text, while menu
paths contain short links. Paths are kept or dropped as a whole, so a one-word paragraph is kept
with its siblings. Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.html_blocks import (
    ARTICLE,
    HEADER,
    MAIN,
    PLAIN,
    SUSPECT,
    Block,
    TagPath,
    parse_blocks,
)
from shelfspark.llm.texts import text_or_empty

PUNCTUATION = ".,;:!?。，、！？"
# Weight of text outside the article, on pages that explicitly mark one.
OUTSIDE_ARTICLE_WEIGHT = 0.01
# Boost for text in a headline's container, so it outranks equally prose-heavy comments elsewhere.
HEADLINE_WEIGHT = 8


def with_scored_blocks(pages: DataFrame, output_col: str = "blocks") -> DataFrame:
    """Add or replace a column with the `text` and `score` (0 to 1) of each block of `html`."""

    @F.arrow_udf("array<struct<text: string, score: double>>")
    def score_blocks(html_batch: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct([("text", pa.string()), ("score", pa.float64())])
        )
        return pa.array(
            (_score_page(html.as_py()) for html in html_batch),
            result_type,
            size=len(html_batch),
        )

    return pages.withColumn(output_col, score_blocks(text_or_empty("html")))


def with_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add or replace `text` with the blocks of the full `html` that score at least `threshold`.

    Blocks are joined with a space in document order. Null, empty and boilerplate-only pages yield
    an empty string, and text without markup is a single block. Paths with equal scores are kept or
    dropped together. All rows and other columns are preserved, so duplicate pages are not removed
    and empty input returns no rows.
    """
    content_blocks = F.filter("text", lambda block: block["score"] >= threshold)
    return with_scored_blocks(pages, "text").withColumn(
        "text", F.array_join(content_blocks["text"], " ")
    )


def _score_page(html: str) -> list[tuple[str, float]]:
    """Score each block by its tag path: combine the ratios, smooth them and penalise link text."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return []
    n_blocks, chars, prose_chars, text_ratio, punctuation_ratio = (
        _compute_path_statistics(blocks, len(paths))
    )
    paths = _propagate_page_regions(
        _flag_nested_replies(paths, prose_chars), prose_chars
    )
    weights = _compute_region_weights(paths, prose_chars)
    raw_scores = (
        weights * prose_chars * np.log1p(text_ratio) * (1 + np.log1p(punctuation_ratio))
    )
    scores = (
        _smooth_scores(paths, raw_scores, n_blocks)
        * (weights > 0)
        * prose_chars
        / np.maximum(chars, 1)
    )
    normalised_scores = (scores / (scores.max() or 1)).tolist()
    return [(block.text, normalised_scores[block.path]) for block in blocks]


def _compute_path_statistics(blocks: list[Block], n_paths: int) -> list[np.ndarray]:
    """Return per-path block, character and non-link character counts, followed by two ratios.

    The text and punctuation ratios are the mean length and mean punctuation count per block. Both
    are weighted by non-link length, so a few short paragraphs do not make an article look like a
    menu.
    """
    path_indices = [block.path for block in blocks]
    chars = np.array([len(block.text) for block in blocks])
    prose_chars = chars - [block.link_chars for block in blocks]
    punctuation_counts = np.array(
        [sum(map(block.text.count, PUNCTUATION)) for block in blocks]
    )
    totals = [
        np.bincount(path_indices, metric, n_paths)
        for metric in (None, chars, prose_chars)
    ]
    weighted_sums = [
        np.bincount(path_indices, prose_chars * metric, n_paths)
        for metric in (prose_chars, punctuation_counts)
    ]
    return [*totals, *(weighted_sums / np.maximum(totals[-1], 1))]


def _flag_nested_replies(
    paths: list[TagPath], prose_chars: np.ndarray
) -> list[TagPath]:
    """Flag an article as SUSPECT if it is nested in one that has its own headline and prose.

    By HTML convention, nested articles are replies to the enclosing article.
    """
    has_headline = [path.is_headline for path in paths]
    has_prose = ((prose_chars > 0) & ~np.array(has_headline)).tolist()
    for path_idx in range(len(paths) - 1, 0, -1):
        parent, region, _ = paths[path_idx]
        has_headline[parent] |= has_headline[path_idx] and region != ARTICLE
        has_prose[parent] |= has_prose[path_idx] and region == PLAIN
    updated_paths = paths[:1]
    in_main_article = [False]
    for path_idx, path in enumerate(paths[1:], start=1):
        is_article = path.part == ARTICLE
        is_nested = in_main_article[path.parent]
        updated_paths.append(
            path._replace(part=SUSPECT) if is_article and is_nested else path
        )
        in_main_article.append(
            is_nested or (is_article and has_headline[path_idx] and has_prose[path_idx])
        )
    return updated_paths


def _propagate_page_regions(
    paths: list[TagPath], prose_chars: np.ndarray
) -> list[TagPath]:
    """Resolve each path's page region from its own element and all its ancestors.

    A SUSPECT element containing a headline and most of the other prose is treated as a wrapper.
    """
    has_headline = np.array([path.is_headline for path in paths])
    subtree_prose = prose_chars * ~has_headline
    for path_idx in range(len(paths) - 1, 0, -1):
        has_headline[paths[path_idx].parent] |= has_headline[path_idx]
        subtree_prose[paths[path_idx].parent] += subtree_prose[path_idx]
    wrapper_mask = has_headline & (2 * subtree_prose > subtree_prose[0])
    resolved_paths = paths[:1]
    for path, is_wrapper in zip(paths[1:], wrapper_mask[1:], strict=True):
        parent_region = resolved_paths[path.parent].part
        treat_as_plain = (path.part == SUSPECT and is_wrapper) or (
            path.part == HEADER and parent_region >= MAIN
        )
        region = PLAIN if treat_as_plain else path.part
        is_content = region == MAIN or min(region, parent_region) >= PLAIN
        resolved_paths.append(
            path._replace(
                part=(
                    max(region, parent_region)
                    if is_content
                    else min(region, parent_region)
                )
            )
        )
    return resolved_paths


def _compute_region_weights(
    paths: list[TagPath], prose_chars: np.ndarray
) -> np.ndarray:
    """Return each path's weight based on its page region, boosted inside a headline's container."""
    regions = np.array([path.part for path in paths])
    best_region = regions[prose_chars > 0].max(initial=PLAIN)
    weights = np.where(
        regions >= best_region, 1.0, OUTSIDE_ARTICLE_WEIGHT * (regions >= PLAIN)
    )
    boosted_paths = {path.parent for path in paths if path.is_headline}
    for path_idx, path in enumerate(paths):
        if path_idx in boosted_paths or path.parent in boosted_paths:
            boosted_paths.add(path_idx)
            weights[path_idx] *= HEADLINE_WEIGHT
    return weights


def _smooth_scores(
    paths: list[TagPath], raw_scores: np.ndarray, n_blocks: np.ndarray
) -> np.ndarray:
    """Smooth scores so that headings, lists and quotations inherit from neighbouring paragraphs.

    A container sums the scores of its direct children, treating single-block wrappers as
    transparent. Within a marked article it sums all descendants. Each path then takes the highest
    pooled score among itself and its ancestors, and a headline takes the highest in its container.
    """
    path_scores = raw_scores.tolist()
    subtree_blocks = n_blocks.tolist()
    pooled = list(path_scores)
    subtree_max = list(path_scores)
    for path_idx in range(len(paths) - 1, 0, -1):
        parent, region, _ = paths[path_idx]
        subtree_blocks[parent] += subtree_blocks[path_idx]
        subtree_max[parent] = max(
            subtree_max[parent], subtree_max[path_idx], pooled[path_idx]
        )
        if region == paths[parent].part:
            is_transparent = region >= MAIN or subtree_blocks[path_idx] == 1
            pooled[parent] += (
                pooled[path_idx] if is_transparent else path_scores[path_idx]
            )
    for path_idx, (parent, _, is_headline) in enumerate(paths):
        pooled[path_idx] = max(
            pooled[path_idx], pooled[parent], is_headline * subtree_max[parent]
        )
    return np.array(pooled)
