"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio, while the surrounding boilerplate has a low one. Each line's
ratio is smoothed over neighbouring lines, and the lines are split into a dense and a sparse
cluster. The region with the most dense text is extracted in full, which preserves its headings and
one-word paragraphs. Links and elements marked as boilerplate do not count as text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from salesatlas.llm.frames import map_texts
from salesatlas.llm.html_lines import (
    BOILERPLATE_TAGS,
    LISTING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from salesatlas.llm.words import lengths_to_bounds

# Standard deviation of the Gaussian smoothing kernel, in lines.
SIGMA = 1.0

# A non-prose line whose link density exceeds this threshold is treated as a menu item.
MENU_LINK_DENSITY = 0.7

# Score multiplier for a region that starts with or follows a headline, so that long unmarked
# comment sections do not outrank the article.
HEADLINE_FACTOR = 4

_KERNEL_RADIUS = round(3 * SIGMA)
_KERNEL = np.exp(-0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SIGMA) ** 2)


def main_text(html: Column | str) -> Column:
    """Extract a full page's article text in document order, with whitespace collapsed.

    Character references are decoded. Null pages, empty pages and pages without an article return
    an empty string. Malformed or truncated markup is parsed on a best-effort basis.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([article_text(page) for page in pages.to_pylist()], pa.string())

    return map_texts(html, extract, "string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column with the `main_text` of `html`.

    Requires no shuffle. All rows are kept, including duplicates, regardless of their other columns.
    """
    return pages.withColumn("text", main_text("html"))


def article_text(html: str) -> str:
    """Extract the article text from a single page. See `main_text`."""
    lines, blocks = parse_lines(html)
    is_candidate = ~_detect_boilerplate(lines, blocks)
    if not is_candidate.any():
        return ""
    non_link_lengths = is_candidate * np.array(
        [max(len(line.text) - line.linked, 1) for line in lines]
    )
    ratios = non_link_lengths / np.array([max(line.tags, 1) for line in lines])
    smoothed = is_candidate * smooth(np.log1p(ratios))
    is_dense = smoothed >= split_threshold(smoothed)
    is_content = is_candidate & _find_content_region(
        lines, blocks, non_link_lengths * is_dense
    )
    return " ".join([lines[i].text for i in np.flatnonzero(is_content)])


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    return np.convolve(values, _KERNEL)[_KERNEL_RADIUS:-_KERNEL_RADIUS] / _KERNEL.sum()


def split_threshold(values: np.ndarray) -> float:
    """Split values into two minimum-variance clusters and return the upper cluster's minimum.

    A zero is appended so that a page containing only content still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / lower_counts[
        ::-1
    ] - prefix_sums[:-1] / lower_counts
    return sorted_values[
        1 + np.argmax(lower_counts * lower_counts[::-1] * mean_diffs**2)
    ]


def _detect_boilerplate(lines: Sequence[Line], blocks: Sequence[Element]) -> np.ndarray:
    """Return a mask of lines that are menu items or inside an element marked as boilerplate.

    A form or an element flagged by name is exempt as a page wrapper only if it contains most of
    the text along with the headline or the `main` element.
    """
    is_boilerplate = np.array(
        [
            line.linked > MENU_LINK_DENSITY * len(line.text)
            and line.block.tag not in PROSE_TAGS
            for line in lines
        ],
        bool,
    )
    offsets = lengths_to_bounds([len(line.text) for line in lines])
    is_headline = np.array([line.block.tag == "h1" for line in lines], bool)
    main_and_ancestors = set()
    for block in reversed(blocks):
        if block.tag == "main" or block in main_and_ancestors:
            main_and_ancestors.update((block, block.parent))
    for block in blocks:
        if block.furniture:
            span = slice(block.first, block.end)
            has_most_text = (
                2 * (offsets[block.end] - offsets[block.first]) > offsets[-1]
            )
            is_wrapper = has_most_text and (
                block in main_and_ancestors or is_headline[span].any()
            )
            if block.tag == "header" and block.parent.article:
                is_boilerplate[span] |= ~is_headline[span]
            elif block.tag in BOILERPLATE_TAGS or not is_wrapper:
                is_boilerplate[span] = True
    return is_boilerplate


def _find_content_region(
    lines: Sequence[Line], blocks: Sequence[Element], dense_lengths: np.ndarray
) -> np.ndarray:
    """Return a line mask for the top-scoring region, related dense regions and their headline."""
    regions = _map_blocks_to_regions(blocks)
    dense_indices = np.flatnonzero(dense_lengths)
    region_lengths = Counter()
    for i in dense_indices:
        region_lengths[regions[lines[i].block]] += dense_lengths[i]

    def score_region(region: Element) -> int:
        leading_lines = lines[max(region.first - 1, 0) : region.first + 1]
        has_headline = any(line.block.tag == "h1" for line in leading_lines)
        return region_lengths[region] * (HEADLINE_FACTOR if has_headline else 1)

    main_region = max(region_lengths, key=score_region)
    is_content = np.zeros(len(lines), bool)
    if main_region.tag in ("html", "body"):
        # The article has no container element, so infer its extent from dense and prose lines.
        is_content[:] = [
            regions[line.block] is main_region and _is_text_block(line.block)
            for line in lines
        ]
        main_indices = [
            i for i in dense_indices if regions[lines[i].block] is main_region
        ]
        main_indices = [i for i in main_indices if is_content[i]] or main_indices
        is_content[main_indices[0] : main_indices[-1] + 1] = True
    else:
        for region in region_lengths:
            if region is main_region or _is_same_article(main_region, region):
                is_content[region.first : region.end] = True
    start = int(np.argmax(is_content))
    if start and lines[start - 1].block.tag == "h1" and lines[start].block.tag != "h1":
        is_content[start - 1] = True
    return is_content


def _is_same_article(main: Element, other: Element) -> bool:
    """Return whether two regions belong to the same article.

    Generic unnamed containers are too ambiguous to match.
    """
    if main.tag == other.tag == "section" and main.parent is other.parent:
        return True
    is_identifiable = len(main.kind) > 1 or main.article
    return (
        is_identifiable
        and main.kind == other.kind
        and main.parent.kind == other.parent.kind
    )


def _map_blocks_to_regions(blocks: Sequence[Element]) -> dict[Element, Element]:
    """Map each block to its nearest article element, falling back to its nearest container."""
    prose_parents = {block.parent for block in blocks if block.tag in PROSE_TAGS}
    regions = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        if block.tag in ("td", "section"):
            is_container = block in prose_parents
        else:
            is_container = block.end - block.first > 1 and not _is_text_block(block)
        starts_region = block.article or (
            is_container and not regions[block.parent].article
        )
        regions[block] = block if starts_region else regions[block.parent]
    return regions


def _is_text_block(block: Element) -> bool:
    return block.tag in PROSE_TAGS or block.tag in LISTING_TAGS
