"""Main-text extraction from web pages using text-to-tag ratios.

Prose has a high text-to-tag ratio and navigation has a low one. Per-line ratios are smoothed with
a Gaussian kernel and split into two clusters, and the high-density cluster marks the content.
Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.blocks import map_texts, lengths_to_offsets
from linkloom.llm.html_lines import Element, Line, parse_html_lines

SIGMA = 1.0
# Minimum fraction of the high-density text that the content element must contain.
MIN_REGION_RATIO = 0.75
# Lower minimum that applies to an explicit article element.
MIN_ARTICLE_RATIO = 0.3
# Low-density lines with a non-link text ratio below this are treated as navigation.
MIN_NON_LINK_RATIO = 0.25
# A line this long is unlikely to be a notice or an advert.
LONG_LINE_LENGTH = 500

# Elements that can contain a whole article, unlike a paragraph, list or quotation inside one.
_CONTAINER_TAGS = frozenset({"", "article", "body", "div", "form", "main", "td"})


def extract_main_text(
    pages: DataFrame, html: str = "html", sigma: float = SIGMA
) -> DataFrame:
    """Add each page's article text as ``text``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A page that is null, empty or has no content yields an empty string. Malformed
    HTML is parsed on a best-effort basis. Rows are processed independently without a shuffle, so
    ids, duplicate rows and empty input need no special handling. ``sigma`` is measured in lines.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page, sigma) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(html, extract_batch, "string"))


def extract_article_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single HTML page."""
    lines = parse_html_lines(html)
    non_link_lengths = np.array([len(line.text) * line.plain_share for line in lines])
    eligible_mask = _non_boilerplate_mask(lines, non_link_lengths)
    weights = non_link_lengths * eligible_mask
    if not weights.any():
        return ""
    ratios = weights / np.maximum([line.n_tags for line in lines], 1)
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    dense_mask = eligible_mask & (
        smoothed >= min(cluster_threshold(smoothed), smoothed[weights > 0].max())
    )
    region = _find_content_region(lines, weights * dense_mask)
    content_mask = dense_mask | eligible_mask & [
        line.plain_share >= MIN_NON_LINK_RATIO for line in lines
    ]
    candidate_lines = [
        lines[index] for index in np.flatnonzero(content_mask[: region.end_line])
    ]
    start = np.count_nonzero(content_mask[: region.first_line])
    # If the region has no h1 of its own, include one that immediately precedes it.
    h1_indices = [
        index for index, line in enumerate(candidate_lines) if line.block.tag == "h1"
    ]
    if h1_indices[-1:] == [start - 1]:
        start -= 1
    return "\n\n".join(line.text for line in candidate_lines[start:])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid prevents a page that is all content from being split in two.
    """
    descending = np.sort(values)[::-1]
    sizes = np.arange(1, len(values) + 1)
    centroids = np.cumsum(descending) / sizes
    return centroids[np.argmax(sizes * centroids**2)] / 2


def _non_boilerplate_mask(
    lines: list[Line], non_link_lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the lines that may be content.

    Some sites wrap the whole page in a form or in a ``div`` with a name such as ``has-sidebar``.
    Such a wrapper is not boilerplate if it contains the page's ``main`` element or its only ``h1``,
    or if it has a long line and the page has no other content. An ``h1`` in an article's header
    counts as part of that article.
    """
    articles = {line.block.article for line in lines} - {None}
    wrappers = {None} | {
        article.furniture for article in articles if article.tag == "main"
    }
    h1_wrappers = [line.block.furniture for line in lines if line.block.tag == "h1"]
    if (
        len(h1_wrappers) == 1
        and (wrapper := h1_wrappers[0])
        and wrapper.tag in _CONTAINER_TAGS
    ):
        if (
            non_link_lengths[wrapper.first_line : wrapper.end_line].sum()
            >= MIN_ARTICLE_RATIO * non_link_lengths.sum()
        ):
            wrappers.add(wrapper)
    if (
        lines
        and non_link_lengths.max() >= LONG_LINE_LENGTH
        and all(line.block.furniture for line in lines)
    ):
        if (
            wrapper := lines[non_link_lengths.argmax()].block.furniture
        ).tag in _CONTAINER_TAGS and not h1_wrappers:
            wrappers.add(wrapper)

    def is_eligible(block: Element) -> bool:
        if block.furniture in wrappers:
            return True
        parent = block.furniture.parent
        return (
            block.tag == "h1"
            and parent.article is not None
            and parent.furniture in wrappers
        )

    return np.array([is_eligible(line.block) for line in lines], bool)


def _find_content_region(lines: list[Line], weights: np.ndarray) -> Element:
    """Find the smallest container that holds most of the high-density text.

    Selecting a whole container preserves its headings and short lines. The region expands to the
    enclosing article element, if any. If the page has a single article element that holds enough
    of the high-density text, that element is the region.
    """
    cum_weights = lengths_to_offsets(np.ceil(weights))

    def weight_ratio(element: Element) -> float:
        return (
            cum_weights[element.end_line] - cum_weights[element.first_line]
        ) / cum_weights[-1]

    articles = {
        line.block.article for line, weight in zip(lines, weights) if weight
    } - {None}
    explicit_articles = [article for article in articles if article.tag == "article"]
    if (
        len(explicit_articles) == 1
        and weight_ratio(explicit_articles[0]) >= MIN_ARTICLE_RATIO
    ):
        return explicit_articles[0]
    region = lines[np.searchsorted(cum_weights, cum_weights[-1] / 2) - 1].block
    while region.parent and (
        region.tag not in _CONTAINER_TAGS
        or region.end_line - region.first_line < 2
        or weight_ratio(region) < MIN_REGION_RATIO
    ):
        region = region.parent
    return region.article if region.article in explicit_articles else region
