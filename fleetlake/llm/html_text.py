"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio and menus a low one. The per-line ratios are smoothed and
split into two clusters. The container with the most dense text anchors the article, which is then
expanded to other containers with dense text. It extends to their boundaries, so that headings and
one-word paragraphs are not lost. Text in links or boilerplate elements has no weight, regardless
of its length.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.llm.batches import decode_utf8, map_texts, lengths_to_offsets
from fleetlake.llm.html_lines import Element, Line, Page

SMOOTHING_RADIUS = 3
GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) ** 2)
# Consecutive link-heavy lines count as a menu if they have at least this many links.
MIN_MENU_LINKS = 3
# Weight multiplier for dense text under the headline, applied again in an article or main element.
LANDMARK_FACTOR = 8
MAX_HEADLINE_DISTANCE = 3
# Maximum length of a line that is treated as the author name above a post.
MAX_AUTHOR_NAME_CHARS = 30


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``: the main content of the full ``html``, blocks joined by spaces.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages produce an empty string, and malformed markup is parsed on a best-effort basis. All rows
    are preserved, including duplicates, and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, decode_utf8(html_batch)), pa.string())

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    eligible = ~(_boilerplate_mask(page) | _menu_mask(page.lines))
    if not eligible.any():
        return ""
    region = _find_article_lines(
        page, eligible, detect_dense_lines(page.lines, eligible)
    )
    return " ".join(page.lines[i].text for i in region)


def detect_dense_lines(lines: list[Line], eligible: np.ndarray) -> np.ndarray:
    """Split the smoothed ratios into two clusters and return a mask of the upper one.

    The lower centroid is fixed at zero. Log scaling keeps a single long paragraph from forming
    its own cluster.
    """
    smoothed = np.convolve(
        _log_text_to_tag_ratios(lines) * eligible,
        GAUSSIAN_KERNEL / GAUSSIAN_KERNEL.sum(),
    )
    return _upper_cluster(smoothed[SMOOTHING_RADIUS:-SMOOTHING_RADIUS], eligible)


def _log_text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    return np.log1p(
        [max(len(line.text) - line.link_chars, 0) / max(line.tags, 1) for line in lines]
    )


def _upper_cluster(ratios: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    dense = eligible & (ratios >= ratios[eligible].max() / 2)
    while (
        expanded := eligible & (ratios >= ratios[dense].mean() / 2)
    ).sum() > dense.sum():
        dense = expanded
    return dense


def _boilerplate_mask(page: Page) -> np.ndarray:
    """Flag lines in boilerplate elements, except wrappers like a page-wide form or unclosed menu."""
    char_offsets = lengths_to_offsets([len(line.text) for line in page.lines])
    headline_offsets = lengths_to_offsets([line.headline for line in page.lines])
    depth_deltas = np.zeros(len(page.lines) + 1, np.int64)
    main = page.main
    for element in page.furniture:
        start, end = element.start, element.end
        wraps_main = main is not None and start <= main.start < main.end <= end
        wraps_article = (
            element.tag != "header"
            and end - start > headline_offsets[end] - headline_offsets[start] > 0
            and 2 * (char_offsets[end] - char_offsets[start]) > char_offsets[-1]
        )
        if not (wraps_main or wraps_article):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _menu_mask(lines: list[Line]) -> np.ndarray:
    def is_link_heavy(line: Line) -> bool:
        return not line.headline and line.link_chars + 3 * line.links >= 0.8 * len(
            line.text
        )

    mask = []
    for link_heavy, group in groupby(lines, is_link_heavy):
        link_counts = [line.links for line in group]
        mask += [link_heavy and sum(link_counts) >= MIN_MENU_LINKS] * len(link_counts)
    return np.array(mask, bool)


def _find_container(page: Page, line: Line) -> Element:
    """Return the line's article element, falling back to its container.

    A plain single-line container is treated as a paragraph, so its parent is used instead.
    """
    container = line.box
    is_plain = line.bare or not container.classes
    is_paragraph = (
        is_plain
        and container.end - container.start == 1
        and container.outer_box not in (None, page.root)
    )
    return line.article or (container.outer_box if is_paragraph else container)


def _find_densest_container(
    page: Page, containers: list[Element], eligible: np.ndarray, dense: np.ndarray
) -> Element:
    """Return the container with the most dense text, weighted by the surrounding landmarks."""
    lines = page.lines
    main = page.main
    indices = np.flatnonzero(eligible).tolist()
    titled_containers = {
        containers[next_idx]
        for prev_idx, next_idx in pairwise(indices)
        if lines[prev_idx].headline
    }
    titled_containers.update(line.article for line in lines if line.headline)
    weights = Counter()
    for i in indices:
        container = containers[i]
        in_landmark = container.tag == "article" or (
            main is not None and main.start <= i < main.end
        )
        factor = LANDMARK_FACTOR ** (in_landmark + (container in titled_containers))
        weights[container] += len(lines[i].text) * factor if dense[i] else 0
    return max(weights, key=weights.get)


def _find_article_lines(
    page: Page, eligible: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return the indices of the article's lines."""
    containers = [_find_container(page, line) for line in page.lines]
    anchor = _find_densest_container(page, containers, eligible, dense)
    region = _expand_article_region(page, containers, anchor, eligible, dense)
    remaining = dense.copy()
    remaining[region] = False
    dense_chars = np.array([len(line.text) for line in page.lines]) * dense
    remaining &= [line.article is None for line in page.lines]
    if (
        anchor.tag == "article"
        and dense_chars[remaining].sum() > dense_chars[region].sum()
    ):
        # The article element may be just a teaser, so its boost must not displace longer content.
        second_anchor = _find_densest_container(page, containers, eligible, remaining)
        return np.union1d(
            region,
            _expand_article_region(page, containers, second_anchor, eligible, dense),
        )
    return region


def _expand_article_region(
    page: Page,
    containers: list[Element],
    anchor: Element,
    eligible: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    """Return the indices of the lines in ``anchor`` and its related containers."""
    related = _find_related_lines(page, containers, anchor, eligible, dense)
    titled_containers = {line.article for line in page.lines if line.headline}
    if anchor in titled_containers:
        # An article element with a headline is self-contained; only add containers with headlines.
        titled_containers.update(
            container
            for container, line in zip(containers, page.lines, strict=True)
            if line.headline
        )
        related &= [
            container in titled_containers and container is not page.root
            for container in containers
        ]
    anchor_mask = dense & [container is anchor for container in containers]
    # Keep the anchor's headline even if another container has one too.
    region = _select_article_span(page, containers, anchor, eligible, anchor_mask)
    related[region] = False
    if not related.any():
        return region
    return np.union1d(
        region,
        _select_article_span(page, containers, anchor, eligible, anchor_mask | related),
    )


def _find_related_lines(
    page: Page,
    containers: list[Element],
    anchor: Element,
    eligible: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    """Flag the dense lines in the main element around ``anchor``, or else in its parent container.

    If no main element bounds the article, lines outside the parent can also qualify. They must be
    dense without smoothing, and must not precede the headline or belong to a thread post.
    """
    lines = page.lines
    main = page.main
    indices = np.arange(len(page.lines))
    raw_dense = _upper_cluster(_log_text_to_tag_ratios(lines), eligible)
    anchor_indices = np.flatnonzero(
        eligible & [container is anchor for container in containers]
    )
    if (
        main is not None
        and main.start <= anchor_indices[0]
        and anchor_indices[-1] < main.end
    ):
        return (dense | raw_dense) & (main.start <= indices) & (indices < main.end)
    start = next(
        (i for i in range(anchor_indices[0] + 1) if lines[i].headline and eligible[i]),
        0,
    )
    related = (
        raw_dense
        & (indices >= start)
        & [not _is_thread_post(page, container, anchor) for container in containers]
    )
    if (parent := anchor.outer_box) not in (None, page.root):
        related |= (
            (dense | raw_dense) & (parent.start <= indices) & (indices < parent.end)
        )
    return related


def _is_thread_post(page: Page, container: Element, anchor: Element) -> bool:
    """Check for an unwrapped author name above paragraphs, in a thread separate from the article."""
    thread = container.outer_box
    if (
        thread is None
        or thread.start <= anchor.start < thread.end
        or container.end - container.start < 2
    ):
        return False
    author, body = page.lines[container.start : container.start + 2]
    return author.bare and not body.bare and len(author.text) <= MAX_AUTHOR_NAME_CHARS


def _select_article_span(
    page: Page,
    containers: list[Element],
    anchor: Element,
    eligible: np.ndarray,
    selected: np.ndarray,
) -> np.ndarray:
    """Return the indices of the headline and all eligible lines in the article's span.

    The span extends from the first container with ``selected`` lines to the last.
    """
    selected_containers = {anchor, *(containers[i] for i in np.flatnonzero(selected))}
    in_article = eligible & [
        container in selected_containers or _is_continuation(container, anchor)
        for container in containers
    ]
    if page.root in selected_containers:
        # Exclude root-level text that boilerplate or a container separates from the dense lines.
        at_root = in_article & [container is page.root for container in containers]
        segment_ids = np.cumsum(~at_root)
        in_article &= ~at_root | np.isin(segment_ids, segment_ids[at_root & selected])
    first, last = np.flatnonzero(in_article)[[0, -1]]
    indices = first + np.flatnonzero(eligible[first : last + 1])
    if any(page.lines[i].headline for i in indices):
        return indices
    # The headline may be in the container's own header, or just before the container.
    first_container = containers[first]
    search_range = range(
        max(min(first_container.start, first) - MAX_HEADLINE_DISTANCE, 0), first
    )
    header_range = (
        range(0)
        if first_container is page.root
        else range(first_container.start, first)
    )
    headlines = [
        i
        for i in search_range
        if page.lines[i].headline and (eligible[i] or i in header_range)
    ]
    return np.insert(indices, 0, headlines[-1:])


def _is_continuation(container: Element, anchor: Element) -> bool:
    """Check for a sibling with the same tag and classes, as in an article interrupted by ads."""
    is_matching_sibling = (container.outer_box, container.tag, container.classes) == (
        anchor.outer_box,
        anchor.tag,
        anchor.classes,
    )
    return (
        is_matching_sibling and bool(container.classes) and container.tag != "article"
    )
