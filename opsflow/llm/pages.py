"""Extract article text from web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). Pages are split on parser
events into one line per text block, so minified HTML works too. The line ratios are smoothed and
split into dense and sparse clusters, and the region with the most dense text is the article.
"""

from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.documents import flatten_row_struct
from opsflow.llm.page_lines import (
    HEADING_TAGS,
    MIN_ARTICLE_CHARS,
    PROSE_TAGS,
    Element,
    Line,
    parse_page,
)

SMOOTHING_LINES = 1.0
# Prefer the region under the title unless another region has this many times as much text.
TITLE_ADVANTAGE = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `pages` with the article extracted from `html` as `text` and its length as `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. One `<br>` counts as whitespace, and two end a block. Malformed HTML is parsed
    on a best-effort basis. Null or empty pages, and those with no article, yield an empty string.
    """
    extract_udf = F.arrow_udf(_extract_articles, "string")
    extracted_df = pages.select(
        F.struct("*").alias("row"), extract_udf("html").alias("text")
    )
    return flatten_row_struct(
        extracted_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_page(html)
    ratios = np.array([line.ratio() for line in lines])
    if not ratios.any():
        return ""
    start, end = _find_article_range(lines, elements, find_dense_lines(ratios))
    content_lines = (
        line
        for line in lines[start:end]
        if line.is_content() and not _is_boilerplate_heading(line, lines)
    )
    return "\n\n".join(line.text for line in content_lines)


def find_dense_lines(ratios: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    """Return a mask of content lines in the upper of two clusters of Gaussian-smoothed ratios.

    Ratios are log-scaled so that one very long paragraph does not make all others look sparse.
    """
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(
        np.pad(np.log1p(ratios), radius, "edge"), kernel / kernel.sum(), "valid"
    )
    threshold, n_upper = smoothed.mean(), None
    while (
        0 < (is_upper := smoothed > threshold).sum() != n_upper and not is_upper.all()
    ):
        threshold = (smoothed[is_upper].mean() + smoothed[~is_upper].mean()) / 2
        n_upper = is_upper.sum()
    return (ratios > 0) & (smoothed >= min(threshold, smoothed[ratios > 0].max()))


def _extract_articles(pages: pa.Array) -> pa.Array:
    return pa.array(
        (extract_article(html.as_py() or "") for html in pages), pa.string()
    )


def _find_article_range(
    lines: list[Line], elements: list[Element], dense_mask: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the container with the most dense text, expanded to the full article.

    Containers under the title take priority. If there is no `<article>`, matching containers are
    treated as further sections and the range starts at the title. This retains short paragraphs
    that are not dense themselves.
    """
    dense_chars = Counter()
    for index in np.flatnonzero(dense_mask):
        dense_chars[lines[index].container()] += len(lines[index].text)
    titled_region = _find_titled_region(elements, max(dense_chars.values()))
    best = max(
        dense_chars,
        key=lambda e: (
            _is_titled_article(e),
            _is_within(e, titled_region),
            dense_chars[e],
        ),
    )
    if best.article:
        return best.article.start, best.article.end
    if best.tag in ("html", "body"):
        first, last = np.flatnonzero(dense_mask)[[0, -1]]
        start = first - _count_leading_lines(lines[:first][::-1], PROSE_TAGS)
        return start, last + 1 + _count_leading_lines(lines[last + 1 :], PROSE_TAGS)
    sections = [element for element in dense_chars if _is_same_article(element, best)]
    start = min(section.start for section in sections)
    if _is_within(best, titled_region) and not any(
        section.holds_title for section in sections
    ):
        start = _find_preceding_title(lines, start, titled_region)
    start -= _count_leading_lines(lines[:start][::-1], HEADING_TAGS)
    return start, max(section.end for section in sections)


def _find_titled_region(
    elements: list[Element], max_dense_chars: int
) -> Element | None:
    """Return the innermost element with a title and enough prose to be an article, if any."""
    min_chars = max(MIN_ARTICLE_CHARS, max_dense_chars / TITLE_ADVANTAGE)
    candidates = [
        e
        for e in elements
        if e.holds_title and not e.furniture and e.n_prose >= min_chars
    ]
    parents = {element.parent for element in candidates}
    return max(
        (e for e in candidates if e not in parents),
        key=lambda e: e.n_prose,
        default=None,
    )


def _is_same_article(element: Element, best: Element) -> bool:
    """Return whether a container belongs to the same article as `best`.

    A `<div>` that has no class and contains the title is treated as a complete article. Children
    of `<main>` belong together even if their classes differ.
    """
    if element is best or (element.path == best.path and best.has_class):
        return True
    if element.parent is not best.parent or (
        best.holds_title and best.tag != "section"
    ):
        return False
    return element.path == best.path or best.parent.tag == "main"


def _find_preceding_title(lines: list[Line], start: int, titled_region: Element) -> int:
    """Return the preceding title's line index, or `start` if there is none or a menu intervenes."""
    if titled_region.tag in ("html", "body"):
        return start
    for index in reversed(range(titled_region.start, start)):
        line = lines[index]
        if line.block.furniture:
            continue
        if not line.is_content():
            break
        if line.block.tag == "h1":
            return index
    return start


def _is_boilerplate_heading(line: Line, lines: list[Line]) -> bool:
    """Return whether the line is the heading of a container with no prose, such as related links."""
    if not line.is_heading() or line.block.holds_title:
        return False
    container = line.container()
    return not container.n_prose and not lines[container.end - 1].is_content()


def _is_within(element: Element, outer: Element | None) -> bool:
    return (
        outer is not None and outer.start <= element.start and element.end <= outer.end
    )


def _is_titled_article(element: Element) -> bool:
    return bool(element.article and element.article.holds_title)


def _count_leading_lines(lines: list[Line], tags: set[str]) -> int:
    return len(
        list(
            takewhile(lambda line: line.block.tag in tags and line.is_content(), lines)
        )
    )
