"""Extract the main text of web pages using the text-to-tag ratio.

Each line is scored by characters per tag, treating link text and flagged boilerplate as markup.
The ratios are smoothed across lines and split into a high (dense) and a low cluster. The dense
lines determine the content region, which is returned along with the short lines that belong to it.
Smoothing distinguishes an isolated sentence between two menus from a short line in the article.

Throughout this module, `own` holds each line's content length in characters, and `counted` holds
that length after boilerplate weighting.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, parse_lines

# The standard deviation of the Gaussian smoothing, in lines.
SMOOTHING = 1.0

# Weight of text in ambiguously named blocks when selecting the content region. It drops to zero
# if the block has no heading and fewer than _CAPTION_CHARS characters.
_SUSPECT_WEIGHT = 0.1
_CAPTION_CHARS = 100

# Short lines with these tags extend an article beyond its dense lines.
_BODY_TEXT_TAGS = PROSE_TAGS | {"td", "th"}

# Maximum number of lines a title may be above the region, allowing for a date or byline.
_MAX_TITLE_DISTANCE = 3

# Minimum characters of dense text for a titled region to count as an article, not a summary.
_STORY_CHARS = 500

# Headings that start a comment section, in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|\d+ (comment|reply|replies|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace the `text` column with the result of `extract_main_text` for each page.

    Each row is parsed independently and in full, even if long or malformed. Null or empty pages and
    pages without an article yield an empty string. Duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "") for page in batch), pa.string()
        )

    return pages.withColumn("text", extract(pages[html_column]))


def extract_main_text(html: str) -> str:
    """Return a page's article, one line per block, with entities decoded and whitespace collapsed."""
    lines, blocks = parse_lines(html)
    own = np.array([_content_length(line) for line in lines], int)
    weights = _line_weights(lines, blocks, own)
    counted = own * weights
    if not counted.any():
        return ""
    ratios = smoothed_ratios(lines, counted)
    threshold = min(upper_cluster(ratios), ratios[counted > 0].max())
    is_dense = (counted > 0) & (ratios >= threshold)
    region = _content_region(lines, blocks, counted, is_dense)

    is_eligible = weights > 0
    if any(block.doubtful for block in blocks):
        meets_threshold = smoothed_ratios(lines, own * is_eligible) >= threshold
        is_eligible[
            _sparse_ambiguous_lines(lines, blocks, region, own, meets_threshold)
        ] = False
    first, last = _article_bounds(lines, region, is_dense, own, is_eligible)
    for is_link, run in groupby(range(first, last + 1), lambda i: not own[i]):
        # Keep links between paragraphs, unless a run of them drops the ratio below half the threshold.
        if (
            is_link
            and region.tag != "article"
            and 2 * ratios[run := list(run)].min() < threshold
        ):
            is_eligible[run] = False

    selected_lines = [lines[i] for i in range(first, last + 1) if is_eligible[i]]
    if all(line.block.tag != "h1" for line in selected_lines):
        title_range = range(max(region.first - _MAX_TITLE_DISTANCE, 0), first)
        selected_lines[:0] = [
            lines[i] for i in title_range if counted[i] and lines[i].block.tag == "h1"
        ][-1:]
    return "\n".join(line.text for line in selected_lines)


def smoothed_ratios(lines: list[Line], char_counts: np.ndarray) -> np.ndarray:
    """Return each line's log-scaled text-to-tag ratio, smoothed with a Gaussian kernel."""
    ratios = np.log1p(char_counts / [max(line.tags, 1) for line in lines])
    radius = round(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / SMOOTHING) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def upper_cluster(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split.

    A zero is appended to anchor the lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    sums = np.cumsum(sorted_values)
    lower_sizes = np.arange(1, len(sorted_values))
    gain = (
        sums[:-1] ** 2 / lower_sizes + (sums[-1] - sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[gain.argmax() + 1]


def _line_weights(
    lines: list[Line], blocks: list[Block], own: np.ndarray
) -> np.ndarray:
    """Weight each line by the boilerplate flags of its enclosing blocks; 0 excludes the line."""
    char_sums, heading_sums = _prefix_sums(own), _prefix_sums(
        [line.block.tag in HEADING_TAGS for line in lines]
    )
    title_sums = _prefix_sums(_flag_title_candidates(lines, blocks))
    main_blocks = [
        block
        for block in blocks
        if block.tag == "main" and _block_sum(char_sums, block)
    ][:1]

    def is_page_wrapper(block: Block) -> bool:
        """Detect a page-wide wrapper, which may be a form or be named after boilerplate it contains."""
        has_most_text = 2 * _block_sum(char_sums, block) > char_sums[-1]
        return (
            any(
                block.first <= main.first and main.stop <= block.stop
                for main in main_blocks
            )
            or (
                _block_sum(title_sums, block) > 0
                and (block.tag == "article" or has_most_text)
            )
            or (
                block.tag == "form"
                and has_most_text
                and _block_sum(char_sums, block) >= _STORY_CHARS
            )
        )

    block_weights: dict[Block | None, float] = {None: 1.0}
    for block in blocks:
        weight = 0.0 if block.furniture else 1.0
        if weight and (block.suspect or block.doubtful) and not is_page_wrapper(block):
            has_body = (
                _block_sum(heading_sums, block) > 0
                or _block_sum(char_sums, block) >= _CAPTION_CHARS
            )
            weight = _SUSPECT_WEIGHT if has_body and not block.suspect else 0.0
        block_weights[block] = min(weight, block_weights[block.parent])
    weights = np.array([block_weights[line.block] for line in lines])
    weights[_comment_section_lines(lines, own * weights)] = 0

    # If a titled <article> or a <main> marks the content, treat everything outside as boilerplate.
    char_sums, title_sums = _prefix_sums(own * weights), _prefix_sums(
        [line.block.tag == "h1" for line in lines]
    )
    titled_articles = [
        block
        for block in blocks
        if block.tag == "article" and _block_sum(title_sums, block)
    ]
    for candidates in (titled_articles, main_blocks):
        if any(_block_sum(char_sums, block) for block in candidates):
            content_block = max(
                candidates, key=lambda block: _block_sum(char_sums, block)
            )
            weights[: content_block.first] = weights[content_block.stop :] = 0
            break
    return weights


def _flag_title_candidates(lines: list[Line], blocks: list[Block]) -> list[bool]:
    """Flag possible page titles: every h1, plus the first h2 if there is no h1 outside boilerplate."""
    boilerplate: set[Block | None] = set()
    for block in blocks:
        if block.furniture or block.parent in boilerplate:
            boilerplate.add(block)
    candidates = (
        (line.block.tag, i)
        for i, line in enumerate(lines)
        if line.block not in boilerplate
    )
    _, title_idx = min(
        (heading for heading in candidates if heading[0] in ("h1", "h2")),
        default=("", -1),
    )
    return [line.block.tag == "h1" or i == title_idx for i, line in enumerate(lines)]


def _sparse_ambiguous_lines(
    lines: list[Line],
    blocks: list[Block],
    region: Block,
    own: np.ndarray,
    meets_threshold: np.ndarray,
) -> list[int]:
    """Return line indices of ambiguous blocks that have no dense line and are not article sections."""
    dense_sums = _prefix_sums(meets_threshold & (own > 0))
    char_sums = _prefix_sums(own)
    visible_char_sums = _prefix_sums([len(line.text) for line in lines])
    indices = [-1]
    for block in blocks:
        contains_region = block.first <= region.first and region.stop <= block.stop
        if (
            block.doubtful
            and not contains_region
            and indices[-1] < block.first < block.stop
        ):
            has_id_and_heading = (
                block.kind[2] and lines[block.first].block.tag in HEADING_TAGS
            )
            is_section = has_id_and_heading and 2 * _block_sum(
                char_sums, block
            ) > _block_sum(visible_char_sums, block)
            if not is_section and not _block_sum(dense_sums, block):
                indices += range(block.first, block.stop)
    return indices[1:]


def _article_bounds(
    lines: list[Line],
    region: Block,
    is_dense: np.ndarray,
    own: np.ndarray,
    is_eligible: np.ndarray,
) -> tuple[int, int]:
    """Return the article's first and last line index, expanding from the dense lines up to a menu."""
    dense_indices = region.first + np.flatnonzero(is_dense[region.first : region.stop])
    dense_kinds = {lines[i].block.kind for i in dense_indices}
    is_article = region.tag == "article"

    def find_boundary(start: int, stop: int, step: int) -> int:
        boundary = start
        for i in range(start, stop, step):
            block = lines[i].block
            if is_eligible[i] and not own[i] and not is_article:
                break
            is_continuation = (
                is_article or block.tag in _BODY_TEXT_TAGS or block.kind in dense_kinds
            )
            boundary = i if is_eligible[i] and own[i] and is_continuation else boundary
        return boundary

    return find_boundary(dense_indices[0], region.first - 1, -1), find_boundary(
        dense_indices[-1], region.stop, 1
    )


def _comment_section_lines(lines: list[Line], counted: np.ndarray) -> list[int]:
    """Return the indices of lines in comment sections.

    A section runs from a comments heading to the end of its parent block, or to the next heading
    of equal or higher rank.
    """
    indices, stop, section_tag = [], 0, ""
    for i, line in enumerate(lines):
        tag = line.block.tag
        if tag in HEADING_TAGS and counted[i] and (i >= stop or tag <= section_tag):
            starts_comments = tag != "h1" and _COMMENTS_HEADING_PATTERN.fullmatch(
                line.text
            )
            stop = line.block.parent.stop if starts_comments else 0
            section_tag = tag
        if i < stop:
            indices.append(i)
    return indices


def _content_length(line: Line) -> int:
    """Count non-link characters. Link-heavy lines (menus) score 0, except paragraphs and headings."""
    if line.block.tag == "p" or line.block.tag in HEADING_TAGS:
        return max(line.plain, 1)
    return line.plain if 4 * line.plain >= len(line.text) else 0


def _content_region(
    lines: list[Line], blocks: list[Block], counted: np.ndarray, is_dense: np.ndarray
) -> Block:
    """Return the innermost region with most of the dense text, widened while siblings continue it."""
    char_sums = _prefix_sums(counted)
    dense_char_sums = _prefix_sums(counted * is_dense)
    candidates = [
        block
        for block in blocks
        if 2 * _block_sum(dense_char_sums, block) > dense_char_sums[-1]
    ]
    for block in candidates:
        if block.tag == "article":
            return block
    region = _find_titled_article(lines, counted, is_dense) or _region_of(
        candidates[-1]
    )

    def continues_region(sibling: Block) -> bool:
        if (sibling.kind, sibling.is_leaf) == (region.kind, region.is_leaf):
            return (
                _block_sum(char_sums if sibling.is_leaf else dense_char_sums, sibling)
                > 0
            )
        return sibling.tag == "p" and _block_sum(dense_char_sums, sibling) > 0

    children: dict[Block | None, list[Block]] = {}
    for block in blocks:
        children.setdefault(block.parent, []).append(block)
    while any(
        continues_region(sibling)
        for sibling in children[region.parent]
        if sibling is not region
    ):
        region = region.parent
    return region


def _find_titled_article(
    lines: list[Line], counted: np.ndarray, is_dense: np.ndarray
) -> Block | None:
    """Return the region that directly contains the most dense text, if it also has the page title.

    That region is the article even if many short items, such as comments, add up to more text.
    """
    chars_by_region: Counter[Block] = Counter()
    for i in np.flatnonzero(is_dense):
        chars_by_region[_region_of(lines[i].block)] += counted[i]
    ((region, length),) = chars_by_region.most_common(1)
    candidates = ((line.block.tag, i) for i, line in enumerate(lines) if counted[i])
    _, title_idx = min(
        (heading for heading in candidates if heading[0] in ("h1", "h2")),
        default=("", -1),
    )
    is_article = (
        length >= _STORY_CHARS
        and title_idx >= 0
        and _region_of(lines[title_idx].block) is region
    )
    return region if is_article else None


def _region_of(block: Block) -> Block:
    return block.region or block


def _prefix_sums(values: np.ndarray | list[bool]) -> list[int]:
    return [0, *np.cumsum(values).tolist()]


def _block_sum(prefix_sums: list[int], block: Block) -> int:
    return prefix_sums[block.stop] - prefix_sums[block.first]
