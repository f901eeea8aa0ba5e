"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing
weight. A container's score is discounted by its link density. The highest-scoring container is selected,
along with any siblings that appear to continue it. Boilerplate identified by tag, role or class is excluded
from both scoring and output, as are reader comments detected by their structure.

Pages are processed independently, in a single pass with no shuffle.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from starmart.llm.html_tree import (
    MAX_LINK_DENSITY,
    PARAGRAPH_TAGS,
    TEXT_CONTAINER_TAGS,
    TextBlock,
    Element,
    Page,
    update_text_stats,
)
from starmart.llm.rows import pack_passthrough, sanitize_text, unpack_passthrough
from starmart.llm.tasks import Columns, map_column

# Lists, quotes and tables are structure within a text, so scores propagate through them without decay.
TEXT_STRUCTURE_TAGS = (
    frozenset("blockquote dl figure ol table tbody thead tr ul".split())
    | PARAGRAPH_TAGS
)

MIN_PARAGRAPH_CHARS = 25
MIN_PROSE_CHARS = 80
MIN_THREAD_POSTS = 3
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10

_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses)( \(\d+\))?:?", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, *, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the ``carry`` columns, the main ``text`` of the full HTML and ``n_chars`` for each row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Null, empty and boilerplate-only pages produce an empty string. Unclosed tags and arbitrarily
    deep nesting are supported. Score ties go to the first container in document order.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return [[html_to_main_text(page) for page in html_batch.to_pylist()]]

    extracted = map_column(
        pages.select(pack_passthrough(carry), sanitize_text(html)),
        "text",
        extract_batch,
        "text string",
    )
    return unpack_passthrough(
        extracted.withColumn("n_chars", length("text").cast("long")), "text", "n_chars"
    )


def html_to_main_text(html: str) -> str:
    page = Page(html)
    _mark_boilerplate(page)
    _mark_comment_threads(page)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    _score_elements(page.elements, blocks)
    best = max(page.elements, key=Element.score)
    selected = (
        _include_siblings(page.elements, _expand_to_article(best))
        if best.score()
        else set()
    )
    for element in page.elements:
        is_menu = (
            element.link_density() > MAX_LINK_DENSITY
            and element.tag not in TEXT_CONTAINER_TAGS
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(
        block.text
        for block in blocks
        if block.element in selected and not block.is_loose_links()
    )


def _mark_boilerplate(page: Page) -> None:
    """Classify suspected boilerplate and propagate the flag to descendants, keeping the title in an article's header.

    A suspect element is treated as a layout wrapper instead if it contains ``<main>``, or most of the page's
    non-link text along with its title.
    """
    update_text_stats(page.elements, page.blocks)
    root = page.elements[0]
    main_ancestors = set()
    content_ancestors = set()
    for element in reversed(page.elements):
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)
        if element.is_content or element in content_ancestors:
            content_ancestors.add(element.parent)
    for element in page.elements[1:]:
        has_most_text = (
            2 * (element.chars - element.link_chars) > root.chars - root.link_chars
        )
        wraps_page = has_most_text and (
            element.holds_title
            or element.tag == "form"
            and element in content_ancestors
        )
        is_wrapper = element in main_ancestors or wraps_page and element.tag != "header"
        parent = element.parent
        is_title = element.tag == "h1" and parent.is_header and parent.parent.is_content
        in_boilerplate = (parent.parent if is_title else parent).is_furniture
        element.is_furniture |= in_boilerplate or element.is_suspect and not is_wrapper


def _mark_comment_threads(page: Page) -> None:
    """Mark reader comments after the page's first prose block as boilerplate.

    Matches containers that start with a heading such as "3 comments", and groups of similar siblings that each
    start with a byline.
    """
    first_block_indices, prose_start = {}, len(page.blocks)
    for index, block in enumerate(page.blocks):
        first_block_indices.setdefault(block.element, index)
        if len(block.text) >= MIN_PROSE_CHARS and not block.element.is_furniture:
            prose_start = min(prose_start, index)
    sibling_groups = defaultdict(list)
    for element in reversed(page.elements[1:]):
        if element in first_block_indices:
            first_block_indices[element.parent] = min(
                first_block_indices[element],
                first_block_indices.get(element.parent, first_block_indices[element]),
            )
            if element.tag in ("div", "li", "article"):
                sibling_groups[element.parent, element.tag, element.label].append(
                    element
                )

    candidates = {
        element: page.blocks[index]
        for element, index in first_block_indices.items()
        if index > prose_start and element.n_blocks > 1
    }
    with_byline = {
        element for element, block in candidates.items() if block.is_byline()
    }
    comments = {
        comment
        for group in sibling_groups.values()
        if len(group) >= MIN_THREAD_POSTS and with_byline.issuperset(group)
        for comment in group
    }
    comments |= {
        element
        for element, block in candidates.items()
        if _COMMENT_HEADING_PATTERN.fullmatch(block.text)
    }
    comments = {element for element in comments if not element.holds_lead}
    for element in page.elements:
        if element in comments or element.parent in comments:
            comments.add(element)
            element.is_furniture = True


def _score_elements(elements: list[Element], blocks: list[TextBlock]) -> None:
    update_text_stats(elements, blocks)
    for block in blocks:
        if block.is_links():
            continue
        block_score = min(len(block.text) / 100, 3)
        if len(block.text) >= MIN_PARAGRAPH_CHARS:
            block_score += 1 + sum(map(block.text.count, ",，、،"))
        container = block.element
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if (container := _find_container(container)) is None:
                break
            container.points += weight * block_score
            container.own_points += block_score if weight == 1 else 0
            container = container.parent
    for element in reversed(elements[1:]):
        element.parent.own_points = max(element.parent.own_points, element.own_points)


def _find_container(element: Element | None) -> Element | None:
    """Return the element or its nearest ancestor outside ``TEXT_STRUCTURE_TAGS``, going up at most eight levels."""
    for _ in range(8):
        if element is None or element.tag not in TEXT_STRUCTURE_TAGS:
            break
        element = element.parent
    return element


def _expand_to_article(best: Element) -> Element:
    """Return the enclosing ``<article>``, falling back to the outermost wrapper with no additional text."""
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    while (
        article is None and best.parent is not None and best.parent.chars == best.chars
    ):
        best.parent.points = max(best.parent.points, best.points)
        best = best.parent
    return article or best


def _include_siblings(elements: list[Element], best: Element) -> set[Element]:
    """An article is whole but for others like it. Any other container may go on in strong siblings or loose prose."""
    min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * best.score())

    def is_continuation(sibling: Element) -> bool:
        is_similar = (sibling.tag, sibling.label) == (best.tag, best.label)
        if best.tag in ("article", "main"):
            return is_similar and sibling.score() >= SIBLING_SCORE_RATIO * best.score()
        in_content = best.parent.is_content
        is_title = sibling.holds_title and not sibling.holds_lead
        is_prose = (
            is_title
            or sibling.tag in TEXT_STRUCTURE_TAGS
            and (in_content or sibling.chars >= MIN_PROSE_CHARS)
        )
        is_related_section = is_similar and (
            bool(best.label)
            or best.tag == "section"
            or best.n_blocks == 1
            or in_content
        )
        return (
            sibling.own_points >= min_score or is_prose or is_related_section
        ) and sibling.link_density() < MAX_LINK_DENSITY

    siblings = [element for element in elements if element.parent is best.parent]
    # Siblings before the title are not part of the article.
    title_indices = [
        index
        for index, element in enumerate(siblings[: siblings.index(best) + 1])
        if element.holds_title
    ]
    candidates = siblings[min(title_indices, default=0) :]
    selected_indices = [
        index
        for index, element in enumerate(candidates)
        if element is best or is_continuation(element)
    ]
    intervening_paragraphs = (
        element
        for element in candidates[selected_indices[0] : selected_indices[-1]]
        if element.tag in PARAGRAPH_TAGS
    )
    return {*(candidates[index] for index in selected_indices), *intervening_paragraphs}
