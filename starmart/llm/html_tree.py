"""Parse a web page into a tree of block elements and text blocks, classifying each element by its markup.

Implements only the HTML parsing rules that determine block boundaries. Any string is accepted as input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}
TEXT_CONTAINER_TAGS = PARAGRAPH_TAGS | {"td", "th"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
# Maps each start tag to the elements it implicitly closes when they are the innermost open blocks.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "p": HEADING_TAGS} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle announcement aside copyright discussion disqus foot gdpr masthead menu modal nav pager "
    "pagination popup promo recommended related replies reply respond share sharing signup social subscribe toolbar "
    "topbar widget".split()
)
# These indicate boilerplate even as substrings of a longer word.
BOILERPLATE_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|navbar|navigation|newsletter|notice|sidebar|sponsor"
)
# Classes with these prefixes, such as "has-sidebar", describe an element's content rather than its role.
MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

MAX_BYLINE_CHARS = 50
CONTENT_BONUS = 1.5
MAX_LINK_DENSITY = 0.5

# Unicode whitespace, excluding the ASCII space.
_WHITESPACE_CHARS = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(
    f"[ {_WHITESPACE_CHARS}]{{2,}}|[{_WHITESPACE_CHARS}]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, tag or declaration, possibly truncated by the end of the page. Avoids backtracking
# so that malformed markup cannot cause quadratic run time.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?|<\Z",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Character references this long can exceed Python's integer string conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: "Element | None"
    label: str = ""
    # Definite boilerplate (is_furniture), or possible boilerplate whose markers also occur on page wrappers (is_suspect).
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    is_content: bool = False
    # Whether the element contains an h1 heading, and whether it contains the first paragraph after one.
    holds_title: bool = False
    holds_lead: bool = False
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    # The maximum points that this element or any descendant container gets from its own paragraphs.
    own_points: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density())
            * CONTENT_BONUS ** (self.is_content + self.holds_lead)
        )


@dataclass(slots=True)
class TextBlock:
    element: Element
    text: str
    link_chars: int

    def is_links(self) -> bool:
        return self.link_chars > MAX_LINK_DENSITY * len(self.text)

    def is_loose_links(self) -> bool:
        return self.is_links() and self.element.tag not in TEXT_CONTAINER_TAGS

    def is_byline(self) -> bool:
        return (
            len(self.text) <= MAX_BYLINE_CHARS
            and self.text[-1] not in ".!?"
            and self.element.tag not in HEADING_TAGS
        )


class Page:
    """A parsed page with its block ``elements`` (parents before children) and their text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element("body", None)]
        self.blocks = []
        # Stack of open tags: (tag, innermost block element, whether an inline element hides the text).
        self._open = [("body", self.elements[0], False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        offset = 0
        while markup := _MARKUP_PATTERN.search(html, offset):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                offset = _RAW_TEXT_END_PATTERNS[tag].search(html, offset).start()
            elif tag:
                self._start(tag, markup["attributes"])
        self._add_text(html[offset:])
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._break_line()
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                innermost_tag := self._open[-1][1].tag
            ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(innermost_tag)
        if tag == "a":
            self._end(tag)
        elif (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or raw_attributes.endswith("/")
            and tag not in BLOCK_TAGS
        ):
            return
        _, parent, is_hidden = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        }
        element = _classify_element(Element(tag, parent), attributes)
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            self._open.append((tag, element, is_hidden))
        elif tag != "a" or "href" in attributes:
            is_boilerplate = (
                element.is_furniture or element.is_suspect and not self._in_code()
            )
            self._open.append((tag, parent, is_hidden or is_boilerplate))
        else:
            return
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # A misnested formatting end tag must not close blocks opened after its start tag.
        stops_at_block = tag not in BLOCK_TAGS and tag != "a" and not self._open[-1][2]
        while self._n_open[tag] and not (
            stops_at_block and self._open[-1][0] in BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, data: str) -> None:
        _, element, is_hidden = self._open[-1]
        if data and not is_hidden:
            data = (
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#0;", data))
                if "&" in data
                else data
            )
            if self._pieces and self._pieces[0][0] is not element:
                self._end_block()
            self._pieces.append((element, data))
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0
            self._after_break &= data.isspace()

    def _in_code(self) -> bool:
        """Check for an open ``pre`` or ``code`` tag, where highlighting classes like "comment" are not boilerplate."""
        return bool(self._n_open["pre"] or self._n_open["code"])

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self._add_text(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._pieces and (
            text := _COLLAPSIBLE_WHITESPACE_PATTERN.sub(
                " ", "".join(data for _, data in self._pieces)
            ).strip(" ")
        ):
            self.blocks.append(
                TextBlock(self._pieces[0][0], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def update_text_stats(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Recompute each element's text statistics from ``blocks``, rolling them up to its ancestors."""
    for element in elements:
        element.n_blocks = element.chars = element.link_chars = 0
        element.holds_title = element.holds_lead = False
    expecting_lead = False
    for block in blocks:
        element = block.element
        element.n_blocks += 1
        element.chars += len(block.text)
        element.link_chars += block.link_chars
        if element.tag == "h1":
            element.holds_title = expecting_lead = True
        elif expecting_lead and not (block.is_byline() or block.is_links()):
            element.holds_lead, expecting_lead = True, False
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_title |= element.holds_title
        element.parent.holds_lead |= element.holds_lead


def _classify_element(element: Element, attributes: dict[str, str | None]) -> Element:
    tag = element.tag
    role = (attributes.get("role") or "").lower()
    element.label = attributes.get("class") or ""
    words = _tokenize_labels(
        f"{element.label} {attributes.get('id') or ''}"
        if tag not in HEADING_TAGS
        else element.label
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    element.is_furniture = (
        tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden
    )
    element.is_header = tag == "header" or "header" in words and tag not in HEADING_TAGS
    has_boilerplate_label = not BOILERPLATE_WORDS.isdisjoint(words) or any(
        map(BOILERPLATE_PATTERN.search, words)
    )
    element.is_suspect = tag != "main" and (
        tag == "form" or element.is_header or has_boilerplate_label
    )
    element.is_content = (
        tag in ("article", "main")
        or role == "main"
        or not CONTENT_WORDS.isdisjoint(words)
    )
    return element


@lru_cache(maxsize=4096)
def _tokenize_labels(labels: str) -> frozenset[str]:
    tokenized_labels = (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", label).lower())
        for label in labels.split()
    )
    return frozenset(
        word
        for words in tokenized_labels
        if words and words[0] not in MODIFIER_PREFIXES
        for word in words
    )
