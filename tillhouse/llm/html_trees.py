"""Parse a web page into a compact tree of block-level elements and their text."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Layout containers and block-level text elements. All other elements are treated as inline.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav
    section""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# Non-text elements closed only by their own end tag. The rest also close with their parent block.
_OPAQUE_TAGS = frozenset(
    "iframe noscript object script style template textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that label the content that follows them.
LABEL_TAGS = _HEADING_TAGS | {"caption", "dt", "th"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter
    notice pagination popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog menubar search toolbar".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that do not describe an element's purpose: "x7ad3", "has-ads" or the topic "tag-cookies".
_IGNORED_NAME_PATTERN = re.compile(r"\d[A-Za-z]|(?:^|[-_])(?:has|no|with)[-_]")
_TOPIC_PREFIXES = ("category-", "tag-")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper elements only split text into blocks, which keeps traversal within the recursion limit.
_MAX_DEPTH = 128
# Above this count, unnamed sibling containers are treated as list items rather than layout.
_MAX_LAYOUT_SIBLINGS = 8


class TextBlock(NamedTuple):
    """The text between two block-level tags, numbered in document order."""

    number: int
    text: str
    link_chars: int


class Node(NamedTuple):
    """A single element, or ``copies`` merged siblings with the same tag and name."""

    tag: str
    name: str
    copies: int
    blocks: list[TextBlock]
    children: list["Node"]


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, dropping scripts, hidden elements and elements marked as boilerplate.

    Similar siblings are merged into one node, so an article's shape does not depend on its paragraph
    count. Missing end tags are inferred, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_block()
    return _merge_elements([builder.root])


@dataclass
class _Element:
    tag: str
    name: str = ""
    furniture_marks: frozenset[str] = frozenset()
    has_headline: bool = False
    blocks: list[TextBlock] = field(default_factory=list)
    children: list["_Element"] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, str]:
        # Keep the article with the headline from being merged with sibling teasers.
        if self.tag == "article" and self.has_headline:
            return self.tag, f"{self.name} with headline"
        is_paragraph = self.tag == "div" and not self.name and not self.children
        return ("p" if is_paragraph else self.tag), self.name


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("div", "page")
        self._open = [self.root]
        self._too_deep: Counter[str] = Counter()
        self._text: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False
        # The tag being skipped, and counts of the open tags in its subtree, including itself.
        self._skipped = ""
        self._open_in_skipped: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._open_in_skipped[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self._open_element(tag, dict(attrs))
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        elif tag in _NON_TEXT_TAGS or self._is_inline_furniture(tag, dict(attrs)):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped]:
                self._skipped = ""
        elif self._skipped in _OPAQUE_TAGS:
            return
        elif tag == "a":
            self._in_link = False
        elif tag in CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self.end_block()
            if self._too_deep[tag]:
                self._too_deep[tag] -= 1
            elif any(element.tag == tag for element in self._open[1:]):
                # Closing a block also closes any unclosed inline elements inside it.
                self._skipped, self._in_link = "", False
                while self._open.pop().tag != tag:
                    self._too_deep.clear()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append(data)
            self._link_chars += self._in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            block = TextBlock(self._blocks, text, min(self._link_chars, len(text)))
            self._open[-1].blocks.append(block)
            self._blocks += 1
        self._text, self._link_chars = [], 0

    def _is_inline_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        # In a code block, a class like "comment" is syntax highlighting, not boilerplate.
        in_code_block = self._open[-1].tag == "pre"
        return (
            _is_hidden(attributes)
            if in_code_block
            else bool(_get_boilerplate_markers(tag, attributes))
        )

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        if len(self._open) > _MAX_DEPTH:
            self._too_deep[tag] += 1
            return
        # Ignore the id of a paragraph or heading, which is only a link anchor.
        element_id = (
            attributes.get("id") if tag in CONTAINER_TAGS or tag == "td" else None
        )
        names = (attributes.get("class") or element_id or "").split()
        # Strip numeric suffixes, as in "post-1234": they identify the page, not the element type.
        name = re.sub(r"[-_]\d+$", "", names[0]) if names else ""
        element = _Element(tag, name, _get_boilerplate_markers(tag, attributes))
        self._open[-1].children.append(element)
        self._open.append(element)
        if tag in _HEADING_TAGS or tag == "main":
            self._keep_wrappers(tag)

    def _keep_wrappers(self, tag: str) -> None:
        """Clear boilerplate markers on wrappers of <h1> or <main>, even a form or "sidebar-layout".

        Also clear them on an article's own header if it contains a heading of any level.
        """
        in_article = False
        for element in self._open:
            in_article |= element.tag == "article"
            element.has_headline |= tag == "h1"
            can_wrap_content = element.tag not in ("aside", "dialog", "footer", "nav")
            is_article_header = in_article and element.furniture_marks == {"header"}
            if is_article_header or can_wrap_content and tag in ("h1", "main"):
                element.furniture_marks = frozenset()


def _get_boilerplate_markers(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    """Return the tag and attribute keywords that mark an element as boilerplate."""
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return markers
    # Ignore heading ids, which repeat the heading text, and topic classes after the primary class.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    names[1:] = [name for name in names[1:] if not name.startswith(_TOPIC_PREFIXES)]
    words = _WORD_PATTERN.findall(
        " ".join(name for name in names if not _IGNORED_NAME_PATTERN.search(name))
    )
    markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    markers |= _BOILERPLATE_ROLES & {attributes.get("role")}
    if tag in LABEL_TAGS or tag in ("thead", "tr"):
        markers -= {"header"}
    return markers | {"hidden"} if _is_hidden(attributes) else markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _merge_elements(elements: list[_Element]) -> Node:
    children = [
        child
        for element in elements
        for child in element.children
        if not child.furniture_marks
    ]
    counts = Counter(child.kind for child in children)
    groups = defaultdict(list)
    for index, child in enumerate(children):
        tag, name = child.kind
        is_layout = (
            tag in CONTAINER_TAGS
            and not name
            and counts[tag, name] <= _MAX_LAYOUT_SIBLINGS
        )
        groups[index if is_layout and len(elements) == 1 else child.kind].append(child)
    blocks = [block for element in elements for block in element.blocks]
    return Node(
        *elements[0].kind,
        len(elements),
        blocks,
        [_merge_elements(group) for group in groups.values()],
    )
