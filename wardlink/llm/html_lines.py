"""Parse an HTML page into text lines and blocks using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain prose, and container elements that divide a page into regions.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote caption figcaption".split()
)
REGION_TAGS = frozenset("html body main article section div td center form".split())

# Tags, ARIA roles and class/id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form alert dialog "
    "alertdialog".split()
)
_ADVERT_WORDS = frozenset(
    "ad adv advert advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb crumb pagination pager toolbar topbar "
    "header masthead footer copyright sidebar aside widget "
    "notice alert banner cookie consent gdpr popup modal newsletter subscribe signup login "
    "comment reply replies disqus".split()
)

# Words that are equally likely to indicate boilerplate or article content.
_AMBIGUOUS_WORDS = frozenset(
    "related recommended share sharing social discussion".split()
)

# Generic qualifiers ignored in topic detection: `cookie-recipes` is a topic, `user-comments` is not.
_LAYOUT_WORDS = frozenset(
    "site page main post article user reader left right top bottom "
    "section area block box container list slot thread wrapper".split()
)

# Class names that describe a layout, a topic or the article's own header.
_NEUTRAL_NAME_PATTERN = re.compile(
    r"(has|with|no|tag|category)[-_]|(article|entry|post|story|content)[-_]*header$"
    r"|.*[-_](enabled|disabled)$",
    re.IGNORECASE,
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")

_BLOCK_TAGS = PROSE_TAGS | REGION_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= frozenset(
    "br hr ul ol dl table tr th figure address details summary fieldset".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Every block tag except <br> also closes <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from `first` (inclusive) to `stop` (exclusive).

    `kind` is its tag, class and id. `furniture` marks boilerplate identified by tag or role, and
    `suspect` marks likely boilerplate identified only by name or position. `doubtful` marks an
    ambiguous name that may also be a topic. `region` is the enclosing region, or None if the block
    is itself a region.
    """

    tag: str
    kind: tuple[str, ...] = ()
    parent: Block | None = None
    furniture: bool = False
    suspect: bool = False
    doubtful: bool = False
    first: int = 0
    stop: int = 0
    is_leaf: bool = True
    region: Block | None = None


@dataclass
class Line:
    """The text between two block boundaries, with its non-link character count and tag count."""

    text: str
    plain: int
    tags: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order, with the root block first."""
    # Drop a trailing unterminated tag, as browsers do. The parser would retry it from each "<".
    unterminated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    parser = _LineParser()
    parser.feed(html[: unterminated_tag.start()] if unterminated_tag else html)
    parser.close()
    return parser.lines, parser.blocks


def _tokenize_names(*names: str) -> set[str]:
    """Split class names and ids into lowercase words, singularised to match boilerplate words."""
    informative_names = (
        name for name in names if name and not _NEUTRAL_NAME_PATTERN.match(name)
    )
    words = {
        word.lower()
        for name in informative_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    return {
        word if word in _BOILERPLATE_WORDS else word.removesuffix("s") for word in words
    }


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html")]
        # Stack of open elements as (tag, block, is_invisible, in_link).
        self._open = [("", self.blocks[0], False, False)]
        # Maps each tag to the blocks of its open elements.
        self._open_tags: defaultdict[str, list[Block]] = defaultdict(
            list, {"": self.blocks[:1]}
        )
        self._pieces: list[str] = []
        self._plain = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and (open_tag := self._open[-1][1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_through(open_tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        _, block, is_invisible, in_link = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            block = self._new_block(tag, attr_map, block)
        elif "class" in attr_map:
            is_invisible = is_invisible or not _ADVERT_WORDS.isdisjoint(
                attr_map["class"].split()
            )
        marked_hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        is_invisible = (
            is_invisible
            or tag in _INVISIBLE_TAGS
            or bool(marked_hidden)
            and tag not in ("html", "body")
        )
        self._open.append(
            (tag, block, is_invisible, in_link or tag == "a" and "href" in attr_map)
        )
        self._open_tags[tag].append(block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        # A misnested inline end tag must not close blocks opened after its start tag.
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS or self._open_inline(tag)
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        _, _, is_invisible, in_link = self._open[-1]
        if not is_invisible:
            self._pieces.append(data)
            self._plain += 0 if in_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close_through("")

    def _new_block(self, tag: str, attr_map: dict[str, str], parent: Block) -> Block:
        classes = attr_map.get("class", "")
        element_id = attr_map.get("id", "")
        role = attr_map.get("role", "")
        # The id of a heading or section is an anchor, usually derived from its title.
        is_anchor = tag in HEADING_TAGS or tag == "section"
        words = _tokenize_names(*classes.split(), "" if is_anchor else element_id)
        topic_words = (
            _tokenize_names(element_id) - _LAYOUT_WORDS if tag == "section" else set()
        )
        if topic_words <= _BOILERPLATE_WORDS:
            words |= topic_words
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        in_article = bool(self._open_tags["article"])
        is_post_header = tag == "header" and _ARTICLE_NAMES.intersection(
            " ".join(parent.kind).split()
        )
        if in_article or is_post_header or self._open_tags["main"]:
            words.discard("header")
            is_boilerplate = is_boilerplate and tag != "header"
        # By HTML convention, a nested <article> marks a reader comment.
        is_suspect = (
            tag == "form"
            or tag == "article"
            and in_article
            or bool(words & _BOILERPLATE_WORDS)
        )
        block = Block(
            "main" if role == "main" and tag in ("div", "section") else tag,
            (tag, classes, element_id.rstrip("0123456789")),
            parent,
            is_boilerplate,
            is_suspect and tag not in ("html", "body"),
            bool(
                (words | topic_words) & _AMBIGUOUS_WORDS
                or topic_words & _BOILERPLATE_WORDS
            ),
            len(self.lines),
        )
        block.region = None if tag in REGION_TAGS else parent.region or parent
        parent.is_leaf = False
        self.blocks.append(block)
        return block

    def _open_inline(self, tag: str) -> bool:
        return self._open_tags[tag][-1] is self._open[-1][1]

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, *_ = self._open.pop()
            self._open_tags[closed_tag].pop()
            block.stop = len(self.lines)

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            _, block, *_ = self._open[-1]
            self.lines.append(
                Line(text, min(self._plain, len(text)), self._tags, block)
            )
            self._tags = 0
        self._pieces, self._plain = [], 0
