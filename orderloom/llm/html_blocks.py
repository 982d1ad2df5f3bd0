"""Split a web page into text blocks, each annotated with its context in the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
CONTAINER_TAGS = frozenset("article body div main section td".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus foot footer gdpr login masthead menu menubar modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[A-Za-z/!][^<>]*)?\Z")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After parsing, its flags include those inherited from its ancestors."""

    tag: str
    parent: Element | None = None
    holder: Element | None = None
    container: Element | None = None
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    header: bool = False
    article: bool = False
    main: bool = False
    holds_title: bool = False
    chars: int = 0
    number: int = 0
    descendants: int = 0

    def holds(self, other: Element) -> bool:
        return 0 <= other.number - self.number <= self.descendants


@dataclass(slots=True)
class TextBlock:
    text: str
    link_density: float
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS

    @property
    def is_furniture(self) -> bool:
        """Whether the block is boilerplate. Header content is, except for an article's own headings."""
        element = self.element
        return (
            element.furniture
            or element.header
            and not (self.is_heading and (element.article or element.main))
        )


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the decoded visible text in page order, split at block tags and double line breaks."""
    parser = _TextBlockParser()
    last_tag_start = html.rfind("<")
    parser.feed(
        html[:last_tag_start]
        if TRUNCATED_TAG_PATTERN.match(html, last_tag_start)
        else html
    )
    parser.close()
    return parser.blocks


class _TextBlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._at = Element("")
        self._at.holder = self._at.container = self._at
        self._elements = [self._at]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._at.unseen:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._at.holder.tag, ()):
                self.handle_endtag(self._at.holder.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._at.tag in BLOCK_TAGS and not self._at.unseen:
                self._end_block()
            self._open_tags[self._at.tag] -= 1
            self._at = self._at.parent

    def handle_data(self, data: str) -> None:
        if not self._at.unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._at.link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown section names."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        """Propagate flags to descendants. A wrapper of the title and most text is not boilerplate."""
        super().close()
        self._end_block()
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.chars += element.chars
            element.parent.descendants += element.descendants + 1
            element.parent.holds_title |= element.holds_title
        for element in elements:
            wraps_page = element.holds_title and 2 * element.chars > root.chars
            element.furniture = (
                element.parent.furniture or element.furniture and not wraps_page
            )
            element.header = element.parent.header or element.header and not wraps_page

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._at
        keywords = (
            _extract_attr_keywords(attrs)
            if attrs and tag not in ("html", "body")
            else set()
        )
        element = Element(tag, parent, number=len(self._elements))
        element.holder = element if tag in BLOCK_TAGS else parent.holder
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.furniture = (
            tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        is_header = tag == "header" or "header" in keywords and tag not in HEADING_TAGS
        element.header = is_header and (
            parent.article or ARTICLE_KEYWORDS.isdisjoint(keywords)
        )
        element.link = (
            parent.link
            and tag not in IMPLICITLY_CLOSED_BY
            or tag == "a"
            and "href" in attrs
        )
        element.article = (
            parent.article or tag == "article" or attrs.get("itemprop") == "articleBody"
        )
        element.main = parent.main or tag == "main" or attrs.get("role") == "main"
        element.holds_title = (
            tag == "main" or tag == "h1" and (element.article or not parent.header)
        )
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        is_inline_boilerplate = element.furniture and tag in ("ins", "small", "span")
        element.unseen = (
            parent.unseen or tag in INVISIBLE_TAGS or is_hidden or is_inline_boilerplate
        )
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._at = element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._at.holder.chars += len(text)
            self.blocks.append(
                TextBlock(text, self._link_chars / len(text), self._at.holder)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_attr_keywords(attrs: dict[str, str | None]) -> set[str]:
    attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    return {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", attr_text))
    }
