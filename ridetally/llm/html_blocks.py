"""Parse a web page into visible text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in tags, roles, classes and ids that identify page regions. An article inside an aside
# is still an aside, whereas a wrapper such as a form may contain the whole page.
_ASIDE_KEYWORDS = frozenset(
    "aside comment commentlist comments complementary contentinfo dialog discussion footer nav "
    "navigation recommended related replies reply responses sidebar teaser trending".split()
)
_WRAPPER_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "consent cookie cookies copyright disclaimer foot form gdpr header login masthead menu modal "
    "navbar newsletter notice pager pagination popup promo rail search share sharing side signup "
    "skip social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASSES = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_TRUNCATED_MARKUP = re.compile(r"<(?:!--|[!/?]?[A-Za-z])")

# Region types: unclassified (PLAIN), an element with an article-like name (NAMED), one explicitly
# marked up as the article (ARTICLE), or the surrounding boilerplate (WRAPPER, ASIDE).
PLAIN, NAMED, ARTICLE, WRAPPER, ASIDE = range(5)


class Block(NamedTuple):
    """A visible text block. ``steps`` is its DOM tree distance from the previous block."""

    text: str
    tag: str
    region: int
    link_share: float
    parent: int
    steps: int


class _Element(NamedTuple):
    """An open element. ``block_depth`` is the stack index of the nearest block element."""

    tag: str
    number: int
    block_depth: int
    region: int
    in_link: bool
    unseen: bool


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with entities decoded and whitespace collapsed.

    Malformed markup is repaired.
    """
    reader = _BlockReader()
    reader.feed(
        _OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    if not _TRUNCATED_MARKUP.match(reader.rawdata):
        reader.close()
    reader.end_block()
    return reader.blocks


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, PLAIN, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._elements = self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[depth := self._open[-1].block_depth].tag, ()
            ):
                self._close_from(depth)
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        self._elements += 1
        self._open_tags[tag] += 1
        element = _Element(
            tag,
            self._elements,
            len(self._open) if tag in _BLOCK_TAGS else parent.block_depth,
            _classify_region(tag, attributes, parent.region),
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes),
        )
        self._open.append(element)

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is slow and not needed here."""
        return j

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not fragments or not (
            words := "".join([data for data, _ in fragments]).split()
        ):
            return
        chars_by_region, link_chars = [0] * (ASIDE + 1), 0
        for data, element in fragments:
            chars_by_region[element.region] += (n_chars := len(data.strip()))
            link_chars += n_chars * element.in_link
        depth = self._open[-1].block_depth
        block = Block(
            " ".join(words),
            self._open[depth].tag,
            chars_by_region.index(max(chars_by_region)),
            link_chars / sum(chars_by_region),
            self._open[max(depth - 1, 0)].number,
            self._last_depth + depth - 2 * min(self._shallowest, depth),
        )
        self.blocks.append(block)
        self._last_depth = self._shallowest = depth

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        self._shallowest = min(self._shallowest, depth - 1)


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: int
) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if parent_region == ASIDE or tag in ("html", "body"):
        return parent_region
    tokens = {tag}
    for key in attributes.keys() & {"class", "id", "role", "itemprop"}:
        # Ignore heading and paragraph ids, which are anchors generated from the element's text.
        if key != "id" or tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "p"):
            value = _MODIFIER_CLASSES.sub("", attributes[key] or "")
            tokens.update(map(str.lower, _NAME_WORDS.findall(value)))
    if parent_region in (NAMED, ARTICLE):
        tokens.discard("header")
    if not tokens.isdisjoint(_ASIDE_KEYWORDS):
        return ASIDE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if not tokens.isdisjoint(_WRAPPER_KEYWORDS):
        return WRAPPER
    return (
        NAMED
        if parent_region == PLAIN and not tokens.isdisjoint(_ARTICLE_KEYWORDS)
        else parent_region
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style") or "")
    )
