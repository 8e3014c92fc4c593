"""Parse an HTML page into blocks of visible text, each with its position in the DOM tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

# HTML tag categories: void, inline, without readable text, implicitly closed by the same tag,
# prose, and boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_AUTO_CLOSED_TAGS = set("dd dt li p td th tr".split())
_PROSE_TAGS = set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_NAMES = re.compile(
    r"ads?|adsbygoogle|adv|advert\w*|alert|aside|banner|breadcrumbs?|byline|comments?|complementary"
    r"|consent|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot(er)?|gdpr|header|legal"
    r"|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*"
    r"|recommended|related|repl(y|ies)|search|share|side(bar)?|signup|social|sponsor\w*|subscribe"
    r"|tags|teasers?|toolbar|topbar|widgets?"
)
_ARTICLE_NAMES = set("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Landmark(IntEnum):
    """How strongly the markup signals an article: by class or id, as `main`, or as `article`."""

    NONE, NAMED, MAIN, ARTICLE = range(4)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element, with properties derived from its own markup and that of its ancestors."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    is_inline: bool = False
    in_link: bool = False
    is_hidden: bool = False
    landmark: Landmark = Landmark.NONE
    classes: str = ""
    # Nearest ancestor (or self) that is neither an inline nor a prose element.
    container: Element | None = None
    # Nearest ancestor (or self) that is marked as boilerplate.
    furniture: Element | None = None
    # Half-open index range [first, last) of the blocks emitted while this element was open.
    first: int = 0
    last: int = 0


@dataclass(slots=True)
class Block:
    """A block of text. `steps` is its distance in the DOM tree from the previous block."""

    text: str
    link_share: float
    element: Element
    steps: int

    @property
    def own_size(self) -> float:
        """The text length, excluding link text."""
        return len(self.text) * (1 - self.link_share)

    @property
    def is_headline(self) -> bool:
        """Whether the block is an `h1` heading."""
        return self.element.tag == "h1"


def split_blocks(page: str) -> list[Block]:
    """Split a page into ordered text blocks in one pass, tolerating unclosed and unmatched tags."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["rest"])
    parser.add(page[position:])
    parser.close("")
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("", parent=Element("#document"))
        self._current.container = self._current
        self._holders = [self._current]
        self._open = Counter([""])
        self._parts, self._linked = [], 0
        self._last_depth = self._lowest_depth = 0

    def add(self, text: str) -> None:
        if text and not self._current.is_hidden:
            text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
            self._parts.append(text)
            self._linked += len(text.strip()) * self._current.in_link

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_block()
            for unclosed in ("p", tag):
                if self._holders[-1].tag == unclosed and unclosed in _AUTO_CLOSED_TAGS:
                    self.close(unclosed)
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith(('"/', "'/", " /"))
            or raw_attrs == "/"
        ):
            self.add(" " if tag == "br" else "")
            return
        element = _parse_element(
            tag, raw_attrs, self._current, in_code=self._open["pre"] > 0
        )
        if not element.is_inline:
            self._end_block()
            self._holders.append(element)
        self._current, element.first = element, len(self.blocks)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            self.add(" " if tag in ("br", "p") else "")
            return
        while True:
            element = self._current
            if not element.is_inline:
                self._end_block()
                self._holders.pop()
                self._lowest_depth = min(self._lowest_depth, element.depth - 1)
            self._current, element.last = element.parent, len(self.blocks)
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._holders[-1]
            distance = self._last_depth + element.depth - 2 * self._lowest_depth
            self.blocks.append(
                Block(text, min(1.0, self._linked / len(text)), element, distance)
            )
            self._last_depth = self._lowest_depth = element.depth
        self._parts, self._linked = [], 0


def _parse_element(tag: str, raw_attrs: str, parent: Element, in_code: bool) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = []
    if attrs and not in_code and tag not in ("html", "body", "main"):
        attr_text = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = [name.lower() for name in _NAME.findall(attr_text)]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or any(map(_BOILERPLATE_NAMES.fullmatch, names))
    )
    is_hidden = (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
    )
    is_inline = tag in _INVISIBLE_TAGS or tag in _INLINE_TAGS and not is_boilerplate
    element = Element(
        tag,
        parent,
        parent.depth + (not is_inline),
        is_inline,
        parent.in_link or tag == "a" and "href" in attrs,
        parent.is_hidden
        or is_hidden
        or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        max(parent.landmark, _classify_landmark({tag, attrs.get("role")}, names)),
        attrs.get("class", ""),
    )
    element.container = parent.container if is_inline or tag in _PROSE_TAGS else element
    element.furniture = element if is_boilerplate else parent.furniture
    return element


def _classify_landmark(roles: set[str | None], names: list[str]) -> Landmark:
    if "article" in roles:
        return Landmark.ARTICLE
    if "main" in roles:
        return Landmark.MAIN
    return Landmark.NONE if _ARTICLE_NAMES.isdisjoint(names) else Landmark.NAMED
