"""Parse HTML into text blocks in a single linear-time pass that tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Element categories: inline, void, and those whose content is not prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tags and class, id or role keywords that indicate page chrome rather than article content.
_PAGE_CHROME_TAGS = frozenset("aside dialog footer form menu nav".split())
_PAGE_CHROME_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that are auto-generated or describe a state or topic rather than the element's purpose.
_IGNORED_NAME = re.compile(r"(?:has|no|with|tag|category)[-_]|.*\d[a-zA-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ParsedAttributes = tuple[list[str], set[str], bool]
# Attribute strings repeat across a site's pages, so each task caches parse results for a few thousand short ones.
_ATTRIBUTE_CACHE: dict[str, _ParsedAttributes] = {}
_MOST_DESCRIBED, _LONGEST_DESCRIBED = 4096, 256


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from `start` (inclusive) to `stop` (exclusive)."""

    tag: str
    signature: str
    parent: "Element | None"
    start: int
    stop: int = 0
    is_furniture: bool = False


@dataclass
class Block:
    """A run of text containing no block-level tags. `linked` is the number of words inside links."""

    words: list[str]
    linked: int
    element: Element


class Page:
    """A parsed page with `blocks` and block-level `elements` in document order. The first element is the root."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._never_closed: set[str] = set()

        pos = 0
        while match := _MARKUP.search(markup, pos):
            if match.start() > pos:
                self._add_text(markup[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag and not self._start_tag(tag.lower(), attributes):
                pos = self._skip_content(markup, pos, tag.lower())
        self._add_text(markup[pos:])
        self._end_block()
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        self._text.append(html.unescape(text))
        self._after_break &= text.isspace()
        if self._in_link:
            self._linked += len(text.split())

    def _start_tag(self, tag: str, attributes: str) -> bool:
        """Handle a start tag. Return False if the element's content should be skipped."""
        is_empty = (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        )
        if tag in _NON_CONTENT_TAGS:
            return is_empty
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self._end_block()
            self._text.append(" ")
            self._after_break = True
            return True
        classes, keywords, is_hidden = _ATTRIBUTE_CACHE.get(
            attributes
        ) or _parse_attributes(attributes)
        if tag in _INLINE_TAGS:
            is_code = self._open["pre"] > 0
            is_skipped = not is_empty and (
                is_hidden or (not is_code and bool(keywords & _PAGE_CHROME_KEYWORDS))
            )
            self._in_link |= (
                tag == "a" and "href" in attributes.lower() and not is_skipped
            )
            return not is_skipped

        self._end_block()
        while self._current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._current.tag, ()
        ):
            self._close()
        if not is_empty:
            in_article = (
                self._open["article"]
                or self._open["main"]
                or keywords & _ARTICLE_KEYWORDS
            )
            is_site_header = (
                tag == "header" or "header" in keywords
            ) and not in_article
            is_page_chrome = (
                is_hidden
                or is_site_header
                or tag in _PAGE_CHROME_TAGS
                or bool(keywords & _PAGE_CHROME_KEYWORDS)
            )
            self._current = Element(
                tag, ".".join([tag, *classes]), self._current, len(self.blocks)
            )
            self._current.is_furniture = is_page_chrome and tag not in (
                "html",
                "body",
                "main",
            )
            self.elements.append(self._current)
            self._open[tag] += 1
        return True

    def _end_tag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
        elif self._open[tag]:
            self._end_block()
            while self._close().tag != tag:
                pass

    def _skip_content(self, markup: str, pos: int, tag: str) -> int:
        """Return the position after the element. If unclosed, only a script or style consumes the rest of the page."""
        end_tag_pattern = re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
        if tag not in self._never_closed and (
            match := end_tag_pattern.search(markup, pos)
        ):
            return match.end()
        self._never_closed.add(tag)
        return len(markup) if tag in ("script", "style") else pos

    def _close(self) -> Element:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open[closed.tag] -= 1
        return closed

    def _end_block(self) -> None:
        if self._text:
            if words := "".join(self._text).split():
                self.blocks.append(Block(words, self._linked, self._current))
                # Reset so that an unclosed link does not mark later paragraphs as link text.
                self._in_link = False
            self._text, self._linked, self._after_break = [], 0, False


def _parse_attributes(attributes: str) -> _ParsedAttributes:
    """Return an element's classes, the keywords in its class, id and role, and whether it is hidden."""
    if not attributes:
        return [], set(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    names = (*classes, values.get("id", ""), values.get("role", ""))
    keywords = {
        word.lower()
        for name in names
        if not _IGNORED_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    }
    parsed = (
        classes,
        keywords,
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )
    if len(_ATTRIBUTE_CACHE) >= _MOST_DESCRIBED:
        _ATTRIBUTE_CACHE.clear()
    if len(attributes) <= _LONGEST_DESCRIBED:
        _ATTRIBUTE_CACHE[attributes] = parsed
    return parsed
