"""Extract visible text from HTML, one line per block, and classify each line by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles inferred from markup: boilerplate, undetermined, or article text.
FURNITURE, UNDECIDED, PROSE = range(3)

# HTML tags, grouped by how they affect the text around and inside them.
_NON_RENDERED_TAGS = "iframe|noscript|script|style|template|textarea|title"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# A form, or an element with one of these names, may also be a wrapper around the whole page.
_WRAPPER_NAMES = frozenset("ad ads comments sidebar widget".split())
# Class names with these words describe a layout or topic, e.g. "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAMES = frozenset("category has no tag with without".split())

MAX_LINK_PERCENT = 80

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{64,};?")


class Line(NamedTuple):
    text: str
    role: int


class _ElementContext(NamedTuple):
    """An open element and the parser state that applies to its contents."""

    name: str = ""
    block: str = ""
    furniture: bool = False
    # 0 outside the marked content, 1 inside ``main``, 2 inside an ``article``.
    scope: int = 0
    prose: bool = False
    link: bool = False
    article_header: bool = False
    # Whether every enclosing boilerplate element could be a page wrapper.
    wrapped: bool = True


class _TextBlock(NamedTuple):
    """The text of one block."""

    text: str
    context: _ElementContext
    link_chars: int


def extract_page_lines(html: str) -> list[Line]:
    """Return the non-empty text blocks in order, with entities decoded and whitespace collapsed.

    Parses in a single pass and tolerates malformed HTML: unclosed elements end where a browser
    would close them or at the end of the page, and unmatched end tags are ignored.
    """
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.text(html[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"])
    parser.text(html[offset:])
    parser.end_line()
    content = (
        block
        for block in parser.runs
        if not block.context.furniture and not _is_link_heavy(block)
    )
    content_scope = max((block.context.scope for block in content), default=0)
    return [
        Line(block.text, _classify_block(block, content_scope)) for block in parser.runs
    ]


def _is_link_heavy(block: _TextBlock) -> bool:
    return 100 * block.link_chars > MAX_LINK_PERCENT * (
        len(block.text) - block.text.count(" ")
    )


def _classify_block(block: _TextBlock, content_scope: int) -> int:
    context = block.context
    if context.furniture or context.scope < content_scope:
        return FURNITURE
    if context.scope and context.prose:
        return PROSE
    return FURNITURE if _is_link_heavy(block) else UNDECIDED


class _PageParser:
    def __init__(self):
        self.runs = []
        self._open = [_ElementContext()]
        self._depths = Counter()
        self._parts = []
        self._context = None
        self._link_chars = 0
        self._has_title = False

    def text(self, raw: str) -> None:
        if raw:
            self._context = self._open[-1]
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw
            )
            if self._context.link:
                self._link_chars += sum(map(len, self._parts[-1].split()))

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.runs.append(_TextBlock(text, self._context, self._link_chars))
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or attributes.endswith("/") and "=" not in attributes:
            return
        block = self._open[-1].block
        if (
            tag not in _INLINE_TAGS
            and block == "p"
            or tag == block
            and tag in _CLOSED_BY_SIBLING
        ):
            self.close(block)
        if tag == "h1" and self._open[-1].wrapped and not self._has_title:
            # Treat ancestors of the page title as wrappers, even if they have boilerplate names.
            self._open = [context._replace(furniture=False) for context in self._open]
            self._has_title = True
        element = _enter_element(self._open[-1], tag, attributes)
        if element.furniture != self._open[-1].furniture:
            self.end_line()
        self._open.append(element)
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        element = self._open[-1]
        for _ in range(len(self._open) if self._depths[tag] else 0):
            closed_tag = self._open.pop().name
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag not in _INLINE_TAGS or element.furniture != self._open[-1].furniture:
            self.end_line()


def _enter_element(
    parent: _ElementContext, tag: str, attributes: str
) -> _ElementContext:
    names, is_hidden = (
        _parse_attributes(attributes) if attributes else (frozenset(), False)
    )
    is_main = tag == "main" or "role=main" in names
    has_boilerplate_name = tag not in ("html", "body") and not names.isdisjoint(
        _BOILERPLATE_NAMES
    )
    is_boilerplate = (
        is_hidden or not is_main and (tag in _BOILERPLATE_TAGS or has_boilerplate_name)
    )
    # The main element is content even inside a wrapper, as is the heading in an article's header.
    inherits_boilerplate = parent.furniture and not (
        is_main or parent.article_header and tag in _HEADING_TAGS
    )
    may_be_wrapper = (
        tag not in _BOILERPLATE_TAGS - {"form"}
        and names & _BOILERPLATE_NAMES <= _WRAPPER_NAMES
    )
    is_article_header = (
        (tag == "header" or "header" in names)
        and parent.scope > 0
        and not parent.furniture
    )
    return _ElementContext(
        tag,
        parent.block if tag in _INLINE_TAGS else tag,
        is_boilerplate or inherits_boilerplate,
        max(parent.scope, 2 if tag == "article" else int(is_main)),
        parent.prose or tag in _PROSE_TAGS,
        parent.link or tag == "a",
        is_article_header or parent.article_header and not is_boilerplate,
        parent.wrapped and not is_hidden and (may_be_wrapper or not is_boilerplate),
    )


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's class, id and role keywords, and whether it is hidden."""
    names, is_hidden = set(), False
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        value = value.strip("\"'")
        if key in ("class", "id", "role"):
            names.add(f"{key}={value}")
            for token in value.split():
                words = re.findall("[a-z]+", token)
                if _DESCRIPTIVE_NAMES.isdisjoint(words):
                    names.update(words)
        is_hidden |= (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        )
    return names, is_hidden
