"""Parse HTML into text lines, one per block element, with metadata derived from the markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Content zones, as declared by the <main> and <article> tags.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML tags grouped by how they affect text extraction.
_INVISIBLE_TAGS = {
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
    "button",
    "select",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd th td caption figcaption".split()
)
_CONTAINER_TAGS = {"body", "div", "section", "article", "main", "center"}
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "html ul ol dl table tr hr figure address details summary fieldset".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# ARIA roles that mark boilerplate.
_BOILERPLATE_ROLES = set(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class tokens that identify ads and user comments.
_ASIDE_NAMES = set(
    "ad ads advert advertisement adverts comment comments sponsored".split()
)
# Class or id tokens that suggest boilerplate, but may also describe a topic or the layout.
_BOILERPLATE_NAMES = _ASIDE_NAMES | set("""
    banner breadcrumb breadcrumbs consent cookie cookies dialog footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related share sidebar social
    subscribe
    """.split())
# Common prefixes of notices and calls to action.
_NOTICE = re.compile(
    r"(?i)(?:advertisement|sponsored|subscribe|sign up|follow us|share this|we use cookies)\b"
)
# Class or id tokens that mark a header as part of the article.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Classes such as has-sidebar or tag-social describe a page's layout or topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z0-9])(?:has|no|with|without|tag|category)[-_]\S*"
)

# Matches text followed by a comment, a raw text element, a tag, a declaration or the end of input.
# Unclosed tokens extend to the end of the page, as in a browser, so nothing is scanned twice.
_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z!?/]))*+)
    (?: <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?![^\s/>])[^>]*+>?(.*?)(?:</\2[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[^>]*+>? | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
# Long numeric character references are truncated: eight digits already exceed the last code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text and metadata of one block element.

    ``box`` identifies the line's container, or its article if one is declared, and ``outer_box``
    identifies the parent container. Containers with the same markup and ancestry share an id.

    ``wrapper`` identifies the innermost ancestor that looks like boilerplate (0 if none), and
    ``is_aside`` is set if an ancestor is explicitly marked as boilerplate. Within declared content,
    a class, id or text prefix that suggests boilerplate only sets ``is_suspect``.
    """

    text: str
    zone: int = UNMARKED
    tag: str = ""
    box: int = 0
    outer_box: int = 0
    is_link: bool = False
    is_suspect: bool = False
    wrapper: int = 0
    is_aside: bool = False

    @property
    def is_headline(self) -> bool:
        """Whether the block is an ``h1`` heading that is not a link."""
        return self.tag == "h1" and not self.is_link

    @property
    def is_prose(self) -> bool:
        """Whether the block is a prose element, such as a paragraph or a heading."""
        return self.tag in _PROSE_TAGS


def parse_page_lines(html: str) -> tuple[str, list[Line]]:
    """Return the title and visible lines of a page, tolerating malformed HTML."""
    parser, title = _LineParser(), ""
    for text, raw_tag, raw_text, closing_slash, tag, attributes in _TOKEN.findall(html):
        if text:
            parser.add_text(_decode_entities(text))
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif not title and raw_tag.lower() == "title":
            title = " ".join(_decode_entities(raw_text).split())
    parser.end_line()
    return title, parser.lines


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _Element(NamedTuple):
    tag: str
    zone: int = UNMARKED
    block: str = ""
    boxes: tuple[int, int] = (0, 0)
    is_link: bool = False
    is_seen: bool = True
    is_suspect: bool = False
    wrapper: int = 0
    is_aside: bool = False
    n_wrappers: int = 0


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._inside = lru_cache(1024)(_inside)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if block == "p" or block == tag and tag in ("li", "dt", "dd", "td", "th"):
                self.close(block)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._open.append(self._inside(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if self._open[-1].is_seen:
            self._parts.append((text, self._open[-1]))

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        text_elements = [element for data, element in parts if data.strip()]
        if not text_elements:
            return
        # Exclude boilerplate nested within the block, such as an inline ad, from its text.
        primary = min(
            text_elements, key=lambda element: (element.n_wrappers, element.is_suspect)
        )
        parts = [part for part in parts if part[1].n_wrappers <= primary.n_wrappers]
        text = " ".join("".join(data for data, _ in parts).split())
        n_link_chars = sum(
            len(data.strip()) for data, element in parts if element.is_link
        )
        flags = 2 * n_link_chars > len(text), primary.is_suspect or bool(
            _NOTICE.match(text)
        )
        location = primary.zone, primary.block, *primary.boxes
        self.lines.append(
            Line(text, *location, *flags, primary.wrapper, primary.is_aside)
        )


def _inside(parent: _Element, tag: str, written: str) -> _Element:
    attributes = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(written.lower())
    }
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = (
        tag in _INVISIBLE_TAGS or "hidden" in attributes or "display:none" in style
    )
    boxes = parent.boxes
    if tag in _CONTAINER_TAGS and parent.zone != ARTICLE:
        boxes = (
            zlib.crc32(ascii((tag, attributes.get("class"))).encode(), boxes[0]),
            boxes[0],
        )
    element = parent._replace(
        tag=tag,
        zone=ARTICLE if tag == "article" else parent.zone,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        boxes=boxes,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_seen=parent.is_seen and not is_hidden,
    )
    if tag == "main":
        return element._replace(zone=max(parent.zone, MAIN), wrapper=0, is_aside=False)
    is_boilerplate, has_boilerplate_hint = _detect_boilerplate(
        parent.zone, tag, attributes
    )
    if (
        is_boilerplate
        or tag == "form"
        or has_boilerplate_hint
        and parent.zone == UNMARKED
    ):
        return element._replace(
            zone=ARTICLE if tag == "article" else UNMARKED,
            wrapper=zlib.crc32(f"{tag}{written}".encode(), parent.wrapper) | 1,
            is_aside=parent.is_aside or is_boilerplate,
            n_wrappers=parent.n_wrappers + 1,
        )
    is_suspect = tag != "article" and (parent.is_suspect or has_boilerplate_hint)
    return (
        element._replace(is_suspect=is_suspect)
        if is_suspect or parent.is_suspect
        else element
    )


def _detect_boilerplate(
    parent_zone: int, tag: str, attrs: dict[str, str]
) -> tuple[bool, bool]:
    """Return whether an element is explicit boilerplate, and whether its class or id hints so."""
    if tag in ("html", "body"):
        return False, False
    classes = set(
        re.findall("[a-z0-9]+", _DESCRIPTIVE_CLASS.sub("", attrs.get("class", "")))
    )
    # Ignore heading ids, which are generated from the heading text.
    element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
    tokens = classes.union(re.findall("[a-z0-9]+", element_id))
    tags = {tag} & _BOILERPLATE_TAGS - {"form"}
    hints = tokens & _BOILERPLATE_NAMES
    if parent_zone != UNMARKED or tokens & _ARTICLE_NAMES:
        tags = tags - {"header"}
        hints = hints - {"header"}
    # Per the HTML standard, a nested article is a comment on the outer article.
    is_aside = (
        tag == "article"
        and parent_zone == ARTICLE
        or (classes | {element_id}) & _ASIDE_NAMES
    )
    return bool(tags or is_aside or attrs.get("role") in _BOILERPLATE_ROLES), bool(
        hints
    )
