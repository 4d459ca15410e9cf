"""Parse HTML into lines of visible text with their markup context, in a single linear pass."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html import unescape
from typing import NamedTuple

# Elements that begin and end a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# UI controls and elements whose content is not rendered as text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements and ARIA roles that contain boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Words in a class or id that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe".split()
)
# Class or id suffixes that only describe layout, as in `cookie-bar`.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form grid icons item "
    "items left link links list panel posts right section slot stories text thread top unit "
    "widget".split()
)
# Prefixes of modifier classes such as `has-sidebar`, which don't identify the element itself.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Every branch matches to the end of a truncated page, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>])*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(frozen=True, eq=False)
class Fence:
    """An element whose markup suggests boilerplate, though it may just be a page wrapper."""

    outer: "Fence | None"
    is_plain: bool
    """Whether it or an ancestor is explicit boilerplate, unlike a form or `content-sidebar-wrap`."""


class Line(NamedTuple):
    """A block of text with whitespace collapsed to single spaces."""

    text: str
    zone: str
    """`header`, `article`, `main`, `main article`, or `page` if there is no semantic markup."""
    tag: str
    fence: Fence | None
    only_links: bool


class _ElementContext(NamedTuple):
    zone: str
    tag: str
    fence: Fence | None


class _Element(NamedTuple):
    name: str
    is_seen: bool
    place: _ElementContext


def _classify_element(name: str, attribute_text: str) -> str | None:
    """Classify an element by its tag name and attributes.

    Return a zone name, `unseen` (hidden or non-text), `furniture` (boilerplate), `form`, `mentions`
    (its class or id contains a boilerplate word), or None.
    """
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    matched_names = {name} & BOILERPLATE_TAGS
    has_boilerplate_word = False
    for (
        identifier
    ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(identifier)]
        if MODIFIER_WORDS.isdisjoint(words[:1]):
            has_boilerplate_word |= not BOILERPLATE_NAMES.isdisjoint(words)
            matched_names |= BOILERPLATE_NAMES.intersection(
                [word for word in words if word not in LAYOUT_WORDS][-1:]
            )
    is_hidden = "hidden" in attributes or _NOT_DISPLAYED.search(
        attributes.get("style", "")
    )
    if is_hidden or name in NON_TEXT_TAGS:
        return "unseen"
    if name == "main" or role == "main":
        return "main"
    if name in ("html", "body"):
        return None
    if matched_names == {"header"}:
        return "header"
    if matched_names or role in BOILERPLATE_ROLES:
        return "furniture"
    if "article" in (name, role) or attributes.get("itemprop") == "articleBody":
        return "article"
    return "form" if name == "form" else "mentions" if has_boilerplate_word else None


def _child_context(
    parent: _ElementContext, tag: str, kind: str | None
) -> _ElementContext:
    zone, _, fence = parent
    in_content_zone = zone not in ("page", "header")
    if kind in ("furniture", "form") or (kind == "mentions" and not in_content_zone):
        fence = Fence(fence, kind == "furniture" or bool(fence and fence.is_plain))
    elif kind == "main":
        # Only `main` clears the fence: a page has just one, but articles can be comments or teasers.
        zone = "main article" if "article" in zone else "main"
        fence = None
    elif kind == "article":
        zone = "main article" if "main" in zone else "article"
    elif kind == "header" and not in_content_zone:
        zone = "header"
    return _ElementContext(zone, tag, fence)


class _LineParser:
    """Parser that tracks the stack of open elements, the current line and the completed lines."""

    def __init__(self):
        self.stack = [_Element("", True, _ElementContext("page", "", None))]
        self.open = Counter()
        self.pieces: list[str] = []
        self.only_links = True
        self.lines: list[Line] = []

    def text(self, text: str) -> None:
        if self.stack[-1].is_seen:
            self.pieces.append(text := unescape(text))
            if self.only_links and not self.open["a"]:
                self.only_links = not any(map(str.isalnum, text))

    def end_line(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            only_links = self.only_links and any(map(str.isalnum, text))
            self.lines.append(Line(text, *self.stack[-1].place, only_links))
        self.pieces, self.only_links = [], True

    def start(self, name: str, kind: str | None) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
            if name != "br" and self.open["p"]:
                self.end("p")
            while (tag := self.stack[-1].place.tag) in _IMPLIED_END_TAGS.get(name, ()):
                self.end(tag)
        if name in VOID_TAGS:
            return
        _, is_visible, context = self.stack[-1]
        if name in BLOCK_TAGS:
            context = _child_context(context, name, kind)
        elif kind == "furniture" and context.zone in ("page", "header"):
            # Skip inline boilerplate without ending the current line.
            is_visible = False
        self.stack.append(_Element(name, is_visible and kind != "unseen", context))
        self.open[name] += 1

    def end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self.open[name] and closed_tag != name:
            if self.stack[-1].name in BLOCK_TAGS:
                self.end_line()
            closed_tag = self.stack.pop().name
            self.open[closed_tag] -= 1


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's text lines in order, excluding scripts, styles, comments and hidden elements.

    Tolerates missing or unmatched end tags and pages truncated at any point.
    """
    parser = _LineParser()
    classify = cache(_classify_element)
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attribute_text = match.groups()
        if name and is_end_tag:
            parser.end(name.lower())
        elif name and not (
            name.lower() in NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            parser.start(name.lower(), classify(name.lower(), attribute_text))
    parser.text(html[position:])
    parser.end_line()
    return parser.lines
