"""HTML element lookup, the only per-row processing done in Python.

Spark has no built-in for parsing nested tags or decoding entities. No DOM is built: each lookup
slices out only the target element. Cleaning, casting and validation are left to Spark.
"""

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

from fundamill.functions.text import WHITESPACE

# HTML void elements, which have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TAG = re.compile(r"<[A-Za-z/!?][^>]*>")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Named entities require a semicolon: in an attribute, `&reg=1` is part of a URL.
_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")
# One step of a CSS selector: (combinator, tag, id, classes, nth-child index).
_SELECTOR_STEP = re.compile(
    r"(^|[ >])(\w*)(?:#([\w-]+))?((?:\.[\w-]+)*)(?::nth-child\((\d+)\))?"
)
_BLOCK = re.compile(r"<(?:p|div|section|table|ul|ol)[\s/>]", re.I)
# Matches comments, scripts, styles, truncated tags and tags with angle brackets in an attribute.
_NON_STRUCTURAL_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)[\s/>].*?(?:</\1\s*>|\Z)
           | (?! [^<>"']*+ (?:(?:"[^<>"]*+"|'[^<>']*+')[^<>"']*+)*+ > )
             (/?[a-z] (?:=\s*"[^"]*+"?|=\s*'[^']*+'?|[^>])*+) (>?) )""",
    re.I | re.S | re.X,
)
_PLACEHOLDER_TAG = "<!>"


class Element(NamedTuple):
    """An HTML element identified by its start tag. The end tag is located lazily."""

    start_tag: re.Match

    @property
    def content(self) -> str:
        """The element's raw inner HTML."""
        html = self.start_tag.string
        return html[self.start_tag.end() : _find_content_end(html, self.start_tag)]

    def get(self, name: str) -> str | None:
        """Return the decoded value of an attribute, or None if it is absent."""
        for attr_name, *values in _ATTRIBUTE.findall(self.start_tag[3]):
            if attr_name.lower() == name:
                return _ENTITY.sub(lambda entity: unescape(entity[0]), "".join(values))
        return None


def plain(html: str | None) -> str:
    """Normalize HTML to the form that every other function in this module expects.

    Removes comments, scripts, styles and a truncated final tag, and escapes `<>` in attributes.
    """

    def sanitize_match(match: re.Match) -> str:
        if not match[3]:
            return _PLACEHOLDER_TAG
        return "<" + match[2].replace("<", "&lt;").replace(">", "&gt;") + ">"

    return _NON_STRUCTURAL_MARKUP.sub(sanitize_match, html or "")


def _compile_tag_pattern(name: str, slash: str = "") -> re.Pattern:
    """Compile a tag regex capturing (slash, name, attributes). An empty name matches any tag."""
    name = name or r"[a-z][^\s/>]*+"
    return re.compile(rf"<({slash})({name})((?:[\s/][^>]*+)?)>", re.I)


def _find_content_end(html: str, start_tag: re.Match) -> int:
    """Return the offset of the end tag. An unclosed element ends with its parent or the page."""
    name, depth = start_tag[2].lower(), 1
    if (
        name in _VOID_TAGS
        or start_tag[3] == "/"
        or start_tag[3].endswith((" /", '"/', "'/"))
    ):
        return start_tag.end()
    for tag in _compile_tag_pattern(re.escape(name), "/?").finditer(
        html, start_tag.end()
    ):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.start()
        if name == "p":
            break
    next_block = name == "p" and _BLOCK.search(html, start_tag.end())
    return next_block.start() if next_block else len(html)


def _child_tags(html: str) -> Iterator[re.Match]:
    position = 0
    while tag := _compile_tag_pattern("").search(html, position):
        yield tag
        position = _find_content_end(html, tag)


def _descendant_tags(html: str, name: str, target_id: str) -> Iterator[re.Match]:
    # Only the range between the first and last occurrence of the id needs to be searched.
    start = max(html.rfind("<", 0, html.find(target_id)), 0)
    end = html.find(">", html.rfind(target_id)) + 1 or len(html)
    return _compile_tag_pattern(name).finditer(html, start, end)


def _apply_selector_step(
    contents: Iterable[str], step: tuple[str, ...]
) -> Iterator[Element]:
    combinator, name, target_id, classes, nth_child = step
    target_classes = set(classes.split(".")[1:])
    for html in contents:
        tags = (
            _child_tags(html)
            if combinator == ">"
            else _descendant_tags(html, name, target_id)
        )
        for index, tag in enumerate(tags, 1):
            element = Element(tag)
            if (
                target_id in tag[3]
                and name in ("", tag[2].lower())
                and nth_child in ("", str(index))
                and (not target_id or element.get("id") == target_id)
                and (
                    not classes
                    or target_classes <= set((element.get("class") or "").split())
                )
            ):
                yield element


def _outermost_contents(elements: Iterable[Element]) -> Iterator[str]:
    """Yield the inner HTML of the outermost elements only, so nothing is scanned twice."""
    html, end = None, 0
    for (tag,) in elements:
        if tag.string is not html or tag.start() >= end:
            html = tag.string
            end = _find_content_end(tag.string, tag)
            yield html[tag.end() : end]


def select(html: str, path: str) -> Iterator[Element]:
    """Find elements by CSS selector. Supports tags, ids, classes, `>` and `>tag:nth-child(n)`."""
    *steps, last_step = _SELECTOR_STEP.findall(path)
    contents = [html]
    for step in steps:
        contents = _outermost_contents(_apply_selector_step(contents, step))
    return _apply_selector_step(contents, last_step)


def first(html: str, path: str) -> Element | None:
    """Return the first element matching a CSS selector, or None."""
    return next(select(html, path), None)


def text(html: str) -> str:
    """Extract all text, with entities decoded."""
    return "".join(map(unescape, _TAG.split(html)))


def extract_stripped_text(html: str) -> str:
    """Decode and strip each text node, then concatenate them without a separator."""
    if "<" not in html and "&" not in html:
        return html.strip(WHITESPACE)
    return "".join([unescape(node).strip(WHITESPACE) for node in _TAG.split(html)])


def flatten_nested_tables(html: str) -> str:
    """Return a table's inner HTML with nested tables reduced to their text."""
    position, parts = 0, []
    while nested := _compile_tag_pattern("table").search(html, position):
        end = _find_content_end(html, nested)
        parts += html[position : nested.start()], _TAG.sub(
            _PLACEHOLDER_TAG, html[nested.start() : end]
        )
        position = end
    return "".join(parts) + html[position:]


def _compile_table_part_pattern(name: str, terminators: str) -> re.Pattern:
    content = rf"[^<]*+(?:<(?!/?(?:{terminators})[\s/>])[^<]*+)*+"
    return re.compile(rf"<{name}(?:[\s/][^>]*+)?>({content})", re.I)


# Capture the inner HTML of table parts. End tags are optional: the next part implies them.
HEAD = _compile_table_part_pattern("thead", "thead|tbody|tfoot")
BODY = _compile_table_part_pattern("tbody", "thead|tbody|tfoot")
ROW = _compile_table_part_pattern("tr", "tr|thead|tbody|tfoot")
HEADER_CELL = _compile_table_part_pattern("th", "th|td|tr")
DATA_CELL = _compile_table_part_pattern("td", "th|td|tr")
