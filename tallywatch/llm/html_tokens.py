"""Tokenize HTML into tags and text in a single pass.

The standard library parser takes quadratic time on unterminated tags and comments, so one malformed
page could stall a task. Here, as in a browser, they extend to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = "text", "start", "end"

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in "script style textarea title".split()
}
# Python raises an error when parsing integers with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, text or lowercase tag name, raw attributes) for each visible token."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if position < match.start():
            yield TEXT, _decode_entities(html[position : match.start()]), ""
        position = match.end()
        tag = (match["tag"] or "").lower()
        raw_attrs = match["rest"]
        if not tag:
            continue
        if match["slash"]:
            yield END, tag, ""
        elif raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            yield START, tag, raw_attrs
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            yield START, tag, raw_attrs
    yield TEXT, _decode_entities(html[position:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse the attributes of a start tag, lowercasing both names and values."""
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
