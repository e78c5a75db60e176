"""Leniently parse an HTML page into block elements and compute a subtree hash for each."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

from tallywatch.llm.html_tokens import END, START, parse_attributes, tokenize_html

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with an optional end tag, keyed by the start tag that implicitly closes them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements and ARIA roles that never contain article text.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Keywords in a class or id that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related
    share sidebar social sponsor sponsored subscribe widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block element. The ``subtree`` hash covers its tag and content, but not its attributes."""

    parent: "Element | None"
    tag: str
    in_article: bool = False
    in_main: bool = False
    content: list[str] = field(default_factory=list)
    subtree: int | None = None

    @property
    def is_content(self) -> bool:
        """Whether the element is within an ``article`` or ``main`` element or role."""
        return self.in_article or self.in_main

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(frozen=True)
class TextBlock:
    """Whitespace-normalised text and its link density (the fraction of text inside links)."""

    element: Element
    text: str
    link_share: float


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the non-empty block elements (parents first) and the text blocks in document order.

    Content that the markup identifies as boilerplate is excluded.
    """
    parser = _PageParser()
    parser.read(html)
    return [
        element for element in parser.elements if element.subtree is not None
    ], parser.blocks


@dataclass(frozen=True)
class _OpenTag:
    name: str
    element: Element
    is_furniture: bool


class _PageParser:
    def __init__(self) -> None:
        self.elements: list[Element] = []
        self.blocks: list[TextBlock] = []
        self._open = [_OpenTag("", Element(None, ""), False)]
        self._open_counts: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked = 0

    def read(self, html: str) -> None:
        for token_type, value, attributes in tokenize_html(html):
            if token_type == START:
                self._start(value, parse_attributes(attributes))
            elif token_type == END:
                self._end(value)
            else:
                self._add_text(value)
        while len(self._open) > 1:
            self._pop()
        self._end_run()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        if tag == "br":
            self._add_text(" ")
        parent = self._open[-1]
        if tag in _BLOCK_TAGS and not parent.is_furniture:
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = parent.element
        if tag in _BLOCK_TAGS:
            tag_and_role = (tag, attributes.get("role"))
            in_article = element.in_article or "article" in tag_and_role
            element = Element(
                element, tag, in_article, element.in_main or "main" in tag_and_role
            )
            self.elements.append(element)
        # Exempt <main>: some sites wrap the whole page in a form or a layout named after its sidebar.
        inherits_boilerplate = parent.is_furniture and tag != "main"
        is_boilerplate = inherits_boilerplate or _is_boilerplate(
            tag, attributes, element
        )
        self._open.append(_OpenTag(_canonical_tag(tag), element, is_boilerplate))
        self._open_counts[_canonical_tag(tag)] += 1

    def _end(self, tag: str) -> None:
        name = _canonical_tag(tag)
        if not self._open_counts[name]:
            return
        innermost = self._open[-1]
        if (
            tag not in _BLOCK_TAGS
            and innermost.name in _BLOCK_TAGS
            and not innermost.is_furniture
        ):
            # A misnested inline end tag, as in <b><p>one</b> two, leaves the block open.
            self._open_counts[name] -= 1
            return
        while self._pop() != name:
            pass

    def _add_text(self, data: str) -> None:
        if not self._open[-1].is_furniture:
            self._run.append(data)
            self._linked += len(data.strip()) if self._open_counts["a"] else 0

    def _end_implied(self, tag: str) -> None:
        while (
            current := self._open[-1].element.tag
        ) == "p" or current in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end(current)

    def _pop(self) -> str:
        closed = self._open[-1]
        if closed.name in _BLOCK_TAGS and not closed.is_furniture:
            self._end_run()
            element = closed.element
            if element.content:
                element.subtree = hash_parts([element.tag, *element.content])
                element.parent.content.append(str(element.subtree))
        self._open_counts[closed.name] = max(self._open_counts[closed.name] - 1, 0)
        return self._open.pop().name

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            element = self._open[-1].element
            element.content.append(text)
            self.blocks.append(TextBlock(element, text, self._linked / len(text)))
        self._run, self._linked = [], 0


def hash_parts(parts: list[str]) -> int:
    """Return a 63-bit hash of a list of single-line strings."""
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) >> 1


def _canonical_tag(tag: str) -> str:
    """Map all headings to ``h1``, so that any heading end tag closes the open heading."""
    return "h1" if tag in _HEADING_TAGS else tag


def _is_boilerplate(tag: str, attributes: dict[str, str], element: Element) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not element.is_content):
        return True
    # The HTML standard marks up user comments as nested articles.
    if tag == "article" and element.parent.in_article:
        return True
    if not attributes.keys() - {"href"}:
        return False
    class_and_id = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    # Skip headings, because their ids are usually slugs of the heading text.
    keywords = (
        set()
        if tag in _HEADING_TAGS or tag == "main"
        else set(re.findall("[a-z]+", class_and_id))
    )
    return bool(
        keywords & _BOILERPLATE_NAMES
        or ("header" in class_and_id.split() and not element.is_content)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
