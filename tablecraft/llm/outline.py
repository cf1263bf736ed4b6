"""Parse a web page into lines of visible text and their enclosing, hashed block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_digest

# Standard HTML elements: block-level tags, line breaks, and tags whose text is skipped.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search
    section summary table td th tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
SKIPPED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)

# Start tag -> (open elements it implicitly closes, ancestors that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in class names, ids and ARIA roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """The text between two block boundaries, and whether it contains only link text."""

    text: str
    is_link: bool


@dataclass(slots=True)
class Element:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``digest`` hashes its tag, its text and its children's digests. Attributes are excluded because
    they often vary between pages even when the text is the same.
    """

    tag: str
    first: int
    is_furniture: bool
    is_main: bool
    end: int = 0
    digest: int = 0
    parts: list[bytes] = field(default_factory=list)


class Outline(NamedTuple):
    """A page's lines and its non-empty elements in post-order (children before parents)."""

    lines: list[Line]
    elements: list[Element]


def parse_outline(html: str | None) -> Outline:
    """Parse a full page, tolerating misnested and unclosed tags. Null is treated as empty."""
    parser = _OutlineParser()
    # Browsers treat "<![" as the start of a comment, but the standard parser may fail on it.
    parser.feed((html or "").replace("<![", "<!"))
    parser.close()
    return Outline(parser.lines, parser.elements)


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._unshown: list[str] = []
        self._text: list[str] = []
        self._in_link, self._only_links = False, True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SKIPPED_TAGS:
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag in BLOCK_TAGS:
            self._end_line()
            self._end_implied(tag)
            self._open.append(
                Element(tag, len(self.lines), *self._roles(tag, dict(attrs)))
            )
            self._n_open[tag] += 1
        elif tag in BREAK_TAGS:
            self._end_line()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            while tag in self._unshown and self._unshown.pop() != tag:
                continue
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._end_line()
            if self._n_open[tag]:
                self._end_through(tag)
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._text.append(data)
            self._only_links &= self._in_link or not any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._end_element()

    def _roles(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
        """Return whether an element is marked as boilerplate and whether it is main content."""
        tokens, is_hidden = {tag}, False
        if attrs:
            names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
            tokens.update(
                map(
                    str.lower,
                    NAME_TOKEN_PATTERN.findall(LAYOUT_CLASS_PATTERN.sub("", names)),
                )
            )
            is_hidden = "hidden" in attrs or bool(
                HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
        is_page_header = "header" in tokens and not (
            self._n_open["article"] or self._n_open["main"]
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            tokens
        )
        is_main = tag in ("article", "main") or attrs.get("role") in ("article", "main")
        return is_boilerplate or is_page_header or is_hidden, is_main

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append(
                Line(text, self._only_links and any(map(str.isalnum, text)))
            )
            self._open[-1].parts.append(text.encode(errors="replace"))
        self._text, self._only_links = [], True

    def _end_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p":
            self._end_element()
        to_close, scope = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[name] for name in to_close):
            nearest = next(
                el.tag for el in reversed(self._open) if el.tag in to_close | scope
            )
            if nearest in to_close:
                self._end_through(nearest)

    def _end_through(self, tag: str) -> None:
        while self._end_element() != tag:
            continue

    def _end_element(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.parts:
            digest = xxh3_64_digest(b"\n".join([element.tag.encode(), *element.parts]))
            element.end, element.digest = len(self.lines), int.from_bytes(
                digest, signed=True
            )
            self._open[-1].parts.append(digest)
            self.elements.append(element)
        return element.tag
