"""Flattening a page into blocks of text, for use inside tasks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

BLOCK_TYPE = (
    "struct<text: string, words: int, link_words: int, heading: int, "
    "in_article: boolean, in_furniture: boolean>"
)

# HTML elements by what they mean for the text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# Elements that the start of one of these siblings closes.
_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Words in a tag, class, id or role that name the furniture around an article, or the article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer form header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits are enough to lie beyond the last character of Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class _Element:
    """An element with the words that name it, and the range of blocks that it holds."""

    tag: str
    names: set[str]
    blocks: slice
    parent: _Element | None = None
    unseen: bool = False
    link: bool = False
    heading: int = 0


@dataclass
class _Block:
    heading: int
    parts: list[str] = field(default_factory=list)
    link_words: int = 0


def flatten(html: str) -> list[tuple]:
    """The visible blocks in page order, as ``BLOCK_TYPE``, with white space made single spaces."""
    page = _PageParser()
    # Unlike a browser, the parser raises on unknown marked sections and on very long numbers.
    page.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    page.close()
    texts = ["".join(block.parts).split() for block in page.blocks]
    words = np.array([len(text) for text in texts], int)
    link_words = np.minimum(
        words, np.array([block.link_words for block in page.blocks], int)
    )
    headings = np.array([block.heading for block in page.blocks], int)

    elements = page.elements
    prose = words - link_words
    headlines = headings == 1
    furniture = _covered_block_mask(
        [e for e in elements if _is_boilerplate(e, prose, headlines)], len(texts)
    )
    article = _find_article_blocks(elements, prose * ~furniture, headlines)
    columns = (words, link_words, headings, article, furniture)
    return list(zip(map(" ".join, texts), *[column.tolist() for column in columns]))


def _is_boilerplate(
    element: _Element, prose: np.ndarray, headlines: np.ndarray
) -> bool:
    """A form or a "with-sidebar" that holds the headline and most of the text wraps the page."""
    if element.tag in _BOILERPLATE_TAGS or "header" in element.names:
        return True
    if not element.names & _BOILERPLATE_NAMES:
        return False
    if not headlines[element.blocks].any():
        return True
    return (
        element.tag not in ("article", "main")
        and 2 * prose[element.blocks].sum() <= prose.sum()
    )


def _find_article_blocks(
    elements: Sequence[_Element], prose: np.ndarray, headlines: np.ndarray
) -> np.ndarray:
    """The blocks under the strongest mark of an article that is more than some teaser.

    An article or main element counts if it holds the headline or a fifth of the text. So does, with
    a fifth of the text, an element named like them, or else the one that the headline stands in.
    """

    def holds_a_fifth(blocks: np.ndarray | slice) -> bool:
        return 0 < prose.sum() <= 5 * prose[blocks].sum()

    for tag in ("article", "main"):
        marked = _covered_block_mask([e for e in elements if e.tag == tag], len(prose))
        if holds_a_fifth(marked) or (headlines[marked].any() and prose[marked].any()):
            return marked
    named = _covered_block_mask(
        [e for e in elements if e.names & _ARTICLE_NAMES], len(prose)
    )
    if holds_a_fifth(named):
        return named
    headed = [
        e.parent for e in elements if e.tag == "h1" and holds_a_fifth(e.parent.blocks)
    ]
    return _covered_block_mask(
        [e for e in headed if len(prose[e.blocks]) < len(prose)], len(prose)
    )


def _covered_block_mask(elements: Iterable[_Element], blocks: int) -> np.ndarray:
    inside = np.zeros(blocks, bool)
    for element in elements:
        inside[element.blocks] = True
    return inside


class _PageParser(HTMLParser):
    """Collects the ``blocks`` and ``elements`` of a page, closing elements as a browser would."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements: list[_Element] = []
        self._element = _Element("", set(), slice(0, None))
        self._block: _Block | None = None
        self._open_tags: Counter = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif self._breaks_block(tag):
            self._block = None
            self._close("p")
            while tag in _CLOSED_BY.get(self._element.tag, ()):
                self._close(self._element.tag)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if self._breaks_block(tag):
            self._block = None

    def handle_data(self, data: str) -> None:
        if self._element.unseen or not (self._block or data.strip()):
            return
        if not self._block:
            self._block = _Block(self._element.heading)
            self.blocks.append(self._block)
        self._block.parts.append(data)
        self._block.link_words += len(data.split()) if self._element.link else 0

    def _breaks_block(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._element.unseen
        )

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        outer = self._element
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self._element = _Element(
            tag,
            self._names(tag, attributes),
            slice(len(self.blocks), None),
            outer,
            unseen=outer.unseen or hidden or tag in _NON_TEXT_TAGS,
            link=outer.link or (tag == "a" and "href" in attributes),
            heading=_HEADINGS.get(tag, outer.heading),
        )
        self.elements.append(self._element)
        self._open_tags[tag] += 1
        self._set_furniture_apart()

    def _close(self, tag: str) -> None:
        """Close the innermost open element of this kind, if any, and all that is open in it."""
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._set_furniture_apart()
            self._element.blocks = slice(self._element.blocks.start, len(self.blocks))
            self._open_tags[self._element.tag] -= 1
            self._element = self._element.parent

    def _set_furniture_apart(self) -> None:
        """Even an inline advert is a block of its own."""
        if self._element.names & _BOILERPLATE_NAMES:
            self._block = None

    def _names(self, tag: str, attributes: dict[str, str]) -> set[str]:
        # On highlighted code, on headings and on the whole page, such names mean something else.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        if in_code or tag in _HEADINGS or tag in ("html", "body"):
            return set()
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        return {tag, *map(str.lower, _NAME.findall(labels))}
