"""Parse a page into text blocks and the element subtrees that contain them, each with a hash and ``marks`` flags."""

from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh64

from deedflow.llm.pages import marks
from deedflow.llm.pages.markup import Tag, tokenize_html

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    marks.HEADING_TAGS, marks.HEADING_TAGS
)


class Block(NamedTuple):
    """Text between block-level tags: its length, whether it is mostly links, and the index of its subtree."""

    size: int
    is_links: bool
    subtree: int


class Subtree(NamedTuple):
    """A block-level element spanning the blocks in ``[first, stop)``. The root is its own ``parent``."""

    hash: int
    first: int
    stop: int
    parent: int
    marks: int


class Outline(NamedTuple):
    """A page's visible texts in document order, one block per text, and its subtrees with parents before children."""

    texts: list[str]
    blocks: list[Block]
    subtrees: list[Subtree]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    first: int = 0
    stop: int = 0
    depth: int = 0
    marks: int = 0
    unseen: bool = False
    link: bool = False
    block: "_Element | None" = None
    parent: "_Element | None" = None
    parts: list[bytes] = field(default_factory=list)
    hash: bytes = b""


class _TextRun(NamedTuple):
    text: str
    element: _Element
    mostly_links: bool


def parse_outline(html: str) -> Outline:
    """Parse a page into an outline, excluding inline elements that are hidden or ads. Accepts any input."""
    parser = _OutlineParser()
    parser.read(html)
    index_by_element = {
        element: idx for idx, element in enumerate(reversed(parser.subtrees))
    }
    return Outline(
        [text_run.text for text_run in parser.passages],
        [
            Block(len(text), is_links, index_by_element[element])
            for text, element, is_links in parser.passages
        ],
        [
            Subtree(
                int.from_bytes(element.hash, signed=True),
                element.first,
                element.stop,
                index_by_element.get(element.parent, 0),
                element.marks,
            )
            for element in index_by_element
        ],
    )


class _OutlineParser:
    """Stack-based parser that hashes each block-level element from its tag, text and children."""

    def __init__(self) -> None:
        self.passages: list[_TextRun] = []
        self.subtrees: list[_Element] = []
        root = _Element("")
        root.block = root
        self._stack = [root]
        self._open: dict[str, list[_Element]] = {"": [root]}
        self._pieces: list[str] = []
        self._link_size = 0

    def read(self, html: str) -> None:
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.closing:
                self._end(token.name)
            else:
                self._start(token)
        self._close(self._stack[0])

    def _start(self, token: Tag) -> None:
        tag = token.name
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and token.source.endswith("/"):
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._add_text(" ")
            return
        is_block = not (
            tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS or self._stack[-1].unseen
        )
        if is_block:
            self._end_block()
            while (
                open_block := self._stack[-1].block
            ).tag == "p" or open_block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_block)
        enclosing = self._stack[-1]
        element = _Element(
            tag, len(self.passages), depth=len(self._stack), parent=enclosing.block
        )
        element.block = element if is_block else enclosing.block
        element.link = enclosing.link or tag == "a"
        element.marks = marks.of(token)
        is_excluded = (
            not is_block and element.marks & (marks.HIDDEN | marks.ADVERT) != 0
        )
        element.unseen = enclosing.unseen or tag in _NON_TEXT_TAGS or is_excluded
        self._stack.append(element)
        self._open.setdefault(tag, []).append(element)

    def _end(self, tag: str) -> None:
        if candidates := self._open.get(tag):
            element = candidates[-1]
            # An unmatched inline end tag must not close elements outside the current block.
            if element.block in (element, self._stack[-1].block):
                self._close(element)
        elif tag == "p":
            self._end_block()

    def _add_text(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.link:
                self._link_size += len(data.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].block
            self.passages.append(
                _TextRun(text, element, 2 * self._link_size > len(text))
            )
            element.parts.append(text.encode())
        self._pieces, self._link_size = [], 0

    def _close(self, outermost: _Element) -> None:
        while len(self._stack) > outermost.depth:
            element = self._stack[-1]
            if element.block is element:
                self._end_block()
                element.stop = len(self.passages)
                if element.parts:
                    element.hash = xxh64(
                        b"\0".join([element.tag.encode(), *element.parts])
                    ).digest()
                    self.subtrees.append(element)
                    if element.parent:
                        element.parent.parts.append(element.hash)
            self._open[self._stack.pop().tag].pop()
