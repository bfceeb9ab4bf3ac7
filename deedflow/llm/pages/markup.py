"""An HTML tokenizer that runs in linear time on any input.

The standard library's parser raises on some malformed declarations and takes quadratic time on unclosed tags.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Raw text elements contain neither markup nor visible text, so they are skipped up to their end tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?i)</{name}(?=[\s/>])|\Z")
    for name in ("script", "style", "textarea", "title")
}
# Leading zeros and digits beyond the eighth do not affect the decoded character, but too many make Python raise.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """A start or end tag with a lowercased name."""

    name: str
    closing: bool
    source: str

    def attributes(self) -> dict[str, str]:
        """Parse the attributes, lowercasing names and values."""
        return {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(self.source.lower())
        }


def tokenize_html(source: str) -> Iterator[Tag | str]:
    """Yield tags and text, decoding character references in the text. Comments and declarations are skipped."""
    position = 0
    while match := _MARKUP_PATTERN.search(source, position):
        if position < match.start():
            yield _unescape_text(source[position : match.start()])
        position = match.end()
        if match["name"]:
            tag = Tag(
                match["name"].lower(), bool(match["closing"]), match["attributes"]
            )
            if tag.name not in _RAW_TEXT_END_PATTERNS:
                yield tag
            elif not tag.closing and not tag.source.endswith("/"):
                position = (
                    _RAW_TEXT_END_PATTERNS[tag.name].search(source, position).start()
                )
    yield _unescape_text(source[position:])


def _unescape_text(text: str) -> str:
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
