"""Bit flags describing an element's function in a page, derived from its tag, role, class and id.

Tags and roles are authoritative. Classes and ids are heuristics: an unambiguous name such as "cookie-notice" is an
explicit signal, while "social-security" or "content-sidebar-wrap" is only a hint.
"""

import re
from functools import lru_cache

from deedflow.llm.pages.markup import Tag

MAIN, ARTICLE, SECTION, TITLE, HEADING, ITEM, HEADER, FORM, FURNITURE, HIDDEN = (
    1 << bit for bit in range(10)
)
ADVERT, COMMENTS, NAMED, HINTED = (1 << bit for bit in range(10, 14))

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_FLAGS_BY_TAG = {
    **dict.fromkeys(HEADING_TAGS, HEADING),
    **dict.fromkeys(["dd", "dt", "li", "td", "th", "thead", "tr"], ITEM),
    **dict.fromkeys(["aside", "dialog", "footer", "menu", "nav"], FURNITURE),
    "article": ARTICLE,
    "form": FORM,
    "h1": HEADING | TITLE,
    "header": HEADER,
    "main": MAIN,
    "section": SECTION,
}
_FLAGS_BY_ROLE = {
    **dict.fromkeys(
        [
            "banner",
            "complementary",
            "contentinfo",
            "dialog",
            "menu",
            "navigation",
            "search",
        ],
        FURNITURE,
    ),
    "article": ARTICLE,
    "main": MAIN,
}
# Class and id words that indicate ads, user comments and other boilerplate, followed by words that only describe layout.
_FLAGS_BY_WORD = {
    **dict.fromkeys(
        "ad ads advert advertisement adverts promo sponsor sponsored".split(), ADVERT
    ),
    **dict.fromkeys("comment comments disqus".split(), COMMENTS),
    **dict.fromkeys(
        """banner breadcrumb breadcrumbs consent cookie cookies footer logo masthead menu nav navbar navigation
        newsletter notice pagination popup related share sidebar social subscribe teaser widget""".split(),
        NAMED,
    ),
    "header": HEADER,
}
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box buttons col column container form icons inline inner item items left
    links list main media page panel posts primary reader right secondary section signup site slot stories text thread
    top unit user wrap wrapper""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe a property of the element, not its function.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
_WORD_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def of(tag: Tag) -> int:
    """Return the flags of the element opened by a start tag."""
    flags = _FLAGS_BY_TAG.get(tag.name, 0)
    if not tag.source:
        return flags
    attributes = tag.attributes()
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return flags | HIDDEN
    id_flags = _flags_for_name(attributes.get("id", ""))
    # Heading and section ids are anchors derived from the topic, so they are unreliable boilerplate signals.
    flags |= (
        0
        if flags & HEADING
        else id_flags & (ADVERT | COMMENTS) if flags & SECTION else id_flags
    )
    for name in attributes.get("class", "").split():
        flags |= _flags_for_name(name)
    return flags | _FLAGS_BY_ROLE.get(attributes.get("role"), 0)


@lru_cache(4096)
def _flags_for_name(name: str) -> int:
    words, flags = _WORD_PATTERN.findall(name), 0
    for word in words:
        flags |= _FLAGS_BY_WORD.get(word, 0)
    if not flags or not _MODIFIER_WORDS.isdisjoint(words):
        return 0
    if all(word in _FLAGS_BY_WORD or word in _LAYOUT_WORDS for word in words):
        return flags
    return 0 if flags == HEADER else HINTED
