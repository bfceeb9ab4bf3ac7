"""Classify a page's blocks as main text or boilerplate, given the subtrees that recur on its host.

The *body* is the article, or failing that the element, with the most non-recurring prose. A boilerplate class or id
lowers an element's score as a body candidate, but never removes the body or its ancestors.
"""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from functools import cache

from deedflow.llm.pages import marks
from deedflow.llm.pages.outline import Block, Outline, Subtree

KEPT, TEMPLATE, MARKUP = range(3)

_RECURRING, _EVERYWHERE = 1 << 20, 1 << 21
_STRUCTURE_FLAGS = marks.SECTION | marks.TITLE | marks.HEADING | marks.ITEM
_NON_CONTENT_FLAGS = marks.FURNITURE | marks.HIDDEN
_EXPLICIT_BOILERPLATE_FLAGS = marks.ADVERT | marks.COMMENTS | marks.NAMED
_BOILERPLATE_FLAGS = (
    _NON_CONTENT_FLAGS
    | _EXPLICIT_BOILERPLATE_FLAGS
    | marks.HINTED
    | marks.FORM
    | marks.HEADER
)
# Per-character weights for scoring body candidates, keyed by the flags of the enclosing elements.
_FLAG_WEIGHTS = {
    _NON_CONTENT_FLAGS: 0,
    _EVERYWHERE: 0.001,
    _RECURRING: 0.1,
    marks.ADVERT | marks.COMMENTS: 0.001,
    marks.NAMED: 0.05,
    marks.HINTED | marks.FORM | marks.HEADER: 0.5,
    marks.HEADING: 0.1,
    marks.ARTICLE: 4,
    marks.MAIN: 1000,
}
# Minimum length for text with an explicit boilerplate class or id to qualify as the body without article markup.
_MIN_SUBSTANTIAL_CHARS = 300


def judge_blocks(
    blocks: Sequence[Block],
    subtrees: Sequence[Subtree],
    recurring: Collection[int] | None = None,
    everywhere: Collection[int] | None = None,
) -> list[int]:
    """Label each block ``KEPT``, ``TEMPLATE`` or ``MARKUP``. The hashes are ``None`` if the host has no known template.

    Outside the body, all ``recurring`` subtrees are removed. Inside it, only those in ``everywhere`` are removed,
    except for items of a list or table that varies between pages, and headings of retained content.
    """
    flags_by_hash = dict.fromkeys(recurring or (), _RECURRING) | dict.fromkeys(
        everywhere or (), _RECURRING | _EVERYWHERE
    )
    own_flags = [
        subtree.marks | flags_by_hash.get(subtree.hash, 0) for subtree in subtrees
    ]
    inherited_flags = _propagate_flags(subtrees, own_flags)
    body_idx = _find_body(blocks, subtrees, inherited_flags)
    if body_idx is None:
        return [
            TEMPLATE if inherited_flags[block.subtree] & _RECURRING else MARKUP
            for block in blocks
        ]

    path = _ancestor_path(subtrees, body_idx)
    indices = range(len(subtrees))
    scope = next(
        (subtrees[idx] for idx in path if own_flags[idx] & marks.MAIN), subtrees[0]
    )
    ancestors = set(path)
    in_prose = _propagate_flags(
        subtrees, [_is_prose(idx, body_idx, subtrees, own_flags) for idx in indices]
    )
    effective_flags = _propagate_flags(
        subtrees,
        [
            _effective_flags(
                own_flags[idx], inherited_flags[idx], idx in ancestors, in_prose[idx]
            )
            for idx in indices
        ],
    )
    title_range = _title_candidate_range(
        blocks, subtrees, body_idx, scope, knows_template=recurring is not None
    )

    def classify_block(block_idx: int, block: Block) -> int:
        flags = effective_flags[block.subtree]
        is_text = not block.is_links or flags & marks.TITLE and flags & marks.MAIN
        if own_flags[body_idx] & marks.ARTICLE:
            is_content = (
                in_prose[block.subtree]
                or flags & marks.TITLE
                and block_idx in title_range
                and is_text
            )
        else:
            is_content = scope.first <= block_idx < scope.stop and is_text
        return (
            TEMPLATE
            if flags & _RECURRING
            else KEPT if is_content and not flags & _BOILERPLATE_FLAGS else MARKUP
        )

    labels = [
        classify_block(block_idx, block) for block_idx, block in enumerate(blocks)
    ]
    return _drop_orphan_headings(labels, [own_flags[block.subtree] for block in blocks])


def main_text(texts: Sequence[str], fates: Sequence[int]) -> str:
    """Join the texts of the blocks labelled ``KEPT``, one per line."""
    return "\n".join(text for text, label in zip(texts, fates) if label == KEPT)


def dedup_content(page: Outline) -> str:
    """Return the text used to deduplicate a page: its article or, if it has none, all text that could be its body."""
    if not page.blocks:
        return ""
    inherited_flags = _propagate_flags(
        page.subtrees, [subtree.marks for subtree in page.subtrees]
    )
    body_idx = _find_body(page.blocks, page.subtrees, inherited_flags) or 0
    _, first, stop, *_ = page.subtrees[
        body_idx if inherited_flags[body_idx] & marks.ARTICLE else 0
    ]
    excluded_flags = (
        _NON_CONTENT_FLAGS | _EXPLICIT_BOILERPLATE_FLAGS
    ) & ~inherited_flags[body_idx]
    return "\n".join(
        page.texts[idx]
        for idx in range(first, stop)
        if not inherited_flags[page.blocks[idx].subtree] & excluded_flags
    )


def _find_body(
    blocks: Sequence[Block], subtrees: Sequence[Subtree], inherited_flags: Sequence[int]
) -> int | None:
    """Return the index of the highest-scoring outermost article or paragraph container. Ties go to the first."""
    containers = []
    for idx, subtree in enumerate(subtrees):
        is_fragment = (
            subtree.marks & (marks.SECTION | marks.ITEM)
            or subtree.stop - subtree.first == 1
        )
        merges_into_parent = (
            inherited_flags[subtree.parent] & marks.ARTICLE
            or is_fragment
            and not subtree.marks & ~_STRUCTURE_FLAGS
        )
        containers.append(
            containers[subtree.parent] if idx and merges_into_parent else idx
        )
    scores = Counter()
    sizes = Counter()
    titled_containers = set()
    for block in blocks:
        container, flags = containers[block.subtree], inherited_flags[block.subtree]
        scores[container] += (
            block.size * _flag_weight(flags) * (0.1 if block.is_links else 1)
        )
        sizes[container] += block.size
        if flags & marks.TITLE and container != block.subtree:
            titled_containers.add(container)

    def is_eligible(container: int) -> bool:
        if inherited_flags[container] & (marks.ADVERT | marks.COMMENTS):
            return (
                container in titled_containers or subtrees[container].marks & marks.MAIN
            )
        has_content_signal = (
            inherited_flags[container] & (marks.ARTICLE | marks.MAIN)
            or sizes[container] >= _MIN_SUBSTANTIAL_CHARS
        )
        return has_content_signal or not inherited_flags[container] & (
            marks.HEADER | (0 if container in titled_containers else marks.NAMED)
        )

    return max(
        (
            container
            for container in scores
            if scores[container] and is_eligible(container)
        ),
        key=scores.get,
        default=None,
    )


def _title_candidate_range(
    blocks: Sequence[Block],
    subtrees: Sequence[Subtree],
    body_idx: int,
    scope: Subtree,
    knows_template: bool,
) -> range:
    """Return the block indices that may hold the title of an article that does not start with one.

    At the top level of a page, a title can only be distinguished from the site name if the site template is known.
    """
    article = subtrees[body_idx]
    search_scope = scope if scope.marks & marks.MAIN else subtrees[article.parent]
    has_title = subtrees[blocks[article.first].subtree].marks & marks.TITLE
    return (
        range(0)
        if has_title or search_scope is subtrees[0] and not knows_template
        else range(search_scope.first, article.first)
    )


def _drop_orphan_headings(fates: list[int], own_flags: Sequence[int]) -> list[int]:
    """Relabel headings as ``TEMPLATE`` if they appear on nearly every page and introduce no retained content."""
    has_content = False
    for idx in reversed(range(len(fates))):
        precedes_content = has_content or fates[idx + 1 : idx + 2] == [KEPT]
        if (
            own_flags[idx] & marks.HEADING
            and own_flags[idx] & _EVERYWHERE
            and not precedes_content
        ):
            fates[idx] = TEMPLATE
        has_content = not own_flags[idx] & marks.HEADING and (
            has_content or fates[idx] == KEPT
        )
    return fates


def _is_prose(
    idx: int, body_idx: int, subtrees: Sequence[Subtree], own_flags: Sequence[int]
) -> bool:
    """Check whether a subtree is the body or, if the body is an article, a sibling article with no other flags."""
    is_sibling = (
        subtrees[idx].parent == subtrees[body_idx].parent
        and own_flags[body_idx] & marks.ARTICLE
    )
    return idx == body_idx or bool(is_sibling) and own_flags[idx] == marks.ARTICLE


def _effective_flags(
    own_flags: int, inherited_flags: int, contains_body: bool, is_prose: bool
) -> int:
    """Return the subtree's flags that still apply once the body is known."""
    if contains_body:
        own_flags &= ~(_EXPLICIT_BOILERPLATE_FLAGS | marks.FORM)
    if contains_body or inherited_flags & (marks.ARTICLE | marks.MAIN):
        own_flags &= ~(marks.HEADER | marks.HINTED)
    if contains_body or is_prose:
        own_flags &= ~marks.HINTED
        is_exempt = (
            own_flags & (marks.ITEM | marks.HEADING) and not own_flags & marks.TITLE
        )
        if is_exempt or not own_flags & _EVERYWHERE:
            own_flags &= ~_RECURRING
    return own_flags


@cache
def _flag_weight(found: int) -> float:
    return math.prod(factor for mask, factor in _FLAG_WEIGHTS.items() if found & mask)


def _propagate_flags(
    subtrees: Sequence[Subtree], own_flags: Sequence[int]
) -> list[int]:
    """Return the bitwise OR of each subtree's flags with those of all its ancestors."""
    inherited_flags = list(own_flags)
    for idx, subtree in enumerate(subtrees):
        inherited_flags[idx] |= inherited_flags[subtree.parent]
    return inherited_flags


def _ancestor_path(subtrees: Sequence[Subtree], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(subtrees[path[-1]].parent)
    return path
