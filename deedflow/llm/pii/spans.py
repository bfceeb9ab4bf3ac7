"""SQL expressions for text spans ``(kind, start, end, value, basis)``. Offsets are code points, end exclusive.

``basis`` records how a span was detected: by its ``format``, a ``label`` it is assigned to, or a learned ``pattern``.
"""

from typing import NamedTuple

from deedflow.functions.sql import let, named_struct, text

SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, value: string, basis: string>>"
)
EMPTY_SPANS = f"cast(array() AS {SPANS_TYPE})"


class Recognizer(NamedTuple):
    """A regex, a cheap SQL prefilter on the text, and a SQL predicate that validates each matched ``span``."""

    pattern: str
    worth_trying: str
    valid: str = "true"


_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2))"
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long character runs.
RECOGNIZERS = {
    "email": Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    "ip": Recognizer(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "has_digit",
        "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": Recognizer(
        r"[0-9](?:[ -]?[0-9])++",
        "has_digit",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND {_PASSES_LUHN}",
    ),
    "phone": Recognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
}

# Standard card number layouts: no separators, 4-4-4-4, or 4-6-5.
_PRINTED_CARD = (
    r"(?:[0-9]{13,19}+|[3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))"
)
_EMBEDDED_CARD_PATTERN = rf"(?<![0-9])(?:(?<=[0-9][ -]){_PRINTED_CARD}(?![0-9])|{_PRINTED_CARD}(?=[ -][0-9]))"
_NEXT_DIGIT = r"(?:[ ().-]*+[0-9])"
_EMBEDDED_PHONE_PATTERN = (
    rf"\+[0-9](?={_NEXT_DIGIT}{{15}}){_NEXT_DIGIT}{{8,14}}(?=[.)]? )"
)


def recognized_spans() -> str:
    """Return SQL for the valid leftmost matches in ``text``, ordered by kind (as in ``RECOGNIZERS``), then start."""
    spans_by_kind = (
        f"if({prefilter}, filter({pattern_spans(kind, pattern)}, span -> {is_valid}), {EMPTY_SPANS})"
        for kind, (pattern, prefilter, is_valid) in RECOGNIZERS.items()
    )
    return let("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(spans_by_kind)})")


def embedded_number_spans(kind: str) -> str:
    """Return SQL for card and phone numbers in ``text`` that are adjacent to other digits, such as an expiry date.

    The standard recognizers match these as one long number and reject it.
    """
    card_spans = (
        f"filter({pattern_spans(kind, _EMBEDDED_CARD_PATTERN)}, span -> {_PASSES_LUHN})"
    )
    has_long_run = f"text RLIKE {text(f'[0-9]{_NEXT_DIGIT}{{13}}')}"
    return f"if({has_long_run}, concat({card_spans}, {pattern_spans(kind, _EMBEDDED_PHONE_PATTERN)}), {EMPTY_SPANS})"


def pattern_spans(kind: str, pattern: str, **extra_fields: str) -> str:
    """Return SQL for the spans matching ``pattern`` in the ``text`` column.

    ``extra_fields`` may reference ``gaps[at]`` and ``gaps[at + 1]``, the text before and after a match. Offsets are
    cumulative sums of the match and gap lengths, which avoids searching the text again.
    """
    end_offsets = _prefix_scan(
        "transform(found, (value, at) -> length(gaps[at]) + length(value))", "{} + {}"
    )
    match_fields = {
        "start": "stop - length(found[at])",
        "end": "stop",
        "value": "found[at]",
    }
    span = named_struct(
        kind=text(kind), **match_fields, basis="'format'", **extra_fields
    )
    spans = let(
        "gaps",
        f"split(text, {text(pattern)})",
        f"transform({end_offsets}, (stop, at) -> {span})",
    )
    return let(
        "found",
        f"regexp_extract_all(text, {text(pattern)}, 0)",
        f"if(size(found) = 0, array(), {spans})",
    )


def mask_spans(spans: str) -> str:
    """Return SQL that replaces each span in ``text`` with ``<KIND>``.

    ``spans`` must be non-empty. Overlapping spans are merged and take the kind of the first.
    """
    sorted_spans = f"array_sort(transform({spans}, span -> struct(span.start, -span.end AS shortness, span.end, span.kind)))"
    # Index into a character array, because each substring call would count code points from the start of the text.
    slice_text = "array_join(transform(array_repeat(0, {1} - {0}), (unused, step) -> letters[{0} + step]), '')".format
    prev_end = "coalesce(get(reach, at - 1), 0)"
    segment = f"if(span.start < {prev_end}, '', concat({slice_text(prev_end, 'span.start')}, '<', upper(span.kind), '>'))"
    body = f"concat(array_join(transform(ordered, (span, at) -> {segment}), ''), substr(text, element_at(reach, -1) + 1))"
    with_max_ends = let("reach", _prefix_scan("ordered.end", "greatest({}, {})"), body)
    return let(
        "letters", "split(text, '')", let("ordered", sorted_spans, with_max_ends)
    )


def format_spans(spans: str) -> str:
    """Return SQL that formats the spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _prefix_scan(numbers: str, combine_template: str) -> str:
    """Return SQL for the running sum or maximum of a non-empty array of non-negative integers.

    Uses a Hillis-Steele scan, which takes O(n log n) operations.
    """
    combined = combine_template.format(
        "number", "coalesce(get(partial, place - shiftleft(1, level)), 0)"
    )
    scan_step = f"(partial, level) -> transform(partial, (number, place) -> {combined})"
    return let(
        "numbers",
        numbers,
        f"aggregate(sequence(0, int(log2(size(numbers)))), numbers, {scan_step})",
    )
