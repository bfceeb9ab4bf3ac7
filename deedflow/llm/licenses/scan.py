"""License detection by exact phrase matching and an exact set-similarity join of text blocks with notice templates.

A template matches any window, slightly longer than the template, that contains enough of its distinct words. Every
such window fits entirely within one of the text's overlapping blocks, so the join runs on blocks first. With words
sorted by ascending corpus frequency, a matching block and template must share a word in their prefixes (prefix filter)
and have enough words remaining after it (positional filter). Only prefixes are joined, so few candidate pairs need full
verification (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

import math
import re
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import (
    array,
    with_columns,
    with_columns_once,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.llm.corpus import TEXT
from deedflow.llm.licenses.notices import PHRASES, TEMPLATES
from deedflow.scaling.checkpoints import store

MIN_CONTAINMENT = 0.85

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``(doc_id, n_words, phrases, matches)`` for each row, including duplicates. Other columns are ignored.

    Words are lowercased runs of letters, digits and non-ASCII characters, indexed from 0. ``phrases`` holds a
    ``(word, label)`` for the start of each phrase match. ``matches`` holds a ``(word, label, containment)`` for each
    window that starts with a template word and contains at least ``min_containment`` of the template's distinct words.
    A window is 25% longer than its template, so a reworded notice can match, but the same words scattered over a
    sentence do not. Both arrays cover the full text and are sorted; they are empty for null or empty text. Empty input
    returns no rows.
    """
    tokenized_templates = [
        (split_words(template), label) for template, label in templates.items()
    ]
    if (
        not tokenized_templates
        or not all(words for words, _ in tokenized_templates)
        or not 0 < min_containment <= 1
    ):
        raise ValueError(
            "Give templates that all have words, and a containment above 0 and at most 1."
        )
    stride = max(window_length(words) for words, _ in tokenized_templates)
    vocabulary = sorted({word for words, _ in tokenized_templates for word in words})

    # Words outside the template vocabulary cannot contribute to an overlap, so drop them from the half blocks.
    in_vocabulary = f"get(words, at) IN ({', '.join(map(text, vocabulary))})"
    positions = f"filter(sequence(first, first + {stride - 1}), at -> {in_vocabulary})"
    half_block = (
        f"transform({positions}, at -> {named_struct(at='at', word='words[at]')})"
    )
    tokenized_docs = with_columns_once(
        docs.select("doc_id", "text"),
        words=f"regexp_extract_all(lower({TEXT}), {text(_WORD_PATTERN)}, 0)",
    )
    indexed_docs = store(
        tokenized_docs.selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"{_phrase_positions(phrases)} AS phrases",
            f"transform(sequence(0, greatest(size(words) - 1, 0), {stride}), first -> {half_block}) AS halves",
        )
    )

    matches = _containment_join(
        indexed_docs,
        tokenized_templates,
        _sort_words_by_frequency(indexed_docs, vocabulary),
        min_containment,
    )
    matches_by_row = matches.groupBy("row").agg(
        *aliased_columns(
            matches="sort_array(collect_list(struct(word, label, containment)))"
        )
    )
    scanned = with_columns(
        indexed_docs.join(matches_by_row, "row", "left"),
        matches="coalesce(matches, array())",
    )
    return scanned.select("doc_id", "n_words", "phrases", "matches")


def split_words(source: str) -> list[str]:
    """Split a template or phrase into lowercase words."""
    return re.findall(_WORD_PATTERN, source.lower())


def window_length(template: list[str]) -> int:
    """Return the number of consecutive words to compare with a template."""
    return math.ceil(len(template) * 5 / 4)


def _phrase_positions(phrases: Mapping[str, str]) -> str:
    phrase_exprs = []
    for phrase, label in phrases.items():
        words = [text(word) for word in split_words(phrase)]
        has_all_words = " AND ".join(f"array_contains(words, {word})" for word in words)
        matches_at_position = " AND ".join(
            f"get(words, at + {offset}) = {word}" for offset, word in enumerate(words)
        )
        starts = f"filter(sequence(0, size(words) - 1), at -> {matches_at_position})"
        phrase_exprs.append(
            f"if({has_all_words}, transform({starts}, at -> {named_struct(word='at', label=text(label))}), array())"
        )
    return f"sort_array(flatten({array(phrase_exprs, 'array<struct<word: int, label: string>>')}))"


def _sort_words_by_frequency(
    indexed_docs: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Collects one count per word to the driver."""
    counts = dict(
        indexed_docs.selectExpr("explode(flatten(halves).word) AS word")
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    indexed_docs: DataFrame,
    templates: list[tuple[list[str], str]],
    sorted_words: list[str],
    min_containment: float,
) -> DataFrame:
    """Return ``(row, word, label, containment)`` for every window-template pair that meets the threshold."""
    rank_by_word = {word: rank for rank, word in enumerate(sorted_words)}
    template_structs, min_overlap = [], math.inf
    for words, label in templates:
        ranks = sorted({rank_by_word[word] for word in words})
        required_overlap = math.ceil(Fraction(str(min_containment)) * len(ranks))
        min_overlap = min(min_overlap, required_overlap)
        size_fields = {
            "needed": str(required_overlap),
            "stretch": str(window_length(words)),
        }
        template_structs.append(
            named_struct(label=text(label), template=array(ranks), **size_fields)
        )
    prefix_index = indexed_docs.sparkSession.sql(
        f"SELECT inline({array(template_structs)})"
    ).selectExpr(
        "*",
        "posexplode(slice(template, 1, size(template) - needed + 1)) AS (template_at, rank)",
    )

    # Search the most frequent words first to shorten the average lookup.
    rank_expr = f"{len(sorted_words)} - int(array_position({array(map(text, reversed(sorted_words)))}, place.word))"
    ranked_halves = f"transform(halves, half -> transform(half, place -> {named_struct(at='place.at', rank=rank_expr)}))"
    block_struct = named_struct(
        starts="size(half)",
        places="concat(half, coalesce(get(ranked, at + 1), array()))",
    )
    blocks = with_columns_once(indexed_docs, ranked=ranked_halves).selectExpr(
        "row", f"inline(transform(ranked, (half, at) -> {block_struct}))"
    )
    blocks = blocks.filter(f"starts > 0 AND size(places) >= {min_overlap}")
    blocks = with_columns_once(blocks, ranks="sort_array(array_distinct(places.rank))")
    prefixes = blocks.filter(f"size(ranks) >= {min_overlap}").selectExpr(
        "*",
        f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap - 1})) AS (block_at, rank)",
    )
    length_filter = "size(ranks) >= needed"
    positional_filter = (
        "least(size(ranks) - block_at, size(template) - template_at) >= needed"
    )
    is_first_shared_word = (
        "NOT arrays_overlap(slice(ranks, 1, block_at), slice(template, 1, template_at))"
    )
    candidates = prefixes.join(F.broadcast(prefix_index), "rank").filter(
        f"{length_filter} AND {positional_filter} AND {is_first_shared_word}"
    )
    in_window = "place.at >= first.at AND place.at < first.at + stretch"
    overlap = (
        f"size(array_intersect(filter(places, place -> {in_window}).rank, template))"
    )
    windows = candidates.filter(
        "size(array_intersect(ranks, template)) >= needed"
    ).selectExpr(
        "*",
        "explode(filter(slice(places, 1, starts), place -> array_contains(template, place.rank))) AS first",
    )
    verified = with_columns_once(windows, overlap=overlap).filter("overlap >= needed")
    return verified.selectExpr(
        "row", "first.at AS word", "label", "overlap / size(template) AS containment"
    )
