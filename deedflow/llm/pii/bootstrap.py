"""Discover identifiers that no recognizer covers by bootstrapping from the contexts of known ones.

A *pattern* is the one or two words immediately before or after a mention. Patterns and the distinct values they occur
with form a bipartite graph. Seeds are values that a recognizer accepts or that are labelled in the text, as in
``password: ...``. A pattern's confidence is the mean confidence of its values, and a value's confidence is the
probability that at least one of its confident patterns is correct (Agichtein and Gravano, "Snowball: Extracting
Relations from Large Plain-Text Collections", 2000).
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedflow.functions.sql import (
    with_columns,
    with_columns_once,
    double,
    let,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.llm.corpus import TEXT, TEXT_KEY
from deedflow.llm.pii import spans
from deedflow.scaling.checkpoints import checkpoint_and_count, store
from deedflow.scaling.joins import join_skewed, bloom_prefilter

IDENTIFIER_KIND = "identifier"
# Names of fields that hold a credential or a personal identification number.
LABELS = (
    "access key",
    "account number",
    "api key",
    "iban",
    "passport number",
    "password",
    "private key",
    "secret",
    "secret key",
    "social security number",
    "ssn",
    "token",
)
# These labels are also common nouns, so a colon after them may be sentence punctuation rather than an assignment.
_AMBIGUOUS_LABELS = "secret|token"

_WORD_CHAR = r"[\p{L}\p{N}_]"
# Matches identifier-like strings of any length: groups of digits, or a token containing a digit, _ or @.
_CANDIDATE_PATTERN = (
    rf"(?<!{_WORD_CHAR})(?:[+(]?[0-9]++(?:[ ().-]{{1,2}}[0-9]++(?!{_WORD_CHAR}|@))++"
    rf"|(?<!{_WORD_CHAR}[.+%/:-])(?=\p{{L}}*+(?:[.+%/:-]\p{{L}}++)*+[.+%/:-]?[\p{{N}}_@])"
    rf"[@+]?{_WORD_CHAR}++(?:[.+%/:@-]{_WORD_CHAR}++)*+)"
)
_CANDIDATE_PREFILTER = r"[\p{N}_@]"
_WORD_PATTERN = r"\p{L}+"
_ASSIGNMENT_OPERATOR = "[:=#]"
# A value on a later line only matches if it contains a digit.
_ASSIGNMENT_PATTERN = (
    rf"""["']?\s*+{_ASSIGNMENT_OPERATOR}++>?(?:\s*+(?=[^\s0-9]*+[0-9])|\h*+)"""
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'"
)
# Matches up to whitespace, plus any remaining groups of a number. Excludes empty quotes and function calls.
_UNQUOTED_VALUE_PATTERN = r"""(?!""|''|[\p{L}_.]++\([^\s()]*+\)[,;]?(?!\S))\S++(?:(?<=[0-9]) (?:[A-Z]{4} )?[0-9]\S*+)*+"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and values during bootstrapping.

    A pattern needs at least ``min_support`` distinct known values and a confidence of ``min_confidence``. At least
    ``min_selectivity`` of all occurrences of its words must be adjacent to a candidate, which excludes phrases such as
    "of the". Likewise, a pattern or label only supports a value if it accounts for this share of the value's mentions,
    so a single chance co-occurrence does not mask a date or version across the corpus. Value length is not considered.

    A value assigned to one of the ``labels`` with ``:``, ``=`` or ``#`` is treated as PII at that position, up to its
    closing quote or the next whitespace.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_selectivity: float = 0.05
    labels: tuple[str, ...] = LABELS


def extract_candidate_mentions(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``(text_key, start, end, value, before, after, labelled)`` for each candidate and labelled value per row.

    ``before`` and ``after`` hold up to two context words on each side of a candidate. A labelled value may also be a
    candidate.
    """
    candidate_spans = spans.pattern_spans(
        IDENTIFIER_KIND,
        _CANDIDATE_PATTERN,
        before=f"reverse(slice(reverse({_extract_words('gaps[at]')}), 1, 2))",
        after=f"slice({_extract_words('gaps[at + 1]')}, 1, 2)",
        labelled="false",
    )
    extractors = [(_CANDIDATE_PREFILTER, candidate_spans)] + [
        (_ASSIGNMENT_OPERATOR, _labelled_mentions(config.labels))
    ] * bool(config.labels)
    mention_exprs = ", ".join(
        f"if(text RLIKE {text(prefilter)}, {extractor}, array())"
        for prefilter, extractor in extractors
    )
    texts = docs.select(*aliased_columns(text_key=TEXT_KEY, text=TEXT))
    return store(
        texts.selectExpr("text_key", f"inline(concat({mention_exprs}))").drop(
            "kind", "basis"
        )
    )


def discover_identifiers(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``(value, confidence, basis)`` for values that no recognizer accepts but a label or pattern supports."""
    values = _aggregate_candidates(mentions, config)
    edges, n_edges = checkpoint_and_count(
        _build_pattern_graph(docs, mentions, values, config)
    )
    discovered = edges.selectExpr("value", "double(1) AS confidence").filter("false")
    for _ in range(config.iterations if n_edges else 0):
        scored_edges = join_skewed(edges, discovered, ["value"], "left")
        # Smooth with a pseudocount of one unknown value, so confidence stays below 1 and is low for rare patterns.
        patterns = scored_edges.groupBy("side", "phrase").agg(
            *aliased_columns(
                support="count_if(seed OR confidence IS NOT NULL)",
                trust="sum(if(seed, 1, coalesce(confidence, 0))) / (count(*) + 1)",
            )
        )
        confident_patterns = patterns.filter(
            f"support >= {config.min_support} AND trust >= {double(config.min_confidence)}"
        )
        supporting_edges = join_skewed(
            edges.filter("typical AND NOT seed"), confident_patterns, ["side", "phrase"]
        )
        discovered, n_discovered = checkpoint_and_count(
            supporting_edges.groupBy("value").agg(
                *aliased_columns(confidence="round(1 - exp(sum(ln(1 - trust))), 9)")
            )
        )
        if not n_discovered:
            break
    labelled = values.filter("seed AND NOT recognized").selectExpr(
        "value", "double(1)", "'label'"
    )
    return with_columns(discovered, basis="'pattern'").union(labelled)


def _labelled_mentions(labels: tuple[str, ...]) -> str:
    """Build SQL that extracts the values assigned to a label in the ``text`` column, as mentions with empty context."""
    label_pattern = "|".join(
        "[ _-]?".join(map(re.escape, label.split())) for label in labels
    )
    prefix_pattern = f"(?iu:{label_pattern}){_ASSIGNMENT_PATTERN}"
    prose_pattern = rf"(?i:{_AMBIGUOUS_LABELS}): \p{{L}}\p{{Ll}}*+(?:[,'’]? ?\p{{Ll}}|[ ,] ?\p{{L}}|[.!?](?!\S))"
    assignments = spans.pattern_spans(
        IDENTIFIER_KIND,
        rf"(?<!\p{{L}})(?={prefix_pattern})(?!{prose_pattern}){prefix_pattern}(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})",
    )
    value = "regexp_replace(span.value, {}, '')".format(
        text(rf"""\A(?iu:{label_pattern})[^:=#]*+[:=#]++>?\s*+["']?""")
    )
    span_fields = {
        "start": "span.end - length(value)",
        "end": "span.end",
        "value": "value",
    }
    mention = named_struct(
        kind=text(IDENTIFIER_KIND),
        **span_fields,
        basis="'label'",
        before="array()",
        after="array()",
        labelled="true",
    )
    return f"filter(transform({assignments}, span -> {let('value', value, mention)}), span -> span.value != '')"


def _aggregate_candidates(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``(value, mentions, recognized, seed)`` for each distinct candidate."""
    value_counts = mentions.groupBy("value").agg(
        *aliased_columns(
            mentions="count_if(NOT labelled)", labelled="count_if(labelled)"
        )
    )
    flagged = with_columns_once(
        with_columns(value_counts, text="value"),
        recognized=f"size({spans.recognized_spans()}) > 0",
    )
    is_seed = f"recognized OR labelled >= greatest(1, {double(config.min_selectivity)} * mentions)"
    return store(
        flagged.select(
            "value", "mentions", "recognized", *aliased_columns(seed=is_seed)
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``(side, phrase, value, seed, typical)`` edges for patterns with enough selectivity and distinct values.

    An edge is ``typical`` if at least ``min_selectivity`` of the value's mentions occur with the pattern.
    """
    contexts = mentions.selectExpr(
        "value",
        "stack(4, 'before', try_element_at(before, -1), 'before', concat(get(before, 0), ' ', get(before, 1)),"
        " 'after', get(after, 0), 'after', concat(get(after, 0), ' ', get(after, 1))) AS (side, phrase)",
    )
    edges = store(
        contexts.filter("phrase IS NOT NULL").groupBy("side", "phrase", "value").count()
    )
    patterns = edges.groupBy("side", "phrase").agg(
        *aliased_columns(values="count(*)", mentions="sum(count)")
    )
    supported_patterns = patterns.filter(f"values >= {config.min_support}")
    pattern_counts = supported_patterns.join(
        _count_phrases(docs, supported_patterns), "phrase"
    )
    selective_patterns = pattern_counts.filter(
        f"mentions >= {double(config.min_selectivity)} * count"
    )
    enriched_edges = join_skewed(
        join_skewed(edges, selective_patterns, ["side", "phrase"], "left_semi"),
        values,
        ["value"],
    )
    is_typical = f"count >= {double(config.min_selectivity)} * mentions"
    return enriched_edges.select(
        "side", "phrase", "value", "seed", *aliased_columns(typical=is_typical)
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return corpus-wide ``(phrase, count)`` for the unigram and bigram ``phrases``, plus Bloom filter false positives."""
    words = with_columns_once(docs.select("text"), words=_extract_words(TEXT)).select(
        "words"
    )
    word_pairs = words.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    ngrams = word_pairs.selectExpr("stack(2, word, concat(word, ' ', next)) AS phrase")
    return bloom_prefilter(ngrams, phrases, "phrase").groupBy("phrase").count()


def _extract_words(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), {text(_WORD_PATTERN)}, 0)"
