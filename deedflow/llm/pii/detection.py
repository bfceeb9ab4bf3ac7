"""Detect and mask PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import (
    with_columns,
    with_columns_once,
    aliased_columns,
    text,
)
from deedflow.llm.corpus import (
    TEXT,
    TEXT_KEY,
    passthrough_alias,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from deedflow.llm.pii import spans
from deedflow.llm.pii.bootstrap import (
    IDENTIFIER_KIND,
    BootstrapConfig,
    extract_candidate_mentions,
    discover_identifiers,
)
from deedflow.scaling.joins import join_sparse, join_skewed, union_all


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, including duplicates. Other columns are ignored.

    Spans follow the format described in the ``spans`` module and cover the full text, without truncation. Recognizer
    spans (email, ip, card, phone) come first and may overlap. They are followed by ``identifier`` spans: mentions of
    labelled or discovered values, and card or phone numbers adjacent to other digits. Spans of the same kind are sorted
    by start offset. Null or empty text has no spans, and empty input returns no rows.
    """
    return _with_spans(docs, [F.col("doc_id")], config).select("doc_id", "spans")


def mask_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with ``<KIND>``, preserving all rows and columns.

    Masked text gets a second pass, because a number adjacent to a span, such as a card number right after an address,
    only becomes recognizable once that span is masked. Text without spans, including null, is left unchanged.
    """
    masked_text = spans.mask_spans("spans")
    first_pass = with_columns_once(
        _with_spans(docs, alias_passthrough_columns(docs), config),
        text=f"if(size(spans) > 0, {masked_text}, NULL)",
    )
    second_pass = with_columns(
        with_columns_once(first_pass, spans=spans.recognized_spans()),
        text=f"if(size(spans) > 0, {masked_text}, text)",
    )
    original_text_col = passthrough_alias(docs, "text")
    return restore_passthrough_columns(
        second_pass.withColumn(
            original_text_col, F.coalesce("text", original_text_col)
        ),
        docs,
    )


def _with_spans(
    docs: DataFrame, passthrough_cols: list[Column], config: BootstrapConfig
) -> DataFrame:
    mentions = extract_candidate_mentions(docs, config)
    discovered_mentions = join_skewed(
        mentions.filter("NOT labelled"),
        discover_identifiers(docs, mentions, config),
        ["value"],
    )
    occurrences = union_all(
        [
            discovered_mentions,
            with_columns(mentions.filter("labelled"), basis="'label'"),
        ]
    )
    occurrences = occurrences.groupBy("text_key", "start", "end", "value").agg(
        *aliased_columns(kind=text(IDENTIFIER_KIND), basis="min(basis)")
    )
    spans_by_text = occurrences.groupBy("text_key").agg(
        *aliased_columns(
            discovered="collect_list(struct(kind, start, end, value, basis))"
        )
    )
    texts = docs.select(
        *passthrough_cols, *aliased_columns(text_key=TEXT_KEY, text=TEXT)
    )
    identifier_spans = f"sort_array(concat({spans.embedded_number_spans(IDENTIFIER_KIND)}, coalesce(discovered, {spans.EMPTY_SPANS})))"
    joined = join_sparse(texts, spans_by_text, "text_key", "left")
    return with_columns_once(
        joined, spans=f"concat({spans.recognized_spans()}, {identifier_spans})"
    )
