"""Main text extraction by site template removal: subtrees that recur across many pages of a host are dropped.

Pages are parsed once into a table of blocks and subtree hashes. Spark counts the hashes per host and joins the recurring
ones back to each page. The page's ``body`` is then selected from the remaining content. Markup heuristics only cover
what recurrence cannot detect: the template of a host with few pages, and ads and comments, which vary between pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from deedflow.functions.sql import with_columns, double, aliased_columns, text
from deedflow.llm.pages.body import (
    MARKUP,
    TEMPLATE,
    judge_blocks,
    main_text,
    dedup_content,
)
from deedflow.llm.pages.outline import Block, Outline, Subtree, parse_outline
from deedflow.llm.tasks import map_column
from deedflow.scaling.checkpoints import store
from deedflow.scaling.joins import join_skewed, materialize_lookup

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_OUTLINE_SCHEMA = (
    "texts array<string>, blocks array<struct<size: int, is_links: boolean, subtree: int>>,"
    " subtrees array<struct<hash: long, first: int, stop: int, parent: int, marks: int>>, content_hash long"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least ``min_pages`` and at least ``min_share`` of its host's pages. Articles may quote
    one another, so a subtree within prose must appear on more than ``prose_share`` of them. Pages are deduplicated by
    content before counting, so copies of an article do not cause it to be removed.
    """

    min_pages: int = 5
    min_share: float = 0.01
    prose_share: float = 0.6


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``(page_id, url, text, n_template_blocks, n_markup_blocks)`` for each ``(page_id, url, html)`` row.

    ``text`` holds the retained blocks of the full page, without truncation, in order and one per line, with character
    references decoded and whitespace collapsed. If two body candidates tie, the first is used. The counts are the
    number of blocks removed as template and the number removed for any other reason. Null or empty HTML yields an empty
    string. A page without a host has no template. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    outlines = _parse_outlines(pages)
    templates = materialize_lookup(
        _find_template_subtrees(outlines.where("host != ''"), thresholds)
    )
    page_hash_exprs = (
        f"array_intersect({name}, subtrees.hash) AS {name}"
        for name in ("recurring", "everywhere")
    )
    annotated = join_skewed(outlines, templates, ["host"], "left").selectExpr(
        "page_id", "url", *Outline._fields, *page_hash_exprs
    )

    def remove_boilerplate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks_and_subtrees = _iter_struct_lists(
                batch["blocks"], Block
            ), _iter_struct_lists(batch["subtrees"], Subtree)
            labels = list(
                map(
                    judge_blocks,
                    *blocks_and_subtrees,
                    batch["recurring"].to_pylist(),
                    batch["everywhere"].to_pylist(),
                )
            )
            texts = pa.array(
                map(main_text, batch["texts"].to_pylist(), labels), pa.string()
            )
            counts = (
                pa.array(
                    [page_labels.count(label) for page_labels in labels], pa.int32()
                )
                for label in (TEMPLATE, MARKUP)
            )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts, *counts],
                names=output_schema.names,
            )

    added_fields = StructType.fromDDL(
        "text string, n_template_blocks int, n_markup_blocks int"
    )
    output_schema = StructType([*annotated.schema.fields[:2], *added_fields])
    return annotated.mapInArrow(remove_boilerplate, output_schema)


def _parse_outlines(pages: DataFrame) -> DataFrame:
    arrow_types = to_arrow_schema(StructType.fromDDL(_OUTLINE_SCHEMA)).types

    def parse_page(source: str) -> tuple:
        page = parse_outline(source)
        return *page, xxh64_intdigest(dedup_content(page).encode()) >> 1

    def parse_batch(sources: pa.Array) -> list[pa.Array]:
        return [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(
                zip(*map(parse_page, sources.to_pylist())), arrow_types
            )
        ]

    parsed = map_column(
        pages.selectExpr("page_id", "url", "make_valid_utf8(coalesce(html, ''))"),
        parse_batch,
        _OUTLINE_SCHEMA,
    )
    return store(
        with_columns(parsed, host=f"regexp_extract(lower(url), {text(_HOST_PATTERN)})")
    )


def _iter_struct_lists(
    lists: pa.ListArray, record_type: type[NamedTuple]
) -> Iterator[list]:
    """Convert each list of structs to named tuples. Column-wise conversion is many times faster than Arrow's own."""
    records = map(
        record_type,
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        ),
    )
    return (list(islice(records, size)) for size in lists.value_lengths().to_pylist())


def _find_template_subtrees(
    pages: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each host's ``recurring`` subtree hashes, and the subset found on most of its pages (``everywhere``).

    Counts are aggregated and filtered before they are grouped by host. Regardless of a host's page count, its array
    length is bounded by the subtree count of its largest page divided by ``min_share``.
    """
    distinct_pages = "count(DISTINCT content_hash)"
    host_counts = pages.groupBy("host").agg(*aliased_columns(host_pages=distinct_pages))
    subtrees = pages.selectExpr(
        "host", "content_hash", "explode(subtrees.hash) AS hash"
    )
    subtree_counts = subtrees.groupBy("host", "hash").agg(
        *aliased_columns(pages=distinct_pages)
    )
    candidates = join_skewed(
        subtree_counts.where(f"pages >= {thresholds.min_pages}"), host_counts, ["host"]
    )
    exceeds_prose_share = f"pages > {double(thresholds.prose_share)} * host_pages"
    return (
        candidates.where(f"pages >= {double(thresholds.min_share)} * host_pages")
        .groupBy("host")
        .agg(
            *aliased_columns(
                recurring="collect_list(hash)",
                everywhere=f"collect_list(hash) FILTER (WHERE {exceeds_prose_share})",
            )
        )
    )
