"""Compaction planning: select the parts of a table to rewrite and partition their rows into files.

A *part* is the set of a table's files in one revision. After compaction with zero tolerance, no file is oversized,
no superseded rows remain, and at most one part has files that are less than half full on average. Compaction output
meets the same criteria, so the next run does not rewrite it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Each task writes at least this many files, of which only the last may be undersized.
_FILES_PER_TASK = 4


@dataclass(frozen=True)
class Packing:
    """Limits on the rows per file (``file_rows``) and the fraction of superseded rows per part (``tolerance``)."""

    file_rows: int = 2_000_000
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.file_rows < 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "A file must hold a row, and the tolerance must be at least 0 and below 1"
            )


class TablePart(NamedTuple):
    """A table's file count and row counts (total, superseded and largest file) in revision ``number``."""

    number: int
    files: int
    rows: int = 0
    superseded: int = 0
    largest: int = 0


def select_parts_to_compact(
    parts: Sequence[TablePart], config: Packing
) -> list[TablePart]:
    """Select stale, oversized or fragmented parts, plus single small files if there is a part to merge them with."""

    def is_undersized(part: TablePart) -> bool:
        return 2 * part.rows < part.files * config.file_rows

    def needs_rewrite(part: TablePart) -> bool:
        is_stale = part.superseded > config.tolerance * part.rows
        return (
            is_stale
            or part.largest > config.file_rows
            or part.files > 1
            and is_undersized(part)
        )

    candidates = [part for part in parts if needs_rewrite(part) or is_undersized(part)]
    return (
        candidates if len(candidates) > 1 or any(map(needs_rewrite, candidates)) else []
    )


def repartition_for_compaction(
    df: DataFrame, row_count: int, order_by: Sequence[str], config: Packing
) -> DataFrame:
    """Range-partition and sort ``df`` so that each partition fills several files and large shards span more tasks."""
    num_partitions = max(1, row_count // (_FILES_PER_TASK * config.file_rows))
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
