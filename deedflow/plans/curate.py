"""Curation jobs: cast staged rows to the curated types, enforce constraints and export them."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.operators.checks import Check, run_checks
from deedflow.operators.conform import (
    SHARD_KEY,
    IdType,
    conform_types,
    drop_unpaired_classes,
    find_load_violations,
    restore_types,
    flag_row_violations,
    find_unpaired_shards,
)
from deedflow.operators.dedup import NATURAL_KEY, remove_duplicates
from deedflow.operators.merge import replace_period, upsert_sales
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count, store
from deedflow.scaling.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    join_skewed,
    union_all,
)
from deedflow.schemas import CLASS_COLUMNS, MUTATION_COLUMNS, Tables
from deedflow.sources.export import Export

logger = logging.getLogger(__name__)

Step = Callable[[Tables], Tables]


class ConstraintError(Exception):
    """Raised when the tables violate a constraint. Nothing is exported."""


def curate(
    staged: Tables,
    export: Export,
    step: Step | None = None,
    id_type: IdType = "bigint",
    by_year: bool | None = None,
) -> None:
    """Cast and validate the staged tables as one atomic load, apply ``step`` and export the result.

    The step's output is cast to the curated types and validated again. A violation raises ``ConstraintError`` and
    leaves the previous export unchanged. Without a step no rows are removed: the default deduplication key includes
    ``idg``, which has just been validated as unique. See ``Export.overwrite`` for ``by_year``.
    """
    typed = conform_types(_select_columns(staged), id_type)
    _enforce_constraints(typed, (), "The load")
    export.overwrite(_apply_step(step, typed, ()), by_year)


def remove_refetched(tables: Tables) -> Tables:
    """Curation step that deduplicates rows fetched more than once in a load, keeping the first and its classes."""
    return remove_duplicates(
        tables,
        NATURAL_KEY,
        by=["folder"] if "folder" in tables.mutations.columns else [],
    )


def curate_folders(
    staged: Tables, listing: DataFrame, export: Export, step: Step | None = None
) -> DataFrame:
    """Curate each staging folder as a separate atomic load, processing all folders in the same Spark jobs.

    Valid loads are exported with their ``folder`` column; ``step`` receives them all at once and must preserve
    that column. Returns each folder's ``outcome``: ``exported``, ``missing_twin`` if ``listing`` lacks the
    classes file for one of its shards, or the violation reported by ``find_load_violations``.
    """
    shards, size = checkpoint_with_size(staged.mutations.select(*SHARD_KEY).distinct())
    typed = conform_types(
        _select_columns(
            drop_unpaired_classes(staged, broadcast_if_small(shards, size)), "folder"
        )
    )
    validation_results = union_all(
        [
            find_unpaired_shards(shards, listing).selectExpr(
                "folder", "'missing_twin' AS gap"
            ),
            find_load_violations(typed, ["folder"]),
        ]
    )
    outcomes, size = checkpoint_with_size(
        validation_results.groupBy("folder").agg(
            *aliased_columns(outcome="coalesce(max(gap), max(violation), 'exported')")
        )
    )
    valid_folders = broadcast_if_small(outcomes, size).filter("outcome = 'exported'")
    valid_tables = typed.map(
        lambda table: join_skewed(table, valid_folders, ["folder"], "left_semi")
    )
    export.overwrite(_apply_step(step, valid_tables, ["folder"]))
    return outcomes


def curate_and_quarantine(
    staged: Tables, export: Export, keep: Sequence[str] = SHARD_KEY
) -> None:
    """Export the valid rows, with the staging columns in ``keep``, without failing on constraint violations.

    Invalid rows are written to the export's quarantine exactly as staged, along with their ``reason``.
    """
    flagged = flag_row_violations(staged)
    accepted = conform_types(
        _select_columns(
            flagged.map(lambda table: table.filter("reason IS NULL")), *keep
        )
    )
    export.overwrite(
        accepted,
        logs=build_quarantine_logs(
            flagged.map(lambda table: table.filter("reason IS NOT NULL"))
        ),
    )


def build_quarantine_logs(rejected: Tables) -> dict[str, DataFrame]:
    """Return the rejected rows as export log tables, under the names that ``read_quarantine`` expects."""
    return {f"quarantined_{name}": table for name, table in rejected._asdict().items()}


def read_quarantine(export: Export) -> Tables:
    """Return the rows quarantined by the export's most recent write."""
    return Tables(*(export.log(f"quarantined_{name}") for name in Tables._fields))


def merge_into(target: Export, staged: Tables) -> None:
    """Upsert staged sales into an export, logging the ``merge_actions`` and any quarantined rows.

    The previous target stays readable until the merge is complete. If the export is partitioned by year, only the
    partitions that gain or lose rows are rewritten.
    """
    target.settle()
    merged = upsert_sales(target.read(), staged)
    logs = {"merge_actions": merged.actions, **build_quarantine_logs(merged.quarantine)}
    target.replace_years(
        merged.tables, _collect_years(merged.years) if target.is_by_year() else [], logs
    )


def backfill(target: Export, staged: Tables, start: date, end: date) -> DataFrame:
    """Replace an export's sales from ``start`` up to ``end`` with the staged ones, using ``replace_period``.

    If the export is partitioned by year, only the partitions that gain or lose rows are rewritten, and existing views
    reflect the result. A backfill is safe to rerun, whether or not it completed. Rejected rows are quarantined. Returns
    the ``deleted`` and ``inserted`` row counts per ``sale_year``, which are also logged as ``backfilled_years``.
    """
    if start >= end:
        raise ValueError(f"The period from {start} up to {end} is empty")
    target.settle()
    tables, quarantine, years = replace_period(target.read(), staged, start, end)
    years = checkpoint(years)
    target.replace_years(
        tables,
        _collect_years(years),
        {"backfilled_years": years, **build_quarantine_logs(quarantine)},
    )
    return years


def load_if_valid(
    tables: Tables, constraints: Sequence[Check], target: Export
) -> DataFrame:
    """Count all constraint violations and overwrite the target only if there are none.

    Returns the ``run_checks`` report with an added ``load_allowed`` column.
    """
    report, failed_count = checkpoint_and_count(
        run_checks(tables._asdict(), constraints), "NOT passed"
    )
    if failed_count:
        logger.warning(
            "Refused a load for %s: it fails %d constraint(s)",
            target.revisions.root.path,
            failed_count,
        )
    else:
        target.overwrite(tables)
    return with_columns(report, load_allowed=str(not failed_count))


def _select_columns(staged: Tables, *extra_cols: str) -> Tables:
    return Tables(
        staged.mutations.select(*MUTATION_COLUMNS, *extra_cols),
        staged.classes.select(*CLASS_COLUMNS, *extra_cols),
    )


def _apply_step(step: Step | None, typed: Tables, group_cols: Sequence[str]) -> Tables:
    if step is None:
        return typed
    error_prefix = "The result of the custom step"
    transformed = Tables(*step(typed))
    for input_df, output_df in zip(typed, transformed):
        if missing_cols := [
            name for name in input_df.columns if name not in output_df.columns
        ]:
            raise ConstraintError(f"{error_prefix} lacks the columns {missing_cols}")
    # Materialize so that the exported rows are the validated ones, even if the step is expensive or non-deterministic.
    result = restore_types(_select_columns(transformed, *group_cols), typed).map(store)
    _enforce_constraints(result, group_cols, error_prefix)
    return result.map(lambda table: table.drop("mistyped"))


def _enforce_constraints(
    typed: Tables, group_cols: Sequence[str], error_prefix: str
) -> None:
    violation = (
        find_load_violations(typed, group_cols).filter("violation IS NOT NULL").first()
    )
    if violation:
        raise ConstraintError(
            f"{error_prefix} breaks a constraint: {violation.asDict()}"
        )


def _collect_years(years: DataFrame) -> list[int | None]:
    return [row["sale_year"] for row in years.collect()]
