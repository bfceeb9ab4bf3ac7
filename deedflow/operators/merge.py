"""Merge staged loads into the published tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, first_matching_label, aliased_columns
from deedflow.operators.conform import (
    ROUNDED_PRICE,
    ROUNDED_SURFACE,
    STAGED_ROW_KEY,
    conform_types,
    flag_row_violations,
)
from deedflow.operators.dedup import (
    NATURAL_KEY,
    delete_ids,
    drop_newly_orphaned_classes,
    keep_first,
)
from deedflow.scaling.checkpoints import store
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.scaling.ordering import number_rows
from deedflow.schemas import CLASS_COLUMNS, MUTATION_COLUMNS, Tables


class MergeResult(NamedTuple):
    """The result of an upsert. ``actions`` marks each new ``idg`` as inserted or replaced.

    ``years`` lists each ``sale_year`` with inserted or deleted rows.
    """

    tables: Tables
    actions: DataFrame
    quarantine: Tables
    years: DataFrame


class BackfillResult(NamedTuple):
    """The result of replacing a period. ``years`` counts the rows ``deleted`` and ``inserted`` per ``sale_year``."""

    tables: Tables
    quarantine: Tables
    years: DataFrame


def get_next_id(*tables: DataFrame) -> int:
    """Return the maximum ``idg`` across the tables plus one, or 0 if there is none."""
    return (
        union_all(table.select("idg") for table in tables)
        .selectExpr("coalesce(max(idg) + 1, 0)")
        .first()[0]
    )


def build_row_id_mapping(staged: Tables, start: int) -> DataFrame:
    """Map each ``(folder, shard, idg)`` in the mutations, in sort order, to a consecutive ``new_idg`` from ``start``.

    Each run numbers its rows from 0, so ids collide across runs. The mapping also holds row counts for both tables.
    """
    row_keys = union_all(
        table.selectExpr(*STAGED_ROW_KEY, f"{name == 'mutations'} AS is_parent")
        for name, table in staged._asdict().items()
    )
    key_counts = row_keys.groupBy(*STAGED_ROW_KEY).agg(
        *aliased_columns(
            mutation_rows="count_if(is_parent)", class_rows="count_if(NOT is_parent)"
        )
    )
    return number_rows(
        key_counts.filter("mutation_rows > 0"), STAGED_ROW_KEY, "new_idg", start
    )


def apply_row_id_mapping(table: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each staged row's ``idg`` with its ``new_idg``, dropping rows that are not in the mapping.

    The mapping has as many rows as the staged data, but its sorted ids compress so well that Spark would
    underestimate its size and broadcast it. The hint forces a sort-merge join.
    """
    mapped = join_skewed(
        table, mapping.select(*STAGED_ROW_KEY, "new_idg").hint("merge"), STAGED_ROW_KEY
    )
    return with_columns(mapped, idg="new_idg").drop("new_idg")


def get_latest_versions(staged_mutations: DataFrame) -> DataFrame:
    """Return each sale's rows from the latest staging folder that contains it."""
    latest_folders = staged_mutations.groupBy("idmutation").agg(
        *aliased_columns(folder="max(folder)")
    )
    return join_skewed(
        staged_mutations, latest_folders, ["idmutation", "folder"], "left_semi"
    )


def upsert_sales(target: Tables, staged: Tables) -> MergeResult:
    """Upsert staged sales into the target, replacing all rows of existing sales and inserting new ones.

    Rows with out-of-range amounts are quarantined first. The rest are reduced to each sale's latest version and
    deduplicated. Merged rows get ids unused by either target table, so existing orphans cannot match a new parent.
    """
    quarantine = Tables(
        staged.mutations.filter(f"{ROUNDED_PRICE} IS NULL"),
        staged.classes.filter(f"{ROUNDED_SURFACE} IS NULL"),
    )
    conformed = conform_types(staged)
    deduplicated = keep_first(
        get_latest_versions(conformed.mutations.filter("valeur_fonciere IS NOT NULL"))
    )
    incoming = number_rows(deduplicated, NATURAL_KEY, "new_idg", get_next_id(*target))

    sale_ids = union_all(
        [
            incoming.selectExpr("idmutation", "true AS is_staged"),
            target.mutations.selectExpr("idmutation", "false AS is_staged"),
        ]
    )
    sale_actions = materialize_lookup(
        sale_ids.groupBy("idmutation")
        .agg(
            *aliased_columns(
                is_staged="bool_or(is_staged)",
                action="if(bool_and(is_staged), 'inserted', 'replaced')",
            )
        )
        .filter("is_staged")
        .drop("is_staged")
    )
    unchanged = join_skewed(target.mutations, sale_actions, ["idmutation"], "left_anti")
    new_classes = apply_row_id_mapping(
        conformed.classes.filter("surface IS NOT NULL"), incoming
    )
    merged = Tables(
        union_all(
            df.select(*MUTATION_COLUMNS)
            for df in (unchanged, with_columns(incoming, idg="new_idg"))
        ),
        union_all(
            df.select(*CLASS_COLUMNS)
            for df in (
                drop_newly_orphaned_classes(
                    target.classes, target.mutations, unchanged
                ),
                new_classes,
            )
        ),
    )
    actions = join_skewed(incoming, sale_actions, ["idmutation"]).selectExpr(
        "new_idg AS idg", "action"
    )
    changed_dfs = (
        incoming,
        join_skewed(target.mutations, sale_actions, ["idmutation"], "left_semi"),
    )
    years = union_all(
        df.selectExpr("year(datemut) AS sale_year") for df in changed_dfs
    ).distinct()
    return MergeResult(
        merged,
        actions,
        quarantine.map(lambda df: with_columns(df, reason="'out_of_range'")),
        years,
    )


def replace_period(
    target: Tables, staged: Tables, start: date, end: date
) -> BackfillResult:
    """Replace the target's sales from ``start`` (inclusive) to ``end`` (exclusive) with that period's staged sales.

    A class is deleted if all its parents are. All staged rows are validated with ``flag_row_violations``, and invalid
    rows in the period are quarantined. Valid rows are inserted with their classes, under ids unused by either target
    table. Rerunning produces the same rows, since the inserted rows also fall within the period.
    """
    in_period = f"datemut >= DATE '{start}' AND datemut < DATE '{end}'"
    flagged = flag_row_violations(staged)
    mutations = store(flagged.mutations.filter(in_period))
    parent_keys = mutations.select(*STAGED_ROW_KEY).distinct()
    candidates = Tables(
        mutations,
        store(join_skewed(flagged.classes, parent_keys, STAGED_ROW_KEY, "left_semi")),
    )
    valid = conform_types(candidates.map(lambda table: table.filter("reason IS NULL")))
    incoming = number_rows(
        valid.mutations, ["datemut", "idg"], "new_idg", get_next_id(*target)
    )

    deleted = target.mutations.filter(in_period)
    unchanged = target.mutations.filter(f"datemut IS NULL OR NOT ({in_period})")
    # Look up only the deleted ids among the remaining rows, to avoid shuffling the ids of other years.
    deleted_ids = materialize_lookup(deleted.select("idg").distinct())
    shared_ids = join_skewed(
        unchanged.select("idg"), deleted_ids, ["idg"], "left_semi"
    ).distinct()
    classes = delete_ids(
        target.classes,
        materialize_lookup(deleted_ids.join(shared_ids, "idg", "left_anti")),
    )
    tables = Tables(
        union_all(
            df.select(*MUTATION_COLUMNS)
            for df in (unchanged, with_columns(incoming, idg="new_idg"))
        ),
        union_all(
            df.select(*CLASS_COLUMNS)
            for df in (classes, apply_row_id_mapping(valid.classes, incoming))
        ),
    )
    changes = union_all(
        [deleted.select("datemut"), incoming.select("datemut", "new_idg")]
    )
    years = changes.groupBy(*aliased_columns(sale_year="year(datemut)")).agg(
        *aliased_columns(deleted="count_if(new_idg IS NULL)", inserted="count(new_idg)")
    )
    return BackfillResult(
        tables, candidates.map(lambda table: table.filter("reason IS NOT NULL")), years
    )


def diff_sales(
    staged_mutations: DataFrame, published_mutations: DataFrame
) -> DataFrame:
    """Compare each sale's distinct (parcel, date, price) triples between its latest staged and published versions.

    ``verdict`` is ``added``, ``not_staged``, ``unchanged`` or ``changed``. Both sides go through a single
    aggregation, so the comparison is null-safe and ignores duplicates.
    """
    staged = with_columns(
        get_latest_versions(staged_mutations), valeur_fonciere=ROUNDED_PRICE
    )
    combined = union_all(
        [
            staged.selectExpr(*NATURAL_KEY, "true AS is_staged"),
            published_mutations.filter("idmutation IS NOT NULL").selectExpr(
                *NATURAL_KEY, "false AS is_staged"
            ),
        ]
    )
    distinct_keys = combined.groupBy(*NATURAL_KEY).agg(
        *aliased_columns(
            staged="bool_or(is_staged)", published="bool_or(NOT is_staged)"
        )
    )
    verdict = first_matching_label(
        {
            "added": "NOT bool_or(published)",
            "not_staged": "NOT bool_or(staged)",
            "unchanged": "bool_and(staged AND published)",
        },
        otherwise="changed",
    )
    return distinct_keys.groupBy("idmutation").agg(
        *aliased_columns(
            verdict=verdict,
            only_staged="count_if(NOT published)",
            only_published="count_if(NOT staged)",
        )
    )
