"""Find and remove duplicates, cascading deletes from mutations to their classes.

Groups are counted or reduced by aggregation rather than ranked in a window, so heavily duplicated rows are
partially aggregated before the shuffle. ``by`` names the columns that scope an ``idg``, such as a folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedflow.functions.sql import aliased_columns
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import Tables

# The default key includes the row id, so it finds no duplicates in a table with a valid primary key.
DEFAULT_KEY = ("idg", "idpar", "datemut")

# Identifies a parcel within a sale across repeated fetches. The price distinguishes dispositions.
NATURAL_KEY = ("idmutation", "idpar", "datemut", "valeur_fonciere")

_COPIES_PER_RUN = 10_000


def find_duplicate_rows(
    mutations: DataFrame, key: Sequence[str] = DEFAULT_KEY
) -> DataFrame:
    """Return one row per duplicate after each key's first row, with ``copy_number`` from 2. Nulls compare equal."""
    batches = (
        _find_repeated_keys(mutations, key)
        .selectExpr(
            *key,
            "copies",
            f"explode(sequence(2, copies, {_COPIES_PER_RUN})) AS run_start",
        )
        .repartition(
            mutations.sparkSession.sparkContext.defaultParallelism, *key, "run_start"
        )
    )
    copy_numbers_expr = (
        f"sequence(run_start, least(copies, run_start + {_COPIES_PER_RUN - 1}))"
    )
    return batches.selectExpr(*key, f"explode({copy_numbers_expr}) AS copy_number")


def delete_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``table`` with ``ids`` on all columns of ``ids``. A null ``idg`` never matches."""
    return join_skewed(table, ids.filter("idg IS NOT NULL"), ids.columns, "left_anti")


def cascade_delete(tables: Tables, ids: DataFrame) -> Tables:
    """Delete the ids from both tables. The ids are materialized once so that both deletes use the same set."""
    ids = materialize_lookup(ids)
    return tables.map(lambda table: delete_ids(table, ids))


def remove_duplicates(
    tables: Tables, key: Sequence[str] = DEFAULT_KEY, by: Sequence[str] = ()
) -> Tables:
    """Delete every row after the first of each key in ``idg`` order, along with its classes.

    Deletion is by id, so the first row is also deleted if it shares its id with a duplicate.
    """
    group_cols = [*by, *(column for column in key if column != "idg")]
    if "idg" in key:
        return cascade_delete(
            tables,
            _find_repeated_keys(tables.mutations, [*group_cols, "idg"]).select(
                *by, "idg"
            ),
        )
    id_counts = tables.mutations.groupBy(*group_cols, "idg").agg(
        *aliased_columns(copies="count(*)")
    )
    first_ids = (
        id_counts.groupBy(*group_cols)
        .agg(*aliased_columns(first_idg="min(idg)", size="sum(copies)"))
        .filter("size > 1")
    )
    duplicates = join_skewed(id_counts, first_ids, group_cols).filter(
        "idg != first_idg OR copies > 1"
    )
    return cascade_delete(tables, duplicates.select(*by, "idg"))


def keep_first(mutations: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest non-null ``idg`` and adding the row count as ``copies``.

    Unlike ``remove_duplicates``, this does not require a valid primary key. Ties are broken by the other columns.
    """
    other_cols = [column for column in mutations.columns if column not in (*key, "idg")]
    first_row_expr = "min(struct(idg IS NULL, {}))".format(
        ", ".join(["idg", *other_cols])
    )
    groups = mutations.groupBy(*key).agg(
        *aliased_columns(first=first_row_expr, copies="count(*)")
    )
    return groups.select(
        *(name if name in key else f"first.{name}" for name in mutations.columns),
        "copies",
    )


def drop_newly_orphaned_classes(
    classes: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Remove the classes that have a parent in ``before`` but none in ``after``. Existing orphans are kept."""
    parents = union_all(
        [
            before.selectExpr("idg", "false AS stays"),
            after.selectExpr("idg", "true AS stays"),
        ]
    )
    deleted_parents = (
        parents.groupBy("idg")
        .agg(*aliased_columns(stays="bool_or(stays)"))
        .filter("NOT stays")
    )
    return delete_ids(classes, deleted_parents.select("idg"))


def _find_repeated_keys(mutations: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        mutations.groupBy(*key)
        .agg(*aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )
