"""Cast staged rows to the curated schema and validate them against the curated tables' constraints."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, first_matching_label, aliased_columns
from deedflow.functions.values import to_cents
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import PRICE_DIGITS, REQUIRED_COLUMNS, SURFACE_DIGITS, Tables

IdType = Literal["bigint", "int"]

SHARD_KEY = ("folder", "shard")
STAGED_ROW_KEY = (*SHARD_KEY, "idg")

ROUNDED_PRICE = to_cents("valeur_fonciere", PRICE_DIGITS)
ROUNDED_SURFACE = to_cents("surface", SURFACE_DIGITS)

_CONVERTED_COLUMNS = ("idg", "idmutation", "valeur_fonciere", "surface")


def conform_types(staged: Tables, id_type: IdType = "bigint") -> Tables:
    """Round amounts to cents and cast identifiers to ``id_type``. Out-of-range values become null."""
    idg, idmutation = (
        f"try_cast({name} AS {id_type})" for name in ("idg", "idmutation")
    )
    return Tables(
        with_columns(
            staged.mutations,
            idg=idg,
            idmutation=idmutation,
            valeur_fonciere=ROUNDED_PRICE,
        ),
        with_columns(staged.classes, idg=idg, surface=ROUNDED_SURFACE),
    )


def restore_types(transformed: Tables, reference: Tables) -> Tables:
    """Cast each column back to its type in ``reference``, flagging a row as ``mistyped`` if any cast fails."""

    def restore_table_types(df: DataFrame, reference_df: DataFrame) -> DataFrame:
        source_types = dict(df.dtypes)
        # Cast via string to reject values that a direct cast would silently corrupt, such as 1.5 as an identifier.
        casts = {
            name: f"try_cast(string({name}) AS {dtype})"
            for name, dtype in reference_df.dtypes
            if source_types[name] != dtype
        }
        failure_conditions = [
            f"{name} IS NOT NULL AND {cast} IS NULL" for name, cast in casts.items()
        ]
        return with_columns(
            df, mistyped=" OR ".join(failure_conditions) or "false", **casts
        )

    return Tables(*map(restore_table_types, transformed, reference))


def drop_unpaired_classes(staged: Tables, shards: DataFrame) -> Tables:
    """Drop the classes rows whose ``(folder, shard)`` is not among the mutations' ``shards``."""
    return Tables(
        staged.mutations, join_skewed(staged.classes, shards, SHARD_KEY, "left_semi")
    )


def find_unpaired_shards(shards: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ``(folder, shard)`` pairs whose classes file is missing from the stage's file listing."""
    expected_files = with_columns(
        shards, file_path="concat(folder, '/classes_', shard, '.parquet')"
    )
    return expected_files.join(listing, "file_path", "left_anti").drop("file_path")


def find_load_violations(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per load with its most severe ``violation``, or null if the load can be exported.

    ``by`` lists the columns that identify a load; keys only need to be unique within a load. The violations are
    ``out_of_range`` (an identifier or amount is null, as after a failed cast in ``conform_types``, or the row
    is flagged ``mistyped``), ``missing_value`` (another required column is null), ``duplicate_idg`` and
    ``orphan_class``. A single aggregation by id checks both the primary and the foreign key, avoiding a join.
    """

    def any_null(table_name: str, converted: bool) -> str:
        return " OR ".join(
            f"{name} IS NULL"
            for name in REQUIRED_COLUMNS[table_name]
            if (name in _CONVERTED_COLUMNS) == converted
        )

    def select_flags(table_name: str, df: DataFrame) -> DataFrame:
        is_out_of_range = any_null(table_name, True) + (
            " OR mistyped" if "mistyped" in df.columns else ""
        )
        flag_columns = aliased_columns(
            is_parent=str(table_name == "mutations"),
            unfit=is_out_of_range,
            blank=any_null(table_name, False),
        )
        return df.select(*by, "idg", *flag_columns)

    row_flags = union_all(
        select_flags(table_name, df) for table_name, df in tables._asdict().items()
    )
    flags_by_id = row_flags.groupBy(*by, "idg").agg(
        *aliased_columns(
            parents="count_if(is_parent)",
            unfit="bool_or(unfit)",
            blank="bool_or(blank)",
        )
    )
    violations = {
        "out_of_range": "bool_or(unfit)",
        "missing_value": "bool_or(blank)",
        "duplicate_idg": "max(parents) > 1",
        "orphan_class": "min(parents) = 0",
    }
    return flags_by_id.groupBy(*by).agg(
        *aliased_columns(violation=first_matching_label(violations))
    )


def flag_row_violations(staged: Tables) -> Tables:
    """Add a rejection ``reason`` to every staged row, or null if the row can be curated.

    The reasons are ``out_of_range``, ``duplicate_idg`` (every mutations row whose id is duplicated in any
    shard) and ``no_parent`` (a classes row with no valid parent row in its own shard). Staged values are
    left unchanged, so rejected rows can be inspected and repaired.
    """
    duplicate_ids = materialize_lookup(
        staged.mutations.groupBy("idg")
        .agg(*aliased_columns(uses="count(*)"))
        .filter("uses > 1")
    )
    mutations = with_columns(
        join_skewed(staged.mutations, duplicate_ids, ["idg"], "left"),
        reason=first_matching_label(
            {"out_of_range": f"{ROUNDED_PRICE} IS NULL", "duplicate_idg": "uses > 1"}
        ),
    )
    parent_keys = mutations.filter("reason IS NULL").selectExpr(
        *STAGED_ROW_KEY, "true AS has_parent"
    )
    classes = with_columns(
        join_skewed(staged.classes, parent_keys, STAGED_ROW_KEY, "left"),
        reason=first_matching_label(
            {
                "out_of_range": f"{ROUNDED_SURFACE} IS NULL",
                "no_parent": "has_parent IS NULL",
            }
        ),
    )
    return Tables(mutations.drop("uses"), classes.drop("has_parent"))
