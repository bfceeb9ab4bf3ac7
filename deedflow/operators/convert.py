"""Checked casts from arbitrary source types to a target schema, recording every value that changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StructType,
)

from deedflow.functions.sql import aliased_columns, text
from deedflow.functions.values import to_cents


def convert_to_schema(
    df: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast to ``schema``, pass through the ``keep`` columns, and add the ``conversion`` and ``stored`` audit columns.

    ``conversion`` is ``out_of_range`` if a value cannot be represented in its target type (the value becomes null),
    ``rounded`` if an amount does not round-trip, and ``exact`` otherwise. Values never overflow or get truncated.
    ``stored`` maps each changed column to its original value as a string. Missing columns are filled with null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {}
    failure_conditions = []
    change_conditions = {}
    for field in StructType.fromDDL(schema):
        name, source_type = field.name, source_types.get(field.name)
        if source_type is None or source_type == field.dataType:
            cast_exprs[name] = (
                f"cast({'NULL' if source_type is None else name} AS {field.dataType.simpleString()})"
            )
            continue
        cast_exprs[name], is_lossless = _cast_and_check(
            name, source_type, field.dataType
        )
        failure_conditions.append(f"{name} IS NOT NULL AND {cast_exprs[name]} IS NULL")
        change_conditions[name] = (
            f"{name} IS NOT NULL AND NOT coalesce({is_lossless}, false)"
        )

    any_failed, any_changed = (
        " OR ".join(conditions) or "false"
        for conditions in (failure_conditions, change_conditions.values())
    )
    original_values = (
        f"if({condition}, map({text(name)}, string({name})), map())"
        for name, condition in change_conditions.items()
    )
    audit_columns = aliased_columns(
        conversion=f"CASE WHEN {any_failed} THEN 'out_of_range' WHEN {any_changed} THEN 'rounded' ELSE 'exact' END",
        stored=f"cast(if({any_changed}, map_concat({', '.join(original_values)}), NULL) AS map<string, string>)",
    )
    return df.select(*aliased_columns(**cast_exprs), *keep, *audit_columns)


def fail_on_lossy_conversion(
    converted_df: DataFrame, origin: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the same rows, raising an error naming ``origin`` on evaluation if any of ``columns`` (default: all) changed."""
    changed_columns = "map_keys(stored)"
    if columns is not None:
        changed_columns = f"array_intersect({changed_columns}, array({', '.join(map(text, columns))}))"
    first_changed = f"get({changed_columns}, 0)"
    error_reason = f"""CASE
        WHEN try_cast(stored[{first_changed}] AS decimal(38, 0)) BETWEEN {2**63} AND {2**64 - 1} THEN 'exceeds 2^63-1'
        WHEN conversion = 'rounded' THEN 'would be rounded' ELSE 'does not fit its column' END"""
    error_message = f"concat_ws(' ', {first_changed}, stored[{first_changed}], 'in', {origin}, {error_reason})"
    return converted_df.filter(
        f"CASE WHEN {first_changed} IS NULL THEN true ELSE raise_error({error_message}) END"
    )


def _cast_and_check(
    column: str, source_type: DataType, target_type: DataType
) -> tuple[str, str]:
    """Return SQL expressions that cast the column and check whether the cast is lossless."""
    if not (
        isinstance(source_type, NumericType) and isinstance(target_type, NumericType)
    ):
        # Cast via string to reject values that a direct cast would silently corrupt, such as 7 as a boolean.
        cast_expr = f"try_cast(string({column}) AS {target_type.simpleString()})"
        return cast_expr, f"{cast_expr} IS NOT NULL"
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if (
        isinstance(source_type, DoubleType | FloatType)
        and isinstance(target_type, DecimalType)
        and target_type.scale == 2
    ):
        cast_expr = to_cents(f"double({column})", target_type.precision)
    is_lossless = f"try_cast({cast_expr} AS {source_type.simpleString()}) = {column}"
    if isinstance(target_type, FractionalType):
        return cast_expr, is_lossless
    if isinstance(source_type, DoubleType | FloatType):
        # Spark casts 2^63 to 2^63 - 1, which rounds back to 2^63 as a double and would pass the round-trip check.
        is_lossless += f" AND {column} < {2**63}d"
    return f"if({is_lossless}, {cast_expr}, NULL)", is_lossless
