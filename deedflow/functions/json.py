"""Strict JSON parsing with Spark's variant type: exactly one value per string and no type coercion.

A document is parsed once and cast to a nested schema in a single step. An array or struct in that schema
is null unless the JSON has an array or object at that position. Declare string fields as ``binary``, the only
type that accepts JSON strings alone, and other scalars as ``variant``; read them with the accessors below.
"""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, with_columns_once

_END_SENTINEL = "deedflow:end-of-text"
_ROOT_PATH = "$[0]"
# A variant is limited to 128 MiB; JSON text smaller than this threshold cannot reach that limit.
_SAFE_VARIANT_BYTES = 16 << 20


def parse_json_column(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is exactly one JSON value.

    Spark's parser stops after the first value, so the input is wrapped in an array and the second element
    is checked against a sentinel. For duplicate keys the last value is used, which requires setting a
    session config.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_df = with_columns_once(
        df,
        **{
            output_col: f"""try_parse_json(concat('[', {json_col}, ',"{_END_SENTINEL}"]'))"""
        },
    )
    is_fully_parsed = (
        f"try_variant_get({output_col}, '$[1]', 'string') = '{_END_SENTINEL}'"
    )
    return with_columns(
        wrapped_df, **{output_col: f"if({is_fully_parsed}, {output_col}, NULL)"}
    )


def is_too_large(json_col: str, document: str) -> str:
    """Check whether ``document`` is null only because the single value in ``json_col`` is too large for a variant."""
    is_single_value = f"json_array_length(concat('[', {json_col}, ']')) = 1"
    return f"coalesce({document} IS NULL AND octet_length({json_col}) > {_SAFE_VARIANT_BYTES} AND {is_single_value}, false)"


def get_field(document: str, path: str, data_type: str) -> str:
    """Extract the value at ``path`` (such as ``.features``; empty for the root) and cast it to ``data_type``."""
    return f"try_variant_get({document}, '{_ROOT_PATH}{path}', '{data_type}')"


def has_value(document: str, path_col: str) -> str:
    """Check whether a value other than JSON null exists at a path computed per row."""
    return f"(try_variant_get({document}, concat('{_ROOT_PATH}', {path_col}), 'string') IS NOT NULL)"


def binary_to_string(value: str) -> str:
    """Cast a ``binary`` field to a string."""
    return f"string({value})"


def boolean(value: str) -> str:
    """Read a ``variant`` field as a boolean; null unless it is a JSON boolean."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def number(value: str) -> str:
    """Read a ``variant`` field as a double; null unless it is a JSON number."""
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"


def unsigned(value: str) -> str:
    """Read a ``variant`` field as a bigint; null unless it is from 0 to 2^63-1 with no fraction or exponent."""
    integer = f"try_cast({value} AS bigint)"
    return (
        f"if(schema_of_variant({value}) = 'BIGINT' AND {integer} >= 0, {integer}, NULL)"
    )


def type_name(value: str) -> str:
    """Return the JSON type of a ``variant`` without inferring the schema of nested values."""
    return f"""CASE
        WHEN try_cast({value} AS binary) IS NOT NULL THEN 'string'
        WHEN is_variant_null({value}) THEN 'null'
        WHEN try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL THEN 'array'
        WHEN try_variant_get({value}, '$', 'struct<>') IS NOT NULL THEN 'object'
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'number' END"""
