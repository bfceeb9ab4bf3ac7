"""Detect schema drift by profiling the keys and JSON types that the search service returns."""

from pyspark.sql import DataFrame

from deedflow.functions import json, replies
from deedflow.functions.sql import array, aliased_columns, named_struct, text

_JSON_OBJECT_TYPE = "map<string, variant>"

# The path of nested arrays from a sale's properties to the objects at each level.
_LEVEL_PATHS = {
    "sale": (),
    "disposition": ("dispositions",),
    "parcel": ("dispositions", "parcelles"),
    "address": ("dispositions", "parcelles", "adresses"),
    "class": ("dispositions", "parcelles", "dcnt"),
}


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Return one row per level, key and JSON type in the successful responses, including unknown keys.

    ``occurrences`` counts the matching objects and ``replies`` counts the responses that contain any.
    ``first_seen`` is the earliest fetch time among them, which shows when the service changed.
    """
    levels_expr = array(
        named_struct(level=text(level), objects=_build_objects_expr(path))
        for level, path in _LEVEL_PATHS.items()
    )
    response_cols = ("response_id", "fetched_at")
    fields = (
        json.parse_json_column(responses.filter(replies.IS_SUCCESS), "body", "reply")
        .selectExpr(*response_cols, f"inline({levels_expr})")
        .selectExpr(*response_cols, "level", "explode(objects) AS members")
        .selectExpr(*response_cols, "level", "explode(members) AS (member, value)")
        .selectExpr(
            *response_cols, "level", "member", f"{json.type_name('value')} AS json_type"
        )
    )
    return fields.groupBy("level", "member", "json_type").agg(
        *aliased_columns(
            occurrences="count(*)",
            replies="count(DISTINCT response_id)",
            first_seen="min(fetched_at)",
        )
    )


def _build_objects_expr(path: tuple[str, ...]) -> str:
    """Build a SQL expression that flattens a response's objects at ``path`` into one array of maps."""
    schema = _JSON_OBJECT_TYPE
    for name in reversed(path):
        schema = f"struct<{name}: array<{schema}>>"
    objects_expr = (
        json.get_field("reply", ".features", f"array<struct<properties: {schema}>>")
        + ".properties"
    )
    for name in path:
        objects_expr = f"flatten(array_compact({objects_expr}.{name}))"
    return objects_expr
