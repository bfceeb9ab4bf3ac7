"""Parse boundary files ``(file_name, content)`` into search regions."""

from pyspark.sql import DataFrame

from deedflow.functions import json
from deedflow.functions.sql import with_columns, first_matching_label
from deedflow.functions.values import region_key

_IN_SUBFOLDER = "contains(file_name, '/')"
# Null unless a feature's geometry is a JSON object.
_GEOMETRY_HEAD = "try_variant_get(feature.geometry, '$', 'struct<type: binary>')"


def read_regions(files: DataFrame) -> DataFrame:
    """Return one region per object in each file's ``features``, skipping invalid files and subfolders.

    ``feature_pos`` is the 0-based index among a file's objects. ``geojson`` is the geometry as a JSON string, or null.
    """
    return extract_regions(parse_files(files))


def validate_boundary_files(files: DataFrame) -> DataFrame:
    """Return one ``verdict`` per file, with counts of the features that cannot be searched or bisected."""
    return summarize_file_errors(parse_files(files))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into ``(file_name, verdict, features)``, the shared input of region extraction and validation."""
    parsed_files = with_columns(
        json.parse_json_column(
            files, f"if({_IN_SUBFOLDER}, NULL, content)", "document"
        ),
        features=json.get_field(
            "document", ".features", "array<struct<geometry: variant>>"
        ),
    )
    verdict_expr = first_matching_label(
        {
            "subfolder": _IN_SUBFOLDER,
            "too_large": json.is_too_large("content", "document"),
            "invalid_json": "document IS NULL",
            "not_object": f"{json.get_field('document', '', 'struct<>')} IS NULL",
            "no_features": "features IS NULL",
        },
        otherwise="ok",
    )
    return parsed_files.selectExpr(
        "file_name", f"{verdict_expr} AS verdict", "features"
    )


def extract_regions(parsed_files: DataFrame) -> DataFrame:
    """Extract the regions from already parsed files. See ``read_regions``."""
    regions = parsed_files.selectExpr(
        "file_name", "posexplode(array_compact(features)) AS (feature_pos, feature)"
    )
    return with_columns(regions, head=_GEOMETRY_HEAD).selectExpr(
        f"{region_key('file_name', 'feature_pos')} AS region_id",
        "file_name AS source_file",
        "feature_pos",
        "head IS NOT NULL AS has_geometry",
        f"{json.binary_to_string('head.type')} AS geometry_type",
        "if(head IS NOT NULL, to_json(feature.geometry), NULL) AS geojson",
    )


def summarize_file_errors(parsed_files: DataFrame) -> DataFrame:
    """Summarize the errors in already parsed files. See ``validate_boundary_files``."""
    count_conditions = {
        "regions": "feature IS NOT NULL",
        "non_objects": "feature IS NULL",
        "without_geometry": f"feature IS NOT NULL AND {_GEOMETRY_HEAD} IS NULL",
        "not_polygon": f"{_GEOMETRY_HEAD} IS NOT NULL AND NOT string({_GEOMETRY_HEAD}.type) <=> 'Polygon'",
    }
    count_exprs = [
        f"bigint(coalesce(array_size(filter(features, feature -> {condition})), 0)) AS {name}"
        for name, condition in count_conditions.items()
    ]
    return parsed_files.selectExpr("file_name", "verdict", *count_exprs)
