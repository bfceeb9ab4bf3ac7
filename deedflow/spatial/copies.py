"""Deduplicate polygons that many users request, so each is processed once and the result is joined back."""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.joins import join_skewed


def deduplicate_areas(areas: DataFrame) -> DataFrame:
    """Keep the smallest ``area_id`` for each distinct ``geojson`` string, and repartition across all cores."""
    unique_areas = (
        areas.filter("geojson IS NOT NULL")
        .groupBy("geojson")
        .agg(*aliased_columns(area_id="min(area_id)"))
    )
    return unique_areas.repartition(
        areas.sparkSession.sparkContext.defaultParallelism, "area_id"
    )


def expand_to_duplicates(
    df: DataFrame, areas: DataFrame, id_col: str = "area_id"
) -> DataFrame:
    """Repeat each row, keyed by a canonical area id in ``id_col``, for every area with the same ``geojson``."""
    hashes = areas.filter("geojson IS NOT NULL").selectExpr(
        "area_id AS _copy", "unhex(sha2(geojson, 256)) AS _print"
    )
    canonical_ids = hashes.groupBy("_print").agg(
        *aliased_columns(**{id_col: "min(_copy)"})
    )
    id_mapping = join_skewed(hashes, canonical_ids, ["_print"]).drop("_print")
    return with_columns(
        join_skewed(df, id_mapping, [id_col]), **{id_col: "_copy"}
    ).drop("_copy")
