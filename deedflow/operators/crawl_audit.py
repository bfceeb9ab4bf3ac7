"""Audit a crawl from its recorded responses: missing tiles, request cost and duplicate deliveries."""

from pyspark.sql import DataFrame

from deedflow.functions import json, replies, rings
from deedflow.functions.sql import (
    with_columns_once,
    first_matching_label,
    aliased_columns,
)
from deedflow.operators.search import TILE_KEY
from deedflow.operators.unnest import list_dispositions
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import join_skewed


def find_missing_tiles(responses: DataFrame) -> DataFrame:
    """Return the required tiles that were neither fetched successfully nor rejected as too large.

    A tile is required if all its ancestors were rejected as too large and never fetched successfully.
    ``region_share`` is the fraction of the region it represents, and ``last_status`` is its latest response status.
    """
    # Also emit each response's root tile and, if it was oversized, its two children, as these may have no response.
    candidate_paths_expr = f"""concat(array(tile_path, ''),
        if({replies.IS_OVERSIZE}, array(concat(tile_path, '0'), concat(tile_path, '1')), array()))"""
    candidate_tiles = responses.filter(replies.is_tile_path("tile_path")).selectExpr(
        "region_id",
        f"{replies.IS_SUCCESS} AS succeeded",
        f"{replies.IS_OVERSIZE} AS oversize",
        "struct(fetched_at, response_id, status) AS reply",
        f"posexplode({candidate_paths_expr}) AS (mention, tile_path)",
    )
    unfetched_tiles = checkpoint(
        candidate_tiles.groupBy(*TILE_KEY)
        .agg(
            *aliased_columns(
                replies="count_if(mention = 0)",
                served="bool_or(mention = 0 AND succeeded)",
                refused="bool_or(mention = 0 AND oversize)",
                last_status="max(if(mention = 0, reply, NULL)).status",
            )
        )
        .filter("NOT served")
    )
    oversized_tiles = unfetched_tiles.filter("refused").selectExpr(
        "region_id", "tile_path AS above", "refused"
    )
    candidate_lineage = unfetched_tiles.filter("NOT refused").selectExpr(
        *TILE_KEY,
        "replies",
        "last_status",
        f"explode({replies.tile_lineage('tile_path')}) AS above",
    )
    return (
        join_skewed(candidate_lineage, oversized_tiles, ["region_id", "above"], "left")
        .groupBy(*TILE_KEY, "replies", "last_status")
        .agg(*aliased_columns(refused_above="count(refused)"))
        .filter("refused_above = length(tile_path)")
        .selectExpr(
            *TILE_KEY,
            "replies",
            "last_status",
            "pow(0.5d, length(tile_path)) AS region_share",
        )
    )


def add_tile_geometry(tiles: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each tile's ``geojson`` and ``area`` by bisecting its region along its path, ready for ``fetch_tiles``.

    A root tile keeps the region's geometry. Both columns are null if the region is unknown or cannot be bisected to
    that depth. ``area`` is the outer ring's area in square degrees, and is also null for anything but a 2D Polygon.
    """
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast every geometry
    # just to look up a few tiles.
    joined = join_skewed(
        tiles,
        regions.select("region_id", "geojson").hint("merge"),
        ["region_id"],
        "left",
    )
    outer_ring_expr = f"get({rings.polygon_rings('geometry')}, 0)"
    tile_ring_expr = f"""aggregate(regexp_extract_all(tile_path, '[01]', 0), {outer_ring_expr},
        (piece, side) -> {rings.bisect_ring("piece")}.halves[int(side)])"""
    return with_columns_once(
        json.parse_json_column(joined, "geojson", "geometry"), ring=tile_ring_expr
    ).selectExpr(
        *tiles.columns,
        f"CASE WHEN tile_path = '' THEN geojson WHEN ring IS NOT NULL THEN {rings.to_geojson('ring')} END AS geojson",
        f"if({rings.is_2d('ring')}, {rings.ring_area('ring')}, NULL) AS area",
    )


def summarize_cost_by_file(responses: DataFrame) -> DataFrame:
    """Summarize request counts and outcomes per boundary file, for quota planning.

    ``served_share`` is the fraction of requests that returned data. Files with a low value benefit from pre-tiling.
    """
    grouped = responses.groupBy(
        *aliased_columns(source_file="regexp_replace(region_id, '_[0-9]+$', '')")
    )
    return grouped.agg(
        *aliased_columns(
            regions="count(DISTINCT region_id)",
            requests="count(*)",
            served=f"count_if({replies.IS_SUCCESS})",
            oversize=f"count_if({replies.IS_OVERSIZE})",
            throttled=f"count_if({replies.IS_THROTTLED})",
            deepest_tile="max(length(tile_path))",
            served_share=f"count_if({replies.IS_SUCCESS}) / count(*)",
        )
    )


def find_duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Return the sales found in multiple responses, with the broadest ``cause`` and whether the total price differed.

    The cause is ``several_regions``, ``several_tiles`` (within one region) or ``repeated_request``.
    """
    # Sum as decimals so that the total does not depend on the order of the dispositions.
    total_price_expr = "sum(try_cast(valeurfonc AS decimal(24, 3)))"
    deliveries = (
        list_dispositions(responses)
        .filter("idmutation IS NOT NULL")
        .groupBy("response_id", "idmutation")
        .agg(*aliased_columns(price=total_price_expr))
        .join(responses.select("response_id", *TILE_KEY), "response_id")
    )
    cause = first_matching_label(
        {
            "several_regions": "min(region_id) != max(region_id)",
            "several_tiles": "min(tile_path) != max(tile_path)",
        },
        otherwise="repeated_request",
    )
    sales = deliveries.groupBy("idmutation").agg(
        *aliased_columns(
            replies="count(*)",
            cause=cause,
            price_changed="coalesce(min(price) != max(price), false)",
        )
    )
    return sales.filter("replies > 1")
