"""Tests for computing the geometry of tiles missing from a crawl."""

import json

from deedflow.operators.crawl_audit import add_tile_geometry
from tests.samples import make_polygon, make_rectangle
from tests.support import assert_same_rows, get_final_plan, make_df


def test_adds_tile_geometry_without_broadcasting_regions(spark):
    geojson = json.dumps(make_polygon(make_rectangle(0, 0, 4, 2)))
    regions = make_df(
        spark,
        [(region_id, geojson) for region_id in "abc"],
        "region_id string, geojson string",
    )
    missing_tiles = make_df(
        spark,
        [("a", ""), ("b", "01"), ("unknown", "")],
        "region_id string, tile_path string",
    )
    result_df = add_tile_geometry(missing_tiles, regions)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_same_rows(
        result_df.select("region_id", "area"),
        [("a", 8.0), ("b", 2.0), ("unknown", None)],
    )
