"""Search regions through a transport, retrying throttled requests and bisecting oversized tiles."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from math import ceil
from time import sleep

from pyspark.sql import DataFrame

from deedflow.functions import json, replies, rings
from deedflow.functions.sql import (
    with_columns,
    double,
    first_matching_label,
    named_struct,
    text,
)
from deedflow.scaling.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_with_metrics,
)
from deedflow.scaling.joins import union_all
from deedflow.sources.transport import Transport

RETRY_DELAY_SECONDS = 60.0

TILE_KEY = ("region_id", "tile_path")

# Target partition size, so that the small final batches of a crawl do not run as many near-empty tasks.
_TILES_PER_TASK = 1000


@dataclass(frozen=True)
class SearchFilters:
    """Filters applied to every search: a price of at most ``max_price`` and a date earlier than ``before``."""

    max_price: float = 1e17
    before: date = date(2025, 8, 15)

    def parameters(self) -> dict[str, str]:
        """Return the filters as the service's request parameters. Polygons are searched without a buffer."""
        return {
            "valeurfonc[lte]": format(Decimal(str(self.max_price)), "f"),
            "datemut[lt]": self.before.isoformat(),
            "buffer": "0",
        }


DEFAULT_FILTERS = SearchFilters()


def filter_sales(
    rows: DataFrame,
    filters: SearchFilters = DEFAULT_FILTERS,
    price: str = "valeur_fonciere",
) -> DataFrame:
    """Return the rows that match the search filters, using each row's own price. NaN and null are excluded."""
    return rows.filter(
        f"{price} <= {double(filters.max_price)} AND datemut < DATE '{filters.before}'"
    )


def classify(responses: DataFrame) -> DataFrame:
    """Classify each response as ``ok``, ``retry``, ``split`` (with its ``reported_area``) or ``drop``."""
    return responses.selectExpr(
        "response_id",
        f"{replies.ACTION} AS action",
        f"{replies.REPORTED_AREA} AS reported_area",
    )


def request_body(geojson: str) -> str:
    """Build a SQL expression for the search request body, given a GeoJSON geometry as text."""
    return f"""concat('{{"geojson":', {geojson}, '}}')"""


def fetch_tiles(
    tiles: DataFrame,
    transport: Transport,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Request each tile ``(region_id, tile_path, geojson)``, retrying throttled requests once after a delay.

    Returns every tile with the response metadata of its last ``attempt``. The result is checkpointed, so
    evaluating it does not resend requests.
    """
    results = _send_requests(
        with_columns(tiles, attempt="1"), transport, filters, retry_delay
    )
    first_attempt, throttled_count = checkpoint_and_count(results, "action = 'retry'")
    if not throttled_count:
        return first_attempt
    if not transport.retries_itself:
        sleep(retry_delay)
    retry_tiles = first_attempt.filter("action = 'retry'").selectExpr(
        *tiles.columns, "2 AS attempt"
    )
    return first_attempt.filter("action != 'retry'").unionByName(
        checkpoint(_send_requests(retry_tiles, transport, filters, retry_delay))
    )


def crawl(
    regions: DataFrame,
    transport: Transport,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Search each region ``(region_id, geojson)``, bisecting tiles that the service rejects as too large.

    Returns one row per requested tile, with outcome ``accepted``, ``split``, ``unsplittable`` or ``dropped``. If the
    input also has a ``tile_path`` column, the crawl starts from those tiles rather than from whole regions.

    All regions are crawled together, breadth-first. Each batch holds the child tiles and retries from the previous
    one, and is checkpointed before the next starts. The number of Spark jobs therefore scales with the maximum split
    depth rather than the number of regions, and one region's tiles can be spread across tasks.
    """
    tile_path_expr = (
        "tile_path" if "tile_path" in regions.columns else "'' AS tile_path"
    )
    pending = regions.selectExpr(
        "region_id",
        tile_path_expr,
        "1 AS attempt",
        "geojson",
        "int(NULL) AS ring_points",
    )
    batches = []
    while True:
        batch, follow_up_counts = checkpoint_with_metrics(
            _split_oversized_tiles(
                _send_requests(pending, transport, filters, retry_delay)
            ),
            retries="count_if(action = 'retry')",
            halves="2 * count(halves)",
        )
        batches.append(batch)
        if not any(follow_up_counts.values()):
            break
        if follow_up_counts["retries"] and not transport.retries_itself:
            sleep(retry_delay)
        pending = _build_follow_up_requests(batch).coalesce(
            ceil(sum(follow_up_counts.values()) / _TILES_PER_TASK)
        )

    outcome = first_matching_label(
        {
            "accepted": "action = 'ok'",
            "split": "halves IS NOT NULL",
            "unsplittable": "action = 'split'",
        },
        otherwise="dropped",
    )
    final_attempts = union_all(batches).filter("action != 'retry'")
    return final_attempts.selectExpr(
        *TILE_KEY,
        f"{outcome} AS outcome",
        "attempt AS attempts",
        "response_id",
        "ring_points",
    )


def _send_requests(
    tiles: DataFrame, transport: Transport, filters: SearchFilters, retry_delay: float
) -> DataFrame:
    map_args = ", ".join(
        text(part) for pair in filters.parameters().items() for part in pair
    )
    request_cols = {
        "request_body": request_body("geojson"),
        "filters": f"map({map_args})",
    }
    request_cols["retry_delay"] = double(retry_delay)
    return transport.send(with_columns(tiles, **request_cols)).drop(*request_cols)


def _build_follow_up_requests(batch: DataFrame) -> DataFrame:
    """Build the next batch of requests: retries of throttled tiles and the children of oversized ones."""
    retry_request = named_struct(
        tile_path="tile_path", attempt="2", geojson="geojson", ring_points="ring_points"
    )
    child_request = named_struct(
        tile_path="concat(tile_path, side)",
        attempt="1",
        geojson=rings.to_geojson("half"),
        ring_points="size(half)",
    )
    return batch.selectExpr(
        "region_id",
        f"inline(if(action = 'retry', array({retry_request}), transform(halves, (half, side) -> {child_request})))",
    )


def _split_oversized_tiles(results: DataFrame) -> DataFrame:
    """Add the ``halves`` of oversized tiles, and keep ``geojson`` only for tiles that will be retried."""
    parsed = json.parse_json_column(
        results, "if(action = 'split', geojson, NULL)", "geometry"
    )
    return with_columns(
        parsed, ring=f"get({rings.polygon_rings('geometry')}, 0)"
    ).selectExpr(
        *TILE_KEY,
        "attempt",
        "ring_points",
        "response_id",
        "action",
        "if(action = 'retry', geojson, NULL) AS geojson",
        f"{rings.bisect_ring('ring')}.halves AS halves",
    )
