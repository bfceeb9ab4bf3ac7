"""Exact k-nearest-neighbour search for earlier sales of the same property type, with linear cost in dense areas.

Joining every sale to all others within the search radius is quadratic in a town centre. Three optimisations
avoid that without changing the result:

* Sales with the same type, location and day (a *site*) share their comparables, so each site is searched once.
* Distance ties are broken by id, so only the lowest ids at a location can ever be selected.
* A site that provably has enough comparables nearby searches a smaller radius, on a finer grid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedflow.functions.sql import array, with_columns, double, aliased_columns
from deedflow.functions.values import NOMINAL_PRICE, is_finite
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import broadcast_if_small, checkpoint_with_size, join_skewed
from deedflow.spatial import grid

_LOCATION_KEY = ("typologie", "x", "y")
_SITE_KEY = (*_LOCATION_KEY, "day")

# Number of times the radius is halved at each search level (the ``rung`` column). The last is below a micrometre.
_REFINEMENT_LEVELS = (0, 1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 20, 24, 28, 32)

# At this ratio of cell width to radius, a cell's diagonal is shorter than the radius.
_CELL_TO_RADIUS_RATIO = "0.7d"

_SPAN_DAYS = 27


@dataclass(frozen=True)
class Neighbourhood:
    """Search parameters: the ``count`` nearest sales within ``radius`` degrees, dated 1 to ``max_age`` days earlier.

    ``crowd`` only affects performance: cells with more sales than this in one period get smaller search radii.
    """

    count: int = 5
    radius: float = 0.01
    max_age: int = 730
    crowd: int = 64

    def radius_on(self, level: str) -> str:
        """Return the SQL expression for the search radius at a level."""
        return f"{array(double(self.radius / 2**exponent) for exponent in _REFINEMENT_LEVELS)}[{level}]"

    def square(self, level: str) -> dict[str, str]:
        """Return SQL expressions for a point's grid cell, sized so any two points in it are within the level's radius."""
        width = f"{_CELL_TO_RADIUS_RATIO} * {self.radius_on(level)}"
        return {
            "square_x": grid.cell_index("x", width),
            "square_y": grid.cell_index("y", width),
        }


DEFAULT_NEIGHBOURHOOD = Neighbourhood()


def find_nearest_comparables(
    points: DataFrame, config: Neighbourhood = DEFAULT_NEIGHBOURHOOD
) -> DataFrame:
    """Return comparables, ranked by ``nearness``, for each sale with a location, date, type and above-nominal price."""
    sales = points.filter(
        f"{is_finite('x', 'y')} AND datemut IS NOT NULL AND typologie IS NOT NULL AND valeurfonc > {NOMINAL_PRICE}"
    ).selectExpr(
        "idmutation", "valeurfonc", *_LOCATION_KEY, "unix_date(datemut) AS day"
    )

    location_cols = ", ".join(_LOCATION_KEY)
    eligible = with_columns(
        sales,
        day_rank=f"row_number() OVER (PARTITION BY {location_cols}, day ORDER BY idmutation)",
    )
    eligible = with_columns(
        eligible.filter(f"day_rank <= {config.count}"),
        span=f"day - pmod(day, {_SPAN_DAYS})",
    )
    eligible = checkpoint(
        with_columns(
            eligible,
            leads_span=f"row_number() OVER (PARTITION BY {location_cols}, span ORDER BY idmutation) <= {config.count}",
        )
    )
    sites, candidates = _choose_search_levels(eligible, config)

    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_SITE_KEY)} ORDER BY squared, comparable_id)"
    nearest = with_columns(
        _pairs(sites, candidates, config), nearness=rank_expr
    ).filter(f"nearness <= {config.count}")
    return join_skewed(sales, nearest, _SITE_KEY).selectExpr(
        "idmutation",
        "nearness",
        "comparable_id",
        "comparable_price",
        "sqrt(squared) AS distance",
    )


def _choose_search_levels(
    eligible: DataFrame, config: Neighbourhood
) -> tuple[DataFrame, DataFrame]:
    """Return the sites with their search level (``rung``), and the eligible sales repeated per level searched nearby."""
    cell_key = ["typologie", "square_x", "square_y"]
    gridded_sales = with_columns(eligible, **config.square("0"))
    dense_cells, size_bytes = checkpoint_with_size(
        with_columns(gridded_sales, period=grid.cell_index("day", str(config.max_age)))
        .groupBy(*cell_key, "period")
        .count()
        .filter(f"count > {config.crowd}")
        .select(*cell_key)
    )
    if not size_bytes:
        candidates = with_columns(eligible, rung="0")
        return candidates.filter("day_rank = 1"), candidates

    dense_cells = broadcast_if_small(dense_cells, size_bytes)
    dense_sites = checkpoint(
        _find_finest_safe_levels(
            join_skewed(gridded_sales, dense_cells, cell_key, "left_semi"), config
        )
    )
    sparse_sites = join_skewed(
        gridded_sales.filter("day_rank = 1"), dense_cells, cell_key, "left_anti"
    ).selectExpr(*_SITE_KEY, "0 AS rung")

    # Above level 0 the radius is less than one level-0 cell wide, so a search stays within a 3x3 block of those cells.
    levels_by_cell = (
        with_columns(dense_sites.filter("rung > 0"), **config.square("0"))
        .selectExpr(
            "typologie",
            "rung",
            "square_y",
            "explode(sequence(square_x - 1, square_x + 1)) AS square_x",
        )
        .selectExpr(
            "typologie",
            "rung",
            "square_x",
            "explode(sequence(square_y - 1, square_y + 1)) AS square_y",
        )
        .groupBy(*cell_key)
        .agg(*aliased_columns(rungs="collect_set(rung)"))
    )
    candidates = join_skewed(
        gridded_sales, levels_by_cell, cell_key, "left"
    ).selectExpr(
        *eligible.columns, "explode(concat(array(0), coalesce(rungs, array()))) AS rung"
    )
    return dense_sites.unionByName(sparse_sites), candidates


def _find_finest_safe_levels(
    dense_sales: DataFrame, config: Neighbourhood
) -> DataFrame:
    """Return each site with the finest level at which its own cell is known to contain enough comparables.

    Dates are bucketed into half-periods. A sale outside the earliest k of its cell and half-period already has enough
    earlier sales, and that top-k filter runs before the shuffle. Only the earliest few need an explicit count.
    """
    num_levels = len(_REFINEMENT_LEVELS)
    sales_by_level = with_columns(
        dense_sales.selectExpr(
            *_SITE_KEY, f"explode(sequence(1, {num_levels - 1})) AS rung"
        ),
        **config.square("rung"),
        half_period=grid.cell_index("day", str(max(config.max_age // 2, 1))),
    )
    cell_partition = "PARTITION BY typologie, rung, square_x, square_y"
    earliest = with_columns(
        sales_by_level,
        place=f"rank() OVER ({cell_partition}, half_period ORDER BY day)",
    )
    earliest = earliest.filter(f"place <= {config.count}")
    prior_count = f"count(*) OVER ({cell_partition} ORDER BY day RANGE BETWEEN {config.max_age} PRECEDING AND 1 PRECEDING)"
    unsafe_levels = (
        with_columns(earliest, known=prior_count)
        .filter(f"known < {config.count}")
        .select(*_SITE_KEY, "rung")
    )
    upper_bounds = unsafe_levels.unionByName(
        dense_sales.selectExpr(*_SITE_KEY, f"{num_levels} AS rung")
    )
    return upper_bounds.groupBy(*_SITE_KEY).agg(*aliased_columns(rung="min(rung) - 1"))


def _pairs(sites: DataFrame, candidates: DataFrame, config: Neighbourhood) -> DataFrame:
    """Join each site to the candidate comparables within its level's search radius."""
    radius = config.radius_on("rung")
    period = str(config.max_age)
    probes = (
        sites.selectExpr(*_SITE_KEY, "rung", f"{radius} AS radius")
        .selectExpr(
            "*", f"explode({grid.cells_within_radius('x', 'radius')}) AS cell_x"
        )
        .selectExpr(
            "*", f"explode({grid.cells_within_radius('y', 'radius')}) AS cell_y"
        )
        .selectExpr(
            "*",
            f"explode({grid.cells(f'day - {period}', 'day - 1', period)}) AS period",
        )
    )
    gridded_candidates = candidates.select(
        "typologie",
        "rung",
        "span",
        "leads_span",
        *aliased_columns(
            cell_x=grid.cell_index("x", f"2 * {radius}"),
            cell_y=grid.cell_index("y", f"2 * {radius}"),
            period=grid.cell_index("day", period),
            sold_x="x",
            sold_y="y",
            sold_day="day",
            comparable_id="idmutation",
            comparable_price="valeurfonc",
        ),
    )
    pairs = with_columns(
        probes.join(
            gridded_candidates, ["typologie", "rung", "cell_x", "cell_y", "period"]
        ),
        squared=grid.squared_distance("x", "y", "sold_x", "sold_y"),
    )
    # When a whole span of days is in the lookback window, only a location's lowest ids in that span can be selected.
    span_in_range = f"span >= day - {period} AND span + {_SPAN_DAYS} <= day"
    return pairs.filter(
        f"""sold_day < day AND sold_day >= day - {period} AND (leads_span OR NOT ({span_in_range}))
        AND squared <= radius * radius"""
    ).select(*_SITE_KEY, "squared", "comparable_id", "comparable_price")
