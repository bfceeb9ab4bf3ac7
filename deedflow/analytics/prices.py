"""Price statistics by commune, department, search area and grid cell. All medians and quartiles are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedflow.analytics.sales import (
    IS_PRICED,
    SALE_DEPARTMENT,
    SALE_PRICE,
    join_distinct_land_classes,
    filter_not_null,
    aggregate_by_sale,
)
from deedflow.functions.names import normalize_commune_name
from deedflow.functions.sql import array, with_columns, first_matching_label
from deedflow.functions.values import NOMINAL_PRICE, department
from deedflow.operators.search import DEFAULT_FILTERS, SearchFilters, filter_sales
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import join_skewed
from deedflow.scaling.quantiles import compute_exact_quantiles
from deedflow.schemas import Tables
from deedflow.spatial import grid
from deedflow.spatial.containment import AreaIndex, parse_shapes
from deedflow.spatial.copies import expand_to_duplicates, deduplicate_areas

_MEDIAN = {"median_price": 0.5}


def commune_yearly_prices(mutations: DataFrame) -> DataFrame:
    """Compute price quartiles per commune, property type and year, with the year-over-year ratio of the median."""
    group_cols = ["department", "commune", "typologie"]
    deals = (
        filter_not_null(
            mutations, "idmutation", "idpar", "commune", "typologie", "datemut"
        )
        .filter(IS_PRICED)
        .selectExpr(
            f"{department()} AS department",
            f"{normalize_commune_name()} AS commune",
            "typologie",
            "year(datemut) AS sale_year",
            "idmutation",
            # Integer cents are much faster than decimals and need one fewer histogram pass than doubles.
            "bigint(valeur_fonciere * 100) AS cents",
        )
        .distinct()
    )
    probabilities = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
    prior_year_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY sale_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    quartiles = compute_exact_quantiles(
        deals, [*group_cols, "sale_year"], "cents", probabilities
    ).selectExpr(
        *group_cols,
        "sale_year",
        "size AS deals",
        *(f"double({name}) / 100 AS {name}" for name in probabilities),
    )
    return with_columns(
        quartiles,
        median_ratio=f"median_price / max(median_price) OVER ({prior_year_window})",
    )


def land_prices(tables: Tables) -> DataFrame:
    """Compute the pooled and median price per square metre by department and property type."""
    priced_rows = filter_not_null(
        tables.mutations, "idmutation", "idpar", "typologie"
    ).filter(IS_PRICED)
    land_areas = aggregate_by_sale(
        join_distinct_land_classes(
            priced_rows, filter_not_null(tables.classes, "libelle")
        ),
        area="sum(surface)",
    )
    sales = aggregate_by_sale(
        priced_rows,
        price=SALE_PRICE,
        department=SALE_DEPARTMENT,
        typologie="min(typologie)",
    )
    price_stats = compute_exact_quantiles(
        with_columns(
            sales.join(land_areas, "idmutation"),
            unit_price="double(price) / double(area)",
        ),
        ["department", "typologie"],
        "unit_price",
        _MEDIAN,
        totals={"turnover": ("sum", "price"), "land_area": ("sum", "area")},
    )
    return price_stats.selectExpr(
        "department",
        "typologie",
        "size AS sales",
        "cast(land_area AS decimal(38, 2)) AS land_area",
        "double(turnover) / double(land_area) AS pooled_price",
        "median_price",
    )


def price_outliers(
    mutations: DataFrame, factor: int = 20, min_deals: int = 10
) -> DataFrame:
    """Return deals priced more than ``factor`` times above or below their department and property type median."""
    group_cols = ["department", "typologie"]
    deals = (
        filter_not_null(
            mutations, "idmutation", "idpar", "typologie", "valeur_fonciere"
        )
        .selectExpr(
            f"{department()} AS department",
            "typologie",
            "idmutation",
            "valeur_fonciere",
        )
        .distinct()
    )
    medians = compute_exact_quantiles(
        deals, group_cols, "valeur_fonciere", _MEDIAN
    ).filter(f"size >= {min_deals}")
    direction_expr = first_matching_label(
        {
            "low": f"{factor} * valeur_fonciere < median_price",
            "high": f"valeur_fonciere > {factor} * median_price",
        }
    )
    flagged = join_skewed(deals, medians, group_cols).selectExpr(
        *deals.columns,
        f"{direction_expr} AS direction",
        "double(median_price) AS median_price",
        "size AS group_deals",
    )
    return flagged.filter("direction IS NOT NULL")


def area_prices(
    areas: DataFrame, points: DataFrame, filters: SearchFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the count, total price, median price and latest date of sales matching ``filters`` in each valid area."""
    shapes = checkpoint(parse_shapes(deduplicate_areas(areas)))
    matched_sales = AreaIndex(shapes).locate(
        filter_sales(points, filters, price="valeurfonc")
    )
    aggregates = {"price_total": ("sum", "valeurfonc"), "last_sale": ("max", "datemut")}
    price_stats = compute_exact_quantiles(
        matched_sales, ["area_id"], "valeurfonc", _MEDIAN, aggregates
    )
    price_stats = shapes.join(price_stats, "area_id", "left").selectExpr(
        "area_id",
        "coalesce(size, 0) AS sales",
        "cast(coalesce(price_total, 0) AS decimal(38, 2)) AS price_total",
        "double(median_price) AS median_price",
        "last_sale",
    )
    return expand_to_duplicates(price_stats, areas)


def price_grid(points: DataFrame, zoom_levels: Sequence[int] = (3, 5, 7)) -> DataFrame:
    """Return the sale count, total price and median price per grid cell. Zoom ``z`` has ``2^z`` cells per degree."""
    valid_points = points.filter(
        f"x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND valeurfonc > {NOMINAL_PRICE}"
    )
    points_by_zoom = valid_points.selectExpr(
        "x", "y", "valeurfonc", f"explode({array(zoom_levels)}) AS zoom"
    )
    cell_width = "pow(2, -zoom)"
    cells = with_columns(
        points_by_zoom,
        cell_x=grid.cell_index("x", cell_width),
        cell_y=grid.cell_index("y", cell_width),
    )
    group_cols = ["zoom", "cell_x", "cell_y"]
    price_stats = compute_exact_quantiles(
        cells,
        group_cols,
        "valeurfonc",
        _MEDIAN,
        totals={"price_total": ("sum", "valeurfonc")},
    )
    return price_stats.selectExpr(
        *group_cols,
        "size AS sales",
        "cast(price_total AS decimal(38, 2)) AS price_total",
        "double(median_price) AS median_price",
    )
