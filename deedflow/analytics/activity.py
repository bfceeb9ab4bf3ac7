"""Sales volume and turnover reports by location and time period."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.analytics.sales import (
    IS_PRICED,
    SALE_DATE,
    SALE_DEPARTMENT,
    SALE_PRICE,
    join_distinct_land_classes,
    filter_not_null,
    aggregate_by_sale,
)
from deedflow.functions.names import normalize_land_use, normalize_name
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.functions.values import department, total
from deedflow.schemas import Tables


def land_use_rollup(tables: Tables) -> DataFrame:
    """Roll up land sold by department, year and land use, from the finest level (``detail`` 3) to the total (0)."""
    sold_parcels = filter_not_null(
        tables.mutations, "idmutation", "idpar", "datemut"
    ).filter("vendu")
    classes = with_columns(
        filter_not_null(tables.classes, "libelle"), libelle=normalize_land_use()
    )
    parcel_classes = join_distinct_land_classes(
        with_columns(sold_parcels, sale_year="year(datemut)"), classes, "sale_year"
    )
    rollup_cols = ["department", "sale_year", "libelle"]
    totals = (
        with_columns(parcel_classes, department=department())
        .rollup(*rollup_cols)
        .agg(
            *aliased_columns(
                detail=f"{len(rollup_cols)} - bit_count(grouping_id())",
                land_area=total("surface"),
                sales="count(DISTINCT idmutation)",
                parcels="count(DISTINCT idpar)",
            )
        )
    )
    return totals.select("detail", *rollup_cols, "land_area", "sales", "parcels")


def monthly_sales_trend(mutations: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series of sales and turnover per department, with trailing 12-month totals."""
    priced_rows = filter_not_null(mutations, "idmutation", "idpar", "datemut").filter(
        IS_PRICED
    )
    monthly_totals = (
        aggregate_by_sale(
            priced_rows,
            month=f"trunc({SALE_DATE}, 'month')",
            price=SALE_PRICE,
            department=SALE_DEPARTMENT,
        )
        .groupBy("department", "month")
        .agg(*aliased_columns(sales="count(*)", turnover="sum(price)"))
    )
    # Fill gaps by expanding each month with sales to include the empty months that follow it.
    fill_end_expr = "coalesce(add_months(lead(month) OVER (PARTITION BY department ORDER BY month), -1), month)"
    monthly_series = (
        with_columns(monthly_totals, until=fill_end_expr)
        .selectExpr(
            "*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month_start"
        )
        .selectExpr(
            "department",
            "month_start",
            "if(month_start = month, sales, 0) AS sales",
            "if(month_start = month, turnover, 0) AS turnover",
        )
    )
    window_spec = "PARTITION BY department ORDER BY month_start"
    return with_columns(
        monthly_series,
        sales_12m=f"sum(sales) OVER ({window_spec} ROWS 11 PRECEDING)",
        turnover_12m=f"sum(turnover) OVER ({window_spec} ROWS 11 PRECEDING)",
        sales_year_before=f"lag(sales, 12) OVER ({window_spec})",
    )


def market_cube(spark: SparkSession, view: str = "mutations") -> DataFrame:
    """Cube deal count, turnover and off-plan share from a published view by year, property type and nature.

    ``rolled_up`` is the grouping id bitmask: 4, 2 and 1 are set when the respective dimension is aggregated out.
    """
    return spark.sql(
        f"""
        WITH deals AS (
            SELECT DISTINCT idmutation, datemut, typologie, nature, vefa, valeur_fonciere
            FROM IDENTIFIER(:view)
            WHERE idmutation IS NOT NULL AND {IS_PRICED}
        ),
        -- The cube multiplies its input by eight, so it is fed cells rather than deals.
        cells AS (
            SELECT year(datemut) AS sale_year, typologie, nature,
                   count(*) AS size, sum(valeur_fonciere) AS amount, count_if(vefa) AS off_plan
            FROM deals
            GROUP BY ALL
        )
        SELECT int(grouping_id()) AS rolled_up, sale_year, typologie, nature,
               sum(size) AS deals, {total("amount")} AS turnover, sum(off_plan) / sum(size) AS off_plan_share
        FROM cells
        GROUP BY CUBE (sale_year, typologie, nature)
        """,
        args={"view": view},
    )


def top_sales(mutations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sales by price per department and year. Each task applies the limit before the shuffle."""
    sales = aggregate_by_sale(
        filter_not_null(mutations, "idmutation", "idpar", "datemut").filter(IS_PRICED),
        department=SALE_DEPARTMENT,
        sale_year=f"year({SALE_DATE})",
        price=SALE_PRICE,
        parcels="count(DISTINCT idpar)",
    )
    ranked = with_columns(
        sales,
        place="row_number() OVER (PARTITION BY department, sale_year ORDER BY price DESC, idmutation)",
    )
    return ranked.filter(f"place <= {top_n}").select(
        "department", "sale_year", "place", "idmutation", "price", "parcels"
    )


def street_directory(mutations: DataFrame) -> DataFrame:
    """Summarize sales activity per street, merging spellings that differ only in case, spacing or accents."""
    addresses = filter_not_null(mutations, "idpar", "commune", "voie").select(
        *aliased_columns(department=department()),
        normalize_name("commune").alias("commune"),
        normalize_name("voie").alias("street"),
        "voie",
        "idpar",
        "idmutation",
        "datemut",
    )
    streets = addresses.groupBy("department", "commune", "street").agg(
        *aliased_columns(
            spellings="count(DISTINCT voie)",
            parcels="count(DISTINCT idpar)",
            sales="count(DISTINCT idmutation)",
            last_sale="max(datemut)",
        )
    )
    # Referencing an aggregate blocks predicate pushdown, which would normalize every name a second time.
    return streets.filter("least(length(commune), length(street), parcels) > 0")
