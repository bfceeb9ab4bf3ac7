"""Tests for analytics on skewed inputs, where a naive join or window would blow up quadratically."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedflow.analytics import history, prices
from deedflow.analytics.sales import join_distinct_land_classes, sale_totals
from deedflow.functions.sql import aliased_columns
from deedflow.schemas import Tables
from deedflow.sources.dataset import read_published
from tests.samples import make_areas, make_polygon, make_rectangle
from tests.support import assert_same_rows, make_df, run_sql


@pytest.mark.parametrize("bulky", [0, 1, 3])
def test_land_area_is_independent_of_skew_threshold(spark, data_folders, bulky):
    data_dir = data_folders["awkward"]
    query = """SELECT idmutation, idpar, libelle, sum(surface) AS area
        FROM (SELECT DISTINCT idmutation, idpar, libelle, surface
              FROM published_mutations JOIN published_classes USING (idg) WHERE surface >= 1) GROUP BY ALL"""
    land_classes = join_distinct_land_classes(
        *read_published(spark, data_dir), bulky=bulky
    )
    areas_by_use = land_classes.groupBy("idmutation", "idpar", "libelle").agg(
        *aliased_columns(area="sum(surface)")
    )
    assert_same_rows(areas_by_use, run_sql(data_dir, query))


def test_hot_key_in_both_tables_does_not_cause_join_explosion(spark):
    num_rows = 100_000
    mutations = spark.range(num_rows).selectExpr(
        "0L AS idg",
        "id AS idmutation",
        "'P' AS idpar",
        "DATE '2020-01-01' AS datemut",
        "true AS vendu",
        "5.0 AS valeur_fonciere",
    )
    classes = spark.range(num_rows).selectExpr(
        "0L AS idg", "'Sols' AS libelle", "cast(id AS decimal(12, 2)) AS surface"
    )
    totals = sale_totals(Tables(mutations, classes))
    assert_same_rows(
        totals.groupBy("land_area").count(),
        [(num_rows * (num_rows - 1) // 2, num_rows)],
    )


def test_duplicate_areas_share_one_spatial_search(spark):
    duplicate_areas = make_areas(
        spark, *[make_polygon(make_rectangle(0, 0, 1, 1))] * 20_000
    )
    points = spark.range(1, 50_001).selectExpr(
        "id / 50000 AS x",
        "0.5d AS y",
        "DATE '2020-01-01' AS datemut",
        "cast(id AS decimal(15, 2)) AS valeurfonc",
    )
    summaries = prices.area_prices(duplicate_areas, points)
    assert_same_rows(
        summaries.groupBy("sales", "median_price").count(), [(50_000, 25_000.5, 20_000)]
    )


def test_join_previous_sales_excludes_self_matches(spark):
    def make_row(day_offset, sale_id, price=None):
        sale_date = date(2020, 1, 1) + timedelta(days=day_offset)
        return {
            "idpar": "P",
            "idmutation": sale_id,
            "datemut": sale_date,
            "valeur_fonciere": price and Decimal(price),
        }

    published_rows = [
        make_row(0, 1, 10),
        make_row(0, 1),
        make_row(0, 9, 90),
        make_row(1, 9, 91),
        make_row(2, 9, 92),
        make_row(3, 5, 50),
    ]
    query_rows = [make_row(0, 4), make_row(3, 9), make_row(3, 4), make_row(4, 5)]
    result = history.join_previous_sales(
        *(
            make_df(spark, rows, "published_mutations")
            for rows in (query_rows, published_rows)
        )
    )
    assert_same_rows(
        result.select("idmutation", "previous_id", "previous_price", "days_since"),
        [(4, None, None, None), (9, 1, 10, 3), (4, 9, 92, 1), (5, 9, 92, 2)],
    )


def test_repeat_sales_index_is_null_for_disconnected_quarters(spark):
    sales = [("A", 2020, 100), ("A", 2021, 150), ("B", 2022, 70), ("B", 2023, 80)]
    rows = [
        {
            "idmutation": sale_id,
            "idpar": idpar,
            "datemut": date(year, 2, 3),
            "valeur_fonciere": Decimal(price),
            "vendu": True,
        }
        for sale_id, (idpar, year, price) in enumerate(sales)
    ]
    index = history.repeat_sales_index(make_df(spark, rows, "published_mutations"))
    expected_levels = {2020: 100.0, 2021: 150.0, 2022: None, 2023: None}
    assert_same_rows(
        index, [(date(year, 1, 1), 1, level) for year, level in expected_levels.items()]
    )
