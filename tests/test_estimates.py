"""Tests comparing approximate aggregates with exact results, and models with their baselines on held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from deedflow.functions.sql import with_columns
from deedflow.models import forecast, property_types, valuation
from deedflow.queries import market
from deedflow.schemas import Tables
from deedflow.sources.dataset import read_published
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, stored_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)

IS_TEST_PERIOD = "datemut >= DATE '2024-01-01'"

# With fewer training rows than this, predictions are checked for validity but not accuracy.
MIN_TRAINING_ROWS = 2000


@parametrize_data_dirs
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    query = """SELECT DISTINCT left(idpar, 2) AS department, idmutation, valeur_fonciere AS price
        FROM published_mutations WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND price > 1 ORDER BY price"""
    prices_by_department = defaultdict(list)
    for sale in run_sql(data_dir, query):
        prices_by_department[sale["department"]].append(sale["price"])
        prices_by_department["ALL"].append(sale["price"])
    result = market.approx_price_quantiles(spark, data_dir)
    expected = [
        (department, percent, len(prices))
        for department, prices in prices_by_department.items()
        for percent in (10, 50, 90, 99)
    ]
    assert_same_rows(result.drop("price"), expected)
    for row in collect_rows(result):
        prices = prices_by_department[row["department"]]
        min_rank = bisect_left(prices, row["price"]) + 1
        max_rank = bisect_right(prices, row["price"])
        tolerance = 0.002 * len(prices) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(prices) * row["percent"] / 100
            <= max_rank + tolerance
        )


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    query = """SELECT left(idpar, 2) AS department, year(datemut) AS sale_year, count(*) AS row_count,
            count(DISTINCT idpar) AS parcels, count(DISTINCT idmutation) AS sales
        FROM published_mutations WHERE idpar IS NOT NULL AND idmutation IS NOT NULL AND datemut IS NOT NULL
        GROUP BY ROLLUP (1, 2) HAVING count(*) > 0"""
    exact_counts = {
        (row["department"], row["sale_year"]): row for row in run_sql(data_dir, query)
    }
    result = market.approx_distinct_parcels(spark, data_dir)
    assert_same_rows(result.drop("parcels", "sales"), exact_counts.values())
    for row in collect_rows(result):
        for name in ("parcels", "sales"):
            assert row[name] == pytest.approx(
                exact_counts[row["department"], row["sale_year"]][name], rel=0.05, abs=2
            )


@parametrize_data_dirs
def test_approx_heavy_keys_finds_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    rows = stored_rows(data_dir, "published_mutations")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in ("commune", "codepostal", "idpar")
        if row[name] is not None
    )
    heavy_hitters = {
        (row["column_name"], row["key_value"]): row
        for row in collect_rows(market.approx_heavy_keys(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * len(rows)
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert counts[key] >= 0.001 * len(rows)
        assert abs(row["estimated_rows"] - counts[key]) <= 0.001 * len(rows)
        assert row["total_rows"] == len(rows)


@parametrize_data_dirs
def test_valuation_beats_median_by_type_baseline(spark, data_dir):
    query = """SELECT idmutation, min(typologie) AS typologie, sum(DISTINCT valeur_fonciere) AS price,
            min(datemut) >= DATE '2024-01-01' AS is_test
        FROM published_mutations
        WHERE idmutation IS NOT NULL AND datemut IS NOT NULL AND typologie IS NOT NULL AND valeur_fonciere > 1
        GROUP BY idmutation"""
    sales = run_sql(data_dir, query)
    evaluation = valuation.value_sales(read_published(spark, data_dir))
    assert_same_rows(
        evaluation.predictions.drop("predicted_price"),
        [sale for sale in sales if sale["is_test"]],
    )
    predictions = collect_rows(evaluation.predictions)
    assert all(0 < row["predicted_price"] < math.inf for row in predictions)

    training_prices = defaultdict(list)
    for sale in sales:
        if not sale["is_test"]:
            training_prices[sale["typologie"]].append(sale["price"])
    if sum(map(len, training_prices.values())) >= MIN_TRAINING_ROWS:
        median_by_type = {
            property_type: statistics.median(prices)
            for property_type, prices in training_prices.items()
        }
        model_error = statistics.mean(
            abs(math.log(row["predicted_price"] / float(row["price"])))
            for row in predictions
        )
        baseline_error = statistics.mean(
            abs(math.log(median_by_type[row["typologie"]] / row["price"]))
            for row in predictions
        )
        assert model_error <= 0.8 * baseline_error
        assert (evaluation.model, evaluation.baseline) == pytest.approx(
            (model_error, baseline_error), rel=0.01
        )


@parametrize_data_dirs
def test_property_type_classifier_beats_majority_class_baseline(spark, data_dir):
    query = """SELECT idmutation, min(typologie) AS known_type,
            known_type IS NOT NULL AND min(datemut) < DATE '2024-01-01' AS is_training
        FROM published_mutations WHERE idmutation IS NOT NULL AND datemut IS NOT NULL GROUP BY idmutation"""
    sales = run_sql(data_dir, query)
    label_counts = Counter(sale["known_type"] for sale in sales if sale["is_training"])
    evaluation = property_types.infer_property_types(read_published(spark, data_dir))
    assert_same_rows(
        evaluation.predictions.drop("predicted_type"),
        [sale for sale in sales if not sale["is_training"]],
    )
    predictions = collect_rows(evaluation.predictions)
    assert {row["predicted_type"] for row in predictions} <= label_counts.keys()
    if label_counts.total() >= MIN_TRAINING_ROWS:
        labeled_rows = [row for row in predictions if row["known_type"] is not None]
        model_accuracy = statistics.mean(
            row["predicted_type"] == row["known_type"] for row in labeled_rows
        )
        baseline_accuracy = statistics.mean(
            label_counts.most_common(1)[0][0] == row["known_type"]
            for row in labeled_rows
        )
        assert model_accuracy >= baseline_accuracy + 0.3
        assert (evaluation.model, evaluation.baseline) == pytest.approx(
            (model_accuracy, baseline_accuracy)
        )


@parametrize_data_dirs
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    query = """SELECT left(min(idpar), 2) AS department, date_trunc('month', min(datemut))::DATE AS month
        FROM published_mutations WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND datemut IS NOT NULL
        GROUP BY idmutation"""
    counts = Counter(
        (sale["department"], sale["month"]) for sale in run_sql(data_dir, query)
    )
    training_departments = [
        department for department, month in counts.elements() if month.year < 2025
    ]
    evaluation = forecast.forecast_sales(
        read_published(spark, data_dir).mutations, 2025
    )
    predictions = {
        (row["department"], row["month_start"]): row
        for row in collect_rows(evaluation.predictions)
    }
    assert {
        (department, month.year, month.month) for department, month in predictions
    } == {
        (department, 2025, month)
        for department in set(training_departments)
        for month in range(1, 13)
    }
    assert all(
        row["actual_sales"] == counts[key] and 0 <= row["forecast_sales"] < math.inf
        for key, row in predictions.items()
    )
    if len(training_departments) >= MIN_TRAINING_ROWS:
        model_error = sum(
            abs(row["forecast_sales"] - row["actual_sales"])
            for row in predictions.values()
        )
        baseline_error = sum(
            abs(
                counts[department, month.replace(year=2024)] - counts[department, month]
            )
            for department, month in predictions
        )
        assert model_error <= 0.95 * baseline_error
        assert (evaluation.model, evaluation.baseline) == pytest.approx(
            (model_error, baseline_error)
        )


@parametrize_data_dirs
def test_market_segments_have_low_within_cluster_variance(spark, data_dir):
    query = """SELECT department, commune, count(*) AS deals, avg(ln(price)) AS mean_log_price,
            avg((typologie = 'Appartement')::INTEGER) AS flat_share
        FROM (SELECT DISTINCT left(idpar, 2) AS department, upper(trim(commune, ' ')) AS commune, idmutation,
                     typologie, valeur_fonciere AS price FROM published_mutations WHERE price > 1)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING deals >= 10"""
    result = market.commune_market_segments(spark, data_dir)
    assert_same_rows(result.drop("segment"), run_sql(data_dir, query))
    rows = collect_rows(result)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) <= {0, 1, 2, 3}
    if len(rows) >= 40:
        points = np.array([(row["mean_log_price"], row["flat_share"]) for row in rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        distances = np.array(
            [
                ((points - points[segments == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(4)
            ]
        )
        assert set(segments) == {0, 1, 2, 3}
        assert (distances.argmin(axis=0) == segments).mean() >= 0.95
        assert (
            distances[segments, np.arange(len(rows))].sum() <= 0.5 * (points**2).sum()
        )


@pytest.mark.parametrize(
    ("model", "change", "answer"),
    [
        (
            valuation.value_sales,
            {
                "valeur_fonciere": "if(held_out AND valeur_fonciere > 1, 5, valeur_fonciere)"
            },
            "price",
        ),
        (
            property_types.infer_property_types,
            {"typologie": "if(held_out, 'Château', typologie)"},
            "known_type",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_folders, model, change, answer
):
    tables = read_published(spark, data_folders["sample"])
    flagged_mutations = with_columns(
        tables.mutations,
        held_out=f"bool_and({IS_TEST_PERIOD}) OVER (PARTITION BY idmutation)",
    )
    relabeled_tables = Tables(with_columns(flagged_mutations, **change), tables.classes)
    assert_same_rows(
        model(relabeled_tables).predictions.drop(answer),
        collect_rows(model(tables).predictions),
    )


def test_target_year_data_does_not_leak_into_forecast(spark, data_folders):
    mutations = read_published(spark, data_folders["sample"]).mutations
    with_first_day = with_columns(
        mutations, first_day="min(datemut) OVER (PARTITION BY idmutation)"
    )
    history_only_predictions = forecast.forecast_sales(
        with_first_day.filter("year(first_day) < 2025"), 2025
    ).predictions
    assert_same_rows(
        history_only_predictions.drop("actual_sales"),
        collect_rows(forecast.forecast_sales(mutations, 2025).predictions),
    )


def make_published_tables(spark, sales):
    """Build published tables with one mutation and one class per ``(property type, land use, price, year)``."""
    rows = [
        {
            "idg": sale_id,
            "idmutation": sale_id,
            "idpar": f"01{sale_id}",
            "typologie": property_type,
            "valeur_fonciere": price,
        }
        | {"datemut": date(year, 1, 1), "libelle": land_use, "surface": 100}
        for sale_id, (property_type, land_use, price, year) in enumerate(sales)
    ]
    return Tables(
        *(make_df(spark, rows, f"published_{name}") for name in Tables._fields)
    )


def test_classifier_predicts_rarest_of_many_property_types(spark):
    common = [(f"type {number}", "Sols", 100, 2020) for number in range(100)] * 12
    rare = [("rarest", "Sols", 9000, year) for year in [2020] * 11 + [2024] * 3]
    assert (
        property_types.infer_property_types(
            make_published_tables(spark, common + rare)
        ).model
        == 1
    )


def test_classifier_uses_rarest_of_many_land_uses_as_feature(spark):
    common = [("Maison", f"use {number}", 100, 2020) for number in range(20)] * 20
    rare = [("Vigne", "Vignes", 100, year) for year in [2020] * 10 + [2024] * 3]
    assert (
        property_types.infer_property_types(
            make_published_tables(spark, common + rare)
        ).model
        == 1
    )


def test_baseline_falls_back_to_overall_median_for_unseen_type(spark):
    training_sales = [("Maison", "Sols", price, 2020) for price in (50, 90, 110, 10**8)]
    held_out_sales = [
        (property_type, "Sols", 100, 2024) for property_type in ("Maison", "Cave")
    ]
    assert valuation.value_sales(
        make_published_tables(spark, training_sales + held_out_sales)
    ).baseline == pytest.approx(0)


@pytest.mark.parametrize("stray_year", [2014, 1014])
def test_forecast_is_robust_to_old_outlier_row(spark, data_folders, stray_year):
    recent = read_published(spark, data_folders["large"]).mutations.filter(
        "year(datemut) >= 2021"
    )
    outlier = make_published_tables(
        spark, [("Maison", "Sols", 100, stray_year)]
    ).mutations
    evaluation = forecast.forecast_sales(recent.union(outlier), 2025)
    assert evaluation.model <= 0.8 * evaluation.baseline
