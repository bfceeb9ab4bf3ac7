"""Forecast monthly sales volume."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from deedflow.analytics.sales import (
    SALE_DATE,
    SALE_DEPARTMENT,
    filter_not_null,
    aggregate_by_sale,
)
from deedflow.functions.sql import array, with_columns, double, aliased_columns
from deedflow.models.scoring import ScoredPredictions, score
from deedflow.scaling.checkpoints import checkpoint

# Per-year exponential decay used to estimate a department's share of national sales.
_YEARLY_DECAY = 0.75

# Per-year exponential decay for the national trend, a weighted linear regression on annual totals.
_TREND_DECAY = 0.9

# Shrinks the trend's slope towards 0 when there are few years of history.
_SLOPE_PRIOR = 1.0

# The sales count at which a department's own seasonality gets the same weight as the national one.
_SEASON_PRIOR = 5000


class _NationalForecast(NamedTuple):
    """The ratio of next year's sales to decay-weighted past sales, and each calendar month's share of annual sales."""

    growth: float
    season: np.ndarray


def forecast_sales(mutations: DataFrame, year: int) -> ScoredPredictions:
    """Forecast each department's monthly sales count in ``year`` from the preceding years.

    The baseline repeats last year's count for the same month, which is noisy at department level. The forecast
    multiplies the national trend, the department's recent share, and a blend of department and national seasonality.
    """
    valid_mutations = filter_not_null(mutations, "idmutation", "idpar", "datemut")
    sales = aggregate_by_sale(
        valid_mutations,
        department=SALE_DEPARTMENT,
        age=f"{year} - year({SALE_DATE})",
        month=f"month({SALE_DATE}) - 1",
    )
    monthly_counts = checkpoint(
        sales.filter("age >= 0")
        .groupBy("department", "age", "month")
        .agg(*aliased_columns(sales="count(*)"))
    )
    national_forecast = _fit_national_forecast(monthly_counts.filter("age > 0"))

    def sum_by_month(condition: str) -> str:
        return array(
            (
                f"sum(if({condition} AND month = {month}, sales, 0))"
                for month in range(12)
            ),
            "bigint",
        )

    department_stats = monthly_counts.groupBy("department").agg(
        *aliased_columns(
            past="sum(if(age > 0, sales, 0))",
            weighted=f"sum(if(age > 0, sales * pow({double(_YEARLY_DECAY)}, age), 0))",
            usual=sum_by_month("age > 0"),
            last_year=sum_by_month("age = 1"),
            actual=sum_by_month("age = 0"),
        )
    )
    national_seasonality = array(map(double, national_forecast.season), "double")
    share_of_year = f"(usual[month] + {_SEASON_PRIOR} * {national_seasonality}[month]) / (past + {_SEASON_PRIOR})"
    forecasts = with_columns(
        department_stats.filter("past > 0").selectExpr(
            "*", "posexplode(actual) AS (month, actual_sales)"
        ),
        month_start=f"make_date({year}, month + 1, 1)",
        forecast_sales=f"{double(national_forecast.growth)} * weighted * {share_of_year}",
    )
    return score(
        forecasts,
        ["department", "month_start", "actual_sales", "forecast_sales"],
        "total absolute error",
        model="sum(abs(forecast_sales - actual_sales))",
        baseline="double(sum(abs(last_year[month] - actual_sales)))",
    )


def _fit_national_forecast(history: DataFrame) -> _NationalForecast:
    """Fit the national time series. It has one row per month of history, so it is safe to collect to the driver."""
    series = (
        history.groupBy("age", "month")
        .agg(*aliased_columns(sales="sum(sales)"))
        .toArrow()
    )
    monthly_totals = np.bincount(series["month"], series["sales"], minlength=12)
    annual_totals = np.bincount(series["age"], series["sales"], minlength=2)[1:]
    ages = np.arange(1, len(annual_totals) + 1)
    if not annual_totals.any():
        return _NationalForecast(0, monthly_totals)
    weighted_total = (annual_totals * _YEARLY_DECAY**ages).sum()
    return _NationalForecast(
        _forecast_annual_total(ages, annual_totals) / (weighted_total or 1),
        monthly_totals / monthly_totals.sum(),
    )


def _forecast_annual_total(ages: np.ndarray, totals: np.ndarray) -> float:
    """Extrapolate the trend to age 0. Years are weighted by volume, so an outlier row or partial year cannot skew it."""
    weights = (
        _TREND_DECAY ** (ages - ages[totals > 0][0]).clip(0)
        * (totals / totals.max()) ** 2
    )
    mean_age = np.average(ages, weights=weights)
    mean_total = np.average(totals, weights=weights)
    age_sum_of_squares = (weights * (ages - mean_age) ** 2).sum()
    slope = (weights * (ages - mean_age) * (totals - mean_total)).sum() / (
        age_sum_of_squares + _SLOPE_PRIOR
    )
    return max(mean_total - slope * mean_age, 0)
