"""Predict a sale's price from its property type, land area, location and date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from deedflow.analytics.sales import (
    IS_PRICED,
    SALE_DATE,
    SALE_DEPARTMENT,
    SALE_PRICE,
    join_distinct_land_classes,
    filter_not_null,
    aggregate_by_sale,
)
from deedflow.functions.names import normalize_commune_name
from deedflow.functions.sql import with_columns, double, aliased_columns
from deedflow.models.scoring import TEST_START_DATE, ScoredPredictions, score
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    join_skewed,
    materialize_lookup,
)
from deedflow.scaling.quantiles import compute_exact_quantiles
from deedflow.schemas import Tables


class _RegressionTerm(NamedTuple):
    """A per-group linear regression on ``variable``. A group with ``prior`` sales has its effect shrunk by half."""

    groups: tuple[str, ...]
    variable: str
    prior: int


_TERMS = (
    _RegressionTerm(("typologie", "has_land"), "log_area", prior=1),
    _RegressionTerm(("department",), "years", prior=10),
    _RegressionTerm(("department", "commune"), "0d", prior=2),
)

# Log residuals are clipped so that outliers, such as nominal or 100x prices, cannot skew a term.
_MAX_RESIDUAL = 1.5

# Trends are extrapolated this many years beyond the training data, then held constant.
_TREND_HORIZON = 2

_MAX_LOG_PRICE = 30


def value_sales(tables: Tables, test_from: date = TEST_START_DATE) -> ScoredPredictions:
    """Predict the price of every sale on or after ``test_from``. The baseline is the property type's median price.

    Log price is modelled as the type's mean plus additive terms, each fitted in one aggregation to the residuals of
    the previous ones. Terms shrink towards 0 for small groups and are 0 for unseen ones, so the model supports
    per-commune effects for any number of communes.
    """
    sales, global_stats = checkpoint_with_metrics(
        _build_features(tables, test_from),
        level="avg(if(is_training, log_price, NULL))",
    )
    train_df = sales.filter("is_training")
    # Emit each sale twice: under its own type, and under a null type for the global median.
    exploded_df = train_df.selectExpr(
        "explode(array(typologie, NULL)) AS typologie", "price", "log_price"
    )
    type_stats = compute_exact_quantiles(
        exploded_df,
        ["typologie"],
        "price",
        {"median": 0.5},
        {"log_total": ("sum", "log_price")},
    )
    type_estimates, lookup_size = checkpoint_with_size(
        type_stats.selectExpr(
            "typologie", "log_total / size AS estimate", "ln(median) AS typical"
        )
    )
    (global_log_median,) = type_estimates.selectExpr(
        "coalesce(max(if(typologie IS NULL, typical, NULL)), 0)"
    ).first()
    fitted_df = with_columns(
        join_skewed(
            sales,
            broadcast_if_small(type_estimates, lookup_size),
            ["typologie"],
            "left",
        ),
        estimate=f"coalesce(estimate, {double(global_stats['level'] or 0)})",
        typical=f"coalesce(typical, {double(global_log_median)})",
    )
    for term in _TERMS:
        fitted_df = _add_term(fitted_df, term)

    predicted_price = f"exp(least(greatest(estimate, 0), {_MAX_LOG_PRICE}))"
    return score(
        with_columns(
            fitted_df.filter("NOT is_training"), predicted_price=predicted_price
        ),
        ["idmutation", "typologie", "price", "predicted_price"],
        "mean absolute log error",
        model="avg(abs(ln(predicted_price) - log_price))",
        baseline="avg(abs(typical - log_price))",
    )


def _build_features(tables: Tables, test_from: date) -> DataFrame:
    valid_mutations = filter_not_null(
        tables.mutations, "idmutation", "datemut", "typologie"
    ).filter(IS_PRICED)
    land_areas = aggregate_by_sale(
        join_distinct_land_classes(valid_mutations, tables.classes),
        area="double(sum(surface))",
    )
    sales = aggregate_by_sale(
        valid_mutations,
        price=SALE_PRICE,
        datemut=SALE_DATE,
        typologie="min(typologie)",
        department=SALE_DEPARTMENT,
        commune=normalize_commune_name("min(commune)"),
    )
    return with_columns(
        sales.join(land_areas, "idmutation", "left"),
        is_training=f"datemut < DATE '{test_from}'",
        log_price="ln(price)",
        has_land="area IS NOT NULL",
        log_area="coalesce(ln(area), 0)",
        years=f"least(datediff(datemut, DATE '{test_from}') / 365.25d, {_TREND_HORIZON})",
    )


def _add_term(fitted_df: DataFrame, term: _RegressionTerm) -> DataFrame:
    """Fit the term to the training residuals and add it to ``estimate``."""
    group_keys, variable, prior = term
    residual = (
        f"least(greatest(log_price - estimate, -{_MAX_RESIDUAL}d), {_MAX_RESIDUAL}d)"
    )
    coefficient_aggs = {
        "_centre": f"avg({variable})",
        "_offset": f"sum({residual}) / (count(*) + {prior})",
        "_slope": f"regr_sxy({residual}, {variable}) / (regr_sxx({residual}, {variable}) + {prior})",
    }
    coefficients = materialize_lookup(
        fitted_df.filter("is_training")
        .groupBy(*group_keys)
        .agg(*aliased_columns(**coefficient_aggs))
    )
    estimate = f"estimate + coalesce(_offset + _slope * ({variable} - _centre), 0)"
    return with_columns(
        join_skewed(fitted_df, coefficients, group_keys, "left"), estimate=estimate
    ).drop(*coefficient_aggs)
