"""Cluster communes into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.analytics.sales import IS_PRICED, filter_not_null
from deedflow.functions.names import normalize_commune_name
from deedflow.functions.sql import array, with_columns, double, aliased_columns
from deedflow.functions.values import department
from deedflow.models.scoring import SEED
from deedflow.scaling.checkpoints import checkpoint_with_metrics

_FEATURES = {
    "mean_log_price": "avg(ln(valeur_fonciere))",
    "flat_share": "avg(double(typologie = 'Appartement'))",
}

# A standard deviation below this is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def segment_communes(
    mutations: DataFrame, num_segments: int = 4, min_deals: int = 10
) -> DataFrame:
    """Cluster the communes by k-means on their standardized price level and share of flats."""
    valid_mutations = filter_not_null(
        mutations, "idmutation", "idpar", "commune", "typologie"
    ).filter(IS_PRICED)
    deals = (
        with_columns(
            valid_mutations, department=department(), commune=normalize_commune_name()
        )
        .select("department", "commune", "idmutation", "typologie", "valeur_fonciere")
        .distinct()
    )
    communes = deals.groupBy("department", "commune").agg(
        *aliased_columns(deals="count(*)", **_FEATURES)
    )
    communes, metrics = checkpoint_with_metrics(
        communes.filter(f"deals >= {min_deals}"),
        communes="count(*)",
        **{name: f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES},
    )
    if metrics["communes"] < 2:
        return with_columns(communes, segment="0")

    features_expr = array(
        (_standardize(name, *metrics[name]) for name in _FEATURES), "double"
    )
    features_df = communes.withColumn(
        "features", array_to_vector(F.expr(features_expr))
    )
    model = KMeans(
        k=num_segments, maxIter=100, tol=1e-3, seed=SEED, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _standardize(column: str, mean: float, stddev: float) -> str:
    return (
        f"({column} - {double(mean)}) / {double(stddev)}"
        if stddev > _MIN_STDDEV
        else "0"
    )
