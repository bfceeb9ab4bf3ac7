"""Infer a sale's property type from its price, land use and address."""

from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from deedflow.analytics.sales import (
    SALE_DATE,
    join_distinct_land_classes,
    filter_not_null,
    aggregate_by_sale,
)
from deedflow.functions.names import normalize_land_use
from deedflow.functions.sql import array, with_columns, aliased_columns, text
from deedflow.models.scoring import SEED, TEST_START_DATE, ScoredPredictions, score
from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from deedflow.scaling.joins import broadcast_if_small, join_skewed, build_size_aggregate
from deedflow.scaling.ordering import number_rows
from deedflow.schemas import Tables

# Feature vector slots for land uses, assigned by frequency rank. Higher ranks wrap around and share slots.
_LAND_USE_SLOTS = 128

# Tree depth allowed beyond the minimum needed for one leaf per property type.
_EXTRA_TREE_DEPTH = 4

_RESULT_COLUMNS = ("idmutation", "known_type", "predicted_type")


def infer_property_types(
    tables: Tables, test_from: date = TEST_START_DATE
) -> ScoredPredictions:
    """Use a decision tree to predict the property type of unlabelled sales and of sales on or after ``test_from``.

    No known property type or land use is dropped. The baseline predicts the most frequent type.
    """
    sales = checkpoint(_build_features(tables)).withColumn(
        "features", array_to_vector("features")
    )
    is_training = f"known_type IS NOT NULL AND datemut < DATE '{test_from}'"
    train_df = sales.filter(is_training)
    inference_df = sales.filter(f"NOT ({is_training})")
    type_ranks, num_types = _rank_by_frequency(train_df, "known_type")
    inference_df = (
        _fit_classifier(train_df, type_ranks, num_types).transform(inference_df)
        if num_types > 1
        else with_columns(inference_df, prediction="0")
    )

    label_lookup = type_ranks.withColumnRenamed("known_type", "predicted_type")
    predictions = join_skewed(
        with_columns(inference_df, rank="bigint(prediction)"),
        label_lookup,
        ["rank"],
        "left",
    )
    majority_class = type_ranks.filter("rank = 0").first()
    return score(
        predictions.select(*_RESULT_COLUMNS),
        _RESULT_COLUMNS,
        "accuracy",
        model="avg(double(predicted_type = known_type))",
        baseline=f"avg(double(known_type = {text(majority_class['known_type']) if majority_class else 'NULL'}))",
    )


def _rank_by_frequency(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return a lookup table of a column's values with a 0-based ``rank``, most frequent first, and its row count."""
    counts = (
        filter_not_null(df, column)
        .groupBy(column)
        .agg(*aliased_columns(rarity="-count(*)"))
    )
    ranks = number_rows(counts, ["rarity", column], "rank").drop("rarity")
    ranks, metrics = checkpoint_with_metrics(
        ranks, count="count(*)", size=build_size_aggregate(ranks)
    )
    return broadcast_if_small(ranks, metrics["size"]), metrics["count"]


def _build_features(tables: Tables) -> DataFrame:
    """Return one row per sale with its date, ``known_type`` and a ``features`` array that does not leak the type."""
    valid_mutations = filter_not_null(tables.mutations, "idmutation", "datemut")
    classes = with_columns(tables.classes, libelle=normalize_land_use())
    land_use_ranks, num_land_uses = _rank_by_frequency(classes, "libelle")
    slot_lookup = land_use_ranks.selectExpr(
        "libelle", f"rank % {_LAND_USE_SLOTS} AS slot"
    )
    area_shares = {
        f"share_{slot}": f"sum(if(slot = {slot}, square_metres, 0)) / sum(square_metres)"
        for slot in range(min(num_land_uses, _LAND_USE_SLOTS))
    }
    land_aggs = {"area": "sum(square_metres)", **area_shares}
    mutation_aggs = {
        "price": "max(valeur_fonciere)",
        "has_several_parcels": "min(idpar) != max(idpar)",
        "is_off_plan": "bool_or(vefa)",
        "has_number": "count(novoie) > 0",
        "has_street_type": "count(typvoie) > 0",
    }
    land_classes = join_skewed(
        join_distinct_land_classes(valid_mutations, classes),
        slot_lookup,
        ["libelle"],
        "left",
    )
    land_features = aggregate_by_sale(
        with_columns(land_classes, square_metres="bigint(surface)"), **land_aggs
    )
    features_expr = array(
        (f"coalesce(double({name}), -1)" for name in (*mutation_aggs, *land_aggs)),
        "double",
    )
    return (
        aggregate_by_sale(
            valid_mutations,
            datemut=SALE_DATE,
            known_type="min(typologie)",
            **mutation_aggs,
        )
        .join(land_features, "idmutation", "left")
        .selectExpr(
            "idmutation", "datemut", "known_type", f"{features_expr} AS features"
        )
    )


def _fit_classifier(
    train_df: DataFrame, type_ranks: DataFrame, num_classes: int
) -> DecisionTreeClassificationModel:
    labelled_df = with_columns(
        join_skewed(train_df, type_ranks, ["known_type"]), label="double(rank)"
    )
    # The tree samples rows to choose split thresholds, so partitioning and row order must be deterministic.
    num_partitions = train_df.sparkSession.sparkContext.defaultParallelism
    labelled_df = labelled_df.repartition(
        num_partitions, "idmutation"
    ).sortWithinPartitions("idmutation")
    # Declaring the number of classes avoids an extra pass over the data.
    labelled_df = labelled_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    max_depth = _EXTRA_TREE_DEPTH + (num_classes - 1).bit_length()
    return DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=5, seed=SEED
    ).fit(labelled_df)
