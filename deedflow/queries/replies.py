"""Queries that parse, flatten and profile the raw search responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import drift, flatten, unnest
from deedflow.operators.search import filter_sales
from deedflow.scaling.checkpoints import create_scratch_dir
from deedflow.schemas import MUTATION_COLUMNS
from deedflow.sources.dataset import read_repartitioned
from deedflow.sources.revisions import RevisionStore


def flatten_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mutations table from all successful responses, truncating each at its first malformed record."""
    return flatten.build_mutations(
        _read_parcels_with_ids(spark, data_dir, omit=["land_uses"])
    )


def flatten_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classes table that corresponds to ``flatten_mutations``."""
    return flatten.build_classes(
        _read_parcels_with_ids(spark, data_dir, omit=MUTATION_COLUMNS)
    )


def flatten_skipping_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid parcel in the responses, skipping only the malformed elements."""
    return flatten.filter_valid_parcels(
        unnest.read_records(_responses(spark, data_dir))
    ).selectExpr(
        *flatten.DOCUMENT_ORDER,
        "idmutation",
        "idpar",
        "datemut",
        "valeur_fonciere",
        "vendu",
        "size(land_uses) AS class_rows",
    )


def collect_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every malformed record, with its position, the invalid field and the reject reason."""
    rejects = flatten.rejects(unnest.read_records(_responses(spark, data_dir)))
    with RevisionStore(spark, create_scratch_dir(spark, "rejects")).begin(
        full=True
    ) as revision:
        return revision.write("rejects", rejects)


def truncation_loss_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows lost per region by truncating each response at its first malformed record."""
    return flatten.measure_truncation_loss(_responses(spark, data_dir))


def read_sale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales in the responses, with strictly typed attributes and parsed dates."""
    return unnest.list_sales(_responses(spark, data_dir))


def explode_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per separately priced disposition in the responses."""
    return unnest.list_dispositions(_responses(spark, data_dir))


def explode_parcel_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels in the responses, each with its first address."""
    return unnest.list_parcels(_responses(spark, data_dir))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types at each nesting level, to detect schema drift before it causes data loss."""
    return drift.profile_json_fields(_responses(spark, data_dir))


def parcel_land_use_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and land use of parcels in sales before the cutoff, read directly from raw responses."""
    columns = ("idmutation", "idpar", "datemut", "commune", "valeur_fonciere", "vendu")
    unused_columns = sorted({"ordinal", *MUTATION_COLUMNS} - set(columns))
    flattened = flatten.flatten(_responses(spark, data_dir), omit=unused_columns)
    return filter_sales(flattened.parcels).selectExpr(*columns, "inline(land_uses)")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "responses")


def _read_parcels_with_ids(
    spark: SparkSession, data_dir: str, omit: Sequence[str]
) -> DataFrame:
    return flatten.assign_ids(
        flatten.flatten(_responses(spark, data_dir), omit=omit).parcels
    )
