"""Flatten the records from ``unnest.read_records`` into the mutations and classes tables.

The error policy determines how malformed records are handled:

* ``truncate``: a response is truncated at its first error. An invalid date on a parcel before that point drops
  the whole region, since a shard with an empty required column cannot be staged.
* ``skip``: only the malformed element, or the sale with the invalid date, is dropped.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame

from deedflow.functions import replies
from deedflow.functions.sql import aliased_columns
from deedflow.operators.unnest import POSITION_COLUMNS, read_records
from deedflow.scaling.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    join_skewed,
    union_all,
)
from deedflow.scaling.ordering import (
    number_grouped_rows,
    number_materialized_rows,
    materialize_row_positions,
)
from deedflow.schemas import MUTATION_COLUMNS, Tables

ErrorPolicy = Literal["truncate", "skip"]

DOCUMENT_ORDER = ("response_id", *POSITION_COLUMNS)

_IS_VALID_PARCEL = "is_parcel AND NOT bad_date"
_INVALIDATES_REGION = "reached AND is_parcel AND bad_date"


class FlattenResult(NamedTuple):
    """The parcels retained by the error policy, plus the rejected elements and dropped regions."""

    parcels: DataFrame
    rejects: DataFrame
    lost_regions: DataFrame


def flatten(
    responses: DataFrame, on_error: ErrorPolicy = "truncate", omit: Sequence[str] = ()
) -> FlattenResult:
    """Parse the successful responses once and apply an error policy. Parcel columns in ``omit`` are not stored."""
    if on_error not in get_args(ErrorPolicy):
        raise ValueError(
            f"on_error must be one of {get_args(ErrorPolicy)}, not {on_error!r}"
        )
    records = materialize_row_positions(
        read_records(responses, ordinals="ordinal" not in omit).drop(*omit)
    )
    if on_error == "skip":
        return FlattenResult(
            filter_valid_parcels(records),
            rejects(records),
            records.select("region_id").filter("false"),
        )
    lost_regions, size = checkpoint_with_size(
        records.filter(_INVALIDATES_REGION).select("region_id").distinct()
    )
    parcels_before_error = filter_valid_parcels(records).filter("reached")
    parcels = join_skewed(
        parcels_before_error,
        broadcast_if_small(lost_regions, size),
        ["region_id"],
        "left_anti",
    )
    return FlattenResult(parcels, rejects(records), lost_regions)


def filter_valid_parcels(records: DataFrame) -> DataFrame:
    """Return the parcels that have all required fields and a valid date."""
    return records.filter(_IS_VALID_PARCEL).drop(
        "is_parcel", "fault", "reason", "bad_date"
    )


def rejects(records: DataFrame) -> DataFrame:
    """Return one row per malformed element, with its position, the invalid field (``member``) and the ``reason``.

    A sale with an invalid date is reported as ``bad_date``, and errors nested inside it are not reported.
    """
    return (
        records.filter("fault IS NOT NULL OR bad_date")
        .selectExpr(
            "response_id",
            "sale_pos",
            "if(bad_date, -1, disp_pos) AS disp_pos",
            "if(bad_date, -1, parcel_pos) AS parcel_pos",
            "if(bad_date, 'datemut', fault) AS member",
            "if(bad_date, 'bad_date', reason) AS reason",
        )
        .distinct()
    )


def assign_ids(
    parcels: DataFrame, start: int = 0, reproducible: bool = True
) -> DataFrame:
    """Assign unique ``idg`` values, beginning at ``start``, to the parcels returned by ``flatten``.

    Reproducible ids are consecutive, ordered by response and then by document order: each is the response's first id
    plus the parcel's ``ordinal``. Otherwise, ids depend on the partitioning and have gaps where records were dropped,
    but require neither the ordinal nor a table of all responses.
    """
    if reproducible:
        return number_grouped_rows(parcels, "response_id", "ordinal", "idg", start)
    return number_materialized_rows(parcels, "idg", start, reused=True)


def build_tables(parcels: DataFrame, keep: Sequence[str] = ()) -> Tables:
    """Build both tables from parcels that have an ``idg``, using the staged schemas plus the columns in ``keep``."""
    return Tables(build_mutations(parcels, keep), build_classes(parcels, keep))


def build_mutations(parcels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the mutations table. Does not require the ``land_uses`` column."""
    return parcels.select(*MUTATION_COLUMNS, *keep)


def build_classes(parcels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the classes table. Requires only the ``idg`` and ``land_uses`` columns."""
    return parcels.selectExpr("idg", "inline(land_uses)", *keep)


def measure_truncation_loss(responses: DataFrame) -> DataFrame:
    """Count, per region, the rows that ``skip`` would keep but ``truncate`` drops."""
    records = read_records(responses).selectExpr(
        "region_id",
        f"{_IS_VALID_PARCEL} AS sound",
        "reached",
        f"{_INVALIDATES_REGION} AS fatal",
    )
    successful_responses = responses.filter(replies.IS_SUCCESS).selectExpr(
        "region_id", "true AS is_reply"
    )
    region_stats = (
        union_all([records, successful_responses])
        .groupBy("region_id")
        .agg(
            *aliased_columns(
                replies="count(is_reply)",
                sound_rows="count_if(sound)",
                kept_rows="if(count_if(fatal) > 0, 0, count_if(sound AND reached))",
                region_lost="count_if(fatal) > 0",
            )
        )
    )
    return region_stats.selectExpr(
        "region_id",
        "replies",
        "sound_rows",
        "kept_rows",
        "sound_rows - kept_rows AS lost_rows",
        "region_lost",
    )
