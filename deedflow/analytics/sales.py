"""Shared helpers for aggregating parcel-level rows to the sale level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.functions.values import NOMINAL_PRICE, department, total
from deedflow.operators.unnest import MIN_SURFACE
from deedflow.scaling.joins import broadcast_if_small, checkpoint_with_size, join_skewed
from deedflow.schemas import Tables

# Per-sale aggregate expressions. Dispositions have no id, so equal prices within a sale are counted once.
SALE_PRICE = "cast(sum(DISTINCT valeur_fonciere) AS decimal(38, 2))"
SALE_DATE = "min(datemut)"
SALE_DEPARTMENT = f"min({department()})"

IS_PRICED = f"valeur_fonciere > {NOMINAL_PRICE}"

# A parcel has only a few land classes, so an ``idg`` above this threshold is a hot key shared by many parcels.
LARGE_PARCEL_CLASS_THRESHOLD = 200


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def aggregate_by_sale(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Group by ``idmutation`` and compute the given aggregates."""
    return rows.groupBy("idmutation").agg(*aliased_columns(**aggregates))


def join_distinct_land_classes(
    rows: DataFrame,
    classes: DataFrame,
    *extra_cols: str,
    bulky: int = LARGE_PARCEL_CLASS_THRESHOLD,
) -> DataFrame:
    """Join each parcel to its distinct valid land classes.

    Returns ``(idmutation, idpar, *extra_cols, libelle, surface)`` rows, whose surfaces are meant to be summed.

    Both sides are deduplicated before the join to avoid fan-out. An ``idg`` that collides on many rows of both
    tables would also fan out, so one with more than ``bulky`` class rows is treated as a hot key and pre-aggregated
    to one sum per label. A parcel's other ids contribute only the classes missing from its largest hot key.
    """
    parcel_cols = ["idmutation", "idpar", *extra_cols]
    parcel_keys = filter_not_null(rows, "idg").select("idg", *parcel_cols).distinct()
    valid_classes = (
        filter_not_null(classes, "idg")
        .filter(f"surface >= {MIN_SURFACE}")
        .select("idg", "libelle", "surface")
    )
    distinct_classes = valid_classes.distinct()
    hot_keys, hot_keys_size = checkpoint_with_size(
        valid_classes.groupBy("idg").count().filter(f"count > {bulky}")
    )
    if not hot_keys_size:
        return parcel_keys.join(distinct_classes, "idg").drop("idg").distinct()

    hot_keys = broadcast_if_small(hot_keys, hot_keys_size)
    largest_hot_keys = (
        join_skewed(parcel_keys, hot_keys, ["idg"])
        .groupBy(*parcel_cols)
        .agg(*aliased_columns(main="max(struct(count, idg)).idg"))
    )
    hot_classes = join_skewed(
        distinct_classes, hot_keys, ["idg"], "left_semi"
    ).withColumnRenamed("idg", "main")
    hot_totals = join_skewed(
        largest_hot_keys,
        hot_classes.groupBy("main", "libelle").agg(
            *aliased_columns(surface="sum(surface)")
        ),
        ["main"],
    )
    other_classes = (
        join_skewed(parcel_keys, largest_hot_keys, parcel_cols, "left")
        .filter("NOT idg <=> main")
        .join(distinct_classes, "idg")
        .drop("idg")
        .distinct()
    )
    return hot_totals.unionByName(
        join_skewed(
            other_classes, hot_classes, ["main", "libelle", "surface"], "left_anti"
        )
    ).drop("main")


def sale_totals(tables: Tables) -> DataFrame:
    """Return one row per sale with its date, parcel counts, price and land area."""
    rows = filter_not_null(tables.mutations, "idmutation")
    sales = aggregate_by_sale(
        rows,
        datemut=SALE_DATE,
        parcels="count(DISTINCT idpar)",
        sold_parcels="count(DISTINCT idpar) FILTER (WHERE vendu)",
        prices="count(DISTINCT valeur_fonciere)",
        price=SALE_PRICE,
    )
    land_areas = aggregate_by_sale(
        join_distinct_land_classes(rows, tables.classes), land_area=total("surface")
    )
    return with_columns(
        sales.join(land_areas, "idmutation", "left"), land_area="coalesce(land_area, 0)"
    )


def with_class_totals(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Add the count (``class_rows``) and total area (``surface_total``) of matching classes to each mutations row."""
    join_keys = [*by, "idg"]
    class_totals = (
        filter_not_null(tables.classes, "idg")
        .groupBy(*join_keys)
        .agg(*aliased_columns(class_rows="count(*)", surface_total=total("surface")))
    )
    joined = join_skewed(tables.mutations, class_totals, join_keys, "left")
    return with_columns(
        joined,
        class_rows="coalesce(class_rows, 0)",
        surface_total="coalesce(surface_total, 0)",
    )
