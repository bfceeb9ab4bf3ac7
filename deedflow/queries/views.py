"""Helpers for combining the mutations and classes tables into one result."""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns
from deedflow.scaling.joins import union_all
from deedflow.schemas import Tables


def stack_tables(tables: Tables) -> DataFrame:
    """Union both tables, keeping all columns and adding ``table_name``, ``label`` and ``amount``.

    ``label`` and ``amount`` hold the parcel id and price for mutations, and the land use and surface area for classes.
    """
    return union_all(
        [
            with_columns(
                tables.mutations,
                table_name="'mutations'",
                label="idpar",
                amount="valeur_fonciere",
            ),
            with_columns(
                tables.classes,
                table_name="'classes'",
                label="libelle",
                amount="surface",
            ),
        ]
    )
