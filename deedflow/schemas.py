"""Table schemas of the data model, as Spark DDL.

A *mutation* is a property sale and a *disposition* a separately priced part of it. The
``mutations`` table has one row per parcel of a disposition, each repeating the disposition's total
price. The ``classes`` table has one row per land use of such a parcel, joined on the row ID ``idg``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class Tables(NamedTuple):
    """A mutations table and its associated classes table."""

    mutations: DataFrame
    classes: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Apply the same transformation to both tables."""
        return Tables(transform(self.mutations), transform(self.classes))


# Number suffix, street, house number, street code, commune, street type and postcode.
ADDRESS_COLUMNS = (
    "btq",
    "voie",
    "novoie",
    "codvoie",
    "commune",
    "typvoie",
    "codepostal",
)

_MUTATION_TYPES = {
    "idg": "bigint",
    "idpar": "string",
    "idmutation": "bigint",
    "vefa": "boolean",
    "typologie": "string",
    "datemut": "date",
    "nature": "string",
    **dict.fromkeys(ADDRESS_COLUMNS, "string"),
    "valeur_fonciere": "double",
    "vendu": "boolean",
}
_CLASS_TYPES = {"idg": "bigint", "libelle": "string", "surface": "double"}

MUTATION_COLUMNS = tuple(_MUTATION_TYPES)
CLASS_COLUMNS = tuple(_CLASS_TYPES)

REQUIRED_COLUMNS = {
    "mutations": ("idg", "idpar", "idmutation", "vefa", "datemut", "valeur_fonciere"),
    "classes": CLASS_COLUMNS,
}

# Decimal precision of the curated amounts; the scale is 2.
PRICE_DIGITS = 15
SURFACE_DIGITS = 12


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


STAGED_MUTATIONS_SCHEMA = _to_ddl(_MUTATION_TYPES)
STAGED_CLASSES_SCHEMA = _to_ddl(_CLASS_TYPES)
CURATED_MUTATIONS_SCHEMA = _to_ddl(
    _MUTATION_TYPES | {"valeur_fonciere": f"decimal({PRICE_DIGITS},2)"}
)
CURATED_CLASSES_SCHEMA = _to_ddl(
    _CLASS_TYPES | {"surface": f"decimal({SURFACE_DIGITS},2)"}
)
CURATED_SCHEMAS = {
    "mutations": CURATED_MUTATIONS_SCHEMA,
    "classes": CURATED_CLASSES_SCHEMA,
}

RESPONSES_SCHEMA = (
    "response_id bigint, region_id string, tile_path string, attempt int, status int, "
    "fetched_at timestamp, body string"
)

_STAGING_COLUMNS = "folder string, shard string, staged_at timestamp"

# Schemas of the tables in a data directory, each stored as NAME.parquet.
DATASET_SCHEMAS = {
    "boundary_files": "file_name string, content string",
    "responses": RESPONSES_SCHEMA,
    "later_responses": RESPONSES_SCHEMA,
    "staged_mutations": f"{STAGED_MUTATIONS_SCHEMA}, {_STAGING_COLUMNS}",
    "staged_classes": f"{STAGED_CLASSES_SCHEMA}, {_STAGING_COLUMNS}",
    "stage_files": "file_path string, modified_at timestamp",
    "published_mutations": CURATED_MUTATIONS_SCHEMA,
    "published_classes": CURATED_CLASSES_SCHEMA,
    "search_areas": "area_id bigint, geojson string",
    "sale_points": (
        "idmutation bigint, x double, y double, datemut date, typologie string, valeurfonc decimal(15,2)"
    ),
}
