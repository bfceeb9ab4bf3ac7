"""Unnest search responses into sales, dispositions and parcels, with strict JSON types.

Each body is parsed once and then exploded level by level, without a shuffle. A field of the wrong JSON type
becomes null and is never coerced. Positions are zero-based array indexes and count every element.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from deedflow.functions import json, replies
from deedflow.functions.sql import (
    array,
    with_columns,
    with_columns_once,
    first_matching_label,
    let,
    named_struct,
    prefix_sums,
)
from deedflow.functions.values import parse_date
from deedflow.schemas import ADDRESS_COLUMNS

POSITION_COLUMNS = ("sale_pos", "disp_pos", "parcel_pos")

MIN_SURFACE = 1

_ADDRESS_SCHEMA = "struct<{}>".format(
    ", ".join(f"{name}: binary" for name in ADDRESS_COLUMNS)
)
_LAND_USE_SCHEMA = "struct<libregroupement: binary, surface: variant>"
_PARCEL_SCHEMA = f"struct<idpar: binary, parcvendue: variant, adresses: array<{_ADDRESS_SCHEMA}>, dcnt: array<{_LAND_USE_SCHEMA}>>"
_DISPOSITION_SCHEMA = (
    "struct<idmutation: variant, valeurfonc: variant, parcelles: array<{parcel}>>"
)
_SALE_SCHEMA = (
    "struct<properties: struct<vefa: variant, datemut: binary, typologie: struct<libelle: binary>, "
    "nature_mutation: struct<libelle: binary>, dispositions: array<{disposition}>>>"
)
_ANY_OBJECT_SCHEMA = "struct<>"


class _RequiredField(NamedTuple):
    """A required field: its JSON name, output column and value expression, which is null if missing or invalid."""

    name: str
    column: str
    value: str


# Required fields at each level, in validation order.
_BODY_FIELDS = (
    _RequiredField("body", "reply", "reply"),
    _RequiredField("features", "features", "features"),
)
_SALE_FIELDS = (
    _RequiredField("properties", "properties", "sale.properties"),
    _RequiredField("vefa", "vefa", json.boolean("sale.properties.vefa")),
    _RequiredField(
        "datemut", "date_text", json.binary_to_string("sale.properties.datemut")
    ),
    _RequiredField(
        "typologie.libelle",
        "typologie",
        json.binary_to_string("sale.properties.typologie.libelle"),
    ),
    _RequiredField(
        "nature_mutation.libelle",
        "nature",
        json.binary_to_string("sale.properties.nature_mutation.libelle"),
    ),
    _RequiredField("dispositions", "dispositions", "sale.properties.dispositions"),
)
_DISPOSITION_FIELDS = (
    _RequiredField("parcelles", "parcelles", "disposition.parcelles"),
    _RequiredField(
        "valeurfonc", "valeur_fonciere", json.number("disposition.valeurfonc")
    ),
    _RequiredField("idmutation", "idmutation", json.unsigned("disposition.idmutation")),
)
_PARCEL_FIELDS = (
    _RequiredField("dcnt", "dcnt", "parcel.dcnt"),
    _RequiredField("idpar", "idpar", json.binary_to_string("parcel.idpar")),
    _RequiredField("parcvendue", "vendu", json.boolean("parcel.parcvendue")),
    _RequiredField("adresses", "address", "get(parcel.adresses, 0)"),
)


def list_sales(responses: DataFrame) -> DataFrame:
    """Return every sale that has a ``properties`` object, with its attributes, even if other fields are missing."""
    sales = _explode_sales(_parse_bodies(responses, _ANY_OBJECT_SCHEMA)).filter(
        "sale.properties IS NOT NULL"
    )
    return sales.selectExpr(
        "response_id",
        "sale_pos",
        "vefa",
        "typologie",
        "nature",
        "date_text",
        "datemut",
        "unix_date(datemut) AS epoch_day",
        "array_size(dispositions) AS dispositions",
    )


def list_dispositions(responses: DataFrame) -> DataFrame:
    """Return every disposition object with its price. Prices are additive at this grain."""
    sales = _explode_sales(
        _parse_bodies(responses, _DISPOSITION_SCHEMA.format(parcel=_ANY_OBJECT_SCHEMA))
    )
    dispositions = _explode_dispositions(sales).filter("disposition IS NOT NULL")
    return dispositions.selectExpr(
        "response_id",
        "sale_pos",
        "disp_pos",
        "idmutation",
        "valeur_fonciere AS valeurfonc",
        "array_size(array_compact(parcelles)) AS parcels",
    )


def list_parcels(responses: DataFrame) -> DataFrame:
    """Return every parcel object with its first address and its number of ``addresses``."""
    sales = _explode_sales(
        _parse_bodies(responses, _DISPOSITION_SCHEMA.format(parcel=_PARCEL_SCHEMA))
    )
    parcels = _explode_parcels(_explode_dispositions(sales)).filter(
        "parcel IS NOT NULL"
    )
    return parcels.selectExpr(
        "response_id",
        *POSITION_COLUMNS,
        "idpar",
        "vendu",
        "array_size(parcel.adresses) AS addresses",
        *ADDRESS_COLUMNS,
    )


def read_records(responses: DataFrame, ordinals: bool = False) -> DataFrame:
    """Validate the required fields of each response and return the records needed for flattening.

    A record is one of:

    * a parcel whose own and inherited fields are all valid (``is_parcel``). ``reached`` is true if no
      error precedes it in its response;
    * a malformed body, sale, disposition or parcel. ``fault`` names its first invalid field and ``reason`` is
      ``invalid_json``, ``too_large``, ``missing`` or ``mistyped``. Its children are not read; their positions are -1;
    * a placeholder for an empty part of a sale with a ``bad_date``, so that the sale still appears in the output.

    An invalid date does not set ``fault``: the sale's records are only flagged with ``bad_date``. With ``ordinals``,
    a parcel's ``ordinal`` is the number of earlier parcels with a valid date in its response. This slows down query
    planning even if the column is unused.
    """
    bodies = _parse_bodies(responses, _DISPOSITION_SCHEMA.format(parcel=_PARCEL_SCHEMA))
    bodies = with_columns(
        bodies,
        fault="NULL",
        checked=_build_validity_expr(),
        too_large=json.is_too_large("body", "reply"),
    )
    bodies = with_columns(bodies, first_fault=_build_first_error_expr())
    if ordinals:
        bodies = with_columns(bodies, ordinals=_build_ordinals_expr())
    sales = _check_required_fields(
        _explode_sales(_check_required_fields(bodies, "true", _BODY_FIELDS)),
        "sale_pos IS NOT NULL",
        _SALE_FIELDS,
    )
    sales = with_columns(
        sales,
        bad_date="fault IS NULL AND sale_pos IS NOT NULL AND datemut IS NULL",
        dispositions="if(fault IS NULL, dispositions, NULL)",
    )
    dispositions = _check_required_fields(
        _explode_dispositions(sales), "disposition IS NOT NULL", _DISPOSITION_FIELDS
    )
    dispositions = with_columns(
        dispositions, parcelles="if(fault IS NULL, parcelles, NULL)"
    )
    parcels = _explode_parcels(dispositions).filter(
        "parcel IS NOT NULL OR fault IS NOT NULL OR bad_date"
    )
    records = _check_required_fields(parcels, "parcel IS NOT NULL", _PARCEL_FIELDS)

    # Missing and mistyped fields are both null once typed, so look up the invalid field in the parsed response.
    error_path = """concat_ws('',
        '.features[' || sale_pos || ']' || if(fault = 'properties', '', '.properties'),
        '.dispositions[' || disp_pos || ']', '.parcelles[' || parcel_pos || ']', '.' || fault)"""
    reason = first_matching_label(
        {
            "too_large": "too_large",
            "invalid_json": "fault = 'body'",
            "mistyped": json.has_value("reply", error_path),
        },
        otherwise="missing",
    )
    # Do these lookups before computing land uses, whose interpreted functions would otherwise cause the whole
    # response to be copied for each record.
    if ordinals:
        records = with_columns(
            records, ordinal="get(get(get(ordinals, sale_pos), disp_pos), parcel_pos)"
        )
    return with_columns_once(
        records, reason=f"if(fault IS NULL, NULL, {reason})"
    ).selectExpr(
        "response_id",
        "region_id",
        *(f"coalesce({position}, -1) AS {position}" for position in POSITION_COLUMNS),
        "fault IS NULL AND parcel IS NOT NULL AS is_parcel",
        f"first_fault IS NULL OR {array(POSITION_COLUMNS)} < first_fault AS reached",
        *(["ordinal"] if ordinals else []),
        "fault",
        "reason",
        "bad_date",
        "idpar",
        "idmutation",
        "vefa",
        "typologie",
        "datemut",
        "nature",
        *ADDRESS_COLUMNS,
        "valeur_fonciere",
        "vendu",
        f"{_build_land_uses_expr()} AS land_uses",
    )


def _build_land_uses_expr() -> str:
    """Build a SQL expression for a parcel's valid land uses, as ``array<struct<libelle, surface>>``."""
    land_use = named_struct(
        libelle=json.binary_to_string("entry.libregroupement"),
        surface=json.number("entry.surface"),
    )
    is_valid = f"land.libelle IS NOT NULL AND land.surface >= {MIN_SURFACE}"
    return f"filter(transform(dcnt, entry -> {land_use}), land -> {is_valid})"


def _parse_bodies(responses: DataFrame, disposition_schema: str) -> DataFrame:
    """Parse the successful responses, converting nested fields only to the depth of ``disposition_schema``."""
    successful_responses = responses.filter(replies.IS_SUCCESS).select(
        "response_id", "region_id", "body"
    )
    schema = f"array<{_SALE_SCHEMA.format(disposition=disposition_schema)}>"
    return with_columns(
        json.parse_json_column(successful_responses, "body", "reply"),
        features=json.get_field("reply", ".features", schema),
    )


def _explode_sales(bodies: DataFrame) -> DataFrame:
    sales = _explode_with_fields(
        bodies, "posexplode_outer(features) AS (sale_pos, sale)", _SALE_FIELDS
    )
    return with_columns(sales, datemut=parse_date("date_text"))


def _explode_dispositions(sales: DataFrame) -> DataFrame:
    return _explode_with_fields(
        sales,
        "posexplode_outer(dispositions) AS (disp_pos, disposition)",
        _DISPOSITION_FIELDS,
    )


def _explode_parcels(dispositions: DataFrame) -> DataFrame:
    parcels = _explode_with_fields(
        dispositions,
        "posexplode_outer(parcelles) AS (parcel_pos, parcel)",
        _PARCEL_FIELDS,
    )
    return with_columns(
        parcels,
        **{name: json.binary_to_string(f"address.{name}") for name in ADDRESS_COLUMNS},
    )


def _explode_with_fields(
    df: DataFrame, generator: str, fields: Sequence[_RequiredField]
) -> DataFrame:
    return with_columns(
        df.selectExpr("*", generator), **{field.column: field.value for field in fields}
    )


def _check_required_fields(
    df: DataFrame, condition: str, fields: Sequence[_RequiredField]
) -> DataFrame:
    """Set ``fault`` to the first invalid field where ``condition`` is true, unless a parent level already set it."""
    first_invalid_field = first_matching_label(
        {field.name: f"{field.column} IS NULL" for field in fields}
    )
    return with_columns(
        df, fault=f"coalesce(fault, if({condition}, {first_invalid_field}, NULL))"
    )


def _build_validity_expr() -> str:
    """Build a validity mask of a response's sales, dispositions and parcels: nested arrays, null where malformed.

    A valid parcel is 1. A disposition that is not an object is an empty array, and such a parcel is 0. Deriving
    order-dependent values from this mask while the response is still one row avoids the shuffle a window would need.
    """

    def validate_level(
        elements: str,
        element: str,
        fields: Sequence[_RequiredField],
        if_null: str,
        if_valid: str,
    ) -> str:
        is_invalid = " OR ".join(f"{field.value} IS NULL" for field in fields)
        return f"transform({elements}, {element} -> if({element} IS NULL, {if_null}, if({is_invalid}, NULL, {if_valid})))"

    parcel_mask = validate_level(
        "disposition.parcelles", "parcel", _PARCEL_FIELDS, "0", "1"
    )
    disposition_mask = validate_level(
        "sale.properties.dispositions",
        "disposition",
        _DISPOSITION_FIELDS,
        "array()",
        parcel_mask,
    )
    return validate_level("features", "sale", _SALE_FIELDS, "NULL", disposition_mask)


def _build_first_error_expr() -> str:
    """Build a SQL expression for the position array of the first malformed element in ``checked``, or null if none."""

    def find_first_error(elements: str, element: str, child_error: str) -> str:
        position = (
            f"if({element} IS NULL, array(place), array_prepend({child_error}, place))"
        )
        return f"array_min(transform({elements}, ({element}, place) -> {position}))"

    parcel_error = find_first_error("disposition", "parcel", "cast(NULL AS array<int>)")
    return find_first_error(
        "checked", "sale", find_first_error("sale", "disposition", parcel_error)
    )


def _build_ordinals_expr() -> str:
    """Build arrays nested like ``checked`` that count the valid parcels before each parcel, using prefix sums."""

    def count_valid(parcel_mask: str) -> str:
        return f"coalesce(aggregate({parcel_mask}, 0, (sum, one) -> sum + coalesce(one, 0)), 0)"

    def map_with_offsets(
        elements: str, element: str, size: str, build_child: Callable[[str], str]
    ) -> str:
        totals = prefix_sums(f"transform({elements}, ({element}, at) -> {size})")
        offset = f"coalesce(get({element}_totals, {element}_at - 1), 0)"
        return let(
            f"{element}_totals",
            totals,
            f"transform({elements}, ({element}, {element}_at) -> {build_child(offset)})",
        )

    def build_parcel_ordinals(start: str) -> str:
        return map_with_offsets(
            "disposition",
            "parcel",
            "coalesce(parcel, 0)",
            lambda offset: f"{start} + {offset}",
        )

    def build_disposition_ordinals(start: str) -> str:
        return map_with_offsets(
            "sale",
            "disposition",
            count_valid("disposition"),
            lambda offset: build_parcel_ordinals(f"{start} + {offset}"),
        )

    has_valid_date = f"{parse_date(json.binary_to_string('features[at].properties.datemut'))} IS NOT NULL"
    return map_with_offsets(
        "checked",
        "sale",
        f"if({has_valid_date}, {count_valid('flatten(array_compact(sale))')}, 0)",
        build_disposition_ordinals,
    )
