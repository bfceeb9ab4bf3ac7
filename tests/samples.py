"""Builders for synthetic API responses, boundaries and staged rows used in tests."""

import json
from datetime import UTC, date, datetime

from deedflow.schemas import Tables
from tests.support import make_df

NOON = datetime(2026, 2, 2, 12, tzinfo=UTC)
TOO_LARGE_BODY = '{"message":"Surface 77 km2 du GeoJSON trop grande"}'


def make_parcel(idpar, *surfaces, **changes):
    land_uses = [
        {"libregroupement": "Sols", "surface": surface} for surface in surfaces
    ]
    return {
        "idpar": idpar,
        "parcvendue": True,
        "adresses": [{"codepostal": "01000"}],
        "dcnt": land_uses,
    } | changes


def make_disposition(*parcels, **changes):
    return {"idmutation": 7, "valeurfonc": 900, "parcelles": list(parcels)} | changes


def make_sale(*dispositions, **changes):
    labels = {
        "typologie": {"libelle": "Maison"},
        "nature_mutation": {"libelle": "Vente"},
    }
    return {
        "properties": {
            "vefa": False,
            "datemut": "2021-03-04",
            **labels,
            "dispositions": list(dispositions),
        }
        | changes
    }


def make_body(*sales):
    return json.dumps({"features": list(sales)})


def make_body_with_parcels(*parcels, **changes):
    return make_body(make_sale(make_disposition(*parcels, **changes)))


def make_response(
    response_id, body, region="r_0", path="", attempt=1, status=200, fetched_at=NOON
):
    return (response_id, region, path, attempt, status, fetched_at, body)


def make_rectangle(left, bottom, right, top):
    return [[left, bottom], [right, bottom], [right, top], [left, top], [left, bottom]]


def make_polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def make_boundary(*geometries):
    return json.dumps({"features": [{"geometry": geometry} for geometry in geometries]})


def make_areas(spark, *geometries):
    return make_df(spark, list(enumerate(map(json.dumps, geometries))), "search_areas")


def staged_row(idg, **changes):
    row = {
        "idg": idg,
        "idpar": f"P{idg}",
        "idmutation": idg,
        "vefa": False,
        "datemut": date(2021, 3, 4),
    }
    return (
        row
        | {"valeur_fonciere": 100.0, "folder": "f", "shard": "s", "staged_at": NOON}
        | changes
    )


def staged_class(idg, **changes):
    return {
        "idg": idg,
        "libelle": "Sols",
        "surface": 5.0,
        "folder": "f",
        "shard": "s",
        "staged_at": NOON,
    } | changes


def make_staged_tables(spark, mutations, classes=()):
    return Tables(
        make_df(spark, mutations, "staged_mutations"),
        make_df(spark, classes, "staged_classes"),
    )
