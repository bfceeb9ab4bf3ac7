"""Reference implementations for parsing and validating API responses and boundary files."""

import json
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

ADDRESS_FIELDS = (
    "btq",
    "voie",
    "novoie",
    "codvoie",
    "commune",
    "typvoie",
    "codepostal",
)
INVALID = object()


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def get_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def typed_or_none(value, expected_type):
    return value if type(value) is expected_type else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def parse_sale_id(value):
    return value if type(value) is int and 0 <= value < 2**63 else None


def parse_date(text):
    match = re.fullmatch(
        r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", typed_or_none(text, str) or ""
    )
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def enumerate_objects(value, path):
    return [
        (index, item)
        for index, item in enumerate(typed_or_none(get_path(value, path), list) or [])
        if isinstance(item, dict)
    ]


def get_first_address(parcel):
    address = (typed_or_none(parcel.get("adresses"), list) or [None])[0]
    return {
        name: typed_or_none(get_path(address, name), str) for name in ADDRESS_FIELDS
    }


def parse_bodies(responses):
    successful = (response for response in responses if response["status"] == 200)
    return [
        (response, load(response["body"]))
        for response in sorted(successful, key=lambda response: response["response_id"])
    ]


def _is_type(expected_type):
    return lambda value: type(value) is expected_type


SALE_VALIDATORS = {
    "vefa": _is_type(bool),
    "datemut": _is_type(str),
    "typologie.libelle": _is_type(str),
    "nature_mutation.libelle": _is_type(str),
    "dispositions": _is_type(list),
}
DISPOSITION_VALIDATORS = {
    "parcelles": _is_type(list),
    "valeurfonc": lambda value: number(value) is not None,
    "idmutation": lambda value: parse_sale_id(value) is not None,
}
PARCEL_VALIDATORS = {
    "dcnt": _is_type(list),
    "idpar": _is_type(str),
    "parcvendue": _is_type(bool),
    "adresses": lambda value: type(value) is list
    and value
    and isinstance(value[0], dict),
}


def find_fault(element, validators):
    for field, is_valid in validators.items():
        if not is_valid(get_path(element, field)):
            return field, "missing" if get_path(element, field) is None else "mistyped"
    return None


def walk_response(response, body):
    """Yield ("fault" | "bad_date", position, (field, reason)) and ("parcel", position, row) in document order."""
    if error := (
        ("body", "invalid_json")
        if body is INVALID
        else find_fault(body, {"features": _is_type(list)})
    ):
        yield "fault", (-1, -1, -1), error
        return
    for i, feature in enumerate(body["features"]):
        sale = get_path(feature, "properties")
        if error := find_fault(feature, {"properties": _is_type(dict)}) or find_fault(
            sale, SALE_VALIDATORS
        ):
            yield "fault", (i, -1, -1), error
            continue
        if parse_date(sale["datemut"]) is None:
            yield "bad_date", (i, -1, -1), ("datemut", "bad_date")
        for j, disposition in enumerate_objects(sale, "dispositions"):
            if error := find_fault(disposition, DISPOSITION_VALIDATORS):
                yield "fault", (i, j, -1), error
                continue
            for k, parcel in enumerate_objects(disposition, "parcelles"):
                if error := find_fault(parcel, PARCEL_VALIDATORS):
                    yield "fault", (i, j, k), error
                else:
                    yield "parcel", (i, j, k), _build_parcel_row(
                        response, (i, j, k), sale, disposition, parcel
                    )


def _build_parcel_row(response, position, sale, disposition, parcel):
    land_uses = [
        (use.get("libregroupement"), number(use.get("surface")))
        for _, use in enumerate_objects(parcel, "dcnt")
    ]
    classes = [
        {"libelle": label, "surface": area}
        for label, area in land_uses
        if type(label) is str and (area or 0) >= 1
    ]
    return {
        "response_id": response["response_id"],
        "region_id": response["region_id"],
        **dict(zip(("sale_pos", "disp_pos", "parcel_pos"), position)),
        "idpar": parcel["idpar"],
        "idmutation": disposition["idmutation"],
        "vefa": sale["vefa"],
        "typologie": sale["typologie"]["libelle"],
        "datemut": parse_date(sale["datemut"]),
        "nature": sale["nature_mutation"]["libelle"],
        **get_first_address(parcel),
        "valeur_fonciere": float(disposition["valeurfonc"]),
        "vendu": parcel["parcvendue"],
        "classes": classes,
        "class_rows": len(classes),
    }


def flatten_until_fault(responses):
    rows = []
    for response, body in parse_bodies(responses):
        for kind, _, row in walk_response(response, body):
            if kind == "fault":
                break
            if kind == "parcel":
                rows.append(row)
    return rows


def lost_regions(responses):
    return {
        row["region_id"]
        for row in flatten_until_fault(responses)
        if row["datemut"] is None
    }


def mutations(responses):
    lost_region_ids = lost_regions(responses)
    valid_rows = [
        row
        for row in flatten_until_fault(responses)
        if row["region_id"] not in lost_region_ids
    ]
    return [row | {"idg": idg} for idg, row in enumerate(valid_rows)]


def classes(responses):
    return [
        row | land_use for row in mutations(responses) for land_use in row["classes"]
    ]


def land_use_before_cutoff(responses):
    return [
        row
        for row in classes(responses)
        if row["valeur_fonciere"] <= 1e17 and row["datemut"] < date(2025, 8, 15)
    ]


def streamed_parcels(responses):
    return [row for row in flatten_until_fault(responses) if row["datemut"]]


def sound_parcels(responses):
    events = (
        event
        for response, body in parse_bodies(responses)
        for event in walk_response(response, body)
    )
    return [row for kind, _, row in events if kind == "parcel" and row["datemut"]]


def rejects(responses):
    rows = []
    for response, body in parse_bodies(responses):
        bad_date_sales = set()
        for kind, position, error in walk_response(response, body):
            if kind != "parcel" and position[0] not in bad_date_sales:
                rows.append((response["response_id"], *position, *error))
            if kind == "bad_date":
                bad_date_sales.add(position[0])
    return rows


def truncation_loss(responses):
    lost_region_ids = lost_regions(responses)
    response_counts, valid_counts, retained_counts = (
        Counter(row["region_id"] for row in rows)
        for rows in (
            [response for response, _ in parse_bodies(responses)],
            sound_parcels(responses),
            mutations(responses),
        )
    )
    return [
        (
            key,
            count,
            valid_counts[key],
            retained_counts[key],
            valid_counts[key] - retained_counts[key],
            key in lost_region_ids,
        )
        for key, count in response_counts.items()
    ]


def _iter_sales(responses):
    for response, body in parse_bodies(responses):
        for i, feature in enumerate_objects(body, "features"):
            if isinstance(feature.get("properties"), dict):
                yield response, i, feature["properties"]


def sale_attributes(responses):
    rows = []
    for response, i, sale in _iter_sales(responses):
        sale_date = parse_date(sale.get("datemut"))
        sale_dispositions = typed_or_none(sale.get("dispositions"), list)
        string_values = [
            typed_or_none(get_path(sale, path), str)
            for path in ("typologie.libelle", "nature_mutation.libelle", "datemut")
        ]
        epoch_day = sale_date and (sale_date - date(1970, 1, 1)).days
        disposition_count = (
            None if sale_dispositions is None else len(sale_dispositions)
        )
        rows.append(
            (
                response["response_id"],
                i,
                typed_or_none(sale.get("vefa"), bool),
                *string_values,
                sale_date,
                epoch_day,
                disposition_count,
            )
        )
    return rows


def dispositions(responses):
    return [
        (
            response["response_id"],
            i,
            j,
            parse_sale_id(disposition.get("idmutation")),
            number(disposition.get("valeurfonc")),
            (
                len(enumerate_objects(disposition, "parcelles"))
                if isinstance(disposition.get("parcelles"), list)
                else None
            ),
        )
        for response, i, sale in _iter_sales(responses)
        for j, disposition in enumerate_objects(sale, "dispositions")
    ]


def repeated_deliveries(responses):
    tile_by_response = {
        response["response_id"]: (response["region_id"], response["tile_path"])
        for response in responses
    }
    sales = defaultdict(lambda: defaultdict(list))
    for response_id, _, _, sale_id, price, _ in dispositions(responses):
        sales[sale_id][response_id] += (
            [] if price is None else [round(Decimal(repr(price)), 3)]
        )
    rows = []
    for sale_id, prices_by_response in sales.items():
        if sale_id is not None and len(prices_by_response) > 1:
            region_ids, paths = map(
                set, zip(*map(tile_by_response.get, prices_by_response))
            )
            same_region_cause = (
                "several_tiles" if len(paths) > 1 else "repeated_request"
            )
            totals = {sum(prices) for prices in prices_by_response.values() if prices}
            rows.append(
                (
                    sale_id,
                    len(prices_by_response),
                    "several_regions" if len(region_ids) > 1 else same_region_cause,
                    len(totals) > 1,
                )
            )
    return rows


def parcel_addresses(responses):
    return [
        (
            response["response_id"],
            i,
            j,
            k,
            typed_or_none(parcel.get("idpar"), str),
            typed_or_none(parcel.get("parcvendue"), bool),
            (
                len(parcel["adresses"])
                if isinstance(parcel.get("adresses"), list)
                else None
            ),
            *get_first_address(parcel).values(),
        )
        for response, i, sale in _iter_sales(responses)
        for j, disposition in enumerate_objects(sale, "dispositions")
        for k, parcel in enumerate_objects(disposition, "parcelles")
    ]


def schema_drift(responses):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    child_levels = {
        "sale": {"dispositions": "disposition"},
        "disposition": {"parcelles": "parcel"},
    }
    child_levels["parcel"] = {"adresses": "address", "dcnt": "class"}
    occurrences = defaultdict(list)

    def visit(response, level, element):
        for key, value in element.items():
            occurrences[level, key, type_names.get(type(value), "number")].append(
                response
            )
        for array_field, child_level in child_levels.get(level, {}).items():
            for _, child in enumerate_objects(element, array_field):
                visit(response, child_level, child)

    for response, _, sale in _iter_sales(responses):
        visit(response, "sale", sale)
    return [
        (
            *key,
            len(matches),
            len({response["response_id"] for response in matches}),
            min(response["fetched_at"] for response in matches),
        )
        for key, matches in occurrences.items()
    ]


def regions(files):
    return [
        {
            "region_id": f"{file['file_name']}_{index}",
            "source_file": file["file_name"],
            "feature_pos": index,
            "has_geometry": isinstance(feature.get("geometry"), dict),
            "geometry_type": typed_or_none(get_path(feature, "geometry.type"), str),
            "geometry": typed_or_none(feature.get("geometry"), dict),
        }
        for file in files
        if "/" not in file["file_name"]
        for index, (_, feature) in enumerate(
            enumerate_objects(load(file["content"]), "features")
        )
    ]


def file_faults(files):
    rows = []
    for file in files:
        content, file_regions = load(file["content"]), regions([file])
        failures = {
            "subfolder": "/" in file["file_name"],
            "invalid_json": content is INVALID,
            "not_object": not isinstance(content, dict),
            "no_features": not isinstance(get_path(content, "features"), list),
        }
        status = next((name for name, failed in failures.items() if failed), "ok")
        non_object_count = (
            len(content["features"]) - len(file_regions) if status == "ok" else 0
        )
        no_geometry_count = sum(not region["has_geometry"] for region in file_regions)
        non_polygon_count = sum(
            region["has_geometry"] and region["geometry_type"] != "Polygon"
            for region in file_regions
        )
        rows.append(
            (
                file["file_name"],
                status,
                len(file_regions),
                non_object_count,
                no_geometry_count,
                non_polygon_count,
            )
        )
    return rows
