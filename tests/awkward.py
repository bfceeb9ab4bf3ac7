"""Generators for a small edge-case dataset. All rows and corrupted documents are synthetic test data.

Values are drawn from small pools, so nulls, ties, duplicates, ID collisions and touching geometries are common.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from deedflow.schemas import DATASET_SCHEMAS
from tests.support import make_arrow_table

START_TIME = datetime(2026, 2, 2, tzinfo=UTC)
TOO_LARGE_BODY = '{"message":"Surface 1402 km2 du GeoJSON trop grande"}'
JUNK_VALUES = [
    None,
    7,
    7.0,
    -1,
    2**63,
    "7",
    "true",
    "NaN",
    "",
    True,
    [],
    [None, {}],
    {},
    {"libelle": 3},
]


def write_tables(folder, tables):
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_tables(seed):
    rng = random.Random(seed)
    staged_mutations, staged_classes, stage_files = _make_staged_tables(rng)
    return {
        "boundary_files": _make_boundary_files(rng),
        "responses": _responses(rng),
        "staged_mutations": staged_mutations,
        "staged_classes": staged_classes,
        "stage_files": stage_files,
        "published_mutations": _make_published_mutations(rng),
        "published_classes": _make_published_classes(rng),
        "search_areas": search_areas(rng),
        "sale_points": sale_points(rng),
        "later_responses": _responses(rng),
    }


def _corrupt(rng, value, rate):
    """Recursively corrupt a JSON value by randomly dropping keys, replacing values and inserting junk elements."""
    if rng.random() < rate:
        return rng.choice(JUNK_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt(rng, item, rate)
            for key, item in value.items()
            if rng.random() > rate / 2
        }
    if isinstance(value, list):
        items = [_corrupt(rng, item, rate) for item in value]
        if rng.random() < 3 * rate:
            items.insert(rng.randint(0, len(items)), rng.choice(JUNK_VALUES))
        return items
    return value


def _random_json_text(rng, document):
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    with_duplicate_keys = (
        text.replace("{", '{"features": 0, "type": 0, "vefa": 0, ', 1)
        if text.startswith('{"')
        else text
    )
    malformed = [
        None,
        "",
        "null",
        "<html>",
        text[:-2],
        text + "}",
        text + "]",
        text + " x",
        text + text,
        f"{text},1",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.1
        else rng.choice([text, f" {text}\n", with_duplicate_keys])
    )


def _random_ring(rng):
    step = rng.choice([1 / 512, 1 / 256, 1 / 64])
    x = rng.randint(-16, 16) / 256
    y = rng.randint(-16, 16) / 256
    vertices = rng.choice(
        [
            [(0, 0), (3, 0), (3, 2), (0, 2)],
            [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)],
            None,
        ]
    )
    vertices = vertices or [
        (rng.randint(0, 4), rng.randint(0, 4)) for _ in range(rng.randint(2, 7))
    ]
    elevation = [1] if rng.random() < 0.05 else []
    ring = [[x + step * dx, y + step * dy, *elevation] for dx, dy in vertices][
        :: rng.choice([1, -1])
    ]
    return ring + ring[:1] if rng.random() < 0.8 else ring


def _random_geometry(rng):
    def random_polygon():
        outer = _random_ring(rng)
        x, y = rng.choice(outer)[:2]
        shift = rng.choice([0, 1 / 1024, 1 / 256])
        scale = rng.choice([0.25, 0.5, 1, 2])
        hole = [
            [x + (point[0] - x) * scale + shift, y + (point[1] - y) * scale + shift]
            for point in outer
        ]
        return [outer, hole, _random_ring(rng)][: rng.choice([1, 1, 1, 2, 2, 3])]

    if rng.random() < 0.15:
        return _corrupt(
            rng,
            {
                "type": "MultiPolygon",
                "coordinates": [random_polygon(), random_polygon()],
            },
            0.002,
        )
    return _corrupt(
        rng,
        {"type": "Polygon", "coordinates": random_polygon()},
        rng.choice([0, 0, 0, 0.05]),
    )


def search_areas(rng, count=120):
    geojsons = [_random_json_text(rng, _random_geometry(rng)) for _ in range(count)]
    polar_vertices = [(i * math.tau / 400, 0.05 + 0.01 * (i % 3)) for i in range(400)]
    for shift in (0, 0.1):
        star = [
            [shift + radius * math.cos(angle), radius * math.sin(angle)]
            for angle, radius in polar_vertices
        ]
        geojsons.append(json.dumps({"type": "Polygon", "coordinates": [star]}))
    geojsons += [
        json.dumps({"type": "Polygon", "coordinates": rings})
        for rings in ([], [[]], [[[0, 0]] * 4])
    ]
    return list(enumerate(geojsons + geojsons[:5] + geojsons[:2], start=-3))


def sale_points(rng, count=900):
    def random_point():
        grid_point = rng.randint(-20, 30) / 256, rng.randint(-20, 30) / 256
        cluster_point = rng.gauss(0, 0.003), rng.gauss(0, 0.003)
        hotspot_point = rng.gauss(0.02, 0.0004), rng.gauss(0.02, 0.0004)
        edge_case = rng.choice(
            [(None, 0.0), (math.nan, 0.0), (0.0, math.inf), (-0.0, 0.0), (200.0, -95.0)]
        )
        return rng.choices(
            [grid_point, cluster_point, hotspot_point, (1 / 256, 1 / 128), edge_case],
            [6, 4, 4, 4, 1],
        )[0]

    sale_ids = rng.sample(range(-50, 10 * count), count)
    dates = [None, date(2025, 8, 15)] + [
        date(2021, 1, 1) + timedelta(days=offset) for offset in range(0, 1700, 10)
    ]
    property_types = ["Maison"] * 5 + ["maison", None]
    return [
        (
            sale_id,
            *random_point(),
            rng.choice(dates),
            rng.choice(property_types),
            _random_price(rng),
        )
        for sale_id in sale_ids
    ]


def _random_price(rng):
    typical_price = Decimal(rng.randint(1000, 1040) * rng.choice([1, 10001])) / 100
    return rng.choice(
        [None, *map(Decimal, ["1.00", "1.01", "-5.00", "100.00", "9999999999999.99"])]
        + [typical_price] * 12
    )


def _make_boundary_files(rng):
    def random_content():
        features = [
            {
                "geometry": rng.choice(
                    [_random_geometry(rng)] * 8 + JUNK_VALUES[:2] + [{}]
                )
            }
            for _ in range(6)
        ]
        features.insert(rng.randint(0, 6), rng.choice(JUNK_VALUES))
        return _random_json_text(rng, {"features": features})

    edge_cases = [
        ("old/0", random_content()),
        ("list", "[]"),
        ("bare", '{"Features": []}'),
        ("none", '{"features": []}'),
    ]
    return [(str(i), random_content()) for i in range(12)] + edge_cases


def _random_body(rng):
    def random_list(factory):
        return [factory() for _ in range(rng.choice([0, 1, 1, 2, 3]))]

    def random_parcel():
        address = {
            "voie": "DE L'ÉTANG \U0001f3e0",
            "novoie": rng.choice(["12", 12]),
            "Commune": "X",
            "a.b": None,
        }
        land_uses = random_list(
            lambda: {
                "libregroupement": rng.choice(["Sols", ""]),
                "surface": rng.choice([1, 0.999, 2.675]),
            }
        )
        return {
            "idpar": rng.choice("ABC"),
            "parcvendue": rng.random() < 0.8,
            "adresses": [address, {"btq": "B"}],
            "dcnt": land_uses,
        }

    def random_disposition():
        price = rng.choice([0, 1.005, -2.5, 1e-7, 250000])
        sale_id = rng.choice([0, 7, 2**31, 2**63 - 1])
        return {
            "idmutation": sale_id,
            "valeurfonc": price,
            "parcelles": random_list(random_parcel),
        }

    def random_sale():
        invalid_dates = [
            "2021-02-30",
            "2021",
            "2021-03-04T00:00",
            " 2021-03-04",
            "2021-03-04\n",
            "02021-03-04",
            "２０２１-03-04",
        ]
        sale_date = rng.choice(
            invalid_dates
            if rng.random() < 0.06
            else ["2020-2-29", "2025-08-14", "2025-08-15", "1500-01-1"]
        )
        labels = {
            "typologie": {"libelle": " Maison"},
            "nature_mutation": {"libelle": "Échange"},
        }
        return {
            "properties": {
                "vefa": rng.random() < 0.2,
                "datemut": sale_date,
                **labels,
                "dispositions": random_list(random_disposition),
            }
        }

    return _random_json_text(
        rng,
        _corrupt(
            rng,
            {"features": random_list(random_sale) + random_list(random_sale)},
            rng.choice([0, 0.01, 0.05]),
        ),
    )


def _responses(rng):
    near_misses = [
        TOO_LARGE_BODY.lower(),
        "x" + TOO_LARGE_BODY,
        TOO_LARGE_BODY.replace(" km2", "\nkm2"),
        None,
        "402",
    ]
    too_large_bodies = [
        TOO_LARGE_BODY,
        "\n " + TOO_LARGE_BODY.replace(" ", " \t") + " and more",
    ]
    rows = []

    def add_responses(region, path):
        for attempt in rng.choice([[1], [1], [1, 2], [1, 2], [1, 1, 2, 2, 3], [2], []]):
            candidates = [
                (200, _random_body(rng)),
                (403, rng.choice(too_large_bodies)),
                (403, rng.choice(near_misses)),
            ]
            candidates += [
                (rng.choice([402, 501]), TOO_LARGE_BODY),
                (rng.choice([500, None]), "501"),
            ]
            status, body = rng.choices(
                candidates, [6, max(5 - len(path), 0), 0.5, 2, 0.5]
            )[0]
            fetched_at = START_TIME + timedelta(
                seconds=150 * rng.randint(0, 40), microseconds=rng.choice([0, 0, 1])
            )
            rows.append([region, path, attempt, status, fetched_at, body])
        if any(row[:2] == [region, path] and row[3] == 403 for row in rows[-5:]):
            for side in rng.choice(["01", "01", "01", "0x"]):
                add_responses(region, path + side)

    for region in (f"{file}_{feature}" for file in range(13) for feature in range(6)):
        add_responses(region, "")
    return [
        (response_id, *row)
        for response_id, row in zip(rng.sample(range(-5, 10**12), len(rows)), rows)
    ]


def _random_mutation(rng, idg):
    sale_id = rng.randint(0, 150)
    default_parcel = f"{('01', '2A', '2a')[sale_id % 3]}000000AA{sale_id // 2:04d}"
    default_date = date(2022, 1, 1) + timedelta(days=sale_id * 37 % 1400)
    return {
        "idg": idg,
        "idpar": rng.choice(
            [default_parcel] * 12
            + ["01000000AA0000", "2A000000AA0001 ", "", "\U0001f3e0é"]
        ),
        "idmutation": rng.choice([sale_id] * 30 + [2**31, -1]),
        "vefa": rng.random() < 0.2,
        "typologie": rng.choice(["Maison"] * 4 + ["Appartement", "maison"]),
        "datemut": rng.choice(
            [default_date] * 10 + [date(2025, 8, 15), date(2021, 12, 31)]
        ),
        "nature": rng.choice(["Vente"] * 4 + ["Échange"]),
        "voie": rng.choice(
            ["DE L'ÉTANG", " de  l'étang ", "DE L ETANG", " ", "́", "\tDU PRÉ"]
        ),
        "commune": rng.choice(["ORMÈCHE", " ormèche ", "ORMECHE", ""]),
        "codepostal": rng.choice(
            ["01000"] * 9
            + ["0100 ", "01000 ", "", "０1000", "0100\U0001f3e0", "01000\n"]
        ),
        "valeur_fonciere": rng.choice(
            [Decimal(100 + sale_id)] * 5 + [_random_price(rng)]
        ),
        "vendu": rng.random() < 0.9,
    }


def _with_nulls_and_duplicates(rng, rows):
    rows = [
        {name: None if rng.random() < 0.04 else value for name, value in row.items()}
        for row in rows
    ]
    return rows + rng.choices(rows, k=40) + rows[:1] * 30


def _make_published_mutations(rng):
    return _with_nulls_and_duplicates(
        rng,
        [
            _random_mutation(rng, rng.choice([idg] * 9 + [5, 2**31]))
            for idg in range(350)
        ],
    )


def _make_published_classes(rng):
    surfaces = [
        Decimal(text)
        for text in (
            "0.99",
            "1.00",
            "0.00",
            "-3.00",
            "120.50",
            "120.50",
            "9999999999.99",
        )
    ]
    rows = [
        {
            "idg": rng.randint(0, 370),
            "libelle": rng.choice(["Sols", " SOLS", "", "Prés"]),
            "surface": area,
        }
        for area in rng.choices(surfaces, k=450)
    ]
    return _with_nulls_and_duplicates(rng, rows)


def _make_staged_tables(rng):
    mutations, classes, files = [], [], set()
    for run in range(30):
        folder, defect = f"run_{run}", rng.choice(
            [None, None, None, "id", "price", "surface", "orphan", "twin"]
        )
        ids = iter(range(rng.choice([40 * run] * 4 + [0, 2**31 - 5]), 2**40))
        for shard in rng.sample(["a", "B", "é", "a_1", "mutations", f"own_{run}"], 3):
            source = {"folder": folder, "shard": shard}
            files |= {
                f"{folder}/{table}_{shard}.parquet"
                for table in ("mutations", "classes")[: 2 - (defect == "twin")]
            }
            for _ in range(rng.randint(0, 6)):
                idg = next(ids)
                staged_at = START_TIME + timedelta(minutes=30 * rng.randint(0, 20))
                row = _random_mutation(rng, idg) | source | {"staged_at": staged_at}
                prices = [float(row["valeur_fonciere"] or 0)] * 6 + [
                    1.005,
                    0.125,
                    -0.125,
                    2.675,
                    -0.0,
                    9999999999999.99,
                ]
                prices += [math.nan, math.inf, 1e13, -9999999999999.996, 1e17, 2e17] * (
                    defect == "price"
                )
                row["valeur_fonciere"] = rng.choice(prices)
                mutations += [row, row | {"idg": idg if defect == "id" else next(ids)}][
                    : rng.choice([1, 1, 2])
                ]
                for _ in range(rng.choice([0, 1, 2])):
                    area = rng.choice(
                        [1.0, 1.005, 35.555]
                        + [1e10, 9999999999.996, math.nan] * (defect == "surface")
                    )
                    delay = timedelta(
                        minutes=rng.choice([0, 30, 60]),
                        microseconds=rng.choice([0, 0, 1, -1]),
                    )
                    parent_id = idg + 1000 * (defect == "orphan" and rng.random() < 0.3)
                    classes.append(
                        source
                        | {
                            "idg": parent_id,
                            "libelle": "Sols",
                            "surface": area,
                            "staged_at": staged_at + delay,
                        }
                    )
        classes.append(
            {
                "folder": folder,
                "shard": "left",
                "idg": 0,
                "libelle": "",
                "surface": 1e10,
                "staged_at": START_TIME,
            }
        )
    files |= {
        "mutations_x.parquet",
        "a/b/mutations_x.parquet",
        "a/Mutations_x.parquet",
        "a/classes_x.parquet.tmp",
    }
    return (
        mutations,
        classes + classes[:9],
        [(path, START_TIME) for path in sorted(files)],
    )
