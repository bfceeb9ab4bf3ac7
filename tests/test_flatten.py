"""Tests for flattening malformed API responses. All malformed responses are synthetic."""

from datetime import date

import pytest

from deedflow.operators.flatten import DOCUMENT_ORDER, assign_ids, build_tables, flatten
from deedflow.operators.unnest import read_records
from tests.samples import (
    make_body,
    make_body_with_parcels,
    make_disposition,
    make_parcel,
    make_response,
    make_sale,
)
from tests.support import (
    assert_same_rows,
    column,
    get_final_plan,
    make_df,
    collect_rows,
)

A = make_parcel("A", 120, 0.5)
B = make_parcel("B")
C = make_parcel("C", 1)


def make_three_parcel_sale(middle=B, first=None, second=None, **overrides):
    return make_sale(
        make_disposition(A, middle, **(first or {})),
        make_disposition(C, **(second or {})),
        **overrides,
    )


# Each case is (body, parcels kept under "truncate", parcels kept under "skip", rejected member and reason).
CORRUPTION_CASES = {
    "none": (make_body(make_three_parcel_sale()), "ABC", "ABC", None),
    "repeated key": (
        '{"features": 1, ' + make_body(make_three_parcel_sale())[1:],
        "ABC",
        "ABC",
        None,
    ),
    "null body": (None, "", "", "body invalid_json"),
    "cut off": (make_body(make_three_parcel_sale())[:-1], "", "", "body invalid_json"),
    "trailing text": (
        make_body(make_three_parcel_sale()) + "]",
        "",
        "",
        "body invalid_json",
    ),
    "two values": (
        make_body(make_three_parcel_sale()) + ",{}",
        "",
        "",
        "body invalid_json",
    ),
    "not an object": ("[]", "", "", "features missing"),
    "features mistyped": ('{"features": {}}', "", "", "features mistyped"),
    "stray before sale": (
        make_body(7, make_three_parcel_sale()),
        "",
        "ABC",
        "properties missing",
    ),
    "properties mistyped": (
        make_body(make_three_parcel_sale(), {"properties": []}),
        "ABC",
        "ABC",
        "properties mistyped",
    ),
    "stray before disposition": (
        make_body(make_sale(7, make_disposition(A))),
        "A",
        "A",
        None,
    ),
    "stray before parcel": (make_body_with_parcels(None, A), "A", "A", None),
    "boolean as text": (
        make_body(make_three_parcel_sale(vefa="false")),
        "",
        "",
        "vefa mistyped",
    ),
    "label not nested": (
        make_body(make_three_parcel_sale(typologie="Maison")),
        "",
        "",
        "typologie.libelle missing",
    ),
    "null price": (
        make_body(make_three_parcel_sale(first={"valeurfonc": None})),
        "",
        "C",
        "valeurfonc missing",
    ),
    "price as text": (
        make_body(make_three_parcel_sale(first={"valeurfonc": "12"})),
        "",
        "C",
        "valeurfonc mistyped",
    ),
    "no parcels": (
        make_body(make_three_parcel_sale(first={"parcelles": []})),
        "C",
        "C",
        None,
    ),
    "fault without parcels": (
        make_body(make_sale(make_disposition(valeurfonc=True), make_disposition(C))),
        "",
        "C",
        "valeurfonc mistyped",
    ),
    "negative id": (
        make_body(make_three_parcel_sale(second={"idmutation": -1})),
        "AB",
        "AB",
        "idmutation mistyped",
    ),
    "id with a fraction": (
        make_body(make_three_parcel_sale(second={"idmutation": 7.0})),
        "AB",
        "AB",
        "idmutation mistyped",
    ),
    "id too large": (
        make_body(make_three_parcel_sale(second={"idmutation": 2**63})),
        "AB",
        "AB",
        "idmutation mistyped",
    ),
    "two bad members": (
        make_body(make_three_parcel_sale(make_parcel(5, dcnt=None))),
        "A",
        "AC",
        "dcnt missing",
    ),
    "no address": (
        make_body(make_three_parcel_sale(make_parcel("B", adresses=[]))),
        "A",
        "AC",
        "adresses mistyped",
    ),
    "null first address": (
        make_body(make_three_parcel_sale(make_parcel("B", adresses=[None, {}]))),
        "A",
        "AC",
        "adresses mistyped",
    ),
    "invalid date": (
        make_body(
            make_sale(make_disposition(A)),
            make_sale(make_disposition(B), datemut="2021-02-30"),
        ),
        "",
        "A",
        "datemut bad_date",
    ),
    "invalid date, no parcels": (
        make_body(make_sale(datemut="2021"), make_sale(make_disposition(B))),
        "B",
        "B",
        "datemut bad_date",
    ),
}


@pytest.mark.parametrize(("policy", "place"), [("truncate", 1), ("skip", 2)])
def test_malformed_responses_follow_error_policy(spark, policy, place):
    case_names = list(CORRUPTION_CASES)
    responses = make_df(
        spark,
        [
            make_response(response_id, CORRUPTION_CASES[name][0], region=name)
            for response_id, name in enumerate(case_names)
        ],
        "responses",
    )
    flattened = flatten(responses, policy)
    parcels = collect_rows(flattened.parcels.select("region_id", "idpar"))
    parcel_ids_by_case = {
        name: "".join(
            sorted(row["idpar"] for row in parcels if row["region_id"] == name)
        )
        for name in case_names
    }
    assert parcel_ids_by_case == {
        name: case[place] for name, case in CORRUPTION_CASES.items()
    }
    rejects = [
        (case_names[row["response_id"]], f"{row['member']} {row['reason']}")
        for row in collect_rows(flattened.rejects)
    ]
    assert sorted(rejects) == sorted(
        (name, case[3]) for name, case in CORRUPTION_CASES.items() if case[3]
    )


def test_invalid_date_drops_region_only_if_parsing_reaches_it(spark):
    bad_date_sale = make_sale(make_disposition(B), datemut="04/03/2021")
    responses = [
        make_response(1, make_body_with_parcels(A), region="lost"),
        make_response(2, make_body(bad_date_sale), region="lost"),
        make_response(
            3,
            make_body(make_sale(make_disposition(C)), 7, bad_date_sale),
            region="kept",
        ),
        make_response(4, make_body(bad_date_sale), region="kept", status=500),
    ]
    flattened = flatten(make_df(spark, responses, "responses"))
    assert column(flattened.lost_regions, "region_id") == ["lost"]
    assert column(flattened.parcels, "idpar") == ["C"]


def test_tables_share_ids_and_do_not_coerce_types(spark):
    addresses = [{"novoie": 12, "voie": " DES LILAS"}, {"btq": "B"}]
    first_parcel = make_parcel(
        "A", 120, 0.999, "5", 120, adresses=addresses, parcvendue=False
    )
    responses = [
        make_response(9, make_body_with_parcels(C)),
        make_response(
            2,
            make_body(
                make_sale(
                    make_disposition(first_parcel, B, valeurfonc=2.5e5),
                    datemut="2021-3-4",
                )
            ),
        ),
    ]
    mutations, classes = build_tables(
        assign_ids(flatten(make_df(spark, responses, "responses")).parcels, start=10)
    )
    sale_date = date(2021, 3, 4)
    assert_same_rows(
        mutations.select(
            "idg",
            "idpar",
            "datemut",
            "valeur_fonciere",
            "vendu",
            "btq",
            "voie",
            "novoie",
        ),
        [
            (10, "A", sale_date, 250000.0, False, None, " DES LILAS", None),
            (11, "B", sale_date, 250000.0, True, None, None, None),
            (12, "C", sale_date, 900.0, True, None, None, None),
        ],
    )
    assert_same_rows(
        classes, [(10, "Sols", 120.0), (10, "Sols", 120.0), (12, "Sols", 1.0)]
    )


@pytest.mark.parametrize("on_error", ["truncate", "skip"])
def test_ids_are_consecutive_in_document_order_despite_malformed_elements(
    spark, data_folders, on_error
):
    responses = spark.read.parquet(f"{data_folders['awkward']}/responses.parquet")
    large_body = make_body(
        *[make_three_parcel_sale()] * 700,
        make_sale(*[make_disposition(A, 5, B)] * 33, make_disposition(*[C] * 129)),
    )
    parcels = flatten(
        responses.union(
            make_df(spark, [make_response(-9, large_body, region="long")], "responses")
        ),
        on_error,
    ).parcels
    rows = collect_rows(
        assign_ids(parcels, start=3).orderBy(*DOCUMENT_ORDER).select("idg")
    )
    assert len(rows) > 2500 and [row["idg"] for row in rows] == list(
        range(3, 3 + len(rows))
    )


def test_responses_are_parsed_once_without_shuffle(spark):
    plan = get_final_plan(
        read_records(
            make_df(spark, [make_response(1, make_body_with_parcels(A))], "responses")
        ).filter("idpar = 'A'")
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_unknown_error_policy_raises(spark):
    with pytest.raises(ValueError, match="on_error"):
        flatten(make_df(spark, [], "responses"), "ignore")
