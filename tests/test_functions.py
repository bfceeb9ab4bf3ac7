"""Unit tests for the SQL expression builders."""

import math
from datetime import date

from deedflow.functions import json
from deedflow.functions.names import normalize_name
from deedflow.functions.sql import array, double, text
from deedflow.functions.values import parse_date, region_key
from tests.support import assert_same_rows, make_df


def evaluate(spark, expression):
    return spark.range(1).selectExpr(expression).first()[0]


def texts(spark, values):
    return make_df(spark, [(value,) for value in values], "value string")


def test_literals_round_trip(spark):
    strings = [
        "",
        "l'étang",
        "back\\slash\\",
        "\\%",
        "line\nbreak",
        "${spark.app.name}",
        "\\u0041",
        "\U0001f3e0",
    ]
    numbers = [0.1, -1e-320, 1e308, -math.inf, 3]
    assert evaluate(spark, array(map(text, strings))) == strings
    assert evaluate(spark, array(map(double, numbers))) == numbers


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    valid_dates = {
        "2020-02-29": date(2020, 2, 29),
        "2021-3-4": date(2021, 3, 4),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_dates = [
        "2021-02-29",
        "2021-13-01",
        "2021",
        "21-03-04",
        "2021-03-04 ",
        "2021-03-04\n",
        "2021-003-04",
        "",
        None,
    ]
    parsed_df = texts(spark, [*valid_dates, *invalid_dates]).selectExpr(
        "value", f"{parse_date('value')} AS day"
    )
    assert_same_rows(
        parsed_df, [*valid_dates.items(), *((value, None) for value in invalid_dates)]
    )


def test_json_getters_return_null_on_type_mismatch(spark):
    # Each row holds the JSON text, its type, and the results of the string, boolean, number and unsigned getters.
    expected = [
        ('"12"', "string", "12", None, None, None),
        ('"true"', "string", "true", None, None, None),
        ("true", "boolean", None, True, None, None),
        ("12", "number", None, None, 12.0, 12),
        ("12.0", "number", None, None, 12.0, None),
        ("1.2E1", "number", None, None, 12.0, None),
        ("-1", "number", None, None, -1.0, None),
        (str(2**63 - 1), "number", None, None, 2.0**63, 2**63 - 1),
        (str(2**63), "number", None, None, 2.0**63, None),
        ("null", "null", None, None, None, None),
        ("[12]", "array", None, None, None, None),
        ("{}", "object", None, None, None, None),
    ]
    variant_expr = json.get_field("document", "", "variant")
    result_df = json.parse_json_column(
        texts(spark, [row[0] for row in expected]), "value", "document"
    ).selectExpr(
        "value",
        json.type_name(variant_expr),
        json.binary_to_string(json.get_field("document", "", "binary")),
        *(
            getter(variant_expr)
            for getter in (json.boolean, json.number, json.unsigned)
        ),
    )
    assert_same_rows(result_df, expected)


def test_region_keys_of_different_files_do_not_collide(spark):
    assert evaluate(
        spark, array([region_key("'1'", "10"), region_key("'11'", "0")])
    ) == ["1_10", "11_0"]


def test_normalize_name_changes_only_accents_case_and_extra_spaces(spark):
    names = {
        "  de  l'Étang ": "DE L'ETANG",
        "pré\tlong": "PRE\tLONG",
        "cœur-d'Øre": "CŒUR-D'ØRE",
        None: None,
    }
    assert_same_rows(
        texts(spark, names).select("value", normalize_name("value")),
        list(names.items()),
    )
