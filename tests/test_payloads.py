"""Test JSON payload parsing and validation. The malformed payloads are synthetic."""

import json

from pyspark.sql.functions import col

from brewline.functions.payloads import join_id_millis
from brewline.operators.decode import with_fields, with_required_fields
from tests.builders import make_df, products


def read(spark, payloads, field, column=None):
    df = with_fields(
        make_df(spark, [(text,) for text in payloads], "payload string"), field
    )
    return dict(df.select("payload", column or field).collect())


def parse_json_tokens(spark, tokens, field):
    parsed = read(spark, [f'{{"{field}":{token}}}' for token in tokens], field)
    return {token: parsed[f'{{"{field}":{token}}}'] for token in tokens}


def test_is_object_requires_exactly_one_strict_json_object(spark):
    valid = ["{}", ' \n{"a":1}\t', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":"]"}']
    invalid = [
        *(
            None,
            "",
            "null",
            "5",
            '"x"',
            '[{"a":1}]',
            '{"a":1',
            '{"a":1}}',
            '{"a":1} x',
            '{"a":1,}',
        ),
        *(
            '{"a":1},{"a":2}',
            '{"a":1},0]',
            '{"a":1}]',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
        ),
        *('{"a":"raw\ttab"}', '{"a":"\\q"}', '﻿{"a":1}', '{"a":1/**/}', '{"a":[1}'),
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert read(spark, expected, "milk", "is_object") == expected


def test_parses_integer_fields(spark):
    valid = {
        "250": 250,
        '"250"': 250,
        '"+7"': 7,
        '"\\u0035"': 5,
        "200.9": 200,
        "200.99999999999999999999": 200,
        "-0.9": 0,
        "2.5e2": 250,
        "1e-9": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "true",
        "null",
        '" 250"',
        '"2.5"',
        '""',
        "[1]",
        "{}",
        "2147483648",
        "1e30",
        "1e999",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_json_tokens(spark, expected, "calories") == expected


def test_parses_double_fields(spark):
    valid = {
        "2": 2.0,
        "0.1": 0.1,
        '" 1.5e1 "': 15.0,
        '".5"': 0.5,
        "1e30": 1e30,
        "5e-324": 5e-324,
    }
    invalid = [
        "false",
        "null",
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"0x1p3"',
        "1e999",
        '"1e999"',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_json_tokens(spark, expected, "sugar_g") == expected


def test_parses_string_fields(spark):
    valid = {
        '""': "",
        '"null"': "null",
        '"\\"a\\""': '"a"',
        '"\\ud83c\\udf75 "': "\U0001f375 ",
    }
    valid['"Infinity"'] = "Infinity"
    expected = valid | dict.fromkeys(["5", "1e999", "true", "null", '["a"]'])
    assert parse_json_tokens(spark, expected, "product_name") == expected


def test_field_lookup_is_top_level_case_sensitive_and_uses_last_duplicate(spark):
    expected = {
        '{"milk":1,"milk":2}': 2,
        '{"milk":1,"milk":null}': None,
        '{"Milk":1}': None,
        '{"drink":{"milk":1}}': None,
        '{"\\u006dilk":3}': 3,
    }
    assert read(spark, expected, "milk") == expected


def test_reports_first_validation_error(spark):
    expected = {
        None: ("null_payload", None),
        "{bad": ("not_object", None),
        "{}": ("missing_field", "milk"),
        '{"milk":null}': ("null_field", "milk"),
        '{"milk":0,"calories":true}': ("unreadable_field", "calories"),
        '{"milk":0,"calories":1}': (None, None),
    }
    payloads_df = make_df(spark, [(text,) for text in expected], "payload string")
    result = with_required_fields(payloads_df, "milk", "calories").collect()
    assert {row.payload: (row.reason, row.field_name) for row in result} == expected


def test_join_id_millis_parses_digits_after_last_underscore(spark):
    expected = {"Iced_Tea_1704103200000": 1704103200000, "_007": 7}
    expected |= dict.fromkeys(["Tea_", "17", "Tea_-1", "Tea_1\n", "Tea_" + "9" * 19])
    ids_df = make_df(spark, [(text,) for text in expected], "id string")
    assert dict(ids_df.select("id", join_id_millis(col("id"))).collect()) == expected
