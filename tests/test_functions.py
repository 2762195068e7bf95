"""Tests for column expressions. All names, phone numbers and corrupted payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from storepulse.functions import masking, numbers, payloads, times
from storepulse.plans.coupons import alert_id
from storepulse.session import settings
from tests.support import create_df, to_epoch_millis


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    def assert_expression_results(expression, expected, input_type="STRING"):
        df = create_df(spark, f"value {input_type}", [(value,) for value in expected])
        assert dict(df.select("value", expression(col("value"))).collect()) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression_results


def test_amount_parses_to_exact_decimal_or_null(check):
    malformed = dict.fromkeys(
        ["n/a", "", " 1", "1\n", "1.", ".5", "1.234", "1e3", "+1", "１", "1" * 13, None]
    )
    check(
        numbers.amount,
        {
            "12.5": Decimal("12.50"),
            "-0.01": Decimal("-0.01"),
            "007": Decimal(7),
            **malformed,
        },
    )


def test_quantity_accepts_only_unsigned_integers_up_to_nine_digits(check):
    check(
        numbers.quantity,
        {
            "0": 0,
            "999999999": 999_999_999,
            **dict.fromkeys(["1000000000", "-1", "2.0", "", None]),
        },
    )


def test_max_line_amount_preserves_decimal_precision(check):
    expected = Decimal("999999999999.99") * 999_999_999
    check(
        lambda price: numbers.line_amount(price, lit("999999999")),
        {"999999999999.99": expected},
    )


def test_floor_div_rounds_down_and_is_exact_beyond_double_precision(check):
    check(
        lambda value: numbers.floor_div(value, 10),
        {19: 1, -1: -1, -10: -1, 2**62 + 9: (2**62 + 9) // 10},
        "BIGINT",
    )


def test_percent_rounds_half_up(check):
    check(
        lambda part: numbers.percent(part, lit(32)),
        {1: Decimal("3.13"), 32: Decimal(100)},
        "BIGINT",
    )


def test_parse_time_requires_exact_format_and_valid_datetime(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "",
        None,
    ]
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"]
    check(
        times.parse_time,
        {**{text: to_epoch_millis(text) for text in valid}, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    ("zone", "expected"), [("UTC", "2020-11-15 03"), ("Asia/Shanghai", "2020-11-15 11")]
)
def test_date_and_hour_use_given_time_zone(check, zone, expected):
    def format_local_hour(ms):
        return concat_ws(
            " ",
            times.date_text(times.to_local_millis(ms, zone)),
            times.format_hour_of(times.to_local_millis(ms, zone)),
        )

    check(
        format_local_hour, {to_epoch_millis("2020-11-15 03:05:15"): expected}, "BIGINT"
    )


def test_date_and_hour_handle_pre_epoch_timestamps(check):
    check(
        lambda ms: concat_ws(" ", times.date_text(ms), times.format_hour_of(ms)),
        {-1: "1969-12-31 23"},
        "BIGINT",
    )


def test_date_text_supports_full_int64_range(check):
    year_zero = times.MIN_DATE_MS - 366 * times.DAY
    expected = {
        2**63 - 1: "292278994-08-17",
        -(2**63): "-292275055-05-16",
        times.MAX_DATE_MS + 1: "10000-01-01",
    }
    expected |= {year_zero: "0000-01-01", year_zero - 1: "-0001-12-31"}
    check(times.date_text, {**expected, None: None}, "BIGINT")
    assert all(
        times.text_to_epoch_day(text) == ms // times.DAY
        for ms, text in expected.items()
    )


def test_age_uses_365_day_years_and_truncates_towards_zero(check):
    expected = {
        "2000-11-20": 20,
        "2000-11-21": 19,
        "2021-11-14": 0,
        "2021-11-15": -1,
        "2001-02-30": None,
        None: None,
    }
    check(lambda birthday: times.age(birthday, date(2020, 11, 15)), expected)


def test_mask_name_keeps_first_character(check):
    check(
        masking.mask_name,
        {"Alex": "A**", "𠮷田": "𠮷**", " x": " **", "": "**", None: None},
    )


def test_mask_phones_masks_every_eleven_digit_sequence(check):
    unchanged = {
        text: text for text in ("1001234567", "100-1234-5678", "１００１２３４５６７８")
    }
    two_numbers = {"10012345678 / 10087654321": "100****5678 / 100****4321"}
    check(
        masking.mask_phones,
        {"0010012345678": "001****345678", **two_numbers, **unchanged},
    )


def test_masks_recipient_pii_in_truncated_order_payload(check):
    truncated = '{"consignee": "Ann \\"A\\" Example","order_comment":"call 10012345678","consignee_tel":"100-1234-56'
    masked = '{"consignee": "**","order_comment":"call 100****5678","consignee_tel":"**'
    check(masking.mask_order_payload, {truncated: masked})


def test_alert_id_combines_device_and_epoch_minute(spark):
    alerts_df = create_df(
        spark, "mid STRING, ts BIGINT", [("mid_1", 1_704_067_259_999)]
    )
    assert alerts_df.select(alert_id("ts")).first()[0] == "mid_1:28401120"


def parse(spark, texts):
    parsed_df = payloads.parse_payloads(
        create_df(spark, "payload STRING", [(text,) for text in texts]), {"mid": "mid"}
    )
    return {row.payload: row for row in parsed_df.collect()}


def test_payload_must_be_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\t',
        '{"a":{"b":1,"b":2}}',
        '{"_mark":1,"_items":2,"_broken":3}',
    ]
    valid += ['{"mid":"m","ts":{"a":1,"a":2}}', '{"ts":1e400}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{}],"_items":[{},{}',
        "﻿{}",
    ]
    invalid += [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"mid":"\t,"ts":1}',
        '{"a":1',
    ]
    invalid += [
        '{"a":1.5,2.5:1}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1.5.5}',
        '{"a":-01}',
        '{"a":1e}',
    ]
    assert {
        text for text, row in parse(spark, valid + invalid).items() if row.is_object
    } == set(valid)


def test_string_fields_coerce_numbers_and_use_last_duplicate_key(spark):
    expected = {
        '{"mid":2}': "2",
        '{"mid":"2"}': "2",
        '{"MID":"2"}': None,
        '{"\\u006did":"\\u591c"}': "夜",
    }
    expected |= {
        '{"mid":"a","mid":"b"}': "b",
        '{"mid":"a","mid":null}': None,
        '{"x":{"mid":"a"}}': None,
    }
    assert {text: row.mid for text, row in parse(spark, expected).items()} == expected


def test_ts_must_be_an_unquoted_64_bit_integer(spark):
    values = {"5": 5, "-5": -5, str(2**63 - 1): 2**63 - 1, '"x","ts":7': 7}
    values |= dict.fromkeys(
        [str(2**63), '"5"', "5.0", "5e0", "null", "true", "[5]", '7,"ts":"x"']
    )
    expected = {f'{{"ts":{text}}}': value for text, value in values.items()}
    assert {text: row.ts for text, row in parse(spark, expected).items()} == expected


def add_timestamps(spark, texts):
    parsed_df = payloads.parse_payloads(
        create_df(spark, "payload STRING", [(text,) for text in texts]), {}
    )
    return dict(
        parsed_df.select("payload", payloads.with_ts(col("payload"), lit(99))).collect()
    )


def test_with_ts_sets_only_top_level_ts(spark):
    texts = [
        "{}",
        " { } ",
        '{"a":17,"n":{"x":[1]}}\n',
        '{"ts":3}',
        '{"ts" : "a\\",}" , "b":null}',
        '{"ts":null,"a":1}',
    ]
    texts += [
        '{"n":{"ts":1}}',
        '{"n":{"ts":1},"ts":2}',
        '{"ts":1,"ts":2}',
        '{"ts":{"a":[1]},"b":2}',
        '{"a":",\\"ts\\":1"}',
    ]
    texts += [
        '{"\\u0074s":1,"n":{"ts":2}}',
        json.dumps({"trace": 'at "view"\n' * 5000, "ts": -1.5e3}),
    ]
    for text, timestamped in add_timestamps(spark, texts).items():
        assert json.loads(timestamped) == {**json.loads(text), "ts": 99}
        assert [
            name for name, _ in json.loads(timestamped, object_pairs_hook=list)
        ].count("ts") == 1


def test_with_ts_preserves_numeric_literals(spark):
    other_fields = '"a":1.0,"n":{"ts":1.50,"x":[{"ts":"}"}]},"b":1e400,"c":0.12345678901234567890123456789012345678901'
    expected = {
        '{"a":1.0,"ts":1,"b":1e400}': '{"a":1.0,"ts":99,"b":1e400}',
        f'{{"ts":{{"a":1,"a":[2,3]}},{other_fields},"ts":5}}': f'{{"ts":99,{other_fields}}}',
    }
    assert add_timestamps(spark, expected) == expected


def test_string_fields_preserve_numeric_literals(spark):
    literals = ["12345678.5", "1.50", "1e400", "-0", "-1.0E-2", "1" * 30]
    expected = {
        f'{{"n":[-7, 2.5],"s":"x:1.5,\\"","mid" : {text} ,"ts":8}}': (text, 8)
        for text in literals
    }
    assert {
        text: (row.mid, row.ts) for text, row in parse(spark, expected).items()
    } == expected


def test_infer_field_types_distinguishes_strings_from_other_json_types(spark):
    text = '{"n":1,"q":"1","t":"true","b":false,"z":null,"o":{"x":1,"x":2},"a":[],"s":"{","":-1,"\\"e":"","n":[1]}'
    field_types = (
        payloads.infer_field_types(create_df(spark, "payload STRING", [(text,)]))
        .first()
        .kinds
    )
    string_fields = dict.fromkeys(["q", "t", "s", '"e'], "string")
    assert field_types == {
        **string_fields,
        "n": "array",
        "b": "boolean",
        "z": "null",
        "o": "object",
        "a": "array",
        "": "number",
    }
