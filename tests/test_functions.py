from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.functions import json_values, keys, money, parsing, text, times
from martwright.plans.campaigns import extract_campaign_tag
from tests.support.inputs import at, make_df

# 02:30 on this day doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = at("03-09 02:30")


def _with_json_parsing(reader):
    return lambda value: reader(F.parse_json(value))


CASES = {
    "whole numbers": (
        partial(parsing.read_whole, data_type="int"),
        "string",
        {
            "007": 7,
            "-3": -3,
            "2147483648": None,
            " 1": None,
            "1\n": None,
            "+1": None,
            "1.0": None,
            "": None,
            "١": None,
        },
    ),
    "decimals": (
        parsing.read_decimal,
        "string",
        {
            "-0.00000000005": Decimal("-1E-10"),
            "12.5": Decimal("12.5"),
            "100000000": None,
            "1e3": None,
            ".5": None,
        },
    ),
    "doubles": (
        parsing.read_double,
        "string",
        {"2.5": 2.5, "9" * 400: None, "NaN": None},
    ),
    "cut decimals": (
        parsing.read_truncated,
        "string",
        {"2.99": 2, "-0.9": 0, "2147483647.9": 2147483647, "-": None},
    ),
    "days": (
        parsing.read_day,
        "string",
        {
            "2024-02-29": date(2024, 2, 29),
            "2025-02-29": None,
            "2025-3-1": None,
            "0000-01-01": None,
        },
    ),
    "dotted days": (
        parsing.read_dotted_day,
        "string",
        {"05.02.2025": date(2025, 2, 5), "30.02.2025": None},
    ),
    "times": (
        parsing.read_epoch_or_time,
        "string",
        {
            "2025-03-09 02:30:00": DST_GAP_TIMESTAMP,
            "1741487400999": DST_GAP_TIMESTAMP,
            "0": datetime(1970, 1, 1),
            "17414874009990": None,
            "2025-03-09 24:00:00": None,
        },
    ),
    "half hours": (
        partial(times.period_start, length=1800),
        "timestamp_ntz",
        {
            at("03-09 02:59:59"): DST_GAP_TIMESTAMP,
            datetime(1969, 12, 31, 23, 45): datetime(1969, 12, 31, 23, 30),
        },
    ),
    "weeks": (
        times.week_of,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: date(2025, 3, 3), at("03-10"): date(2025, 3, 10)},
    ),
    "null tokens": (
        text.token_as_null,
        "string",
        {"NONE": None, "NaN": None, " nan": " nan", "": "", "NULL": "NULL"},
    ),
    "bounded text": (
        partial(text.bounded_text, width=2),
        "string",
        {"🌙🌙🌙": "🌙🌙", "": None, " ": " "},
    ),
    "plain digits": (
        text.plain_digits,
        "double",
        {
            12.5: "12.5",
            3.0: "3",
            -0.0: "0",
            1e21: "1" + "0" * 21,
            1.25e-7: "0.000000125",
        },
    ),
    "zone labels": (
        text.utc_offset_label,
        "bigint",
        {
            0: "UTC+00:00",
            -19800: "UTC-05:30",
            7259: "UTC+02:00",
            -30: "UTC-00:00",
            None: None,
        },
    ),
    "minor units": (
        money.from_minor_units,
        "bigint",
        {999: Decimal("9.99"), 10**8: None, -(10**8): None},
    ),
    "cents": (
        money.cents,
        "double",
        {2.135: Decimal("2.14"), -2.135: Decimal("-2.14")},
    ),
    "JSON text": (
        _with_json_parsing(json_values.json_text),
        "string",
        {
            "999": "999",
            '"999"': "999",
            "true": "true",
            "null": None,
            '""': None,
            '{"b": 1, "a": 2}': '{"a":2,"b":1}',
        },
    ),
    "JSON whole numbers": (
        _with_json_parsing(json_values.json_whole),
        "string",
        {"999": 999, '"999"': 999, "999.0": None, "true": None, "[1]": None},
    ),
    "JSON types": (
        _with_json_parsing(json_values.json_type),
        "string",
        {
            '"1"': "string",
            "1": "number",
            "1.5": "number",
            "{}": "object",
            "[]": "array",
            "null": "null",
        },
    ),
    "JSON exponents": (
        _with_json_parsing(json_values.json_type),
        "string",
        {"1e9": "number"},
    ),
    "tags after a spacer": (
        lambda name: extract_campaign_tag(F.col(name), "f"),
        "string",
        {
            "tide_f@": "tide",
            "it_l@tide_f@": "ide",
            "a@x_f@ tide_f@": "tide",
            "_f@": None,
            "tide_f": None,
        },
    ),
    "tags without spacers": (
        lambda name: extract_campaign_tag(F.col(name), "f", skip_spacer=False),
        "string",
        {"it_l@tide_f@": "tide", "a@x_f@": "x"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    column_fn, data_type, expected = CASES[case]
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", column_fn("value")).collect()) == expected


def test_row_hash_distinguishes_keys_that_collide_when_concatenated(spark):
    keys_df = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), (None, "x"), ("NULL", "x"), ("x", None)],
    )
    hashes = (
        keys.row_hash("a", "b"),
        keys.hash_concat_key("a", "b", separator="|"),
        keys.hash_concat_key("a", "b"),
    )
    assert tuple(keys_df.agg(*map(F.count_distinct, hashes)).first()) == (5, 4, 3)


def test_pack_and_unpack_strings_round_trip(spark):
    pairs = list(
        product([None, "", "0.5", ",", "%", "%25", "%2C", "%252C,", "🌙\n"], repeat=2)
    )
    unpacked_df = make_df(spark, "a string, b string", pairs).select(
        text.unpack_strings(text.pack_strings("a", "b"))
    )
    assert [tuple(values) for (values,) in unpacked_df.collect()] == pairs
