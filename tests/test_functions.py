"""Tests for column expressions. Malformed inputs are synthetic test data."""

import csv
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json, timestamp_seconds, transform

from tallyworks.functions import csv_text, dates, json_text, numbers, text
from tests.awkward_tables import NAN, TEXTS
from tests.support import bag, make_df, when


@pytest.fixture(params=["spark", "foreign_spark"])
def check(request):
    """Assert that an expression maps each input to its expected value, under both Spark session fixtures."""
    session = request.getfixturevalue(request.param)

    def check(expression, data_type: str, cases: dict) -> None:
        df = make_df(session, f"place int, value {data_type}", enumerate(cases))
        assert bag(df.select("place", expression(col("value")))) == bag(
            enumerate(cases.values())
        )

    return check


def test_snake_case_joins_words_without_splitting_camel_case():
    assert text.snake_case("  Price  Per\tUnit ") == "price_per_unit"
    assert text.snake_case("totalSpent") == "totalspent"


def test_parse_as_type_accepts_only_strict_formats(check):
    double_cases = {"2": 2.0, "+3.": 3.0, ".5": 0.5, "-1e1": -10.0} | dict.fromkeys(
        ["12,5", " 4", "1d", "NaN", "4\n", ""]
    )
    check(lambda value: text.parse_as_type(value, "double"), "string", double_cases)
    check(
        lambda value: text.parse_as_type(value, "bigint"),
        "string",
        {"-007": -7, "1.0": None, str(2**63): None, "٣": None},
    )
    check(
        lambda value: text.parse_as_type(value, "boolean"),
        "string",
        {"tRUE": True, "false": False, "yes": None},
    )
    date_cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29 10:00", None]
    )
    check(lambda value: text.parse_as_type(value, "date"), "string", date_cases)


def test_glob_matches_full_key_and_wildcard_excludes_slashes(check):
    cases = {
        "a_.csv": True,
        "a_\n+.csv": True,
        "a_x/y.csv": False,
        "a_xcsv": False,
        "a_.csv\n": False,
        "A_.csv": False,
    }
    check(lambda key: text.glob_match(key, "a_*.csv"), "string", cases)


def test_file_stem_strips_directory_and_last_extension(check):
    check(
        text.file_stem,
        "string",
        {"a.b/c.tar.gz": "c.tar", "plain": "plain", "d/.hidden": ".hidden"},
    )


def test_round_money_rounds_half_away_from_zero(check):
    check(
        numbers.round_money,
        "double",
        {1.005: 1.01, -2.675: -2.68, 3.125: 3.13, NAN: NAN, None: None},
    )


def test_percentage_rounds_half_to_even(check):
    check(
        lambda numerator: numbers.percent_half_even(numerator, lit(32)),
        "bigint",
        {1: 3.12, 3: 9.38, 32: 100.0},
    )
    check(
        lambda denominator: numbers.percent_half_even(lit(1), denominator),
        "bigint",
        {4000: 0.02, 3: 33.33, 0: None},
    )


def test_truncate_to_int_returns_null_outside_int_range(check):
    cases = {
        2.99: 2,
        -2.99: -2,
        2**31 - 0.5: 2**31 - 1,
        -(2**31) - 0.5: -(2**31),
        2.0**31: None,
        NAN: None,
    }
    check(numbers.truncate_to_int, "double", cases)


def test_sum_and_mean_match_decimal_arithmetic(spark):
    rng = Random(1)
    sample_amounts = [0.1, 0.2, -0.3, 0.01, 1.005, -2.675, 1e10 + 0.5, 1 / 3]
    groups = {
        group: rng.choices(sample_amounts, k=rng.randrange(1, 7))
        for group in range(300)
    }
    df = make_df(
        spark,
        "g int, amount double",
        [(g, amount) for g, amounts in groups.items() for amount in amounts],
    )
    amount = col("amount")
    actual = (
        df.groupBy("g")
        .agg(numbers.exact_sum(amount), numbers.exact_money_mean(amount))
        .collect()
    )
    for group, total, mean in actual:
        expected_sum = sum(Decimal(repr(amount)) for amount in groups[group])
        assert total == float(expected_sum)
        assert mean == float(
            (expected_sum / len(groups[group])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize(
    "amounts", [[1e300, 1.0], [float("inf"), 1.0], [9e15, 9e15], [4e15, 4e15]]
)
def test_very_large_amounts_fall_back_to_floating_point(spark, amounts):
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    actual = df.agg(
        numbers.exact_sum(col("amount")), numbers.exact_money_mean(col("amount"))
    ).first()
    assert tuple(actual) == (sum(amounts), sum(amounts) / 2)


def test_epoch_conversions_ignore_session_time_zone(check):
    new_york_dst_gap = when("2025-03-09 02:30:00.000001")
    pre_epoch = when("1969-12-31 23:59:59.5")
    cases = {
        new_york_dst_gap: Decimal("1741487400.000001"),
        pre_epoch: Decimal("-0.500000"),
        None: None,
    }
    check(dates.epoch_seconds, "timestamp_ntz", cases)
    check(
        dates.from_epoch,
        "decimal(18,6)",
        {seconds: timestamp for timestamp, seconds in cases.items()},
    )
    check(dates.whole_second, "timestamp_ntz", {pre_epoch: when("1969-12-31 23:59:59")})
    check(
        lambda seconds: dates.to_utc_ntz(timestamp_seconds(seconds)),
        "bigint",
        {86400: when("1970-01-02")},
    )


def test_naive_utc_converts_timezone_aware_datetime():
    assert dates.naive_utc(when("2025-01-01 01:00+03:00")) == when("2024-12-31 22:00")


def test_csv_parsing_round_trips_stdlib_writer_output(check):
    rng, cases = Random(2), {}
    for _ in range(200):
        records = [
            rng.choices(TEXTS[1:], k=rng.randrange(2, 5))
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerows(records)
        cases[
            rng.choice([b"", csv_text.BYTE_ORDER_MARK]) + buffer.getvalue().encode()
        ] = records

    def parse_csv(content):
        records = csv_text.split_records(csv_text.decode_utf8(content))
        return transform(
            records,
            lambda record: transform(
                csv_text.split_raw_fields(record), csv_text.unquote
            ),
        )

    long_field = '"x\n' * 200_000
    cases['a,"{}"'.format(long_field.replace('"', '""')).encode()] = [["a", long_field]]
    check(parse_csv, "binary", cases | {b"a\xff": None})


def test_json_parsing_requires_exactly_one_object(check):
    def is_object(value):
        return json_text.extract_single_object(
            json_text.parse_with_sentinel(value, ["a"]), value
        ).isNotNull()

    invalid = [
        "{} x",
        "{},{}",
        "{}]",
        '{},{"_seal":"1"}]',
        "[{}]",
        "null",
        "1",
        "",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1',
    ]
    check(
        is_object,
        "string",
        {"{}": True, ' {"b":[{}]}\n': True} | dict.fromkeys(invalid, False),
    )


def test_json_string_and_number_return_null_for_other_types(check):
    other_type_cases = dict.fromkeys(["true", "false", "null", "[1]", '["a"]', "{}"])
    string_cases = {'"1"': "1", '""': "", r'"é\"\n"': 'é"\n', "1": None}
    check(
        lambda value: json_text.json_string(parse_json(value)),
        "string",
        string_cases | other_type_cases,
    )
    number_cases = {"1": 1.0, "-0.25": -0.25, "1.5e3": 1500.0, '"1"': None}
    check(
        lambda value: json_text.json_number(parse_json(value)),
        "string",
        number_cases | other_type_cases,
    )
