"""Test column expressions for string parsing and numeric rounding."""

import random
from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from fleetledger.functions import csv_text, exact, parsing, times
from tests import by_hand

# The malformed values below are synthetic test data.
AMOUNTS = {
    "12.50": "12.5",
    " \t-3\r\n": "-3",
    "+.5": "0.5",
    "7.": "7",
    "1.5E2": "150",
    "0.0000005": "0.000001",
    "-5e-7": "-0.000001",
    "1e-999999999": "0",
    "0e999999999": "0",
    "0." + "3" * 60: "0.333333",
    "999999999999.999999": "999999999999.999999",
}
INVALID_AMOUNTS = [
    "999999999999.9999995",
    "1e12",
    "1e999",
    "$5",
    "5,20",
    "NaN",
    "Infinity",
]
KEYS = {
    **dict.fromkeys(["7", "007", " 7 ", "7.9", "+7."], 7),
    "-7.9": -7,
    ".5": 0,
    "-2147483648": -(2**31),
}
INVALID_KEYS = ["2147483648", "LOC-7", "1e2", "7 7", "7L"]
NON_NUMERIC_VALUES = [None, "", " ", ".", "-", "0x10", "５", " 5", "5\x00", "5d"]
TIMES = {
    "1970-01-01 00:00:01": 1,
    "1969-12-31 23:59:59": -1,
    "2024-03-10 02:30:00": 1710037800,
    "2024-02-29 00:00:00": 1709164800,
    "0001-01-01 00:00:00": -62135596800,
    "9999-12-31 23:59:59": 253402300799,
}
INVALID_TIMES = [
    None,
    "2023-02-29 00:00:00",
    "0000-01-01 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T10:00:00",
    "2024-1-1 1:00:00",
    "2024-01-01 10:00:00.5",
    "2024-01-01 10:00:00\n",
    " 2024-01-01 10:00:00",
    "2024-01-01",
]


def _apply(spark, function, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_amount,
            {text: Decimal(value) for text, value in AMOUNTS.items()},
            INVALID_AMOUNTS + NON_NUMERIC_VALUES,
        ),
        (parsing.parse_location_key, KEYS, INVALID_KEYS + NON_NUMERIC_VALUES),
        (parsing.parse_epoch_seconds, TIMES, INVALID_TIMES),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", *TIMES],
        ),
    ],
    ids=["amount", "location_key", "time", "date"],
)
def test_parses_text_or_returns_null(
    spark, configure, ansi, zone, parse, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    expected = readable | dict.fromkeys(unreadable)
    assert _apply(spark, parse, expected) == expected


def _generate_typos(texts) -> set[str]:
    """Generate typos by randomly inserting, deleting or replacing characters."""
    rng, typos = random.Random(8), set()
    for text in rng.choices(list(texts), k=8000):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"0123569+-.,:eETZ \t\v\f٣"])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        typos.add(text)
    return typos


def _reference_epoch_seconds(text: str) -> float | None:
    time = by_hand.read_time(text)
    return time and time.replace(tzinfo=UTC).timestamp()


@pytest.mark.parametrize(
    ("parse", "read", "examples"),
    [
        (parsing.parse_amount, by_hand.read_amount, AMOUNTS),
        (parsing.parse_location_key, by_hand.read_key, KEYS),
        (parsing.parse_epoch_seconds, _reference_epoch_seconds, TIMES),
    ],
    ids=["amount", "location_key", "time"],
)
def test_parser_matches_reference_on_fuzzed_input(spark, parse, read, examples):
    texts = _generate_typos(examples)
    assert _apply(spark, parse, texts) == {text: read(text) for text in texts}


def test_means_are_rounded_once_half_away_from_zero(spark):
    cases = [
        ("2.01", 2, 1.01),
        ("-2.01", 2, -1.01),
        ("5.024998", 5, 1.0),
        ("1004999999999.999999", 10**12, 1.0),
        ("18", 3600, 0.01),
        ("1", 0, None),
    ]
    df = spark.createDataFrame(cases, "total string, n bigint, expected double")
    means = df.select(exact.rounded_ratio(col("total").cast(exact.TOTAL_TYPE), "n"))
    assert [row[0] for row in means.collect()] == [expected for *_, expected in cases]


def test_date_functions_use_utc_for_pre_epoch_times(spark):
    start, end = lit(-3600), lit(3600)
    day = times.utc_date(start)
    result_df = spark.range(1).select(
        day,
        times.date_to_epoch_seconds(day),
        times.calendar_days_between(start, end),
        times.billed_days(end - start),
        times.month_start_from_number(times.month_number(day)),
    )
    assert tuple(result_df.first()) == (
        date(1969, 12, 31),
        -86400,
        1,
        1,
        date(1969, 12, 1),
    )


def test_csv_fields_preserves_whitespace_and_unquotes_values(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"5,20","",x': ["5,20", "", "x"],
        '"say ""hi""",,': ['say "hi"', "", ""],
        "": [""],
    }
    assert _apply(spark, csv_text.csv_fields, expected) == expected


def test_csv_lines_and_header_skip_blank_lines(spark):
    text = "\r\n\nh1,h2\r\n\r\n1,2\n3"
    assert _apply(spark, csv_text.csv_lines, [text]) == {text: ["h1,h2", "1,2", "3"]}
    assert _apply(spark, csv_text.csv_header, [text, "\n"]) == {text: "h1,h2", "\n": ""}
