from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from rollbook.functions.numbers import parse_integer, increase_by_percent
from rollbook.functions.times import (
    epoch_seconds,
    hour_start,
    timestamp_literal,
    format_timestamp,
    next_midnight,
    parse_timestamp,
)
from tests.support import evaluate


def text_as_timestamp():
    return F.col("text").cast("timestamp_ntz")


def test_parse_integer(spark):
    valid = {" 21 ": 21, "+19": 19, "-0": 0, "0" * 50 + "7": 7, "255": 255}
    invalid = ["256", "-1", "9" * 50, "1.0", "2e1", "20\n", "\t2", "２０", "", None]
    actual = evaluate(spark, parse_integer("text", 0, 255), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_increase_by_percent_is_exact(spark):
    increased = increase_by_percent(F.col("text").cast("int"), 7)
    assert evaluate(spark, increased, ["100", "1", "0", "-1", None]) == [
        107,
        2,
        0,
        -1,
        None,
    ]


def test_parse_timestamp_accepts_only_complete_valid_dates(spark):
    valid = ["2024-02-29", "1582-10-10", "0001-01-01", "2025-03-09 00:30:00"]
    invalid = [
        "2025-02-29",
        "2025-8-3",
        "2025",
        "0000-01-01",
        "2025-01-01 23:59:60",
        None,
    ]
    actual = evaluate(spark, parse_timestamp("text"), [*valid, *invalid])
    assert actual == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_time = "2025-03-09 00:30:00.25"
    assert evaluate(
        spark, format_timestamp(text_as_timestamp()), [gap_time, "9999-12-31"]
    ) == [
        "2025-03-09 00:30:00.250000",
        "9999-12-31 00:00:00.000000",
    ]
    assert evaluate(spark, hour_start(text_as_timestamp()), [gap_time]) == [
        datetime(2025, 3, 9)
    ]


def test_timestamp_rounding(spark):
    edge_cases = ["1970-01-01", "1970-01-01 00:00:00.000001", "1969-12-31 23:59:59.5"]
    expected_dates = [date(1970, 1, 1), date(1970, 1, 2), date(1970, 1, 1)]
    assert (
        evaluate(spark, next_midnight(text_as_timestamp()), edge_cases)
        == expected_dates
    )
    assert evaluate(spark, epoch_seconds(text_as_timestamp()), edge_cases) == [0, 0, -1]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, timestamp_literal(noon), [""]) == [datetime(2025, 1, 1, 10)]
