"""Column helpers: boundary counting, minute rounding, packed dates, versions, name folding."""

import datetime as dt

from fleetpulse.functions import (
    boundary_diff,
    hhmmss_seconds,
    packed_datetime,
    round_to_minute,
)


def test_boundary_diff_counts_crossings(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 12, 31, 23, 59, 59), dt.datetime(2027, 1, 1, 0, 0, 0)),
         (dt.datetime(2026, 12, 30, 0, 0, 0), dt.datetime(2026, 12, 31, 23, 59, 0)),
         (None, dt.datetime(2027, 1, 1))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    got = [tuple(r) for r in df.select(
        boundary_diff("day", "s", "e"), boundary_diff("hour", "s", "e"), boundary_diff("minute", "s", "e")
    ).collect()]
    assert got == [(1, 1, 1), (1, 47, 2879), (None, None, None)]


def test_round_to_minute(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 10, 0, 29),), (dt.datetime(2026, 1, 1, 10, 0, 30),), (dt.datetime(2026, 12, 31, 23, 59, 45),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(round_to_minute("t")).collect()] == [
        dt.datetime(2026, 1, 1, 10, 0), dt.datetime(2026, 1, 1, 10, 1), dt.datetime(2027, 1, 1, 0, 0)
    ]


def test_packed_dates_and_durations(spark):
    df = spark.createDataFrame([(20261001, 61500, 1234567), (0, 0, 0), (20260231, 0, 10), (20261231, None, 5959)],
                               "d int, t int, u int")
    got = [tuple(r) for r in df.select(packed_datetime("d", "t"), hhmmss_seconds("u")).collect()]
    assert got == [(dt.datetime(2026, 10, 1, 6, 15), 123 * 3600 + 45 * 60 + 67), (None, 0), (None, 10),
                   (dt.datetime(2026, 12, 31), 59 * 60 + 59)]
