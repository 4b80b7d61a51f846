"""Test calendar arithmetic for periods and timezone-naive timestamps."""

from datetime import date, datetime, timedelta

import pytest

from aislewise.functions.times import (
    SLICE_MINUTES,
    hour_start,
    time_slice,
    timestamp_ntz_literal,
)
from aislewise.period import STUDY_PERIOD, Period
from tests.support import settings


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2022, 10, 2), date(2022, 10, 1))


def test_months_are_clipped_to_period_bounds():
    assert Period(date(2022, 12, 30), date(2023, 2, 2)).months() == [
        Period(date(2022, 12, 30), date(2022, 12, 31)),
        Period(date(2023, 1, 1), date(2023, 1, 31)),
        Period(date(2023, 2, 1), date(2023, 2, 2)),
    ]


def test_full_weeks_run_from_monday_to_sunday():
    weeks = STUDY_PERIOD.full_weeks()
    assert weeks == Period(date(2022, 9, 5), date(2022, 10, 30)) == weeks.full_weeks()
    with pytest.raises(ValueError, match="no full week"):
        Period(date(2022, 9, 6), date(2022, 9, 17)).full_weeks()


def test_following_month_is_calendar_month_for_month_aligned_period():
    assert STUDY_PERIOD.following_month() == Period(
        date(2022, 11, 1), date(2022, 11, 30)
    )
    assert Period.month_of(date(2024, 1, 9)).following_month() == Period.month_of(
        date(2024, 2, 29)
    )


def test_period_bounds_are_inclusive_at_microsecond_precision(spark):
    timestamps = [
        datetime(2022, 8, 31, 23, 59, 59, 999999),
        datetime(2022, 9, 1),
        datetime(2022, 10, 31, 23, 59, 59, 999999),
        datetime(2022, 11, 1),
        None,
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp_ntz")
    assert [
        row.at for row in df.filter(STUDY_PERIOD.covers("at")).collect()
    ] == timestamps[1:3]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2022, 9, 11, 0, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        df = spark.range(1).select(timestamp_ntz_literal(dst_gap_ts).alias("at"))
        start, slice_index = df.select(hour_start("at"), time_slice("at")).first()
    assert start == datetime(2022, 9, 11)
    assert slice_index == (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(
        minutes=SLICE_MINUTES
    )
