"""Helpers for timestamps, calendar fields and manually entered times, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LOCAL_TIMEZONE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Feeds use 0 or another small number as a sentinel for a missing time, so the first year after the epoch is invalid.
MIN_VALID_EPOCH = 31_536_000
MAX_VALID_EPOCH = 253_402_300_799

_HHMM_PATTERN = "[012][0-9][0-5][0-9]"


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains ``ts``."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def range_contains(start: Column, end: Column, ts: Column) -> Column:
    """Return whether ``ts`` is in ``[start, end)``. A null bound is unbounded; an empty range never matches."""
    return (start.isNull() | (start <= ts)) & (end.isNull() | (ts < end))


def filter_time_range(
    df: DataFrame,
    ts: str,
    start: datetime | None = None,
    end: datetime | None = None,
    lookback: int = 0,
) -> DataFrame:
    """Filter to ``[start - lookback seconds, end)``. The predicates are pushed down to the file scan."""
    if start is not None:
        df = df.filter(F.col(ts) >= start - timedelta(seconds=lookback))
    return df if end is None else df.filter(F.col(ts) < end)


def clean_epochs(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert epoch seconds to timestamps, replacing sentinel or out-of-range values with null."""
    valid_range = f"BETWEEN {MIN_VALID_EPOCH} AND {MAX_VALID_EPOCH}"
    return df.withColumns(
        {
            c: F.expr(f"if(`{c}` {valid_range}, timestamp_seconds(`{c}`), NULL)")
            for c in columns
        }
    )


def to_local_time(ts: Column | str, timezone: str = "UTC") -> Column:
    """Convert ``ts`` to local time in ``timezone``, as a ``TIMESTAMP_NTZ``."""
    utc_ts = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return (
        utc_ts
        if timezone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ts)
    )


def add_local_calendar_columns(
    df: DataFrame, ts: str, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Add the local day of year, day of week (Sunday is 0), minute of day and ISO week."""
    local_ts = to_local_time(ts, timezone)
    return df.withColumns(
        {
            "local_doy": F.dayofyear(local_ts),
            "local_dow": F.dayofweek(local_ts) - 1,
            "local_mod": F.hour(local_ts) * 60 + F.minute(local_ts),
            "local_week": F.weekofyear(local_ts),
        }
    )


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a UTC timestamp, returning null if it does not match ``pattern`` or the date is invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))


def parse_forecast_time(text: Column) -> Column:
    """Parse a day-first date with an optional time, which defaults to midnight."""
    is_well_formed = text.rlike(r"\A\d{1,2}/\d{1,2}/\d{4}( \d\d:\d\d:\d\d)?\z")
    return F.when(is_well_formed, parse_utc(text, "d/M/yyyy[ HH:mm:ss]"))


def period_minutes(text: Column) -> Column:
    """Return the duration in minutes of a manually entered ``HHMM-HHMM`` period, or null if it is unparseable.

    Tolerates doubled, missing, leading and trailing dashes, and ``=`` in place of a dash. A period may cross
    midnight. An end time of ``UFN`` (until further notice) gives a duration of one day minus one minute.
    """
    normalized = F.translate(F.replace(text, F.lit("--"), F.lit("-")), "=", "-")
    period = F.btrim(normalized, F.lit(" -"))

    def parse_minute_of_day(position: int) -> Column:
        return F.substring(period, position, 2).cast("int") * 60 + F.substring(
            period, position + 2, 2
        ).cast("int")

    duration = parse_minute_of_day(-4) - parse_minute_of_day(1)
    return F.when(period.rlike(rf"\A{_HHMM_PATTERN}-UFN\z"), 1439).when(
        period.rlike(rf"\A{_HHMM_PATTERN}-?{_HHMM_PATTERN}\z"),
        F.when(duration < 0, duration + 1440).otherwise(duration),
    )


def parse_period(df: DataFrame, period_col: str, start_col: str) -> DataFrame:
    """Add the duration ``period_minutes`` and the end time ``valid_to``, measured from ``start_col``."""
    with_duration = df.withColumn("period_minutes", period_minutes(F.col(period_col)))
    return with_duration.withColumn(
        "valid_to", add_seconds(start_col, F.col("period_minutes") * 60)
    )
