"""UTC date parts and settlement periods.

All values are derived from Unix time, so they are independent of the session time zone.
"""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

from gridtide.functions.numeric import ColumnOrName

HALF_HOUR = 1_800
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000
PERIODS_PER_DAY = DAY // HALF_HOUR

SETTLEMENT_ZONE = "Europe/London"

# Calendar segments for load comparisons, in UTC. Weekdays are numbered from Monday = 0.
WEEKEND_DAYS = (5, 6)
PEAK_HOURS = (16, 21)
PEAK_CENTRE_HOUR = 18
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)


def interval_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the number of complete intervals of length `seconds` between the Unix epoch and `time`."""
    return floor(unix_seconds(time) / seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds. Unlike interval arithmetic, this is unaffected by DST."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def timestamp_literal(timestamp: datetime.datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)
    )


def utc_date(time: ColumnOrName = "start_time") -> Column:
    return date_from_unix_date(interval_index(time, DAY).cast("int"))


def utc_hour(time: ColumnOrName = "start_time") -> Column:
    return pmod(interval_index(time, HOUR), 24).cast("int")


def utc_weekday(time: ColumnOrName = "start_time") -> Column:
    """Return the UTC day of the week, where Monday is 0."""
    return weekday(utc_date(time))


def utc_month(time: ColumnOrName = "start_time") -> Column:
    return month(utc_date(time))


def utc_month_start(time: ColumnOrName = "start_time") -> Column:
    return trunc(utc_date(time), "month")


def utc_timestamp(
    date: ColumnOrName, time_of_day: datetime.time = datetime.time.min
) -> Column:
    """Combine `date` and `time_of_day` into a UTC timestamp."""
    seconds = time_of_day.hour * HOUR + time_of_day.minute * 60 + time_of_day.second
    return timestamp_seconds(unix_date(date).cast("long") * DAY + seconds)


def iso_utc(time: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with second precision, e.g. `2024-02-29T22:00:00Z`."""
    wall_clock = timestamp_add(
        "SECOND", unix_seconds(time), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(replace(wall_clock.cast("string"), lit(" "), lit("T")), lit("Z"))


def period_of_day(time: ColumnOrName = "start_time") -> Column:
    """Return the half-hour index within the UTC day, from 0 to 47."""
    return pmod(interval_index(time, HALF_HOUR), PERIODS_PER_DAY).cast("int")


def grid_phase(time: ColumnOrName = "start_time") -> Column:
    """Return the offset of `time` from the start of its half-hour period, in microseconds."""
    return pmod(unix_micros(time), HALF_HOUR * MICROS)


def settlement_columns(time: ColumnOrName = "start_time") -> dict[str, Column]:
    """Return the UTC settlement date and settlement period (1 to 48) columns."""
    return {
        "settlement_date": utc_date(time),
        "settlement_period": (period_of_day(time) + 1).cast("short"),
    }


def local_date(time: ColumnOrName, zone: str) -> Column:
    return utc_date(from_utc_timestamp(time, zone))


def local_midnight(date: ColumnOrName, zone: str) -> Column:
    return to_utc_timestamp(utc_timestamp(date), zone)


def periods_since_local_midnight(
    date: ColumnOrName, time: ColumnOrName, zone: str
) -> Column:
    """Count complete half-hours since local midnight. A repeated DST hour counts twice; a skipped one is excluded."""
    return floor(seconds_between(local_midnight(date, zone), time) / HALF_HOUR)


def periods_in_local_day(date: ColumnOrName, zone: str) -> Column:
    """Return the number of half-hour periods in a local day: normally 48, but 46 or 50 on DST transition days."""
    return periods_since_local_midnight(
        date, local_midnight(date_add(date, 1), zone), zone
    )


def is_weekend(time: ColumnOrName = "start_time") -> Column:
    return utc_weekday(time).isin(*WEEKEND_DAYS)


def is_peak(time: ColumnOrName = "start_time") -> Column:
    return utc_hour(time).between(*PEAK_HOURS)


def is_winter(time: ColumnOrName = "start_time") -> Column:
    return utc_month(time).isin(*WINTER_MONTHS)


def segment_flags(time: ColumnOrName = "start_time") -> dict[str, Column]:
    """Return a boolean column for each of the six overlapping calendar segments."""
    weekend, peak = is_weekend(time), is_peak(time)
    return {
        "weekday": ~weekend,
        "weekend": weekend,
        "peak": peak,
        "offpeak": ~peak,
        "winter": is_winter(time),
        "summer": utc_month(time).isin(*SUMMER_MONTHS),
    }


def peak_distance(time: ColumnOrName = "start_time") -> Column:
    """Return the distance in hours from the centre of the evening peak, without wrapping at midnight."""
    return F.abs(utc_hour(time) - PEAK_CENTRE_HOUR)


def hour_angle(time: ColumnOrName = "start_time") -> Column:
    """Convert the integer UTC hour to radians on a 24-hour cycle."""
    return math.tau * utc_hour(time) / 24.0
