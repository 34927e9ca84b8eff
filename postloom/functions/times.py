"""Column expressions for timestamps without a time zone.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = "1970-01-01"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_SOURCE_FORMATS = rf"\A{_DATE}(?: {_CLOCK}|T{_CLOCK}\.\d{{1,6}}Z)\z"


def parse_time(text: Column) -> Column:
    """Parse ``2023-05-01 06:00:00`` or ``2023-05-01T06:00:00.007Z`` to second precision; other formats yield null."""
    return F.when(
        text.rlike(_SOURCE_FORMATS), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def parse_time_as(text: Column, pattern: str) -> Column:
    """Parse a timestamp to second precision using a Spark datetime pattern without a time zone.

    Return null unless the text matches the pattern exactly and is a valid timestamp in the years 1 to 9999.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    time = F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit(_EPOCH).cast("timestamp_ntz")
    )
    return F.when(F.year(time).between(1, 9999), time)


def format_utc_timestamp(instant: Column) -> Column:
    """Format an instant like ``2023-05-01T06:00:00.007Z``. Unlike ``date_format``, ``to_json`` accepts a time zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return F.btrim(F.to_json(F.array(instant), options), F.lit('["]'))


def day_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    return F.timestamp_add("HOUR", F.hour(time), day_start(time))


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before a timestamp or date."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def to_epoch_hour(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for window frames measured in hours."""
    return F.unix_date(time.cast("date")) * HOURS_PER_DAY + F.hour(time)


def from_epoch_hour(epoch_hour: Column) -> Column:
    return F.timestamp_add("HOUR", epoch_hour, F.lit(_EPOCH).cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def explode_time_grains(hour: Column, period_column: str) -> Column:
    """Explode an hour start into day and hour rows, with ``grain`` and the period start in ``period_column``."""
    return F.stack(F.lit(2), F.lit("day"), day_start(hour), F.lit("hour"), hour).alias(
        "grain", period_column
    )
