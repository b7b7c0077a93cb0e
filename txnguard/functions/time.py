"""Time parsing. Wall-clock times are kept as ``timestamp_ntz`` so the hour is the one
written, whatever the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss and nothing else.
CARD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# yyyy-MM-dd
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO local time: T or space, optional fraction, then an optional Z or offset that is ignored.
ISO_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                    r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
# Capture time of a log line: ISO instant ending in Z.
INSTANT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?[0-9]*Z$"


def card_timestamp(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse to timestamp_ntz; anything else is null."""
    return F.when(text.rlike(CARD_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def strict_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse to date; invalid dates such as 1987-02-30 are null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def iso_local_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f][Z|±hh:mm]`` as written (offset ignored), else null."""
    date = F.regexp_extract(text, ISO_TIME_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_TIME_PATTERN, 2)
    fraction = F.regexp_extract(text, ISO_TIME_PATTERN, 3)
    local = F.concat(date, F.lit(" "), clock, F.substring(fraction, 1, 7))
    return F.when(text.rlike(ISO_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def hour_or_default(ts: Column, default: int = 12) -> Column:
    """Hour of a timestamp, ``default`` when it is null."""
    return F.coalesce(F.hour(ts), F.lit(default)).cast("int")


def utc_instant(text: Column) -> Column:
    """An ISO instant ending in Z, fraction beyond microseconds dropped; else null."""
    date = F.regexp_extract(text, INSTANT_PATTERN, 1)
    clock = F.regexp_extract(text, INSTANT_PATTERN, 2)
    fraction = F.regexp_extract(text, INSTANT_PATTERN, 3)
    iso = F.concat(date, F.lit("T"), clock, fraction, F.lit("Z"))
    return F.when(text.rlike(INSTANT_PATTERN), iso.try_cast("timestamp"))


def utc_now_text(pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The query's start time in UTC, formatted; one value per query or micro-batch."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), pattern)


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds from 1970 to a timestamp_ntz as written: no zone, and every day has 24 hours."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
