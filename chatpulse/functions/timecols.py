"""Time helpers that do not depend on the session time zone.

Event times arrive as ISO-8601 text. Parsing honours an explicit offset or ``Z`` and reads text
without an offset as UTC. Calendar parts (date, hour, weekday) are derived from epoch seconds so
a job gives the same answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T', time, optional fraction, optional Z or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; text without an offset is UTC; bad text gives null."""
    s = _col(c)
    zoned = F.when(s.rlike(_HAS_ZONE_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def is_iso_datetime(c: Column | str) -> Column:
    """True when the text is a valid ISO-8601 date-time (invalid calendar values fail)."""
    return parse_instant(c).isNotNull()


def epoch_day(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """UTC day of week with 0 = Sunday .. 6 = Saturday (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_day(ts) + F.lit(4), F.lit(7)).cast("int")
