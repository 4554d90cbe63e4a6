"""Log times: text of the form ``yyyy-MM-dd HH:mm:ss``, on a clock without time zone or daylight saving.

Valid times have a fixed width, so they sort as text in the order of time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def valid_day(text: Column | str) -> Column:
    """The text as a date if it is a real day written ``yyyy-MM-dd``, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_DAY + r"\z"), c.try_cast("date"))


def valid_time(text: Column | str) -> Column:
    """The text itself if it is a real date and time, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_DAY + _CLOCK) & F.substring(c, 1, 10).try_cast("date").isNotNull(), c)


def seconds_of(time: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a valid time; null stays null."""
    c = F.col(time) if isinstance(time, str) else time

    def part(start: int) -> Column:
        return F.substring(c, start, 2).cast("bigint")

    return F.unix_date(F.substring(c, 1, 10).cast("date")).cast("bigint") * 86400 + part(12) * 3600 + part(15) * 60 + part(18)
