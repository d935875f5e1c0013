"""Time parsing shared by the raw readers and the click stream.

All instants are UTC; callers run with ``spark.sql.session.timeZone=UTC``
(see :func:`cartsight.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of every time column in the shop's exports.
SHOP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SHOP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# ISO-8601 with a mandatory zone: 'Z' or +hh:mm / -hh:mm, optional fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_shop_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; anything else is NULL.

    Blank or junk text, day-first dates and impossible dates such as
    2018-02-30 all become NULL without raising.
    """
    c = _col(c)
    return F.when(
        c.rlike(SHOP_TIME_PATTERN), F.try_to_timestamp(c, F.lit(SHOP_TIME_FORMAT))
    ).cast("timestamp")


def event_time_accepted(c: str | Column) -> Column:
    """True when the text is ISO-8601 with a zone and names a real instant."""
    return parse_event_time(c).isNotNull()


def parse_event_time(c: str | Column) -> Column:
    """ISO-8601 event time with a zone as a UTC timestamp, else NULL.

    Spark would accept a time without a zone (reading it in the session zone),
    so the zone suffix is checked first.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp"))


def as_shop_time(df, name: str) -> Column:
    """A time column as a timestamp: parsed from shop text, or kept when already typed."""
    if dict(df.dtypes).get(name) == "string":
        return parse_shop_time(name)
    return F.col(name).cast("timestamp")
