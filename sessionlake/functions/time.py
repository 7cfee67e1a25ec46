"""Column expressions for local time, day keys and ISO weeks.

All inputs are ``TIMESTAMP_NTZ`` values holding the UTC wall clock.  None of
these expressions depends on the session time zone: ``convert_timezone`` on
an NTZ value, ``to_date`` on an NTZ value and ``unix_timestamp`` on an NTZ
value are all zone-free, whereas ``date_format`` on an NTZ timestamp and
``from_utc_timestamp`` are not, so they are avoided.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korea Standard Time, the zone of the local calendar day by default: a fixed
# UTC+9 (Asia/Seoul has kept no daylight saving since 1988).
KST = "+09:00"

_OFFSET = re.compile(r"^([+-])(\d{2}):(\d{2})$")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: str) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return f"`{c}`"


def local_time(utc, zone: str = KST) -> Column:
    """Wall clock in ``zone`` at the UTC instant ``utc`` (NTZ in, NTZ out).

    A fixed offset such as ``+09:00`` is plain interval arithmetic; a region
    zone such as ``America/New_York`` follows its daylight-saving rules.
    """
    m = _OFFSET.match(zone)
    if m:
        sign = -1 if m.group(1) == "-" else 1
        minutes = sign * (int(m.group(2)) * 60 + int(m.group(3)))
        return _col(utc) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc))


def day_key(local) -> Column:
    """The calendar date of a local wall clock as an eight-digit ``yyyyMMdd`` string."""
    return F.date_format(F.to_date(_col(local)), "yyyyMMdd")


def day_key_to_date(key) -> Column:
    return F.to_date(_col(key), "yyyyMMdd")


def whole_seconds(utc) -> Column:
    """Seconds since the epoch of an NTZ time, cut to whole seconds."""
    return F.unix_timestamp(_col(utc))


def second_floor(utc) -> Column:
    """The NTZ time cut to its whole second, still NTZ (``date_trunc`` would
    return a zoned timestamp)."""
    return F.expr(f"timestampadd(SECOND, unix_timestamp({_name(utc)}), {_EPOCH_NTZ})")


def iso_week(local_date) -> Column:
    """ISO 8601 week number (Monday to Sunday, week 1 holds the first Thursday)."""
    return F.weekofyear(_col(local_date)).cast("int")


def iso_year(local_date) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(local_date)).cast("int")


def from_zoned(name: str) -> Column:
    """Turn a zoned ``TIMESTAMP`` column holding a UTC instant back into its NTZ wall clock.

    Goes through the instant's microseconds since the epoch, so the result does
    not depend on the session time zone (a plain cast would).
    """
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{name}`), {_EPOCH_NTZ})")
