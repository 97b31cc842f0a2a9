"""Column-level building blocks.

All functions return :class:`pyspark.sql.Column` expressions made of built-in
Spark functions, so they stay inside whole-stage code generation and are
independent of the session time zone and of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exported time text is exactly 'YYYY-MM-DD HH:MM:SS'; anything else is treated as missing.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Mean Earth radius, in kilometres, used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse export time text into ``timestamp_ntz``.

    Empty, malformed (``'0000-00-00 00:00:00'``) or impossible (``'2017-02-30 ...'``)
    text becomes null instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Subtracting two ``timestamp_ntz`` values gives an exact interval, unaffected by
    daylight-saving gaps of the session zone.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``: seconds / 86400."""
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_DAY))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    # Casting a double to long truncates toward zero; exact multiples of 3600 divide exactly.
    return (elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_HOUR))).cast("long")


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Calendar-day difference ``date(end) - date(start)``; the time of day is ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def year_month(ts: Column | str) -> Column:
    """``'yyyy-MM'`` text of a timestamp, built from its fields (no time-zone conversion)."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; null when any input is null.

    The inner term is clamped to 1 with ``when`` (not ``least``, which would turn a
    null into 1 and a missing point into half the Earth's circumference).
    """
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lng1, lat2, lng2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def money(c: Column | str) -> Column:
    """Money as an exact decimal, so that sums do not depend on partitioning or row order."""
    return _col(c).cast("decimal(12,2)")


def line_value(price: Column | str, freight: Column | str) -> Column:
    """Price plus freight of an item, exact; null when either is null."""
    return money(price) + money(freight)


def is_flag(cond: Column) -> Column:
    """1 when ``cond`` is true, otherwise 0 (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the value's decimal form (1.005 -> 1.01)."""
    return F.round(_col(c).cast("double"), digits)


def right_closed_bin(x: Column | str, width: float) -> Column:
    """Lower edge of the right-closed bin ``(lo, lo + width]`` holding ``x``; null for x <= 0."""
    x = _col(x)
    return F.when(x > 0, ((F.ceil(x / F.lit(float(width))) - 1) * F.lit(float(width))).cast("long"))


def one_decimal(c: Column | str) -> Column:
    """A number from 0 up as text with one decimal, rounded to the nearest; exact halves go to the even digit.

    Twentieths tell on which side of a half the number lies. ``16 * x + 4 * x`` is
    rounded once, and what that loses is known exactly.
    """
    x = _col(c).cast("double")
    twentieths = x * 16 + x * 4
    lost = x * 4 - (twentieths - x * 16)
    whole = F.floor(twentieths)
    exact = twentieths == whole
    below = F.when(exact & (lost < 0), whole - 1).otherwise(whole)
    up = F.floor((below + 1) / 2)
    half = exact & (lost == 0) & (below % 2 == 1)
    tenths = F.when(half & (up % 2 == 1), up - 1).otherwise(up)
    return F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"))


def place_label(level: Column | str, name: Column | str, transit: Column | str, n: Column | str) -> Column:
    """Map hover text for a place: ``'<level> :<name> | transit: <days, one decimal> | order: <rows>'``."""
    return F.concat(
        _col(level), F.lit(" :"), _col(name), F.lit(" | transit: "), one_decimal(transit), F.lit(" | order: "), _col(n).cast("string")
    )
