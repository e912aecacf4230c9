"""Time conversions that do not depend on the session time zone.

Topic records carry instants (``timestamp``); tables and outputs carry UTC
wall times without a zone (``timestamp_ntz``).  Converting between them
through epoch microseconds keeps results identical whatever
``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_to_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zoneless (UTC wall) time.

    Built from the zoneless fields with an explicit UTC zone: date arithmetic
    on ``timestamp_ntz`` would otherwise pass through the session zone and
    shift by its daylight-saving changes.
    """
    c = _col(c)
    instant = F.make_timestamp(
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.date_part(F.lit("SECOND"), c),
        F.lit("UTC"),
    )
    return F.unix_micros(instant)


def micros_to_ntz(c: Column | str) -> Column:
    """Zoneless UTC wall time for epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(EPOCH_NTZ))


def instant_to_utc_ntz(c: Column | str) -> Column:
    """UTC wall time of an instant, as ``timestamp_ntz``."""
    return micros_to_ntz(F.unix_micros(_col(c)))


def ntz_to_instant(c: Column | str) -> Column:
    """Instant for a UTC wall time; streaming watermarks need instants."""
    return F.timestamp_micros(ntz_to_micros(c))


def floor_micros(micros: Column, step_micros: int) -> Column:
    """Largest multiple of ``step_micros`` not above ``micros`` (epoch aligned)."""
    step = F.lit(step_micros).cast("bigint")
    return micros - F.pmod(micros, step)


def utc_date(c: Column | str) -> Column:
    """UTC date of an instant."""
    day = 86_400_000_000
    return F.date_from_unix_date((floor_micros(F.unix_micros(_col(c)), day) / day).cast("int"))
