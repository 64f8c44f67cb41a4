"""Epoch, local-time and bucket-key expressions.

Local wall-clock values are built as ``TIMESTAMP_NTZ`` with ``convert_timezone`` so that
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from sluice.config import LOS_ANGELES, SHANGHAI

LOCAL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


# Epoch milliseconds a calendar can show: years 0001 to 9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def digits_only(c: Column) -> Column:
    """True for text made only of ASCII digits (no sign, point or spaces)."""
    return c.rlike(r"\A[0-9]+\z")


def epoch_ms_in_range(ms: Column) -> Column:
    return ms.between(_MIN_MS, _MAX_MS)


def utc_ntz_from_ms(ms: Column) -> Column:
    """UTC wall clock of epoch milliseconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def local_ntz_from_ms(ms: Column, zone: str = SHANGHAI) -> Column:
    """Wall clock in ``zone`` of epoch milliseconds, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz_from_ms(ms))


def local_ntz_from_ts(ts: Column, zone: str = SHANGHAI) -> Column:
    """Wall clock in ``zone`` of an instant (TIMESTAMP)."""
    return local_ntz_from_ms(F.unix_millis(ts), zone)


def local_text_from_ms(ms: Column, zone: str = SHANGHAI, fmt: str = LOCAL_FORMAT) -> Column:
    return F.date_format(local_ntz_from_ms(ms, zone), fmt)


def local_text_from_ts(ts: Column, zone: str = SHANGHAI, fmt: str = LOCAL_FORMAT) -> Column:
    return F.date_format(local_ntz_from_ts(ts, zone), fmt)


def epoch_ms_from_local(ntz: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a wall-clock TIMESTAMP_NTZ read in ``zone``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc)


def instant_from_ms(ms: Column) -> Column:
    """TIMESTAMP (instant) of epoch milliseconds."""
    return F.timestamp_millis(ms)


def lenient_epoch_text(raw: Column, present: Column, clock: Column, absent_is_clock: bool,
                       zone: str = SHANGHAI) -> Column:
    """Format an epoch-ms field given as number or digit text as local text.

    ``raw`` is the field's JSON text (null for both JSON null and absence); ``present`` tells
    whether the key was in the object. Explicit null stays null; blank or junk text becomes the
    clock; an absent field becomes the clock when ``absent_is_clock``, else null.
    """
    ms = F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast("bigint"))
    good = ms.isNotNull() & epoch_ms_in_range(ms)
    clock_text = local_text_from_ts(clock, zone)
    absent = clock_text if absent_is_clock else F.lit(None).cast("string")
    return (
        F.when(~present, absent)
        .when(raw.isNull(), F.lit(None).cast("string"))
        .when(good, local_text_from_ms(ms, zone))
        .otherwise(clock_text)
    )


def parse_local_text(c: Column, fmt: str = LOCAL_FORMAT) -> Column:
    """Strict parse of local time text; malformed or impossible values give null."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def five_minute_key(ms: Column, zone: str = LOS_ANGELES) -> Column:
    """Bucket key yyyyMMddHHmm: drop seconds, round the minute up to a multiple of five."""
    minute = F.floor(ms / F.lit(60000))
    rounded = F.ceil(minute / F.lit(5)) * F.lit(5)
    return F.date_format(local_ntz_from_ms(rounded * F.lit(60000), zone), "yyyyMMddHHmm")


CALENDAR_FORMATS = {"second": "yyyyMMddHHmmss", "minute": "yyyyMMddHHmm", "day": "yyyyMMdd"}


def calendar_key(ms: Column, grain: str = "minute", zone: str = LOS_ANGELES) -> Column:
    """Truncating local bucket key at second, minute or day grain."""
    return F.date_format(local_ntz_from_ms(ms, zone), CALENDAR_FORMATS[grain])


def restore_key_ms(key: Column, grain: str = "minute", zone: str = LOS_ANGELES) -> Column:
    """Epoch ms of a minute or day key read as wall time in ``zone``.

    In the repeated autumn hour a wall time names two instants; the later one is taken. A wall
    time in the spring gap moves forward by the gap.
    """
    wall = F.try_to_timestamp(key, F.lit(CALENDAR_FORMATS[grain])).cast("timestamp_ntz")
    earlier = epoch_ms_from_local(wall, zone)
    later = earlier + F.lit(3600000)
    # The later instant exists when it shows the same wall clock as the earlier one.
    same_wall = local_ntz_from_ms(later, zone) == wall
    return F.when(F.lit(grain == "minute") & same_wall, later).otherwise(earlier)
