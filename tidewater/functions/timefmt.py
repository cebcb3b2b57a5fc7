"""Epoch and calendar conversions with an explicit zone offset.

The helpers never depend on the session time zone: a local day is the UTC
day of the instant shifted by a fixed offset, and zone-free timestamps are
converted with millisecond arithmetic from the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
UTC8_MS = 8 * 3_600_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_date_from_ms(ms: Column, offset_ms: int = 0) -> Column:
    """Calendar date of an epoch-ms instant in a fixed-offset zone."""
    days = F.floor((ms + F.lit(offset_ms)) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_day_text(ms: Column, offset_ms: int = 0, fmt: str = "yyyyMMdd") -> Column:
    """That date as text, e.g. ``20260504`` or ``2026-05-04``."""
    return F.date_format(local_date_from_ms(ms, offset_ms), fmt)


def ntz_from_ms(ms: Column) -> Column:
    """Zone-free timestamp holding the UTC wall clock of an epoch-ms instant."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def ms_from_ntz(ts: Column) -> Column:
    """Epoch milliseconds of a zone-free timestamp read as UTC."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ts)


def local_text_from_seconds(seconds: Column, offset_ms: int = 0,
                            fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of an epoch-seconds instant in a fixed-offset zone."""
    return F.date_format(ntz_from_ms(seconds * F.lit(1000) + F.lit(offset_ms)), fmt)
