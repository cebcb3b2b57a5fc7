"""Times and decimals as change capture encodes them in row images.

Connectors write an instant as a count of milliseconds, microseconds or
nanoseconds since the epoch or as ISO text, a time of day as such a count since
midnight, and a decimal as text, as a number, or as its unscaled integer in
base64, with a scale beside it or in the schema.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units in a millisecond.
PER_MS = {"milli": 1, "micro": 1_000, "nano": 1_000_000}


def timestamp_from_count(count: Column, unit: str) -> Column:
    """Zone-free UTC timestamp of a count of ``unit`` since the epoch, to the microsecond."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if unit == "milli":
        return F.timestamp_add("MILLISECOND", count, epoch)
    return F.timestamp_add("MICROSECOND", _whole(count, PER_MS[unit] // 1_000), epoch)


def _whole(count: Column, by: int) -> Column:
    """``count`` in units of ``by``, rounded down, in whole-number arithmetic."""
    return F.call_function("div", count - F.pmod(count, F.lit(by)), F.lit(by))


def time_of_day_ms(count: Column, unit: str) -> Column:
    """Milliseconds since midnight of a count of ``unit`` since midnight."""
    return _whole(count, PER_MS[unit]).cast("int")


def signed_integer(b64: Column) -> Column:
    """The big-endian two's-complement integer in a base64 text, up to 16 bytes.

    Longer values, and those beyond 38 digits, give null.
    """
    digits = F.hex(F.unbase64(b64))
    sign = F.when(F.substring(digits, 1, 1) >= "8", "F").otherwise("0")
    padded = F.concat(F.repeat(sign, F.lit(32) - F.length(digits)), digits)
    # A negative target base makes conv read its 64 bits as a signed number.
    high = F.conv(F.substring(padded, 1, 16), 16, -10).cast("decimal(20,0)")
    low = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(high, F.lit(Decimal(2 ** 64))), low)
    return F.when(F.length(digits).between(1, 32), value)
