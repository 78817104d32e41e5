"""Expressions for the shift, bucket and remove rules and for mapping text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def shift_value(col: Column, dt: T.DataType, days: Column) -> Column:
    """Move a temporal value by ``days`` whole days, each by the rule of its type.

    * date: calendar days;
    * timestamp_ntz (wall clock): calendar days, same clock time;
    * timestamp (instant): exactly ``days * 24`` hours, whatever the session
      time zone or any clock change in it.
    NULL stays NULL.
    """
    if isinstance(dt, T.DateType):
        return F.date_add(col, days)
    if isinstance(dt, T.TimestampNTZType):
        return col + F.make_dt_interval(days)
    if isinstance(dt, T.TimestampType):
        return F.timestamp_micros(F.unix_micros(col) + days.cast("long") * F.lit(MICROS_PER_DAY))
    raise TypeError(f"cannot shift a column of type {dt.simpleString()}")


def bucket_value(col: Column, dt: T.DataType, width: int) -> Column:
    """Round to the nearest multiple of ``|width|``, halves away from zero.

    Integers and floats give a double (NULL, NaN and infinities unchanged, zero
    always +0.0).  Decimals stay exact and give ``decimal(38,0)``: the
    remainder is compared against half the width instead of dividing.
    """
    w = abs(int(width))
    if w == 0:
        raise ValueError("bucket width must not be zero")
    if isinstance(dt, T.DecimalType):
        x = col
        r = x % F.lit(w)  # takes the sign of x
        up = F.when(F.abs(r) * 2 >= F.lit(w), F.signum(x).cast("int") * F.lit(w)).otherwise(F.lit(0))
        return (x - r + up).cast(T.DecimalType(38, 0))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        x = col.cast("double")
        rounded = F.round(x / F.lit(float(w)), 0) * F.lit(float(w))
        # round() never yields -0.0, but keep the promise explicit.
        return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    raise TypeError(f"cannot bucket a column of type {dt.simpleString()}")


def suppressed(dt: T.DataType) -> Column:
    """A NULL of the column's own type: the column stays, its values go."""
    return F.lit(None).cast(dt)


def as_text(col: Column, dt: T.DataType) -> Column:
    """Original value as mapping text: numbers in decimal, strings byte for byte.

    Binary values are base64 encoded, since not every byte string is valid text.
    """
    if isinstance(dt, T.StringType):
        return col
    if isinstance(dt, T.BinaryType):
        return F.base64(col)
    return col.cast("string")
