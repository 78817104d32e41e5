"""Which Spark types each rule accepts, and what type it releases."""

from __future__ import annotations

from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def is_temporal(dt: T.DataType) -> bool:
    """Dates, wall-clock timestamps and instants can be shifted by whole days."""
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL + FRACTIONAL + (T.DecimalType,))


def is_masked_type_ok(dt: T.DataType) -> bool:
    """Masking ranks values, so nested and other unorderable types are refused."""
    return not isinstance(dt, (T.ArrayType, T.StructType, T.MapType, T.VariantType))


def holds_map(dt: T.DataType) -> bool:
    """Whether values of this type are maps or contain some, which Spark can neither sort nor hash."""
    if isinstance(dt, T.StructType):
        return any(holds_map(f.dataType) for f in dt.fields)
    return isinstance(dt, T.MapType) or (isinstance(dt, T.ArrayType) and holds_map(dt.elementType))


def released_type(dt: T.DataType, rule: str) -> T.DataType:
    """Type of a column after ``rule`` ('mask', 'shift', 'remove', 'bucket' or 'none')."""
    if rule == "mask":
        return T.LongType()
    if rule == "bucket":
        if isinstance(dt, T.DecimalType):
            return T.DecimalType(38, 0)
        return T.DoubleType()
    return dt
