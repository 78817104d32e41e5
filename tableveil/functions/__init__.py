"""Column expressions: the per-row building blocks of every rule (all JVM-side)."""

from tableveil.functions.draws import day_offset, uniform_draw
from tableveil.functions.rules import (
    bucket_value,
    as_text,
    shift_value,
    suppressed,
)
from tableveil.functions.types import (
    is_masked_type_ok,
    is_numeric,
    is_temporal,
    released_type,
)

__all__ = [
    "as_text",
    "bucket_value",
    "day_offset",
    "is_masked_type_ok",
    "is_numeric",
    "is_temporal",
    "released_type",
    "shift_value",
    "suppressed",
    "uniform_draw",
]
