"""Repeatable per-row random draws.

``rand(seed)`` depends on how rows are spread over partitions, so a rerun or a
recomputed task could draw differently.  The draw here depends only on a
secret seed and a key (row id, patient id, visit number ...): the first 13 hex
digits (52 bits) of SHA-256 over ``"<seed>:<key>"``, read as an integer and
divided by 2**52, give ``u`` in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform_draw(seed: str, key: Column) -> Column:
    """Uniform draw in [0, 1) from SHA-256 of UTF-8 ``seed + ':' + key``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    digits = F.substring(F.sha2(text, 256), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(TWO_POW_52)


def day_offset(u: Column, lo: int, hi: int) -> Column:
    """Whole days in [lo, hi]: ``u*(hi-lo)+lo`` rounded half away from zero."""
    lo, hi = min(lo, hi), max(lo, hi)
    if lo == hi:
        return F.lit(lo).cast("int")
    return F.round(u * F.lit(hi - lo) + F.lit(lo), 0).cast("int")
