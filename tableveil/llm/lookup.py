"""Finding a few rows of a large table without moving the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each wanted key; so few other rows pass that moving them costs little.
BITS_PER_KEY = 16
# Bounds on the bits of all bitmaps together, 8 MB to 64 MB, since they go to every task.
FEWEST_BITS, MOST_BITS = 1 << 26, 1 << 29
# Bits of each bitmap: what Spark's bitmap functions use.
_BITMAP = 1 << 15


def split_likely(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is in ``wanted`` with a few others, and the rows that are left.

    A join of the first part then shuffles little more than the rows it keeps,
    and the second part need not move at all.  Every wanted key sets one bit in
    bitmaps that go to all tasks; their size follows the number of keys.  With
    over some thirty million of them it stops growing and more other rows pass,
    but a wanted row always does.  ``wanted`` is read twice and should be stored.
    """
    bits = min(max(1 << (BITS_PER_KEY * wanted.count()).bit_length(), FEWEST_BITS), MOST_BITS)

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    of_wanted = place(F.col(wanted_key))
    marks = wanted.groupBy(F.floor(of_wanted / _BITMAP).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.pmod(of_wanted, F.lit(_BITMAP))).alias("bits")
    )
    at = F.pmod(place(rows[key]), F.lit(_BITMAP))
    byte = F.conv(F.hex(F.substring(marks["bits"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
    found = (F.floor(place(rows[key]) / _BITMAP) == marks["bitmap"]) & marked
    return tuple(rows.join(F.broadcast(marks), found, kind) for kind in ("left_semi", "left_anti"))


def likely_rows(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The first part of ``split_likely``."""
    return split_likely(rows, key, wanted, wanted_key)[0]
