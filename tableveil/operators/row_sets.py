"""Keep or drop the rows of a numbered table that are in a set of row ids, without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.operators.pseudonymize import BROADCAST_MAX_BYTES
from tableveil.session import pin

# Bytes of one of Spark's bitmaps.
_BITMAP_BYTES = 4096


class RowSet:
    """A set of row ids with one bit for each, which is broadcast up to some 500 million rows."""

    def __init__(self, ids: DataFrame, id_col: str = "row_id") -> None:
        self._ids, self._id = ids.select(id_col), id_col
        bitmap = F.bitmap_bucket_number(id_col)
        # The ids move, not a bitmap from every task.
        self._bitmaps = pin(
            self._ids.repartition(bitmap).groupBy(bitmap.alias("__tv_bitmap")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("__tv_bits")
            )
        )
        self._is_small = self._bitmaps.count() * _BITMAP_BYTES <= BROADCAST_MAX_BYTES

    def _join(self, rows: DataFrame, kind: str) -> DataFrame:
        if not self._is_small:
            return rows.join(self._ids.withColumnRenamed(self._id, "__tv_in_set"), F.col(self._id) == F.col("__tv_in_set"), kind)
        place = F.bitmap_bit_position(rows[self._id])
        byte = F.conv(F.hex(F.substring("__tv_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        marked = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
        found = (F.bitmap_bucket_number(rows[self._id]) == F.col("__tv_bitmap")) & marked
        return rows.join(F.broadcast(self._bitmaps), found, kind)

    def rows_in(self, rows: DataFrame) -> DataFrame:
        """The rows whose id is in the set."""
        return self._join(rows, "left_semi")

    def rows_not_in(self, rows: DataFrame) -> DataFrame:
        """The rows whose id is not in the set."""
        return self._join(rows, "left_anti")
