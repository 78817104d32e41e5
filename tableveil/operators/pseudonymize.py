"""Order-keeping pseudonyms: each value becomes its dense rank in its column.

A dictionary holds, per column, the distinct values (pre-aggregated with a
count, so the shuffle carries one row per value and partition), numbered 1..K
in ascending order with NULL first.  Values are ranked in their own type
(strings by code point, -0.0 equal to 0.0, every NaN one value ranked last).

Looking values up is an equi-join of the data with the dictionary:

* a dictionary of bounded size (rows and bytes checked) is broadcast, so the
  data is not shuffled at all;
* a larger one of whole numbers, dates or amounts with two decimals is packed:
  values that lie close together share one row, where each takes four bytes,
  and these rows are broadcast if they fit;
* any other large one is joined by shuffle, after splitting off hot values: values
  holding more than a share of the rows (and NULL) are resolved through a
  broadcast of just those values, and their rows are spread over salted join
  keys that match nothing, so no single task receives a hot value's rows.

Rows numbered in the order of a column need no join on its values: a row's
pseudonym is the number of values that begin at or before it.  One bit per row
marks where a value begins, which is small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.operators.numbering import Numbered, number_rows
from tableveil.session import pin

VALUE = "__tv_value"
ID = "__tv_id"
COUNT = "__tv_rows"

# A dictionary is broadcast only below both bounds.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Rows whose marks are broadcast as one piece, and how many pieces one bitmap of Spark's makes.
_PIECE_ROWS, _PIECES = 512, 64
_PIECE, _BEFORE, _MARKS = "__tv_piece", "__tv_before", "__tv_marks"
# Packed dictionaries: their size when broadcast, the bytes of a row beside its values, and how many values one search may pass.
PACKED_MAX_BYTES = 128 * 1024 * 1024
_PACK_OVERHEAD, _PACK_SEARCH, _MAX_EXCEPTIONS = 64, 1024, 16
_PACK, _FIRST, _LOWS = "__tv_pack", "__tv_pack_first", "__tv_lows"


@dataclass(frozen=True)
class Packed:
    """A dictionary whose neighbouring values share rows.

    A value's number without its last ``bits`` bits finds the row; those bits
    are among the row's ``lows``, in ascending order.  ``exceptions`` are the
    values that have no number, such as NULL and NaN, with their ids.
    """

    rows: DataFrame
    bits: int
    exceptions: list[tuple]


@dataclass(frozen=True)
class Dictionary:
    """``(value, id, rows)`` table of one column; ids run 1..size.

    ``marks`` tell where each value begins, if the rows are numbered in the order of the column.
    """

    column: str
    values: DataFrame
    size: int
    rows: int
    value_bytes: int
    has_null: bool
    marks: DataFrame | None = None
    packed: Packed | None = None

    @property
    def is_small(self) -> bool:
        """Whether looking up values in it moves no rows of the data."""
        bounded = self.size <= BROADCAST_MAX_ROWS and self.value_bytes <= BROADCAST_MAX_BYTES
        return bounded or self.marks is not None or self.packed is not None


def _value_width(dt: T.DataType) -> int | None:
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return None
    return 16


def _whole_number(value: Column, dt: T.DataType) -> Column | None:
    """A number for each value, in the order of the values; NULL for a value that has none."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return value.cast("long")
    if isinstance(dt, T.DateType):
        return F.unix_date(value).cast("long")
    if isinstance(dt, T.DoubleType):
        hundredths = F.when(F.abs(value) < 1e13, F.round(value * 100)).cast("long")
        return F.when(hundredths / F.lit(100.0) == value, hundredths)
    return None


def pack(dictionary: Dictionary) -> Dictionary:
    """The dictionary in a form that can be broadcast, if it is too large as it is and its values allow that."""
    dt = dictionary.values.schema[VALUE].dataType
    number = _whole_number(F.col(VALUE), dt)
    if dictionary.is_small or number is None or 4 * dictionary.size > PACKED_MAX_BYTES:
        return dictionary
    values = dictionary.values.withColumn("number", number)
    exceptions = [tuple(r) for r in values.where("number is null").select(VALUE, ID).limit(_MAX_EXCEPTIONS + 1).collect()]
    choices = range(7, 32, 4)
    rows = values.agg(*[F.approx_count_distinct(F.shiftright("number", b)).alias(str(b)) for b in choices]).first()
    fitting = [b for b in choices if 4 * dictionary.size + _PACK_OVERHEAD * rows[str(b)] <= PACKED_MAX_BYTES]
    if len(exceptions) > _MAX_EXCEPTIONS or not fitting:
        return dictionary
    bits = fitting[0]
    low = F.col("number").bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    packed = pin(
        values.where("number is not null").groupBy(F.shiftright("number", bits).alias(_PACK)).agg(
            F.min(ID).alias(_FIRST), F.array_sort(F.collect_list(low)).alias(_LOWS), F.max(ID).alias("last"), F.sum(COUNT).alias("n")
        )
    )
    size = F.size(_LOWS).cast("double")
    gaps, passed = packed.agg(F.max(F.col("last") - F.col(_FIRST) + 1 - size), F.sum(size * F.col("n")) / F.sum("n")).first()
    if gaps != 0 or passed > _PACK_SEARCH:
        return dictionary
    return replace(dictionary, packed=Packed(packed.select(_PACK, _FIRST, _LOWS), bits, exceptions))


def _from_packed(df: DataFrame, packed: Packed, column: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the id of ``df[column]``, NULL for values that are not in the dictionary."""
    value, dt = F.col(f"`{column}`"), df.schema[column].dataType
    number = _whole_number(value, dt)
    place = F.array_position(_LOWS, number.bitwiseAND(F.lit((1 << packed.bits) - 1)).cast("int"))
    found = F.when(place > 0, F.col(_FIRST) + place - 1)
    for exception, known in packed.exceptions:
        found = F.when(value.eqNullSafe(F.lit(exception).cast(dt)), F.lit(known).cast("long")).otherwise(found)
    joined = df.join(F.broadcast(packed.rows), F.shiftright(number, packed.bits) == F.col(_PACK), "left")
    return joined.withColumn(out_col, found).drop(_PACK, _FIRST, _LOWS)


def build_dictionary(df: DataFrame, column: str, values: DataFrame | None = None) -> Dictionary:
    """Number the distinct values of ``column`` 1..K (NULL first).

    ``values`` may supply the candidate values instead of ``df[column]`` (for
    instance the union of one column across several tables); it must have the
    single column ``column``.
    """
    src = (values if values is not None else df).select(F.col(f"`{column}`").alias(VALUE))
    dt = src.schema[VALUE].dataType
    grouped = src.groupBy(VALUE).agg(F.count(F.lit(1)).alias(COUNT))
    width = _value_width(dt)
    value_len = F.coalesce(F.octet_length(F.col(VALUE)), F.lit(0)) if width is None else F.lit(0)
    numbered = number_rows(
        grouped,
        [F.col(VALUE)],
        id_col=ID,
        sums={
            "rows": F.col(COUNT),
            "nulls": F.when(F.col(VALUE).isNull(), 1).otherwise(0),
            "bytes": value_len.cast("long"),
        },
    )
    stats = numbered.sums
    return pack(
        Dictionary(
            column=column,
            values=numbered.df.select(VALUE, ID, COUNT),
            size=numbered.count,
            rows=stats["rows"],
            value_bytes=stats["bytes"] + numbered.count * (width or 16),
            has_null=stats["nulls"] > 0,
        )
    )


def build_dictionaries(df: DataFrame, columns: list[str]) -> dict[str, Dictionary]:
    """Dictionaries of several columns in one pass over ``df``.

    Each row contributes one (column, value) entry per listed column; every
    column keeps its own typed field, so values still rank in their own type.
    One aggregation (pre-aggregated per partition), one numbering and one
    pinned copy serve all columns; a column's ids are its entries' positions
    minus the number of entries of the columns before it.
    """
    if len(columns) <= 1:
        return {c: build_dictionary(df, c) for c in columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    slot = "__tv_slot"
    fields = [f"__tv_v{i}" for i in range(len(columns))]
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias(slot),
                *[
                    (F.col(f"`{c}`") if j == i else F.lit(None).cast(types[c])).alias(fields[j])
                    for j, c in enumerate(columns)
                ],
            )
            for i in range(len(columns))
        ]
    )
    stacked = df.select(F.inline(entries))
    grouped = stacked.groupBy(slot, *fields).agg(F.count(F.lit(1)).alias(COUNT))
    sums = {}
    for i, c in enumerate(columns):
        mine = F.col(slot) == i
        sums[f"n{i}"] = F.when(mine, 1).otherwise(0)
        sums[f"rows{i}"] = F.when(mine, F.col(COUNT)).otherwise(0)
        sums[f"nulls{i}"] = F.when(mine & F.col(fields[i]).isNull(), 1).otherwise(0)
        if _value_width(types[c]) is None:
            sums[f"bytes{i}"] = F.when(mine, F.coalesce(F.octet_length(F.col(fields[i])), F.lit(0))).otherwise(0)
    order = [F.col(c) for c in (slot, *fields)]
    numbered = number_rows(grouped, order, id_col=ID, sums=sums)
    totals = numbered.sums
    out, start = {}, 0
    for i, c in enumerate(columns):
        size = int(totals[f"n{i}"])
        values = numbered.df.where(F.col(slot) == i).select(
            F.col(fields[i]).alias(VALUE), (F.col(ID) - F.lit(start)).alias(ID), F.col(COUNT)
        )
        width = _value_width(types[c])
        out[c] = pack(
            Dictionary(
                column=c,
                values=values,
                size=size,
                rows=int(totals[f"rows{i}"]),
                value_bytes=int(totals.get(f"bytes{i}", 0)) + size * (width or 16),
                has_null=totals[f"nulls{i}"] > 0,
            )
        )
        start += size
    return out


def marks_fit(rows: int) -> bool:
    """Whether the marks of so many numbered rows are small enough to broadcast."""
    pieces = rows // _PIECE_ROWS + _PIECES
    return pieces <= BROADCAST_MAX_ROWS and pieces * (_PIECE_ROWS // 8 + 16) <= BROADCAST_MAX_BYTES


def leading_dictionary(numbered: Numbered, id_col: str) -> Dictionary:
    """The dictionary of the column that orders the numbered rows first."""
    column, first = numbered.leading, "__tv_first"
    value = F.col(f"`{column}`").alias(VALUE)
    begins = numbered.df.groupBy(value).agg(F.min(id_col).alias(first), F.count(F.lit(1)).alias(COUNT))
    width = _value_width(begins.schema[VALUE].dataType)
    bitmaps = pin(
        begins.groupBy(F.bitmap_bucket_number(first).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(first)).alias("bits"),
            F.count(F.lit(1)).alias("n"),
            F.max(F.col(VALUE).isNull()).alias("has_null"),
            F.sum(F.lit(0) if width else F.coalesce(F.octet_length(VALUE), F.lit(0))).alias("bytes"),
        )
    )
    totals = bitmaps.drop("bits").orderBy("bucket").collect()  # one row for 32,768 rows of the data
    starts, size = [], 0
    for r in totals:
        starts.append((r["bucket"], size))
        size += r["n"]
    offsets = numbered.df.sparkSession.createDataFrame(starts, "bucket bigint, start bigint")
    i = F.col("i")
    skipped = i * (_PIECE_ROWS // 8)
    marks = (
        bitmaps.join(F.broadcast(offsets), "bucket")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(_PIECES - 1))).alias("i"))
        .select(
            ((F.col("bucket") - 1) * _PIECES + i).alias(_PIECE),
            (F.col("start") + F.bitmap_count(F.substring("bits", F.lit(1), skipped))).alias(_BEFORE),
            F.substring("bits", skipped + 1, F.lit(_PIECE_ROWS // 8)).alias(_MARKS),
        )
    )
    values = _by_position(begins, marks, F.col(first), ID).select(VALUE, ID, COUNT)
    value_bytes = sum(r["bytes"] for r in totals) + size * (width or 16)
    return Dictionary(column, values, size, numbered.count, value_bytes, any(r["has_null"] for r in totals), marks)


def _by_position(df: DataFrame, marks: DataFrame, row_id: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: how many values begin at or before the row."""
    place = (row_id - 1).bitwiseAND(F.lit(_PIECE_ROWS - 1)).cast("int")
    whole, rest = F.shiftright(place, 3), place.bitwiseAND(F.lit(7))
    last = F.conv(F.hex(F.substring(_MARKS, whole + 1, F.lit(1))), 16, 10).cast("int")
    up_to_row = F.element_at(F.array(*[F.lit(2 ** (n + 1) - 1) for n in range(8)]), rest + 1)
    found = F.col(_BEFORE) + F.bitmap_count(F.substring(_MARKS, F.lit(1), whole)) + F.bit_count(last.bitwiseAND(up_to_row))
    piece = F.floor((row_id - 1) / _PIECE_ROWS)
    return df.join(F.broadcast(marks), piece == F.col(_PIECE), "left").withColumn(out_col, found).drop(_PIECE, _BEFORE, _MARKS)


def lookup(
    df: DataFrame,
    dictionary: Dictionary,
    column: str,
    out_col: str,
    salt_key: Column | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    salt_buckets: int | None = None,
    row_id: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the dictionary id of ``df[column]`` (NULL looks up NULL's id).

    Values missing from the dictionary give NULL.  ``salt_key`` spreads hot
    rows over tasks (default: a hash of all columns).  ``row_id`` is the number
    of a row among those that the dictionary was made from, if ``df`` has it.
    """
    if dictionary.marks is not None and row_id is not None:
        return _by_position(df, dictionary.marks, row_id, out_col)
    c = F.col(f"`{column}`")
    spark = df.sparkSession
    if dictionary.size <= broadcast_max_rows and dictionary.value_bytes <= broadcast_max_bytes:
        small = F.broadcast(dictionary.values.select(F.col(VALUE), F.col(ID)))
        return df.join(small, c.eqNullSafe(F.col(VALUE)), "left").drop(VALUE).withColumnRenamed(ID, out_col)
    if dictionary.packed is not None:
        return _from_packed(df, dictionary.packed, column, out_col)

    buckets = salt_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # At most 2 * buckets values can reach this share of the rows: a proven bound.
    threshold = max(2, dictionary.rows // (2 * buckets))
    hot_v, hot_id = "__tv_hot_value", "__tv_hot_id"
    cold_v, cold_id, cold_salt = "__tv_cold_value", "__tv_cold_id", "__tv_cold_salt"
    key, salt = "__tv_key", "__tv_salt"
    hot = dictionary.values.where(F.col(COUNT) >= threshold).select(
        F.col(VALUE).alias(hot_v), F.col(ID).alias(hot_id)
    )
    cold = dictionary.values.where((F.col(COUNT) < threshold) & F.col(VALUE).isNotNull()).select(
        F.col(VALUE).alias(cold_v), F.col(ID).alias(cold_id), F.lit(0).alias(cold_salt)
    )
    if salt_key is None:
        salt_key = F.xxhash64(*[F.col(f"`{n}`") for n in df.columns])
    staged = df.join(F.broadcast(hot), c.eqNullSafe(F.col(hot_v)), "left").drop(hot_v)
    is_hot = F.col(hot_id).isNotNull() | c.isNull()
    staged = staged.withColumn(key, F.when(is_hot, F.lit(None)).otherwise(c)).withColumn(
        salt, F.when(is_hot, F.pmod(salt_key, F.lit(buckets)) + 1).otherwise(F.lit(0))
    )
    joined = staged.join(cold, (F.col(key) == F.col(cold_v)) & (F.col(salt) == F.col(cold_salt)), "left")
    null_id = F.lit(1 if dictionary.has_null else None).cast("long")
    resolved = F.when(c.isNull(), null_id).otherwise(F.coalesce(F.col(hot_id), F.col(cold_id)))
    return joined.withColumn(out_col, resolved).drop(hot_id, cold_v, cold_id, cold_salt, key, salt)


def pseudonymize(
    df: DataFrame,
    columns: list[str],
    dictionaries: dict[str, Dictionary] | None = None,
    salt_key: Column | None = None,
) -> DataFrame:
    """Replace each listed column by its dense-rank pseudonym (bigint), in place.

    Each column gets its own dictionary (``dictionaries`` may supply some, for
    example to share ids across tables).
    """
    given = dict(dictionaries or {})
    missing = [c for c in columns if c not in given]
    given.update(build_dictionaries(df, missing))
    out = df
    for i, name in enumerate(columns):
        d = given[name]
        tmp = f"__tv_mask_{i}"
        out = lookup(out, d, name, tmp, salt_key=salt_key)
        out = out.withColumn(name, F.col(tmp)).drop(tmp)
    return out.select(*[F.col(f"`{c}`") for c in df.columns])
