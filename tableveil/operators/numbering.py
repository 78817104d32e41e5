"""Gap-free row numbering (1..N) without moving all rows into one partition.

``row_number() over (order by ...)`` with no partition clause sends every row
to a single task.  Here the rows are range-partitioned on the order keys and
sorted inside each partition; each row's position in its partition and the
partition index are read off ``monotonically_increasing_id()`` (partition index
in the upper 31 bits, position in the lower 33).  The result is pinned to the
reliable checkpoint folder, one count per partition is collected (a list as
long as the number of partitions, never the data), and each row adds the total
of the partitions before its own.

Range bounds are sampled rows, and Spark gathers them in one place, so they
hold only the first ``START`` characters of a text.  Rows of one range are then
sorted by their whole keys.  Where very many rows start alike, their bounds get
``LONGER_START`` characters, so that they too are spread over many ranges.

Pinning matters: range bounds are sampled anew by every action and unordered
ids depend on the scan, so without it a recomputation could attach other ids
to other rows and detach the mapping from the released table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.functions.types import holds_map
from tableveil.session import codec, pin

_MID = "__tv_mid"
_TIE = "__tv_tie"
# The first key too long for a range bound, the characters there are for it, and whether all rows that start so are equal.
_CUT, _ROOM, _SAME = "__tv_cut", "__tv_room", "__tv_same"
_LOW_BITS = (1 << 33) - 1


@dataclass(frozen=True)
class Numbered:
    """A pinned DataFrame with an id column, how many rows it holds, totals of ``sums``, and the column that orders it first."""

    df: DataFrame
    count: int
    sums: dict | None = None
    leading: str | None = None


# Upper bound on range partitions: beyond it partitions grow (100 TB gives 1 GB each) and sorting spills,
# which costs less than tracking ever more shuffle blocks.
MAX_RANGE_PARTITIONS = 100_000
# Up to this many partitions the offsets travel as a literal in the plan;
# beyond it they are a broadcast table (bounded by the partition count).
LITERAL_OFFSETS = 10_000
_UNKNOWN_SIZE = 2**62
# Characters of a text in a range bound: usually, and where many rows start alike.
START, LONGER_START = 64, 1024


def _scanned_bytes(df: DataFrame) -> int:
    """Bytes of the plan's inputs (its leaf relations), an upper bound for our inputs.

    The estimate of a whole plan is not used: without cost-based statistics a
    join's size is the product of its sides' sizes.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    # Leaves of unknown size (in-memory rows, RDDs) report Spark's default of
    # Long.MaxValue; they say nothing about the volume and are left out.
    return sum(x for x in sizes if x < _UNKNOWN_SIZE)


def range_partitions(df: DataFrame) -> int:
    """Range partitions for sorting ``df``: enough for the advisory partition size.

    Adaptive execution can merge small shuffle partitions but never splits a
    range partition, so the count is sized up front from the bytes the plan
    scans (never fewer than ``spark.sql.shuffle.partitions``).
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    jvm = spark.sparkContext._jvm
    target = int(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advisory))
    size = _scanned_bytes(df)
    return int(max(base, min(-(-size // max(target, 1)), MAX_RANGE_PARTITIONS)))


def _reads_shuffle_output(df: DataFrame) -> bool:
    try:
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    except Exception:
        return True


def _sortable(df: DataFrame, name: str) -> Column:
    """The column, or the JSON text of one that holds maps."""
    column = F.col(f"`{name}`")
    if not holds_map(df.schema[name].dataType):
        return column
    text = F.to_json(F.struct(column.alias("value")), {"ignoreNullFields": "false"})
    return F.when(column.isNotNull(), text)


def _with_tie_break(df: DataFrame) -> DataFrame:
    """Add a per-row position that is the same in every attempt of a task.

    A file scan yields rows in a fixed order, so the position within the
    partition is stable.  Rows read from a shuffle arrive in varying order, so
    each partition is first sorted by content (a hash, then every column);
    rows that still tie are identical and may take each other's positions.
    """
    if _reads_shuffle_output(df):
        content = [_sortable(df, c) for c in df.columns]
        df = df.sortWithinPartitions(F.xxhash64(*content), *content)
    return df.withColumn(_TIE, F.monotonically_increasing_id())


def order_columns(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Sort keys over ``columns`` (default: all, in schema order).

    Spark's ordering is the one the release promises: strings by code point
    (UTF-8 bytes), -0.0 equal to 0.0, NaN above every number, arrays element by
    element with a prefix first.  Columns that hold maps are ordered by their
    JSON text.
    """
    names = df.columns if columns is None else columns
    return [_sortable(df, c) for c in names]


def _short_keys(keys: list[Column], texts: list[int], room: Column) -> tuple[Column, list[Column]]:
    """Which key is the first that has no ``room``, and short forms of all keys up to there.

    Rows that differ in their short keys are in the order of their whole keys.
    The keys at ``texts`` are cut; the column ``_CUT`` must hold the first result.
    """
    first = F.coalesce(*[F.when(F.length(keys[i]) > room, i) for i in texts], F.lit(len(keys)))
    short = []
    for i, key in enumerate(keys):
        piece = F.substring(key, F.lit(1), room) if i in texts else key
        short.append(F.when(F.col(_CUT) >= i, piece))
        if i in texts:
            # A text that ends here comes before those that go on.
            short.append(F.col(_CUT) == i)
    return first, short


def _with_range_keys(df: DataFrame, keys: list[Column], partitions: int) -> tuple[DataFrame, list[Column]]:
    """``df`` with a position for each row, and short keys that spread its rows evenly over ranges.

    Rows that tie on every key are interchangeable, so the position may break
    the tie: a run of identical rows (even a third of the table) is then spread
    over range partitions instead of one.
    """
    types = [f.dataType for f in df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).schema.fields]
    texts = [i for i, kind in enumerate(types) if kind in (T.StringType(), T.BinaryType())]
    keyed = _with_tie_break(df)
    if not texts:
        return keyed, [*keys, F.col(_TIE)]
    first, short = _short_keys(keys, texts, F.lit(START))
    start, whole = F.xxhash64(*short), F.xxhash64(*keys)
    # A start that would overfill a range is among the most frequent ones, as many as there are ranges.
    frequent = (
        df.withColumn(_CUT, first)
        .where(F.col(_CUT) < len(keys))
        .groupBy(start.alias("start"))
        .agg(F.count(F.lit(1)).alias("n"), (F.min(whole) == F.max(whole)).alias("identical"))
        .where("n > 1")
        .orderBy(F.desc("n"))
        .limit(min(partitions, LITERAL_OFFSETS))
        .collect()
    )
    keyed, uncut = keyed.withColumn(_CUT, first), F.col(_CUT) == len(keys)
    if frequent:
        same = start.isin([r["start"] for r in frequent if r["identical"]])
        more = start.isin([r["start"] for r in frequent if not r["identical"]])
        keyed = keyed.select("*", same.alias(_SAME), F.when(more, LONGER_START).otherwise(START).alias(_ROOM))
        first, short = _short_keys(keys, texts, F.col(_ROOM))
        keyed, uncut = keyed.withColumn(_CUT, first), uncut | F.col(_SAME)
    return keyed, [*short, F.when(uncut, F.col(_TIE))]


def number_rows(
    df: DataFrame,
    order_by: list[Column] | None,
    id_col: str = "row_id",
    num_partitions: int | None = None,
    keep: list[str] | None = None,
    sums: dict[str, Column] | None = None,
) -> Numbered:
    """Add ``id_col`` = 1..N, in ascending order of ``order_by`` (NULL first) when given, and pin the result.

    With ``order_by`` the ids are repeatable across runs as long as rows that
    tie on every key are identical.  Without it no shuffle or sort happens and
    which row gets which id is arbitrary but fixed once pinned.  ``keep``
    limits the pinned copy to the columns needed later (sort keys that are not
    kept still order the rows).  ``sums`` are numeric expressions over the
    pinned rows totalled in the same pass that counts the partitions.
    """
    if order_by:
        partitions = num_partitions or range_partitions(df)
        keyed, bounds = _with_range_keys(df, order_by, partitions)
        staged = keyed.repartitionByRange(partitions, *bounds).sortWithinPartitions(*order_by, _TIE)
    else:
        staged = df
    kept = df.columns if keep is None else [c for c in df.columns if c in set(keep)]
    staged = staged.select(*[F.col(f"`{c}`") for c in kept], F.monotonically_increasing_id().alias(_MID))
    pinned = pin(staged, codec(df.sparkSession))

    part = F.shiftright(F.col(_MID), 33)
    extra = [F.sum(e).alias(f"__tv_sum_{i}") for i, e in enumerate((sums or {}).values())]
    per_part = pinned.groupBy(part.cast("int").alias("p")).agg(F.count(F.lit(1)).alias("n"), *extra).collect()
    counts = {r["p"]: r["n"] for r in per_part}
    totals = {
        name: sum(int(r[f"__tv_sum_{i}"] or 0) for r in per_part) for i, name in enumerate((sums or {}).keys())
    }
    total = int(sum(counts.values()))
    if not counts:
        numbered = pinned.withColumn(id_col, F.lit(None).cast("long"))
    else:
        starts, running = [], 0
        for p in range(max(counts) + 1):
            starts.append(running)
            running += counts.get(p, 0)
        position = F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)) + 1
        if len(starts) <= LITERAL_OFFSETS:
            start_of = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), part.cast("int") + 1)
            numbered = pinned.withColumn(id_col, start_of + position)
        else:
            offsets = df.sparkSession.createDataFrame(
                list(enumerate(starts)), "__tv_part int, __tv_start bigint"
            )
            numbered = (
                pinned.join(F.broadcast(offsets), part.cast("int") == F.col("__tv_part"))
                .withColumn(id_col, F.col("__tv_start") + position)
                .drop("__tv_part", "__tv_start")
            )
    ordered_cols = [id_col] + [c for c in kept if c != id_col]
    return Numbered(numbered.select(*[F.col(f"`{c}`") for c in ordered_cols]), total, totals)


def with_row_id(
    df: DataFrame,
    order_by: str | list[str] | None = "all",
    id_col: str = "row_id",
) -> DataFrame:
    """Number the rows of ``df`` 1..N in a new first column ``id_col``.

    ``order_by='all'`` orders by every column in schema order (ascending, NULL
    first), which makes the ids repeatable; a list names the key columns;
    ``None`` numbers in no stated order.  Repeated rows keep separate ids.
    """
    if order_by == "all":
        keys = order_columns(df)
    elif order_by is None:
        keys = None
    else:
        keys = order_columns(df, [order_by] if isinstance(order_by, str) else list(order_by))
    return number_rows(df, keys, id_col).df
