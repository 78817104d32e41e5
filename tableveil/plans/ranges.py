"""Widen identifying values to ranges that at least k rows share, and no further than needed.

Rows are divided again and again: a class is cut in two at a value of one
column as long as each half keeps k rows, at the value nearest to the middle.
Equal rows always stay together, and two classes never overlap in all columns.

All large classes are cut at once, each pass taking one look at how often every
value occurs in them, so no class is gathered anywhere.  What remains of a class
below ``SMALL`` different rows is divided in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableveil.operators.pseudonymize import pseudonymize
from tableveil.session import pin

# Different rows of a class that one task divides.
SMALL = 20_000


def _cut(values: np.ndarray, weights: np.ndarray, k: int) -> tuple[int, int] | None:
    """Where one column can be cut: how unequal the halves are, and the largest value of the lower one."""
    found, at = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(at, weights))
    possible = np.flatnonzero((below >= k) & (below[-1] - below >= k))
    if not len(possible):
        return None
    unequal = np.abs(2 * below[possible] - below[-1])
    return int(unequal.min()), int(found[possible[unequal.argmin()]])


def divide(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Class numbers of rows given by the ranks of their values; ``weights`` says how often each row occurs."""
    classes, made, open_ = np.zeros(len(values), np.int64), 0, [np.arange(len(values))]
    while open_:
        rows = open_.pop()
        cuts = [(cut, c) for c in range(values.shape[1]) if (cut := _cut(values[rows, c], weights[rows], k))]
        if cuts:
            (_, value), column = min(cuts)
            lower = values[rows, column] <= value
            open_ += [rows[lower], rows[~lower]]
        else:
            classes[rows] = made
            made += 1
    return classes


def _cut_large(rows: DataFrame, columns: list[str], k: int) -> DataFrame:
    """Cut every class of ``rows`` once, where it can be cut."""
    each = F.array(*(F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)))
    counted = rows.select("class", "n", F.inline(each)).groupBy("class", "column", "value").agg(F.sum("n").alias("n"))
    # One entry for each value of a column, however many rows have it.
    ordered = Window.partitionBy("class", "column").orderBy("value")
    below, size = F.sum("n").over(ordered), F.sum("n").over(Window.partitionBy("class", "column"))
    possible = counted.select("class", "column", "value", below.alias("below"), size.alias("size")).where(
        (F.col("below") >= k) & (F.col("size") - F.col("below") >= k)
    )
    unequal = F.abs(2 * F.col("below") - F.col("size"))
    cuts = possible.groupBy("class").agg(F.min(F.struct(unequal.alias("unequal"), "column", "value")).alias("cut"))
    value = F.get(F.array(*columns), F.col("cut.column"))
    side = F.when(F.col("cut").isNotNull(), F.when(value <= F.col("cut.value"), "0").otherwise("1")).otherwise("")
    return rows.join(pin(cuts), "class", "left").select(F.concat("class", side).alias("class"), *columns, "n")


def in_ranges(rows: DataFrame, key: str, columns: list[str], k: int = 5) -> DataFrame:
    """``key``, the range of every column (``<column>_from``, ``<column>_to``) and ``class_size`` of each row.

    NULL is the smallest value.  Fewer than ``k`` rows are one class.
    """
    rows = rows.select(key, *columns)
    ranks = [f"rank_{i}" for i in range(len(columns))]
    ranked = pin(
        pseudonymize(rows.select(key, *columns, *(F.col(c).alias(r) for c, r in zip(columns, ranks))), ranks)
    )
    classes = pin(ranked.groupBy(*ranks).agg(F.count("*").alias("n")).select(F.lit("").alias("class"), *ranks, "n"))
    # A class of more different rows than this can always be cut.
    most, done = max(SMALL, 2 * len(columns) * k), []
    while True:
        sizes = pin(classes.groupBy("class").agg((F.count("*") > most).alias("large")))
        known = classes.join(sizes, "class")
        done.append(known.where("not large").drop("large"))
        if sizes.where("large").isEmpty():
            break
        classes = pin(_cut_large(known.where("large").drop("large"), ranks, k))

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        numbers = divide(group[ranks].to_numpy(), group["n"].to_numpy(), k)
        return group.assign(**{"class": group["class"] + ":" + pd.Series(numbers, group.index).astype(str)})

    small = done[0]
    for part in done[1:]:
        small = small.unionByName(part)
    divided = pin(small.groupBy("class").applyInPandas(finish, small.schema).select(F.col("class").alias("in_class"), *ranks))
    placed = pin(ranked.join(divided, ranks))
    # Within a struct NULL is the smallest value.
    bounds = [
        f(F.struct(c))[c].alias(f"{c}_{end}") for c in columns for f, end in ((F.min, "from"), (F.max, "to"))
    ]
    classes = pin(placed.groupBy("in_class").agg(*bounds, F.count("*").alias("class_size")))
    return placed.select(key, "in_class").join(classes, "in_class").drop("in_class")
