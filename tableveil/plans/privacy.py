"""Re-identification risk of a release: quasi-identifier classes, k-anonymity, review samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.functions.draws import uniform_draw
from tableveil.functions.rules import bucket_value


def class_sizes(df: DataFrame, quasi_identifiers: dict[str, Column]) -> DataFrame:
    """Rows per distinct combination of quasi-identifiers (NULL is one value)."""
    return df.groupBy(*[e.alias(n) for n, e in quasi_identifiers.items()]).agg(
        F.count(F.lit(1)).alias("class_size")
    )


def small_class_rows(
    df: DataFrame,
    quasi_identifiers: dict[str, Column],
    k: int,
    id_col: str = "row_id",
    hot_share_buckets: int | None = None,
) -> DataFrame:
    """Rows whose class holds fewer than ``k`` rows, with that size.

    Classes are counted first (pre-aggregated).  Rows of the largest classes
    are removed before any shuffle: classes holding at least ``rows / (2 *
    buckets)`` rows (so at most ``2 * buckets`` of them, a proven bound) are
    broadcast and anti-joined away, and those classes are far above ``k``.
    The remaining rows meet only the classes below ``k`` in a null-safe join,
    so no class, however large, sends its rows to one task.
    """
    names = list(quasi_identifiers)
    spark = df.sparkSession
    buckets = hot_share_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select(F.col(id_col), *[e.alias(n) for n, e in quasi_identifiers.items()])
    sizes = class_sizes(df, quasi_identifiers)
    total = keyed.count()
    threshold = max(k, total // (2 * buckets))

    def renamed(frame: DataFrame, prefix: str) -> DataFrame:
        return frame.select(*[F.col(n).alias(f"{prefix}{n}") for n in names], "class_size")

    def matches(prefix: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"{prefix}{n}")) for n in names])

    hot = renamed(sizes.where(F.col("class_size") >= threshold), "__tv_h_").drop("class_size")
    cool = keyed.join(F.broadcast(hot), matches("__tv_h_"), "left_anti")
    small = renamed(sizes.where(F.col("class_size") < k), "__tv_k_")
    return cool.join(small, matches("__tv_k_"), "inner").select(F.col(id_col), F.col("class_size").cast("long"))


def generalization_steps(
    df: DataFrame,
    column: str,
    widths: list[int],
    other_identifiers: dict[str, Column],
    k: int,
) -> list[tuple[int, int, int, bool]]:
    """Try bucket widths in order until every class holds at least ``k`` rows.

    All widths are evaluated in one pass: each row is expanded once per width
    and classes are counted per width (pre-aggregated, so hot classes are
    reduced map-side).  Returns (width, classes, smallest class, chosen) up to
    and including the first width that reaches ``k``.
    """
    dt = df.schema[column].dataType
    per_width = [
        df.select(F.lit(w).cast("long").alias("width"), bucket_value(F.col(column), dt, w).alias("__tv_g"),
                  *[e.alias(n) for n, e in other_identifiers.items()])
        for w in widths
    ]
    expanded = reduce(DataFrame.unionByName, per_width)
    classes = expanded.groupBy("width", "__tv_g", *other_identifiers).agg(F.count(F.lit(1)).alias("size"))
    summary = {
        r["width"]: (r["n"], r["m"])
        for r in classes.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("m")).collect()
    }
    out, done = [], False
    for w in widths:
        n, m = summary.get(w, (0, None))
        reached = m is not None and m >= k
        out.append((w, n, m, reached and not done))
        if reached:
            break
    return out


def sample_rows(df: DataFrame, fraction: float, seed: str, id_col: str = "row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its id and the seed."""
    return df.where(uniform_draw(seed, F.col(id_col)) < F.lit(fraction))
