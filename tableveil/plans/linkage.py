"""Attacks on a release by somebody who knows a few true facts about everybody in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableveil.session import pin


def candidates_by_date(people: DataFrame, released: DataFrame, key: str, same: list[str], date: str, days: int) -> DataFrame:
    """How many released rows could be each person's: ``key``, ``n_candidates`` and ``singled_out``.

    A released row could be a person's if the columns ``same`` are equal and its
    ``date`` lies at most ``days`` days from theirs.  NULL matches nothing, so
    people who lack one of the values are left out.

    Released rows are first counted by day, and added up over the days of each
    group once; the number within a range is the difference of two such sums.  A
    group, however many rows it holds, has no more entries than days.
    """
    known = [F.col(c).isNotNull() for c in (*same, date)]
    people = people.select(key, *same, date)
    released = released.select(*same, date)
    for condition in known:
        people, released = people.where(condition), released.where(condition)
    counted = released.groupBy(*same, F.col(date).alias("day")).agg(F.count("*").alias("n"))
    asked = people.select(*same, date).distinct()
    # The sum up to the last day of the range counts for it, the sum before its first day against it.
    bounds = F.array(
        F.struct(F.date_add(date, days).alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_add(date, -days - 1).alias("day"), F.lit(-1).alias("sign")),
    )
    events = counted.select(*same, "day", "n", F.lit(None).cast("int").alias("sign"), F.lit(None).cast("date").alias(date)).unionByName(
        asked.select(*same, date, F.inline(bounds)).withColumn("n", F.lit(0).cast("long"))
    )
    # Rows of one day are peers: a range includes all released rows of its last day.
    so_far = F.sum("n").over(Window.partitionBy(*same).orderBy("day").rangeBetween(Window.unboundedPreceding, 0))
    totals = events.withColumn("total", so_far).where("sign is not null").groupBy(*same, date).agg(
        F.sum(F.col("total") * F.col("sign")).alias("n_candidates")
    )
    # Stored before it is joined, so that Spark can split the people of a frequent group among tasks.
    return people.join(pin(totals), [*same, date]).select(key, "n_candidates", (F.col("n_candidates") == 1).alias("singled_out"))
