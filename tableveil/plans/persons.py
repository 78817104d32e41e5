"""One pseudonym for each person, however many records they have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.operators.components import connected_components
from tableveil.operators.pseudonymize import COUNT, ID, VALUE, build_dictionary
from tableveil.session import pin


def _comparable(text: Column) -> Column:
    """The text without outer spaces and letter case; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(text)), F.lit(""))


def person_keys(records: DataFrame, key: str, same_person: list[str]) -> DataFrame:
    """``key``, ``person_key`` and ``n_records`` of every record.

    Records are of one person if they have the same value in one of the columns
    ``same_person`` or are joined through other records that do.  Persons are
    numbered from 1 on in the order of their smallest key; ``key`` must be a
    number that no two records share.

    Each record is linked to the smallest key that has its value, so a value
    that very many records share gives one link for each of them, not one for
    each pair.
    """
    values = [records.select(F.col(key).alias("node"), F.lit(c).alias("kind"), _comparable(F.col(c)).alias("value")) for c in same_person]
    marked = reduce(DataFrame.unionByName, values).where("value is not null")
    # Stored before it is joined, so that Spark can split the records of a frequent value among tasks.
    shared = pin(marked.groupBy("kind", "value").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"))
    links = marked.join(shared, ["kind", "value"]).select("node", "first")
    found = connected_components(links, "node", "first").withColumnRenamed("node", key)
    persons = records.select(key).join(found, key, "left").select(key, F.coalesce("component", key).alias("first_key"))
    persons = pin(persons)
    numbers = build_dictionary(persons, "first_key").values
    return persons.join(numbers, persons["first_key"] == numbers[VALUE]).select(
        key, F.col(ID).alias("person_key"), F.col(COUNT).alias("n_records")
    )
