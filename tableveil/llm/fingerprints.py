"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a sorted array of at most ``SIZE`` distinct 64-bit hashes, the
smallest ones of all five-word shingles of the text (the whole text is one
shingle if it has fewer words).  Words are parted by ASCII white space and
compared with A-Z in lower case.  From fingerprints alone one can

* merge those of a document's parts into the document's (``merged``,
  ``merge_parts``),
* estimate how alike two documents are (``resemblance``), how much of one
  lies in the other (``containment``) and how many distinct shingles a
  document has (``distinct_shingles``).

Up to ``SIZE`` distinct shingles the answers are exact; above, the standard
error of a likeness is at most 0.045.

Null and empty texts have an empty fingerprint.  It is like nothing else, but
like itself: two empty ones have resemblance 1.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
_SPACES = " \t\n\x0b\f\r"


def with_shingles(rows: DataFrame, text: Column, name: str = "shingles") -> DataFrame:
    """Add the sorted, distinct hashes of all shingles of ``text`` as column ``name``."""
    hashes = f"{name}_words"
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    trimmed = F.btrim(lowered, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    # Past the end there is no word, and a hash leaves missing values out: a short text gives one shingle.
    shingles = F.transform(
        F.col(hashes), lambda h, i: F.xxhash64(h, *(F.get(F.col(hashes), i + j) for j in range(1, SHINGLE)))
    )
    whole = F.slice(shingles, 1, F.greatest(F.size(hashes) - SHINGLE + 1, F.lit(1)))
    return (
        rows.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(name, F.sort_array(F.array_distinct(whole)))
        .drop(hashes)
    )


def with_fingerprint(rows: DataFrame, text: Column, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as column ``name``."""
    return with_shingles(rows, text, name).withColumn(name, F.slice(name, 1, SIZE))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as text, sixteen hexadecimal digits for each hash; equal fingerprints have equal texts."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_parts(parts: DataFrame, by: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint for each value of ``by``, whose parts have one each.

    Each task passes on at most ``SIZE`` hashes for a value, however many
    parts it has.  A value whose parts are all empty gets an empty fingerprint.
    """
    smallest = Window.partitionBy(by).orderBy("hash")
    hashes = parts.select(by, F.explode_outer(fingerprint).alias("hash")).distinct()
    # A row without a hash only keeps its value in the result; it sorts first and takes one place.
    kept = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= SIZE + 1)
    return kept.groupBy(by).agg(F.slice(F.sort_array(F.collect_list("hash")), 1, SIZE).alias(fingerprint))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that both have (Jaccard similarity), from 0 to 1."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles of a text; exact below ``SIZE``."""
    # Hashes are spread evenly from -2^63 to 2^63.
    reached = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / reached)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, from 0 to 1."""
    together = distinct_shingles(merged(a, b))
    shared = resemblance(a, b) * together
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))
