"""Near-duplicate documents by the overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; a component is everything that links connect.

1. Documents with equal sets form a class, which goes on as one.
2. Each class keeps the ``SKETCH`` smallest hashes of its set.  Two sets that
   are alike enough share a certain number of them (``shared_values``), so they
   also share one of the rarest values of either.  Only these few values are
   looked up in inverted lists; values that half the corpus has, such as those
   of a common passage, are hardly ever among them.
3. Classes that meet in a list are candidates if the sketch of their union
   suggests that they are alike enough.  Candidates form groups.
4. Similarities within each group are computed from the full sets.  A large
   group is cut into blocks.  All are compared with the first block, which
   already connects most near copies; after that, only classes that are still
   apart are compared, each pair of blocks in a task of its own.

The chance that a pair exactly at the threshold is missed is about one in ten
million; nothing is capped.

Documents without words (also null texts) have an empty set and are linked
with nothing.  Rows that share a doc_id are judged each by its own text.
"""

from __future__ import annotations

from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.llm.fingerprints import with_shingles
from tableveil.llm.lookup import likely_rows
from tableveil.operators.components import connected_components
from tableveil.session import pin

SKETCH = 32
# Chance of missing a pair exactly at the threshold.
MISSED = 1e-7
# Members of a longer list are candidates whatever their sketches say, so that no list is compared in one task.
LONG_LIST = 500
# Members of short lists that are compared in one task.
_TOGETHER = 20_000
# Bounds on a block of candidates: documents, and shingles in total.
BLOCK_ROWS = 1500
BLOCK_SHINGLES = 1_500_000
_COLUMNS = 4096


def linked(sizes: np.ndarray, owners: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of sets that connect all sets as similar as ``percent``; a tree for each component.

    ``owners`` and ``values`` list all elements of all sets.
    """
    count = len(sizes)
    # A set can only be linked if enough of its elements occur elsewhere.
    while True:
        _, column, times = np.unique(values, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        enough = 100 * np.bincount(owners[shared], minlength=count) >= percent * sizes
        keep = shared & enough[owners]
        if keep.all():
            break
        owners, values = owners[keep], values[keep]
    if not len(owners):
        return []
    rows, row = np.unique(owners, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(column[-1]) + 1, _COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
        part = np.zeros((len(rows), _COLUMNS), np.float32)
        part[row[here], column[here] - first] = 1
        both += part @ part.T
    either = sizes[rows][:, None] + sizes[rows][None, :] - both
    near = 100 * both.astype(np.float64) >= percent * either.astype(np.float64)
    links, left = [], np.ones(len(rows), bool)
    for root in range(len(rows)):
        if left[root]:
            left[root] = False
            reached = [root]
            while reached:
                at = reached.pop()
                found = np.flatnonzero(near[at] & left)
                left[found] = False
                reached += found.tolist()
                links += [(int(rows[at]), int(rows[f])) for f in found]
    return links


def shared_values(percent: int) -> int:
    """How many values of a union's sketch two sets as similar as ``percent`` have in common, but for ``MISSED``."""
    chance, fewer = percent / 100, 0.0
    for shared in range(SKETCH):
        fewer += comb(SKETCH, shared) * chance**shared * (1 - chance) ** (SKETCH - shared)
        if fewer > MISSED:
            return shared
    return SKETCH


def resembling(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all sketches whose unions suggest enough similarity; a tree for each component.

    Each row of ``sketches`` holds a sketch in ascending order, of which the first ``sizes`` values count.
    """
    least = shared_values(percent)
    links, left = [], np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            own, others = sketches[at, : sizes[at]], sketches[left]
            place = np.searchsorted(own, others)
            shared = (own[np.minimum(place, len(own) - 1)] == others) & (np.arange(SKETCH) < sizes[left, None])
            # A shared value's rank in the union: those up to it in both, less those counted twice.
            rank = place + np.arange(SKETCH) + 2 - np.cumsum(shared, axis=1)
            both = (shared & (rank <= SKETCH)).sum(axis=1)
            either = sizes[at] + sizes[left] - shared.sum(axis=1)
            # A union smaller than a sketch is known in full.
            near = np.where(either < SKETCH, 100 * both >= percent * either, both >= least)
            links += [(int(at), int(f)) for f in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _candidate_groups(sketches: DataFrame, percent: int) -> DataFrame:
    """Groups of classes that may be alike, directly or through others: ``rep`` and ``grouped``."""
    required = F.when(F.size("sketch") < SKETCH, F.ceil(F.size("sketch") * percent / 100)).otherwise(F.lit(shared_values(percent)))
    listed = sketches.select(
        "rep", F.size("sketch").alias("kept"), (F.size("sketch") - required + 1).alias("rarest"), F.explode("sketch").alias("value")
    )
    shared = listed.groupBy("value").agg(F.count("*").alias("lists")).where("lists > 1")
    # Values that no other class has come first among the rarest and lead nowhere.
    known = (
        listed.join(shared, "value")
        .groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("lists", "value"))).alias("values"), F.first("kept").alias("kept"), F.first("rarest").alias("rarest"))
        .withColumn("room", F.col("rarest") - (F.col("kept") - F.size("values")))
        .where("room > 0")
        .select("rep", F.explode(F.slice("values", 1, F.col("room").cast("int"))["value"]).alias("value"))
    )
    known = pin(known)
    members = known.groupBy("value").agg(
        F.min("rep").alias("hub"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("rep")).alias("mark")
    )
    # Lists with the same members are looked at once.
    lists = pin(members.where("members > 1").groupBy("hub", "members", "mark").agg(F.min("value").alias("value")))
    met = known.join(lists.select("value", "hub", "members"), "value")
    long = F.col("members") > LONG_LIST
    rows = lists.where(~long).agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    short = met.where(~long).join(sketches.select("rep", "sketch"), "rep")
    task = F.pmod(F.xxhash64("value"), F.lit(rows // _TOGETHER + 1))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values, reps, lists = group["value"].to_numpy(), group["rep"].to_numpy(), group["sketch"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        filled = np.full((len(sizes), SKETCH), np.iinfo(np.int64).max)
        filled[np.arange(SKETCH) < sizes[:, None]] = lists.flatten().to_numpy()
        pairs = []
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]):
            pairs += [(a + i, a + j) for i, j in resembling(filled[a:b], sizes[a:b], percent)]
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": reps[found[:, 0]], "b": reps[found[:, 1]]})

    alike = short.select(task.alias("task"), "value", "rep", "sketch").groupBy("task").applyInArrow(compare, "a long, b long")
    grouped = connected_components(alike.union(met.where(long).select("rep", "hub")), "a", "b")
    return grouped.select(F.col("node").alias("rep"), F.col("component").alias("grouped"))


def _blocks(rows: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _compared(documents: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) in groups whose members lie in block ``own`` and meet the first ``meets`` blocks."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("meets") - 1),
        lambda b: F.struct(F.least("own", b).alias("first"), F.greatest("own", b).alias("second")),
    )
    placed = pin(placed)
    texts = likely_rows(documents, "doc_id", placed, "rep").join(placed, F.col("doc_id") == F.col("rep"))
    sets = with_shingles(texts, F.col("text"))
    dealt = sets.select("grouped", "rep", "shingles", F.explode(pairs).alias("pair")).select("*", "pair.*").drop("pair")

    def verify(group: pa.Table) -> pa.Table:
        lists = group["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owners = np.repeat(np.arange(len(sizes)), sizes)
        reps = group["rep"].to_numpy()
        pairs = np.array(linked(sizes, owners, lists.flatten().to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": reps[pairs[:, 0]], "b": reps[pairs[:, 1]]})

    return dealt.groupBy("grouped", "first", "second").applyInArrow(verify, "a long, b long")


def _links(documents: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Verified links that connect all classes of a candidate group that are alike, directly or through others."""
    totals = groups.groupBy("grouped").agg(_blocks(F.count("*"), F.sum("n")).alias("blocks"))
    placed = groups.join(totals, "grouped").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    links = pin(_compared(documents, placed.withColumn("meets", F.when(F.col("own") == 0, F.col("blocks")).otherwise(1)), percent))

    later = pin(placed.where("own > 0").select("grouped", "rep", "n"))
    if later.isEmpty():
        return links
    # Members of a group's largest part need no comparison with each other.
    parts = connected_components(links, "a", "b")
    later = later.join(parts, later["rep"] == parts["node"], "left").select(
        "grouped", "rep", "n", F.coalesce("component", "rep").alias("part")
    )
    largest = (
        later.groupBy("grouped", "part").agg(F.count("*").alias("rows"))
        .groupBy("grouped").agg(F.max(F.struct("rows", "part"))["part"].alias("largest"))
    )
    later = pin(later.join(largest, "grouped").withColumn("apart", F.col("part") != F.col("largest")))
    count = lambda of: _blocks(F.count_if(of), F.sum(F.when(of, F.col("n")).otherwise(0)))
    sizes = later.groupBy("grouped").agg(count(F.col("apart")).alias("others"), count(~F.col("apart")).alias("inside"))
    place = lambda blocks: F.pmod(F.xxhash64("rep"), F.col(blocks)).cast("int")
    again = later.join(sizes.where("others > 0"), "grouped").select(
        "grouped",
        "rep",
        F.when(F.col("apart"), place("others")).otherwise(F.col("others") + place("inside")).alias("own"),
        F.when(F.col("apart"), F.col("others") + F.col("inside")).otherwise(F.col("others")).alias("meets"),
    )
    return links.union(_compared(documents, again, percent))


def near_duplicate_components(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``percent`` is the least similarity of a link.  A component is named after
    its smallest doc_id, and the document of that id is the one to keep.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = with_shingles(texts, F.col("text")).select(
        "doc_id",
        F.size("shingles").cast("long").alias("n"),
        F.slice("shingles", 1, SKETCH).alias("sketch"),
        # Two independent hashes of the whole set stand for it.
        F.xxhash64("shingles").alias("set1"),
        F.xxhash64(F.lit(1), F.reverse("shingles")).alias("set2"),
    )
    sketched = pin(sketched)
    same = ["n", "set1", "set2"]
    classes = pin(
        sketched.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"))
    )
    groups = _candidate_groups(classes, percent).join(classes.select("rep", "n"), "rep")
    components = connected_components(_links(texts, pin(groups), percent), "a", "b")
    named = classes.join(components, classes["rep"] == components["node"], "left").select(
        *same, F.coalesce("component", "rep").alias("component_id")
    )
    return (
        sketched.drop("sketch")
        .join(named, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
