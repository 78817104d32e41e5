"""Removal of passages that occur more than once in a corpus.

A byte is removed if it lies in any string of ``LENGTH`` bytes that also starts
somewhere else, in another document or in the same one.  On request, so is
every run of a given number of words, however short they are and whatever
white space separates them.

Equal strings are brought together by anchors.  The anchor of a string is the
substring of ``GRAM`` bytes in it with the smallest hash, so equal strings have
equal anchors wherever they are.  All strings of a document with the same
anchor lie in one fragment of a few hundred bytes.

* An anchor that occurs once in the corpus belongs to nothing repeated.
* Equal fragments are counted, not compared: all their strings are repeated.
* Different fragments with the same anchor are compared through a suffix array
  (``suffix_array``), in which equal strings are neighbours.  Many anchors
  share a task, and an anchor with very many different fragments is cut into
  blocks, with a task for each pair of blocks.

Runs of words are found in the same way, with hashes of words in place of
bytes.  Their fragments are compared word by word.

Null texts are empty; texts shorter than any such passage keep everything.  A removed
stretch may begin or end inside a character; such incomplete characters are
dropped from the cleaned text, not from the cleaned bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.llm.lookup import likely_rows, split_likely
from tableveil.llm.suffix_array import repeated_starts
from tableveil.session import pin

LENGTH = 400
GRAM = 100
# Bytes of a text looked at together, and fragments that share a suffix array.
_PART = 1 << 19
_BLOCK = 2000
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)
# Set in the anchors of runs of words, clear in those of strings of bytes.
_OF_WORDS = 1
_WORD = re.compile(rb"[^ \t-\r]+")


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    size = _PART + LENGTH + 1
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    return made[0], made[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _grams(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` codes, from the running sums of codes times powers."""
    return _mixed((sums[size:] - sums[:-size]) * _powers()[1][: len(sums) - size])


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest gram in each window of ``width`` grams, the first of them if there are several."""
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    rows[: len(ranked)] = ranked
    rows = rows.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    windows = len(grams) - width + 1
    return (np.minimum(to_end[:windows], from_start[width - 1 : width - 1 + windows]) & _PLACE).astype(np.int64)


def _joined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    if not found:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return tuple(np.concatenate(c) for c in zip(*found))


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LENGTH`` bytes: anchor hash, fragment hash, and the fragment's start and end."""
    found = []
    powers, inverse = _powers()
    for offset in range(0, len(data) - LENGTH + 1, _PART):
        codes = np.frombuffer(data, np.uint8, min(_PART + LENGTH - 1, len(data) - offset), offset).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64)])
        grams = _grams(sums, GRAM)
        place = _smallest(grams, LENGTH - GRAM + 1)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        ends = np.concatenate([starts[1:], [len(place)]]) + LENGTH - 1
        fragments = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        found.append((grams[place[starts]] & ~np.uint64(_OF_WORDS), fragments, starts + offset, ends + offset))
    return _joined(found)


def word_anchors(data: bytes, words: int) -> tuple[np.ndarray, ...]:
    """The same for all runs of ``words`` words; starts and ends are in bytes too."""
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
    begins, closes = np.flatnonzero(space[:-2] & ~space[1:-1]), np.flatnonzero(~space[1:-1] & space[2:]) + 1
    found = []
    powers, gram = _powers()[0], max(1, words // 4)
    for offset in range(0, len(begins) - words + 1, _PART // 8):
        first, last = (c[offset : offset + _PART // 8 + words - 1] for c in (begins, closes))
        own = np.where(space[first[0] + 1 : last[-1] + 1], 0, codes[first[0] : last[-1]].astype(np.uint64) + np.uint64(1))
        at = first - first[0]
        within = np.arange(len(own)) - np.repeat(at, np.diff(at, append=len(own)))
        hashes = _mixed(np.add.reduceat(own * powers[within % _PART], at))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)])
        grams = _grams(sums, gram)
        place = _smallest(grams, words - gram + 1)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        ends = last[np.concatenate([starts[1:], [len(place)]]) + words - 2]
        # White space counts here: equal fragments must have equal stretches of bytes.
        digests = b"".join(blake2b(data[a:b], digest_size=8).digest() for a, b in zip(first[starts].tolist(), ends.tolist()))
        found.append((grams[place[starts]] | np.uint64(_OF_WORDS), np.frombuffer(digests, "<u8"), first[starts], ends))
    return _joined(found)


def _occurrences(texts: DataFrame, words: int | None) -> DataFrame:
    """All anchors of all texts (doc_id, body, text)."""
    names = ["doc_id", "body", "anchor", "fragment", "start", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for doc, body, text in zip(batch["doc_id"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
                data = text.as_py().encode("utf-8")
                every = [anchors(data), word_anchors(data, words)] if words else [anchors(data)]
                hashes, fragments, starts, ends = _joined(every)
                count = len(starts)
                ids = pa.array([doc], pa.int64()).take(pa.array(np.zeros(count, np.int64)))
                parts.append([ids, np.full(count, body), hashes.view(np.int64), fragments.view(np.int64), starts, ends])
                held += count
                if held > 100_000:
                    yield table(parts)
                    parts, held = [], 0
            if parts:
                yield table(parts)

    def table(parts: list) -> pa.RecordBatch:
        ids, *others = zip(*parts)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *(pa.array(np.concatenate(c)) for c in others)], names)

    return texts.mapInArrow(find, ", ".join(f"{n} long" for n in names))


def _stretches(starts: np.ndarray) -> list[tuple[int, int]]:
    """The first and last of each run of successive numbers."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.concatenate([[0], cuts + 1])].tolist(), starts[np.concatenate([cuts, [-1]])].tolist()))


def repeated_bytes(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each text, the stretches of strings of ``LENGTH`` bytes that also start elsewhere in the texts."""
    return [[(a, b + LENGTH) for a, b in _stretches(starts)] for starts in repeated_starts(texts, LENGTH)]


def repeated_words(texts: list[bytes], words: int) -> list[list[tuple[int, int]]]:
    """For each text, the stretches of bytes in runs of ``words`` words that also start elsewhere in the texts."""
    numbers: dict[bytes, int] = {}
    times: Counter[bytes] = Counter()
    split = []
    for text in texts:
        places = [m.span() for m in _WORD.finditer(text)]
        codes = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in places], np.uint32).tobytes()
        runs = [codes[4 * i : 4 * (i + words)] for i in range(len(places) - words + 1)]
        times.update(runs)
        split.append((places, runs))
    return [
        [(places[a][0], places[b + words - 1][1]) for a, b in _stretches(np.flatnonzero([times[run] > 1 for run in runs]))]
        for places, runs in split
    ]


def _compare(fragments: DataFrame, words: int | None) -> DataFrame:
    """Repeated stretches in different fragments with the same anchor (anchor, fragment, bytes, kinds).

    ``first`` and ``last`` are where a stretch starts and ends within the fragment.
    """
    count = fragments.count()
    shared = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-count // _BLOCK))))
    blocks = F.ceil(F.col("kinds") / _BLOCK).cast("int")
    own = F.pmod("fragment", blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(F.least(own, b).alias("low"), F.greatest(own, b).alias("high")))
    dealt = fragments.select(
        "anchor", "fragment", "bytes",
        F.when(blocks == 1, shared).otherwise(F.col("anchor")).alias("task"),
        F.explode(others).alias("pair"),
        (blocks > 1).alias("frequent"),
    )

    def search(group: pa.Table) -> pa.Table:
        rows = []
        every = list(zip(*(group[c].to_pylist() for c in ("anchor", "fragment", "bytes"))))
        for kind, search_in in ((0, repeated_bytes), (_OF_WORDS, lambda texts: repeated_words(texts, words))):
            if some := [row for row in every if row[0] & _OF_WORDS == kind]:
                for (anchor, fragment, _), stretches in zip(some, search_in([row[2] for row in some])):
                    rows += [(anchor, fragment, a, b) for a, b in stretches]
        names = ["anchor", "fragment", "first", "last"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4, names)

    return dealt.groupBy("frequent", "task", "pair").applyInArrow(search, "anchor long, fragment long, first long, last long")


def repeated_spans(texts: DataFrame, words: int | None = None) -> DataFrame:
    """Repeated stretches of each text: doc_id, body and ``spans``, an array of (start, end) in bytes."""
    found = pin(_occurrences(texts, words))
    # Stored before it is joined, so that Spark can split the rows of a frequent anchor among tasks.
    again = pin(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    repeated = pin(found.join(again, "anchor"))
    kinds = pin(
        repeated.groupBy("anchor", "fragment").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "body", "start", "end")).alias("example")
        )
    )
    different = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    needed = pin(kinds.join(different, "anchor").select("anchor", "fragment", "kinds", "example.*"))
    # One copy of each fragment is cut out of its text.
    cut = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    sources = likely_rows(texts, "body", needed, "body")
    fragments = pin(
        needed.join(sources, needed["doc_id"].eqNullSafe(sources["doc_id"]) & (needed["body"] == sources["body"]))
        .select("anchor", "fragment", "kinds", cut.alias("bytes"))
        .dropDuplicates(["anchor", "fragment"])
    )
    whole = kinds.where("n > 1").select(
        "anchor", "fragment", F.lit(0).cast("long").alias("first"), (F.col("example.end") - F.col("example.start")).alias("last")
    )
    marks = whole.union(_compare(fragments, words))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("end"))
    return repeated.join(marks, ["anchor", "fragment"]).groupBy("doc_id", "body").agg(F.collect_list(span).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """A struct of the ``kept`` bytes, their ``text``, and the number of removed bytes and stretches."""
    kind = pa.struct([("kept", pa.binary()), ("text", pa.string()), ("removed", pa.int64()), ("stretches", pa.int64())])

    @F.arrow_udf("kept binary, text string, removed long, stretches long")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, marked in zip(texts, lists):
            data, parts, at, stretches, removed = text.as_py().encode("utf-8"), [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in marked.as_py() or ()):
                if span[0] > end:
                    stretches += 1
                    parts.append(data[at : span[0]])
                    removed += span[1] - span[0]
                elif span[1] > end:
                    removed += span[1] - end
                end = at = max(end, span[1])
            parts.append(data[at:])
            kept = b"".join(parts)
            rows.append((kept, kept.decode("utf-8", "ignore"), removed, stretches))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)] if rows else [pa.array([], f.type) for f in kind], fields=list(kind))

    return cut(text, spans)


def remove_repeated(documents: DataFrame, words: int | None = None) -> DataFrame:
    """Add ``cleaned`` to documents (doc_id, text and others).

    With ``words``, repeated runs of so many words are removed as well, even if
    they have fewer than ``LENGTH`` bytes.

    It is a struct of the ``kept`` bytes, the ``text`` they make, and how many
    bytes and ``stretches`` were ``removed``.
    """
    text = F.coalesce("text", F.lit(""))
    whole = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    whole = whole.withColumn("body", F.xxhash64("text"))
    spans = pin(
        repeated_spans(whole.select("doc_id", "body", "text"), words).withColumnsRenamed({"doc_id": "of_id", "body": "of_body"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("body") == F.col("of_body"))
    # Only documents that have spans move to them; all others stay where they are.
    affected, others = split_likely(whole, "body", spans, "of_body")
    marked = affected.join(spans, same, "left").select(*whole.columns, "spans")
    every = marked.unionByName(others.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))
    return every.withColumn("cleaned", _without(F.col("text"), F.col("spans"))).select("row.*", "cleaned")
