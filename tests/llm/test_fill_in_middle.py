"""Fill-in-the-middle examples against a plain rewrite of the rule in Python."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tableveil.llm import queries
from tableveil.llm.fill_in_middle import fill_in_middle, restore_text
from tests.conftest import data_dir


def expected(key, text, seed="7"):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", text, None, None
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_odd_texts_are_cut_as_described_and_come_back(spark):
    texts = [
        "a\nb\n\nc", "", None, "x<P>y\n", "\n" * 50_000, "costs $1 \\1 {x}\n" * 20_000 + "end", "one",
        "ü\r\n😀\n😀", "a<\n<S\nP>\n>M", "z" * 500_000, "same\ntext", "same\ntext",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "k\nl\nm")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    made = df.select("*", fill_in_middle(F.col("text"), F.col("doc_id"), seed="7").alias("made")).select(
        "*", restore_text(F.col("made.output"), F.col("made.form")).alias("restored")
    )
    for row in made.collect():
        assert (row.made.n, row.made.form, row.made.output) == expected(row.doc_id, row.text)[:3]
        assert row.restored == (row.text or "")


def test_rate_and_other_units(spark):
    df = spark.range(400).select("id", F.lit("one two three four five ").alias("text"))
    words = fill_in_middle(F.col("text"), F.col("id"), seed="s", unit=r"\S++\s*+|\s++", rate=50, spm=0).alias("made")
    rows = df.select(words).select("made.*").collect()
    assert {r.n for r in rows} == {5}
    assert {r.form for r in rows} == {"plain", "psm"}
    assert 130 < sum(r.form == "plain" for r in rows) < 270
    assert not df.where("id < 0").select(words).collect()


def test_all_documents(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}
    found = queries.middle_filled_documents(spark, folder).collect()
    assert len(found) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in found:
        n, form, output, prefix, middle = expected(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (n, form, prefix, middle, digest(output), digest(texts[row.doc_id] or ""))
