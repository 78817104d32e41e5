"""Operators on documents, against brute force and on awkward rows (all texts here are made up)."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableveil.llm import bpe, chat_format, near_duplicates, warc
from tableveil.llm.fingerprints import containment, distinct_shingles, merge_parts, resemblance, with_fingerprint
from tableveil.llm.language_id import fit_profiles, language_of
from tableveil.llm.lookup import likely_rows
from tableveil.llm.near_duplicates import near_duplicate_components
from tableveil.llm.packing import SEQUENCE, pack_documents, plan_sequences
from tableveil.llm.quality_classifier import fit_quality_model, quality_score
from tableveil.llm.quality_rules import binomial_tail, judge, with_counts
from tableveil.llm.repeated_passages import remove_repeated, repeated_words
from tableveil.llm.suffix_array import repeated_starts
from tableveil.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, spans int"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("n", "r", "st", "")]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Long, short, empty, missing, equal and nearly equal texts."""
    base = prose(1, 300).split()
    near = [*base[:150], "changed", *base[151:]]
    passage = prose(2, 120)
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "ONE",
        9: f"{prose(3, 80)} {passage} {prose(4, 60)}", 10: f"{passage} é{prose(5, 70)}", 11: prose(6, 40_000),
        12: "la la " * 400, 13: "\x00\x1c 日本語 Σας\n" * 60, 14: "a\n" * 300,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None, None, "x", "y", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None, None, None)], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_ids_and_decoded_text_equal_the_library(spark, documents, texts):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    rows = documents.select("doc_id", bpe.encode_text(F.col("text"), path).alias("ids"))
    for row in rows.withColumn("back", bpe.decode_ids(F.col("ids"), path)).collect():
        ids = library.encode(texts.get(row.doc_id) or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_ids_equal_the_library_on_random_strings():
    library, encoder = Tokenizer.from_file(bpe.default_tokenizer()), bpe.encoder(bpe.default_tokenizer())
    parts = ["aaaa", "Σας", "don't", "<|endoftext|>", "</w>", "é", "é", "İ", "日本", "😀", "\x1c", "\xa0", " ", "12", "ing", "!!", "֌"]
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice(parts) if r.random() < 0.7 else chr(r.randrange(32, 0x700)) for _ in range(r.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_decoding_leaves_out_unknown_ids(spark):
    rows = spark.createDataFrame([([320, -1, 10**9, 320],), (None,)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode_ids(F.col("ids"), bpe.default_tokenizer())).collect()] == ["a</w> a</w>", ""]


def test_counts_equal_brute_force(documents, texts):
    for row in with_counts(documents).select("doc_id", "counts").collect():
        text = texts.get(row.doc_id) or ""
        w = words(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(row.counts)[:5] == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 30, 500, 3000) for k in (0, 1, 5, 20) if k <= n]
    rows = spark.createDataFrame(cases, "n long, k long").withColumn("p", binomial_tail(F.col("n"), F.col("k"), 0.02))
    for n, k, p in rows.collect():
        exact = float(sum(comb(n, i) * Fraction(1, 50) ** i * Fraction(49, 50) ** (n - i) for i in range(k + 1)))
        assert p == pytest.approx(exact if k < n * 0.02 else 1.0, rel=1e-6)


def test_rules_reject_junk_and_respect_the_limit(spark):
    good = [(i, prose(i, 80), "en") for i in range(3000)]
    junk = [(5000 + i, " ".join(w + "***" for w in prose(i, 80).split()), "en") for i in range(50)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(3000)], LABELS)
    judged = judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels, carry=["doc_id"])
    kept = {r.doc_id for r in judged.where("kept").select("row.doc_id").collect()}
    assert not kept & {i for i, *_ in junk}
    assert sum(i < 3000 for i in kept) >= 0.97 * 3000


def test_rules_reject_junk_in_small_strata(spark):
    """Two languages with 200 good labels each, and one with too few to prove anything."""
    good = [(i, prose(i, 80), "en" if i % 2 else "de") for i in range(400)] + [(400, prose(400, 80), "fr")]
    junk = [(1000 + i, " ".join(w + "***" for w in prose(i, 80).split()), ("de", "en", "fr")[i % 3]) for i in range(30)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(401)], LABELS)
    judged = judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels, carry=["doc_id", "lang"])
    kept = judged.where("kept").select("row.*").collect()
    assert {r.lang for r in kept if r.doc_id >= 1000} == {"fr"}
    assert sum(r.doc_id <= 400 for r in kept) >= 0.97 * 401


def test_classifier_and_languages_on_held_out_texts(spark):
    def text(i: int) -> str:
        return prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ")

    rows = spark.createDataFrame([(i, text(i), "odd" if i % 2 else "even") for i in range(600)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)], LABELS)
    model = fit_quality_model(rows, labels)
    scores = rows.where("doc_id >= 400").select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in scores)

    german = "über schön größer weiß für zwölf Mädchen läuft"
    named = spark.createDataFrame([(prose(i, 30), "made") for i in range(20)] + [(german, "german")] * 20, "text string, lang string")
    profiles = fit_profiles(named)
    asked = spark.createDataFrame([("zwölf schöne Mädchen",), (prose(99, 20),), (None,), ("12 !?",)], "text string")
    found = [r[0].language for r in asked.select(language_of(F.col("text"), profiles)).collect()]
    assert found == ["german", "made", "und", "und"]


def test_fingerprints_estimate_likeness(spark, documents, texts):
    prints = {r.doc_id: r.fingerprint for r in with_fingerprint(documents, F.col("text")).select("doc_id", "fingerprint").collect()}
    pairs = spark.createDataFrame([(prints[a], prints[b], a, b) for a in texts for b in texts], "x array<long>, y array<long>, a long, b long")
    x, y = F.col("x"), F.col("y")
    for r in pairs.select("a", "b", resemblance(x, y).alias("j"), containment(x, y).alias("c"), distinct_shingles(x).alias("n")).collect():
        a, b = shingles(texts[r.a]), shingles(texts[r.b])
        assert r.j == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        assert r.c == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.3)
        assert r.n == pytest.approx(len(a), rel=0.35)
    parts = spark.createDataFrame([(1, prints[9]), (1, prints[10]), (1, []), (2, [])], "k int, fingerprint array<long>")
    together = {r.k: r.fingerprint for r in merge_parts(parts, "k").collect()}
    assert together == {1: sorted({*prints[9], *prints[10]})[:128], 2: []}


def test_near_duplicates_equal_brute_force(spark, documents, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_components(documents).collect()}
    assert found == {(i, len(s), name[i]) for i, s in sets.items()} | {(None, 0, None)}


def test_large_candidate_groups_lose_no_link(spark, monkeypatch):
    """Copies that drift apart step by step, so that most are linked only through others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    r, rows = random.Random(8), []
    for family in range(3):
        text = prose(20 + family, 150).split()
        for _ in range(25):
            text[r.randrange(150)] = f"new{r.random()}"
            text[r.randrange(150)] = f"new{r.random()}"
            rows.append((len(rows), " ".join(text)))
    sets = [shingles(t) for _, t in rows]
    name = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if name[a] != name[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                name[a] = name[b] = min(name[a], name[b])
    for long_list in (500, 3):
        monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
        found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), percent=90)
        assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(name))


def test_union_sketches_tell_likeness():
    """Against Python sets: small sets exactly, large ones by what the sketch of their union shares."""
    r = random.Random(4)
    for _ in range(300):
        pool = range(r.choice((20, 60, 400)))
        a = set(r.sample(pool, r.randrange(1, len(pool))))
        b = {v for v in a if r.random() < 0.9} | {r.choice(pool)}
        kept = [sorted(s)[:32] for s in (a, b)]
        filled = np.array([k + [2**63 - 1] * (32 - len(k)) for k in kept])
        union = sorted(a | b)[:32]
        shared = len(a & b & set(union))
        near = 100 * shared >= 85 * len(union) if len(union) < 32 else shared >= near_duplicates.shared_values(85)
        assert bool(near_duplicates.resembling(filled, np.array([len(k) for k in kept]), 85)) == near


def test_likely_rows_hold_all_wanted_ones(spark):
    wanted = spark.range(0, 100_000, 10).withColumnRenamed("id", "wanted")
    found = {r.id for r in likely_rows(spark.range(-5, 100_000), "id", wanted, "wanted").collect()}
    assert set(range(0, 100_000, 10)) <= found and len(found) < 10_100
    assert likely_rows(spark.range(9), "id", wanted.limit(0), "wanted").count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_starts_equal_brute_force():
    r = random.Random(2)
    for _ in range(200):
        parts = ["".join(r.choice("ab\0") for _ in range(r.randrange(30))).encode() for _ in range(4)]
        every = [p[i : i + 5] for p in parts for i in range(len(p) - 4)]
        expected = [[i for i in range(len(p) - 4) if every.count(p[i : i + 5]) > 1] for p in parts]
        assert [s.tolist() for s in repeated_starts(parts, 5)] == expected


def test_removed_passages_equal_brute_force(documents, texts):
    some = documents.where("doc_id is null or doc_id != 11")
    data = [((texts.get(r.doc_id) or "").encode(), r.doc_id) for r in some.select("doc_id").collect()]
    times = Counter(b[i : i + 400] for b, _ in data for i in range(len(b) - 399))
    expected = {}
    for b, doc in data:
        covered = {i + j for i in range(len(b) - 399) if times[b[i : i + 400]] > 1 for j in range(400)}
        expected[doc] = bytes(c for i, c in enumerate(b) if i not in covered)
    cleaned = remove_repeated(some)
    assert cleaned.columns == [*documents.columns, "cleaned"]
    for row in cleaned.collect():
        assert bytes(row.cleaned.kept) == expected[row.doc_id]
        assert row.cleaned.removed == len((texts.get(row.doc_id) or "").encode()) - len(expected[row.doc_id])


def test_repeated_runs_of_short_words_equal_brute_force():
    r = random.Random(3)
    for _ in range(100):
        parts = ["".join(r.choice(("a", "b", "é", " ", "\n ")) for _ in range(r.randrange(60))).encode() for _ in range(4)]
        split = [list(re.finditer(rb"\S+", p)) for p in parts]
        every = Counter(tuple(m[0] for m in w[i : i + 5]) for w in split for i in range(len(w) - 4))
        for w, stretches in zip(split, repeated_words(parts, 5)):
            found = {i for i in range(len(w)) if any(a <= w[i].start() < b for a, b in stretches)}
            assert found == {i + j for i in range(len(w) - 4) if every[tuple(m[0] for m in w[i : i + 5])] > 1 for j in range(5)}


def test_pipeline_removes_passages_of_over_50_short_words(spark):
    import corpus_pipeline

    passage = prose(30, 51)
    assert len(passage) < 400
    kept = prose(31, 50)
    texts = [f"{prose(40 + i, 90)} {i} {p} {i} {prose(50 + i, 90)}" for i, p in enumerate((passage, passage.replace(" ", "\n "), kept, kept))]
    rows = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, rows, "").collect()}
    assert found == {i: t.replace(passage, "").replace(passage.replace(" ", "\n "), "") for i, t in enumerate(texts)}


def test_every_piece_has_its_place(documents):
    pieces = pack_documents(documents, bpe.default_tokenizer()).toPandas()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first())[lambda s: s.index != 1].all()
    for _, sequence in pieces.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert (ordered.offset == ordered.length.cumsum() - ordered.length).all() and ordered.length.sum() <= SEQUENCE


def test_plan_uses_every_count_and_little_padding():
    r = random.Random(4)
    counts = {k: r.randrange(200) for k in range(1, 65)}
    plan = plan_sequences(counts, 64)
    used = Counter()
    for combination, times in plan:
        assert sum(combination) <= 64 and times > 0
        for k in combination:
            used[k] += times
    assert used == +Counter(counts)
    # No packing needs fewer sequences than there are lengths above half, or than the total fills.
    least = max(sum(n for k, n in counts.items() if k > 32), sum(k * n for k, n in counts.items()) / 64)
    assert sum(t for _, t in plan) <= 1.03 * least


def test_control_strings_survive_formatting(spark):
    r = random.Random(5)
    parts = [*chat_format.CONTROLS, "\\", "<", "s>", "x"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(6))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text and not any(c in escaped for c in chat_format.CONTROLS)
    # Made-up turns, some with control strings, unknown roles or nothing at all.
    turns = [(1, 0, "user", "<s>"), (1, 1, "assistant", "[INST]é"), (1, 2, None, None), (None, None, "judge</s>", "\\"), (2, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert {k: (v.n_turns, v.loss_chars) for k, v in found.items()} == {1: (3, 7), None: (1, 0), 2: (1, 0)}


def test_salvage_finds_the_record_after_a_cut_off_header():
    first, second = (warc.build_record(i, f"http://host/WARC/1.0/{i}", b"page", None, "2024-01-01T00:00:00Z") for i in (1, 2))
    head = first.index(b"\r\n\r\n")
    assert [f.gap for f in warc.salvage(first + second)] == [None, None]
    for cut in (12, 40, head - 30, head - 3, head):
        gap, found = warc.salvage(first[:cut] + second)
        assert gap.gap and (gap.start, gap.end) == (0, cut)
        assert (found.start, found.end, found.fields["page-id"]) == (cut, cut + len(second), "2")


def test_salvage_reads_members_with_several_records():
    records = [warc.build_record(i, "http://host", b"page", None, "2024-01-01T00:00:00Z") for i in range(5)]
    member = warc.gzip.compress(b"".join(records))
    found = list(warc.salvage(member + warc.gzip.compress(b"".join([*records[:2], records[2][:90], *records[3:]]))))
    assert [f.fields.get("page-id") for f in found] == ["0", "1", "2", "3", "4", "0", "1", None, "3", "4"]
    assert {(f.start, f.end) for f in found[:5]} == {(0, len(member))} and found[7].gap


def test_salvage_recovers_all_other_records(spark):
    records = [warc.build_record(i, f"http://host/{i}", f"page {i} ".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(20)]
    for pack in (lambda r: r, lambda r: warc.gzip.compress(r)):
        stored = [pack(r) for r in records]
        # Deliberately damaged in three places.
        for i in (0, 7, 8):
            stored[i] = stored[i][:-40] + b"\0damage\0" + stored[i][-25:]
        found = list(warc.salvage(b"".join(stored)))
        assert [int(f.fields["page-id"]) for f in found if not f.gap] == [i for i in range(20) if i not in (0, 7, 8)]
        assert sum(f.end - f.start for f in found) == sum(map(len, stored))


def test_archives_keep_one_copy_of_a_payload(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "http://b", ""), (None, "http://c", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    read = warc.read_archives(spark, f"{tmp_path}/a").collect()
    kinds = {r.fields.get("page-id"): (r.fields["warc-type"], r.fields.get("refers-to-page-id"), r.payload_bytes) for r in read}
    assert kinds == {
        "1": ("revisit", "2", 4), "2": ("response", None, 4), "3": ("revisit", "4", 0), "4": ("response", None, 0), None: ("revisit", "2", 4),
    }


def test_pipeline_on_awkward_and_empty_tables(spark, documents, tmp_path):
    import corpus_pipeline

    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (12, 0, 0), (None, None, None)], LABELS)
    for name, rows, marks in (("odd", documents, labels), ("empty", documents.limit(0), labels.limit(0))):
        folder = f"{tmp_path}/{name}"
        marks.write.parquet(f"{folder}/labels.parquet")
        rows.write.parquet(f"{folder}/documents.parquet")
        result = rows
        for stage, apply in corpus_pipeline.STAGES:
            apply(spark, rows, folder).write.parquet(f"{folder}/{stage}")
            result = spark.read.parquet(f"{folder}/{stage}")
            if stage != "packing":
                assert result.columns == documents.columns
                assert result.count() <= rows.count()
        assert result.count() == (0 if name == "empty" else result.count())
    assert os.path.isdir(f"{tmp_path}/odd/near_duplicates")
