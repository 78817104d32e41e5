"""Toxicity scores: held-out accuracy, odd texts, and hashing against a word by word version."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableveil.llm import queries, toxicity
from tableveil.llm.toxicity import fit_toxicity, read_words, toxicity_score, word_buckets
from tests.conftest import data_dir


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = queries.document_toxicity(spark, folder).where("held_out")
    labels = queries.table(spark, folder, "labels").where("toxic is not null")
    found = {
        (r.toxic, r.predicted): r.n
        for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()
    }
    # About one in fifty clean documents is labelled toxic at random.
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.85
    assert found.get((0, 1), 0) / found[0, 0] < 0.01


def test_small_and_odd_input(spark):
    # Made-up texts; the words "gnarl" and "blight" stand for insults.
    clean = [f"the river and the number {i} of a quiet town" for i in range(60)]
    toxic = [f"the river is a gnarl and {i} a blight to all" for i in range(60)]
    rows = [(i, t, i) for i, t in enumerate(clean + toxic)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label long")
    labels = documents.select("doc_id", (F.col("doc_id") >= 60).cast("int").alias("toxic"))
    model = fit_toxicity(documents, labels)
    texts = [None, "", "!?", "a quiet town", "Gnarl! Blight!", "calm " * 200_000 + "gnarl blight", "calm " * 200_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    score = [r.score for r in df.select("i", toxicity_score(F.col("text"), model).alias("score")).orderBy("i").collect()]
    assert score[0] == score[1] == score[2]
    assert max(score[0], score[3], score[6]) < toxicity.THRESHOLD <= min(score[4], score[5])
    assert not df.where("i < 0").select(toxicity_score(F.col("text"), model)).collect()


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1), (2, None, 1)], "doc_id long, toxic int, quality int")
    for given, share in ((labels, 1 / 3), (labels.where("toxic = 5"), 0.5)):
        scores = documents.select(toxicity_score(F.col("text"), fit_toxicity(documents, given)).alias("s")).collect()
        assert [round(r.s, 6) for r in scores] == [round(share, 6)] * 2


def test_words_and_stems_have_buckets_of_their_own(monkeypatch):
    found = word_buckets("Stone, stones stonework\nÉté été ab")
    assert found.shape == (6, 4)
    stone, stones, stonework, summer, again, short = found.tolist()
    assert stone[1] == stones[1] == stonework[1] and stones[2] == stonework[2]
    assert len({stone[0], stones[0], stonework[0]}) == 3
    assert stone[2:] == [toxicity.BUCKETS] * 2 and short[1:] == [toxicity.BUCKETS] * 3
    assert summer == again
    text = "one two  three " * 9
    monkeypatch.setattr(toxicity, "STRETCH", 7)
    assert [w.tolist() for part in read_words(text) for w in part] == word_buckets(text).tolist()


def test_every_labelled_text_counts(spark):
    # Made-up texts; "gnarl" and the numbered words stand for insults, each of which only one text holds.
    toxic = [f"the river is a gnarl and vex{i:05d}q to all" for i in range(3000)]
    rows = [(i, t, int(i < 3000)) for i, t in enumerate(toxic + [f"the river and town {i}" for i in range(600)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(documents, documents.select("doc_id", "toxic"), share_size=1000)
    insults = [word_buckets(f"vex{i:05d}q")[0, 0] for i in range(3000)]
    # All but the fifth that finds the turning points; words that share a bucket change little.
    assert 0.75 < (model.network.words[insults] != 0).any(axis=1).mean() < 0.85
