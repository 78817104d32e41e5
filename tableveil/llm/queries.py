"""Ready-made jobs of this package over a folder of corpus tables.

Each is ``job(spark, tables_dir) -> DataFrame`` and works on every row and
every whole text of its table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableveil.llm.bpe import decode_ids, default_tokenizer, encode_text
from tableveil.llm.centroids import cluster_vectors
from tableveil.llm.fill_in_middle import fill_in_middle, parts_of, restore_text
from tableveil.llm.language_id import fit_profiles, language_of
from tableveil.llm.near_duplicates import near_duplicate_components
from tableveil.llm.packing import pack_documents
from tableveil.llm.quality_classifier import fit_quality_model, quality_score
from tableveil.llm.quality_rules import judge
from tableveil.llm.repeated_passages import remove_repeated
from tableveil.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from tableveil.llm.warc import read_archives, write_archives
from tableveil.session import fresh_folder

# A document is predicted to be good from this score on.
GOOD = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, of: int) -> Column:
    """A fixed part, from 0 to ``of`` - 1, for each value of a key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(of))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = fit_quality_model(documents, table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    tokenizer = default_tokenizer()
    ids = table(spark, tables_dir, "documents").select("doc_id", encode_text(F.col("text"), tokenizer).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    profiles = fit_profiles(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), carry=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *(F.col("counts")[n].alias(n) for n in names), "base_failed", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), default_tokenizer())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = fresh_folder(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    named = F.col("fields")
    return (
        read_archives(spark, folder)
        .where("gap is null")
        .select(
            named["page-id"].cast("long").alias("page_id"),
            "payload_bytes",
            F.substring_index(named["warc-payload-digest"], ":", -1).alias("payload_digest"),
            named["warc-type"].alias("record_type"),
            named["refers-to-page-id"].cast("long").alias("refers_to"),
        )
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, directly or through others."""
    return near_duplicate_components(table(spark, tables_dir, "documents"), percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere too."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("cleaned.removed").alias("n_removed"),
        F.col("cleaned.stretches").alias("n_spans"),
        F.sha2(F.col("cleaned.kept"), 256).alias("kept_sha256"),
    )


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut between lines for fill-in-the-middle training, and the texts rebuilt from the examples."""
    made = table(spark, tables_dir, "documents").select(
        "doc_id", fill_in_middle(F.col("text"), F.col("doc_id"), seed="7").alias("example")
    )
    form, output = F.col("example.form"), F.col("example.output")
    return made.select("doc_id", "example", parts_of(output, form).alias("parts")).select(
        "doc_id",
        "example.n",
        form.alias("form"),
        F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore_text(output, form), 256).alias("restored_sha256"),
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, and how far the embeddings lie from their centroids in all."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"))
    spread = {r[0]: r[1] for r in found.assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = [
        (i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(found.centroids.tolist())
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row for each centroid.
    centroids = F.broadcast(spark.createDataFrame(about, schema))
    return found.assigned.withColumnRenamed("key", "vec_id").join(centroids, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from learning."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_toxicity(documents, table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
