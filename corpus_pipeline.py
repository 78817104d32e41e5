"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, tables_dir).  ``run`` applies
them in order and stores what each returns, so a later stage never computes an
earlier one again.  All stages but the last return the columns that they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableveil.llm.bpe import default_tokenizer
from tableveil.llm.near_duplicates import near_duplicate_components
from tableveil.llm.packing import pack_documents
from tableveil.llm.quality_classifier import fit_quality_model, quality_score
from tableveil.llm.quality_rules import judge
from tableveil.llm.repeated_passages import remove_repeated
from tableveil.session import fresh_folder, pin, pins_of_run

# Documents that the classifier finds less likely to be good than this are left out.
LEAST_QUALITY = 0.5
# Passages of so many words are removed wherever they occur if they occur more than once.
PASSAGE_WORDS = 51


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def passing_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = judge(documents, _labels(spark, tables_dir), carry=documents.columns)
    return judged.where("kept").select("row.*")


def good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good.

    It learns from the whole corpus, since earlier stages have taken most bad examples away.
    """
    model = fit_quality_model(spark.read.parquet(f"{tables_dir}/documents.parquet"), _labels(spark, tables_dir))
    return documents.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others.

    Rows are told apart by a number of their own, so missing and repeated ids
    do no harm.
    """
    rows = pin(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    found = near_duplicate_components(rows.select(F.col("number").alias("doc_id"), "row.text"))
    kept = found.where("kept").select(F.col("doc_id").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their texts without long passages that occur elsewhere too."""
    cleaned = remove_repeated(documents.select("doc_id", "text", F.struct("*").alias("row")), PASSAGE_WORDS)
    text = F.when(F.col("text").isNotNull(), F.col("cleaned.text"))
    return cleaned.select(F.col("row").withField("text", text).alias("row")).select("row.*").withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
    )


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its place in a training sequence."""
    return pack_documents(documents, default_tokenizer())


STAGES = [
    ("quality_rules", passing_rules),
    ("quality_classifier", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; the result is that of the last one."""
    result = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        # What a stage stores on its way is of no use once its result is written.
        with pins_of_run(spark):
            stage(spark, result, tables_dir).write.parquet(folder)
        result = spark.read.parquet(folder)
    return result
