"""Clean and pack a document corpus, stage by stage.

Each stage is a function ``(spark, docs, folder)`` that takes the documents the
stage before kept.  ``run`` writes every stage's result to the shared folder
and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import jaccard_join, jobs, pattern_packing, quality_ratio, toxicity
from pitchside.session import run_dir
from pitchside.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below a half.

    NULL and empty texts are scored like any other; repeated rows stay or go together.
    """
    labels = read_table(spark, folder, "labels")
    model = toxicity.train_toxicity(toxicity.labelled_sample(docs, labels))
    return docs.where(toxicity.toxicity_column(F.col("text"), model) < 0.5)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and read like trusted text.

    NULL, empty and very short texts fail the base rules.
    """
    labels = read_table(spark, folder, "labels")
    return docs.where(quality_ratio.quality_column(docs, labels)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id.

    Rows are told apart by a number of their own, so rows with a NULL or
    repeated doc_id are grouped by their texts like all others.
    """
    path = run_dir(spark, "numbered-documents")
    number = max(docs.columns, key=len) + "_"  # longer than any column's name
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)  # written, so the numbers never change
    groups = jaccard_join.group_near_copies(rows.select(F.col(number).alias("doc_id"), "text"))
    first = (groups.select(F.col("doc_id").alias(number), "component_id")
             .join(rows.select(number, "doc_id"), number)
             .groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number)).alias("first"))
             .select(F.col("first")[number].alias(number)))
    return rows.join(first, number, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048; every row is a document of
    its own, whatever its doc_id."""
    return pattern_packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
