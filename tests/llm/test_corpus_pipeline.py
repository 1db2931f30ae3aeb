"""The whole pipeline on a small folder with odd rows among the documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_run_keeps_clean_documents_once(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    clean = docs.join(labels.where("toxic = 0 AND quality = 1"), "doc_id", "left_semi").where(
        "size(split(text, ' ')) BETWEEN 100 AND 500").orderBy("doc_id").limit(20).select(docs.columns)
    empty = clean.limit(1).withColumn("text", F.lit(None).cast("string")).union(
        clean.limit(1).withColumn("text", F.lit("")))
    # Odd rows: no text, an empty one, every clean document again under no id and as it is.
    odd = empty.withColumn("doc_id", F.lit(-1).cast("long")).union(
        clean.withColumn("doc_id", F.lit(None).cast("long"))).union(clean)
    folder = str(tmp_path)
    docs.union(odd.select(docs.columns)).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert -1 not in set(pieces.doc_id) and pieces.doc_id.notna().all()
    assert not pieces.duplicated(["doc_id", "piece"]).any()
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    kept = set(pieces.doc_id)
    assert len(toxic & kept) <= 0.2 * len(toxic) and len(kept) > 50


def test_run_without_documents(spark, sf001, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
