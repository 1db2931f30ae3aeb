"""The corpus operators applied to the tables of one data folder.

Every function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (cover_tree, filtered_clustering, jaccard_join, length_buckets,
                           page_layouts, page_text, pattern_packing, quality_ratio, token_planes,
                           toxicity, unigram_pieces, url_rules, whitening)
from pitchside.session import run_dir
from pitchside.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on the driver; executors
    must have it at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_documents(pages: DataFrame) -> DataFrame:
    """Pages with ``doc_id``, the document number that their path ends in."""
    number = F.regexp_extract(url_rules.url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    return pages.withColumn("doc_id", number.try_cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL.  Rules are mined from the pages whose
    document is labelled: low quality or toxic means block."""
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.greatest(F.col("toxic"), 1 - F.col("quality")).alias("blocked"))
    labelled = page_documents(pages.select("url")).join(labels, "doc_id").select("url", "blocked")
    return url_rules.judge_urls(pages, labelled)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood-ratio score and verdict of every document."""
    return quality_ratio.judge_quality(read_table(spark, folder, "documents"),
                                       read_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The fifth whose documents have crc32(doc_id as text) divisible by 5 is
    held out, so its labels can measure the classifier.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.train_toxicity(toxicity.labelled_sample(documents, labels))
    return documents.select(
        "doc_id", held_out.alias("held_out"),
        toxicity.toxicity_column(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str, training_rows: int = 2000) -> DataFrame:
    """Main text of every page.

    The page model is trained on annotated layouts and on at most
    ``training_rows`` pages whose document, and so whose main text, is known.
    """
    pages = read_table(spark, folder, "pages")
    chosen = (page_documents(pages.select("page_id", "url")).where("doc_id IS NOT NULL")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(training_rows)
              .select("page_id", "doc_id"))
    known = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id")
             .join(read_table(spark, folder, "documents").select("doc_id", "text")
                   .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"), "doc_id")
             .select("html", F.col("text").alias("main")))
    model = page_text.train_page_model(known.union(page_layouts.annotated_frame(spark)))
    return page_text.extract_pages(pages, model)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to plane-split token files, read them back
    and return each document's position, length and checksum."""
    target = run_dir(spark, "token-files")
    token_planes.write_token_files(read_table(spark, folder, "documents"),
                                   tokenizer_file("word_bpe_49k.json"), target)
    return token_planes.read_token_files(spark, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pattern_packing.pack_documents(read_table(spark, folder, "documents"),
                                          tokenizer_file("word_bpe_49k.json"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely SentencePiece ids of every document, and whether decoding
    them gives the text back."""
    return unigram_pieces.encode_pieces(read_table(spark, folder, "documents"),
                                        tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the 5 others with the highest inner product
    of whole-number components."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", cover_tree.whole_vector(F.col("embedding")).alias("vector"))
    return cover_tree.search(vectors, F.col("vec_id") % 50 == 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree by nine tenths."""
    return jaccard_join.group_near_copies(read_table(spark, folder, "documents"),
                                          shingle_words=3, percent=90)


def bucketed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document as sequences of 1, 2, 4, ... 4096 tokens, read them back and
    return each one's place in its document and checksum."""
    target = run_dir(spark, "length-buckets")
    length_buckets.write_length_buckets(read_table(spark, folder, "documents"),
                                        tokenizer_file("word_bpe_49k.json"), target)
    return length_buckets.read_length_buckets(spark, target).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 whitened principal components of the table."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", cover_tree.whole_vector(F.col("embedding"), 64).alias("vector"))
    return whitening.whiten_vectors(vectors).withColumn("deviation",
                                                        F.col("deviation").try_cast("long"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components in one of 8 clusters."""
    vectors = read_table(spark, folder, "embeddings").where(F.size("embedding") == 64).select(
        "vec_id", cover_tree.whole_vector(F.col("embedding"), 1024).alias("vector"))
    return filtered_clustering.cluster_vectors(vectors).withColumns(
        {c: F.col(c).try_cast("long") for c in ("distance", "cluster_inertia", "inertia")})
