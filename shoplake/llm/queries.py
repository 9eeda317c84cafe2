"""The corpus operators over a folder of corpus tables, one function per job.

Every job takes the session and the folder, reads whole tables and returns a lazy
DataFrame. Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (decontamination, html_text, near_duplicates, packing, quality, repeats, sharding,
                          token_counts, vector_search, warc, whitening)
from shoplake.session import new_run_dir

# A text with more tokens does not fit the longest training context.
CONTEXT_TOKENS = 4096

SHARDS = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rated_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 of low quality, 2 good."""
    grade = (F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    return read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.OrdinalModel:
    """The ordinal model of the folder's own ratings."""
    return quality.fit_on(read_table(spark, tables_dir, "documents"), rated_quality(spark, tables_dir), top=2)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and probability of the top grade for every document, and whether it
    is good enough to keep."""
    return quality.grade(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards have nearly equal bytes."""
    docs = sharding.kd_shards(read_table(spark, tables_dir, "documents"), ["source", "lang", "n_chars"], shards=SHARDS)
    return docs.select("doc_id", sharding.text_bytes("text").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.rendered("html").alias("text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds the context."""
    text = F.coalesce("text", F.lit(""))
    return (read_table(spark, tables_dir, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_counts.token_count(text, tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new archive of all pages says about each of them when it is read back."""
    path = new_run_dir(spark, "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                                 "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, give or take a few edits."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity class of every document and its number of links."""
    return near_duplicates.similarity_classes(read_table(spark, tables_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "class_id", "links")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    length = F.octet_length("kept").cast("long")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return repeats.without_repeats(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), (length + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row for each component."""
    vectors = whitening.prepared(read_table(spark, tables_dir, "embeddings"))
    model = whitening.fit(vectors)
    error = 0.0
    if model is None:
        rows = vectors.select("id", F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        rows, error = whitening.whiten(vectors, model), whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(share)) for share in (model.explained if model else [])]).cast("array<double>")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"),
                    F.lit(model.count if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
