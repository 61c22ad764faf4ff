"""The corpus operators over whole stored tables, as (session, table folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import bpe, embeddings, html, mixing, packing, personal, phrases, quality, scoring, similar, vector_codes


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; one fold in five is not learned from."""
    return scoring.score_texts(read(spark, base, "documents"), in_fold(5, 1))


def group_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar.similar_documents(read(spark, base, "documents"), words=4, percent=85)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every stored web page."""
    return html.extract_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal.personal_data_digests(read(spark, base, "documents"))


def group_similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of at least 0.98."""
    return embeddings.near_duplicates(read(spark, base, "embeddings"), 0.98)


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Four-byte codes of all stored vectors, with their errors."""
    return vector_codes.compress_vectors(read(spark, base, "embeddings"), parts=4, entries=256, rounds=4)


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; labels of one fold in three are not learned from."""
    return quality.score_quality(read(spark, base, "documents"), read(spark, base, "labels"), in_fold(3, 1))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Sampling weight, probability and decision for every document, from raked source, language and topic shares."""
    return mixing.mix_sources(read(spark, base, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").cast("long").alias("n_tokens"),
        F.col("mix_weight").alias("weight"), F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1,024."""
    return packing.with_digests(packing.pack_documents(read(spark, base, "documents"), capacity=1024, end_id=0))


def mine_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_phrases(read(spark, base, "documents"), top=2000, least=30, longest=4)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as counts and digests."""
    encoded = bpe.encode_texts(read(spark, base, "documents").select("doc_id", "text"))
    counted = encoded.withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
                                   "ids_sha256": F.sha2("token_ids", 256)})
    return bpe.decode_texts(counted).select("doc_id", "n_tokens", "ids_sha256",
                                            F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
