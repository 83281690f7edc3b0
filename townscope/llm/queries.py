"""One query for each corpus operator, over the tables of a folder.

Every function takes a session and the folder that holds ``<table>.parquet`` and returns the operator's whole result
with the parameters meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.llm import (decontamination, html_text, language, mixing, packing, quality, secret_scan, simhash, tokens,
                           topk)
from townscope.llm.frames import held_out, new_folder

END_ID = 2
QUERY_STEP = 50
VOCABULARY = "word_bpe_49k.json"
PACKED_VOCABULARY = "byte_bpe_50k.json"
PACKED_END_ID = 0
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    scores = quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"),
                                   lambda key: ~held_out(key))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = table(spark, tables_dir, "documents")
    model = language.learn_filter(documents, ~held_out(F.col("doc_id")))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with how many and the largest share of one."""
    leaks = decontamination.leaked_questions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return leaks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("questions"), F.max("share").alias("largest_share"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    whole = vectors.select("vec_id", topk.quantised(F.col("embedding")).alias("embedding"))
    return topk.exact_top_k(whole, F.col("vec_id") % QUERY_STEP == 0).select("query_id", "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the places of all finds."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    known = F.filter("spans", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as shards and report each document as read back from them."""
    return tokenised(table(spark, tables_dir, "documents"))


def tokenised(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token shards of ``documents`` with the vocabulary in ``tokenizer_dir``, or in the folder TOKENIZER_DIR names."""
    spark = documents.sparkSession
    path = new_folder(spark, "token-shards")
    tokens.write_token_shards(documents, path, vocabulary(VOCABULARY, tokenizer_dir), END_ID)
    return tokens.read_token_shards(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    sequences = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary(PACKED_VOCABULARY), PACKED_END_ID,
                                       SEQUENCE_TOKENS)
    return packing.packed_pieces(sequences).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
