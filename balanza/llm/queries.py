"""Corpus operators over a folder of tables, with their settings for production and a digest of each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.llm import (
    bpe, divergence, fill_in_middle, fingerprints, language, mixing, near_duplicates, passages, quality, search, substrings,
    suffix_tree, token_files,
)
from balanza.sources.staging import new_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text and digests of its ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without the 400-byte strings that stand more than once in the corpus."""
    kept = substrings.remove_repeated_strings(_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each text, by single words and by a suffix tree, learnt from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return suffix_tree.score_texts(_documents(spark, folder), held_out)


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each text and its likeness to a half-rewritten text and to the next document."""
    return fingerprints.compare_fingerprints(_documents(spark, folder))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of greatest inner product with every fiftieth vector, in units of 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    whole = vectors.select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return search.top_products(whole, F.col("vec_id") % 50 == 0)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to, named by its least id."""
    return near_duplicates.duplicate_classes(_documents(spark, folder)).select("doc_id", "class_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality and not toxic, and whether it stays."""
    scored = quality.score_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("document.doc_id", "wording_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes of each document."""
    plan = mixing.plan_mix(_documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))


def token_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in token files, as read back from them."""
    path = new_path(spark)
    token_files.write_token_files(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without passages of 50 words that an earlier document also has."""
    kept = passages.remove_repeated_passages(_documents(spark, folder))
    return kept.select("document.doc_id", "n_words", "n_removed", "kept_sha256")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learnt from three quarters of the documents that name theirs."""
    documents = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predicted = language.predict(documents, language.train(documents.where(~held_out)))
    return predicted.select("document.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rewritten_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Each text with a few of its lines moved to the end, to be filled in, and the text restored from that."""
    rewritten = fill_in_middle.fill_in_middle(_documents(spark, folder))
    return rewritten.select(
        "document.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source lies from the others of its language, and by which terms."""
    return divergence.source_divergence(_documents(spark, folder))
