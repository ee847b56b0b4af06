"""From a folder of crawled documents to the token ids of a training mix, in five stages.

Each stage takes what the one before it kept, and is written as Parquet before the next reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.llm import bpe, mixing, near_duplicates, passages, quality
from balanza.sources.staging import staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = 1_000


def in_short_batches(stage: Stage) -> Stage:
    """Have Spark hand documents to Python ``BATCH_ROWS`` at a time; its usual 10,000 long texts fill an executor's memory."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_short_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that look toxic or of low quality, judged by a classifier that learns from the labels."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@in_short_batches
def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of exact and near copies."""
    return near_duplicates.keep_one_of_each(docs)


@in_short_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document also has."""
    left = passages.remove_repeated_passages(docs).select("document.*", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the mix, some more than once, shuffled over shards."""
    return mixing.mix_documents(docs)


@in_short_batches
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
