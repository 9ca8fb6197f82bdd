"""Prepares a text corpus for language-model training, one written stage after another.

Low-quality documents go, one of each group of near copies stays, repeated passages
are cut, the sources are mixed to their target weights, and what remains is encoded
as tokens. Each stage reads what the one before it has written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm import bpe, mixing, near_copies, passages, quality
from metrolens.llm.corpus import read_corpus
from metrolens.workspace import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the learned quality rules keep; rows without a doc_id go, since nothing can be told of them."""
    kept = quality.judge_documents(docs, read_corpus(spark, sf_dir, "labels")).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id, and one row of each document."""
    first = near_copies.near_copy_classes(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    cut = passages.remove_repeated_passages(docs, spans="_removed")
    return cut.withColumn("n_chars", F.when(F.col("_removed").isNotNull(), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their targets; a document taken twice has two rows."""
    copies = mixing.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_mixed"), "copies")
    repeated = docs.join(copies, F.col("doc_id") == F.col("_mixed"))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and return its ids, with whether they decode to the same text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), tokenizer_file, round_trip="round_trip")
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is written under the checkpoint folder and read back."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
