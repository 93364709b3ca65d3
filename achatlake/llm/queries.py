"""Each operator of this subpackage applied to the whole table that it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from achatlake.llm import (chat, hard_negatives, mixing, pieces, quality, secret_scan, sharding, simhash, token_files,
                           toxicity, turn_repair, vectors, warc)
from achatlake.session import work_folder

N_SHARDS = 40
# The id that ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def curriculum_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often and when training takes each document, in training order."""
    return mixing.training_plan(_table(spark, root, "documents")).orderBy("turn", "doc_id")


def chat_windows(conversations: DataFrame) -> DataFrame:
    """What the training windows of each conversation hold."""
    return chat.conversation_digests(conversations)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    return secret_scan.secret_digests(_table(spark, root, "documents"))


def stratified_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; row counts of shards are equal or one apart."""
    return (sharding.interleaved_shards(_table(spark, root, "documents"), N_SHARDS)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_measures(_table(spark, root, "documents"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vectors.vector_groups(_table(spark, root, "embeddings"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_groups(_table(spark, root, "documents"))


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every page after a round trip through an indexed web archive."""
    return warc.archived_pages(_table(spark, root, "pages"))


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return pieces.token_digests(_table(spark, root, "documents"), tokenizer_model())


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in packed files of token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.stored_token_digests(_table(spark, root, "documents"), work_folder(spark, "token-files"),
                                            tokenizer, END_ID)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, also of those without turns."""
    return turn_repair.repair_digests(turns, conversations)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
