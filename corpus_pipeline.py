"""Turn a table of documents into token ids for training, stage by stage.

Bad lines and bad documents go first, then near copies and secrets. What is left is mixed by source into
the order in which training reads it, and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from achatlake.llm import mixing, pieces, quality, secret_scan, simhash
from achatlake.llm.queries import tokenizer_model
from achatlake.llm.staging import stored
from achatlake.session import work_folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menus, noise and boilerplate lines, and documents that are bad or lose too much."""
    return _measured_again(quality.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mask. All documents stay."""
    return _measured_again(secret_scan.without_secrets(docs, work_folder(spark, "secret-ledger")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order. Some sources repeat, of others only a part is taken."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as packed 32-bit integers, and whether they decode to its text."""
    model = tokenizer_model()
    tokens = pieces.decode_ids(pieces.encode_texts(docs, model, keep=["text"]), model)
    return tokens.select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_exact"))


def _measured_again(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("clean", clean),
    ("drop_near_copies", drop_near_copies),
    ("mask_secrets", mask_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
