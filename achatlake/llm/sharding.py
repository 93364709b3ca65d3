"""Cut a corpus into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.llm.staging import bucket_count, running_totals, stored


def interleaved_shards(docs: DataFrame, n_shards: int, seed: int = 29) -> DataFrame:
    """Assign every document a ``shard`` from 0 and a gapless ``slot`` in it.

    Documents are shuffled within their source by a seeded hash. A document's rank over its source's
    count is its place between 0 and 1; sorted by place, any stretch of the corpus holds every source in
    proportion, so equal cuts give shards of equal mixture whose row counts differ by one at most.

    Columns: ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard``,
    ``slot``. Null texts count as empty in ``size`` and ``text_crc32``. Rows without a source are a source
    of their own, repeated rows count each, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit(1).alias("one"))
    rows = stored(rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "sharding")
    n_rows = rows.count()
    buckets = bucket_count(n_rows)
    ties = ["key", "doc_id", "text_crc32", "size"]
    ranked = running_totals(rows.withColumn("bucket", F.pmod("key", F.lit(buckets))), ["source"], "bucket", ties, "one")
    placed = ranked.withColumn("place", (F.col("before") + 0.5) / F.col("total")).drop("before", "total")
    placed = stored(placed.withColumn("bucket", F.floor(F.col("place") * buckets)), "sharding")
    ordered = running_totals(placed, [], "bucket", ["place", "source", *ties], "one")
    return (ordered
            .withColumn("shard", F.expr(f"before * {n_shards} div {max(n_rows, 1)}"))
            .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"before - (shard * {n_rows} + {n_shards - 1}) div {n_shards}").alias("slot")))
