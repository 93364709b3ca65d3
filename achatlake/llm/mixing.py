"""Mix sources to target weights that change over the course of training."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from achatlake.llm.staging import ROW_KEY, bucket_count, fields, running_totals, stored, with_row_keys
from achatlake.llm.words import word_count

# A schedule is a list of (time, weight) knots over training time 0 to 1, joined by straight lines.
Schedule = Sequence[tuple[float, float]]

# Sources in code-point order take these in turn. Their areas, hence overall weights, are 3, 1 and 2:
# the first fades out, the second grows, the third peaks half-way.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 4.5), (1.0, 1.5)),
    ((0.0, 0.5), (1.0, 1.5)),
    ((0.0, 1.0), (0.5, 3.0), (1.0, 1.0)),
)


def training_plan(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, share: float = 1.5,
                  most_passes: float = 2.0, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """When, and how often, training takes each document.

    Columns: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` (words to take from
    the source), ``taken`` (words taken of this document), ``positions`` (training times from 0 to 1, one
    for each use) and ``turn`` (the first position; past 1 for documents that the budget does not reach).

    The mix takes ``share`` times all words. A source's part follows the area under its weight schedule,
    up to ``most_passes`` times its size; what is above goes to the others by weight. Within a source,
    documents queue in seeded random order, and each enters when the schedule has asked for that many
    words. Documents are never cut, so a source misses its target by half a document at most.

    Null texts and texts without words have size 0 and take nothing. Rows without a source form a source
    of their own. Repeated rows count each. Of the other columns, the plan has those named in ``keep``.
    """
    # Rows without an id queue by their text, or all of one size would stand together. Hashes pass over nulls.
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep,
                        F.when(F.col("doc_id").isNull(), F.col("text")).alias("unnamed"))
    sizes = stored(sizes.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "source", "size", "unnamed"))
                   .drop("unnamed"), "mixing")
    buckets = bucket_count(sizes.count())
    queued = running_totals(sizes.withColumn("bucket", F.pmod("key", F.lit(buckets))), ["source"], "bucket",
                            ["key", "doc_id", "size", *keep], "size")
    targets = source_targets(sizes, schedules, share, most_passes)
    planned = queued.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left")
    middle = lambda k: k * F.col("total") + F.col("before") + F.col("size") / 2
    uses = F.filter(F.sequence(F.lit(0), F.lit(math.ceil(most_passes) - 1)), lambda k: middle(k) < F.col("target"))
    late = 1 + (middle(F.lit(0)) - F.col("target")) / F.greatest(F.col("total"), F.lit(1))
    positions = F.transform(uses, lambda k: training_time(middle(k) / F.col("target"), F.col("pieces")))
    return (planned
            .withColumn("positions", positions)
            .select("doc_id", "source", "size", F.col("total").alias("source_size"), "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "positions",
                    F.coalesce(F.get("positions", F.lit(0)), late).alias("turn"), *keep))


def in_training_order(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents as training reads them: each as often as planned, range-sorted by position.

    Keeps the columns of ``docs``. Both tables have the column ``key``, which must tell all rows apart;
    :func:`mixed_documents` does without such a column.
    """
    uses = plan.select(F.col(key).alias("_key"), F.explode("positions").alias("_position"))
    return (docs.join(uses, F.col(key).eqNullSafe(F.col("_key")))
            .repartitionByRange("_position")
            .sortWithinPartitions("_position", "_key")
            .select(*(docs[c] for c in docs.columns)))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Plan the training on ``docs`` and return them in its order, each row as often as planned.

    Repeated rows and rows without a doc_id are planned and returned one by one.
    """
    rows = with_row_keys(docs, "mixing-documents")
    plan = training_plan(rows.select(*fields(["doc_id", "source", "text"]), ROW_KEY), keep=[ROW_KEY])
    return in_training_order(rows, plan, ROW_KEY).select(fields(docs.columns))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], share: float, most_passes: float) -> DataFrame:
    """Words to take from each source, and its schedule's pieces. One row for each source.

    A target is weight times a common level, or the source's limit if that is lower. With sources in
    order of limit over weight, the level is the highest that any tail of them can fill.
    """
    pieces = F.array(*(_pieces(s) for s in schedules))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    tail = (Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
            .rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("words"))
            .withColumn("pieces", F.get(pieces, rank % len(schedules)))
            .withColumns({"weight": F.element_at("pieces", -1)["area_to"], "most": most_passes * F.col("words")})
            .withColumn("budget", share * F.sum("words").over(everything))
            .withColumn("rest", F.col("budget") - F.sum("most").over(everything) + F.sum("most").over(tail))
            .withColumn("level", F.max(F.col("rest") / F.sum("weight").over(tail)).over(everything))
            .select(F.col("source").alias("of_source"), "pieces",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _pieces(schedule: Schedule) -> Column:
    """The straight pieces of a schedule, each with the area under the schedule up to its ends."""
    area, found = 0.0, []
    for (start, low), (end, high) in zip(schedule, schedule[1:]):
        upto = area + (end - start) * (low + high) / 2
        found.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in (
            ("start", start), ("weight", low), ("slope", (high - low) / (end - start)),
            ("area_from", area), ("area_to", upto)))))
        area = upto
    return F.array(*found)


def training_time(fraction: Column, pieces: Column) -> Column:
    """The time by which a schedule has asked for ``fraction`` of its words: the inverse of its area."""
    area = fraction * F.element_at(pieces, -1)["area_to"]
    piece = F.get(F.filter(pieces, lambda p: p["area_to"] > area), F.lit(0))
    more = area - piece["area_from"]
    weight = piece["weight"]
    return piece["start"] + 2 * more / (weight + F.sqrt(weight * weight + 2 * piece["slope"] * more))
