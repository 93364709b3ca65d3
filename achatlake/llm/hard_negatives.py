"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Vectors are stored dimension by dimension. For each anchor a scan adds up dimensions in the order of the anchor's
largest components. What the dimensions not yet read can add at least and at most bounds every row's score, and rows
whose bounds lie outside all wanted score windows, or below enough better rows, drop out early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from achatlake.llm.staging import send_package, stored

# Rows in a stored file, which a task holds in memory, and files that it scans in turn.
FILE_ROWS, SPAN_FILES = 1 << 18, 16
# Anchors of a task.
ANCHORS = 64
# Dimensions read between two looks at the bounds.
STEP = 16
# Larger integer components might overflow a score.
LARGEST = 1 << 24
_ANY = (-(1 << 62), 1 << 62)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, scale: int = 256) -> DataFrame:
    """The best negatives of each anchor for each of its best positives.

    A component x counts as the integer floor(scale * x), and a row's score is its inner product with the
    anchor. Positives are the anchor's best rows of its own label; negatives are the best rows of other labels
    with a score from ``least_percent`` to ``most_percent`` of the positive's. Equal scores go by vec_id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors without positives, and positives without negatives, have no rows.

    Rows without a vec_id or label take no part, nor do vectors that are null or empty or hold a null,
    non-finite or huge component. Of rows that share a vec_id, the one with the least label and vector counts.
    Vectors of different length are not compared. Other columns are ignored.
    """
    send_package(vectors)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                                & F.forall("embedding", fits))
                  .groupBy("vec_id").agg(F.min(F.struct("label", whole.cast("array<int>").alias("vector"))).alias("row"))
                  .select("vec_id", "row.*"), "integer-vectors")
    found = [_mined(rows.where(F.size("vector") == size["dimensions"]), size["dimensions"], size["count"], is_anchor,
                    n_positives, n_negatives, least_percent, most_percent)
             for size in rows.groupBy(F.size("vector").alias("dimensions")).count().collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _mined(rows: DataFrame, dimensions: int, n_rows: int, is_anchor: Column, n_positives: int, n_negatives: int,
           least_percent: int, most_percent: int) -> DataFrame:
    columns = stored(rows.repartition(math.ceil(n_rows / FILE_ROWS), "vec_id").select(
        "vec_id", "label", *(F.get("vector", F.lit(i)).alias(f"d{i}") for i in range(dimensions))), "vector-columns")
    files = sorted(columns.inputFiles())
    anchors = rows.where(is_anchor)
    n_chunks = math.ceil(max(anchors.count(), 1) / ANCHORS)
    anchors = anchors.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)))

    def best(asked: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Scan all rows for each anchor, whose ``windows`` are the lowest and highest scores to look between, each with a name."""
        spans = math.ceil(len(files) / SPAN_FILES)

        def scan(part: pd.DataFrame) -> pd.DataFrame:
            own = files[int(part["span"].iloc[0])::spans]
            return pd.DataFrame(_scan(part, own, count, same_label), columns=["anchor_id", "window", "vec_id", "score"])

        tasks = asked.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
        partial = (tasks.repartition(n_chunks * spans, "chunk", "span").groupBy("chunk", "span")
                   .applyInPandas(scan, "anchor_id long, window long, vec_id long, score long"))
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    window = lambda low, high, name: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"),
                                              name.cast("long").alias("name"))
    positives = stored(best(anchors.withColumn("windows", F.array(window(*map(F.lit, (*_ANY, 0))))), n_positives, True)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "positives")
    # The least whole score that is enough, and the greatest that is not too much.
    low = -F.floor(-least_percent * F.col("positive_score") / 100)
    high = F.floor(most_percent * F.col("positive_score") / 100)
    windows = positives.groupBy("anchor_id").agg(F.collect_set(window(low, high, F.col("positive_score"))).alias("windows"))
    negatives = best(anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), n_negatives, False)
    return (positives.join(negatives.withColumnRenamed("window", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _scan(anchors: pd.DataFrame, files: Sequence[str], count: int, same_label: bool) -> Iterator[tuple]:
    """The best rows of the files for each anchor and window: anchor, name of the window, row and score."""
    best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in a.windows] for a in anchors.itertuples()]
    for uri in files:
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(unquote(path)) as file:
            table = pq.ParquetFile(file).read()
        ids, labels, *columns = (c.to_numpy() for c in table.columns)
        if not len(ids):
            continue
        for anchor, found in zip(anchors.itertuples(), best):
            rows = np.flatnonzero((labels == anchor.label) == same_label)
            rows = rows[ids[rows] != anchor.vec_id]
            windows = [(w["low"], w["high"]) for w in anchor.windows]
            floors = [scores[-1] if len(scores) == count else _ANY[0] for scores, _ in found]
            rows, scores = vertical_scan(columns, np.array(anchor.vector, np.int64), rows, windows, floors, count)
            for i, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                both = np.append(found[i][0], scores[inside]), np.append(found[i][1], ids[rows[inside]])
                first = np.lexsort((both[1], -both[0]))[:count]
                found[i] = both[0][first], both[1][first]
    for anchor, found in zip(anchors.itertuples(), best):
        for window, (scores, ids) in zip(anchor.windows, found):
            yield from ((anchor.vec_id, window["name"], i, s) for s, i in zip(scores.tolist(), ids.tolist()))


def vertical_scan(columns: Sequence[np.ndarray], anchor: np.ndarray, rows: np.ndarray,
                  windows: Sequence[tuple[int, int]], floors: Sequence[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Those ``rows`` that may be among the ``count`` best of a window, and their exact scores.

    ``floors`` holds for each window a score below which rows are of no use, known from earlier scans.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.array([[int(c.min()), int(c.max())] for c in columns])[order] * anchor[order, None]
    # What the dimensions from each place on add at least and at most.
    rest = [np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=1), ends.max(axis=1))]
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        stop = min(start + STEP, len(order))
        for d in order[start:stop]:
            scores += columns[d][rows] * anchor[d]
        low, high = scores + rest[0][stop], scores + rest[1][stop]
        useful = np.zeros(len(rows), bool)
        for (least, most), floor in zip(windows, floors):
            sure = low[(low >= least) & (high <= most)]
            if len(sure) > count:
                floor = max(floor, np.partition(sure, -count)[-count])
            useful |= (high >= max(least, floor)) & (low <= most)
        rows, scores = rows[useful], scores[useful]
    return rows, scores
