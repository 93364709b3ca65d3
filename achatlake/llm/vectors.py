"""Near-duplicate vectors, found by spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from achatlake.llm.components import connected_components
from achatlake.llm.staging import send_package, stored

# Vectors of a label that one filter is meant to catch.
PER_FILTER = 256
# Filters that a pair at the least similarity shares on average.
SHARED_FILTERS = 10.0
# One in so many combinations of code words is a filter. More words for as many filters make the filters
# more independent, so that hardly any vector is far from all of them.
THINNING = 64
# Vectors with fewer dimensions have too few directions to tell apart; all pass a single filter.
LEAST_DIMENSIONS = 16
# Code words of each half, and vectors, that filters are tried out on.
TRIAL_WORDS, TRIAL_VECTORS = 2048, 100
# Filters that trial pairs have in common, after which no more are tried.
ENOUGH = 20_000
# Most vectors that a task compares with as many others at once.
BLOCK = 2000


@dataclass(frozen=True)
class CapFilters:
    """Random directions and the cosine beyond which a vector passes one.

    A direction joins one code word from each of two books, for the first and second half of the
    dimensions. Both books have ``codes`` words, drawn from ``seed``; a word has every 64th of the other
    book as partners, from a start that moves on by one.
    """

    dimensions: int
    codes: int
    cosine: float
    seed: int = 5

    @classmethod
    def sized(cls, dimensions: int, n_vectors: int, least: float) -> CapFilters:
        """Caps that narrow as the table grows, with as many directions as pairs at ``least`` then need.

        How many random vectors a cap holds, and how many pairs at ``least`` it holds together, is counted on
        trial vectors against all combinations of trial code words.
        """
        if dimensions < LEAST_DIMENSIONS:
            return cls(dimensions, 1, -math.inf)
        passing = min(0.05, PER_FILTER / max(n_vectors, 1))
        rng = np.random.default_rng(11)
        unit = lambda rows, width: (v := rng.standard_normal((rows, width))) / np.linalg.norm(v, axis=1, keepdims=True)
        half = dimensions // 2
        books = unit(TRIAL_WORDS, half), unit(TRIAL_WORDS, dimensions - half)
        scores = lambda x: (np.sort(x[:half] @ books[0].T), x[half:] @ books[1].T)
        one = unit(TRIAL_VECTORS, dimensions)
        sums = [scores(x) for x in one]
        low, high = 0.0, math.sqrt(2)
        for _ in range(30):
            height = (low + high) / 2
            held = sum(TRIAL_WORDS * len(b) - np.searchsorted(a, height - b).sum() for a, b in sums)
            low, high = (height, high) if held > passing * len(one) * TRIAL_WORDS ** 2 else (low, height)
        aside = unit(TRIAL_VECTORS, dimensions)
        aside -= (aside * one).sum(axis=1, keepdims=True) * one
        other = least * one + math.sqrt(1 - least ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        together = tried = 0
        for tried, (x, y) in enumerate(zip(one, other), start=1):
            (a, b), (c, d) = ((v[:half] @ books[0].T, v[half:] @ books[1].T) for v in (x, y))
            near = np.flatnonzero(a + b.max() >= high)
            together += int(((a[near, None] + b >= high) & (c[near, None] + d >= high)).sum())
            if tried >= 10 and together >= ENOUGH:
                break
        joint = max(together, 1) / (tried * TRIAL_WORDS ** 2)
        return cls(dimensions, math.ceil(math.sqrt(SHARED_FILTERS * THINNING / joint)), high / math.sqrt(2))

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters that the rows of ``unit`` pass: row numbers and filter numbers, by row and filter.

        Only code words that the best partner from the other book can lift above the cosine are combined.
        """
        half = self.dimensions // 2
        rng = np.random.default_rng(self.seed)
        scores = []
        for part in (unit[:, :half], unit[:, half:]):
            book = rng.standard_normal((self.codes, part.shape[1]))
            book /= np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12)
            scores.append(part @ book.T / math.sqrt(2))
        first, second = scores
        best = second.max(axis=1)
        rows, filters = [], []
        for code in range(self.codes):
            able = np.flatnonzero(first[:, code] + best >= self.cosine)
            start = code % THINNING
            row, nth = np.nonzero(first[able, code][:, None] + second[able][:, start::THINNING] >= self.cosine)
            rows.append(able[row])
            filters.append(code * self.codes + start + nth * THINNING)
        row, passed = np.concatenate(rows), np.concatenate(filters)
        order = np.lexsort((passed, row))
        return row[order], passed[order]


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more, in double precision.

    Columns: ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest
    vec_id within reach).

    Every vector gets the filters whose directions it is close to. Vectors that share a label and a filter
    are compared; a pair counts at its first common filter only. Equal vectors are compared as one and
    counted by their number. A filter with many vectors is split into blocks, each of which meets every
    other one, so no task holds a whole group, and tasks report sums, not pairs.

    Null, zero and non-finite vectors, and rows without a label, link with nothing. Vectors of different
    length are not compared. Rows with the same vec_id, or without one, are separate vectors; a group in which none
    has an id has none either. Other columns are ignored. Vectors with fewer than 16 dimensions are all compared
    with those of their label, which takes quadratic time.
    """
    send_package(vectors)
    usable = F.expr("label is not null and embedding is not null and size(embedding) > 0 "
                    "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                    "and exists(embedding, x -> x <> 0)")
    rows = stored(vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable")),
                  "vectors")
    classes = stored(rows.where("usable").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")
    shapes = classes.groupBy(F.size("embedding").alias("dimensions"), "label").count()
    sizes = shapes.groupBy("dimensions").agg(F.max("count").alias("n")).collect()
    links = None
    for size in sizes:
        caps = CapFilters.sized(size["dimensions"], size["n"], least)
        found = _block_links(classes.where(F.size("embedding") == size["dimensions"]), caps, least)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = stored(links, "vector-links")
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    grouped = stored(classes.select("id", "first", "n")
                     .join(links.groupBy("id").agg(F.sum("n_links").alias("linked")), "id", "left")
                     .join(roots, F.col("id") == F.col("node"), "left")
                     .select("id", "first", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                             F.coalesce("root", "id").alias("root")), "vector-groups")
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    counted = classes.select("id", "label", "embedding").join(grouped.join(named, "root"), "id")
    linked = rows.where("usable").join(counted, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id"))
    return linked.union(alone)


def _block_links(classes: DataFrame, caps: CapFilters, least: float) -> DataFrame:
    """``id``, ``n_links`` and ``root`` (smallest id linked within the block), for each block."""
    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                row, number = caps.decode(_unit(part["embedding"]))
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                yield part.assign(filters=[number[a:b] for a, b in zip(ends, ends[1:])])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit, ids, weights = _unit(block["embedding"]), block["id"].to_numpy(), block["n"].to_numpy()
        here, side, single = int(block["filter"].iloc[0]), block["side"].to_numpy(), block["alone"].iloc[0]
        left, right = (np.arange(len(ids)),) * 2 if single else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        a, b = np.nonzero(unit[left] @ unit[right].T >= least)
        a, b = left[a], right[b]
        a, b = (x[a < b] for x in (a, b)) if single else (a, b)
        first = _first_common(list(block["filters"]), a, b) == here
        a, b = a[first], b[first]
        n_links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        root = ids.copy()
        while True:
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            if (root == before).all():
                break
        found = n_links > 0
        return pd.DataFrame({"id": ids[found], "n_links": n_links[found].astype("int64"), "root": root[found]})

    columns = StructType([*classes.schema.fields, StructField("filters", ArrayType(LongType()))])
    listed = stored(classes.mapInPandas(passed, columns), "vector-filters")
    caught = listed.select("label", "id", F.explode("filters").alias("filter"))
    crowds = (caught.groupBy("label", "filter").count().where("count > 1")
              .select("label", "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = (caught.join(crowds, ["label", "filter"])
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
                       (F.col("own") == F.col("other")).alias("alone")))
    return (members.join(listed, "id")
            .groupBy("label", "filter", "low", "high")
            .applyInPandas(compare, "id long, n_links long, root long"))


def _unit(vectors: pd.Series) -> np.ndarray:
    whole = np.stack(vectors.to_numpy()).astype(np.float64)
    whole /= np.abs(whole).max(axis=1, keepdims=True)
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


def _first_common(filters: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest filter that both members of each pair pass."""
    width = max(map(len, filters))
    padded = np.full((len(filters), width), np.iinfo(np.int64).max)
    for row, own in zip(padded, filters):
        row[:len(own)] = own
    first = np.full(len(a), -1, dtype=np.int64)
    for start in range(0, len(a), 5_000):
        x, y = padded[a[start:start + 5_000]], padded[b[start:start + 5_000]]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
        first[start:start + 5_000] = np.where(shared, x, np.iinfo(np.int64).max).min(axis=1)
    return first


def vector_groups(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors, and which one of each group to keep."""
    return similar_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
