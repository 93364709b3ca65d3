import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from achatlake.llm import hard_negatives as module
from achatlake.llm.hard_negatives import hard_negatives, vertical_scan

COLUMNS = "vec_id long, label int, embedding array<float>"


def brute_force(rows, every, n=5):
    """Score every anchor with every row, one by one."""
    usable = {}
    for vec_id, label, vector in rows:
        if (None not in (vec_id, label, vector) and vector
                and all(x is not None and math.isfinite(x) and abs(x) < 65536 for x in vector)):
            whole = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, whole), whole)
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = defaultdict(list)
        for other, (its_label, its_vector) in usable.items():
            if other != anchor and len(vector) == len(its_vector):
                scored[its_label == label].append((-sum(a * b for a, b in zip(vector, its_vector)), other))
        for score, positive in sorted(scored[True])[:n]:
            window = [(s, i) for s, i in sorted(scored[False]) if 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, r + 1, i, -score, -s) for r, (s, i) in enumerate(window[:n])}
    return found


def check(spark, rows, every):
    got = hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % every == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(rows, every)
    return got


def test_equals_brute_force(spark, data_dir):
    for folder, every in (("sf0.01", 20), ("odd", 10)):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
                .select("vec_id", "label", "embedding").collect()]
        assert check(spark, rows, every)


def test_odd_rows(spark):
    chance = random.Random(4)
    nan, inf = float("nan"), float("inf")
    rows = [(i, chance.randint(0, 2), [chance.choice((-0.5, 0.25, 0.5)) for _ in range(3)]) for i in range(120)]
    rows += [(200, None, [1.0, 1.0, 1.0]), (None, 1, [1.0, 1.0, 1.0]), (201, 1, None), (202, 1, []), (203, 1, [nan, 1.0, 1.0]),
             (204, 1, [inf, 0.0, 0.0]), (205, 1, [None, 0.0, 1.0]), (206, 1, [1e30, 0.0, 0.0]), (207, 1, [0.0, 0.0, 0.0]),
             (210, 0, [1.0, 1.0]), (211, 0, [1.0, 0.5]), (212, 1, [1.0, 0.4]), (5, 1, [0.5, 0.5, 0.5]), (5, 1, [0.5, 0.5, 0.5]),
             (10, 2, [-0.5, -0.5, 0.25])]
    assert check(spark, rows, 10)
    assert not check(spark, rows[:1], 10)
    assert hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


def test_many_files_and_chunks(spark, monkeypatch):
    for name, value in (("FILE_ROWS", 50), ("SPAN_FILES", 2), ("ANCHORS", 7)):
        monkeypatch.setattr(module, name, value)
    chance = random.Random(5)
    rows = [(i, i % 3, [chance.gauss(0, 0.3) for _ in range(20)]) for i in range(400)]
    assert check(spark, rows, 8)


def test_scan_drops_rows_early_but_never_one_that_counts():
    rng = np.random.default_rng(6)
    columns = rng.integers(-60, 60, (64, 5000)).astype(np.int32)
    anchor = (rng.integers(-60, 60, 64) * np.linspace(4, 0, 64) ** 2).astype(np.int64)
    exact = anchor @ columns
    best = np.sort(exact)[-5]
    for low, high in ((-1 << 62, 1 << 62), (int(best * 0.5), int(best * 0.6)), (int(best) * 3, int(best) * 4)):
        rows, scores = vertical_scan(list(columns), anchor, np.arange(5000), [(low, high)], [-1 << 62], 5)
        assert (scores == exact[rows]).all() and len(rows) < 500
        inside = exact[(exact >= low) & (exact <= high)]
        assert sorted(scores[(scores >= low) & (scores <= high)])[-5:] == sorted(inside)[-5:]
