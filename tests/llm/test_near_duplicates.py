import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from achatlake.llm.components import connected_components
from achatlake.llm.simhash import close_fingerprints, near_duplicate_groups, without_near_duplicates
from achatlake.llm.vectors import CapFilters, similar_vectors


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5), (2001, 2000), (2000, 2001)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in expected.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_groups(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
    distinct = sorted({p for _, p in prints})
    links = [(a, b) for i, a in enumerate(distinct) for b in distinct[i + 1:] if (a ^ b).bit_count() <= 2]
    roots, first = smallest_reachable(distinct, links), {}
    for i, p in prints:
        if i is not None:
            first[roots[p]] = min(i, first.get(roots[p], i))
    expected = sorted(str((i, p, first.get(roots[p]))) for i, p in prints)
    got = near_duplicate_groups(docs).collect()
    assert sorted(str((r.doc_id, r.fingerprint % 2 ** 64, r.component_id)) for r in got) == expected


def test_groups_equal_comparing_all_fingerprints(spark, data_dir, make_docs):
    for folder in ("sf0.01", "odd"):
        check_groups(spark.read.parquet(f"{data_dir}/{folder}/documents.parquet"))
    check_groups(make_docs([(4, None), (3, ""), (3, ""), (None, "\n"), (9, "A b"), (8, "a\tB"), (7, "É é İ x"), (6, "w " * 90_000)]))
    assert near_duplicate_groups(make_docs([(1, "a")]).limit(0)).count() == 0


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(5, "a b c d"), (2, "A b c  d"), (3, "other text here"), (None, "a b c d")]).withColumn("root", F.lit(1))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_one_row_stays_of_repeated_rows_and_of_rows_without_id(make_docs):
    docs = make_docs([(2, "a b c d"), (2, "a b c d"), (2, "A b c d"), (None, "a b c d"), (None, "no id at all"),
                      (None, "no id at all"), (None, "another text without one"), (3, "other text here")])
    kept = [(r.doc_id, r.text.lower()) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(2, "a b c d"), (3, "other text here"), (None, "another text without one"),
                                     (None, "no id at all")]


def test_every_close_pair_of_fingerprints_is_connected(spark):
    rng = random.Random(8)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            for bit in rng.sample(range(64), rng.choice((1, 2, 2, 3))):
                value ^= 1 << bit
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in close_fingerprints(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert smallest_reachable(prints, links) == smallest_reachable(prints, pairs)


def check_vectors(vectors):
    rows = vectors.collect()
    good = [r for r in rows if r.label is not None and r.embedding and all(
        x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    unit = [np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float)) for r in good]
    links = [(a.vec_id, b.vec_id) for i, a in enumerate(good) for j, b in enumerate(good)
             if i < j and a.label == b.label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93]
    roots = smallest_reachable({r.vec_id for r in rows}, links)
    counts = dict.fromkeys(roots, 0)
    for link in links:
        for i in link:
            counts[i] += 1
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors).collect()}
    assert len(got) == len(rows)
    same = sum(got[i] == (counts[i], roots[i]) for i in got)
    assert same >= 0.99 * len(got), (same, len(got))


def test_vector_links_equal_comparing_all(spark, data_dir):
    check_vectors(spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet"))
    nan, inf = float("nan"), float("inf")
    odd = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1),
           (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [0.0, 0.0], 1), (10, [1.0, None], 1), (11, [1.0, 0.0], 1), (12, [5.0], 1)]
    check_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int"))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_a_large_group_of_close_vectors_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("achatlake.llm.vectors.BLOCK", 40)
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(64)
    rows = [(i, [float(x) for x in (centre + 0.1 * rng.standard_normal(64)).astype("float32")], 0) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(30)]
    check_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))


def test_filters_catch_close_pairs_at_any_size():
    """Of pairs just close enough, nearly all share a filter, also among ten million vectors of a label."""
    rng, least = np.random.default_rng(12), 0.93
    one, other = rng.standard_normal((2, 100, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = least * one + (1 - least ** 2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    for n in (5_000, 1_000_000, 10_000_000):
        row, passed = CapFilters.sized(64, n, least).decode(np.vstack([one, other]))
        own = [set(passed[row == i]) for i in range(200)]
        assert sum(bool(a & b) for a, b in zip(own, own[100:])) >= 97
        assert 8 < len(passed) / 200 < 60


def test_vectors_with_shared_or_missing_ids(spark):
    close = [[1.0, i / 100] + [0.0] * 20 for i in range(4)]
    rows = [(7, close[0], 1), (7, close[1], 1), (9, close[2], 1), (None, close[3], 1), (7, [0.0, 1.0] + [0.0] * 20, 1),
            (None, close[0], 2), (None, close[1], 2), (None, None, 1)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (7, 3, 7), (7, 3, 7), (9, 3, 7), (None, 3, 7), (7, 0, 7), (None, 1, None), (None, 1, None), (None, 0, None)]))
