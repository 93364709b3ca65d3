import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from achatlake.llm.mixing import in_training_order, training_plan
from achatlake.llm.sharding import interleaved_shards


def expected_targets(sizes):
    """Share 150% by weight, cap at twice a source's size and share the excess again, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def check_plan(docs):
    plan = training_plan(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for text, source in docs.select("text", "source").collect():
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    target = expected_targets(sizes)
    assert len(plan) == docs.count()
    largest = defaultdict(int)
    for r in plan:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - target[r.source]) < 1e-6 * max(1, r.target)
        assert r.taken == r["size"] * len(r.positions) <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
    for source, words in taken.items():
        assert abs(words - target[source]) <= largest[source]
    return plan


def test_targets_and_taken_words(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
        plan = check_plan(docs)
        again = training_plan(docs).collect()
        assert sorted(map(str, plan)) == sorted(map(str, again))


def test_odd_rows(make_docs):
    docs = make_docs([(1, None, "a"), (2, "", "b"), (3, "one two", None), (3, "one two", None), (None, "x " * 5000, "b")])
    check_plan(docs)
    assert training_plan(docs.limit(0)).count() == 0


def test_schedule_sets_when_a_source_is_read(make_docs):
    """The first source fades out and the second grows, so the first is read earlier on average."""
    docs = make_docs([(i, "w " * 10, "ab"[i % 2]) for i in range(400)])
    mean = {r.source: r.mean for r in training_plan(docs).select("source", F.explode("positions").alias("p"))
            .groupBy("source").agg(F.avg("p").alias("mean")).collect()}
    assert mean["a"] < 0.48 < 0.52 < mean["b"]


def test_training_order_repeats_documents_with_all_columns(make_docs):
    docs = make_docs([(i, "w " * 10, "abc"[i % 3]) for i in range(90)]).withColumn("size", F.lit("own"))
    plan = training_plan(docs)
    uses = {r.doc_id: len(r.positions) for r in plan.collect()}
    mixed = in_training_order(docs, plan)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in uses.items() if v}


def test_mix_counts_repeated_rows_and_rows_without_id_one_by_one(spark, make_docs):
    rows = ([(7, "same words here", "a")] * 30 + [(None, f"text {i}", "a") for i in range(30)]
            + [(i, f"own {i}", "b") for i in range(100, 130)])
    docs = make_docs(rows)
    planned = Counter()
    for r in training_plan(docs).collect():
        planned[r.doc_id] += len(r.positions)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert Counter(r.doc_id for r in got) == +planned
    copies = Counter(rows)
    assert all(n <= 2 * copies[row] for row, n in Counter(map(tuple, got)).items())


def check_shards(docs, n_shards):
    rows = interleaved_shards(docs, n_shards).collect()
    assert len(rows) == docs.count()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    counts = [len(shards[i]) for i in range(n_shards)]
    assert max(counts) - min(counts) <= 1 and set(shards) <= set(range(n_shards))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return shards


def test_shards_are_equal_and_match_the_mixture(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    shards = check_shards(docs, 10)
    whole = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    for own in shards.values():
        for source, n in whole.items():
            assert abs(sum(r.source == source for r in own) - n / 10) <= 2


def test_shards_of_odd_rows(spark, data_dir, make_docs):
    check_shards(spark.read.parquet(f"{data_dir}/odd/documents.parquet"), 40)
    shards = check_shards(make_docs([(1, None, None), (1, "é", None), (1, "é", None), (None, "", "a")]), 3)
    assert sorted(r["size"] for own in shards.values() for r in own) == [16, 16, 18, 18]
    assert interleaved_shards(make_docs([(1, "a")]).limit(0), 40).count() == 0
