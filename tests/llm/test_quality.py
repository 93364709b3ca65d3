import re
from collections import Counter

from achatlake.llm.quality import clean_documents, quality_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    covered = {j for i, t in enumerate(triples) if often[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def check(docs):
    rows = quality_measures(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in rows)
    assert got == Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in rows)


def test_measures_equal_a_plain_count(spark, data_dir, make_docs):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(f"{data_dir}/{folder}/documents.parquet"))
    check(make_docs([(1, None), (2, ""), (2, ""), (None, "a b"), (3, "a a a a"), (4, "x y z\n\r\nx y z\n \n x y z"),
                     (5, "é ü " * 30), (6, " ".join(map(str, range(100_000))) + " 5 6 7")]))
    assert quality_measures(make_docs([(1, "a")]).limit(0)).count() == 0


def test_verdicts_follow_the_quality_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = quality_measures(spark.read.parquet(f"{folder}/documents.parquet")).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    assert len(rows) > 200
    assert sum(r.kept == (r.quality == 1) for r in rows) / len(rows) > 0.98


def test_bad_lines_go_and_good_documents_stay(make_docs):
    prose = [" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(12)]
    bad = ["Home | News | Sport | About | Contact", "Licensed under the Apache License, Version 2.0.", "BUY!! NOW!! CHEAP!!"]
    docs = make_docs([(1, "\n".join(prose[:6] + bad + prose[6:])), (2, "\n".join(prose[:5] + bad * 8)), (3, None)])
    kept = clean_documents(docs).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, "\n".join(prose))]
    assert clean_documents(docs).columns == docs.columns


def test_short_questions_and_mentioned_phrases_stay(make_docs):
    prose = " ".join(f"word{i}" for i in range(80))
    article = f"{prose} The court then read the privacy policy aloud."
    talk = "\n".join([prose, "Why not?", "Stop!", "Quoi ?", '"Who?"'])
    noise = "\n".join([prose, "Why???", "? ? ?", "Privacy policy", "a=?b"])
    kept = clean_documents(make_docs([(1, article), (2, talk), (3, noise)])).collect()
    assert {r.doc_id: r.text for r in kept} == {1: article, 2: talk, 3: prose}
