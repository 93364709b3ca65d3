from itertools import product

from achatlake.llm.toxicity import TermAutomaton, TermCounter, learn_toxicity, toxicity_scores


def edits_to_beginning(term, word):
    """Fewest edits from the term to any beginning of the word."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for i, letter in enumerate(word, 1):
        new = [i]
        for j, other in enumerate(term, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
        row = new
        best = min(best, row[-1])
    return best


def test_automaton_equals_edit_distances():
    terms = ["abcab", "abba", "babab", "ccabca"]
    automaton = TermAutomaton(terms)
    for word in map("".join, product("abc", repeat=6)):
        found = [d for t in terms for d in [edits_to_beginning(t, word)] if d == 0 or d == 1 and len(t) >= 5]
        assert automaton.edits(word) == min(found, default=None), word


def test_quotations_are_told_from_abuse():
    counter = TermCounter(["nitwit"])  # a made-up list of one mild term
    assert counter.count("you nitwit, you nitwyt!") == (1, 1, 0)
    assert counter.count('he said "nitwit" to me') == (0, 0, 1)
    assert counter.count("the word nitwit is old") == (0, 0, 1)
    assert counter.count(None) == counter.count("") == counter.count("a fine day") == (0, 0, 0)


def test_terms_after_marks_inside_a_word_count():
    counter = TermCounter(["nitwit"])  # a made-up list of one mild term
    assert counter.count("l'nitwit you/nitwit half-nitwyt 100nitwits") == (3, 1, 0)
    assert counter.count("nitwit/nitwit") == (2, 0, 0)
    assert counter.count("n-itwit nit-wit") == (0, 2, 0)
    assert counter.count("a.b/c-d'e " * 3 + "x." * 50_000) == (0, 0, 0)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert len(toxic) > 50
    # About a tenth of the texts labelled toxic hold no abusive word at all.
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.005 * len(rows)


def test_odd_rows_and_missing_labels(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (None, "x"), (2, ""), (3, "y " * 100_000)])
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert learn_toxicity(docs.selectExpr("doc_id", "text", "1 toxic").limit(0)).terms == ()
