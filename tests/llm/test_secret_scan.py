import re

from achatlake.llm.secret_scan import LEDGER_SCHEMA, RULES, Rule, scan_versions, secret_digests, without_secrets

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

# All of these secrets are made up for the tests.
TEXTS = ["password = 'hunter2x' and token:abc", "secret=token:abcdefgh", "AKIA" + "Z9" * 8 + " é " + "0af" * 9,
         "API_KEY=" + "ab12" * 8, "", None, "nothing here", "é" * 50 + "apikey: 123456789", "TOKEN=token=abcdefg"]


def expected_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def check(docs, found):
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in found.collect())
    assert got == sorted((str(r.doc_id), expected_spans(r.text)) for r in docs.collect())


def test_spans_equal_a_plain_search(spark, data_dir, make_docs, scratch):
    odd = make_docs([*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0]), (99, "x " * 200_000 + TEXTS[0])])
    check(odd, scan_versions(odd, f"{scratch}/made"))
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
        check(docs, scan_versions(docs, f"{scratch}/{folder}"))
    assert scan_versions(odd.limit(0), f"{scratch}/none").count() == 0


def test_only_unseen_texts_and_rules_are_scanned(spark, make_docs, scratch):
    ledger = f"{scratch}/ledger"
    pairs = lambda: spark.read.schema(LEDGER_SCHEMA).parquet(ledger).count()
    first = make_docs([(1, TEXTS[0]), (2, TEXTS[0]), (3, "clean")])
    scan_versions(first, ledger).count()
    assert pairs() == 2 * len(RULES)
    more = first.union(make_docs([(4, TEXTS[2]), (5, "clean")]))
    check(more, scan_versions(more, ledger))
    assert pairs() == 3 * len(RULES)
    changed = (*RULES[:2], Rule("hex", "[0-9a-f]{40,}", 40))
    assert scan_versions(more, ledger, changed).count() == 5
    assert pairs() == 3 * len(RULES) + 3


def test_digest_counts(make_docs):
    row = secret_digests(make_docs([(1, TEXTS[2])])).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (0, 1, 1)
    assert row.spans == "access:0:20,hex:23:50"


def test_masking_leaves_nothing_to_find(make_docs, scratch):
    docs = make_docs(list(enumerate(TEXTS)))
    masked = without_secrets(docs, f"{scratch}/a")
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == "password = '[SECRET]' and token:abc"
    assert texts[6] == "nothing here" and texts[5] is None and len(texts) == len(TEXTS)
    assert all(not expected_spans(t) for t in texts.values())
