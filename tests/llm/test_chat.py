import hashlib

from achatlake.llm.chat import conversation_digests, read_windows, training_windows

COLUMNS = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    by_conv = {}
    for r in rows:
        by_conv.setdefault(r.conv_id, []).append(r)
    found = {}
    for conv_id, turns in by_conv.items():
        turns.sort(key=lambda r: (r.turn is not None, r.turn or 0, (r.role or "").encode(), (r.text or "").encode()))
        said = "".join(f"{r.role or ''}\n{r.text or ''}\n" for r in turns)
        learned = "".join(r.text or "" for r in turns if r.role == "assistant")
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        found[conv_id] = (len(turns), sha(said), len(learned), sha(learned))
    return found


def check(conversations):
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in conversation_digests(conversations).collect()}
    assert got == expected_digests(conversations.collect())


def test_read_back_equals_the_turns(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet"))


def test_control_strings_and_odd_rows(spark):
    # Made-up turns: control strings in texts and roles, nulls, repeated rows, and a very long text.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> <\\s>[\INST]<s>[INST"),
            (1, 2, "<s>x[INST]", "$1 \\1 é\r\n"), (2, None, None, None), (2, 0, "assistant", None),
            (2, 0, "assistant", None), (None, 0, "assistant", "x" * 100_000), (3, 0, "system", "only")]
    check(spark.createDataFrame(rows, COLUMNS))
    assert conversation_digests(spark.createDataFrame([], COLUMNS)).count() == 0


def test_windows_keep_budget_system_turn_and_history(spark):
    # A made-up chat with turns of very different length.
    rows = [(7, 0, "system", "be kind")] + [
        (7, i, ("user", "assistant")[i % 2], f"{i} " * (1 + 37 * i % 190)) for i in range(1, 200)]
    budget, history = 256, 64
    windows = read_windows(training_windows(spark.createDataFrame(rows, COLUMNS), budget, history))
    windows = windows.orderBy("window").collect()
    tokens = lambda text: -(-len(text) // 4) + 4
    new = []
    for w in windows:
        assert w.text.startswith("<s>system[INST]be kind</s>")
        shown = [p.partition("[INST]")[2] for p in w.text.split("</s>")[:-1]]
        assert sum(map(tokens, shown)) <= budget or max(map(tokens, shown)) > (budget - history) / 2 - 10
        repeated = shown[1:w.n_repeated]
        assert sum(map(tokens, repeated)) <= history
        if repeated:
            assert repeated == [t.text for t in new[-len(repeated):]]
        new += w.turns
        assert w.learned == [t.text for t in w.turns if t.role == "assistant"]
    assert [(t.role, t.text) for t in new] == [r[2:] for r in rows]
    assert len(windows) > 10 and any(w.n_repeated > 1 for w in windows)
