import hashlib
import itertools
import random
import re

from achatlake.llm import turn_repair
from achatlake.llm.turn_repair import cheapest_edits, conversation_repairs, judged_turns, repair_digests, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """Least cost and audit over all edits of (role initial, fault) turns, by trying every way within six insertions."""
    best = None

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if best and cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < 6:
            for r in "ua":
                go(i, roles + r, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", inserted)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                go(i + 1, roles + role, cost + more, audit + "K", inserted)
                for r in "ua":
                    go(i + 1, roles + r, cost + 3 + more, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def code(role, fault):
    return turn_repair._CODES[4 * turn_repair._FAULTS.index(fault) + "suao".index(role)]


def test_cheapest_edits_equal_brute_force():
    kinds = [(r, f) for r in "suao" for f in ("", "truncated")] + [("u", "blank")]
    cases = [c for n in range(4) for c in itertools.product(kinds, repeat=n)]
    chance = random.Random(3)
    cases += [[chance.choice(kinds) for _ in range(chance.randint(4, 6))] for _ in range(300)]
    for turns in cases:
        assert cheapest_edits("".join(code(*t) for t in turns)) == brute_force(turns), turns


def test_very_long_conversations_take_no_longer_a_turn():
    long = "s" + "ua" * 20_000 + "a" + "ua" * 20_000
    assert cheapest_edits(long) == (3, "K" * 40_001 + "I" + "K" * 40_001)


def expected(rows, asked):
    """The same report worked out conversation by conversation in plain Python."""
    found = {}
    for conv_id in asked:
        own = sorted((t for t in rows if t[0] == conv_id),
                     key=lambda t: (t[1] is not None, t[1] or 0, (t[2] or "").encode(), (t[3] or "").encode()))
        own = [(t[1], t[2] or "", t[3] or "") for t in own]
        turns, seen = [], set()
        for _, role, text in own:
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault = ("blank" if not words else "duplicate" if (role, text) in seen
                     else "truncated" if words[-1] not in ".!?" else "")
            seen.add((role, text))
            turns.append((role[:1] if role[:1] and role[:1] in "sua" else "o", fault))
        cost, audit = brute_force(turns)
        kept, roles, left = [], "", list(own)
        for letter in audit:
            turn = left.pop(0) if letter != "I" else (None, "", "")
            if letter != "D":
                speaker = {"u": "assistant"}.get(roles[-1:], "user")
                kept.append(f"{turn[1] if letter == 'K' else speaker}:{turn[2]}")
                roles += kept[-1][0]
        numbers = {t[0] for t in own} - {None}
        faults = [f for _, f in turns]
        found[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
                          faults.count("duplicate"), faults.count("truncated"),
                          sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
                          hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return found


def check(spark, rows, more=()):
    turns = spark.createDataFrame(rows, COLUMNS)
    asked = {r[0] for r in rows} | set(more)
    got = repair_digests(turns, spark.createDataFrame([(a,) for a in asked], "conv_id long")).collect()
    assert len(got) == len(asked)
    assert {r[0]: tuple(r)[1:] for r in got} == expected(rows, asked)


def test_odd_conversations(spark, data_dir):
    # Made-up chats with every fault: nulls, blanks, repeats, gaps, unknown speakers, missing and extra turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "cut of"),
            (3, None, None, None), (3, None, "", "x."), (3, 1, "tool", " \t\r\n"), (3, 2, "User", "Who? "),
            (4, 0, "assistant", "é."), (4, 1, "user", "\xa0"), (None, 0, "user", "No id."), (None, 0, "user", "No id."),
            (5, 0, "usher", "Odd initial."), (5, 1, "assistant", "Word " * 50_000 + ".")]
    check(spark, rows, more=[99])
    turns = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/conversations.parquet")
             .select("conv_id", "turn", "role", "text").collect()]
    check(spark, turns)
    empty = spark.createDataFrame([], COLUMNS)
    assert repair_digests(empty, empty).count() == 0


def test_a_conversation_over_many_segments(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", 3)
    # A made-up chat in which every 50th turn is missing.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(400) if i % 50 != 20]
    judged = judged_turns(spark.createDataFrame(rows, COLUMNS))
    repairs = conversation_repairs(judged)
    report = repairs.first()
    assert (report.gaps, report.illegal, report.cost) == (8, 8, 24)
    assert report.audit.count("I") == 8 and len(report.segments) > 20
    turns = repaired_turns(judged, repairs).orderBy("number").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * 200
    assert [t.text for t in turns if t.text] == [r[3] for r in rows]
