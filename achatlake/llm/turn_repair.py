"""Repair conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in pairs.
It is reached by the cheapest edits: keep a turn, give it to the other speaker, delete it, or insert an empty one.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from achatlake.llm.staging import send_package, stored
from achatlake.llm.words import BLANKS

# Costs of edits, and what a turn that was cut off adds unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Where a conversation stands: 0 nothing said, 1 after the system turn, 2 after a user, 3 after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
# Each turn is coded as one letter: faults in order, and for each of them the initials s, u, a and any other.
_FAULTS = ("", "blank", "duplicate", "truncated")
_CODES = "suaoSUAOefghijkl"
# Turns in a row, in the order of all conversations, that are put together at once.
SEGMENT_BITS = 12


def _turn(code: str) -> tuple[str, str]:
    """The fault and the initial that a letter stands for."""
    fault, initial = divmod(_CODES.index(code), 4)
    return _FAULTS[fault], "suao"[initial]


def _edits(state: int, code: str | None) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible in a state before a turn, or None at the end: letter, next state, cost, turns used up."""
    spoken = next((i for i in ("u", "a") if i in _NEXT[state]))
    yield "I", _NEXT[state][spoken], INSERT, 0
    if code is not None:
        fault, initial = _turn(code)
        yield "D", state, DELETE, 1
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            if initial in _NEXT[state]:
                yield "K", _NEXT[state][initial], more, 1
            if initial != spoken:
                yield "R", _NEXT[state][spoken], REROLE + more, 1


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost to repair a conversation given by its turns' codes, and the initials of the edits in order.

    Nodes of the edit lattice are pairs of a place between turns and a state. Two searches run towards each
    other, one from the start and one from the complete states at the end, each always expanding its nearest
    node. When they have met, both go on until no cheaper or equal path can be left. Of all cheapest paths, the
    one with the least initials is then read off: up to the first node of the second search by edits that lead to
    a crossing, and from there by that search's least edits.
    """
    n = len(codes)
    # A turn used up counts one, far less than any cost, so that every step gets on and equal costs stay equal.
    unit = n + 1
    at = lambda i: codes[i] if i < n else None
    back: dict[tuple[int, int], list[tuple[str, tuple[int, int], int]]] = {}

    def forth(node):
        i, state = node
        return [(letter, (i + used, after), cost * unit + used) for letter, after, cost, used in _edits(state, at(i))]

    def sources(node):
        """Edits that lead to a node, from the node before."""
        if node not in back:
            i, state = node
            back[node] = [(letter, (j, before), weight) for j in ((i, i - 1) if i else (i,)) for before in range(4)
                          for letter, after, weight in forth((j, before)) if after == node]
        return back[node]

    ends = [(n, state) for state in _COMPLETE]
    near = {(0, 0): 0}, dict.fromkeys(ends, 0)
    heaps = [(0, (0, 0))], [(0, end) for end in ends]
    done: tuple[dict, dict] = {}, {}
    best = 0 if not n else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        weight, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = weight
        for _, other, step in (sources if side else forth)(node):
            if weight + step < near[side].get(other, weight + step + 1):
                near[side][other] = weight + step
                heapq.heappush(heaps[side], (weight + step, other))
            if other in near[1 - side]:
                met = weight + step + near[1 - side][other]
                best = met if best is None else min(best, met)

    # Nodes of the first search that lie on a cheapest path, found backwards from where such a path crosses over.
    first, second = done
    crossing = [u for u, weight in first.items()
                if u in second and weight + second[u] == best
                or any(v in second and weight + step + second[v] == best for _, v, step in forth(u))]
    useful, waiting = set(crossing), crossing
    while waiting:
        node = waiting.pop()
        for _, before, step in sources(node):
            if before in first and before not in useful and first[before] + step == first[node]:
                useful.add(before)
                waiting.append(before)
    audit, node, spent = [], (0, 0), 0
    while node not in ends or spent < best:
        letter, node, step = min(
            (letter, v, step) for letter, v, step in forth(node)
            if v in second and spent + step + second[v] == best or v in useful and first[v] == spent + step)
        audit.append(letter)
        spent += step
    return best // unit, "".join(audit)


def repaired(codes: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after the edits: the place of the old turn, if any, and the new role, if it changes."""
    state, i = 0, 0
    for letter in audit:
        spoken = next(s for s in ("u", "a") if s in _NEXT[state])
        if letter == "K":
            initial = _turn(codes[i])[1]
            yield i, None
            state = _NEXT[state][initial]
        elif letter in "RI":
            yield (i if letter == "R" else None), _ROLES[spoken]
            state = _NEXT[state][spoken]
        i += letter != "I"


def judged_turns(turns: DataFrame) -> DataFrame:
    """A stored table of all turns in order, each with its first fault.

    Columns: ``conv_id``, ``turn``, ``role``, ``text``, ``segment`` and ``nth`` (the turn's place in its
    conversation's part of a segment, from 0) and ``code``. Turns are ordered by turn, nulls first, then by role
    and text. Null roles and texts are empty. A turn is blank without a word, a duplicate if an earlier one has
    the same role and text, and truncated if its last visible character ends no sentence.

    Segments hold a few thousand turns that stand together in the order of all conversations, so a
    conversation of any length is spread over tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role"]
    placed = stored(rows.repartitionByRange(*order, F.left("text", F.lit(100))).sortWithinPartitions(*order, "text")
                    .withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = (placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("said"))
              .agg(F.min("place").alias("first")).select("first"))
    seen = F.rtrim("text", F.lit(BLANKS))
    starts = lambda letter: F.startswith("role", F.lit(letter))
    initial = F.when(starts("s"), 1).when(starts("u"), 2).when(starts("a"), 3).otherwise(4)
    fault = (F.when(seen == "", 1).when(F.col("first").isNull(), 2).when(~F.right(seen, F.lit(1)).isin(*".!?"), 3)
             .otherwise(0))
    segment = F.shiftright("place", SEGMENT_BITS)
    return stored(placed.join(firsts, F.col("place") == F.col("first"), "left")
                  .select("conv_id", "turn", "role", "text", segment.alias("segment"), "place",
                          F.substr(F.lit(_CODES), 4 * fault + initial, F.lit(1)).alias("code"))
                  .withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "segment").orderBy("place")) - 1)
                  .drop("place"), "judged-turns")


def conversation_repairs(judged: DataFrame) -> DataFrame:
    """What is wrong with each conversation of :func:`judged_turns`, and its cheapest repair.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` (turns with that fault), ``illegal`` (neighbouring turns whose roles do not
    follow each other), ``cost``, ``audit`` (a letter for each edit: keep, re-role, delete, insert), and
    ``segments`` with the turns' codes. A long conversation comes together as one letter for each turn.
    """
    send_package(judged)
    parts = judged.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list(F.struct("nth", "code"))).alias("turns"))
    segments = F.array_sort(F.collect_list(F.struct("segment", F.array_join("turns.code", "").alias("codes"))))
    numbers = judged.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def repair(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_report(codes) for codes in conversations], columns=[
            "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return (parts.groupBy("conv_id").agg(segments.alias("segments"))
            .join(numbers, F.col("conv_id").eqNullSafe(F.col("of")))
            .select("conv_id", "gaps", repair(F.array_join("segments.codes", "")).alias("found"), "segments")
            .select("conv_id", "gaps", "found.*", "segments"))


def _report(codes: str) -> tuple:
    """Faults by kind, pairs out of order, and the cheapest edits."""
    faults, initials = zip(*map(_turn, codes))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*map(faults.count, _FAULTS[1:]), illegal, *cheapest_edits(codes))


def repaired_turns(judged: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``number`` from 0, ``role`` and ``text``.

    Both tables come from the functions above. Conversations of which nothing is left have no rows.
    """
    send_package(judged)

    @F.udf("array<struct<segment: long, nth: int, role: string>>")
    def edited(segments, audit):
        places = [(s.segment, i) for s in segments for i in range(len(s.codes))]
        codes = "".join(s.codes for s in segments)
        return [(*(places[i] if i is not None else (None, None)), role) for i, role in repaired(codes, audit)]

    new = repairs.select("conv_id", F.posexplode(edited("segments", "audit")).alias("number", "new"))
    old = judged.select(F.col("conv_id").alias("of"), "segment", "nth", F.col("role").alias("said_by"), "text")
    same = (F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("new.segment") == F.col("segment"))
            & (F.col("new.nth") == F.col("nth")))
    return new.join(old, same, "left").select("conv_id", "number", F.coalesce("new.role", "said_by").alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and SHA-256 of the repaired turns for each ``conv_id`` of ``conversations``.

    A turn counts as ``role:text``; line breaks join them. Conversations without turns have no faults and no
    edits. Turns are hashed as they stream by, so a conversation need not fit in memory.
    """
    judged = judged_turns(turns)
    repairs = stored(conversation_repairs(judged), "turn-repairs")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            ended = []
            for conv_id, number, role, text in zip(*(batch.column(c).to_pylist()
                                                     for c in ("conv_id", "number", "role", "text"))):
                if number == 0:
                    if sha:
                        ended.append((current, sha.hexdigest()))
                    current, sha = conv_id, hashlib.sha256()
                sha.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield _digest_batch(ended)
        if sha:
            yield _digest_batch([(current, sha.hexdigest())])

    hashes = (repaired_turns(judged, repairs).repartition("conv_id").sortWithinPartitions("conv_id", "number")
              .mapInArrow(digest, "digest_of long, sha string"))
    known = conversations.select(F.col("conv_id").alias("asked")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (known.join(repairs, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
            .join(hashes, F.col("asked").eqNullSafe(F.col("digest_of")), "left")
            .select(F.col("asked").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["digest_of", "sha"])
