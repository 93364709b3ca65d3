"""Score texts for toxicity by abusive terms, misspelled ones included, and the words around them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.llm.memory import Memory
from achatlake.llm.staging import send_package, stored

# Most labelled texts that the lexicon and the weights are learned from.
MOST_EXAMPLES = 12_000
# Lexicon terms are word beginnings of these lengths that at least so many toxic texts have for each clean one.
STEM, LONGEST, LEAST_RATIO = 4, 12, 8
# Terms from this length on are also found with one letter changed, missing or added.
FUZZY_LENGTH = 5
# Longer words, such as addresses and encoded data, hardly come again.
LONGEST_REMEMBERED = 40
# Words on either side that tell a quotation from abuse.
WINDOW = 6
REPORTING = frozenset("said says wrote writes called calls quoted quote quotes word words term insult insults slur".split())
QUOTES = "\"“”„«»‘’'`"
FEATURES = ("plain", "misspelled", "quoted")


@dataclass
class TermAutomaton:
    """Finds the terms that a word starts with, give or take one edit.

    A trie holds the terms. A state is the set of trie nodes that the letters read so far can have led
    to, with the edits each has used: the intersection of the trie with the terms' Levenshtein automata.
    States and their steps are worked out when a word first needs them.
    """

    terms: Iterable[str]
    steps: dict[frozenset, dict[str, frozenset]] = field(default_factory=dict)

    def __post_init__(self):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.fuzzy: set[int] = {0}
        for term in self.terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                if len(term) >= FUZZY_LENGTH:
                    self.fuzzy.add(node)
            self.ends[node] = len(term)
        self.start = self._closed({(0, 0)})

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """Add the places reached by leaving out a letter."""
        skipped = {(child, 1) for node, edits in places if not edits
                   for child in self.children[node].values() if child in self.fuzzy}
        return frozenset(places | {(n, e) for n, e in skipped if (n, 0) not in places})

    def step(self, state: frozenset, letter: str) -> frozenset:
        known = self.steps.setdefault(state, {})
        if letter not in known:
            places = {(self.children[n][letter], e) for n, e in state if letter in self.children[n]}
            for node, edits in state:
                if not edits:
                    places |= {(c, 1) for c in self.children[node].values() if c in self.fuzzy}
                    if node in self.fuzzy:
                        places.add((node, 1))
            known[letter] = self._closed(places)
        return known[letter]

    def edits(self, word: str) -> int | None:
        """Fewest edits to a term at the start of the word: 0, 1, or None if there is none."""
        state, best = self.start, None
        for letter in word:
            state = self.step(state, letter)
            if not state:
                break
            for node, edits in state:
                if node in self.ends and (not edits or self.ends[node] >= FUZZY_LENGTH):
                    if not edits:
                        return 0
                    best = 1
        return best

    def can_start(self, beginning: str) -> bool:
        """Whether a word with this beginning can hold a term."""
        state, seen = self.start, False
        for letter in beginning:
            state = self.step(state, letter)
            seen = seen or any(n in self.ends for n, _ in state)
        return seen or bool(state)


class TermCounter:
    """Counts a text's terms: plain, misspelled, and those that are quoted or reported.

    A term starts a run of letters, which may follow an apostrophe, a hyphen or the like inside a word.
    Few words get past their first letters, and what is known of those is remembered.
    """

    def __init__(self, terms: Iterable[str]):
        terms = list(terms)
        self.automaton = TermAutomaton(terms)
        self.reach = max(map(len, terms), default=0) + 1  # letters that a term can take up with one added
        self.beginnings = Memory(self.automaton.can_start)
        self.words = Memory(self._terms_in, worth=lambda word: len(word) <= LONGEST_REMEMBERED)

    def count(self, text: str | None) -> tuple[int, int, int]:
        words = (text or "").lower().split()
        beginnings, known = self.beginnings, self.words
        counts = [0, 0, 0]
        for i, found in [(i, known[w]) for i, w in enumerate(words) if not w.isalpha() or beginnings[w[:STEM]]]:
            if found:
                quoted = self._is_quoted(words, i)
                for edits in found:
                    counts[2 if quoted else edits] += 1
        return tuple(counts)

    def _terms_in(self, word: str) -> tuple[int, ...]:
        """The edits of each term in a word. A term that goes on past its run of letters takes up the next run."""
        word = _EDGES.sub("", word)
        found, taken = [], False
        for run in _RUNS.finditer(word):
            rest = word[run.start():run.start() + self.reach]
            edits = self.automaton.edits(rest) if not taken and self.beginnings[rest[:STEM]] else None
            taken = edits is not None and self.automaton.edits(run[0]) is None
            if edits is not None:
                found.append(edits)
        return tuple(found)

    @staticmethod
    def _is_quoted(words: list[str], at: int) -> bool:
        before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
        opened = any(w[0] in QUOTES for w in (*before, words[at]))
        closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES and w.rstrip(".,;:!?") for w in (words[at], *after))
        return opened and closed or any(_EDGES.sub("", w) in REPORTING for w in (*before, *after))


_EDGES = re.compile(r"^\W+|\W+$")
_RUNS = re.compile(r"[^\W\d_]+|[\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Terms and the weights of their counts; the first weight stands alone."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """``score`` from 0 to 1 and the counts it rests on, in a struct."""
        counts = term_counts(text, self.terms)
        total = F.lit(self.weights[0])
        for weight, name in zip(self.weights[1:], FEATURES):
            total += weight * F.log1p(counts[name])
        return F.struct((1 / (1 + F.exp(-total))).alias("score"), *(counts[n].alias(n) for n in FEATURES))


def term_counts(text: Column, terms: tuple[str, ...]) -> Column:
    """How often each kind of term occurs in the whole text, in a struct; all zero for null and empty texts."""
    counters: list[TermCounter] = []

    @F.pandas_udf(", ".join(f"{n} long" for n in FEATURES))
    def count(texts: pd.Series) -> pd.DataFrame:
        if not counters:
            counters.append(TermCounter(terms))
        return pd.DataFrame([counters[0].count(t) for t in texts], columns=list(FEATURES), dtype="int64")

    return count(text)


def learn_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn from texts (``text``) labelled 0 or 1 (``toxic``).

    Reads at most ``MOST_EXAMPLES`` rows, those with the smallest hashes of their ids (``doc_id``); equal
    texts count once. Terms are word beginnings that toxic texts have far more often than others; weights
    are a logistic regression on the counts. Rows without text or label are left out. Without examples
    nothing is toxic.
    """
    send_package(examples)
    rows = (examples.where("text is not null and toxic is not null")
            .select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("key"))
            .groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("text", "toxic"), "key").alias("row"))
            .select("same", "row.*")).cache()
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    terms = _terms(rows, toxic, clean) if toxic and clean else ()
    counts = rows.select("toxic", term_counts(F.col("text"), terms).alias("counts")).select("toxic", "counts.*")
    table = counts.toPandas().to_numpy(dtype=float)
    rows.unpersist()
    return ToxicityModel(terms, _weights(np.log1p(table[:, 1:]), table[:, 0]))


def _terms(rows: DataFrame, toxic: int, clean: int) -> tuple[str, ...]:
    """Word beginnings that far more toxic than clean texts have.

    Evidence is the log-likelihood ratio against equal frequency. It must exceed what the best of so many
    beginnings would reach by chance.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{{STEM},}}"), F.lit(0)))
    beginnings = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(STEM), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substr(w, F.lit(1), n)))
    counts = (rows.select("toxic", F.explode(F.array_distinct(F.flatten(beginnings))).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    counts = stored(counts, "terms")
    chance = 2 * math.log(max(counts.count(), 2))
    share = toxic / (toxic + clean)
    n = F.col("bad") + F.col("good")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / (n * expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), share) + part(F.col("good"), 1 - share))
    found = {r["term"]: r["bad"] for r in counts.where(
        (evidence > chance) & (F.col("bad") > LEAST_RATIO * F.col("good"))).select("term", "bad").collect()}
    # Of beginnings that occur in nearly the same texts, the longest says most about misspellings.
    chosen = set()
    for term in sorted(found):
        if not any(term[:i] in found for i in range(STEM, len(term))):
            chosen.add(max((t for t in found if t.startswith(term) and found[t] >= 0.9 * found[term]), key=len))
    return tuple(sorted(chosen))


def _weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a slight pull to 0 and one clean text without terms added."""
    x = np.column_stack([np.ones(len(features) + 1), np.vstack([features, np.zeros(features.shape[1])])])
    y = np.append(labels, 0.0)
    pull = np.diag([0.01] + [0.1] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (chance - y) + pull @ weights
        weights -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + pull, slope)
    return tuple(float(w) for w in weights)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from labelled ones outside the held-out fifth."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES))
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
