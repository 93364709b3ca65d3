"""Remove bad lines first, then reject documents that lost too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.llm.staging import fields
from achatlake.llm.words import BLANKS, count_of, word_list

# Characters that prose rarely uses, and the most of them that a line may have, per character.
MARKS = "!?#*$%&|<>~^=+_{}[]\\"
MOST_MARKS = 0.1
# A single ? or ! that ends a sentence is no such mark. A blank may stand before it, as in French.
SENTENCE_END = r"""(?<=[\p{L}\p{M}\p{N}"'”’»)\]][ \u00a0\u202f]?)[?!](?![?!])(?=["'”’»)\]]*([\s\u00a0\u202f]|$))"""
# Characters that stand between menu entries, and the most of them that a line may have, per word.
SEPARATORS = "|»›•·→"
MOST_SEPARATORS = 0.25
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under the|released under the|copyright (\(c\)|©)|privacy policy|"
    r"terms of (use|service)|cookie (policy|settings)|accept (all )?cookies|enable javascript|"
    r"subscribe to our|sign up for our|skip to (main )?content|click here to)\b")
# Lines of which these phrases are at least this part are boilerplate; longer ones only mention them.
LEAST_BOILERPLATE = 0.2
# Without any of these, no line has too many marks or separators.
_ANY_MARK = r"[!?#*$%&|<>~^=+_{}\[\]\\»›•·→]"
# Documents keep at least this part of their characters.
LEAST_LEFT = 0.7
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
# Words in repeated three-word sequences, at most, in percent.
MOST_REPEATED = 50
# No text has more words than this many bits can count.
_PLACE_BITS = 30


def is_bad_line(line: Column) -> Column:
    """Whether a line is a menu, mostly punctuation, or boilerplate."""
    words = count_of(line, " ") + 1
    marks, most = count_of(line, MARKS), MOST_MARKS * F.length(line)
    phrases = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    # The cheap tests stand first; few lines get to the second ones.
    return (((marks > most) & (marks - F.regexp_count(line, F.lit(SENTENCE_END)) > most))
            | (count_of(line, SEPARATORS) > MOST_SEPARATORS * words)
            | (line.rlike(BOILERPLATE) & (phrases >= LEAST_BOILERPLATE * F.length(line))))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge each document after removing its bad lines.

    Columns: ``document`` (all columns of the input, in a struct), ``cleaned`` (the text without bad
    lines), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with words that equal an
    earlier line), ``n_repeat_words`` (words in three-word sequences that the text has twice or more),
    ``base_failed`` (too few words, or too many repeated) and ``kept``.

    Null and empty texts have no words and fail. Rows are judged alone, so repeated rows fare alike.
    """
    text = F.coalesce("document.text", F.lit(""))
    lines = F.col("lines")
    with_words = F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    good = F.array_join(F.filter(lines, lambda line: ~is_bad_line(line)), "\n")
    measured = (docs.select(F.struct("*").alias("document"))
                .withColumns({"words": word_list(text), "lines": F.split(text, "\n")})
                .withColumns({"n_words": F.size("words").cast("long"),
                              "word_chars": F.length(F.array_join("words", "")),
                              "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), count_of(text, SYMBOLS)).otherwise(0),
                              "with_words": with_words,
                              "cleaned": F.when(text.rlike(_ANY_MARK) | text.rlike(BOILERPLATE), good).otherwise(text),
                              "triples": _triples(F.col("words"))}))
    measured = _with_repeats(measured)
    return (measured
            .withColumn("n_dup_lines", F.size("with_words") - F.size(F.array_distinct("with_words")))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .select("document", "cleaned", "n_words", *(F.col(c).cast("long").alias(c) for c in (
                "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed",
                (~F.col("base_failed") & (F.length("cleaned") >= LEAST_LEFT * F.length(text))).alias("kept")))


def _triples(words: Column) -> Column:
    """A hash for each three-word sequence, in order."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = F.arrays_zip(*(F.slice(words, i, n).alias(k) for i, k in ((1, "a"), (2, "b"), (3, "c"))))
    return F.transform(shifted, lambda t: F.xxhash64(t["a"], t["b"], t["c"]))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: find sequences with equal hashes, then add up the words that they cover.

    A long holds the upper part of a hash and the place, and sorts fast. Equal neighbours are candidates;
    those are sorted again by whole hashes.
    """
    low = (1 << _PLACE_BITS) - 1
    packed = F.sort_array(F.transform("triples", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    pairs = F.arrays_zip(F.col("packed").alias("a"), F.slice("packed", 2, F.size("packed")).alias("b"))
    same = F.filter(pairs, lambda p: F.shiftright(p["a"], _PLACE_BITS) == F.shiftright(p["b"], _PLACE_BITS))
    places = F.array_distinct(F.concat(F.col("same.a"), F.col("same.b")))
    placed = F.sort_array(F.transform(places, lambda p: F.struct(
        F.get("triples", p.bitwiseAND(F.lit(low)).cast("int")).alias("hash"),
        p.bitwiseAND(F.lit(low)).cast("int").alias("place"))))
    again = F.size(F.array_distinct("triples")) < F.size("triples")
    neighbours = F.arrays_zip(
        F.col("placed.place").alias("place"), F.col("placed.hash").alias("hash"),
        F.concat(F.array(F.lit(None).cast("long")), F.col("placed.hash")).alias("before"),
        F.slice(F.col("placed.hash"), 2, F.greatest(F.size("placed"), F.lit(1))).alias("after"))
    twice = F.filter(neighbours, lambda t: (t["hash"] == t["before"]) | (t["hash"] == t["after"]))
    steps = F.arrays_zip(F.col("twice").alias("place"), F.concat(F.array(F.lit(-3)), F.col("twice")).alias("last"))
    covered = F.aggregate(steps, F.lit(0), lambda n, s: n + F.coalesce(F.least(s["place"] - s["last"], F.lit(3)) * F.when(
        s["place"].isNotNull(), 1).otherwise(0), F.lit(0)))
    return (rows.withColumn("packed", F.when(again, packed))
            .withColumn("same", F.when(F.col("packed").isNotNull(), same))
            .withColumn("placed", F.when(F.col("same").isNotNull() & (F.size("triples") > 0), placed))
            .withColumn("twice", F.when(F.col("placed").isNotNull(), F.sort_array(F.transform(twice, lambda t: t["place"]))))
            # Filters do not move below a value that depends on the partition. Else the optimizer would put copies of the steps
            # above into a filter on this column, each to run for each word.
            .withColumn("n_repeat_words", F.when(F.spark_partition_id() >= 0, F.coalesce(covered, F.lit(0)))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their bad lines. Keeps all columns."""
    return clean_lines(docs).where("kept").select(fields(docs.columns, text=F.col("cleaned")))


def quality_measures(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document."""
    return clean_lines(docs).select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept")
