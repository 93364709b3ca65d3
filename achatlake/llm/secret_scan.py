"""Find secrets in every version of every text, scanning each distinct text once for each rule."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from achatlake.llm.staging import fields, stored
from achatlake.session import work_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    least: int
    group: int = 0

    @property
    def version(self) -> str:
        """Changes with the rule, so that texts are scanned anew after an edit."""
        return f"{self.name}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
MASK = "[SECRET]"
LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: long, end: long>>"


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets of each row of ``versions`` (columns ``doc_id`` and ``text``), one row for each.

    The ledger at path ``ledger`` names texts by their SHA-256 and holds which rule versions have scanned
    them, with what result. Only pairs that it lacks are scanned, each on one copy of the text, and
    appended; the findings then go to all rows that hold the text. A run that stops before the append
    leaves the ledger as it was, and a pair that two runs have both added counts once.

    Returns ``doc_id`` and ``spans``: structs of ``start``, ``kind`` (the rule's place in ``rules``), and
    ``end``, in code points, end exclusive, sorted. Null texts are empty, repeated rows are kept, and other
    columns are ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = versions.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    paths = stored(named.select("doc_id", "blob"), "secret-paths")
    current = [r.version for r in rules]
    seen = (_read_ledger(spark, ledger).where(F.col("rule").isin(current))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    wanted = F.array(*map(F.lit, current))
    todo = (paths.groupBy("blob").agg(F.min("doc_id").alias("copy"))
            .join(seen, "blob", "left")
            .select(F.col("blob").alias("new"), "copy",
                    F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo"))
            .where(F.size("todo") > 0))
    unseen = named.join(todo, F.col("doc_id").eqNullSafe(F.col("copy")) & (F.col("blob") == F.col("new")))
    _scan(unseen, rules).write.mode("append").parquet(ledger)
    found = (_read_ledger(spark, ledger)
             .where(F.col("rule").isin(current) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"])
             .select("blob", F.array_position(wanted, F.col("rule")).cast("int").alias("kind"), F.explode("spans").alias("at"))
             .groupBy("blob")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("at.start").alias("start"), (F.col("kind") - 1).alias("kind"),
                                                       F.col("at.end").alias("end")))).alias("spans")))
    none = F.array().cast("array<struct<start: long, kind: int, end: long>>")
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger; empty before its first use."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows of texts, for the rules that each one's ``todo`` names.

    Spark finds matches but not where they are, so positions are sums over the text between matches.
    """
    found = F.array(*(F.when(F.array_contains("todo", r.version), F.struct(
        F.lit(r.version).alias("rule"), _lengths(F.col("text"), r).alias("matches"))) for r in rules))
    one = (texts.select("blob", F.explode(F.array_compact(found)).alias("scan"))
           .select("blob", "scan.rule", F.posexplode_outer("scan.matches").alias("nth", "match"))
           .repartition("blob", "rule")
           .dropDuplicates(["blob", "rule", "nth"]))  # repeated rows bring the same text again
    so_far = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.version, r.least)))
    return (one.withColumn("end", end)
            .groupBy("blob", "rule")
            .agg(F.array_sort(F.collect_list(F.when(
                F.col("match.value") >= F.try_element_at(least, F.col("rule")),
                F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")))).alias("spans")))


def _matches(text: Column, rule: Rule) -> Column:
    """Each match with the text before it and its group; the text after the last match comes with nulls."""
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), every(0).alias("match"),
                        every(rule.group).alias("value"))


def _lengths(text: Column, rule: Rule) -> Column:
    lengths = F.transform(_matches(text, rule), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("length"), F.length(m["value"]).alias("value")))
    return F.when(text.rlike(rule.pattern), F.filter(lengths, lambda m: m["length"].isNotNull()))


def without_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents with every found secret replaced by a mask. Keeps all rows and columns.

    Texts without findings stay as they are. In an assignment, the name stays and the value goes.
    """
    hits = (scan_versions(docs, ledger, rules).where(F.size("spans") > 0)
            .select(F.col("doc_id").alias("_hit")).distinct())
    text = F.col("document.text")
    for rule in rules:
        text = _masked(text, rule)
    text = F.when(F.col("_hit").isNotNull() | F.col("document.doc_id").isNull(), text).otherwise(F.col("document.text"))
    return (docs.select(F.struct("*").alias("document"))
            .join(hits, F.col("document.doc_id").eqNullSafe(F.col("_hit")), "left")
            .select(fields(docs.columns, text=text)))


def _masked(text: Column, rule: Rule) -> Column:
    def safe(m: Column) -> Column:
        name = F.substr(m["match"], F.lit(1), F.length(m["match"]) - F.length(m["value"]))
        return F.concat(m["gap"], F.when(m["match"].isNull(), "").when(F.length(m["value"]) < rule.least, m["match"])
                        .otherwise(F.concat(name, F.lit(MASK))))

    return (F.when(text.rlike(rule.pattern), F.array_join(F.transform(_matches(text, rule), safe), ""))
            .otherwise(text))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of each document, from a new ledger.

    ``spans`` lists kind:start:end by start; ``base_sha256`` is its SHA-256.
    """
    spans = scan_versions(docs, work_folder(docs.sparkSession, "secret-ledger"))
    names = F.array(*(F.lit(r.name) for r in RULES))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return (spans.select("doc_id", *(count(i).alias(f"n_{r.name}") for i, r in enumerate(RULES)), listed.alias("spans"))
            .withColumn("base_sha256", F.sha2("spans", 256)))
