"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.llm.components import connected_components
from achatlake.llm.staging import ROW_KEY, fields, send_package, stored, with_row_keys

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits that are set in over half of the hashes of all ``shingle``-word sequences, repeats included.

    A-Z count as lower case. A text with fewer words is one sequence; one without words gives 0.
    """
    words = (text or "").encode().lower().split()  # for bytes, both go by ASCII only
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """:func:`fingerprint` of a text column, as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``max_bits`` bits.

    Columns: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the group's smallest doc_id. Null
    and empty texts have fingerprint 0 and link like others. Repeated rows are kept. A row without a
    doc_id joins its group, but never names it: if the group has no id, ``component_id`` is null. Other
    columns are ignored.
    """
    send_package(docs)
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    members = _group_members(marked, F.col("doc_id"), max_bits)
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _group_members(marked: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` with the smallest ``value`` of its rows as ``first``, and its group's ``root``."""
    heads = marked.groupBy("fingerprint").agg(F.min(value).alias("first"))
    roots = stored(connected_components(close_fingerprints(heads.select("fingerprint"), max_bits)), "fingerprints")
    members = (heads.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    return stored(members, "fingerprints")


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other, if not pair by pair.

    Fingerprints are split into ``max_bits + 2`` blocks. Two that differ in at most ``max_bits`` bits agree
    on two blocks at least, so the candidates are those that share a pair of blocks with another one.
    Within such a group, two are close if one pattern of the remaining bits is within half the distance
    of both. Each therefore lists the patterns near it, and whoever lists the same pattern links to the
    smallest lister, after a check of their distance. A group of any size so costs rows in proportion
    to its members, not to its pairs. Distances must halve evenly, so ``max_bits`` is 0 or 2.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    cuts = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks = [signed(a | b) for i, a in enumerate(blocks) for b in blocks[i + 1:]]
    keyed = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    keyed = stored(keyed.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))), "fingerprint-blocks")
    shared = keyed.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = F.array(*(F.lit(signed(1 << i)) for i in range(BITS)))
    near = F.array(F.col("fingerprint"))
    if max_bits:
        near = F.concat(near, F.transform(F.filter(flips, lambda f: f.bitwiseAND(F.col("mask")) == 0),
                                          lambda f: F.col("fingerprint").bitwiseXOR(f)))
    listed = keyed.join(shared, ["mask", "block"]).select("fingerprint", "mask", F.explode(near).alias("pattern"))
    listed = stored(listed, "fingerprint-blocks")
    first = (listed.groupBy("mask", "pattern").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (listed.join(first, ["mask", "pattern"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= max_bits)
            .where("fingerprint <> first")
            .select(F.col("fingerprint").alias("a"), F.col("first").alias("b")).distinct())


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group, the one with the smallest doc_id, with all its columns.

    Of rows that share this doc_id one stays, and so does one row of a group in which none has a doc_id.
    """
    send_package(docs)
    rows = with_row_keys(docs, "near-duplicates")
    marked = stored(rows.select("document.doc_id", ROW_KEY, fingerprints(F.col("document.text"), shingle).alias("fingerprint")),
                    "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    kept = (_group_members(marked, place, max_bits).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first")[ROW_KEY].alias("_kept")))
    return rows.join(kept, F.col(ROW_KEY) == F.col("_kept"), "left_semi").select(fields(docs.columns))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints as 16 hexadecimal digits."""
    return (near_duplicate_groups(docs)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))
