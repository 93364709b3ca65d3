"""Headed UTF-8 CSV tables.

Quotes are escaped by doubling, leading and trailing spaces are kept on
write, and null is written as an empty unquoted field while empty text is
written as "" so that the two stay distinct on the way back.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from achatlake.functions.values import null_if_token

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}

# Spark's reader turns any field equal to nullValue into null, quoted or
# not. A quoted empty field is therefore read as this marker first and turned
# back into empty text, while an unquoted empty field stays null.
EMPTY_MARKER = "\u0001<empty>\u0001"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "emptyValue": EMPTY_MARKER,
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, replacing any previous copy by default.

    Dates are written as yyyy-MM-dd.
    """
    (df.write.mode(mode).options(**WRITE_OPTIONS)
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV folder, binding columns by header name.

    Without a schema every column is text. ``multiline`` (the default) allows
    quoted line breaks; each file is then read by one task, which suits
    folders written by Spark (one file per partition). Pass False for a few
    very large landed files without line breaks, so they are split.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    raw = reader.option("inferSchema", "false").csv(path)
    text = raw.select(*[F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])
    if schema is None:
        return text
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])



# Types in widening order, each with the texts that fit it. A column takes the first type that all its values fit.
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COLUMN_TYPES = ("bigint", "double", "string")


class ColumnType(NamedTuple):
    """What the values of a column have in common."""

    name: str
    data_type: str
    n_values: int


def infer_types(text: DataFrame) -> list[ColumnType]:
    """The narrowest of bigint, double and string that all values of each text column fit.

    Every value is looked at, in one pass that keeps a count and a maximum for each column. Missing-value tokens
    count as null and do not matter; a column without values is a string. Dates stay strings.
    """
    def width(value: Column) -> Column:
        return (F.when(value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(), 0)
                .when(value.rlike(_DECIMAL), 1).otherwise(2))

    found = []
    for name in text.columns:
        value = null_if_token(text[f"`{name}`"])
        found += [F.count(value), F.max(F.when(value.isNotNull(), width(value)))]
    row = text.agg(*(c.alias(f"c{i}") for i, c in enumerate(found))).first()
    return [ColumnType(name, COLUMN_TYPES[2 if widest is None else widest], n)
            for name, n, widest in zip(text.columns, row[::2], row[1::2])]


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> tuple[DataFrame, list[ColumnType]]:
    """The rows of a headed CSV folder in the types that their values allow, and these types."""
    text = read_csv(spark, path, multiline=multiline)
    types = infer_types(text)
    return text.select(*(null_if_token(text[f"`{t.name}`"]).cast(t.data_type).alias(t.name) for t in types)), types
