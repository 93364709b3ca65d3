"""Column selection and renaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns, in mapping order, under their new names."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])
