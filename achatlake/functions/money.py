"""Order-independent sums of money.

A distributed sum of doubles depends on how rows are split. Summing through a
decimal makes the total exact for amounts with up to ``scale`` decimals, so
every run and every partitioning gives the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SCALE = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, scale: int = MONEY_SCALE) -> Column:
    """The amount as a decimal, to be summed exactly in several steps."""
    return _col(c).cast(DecimalType(38, scale))


def exact_sum(c, scale: int = MONEY_SCALE) -> Column:
    """Sum as a double, accumulated exactly in a decimal; null when empty."""
    return F.sum(money(c, scale)).cast("double")


def exact_total(c, scale: int = MONEY_SCALE) -> Column:
    """Like exact_sum, but 0 for no rows."""
    return F.coalesce(exact_sum(c, scale), F.lit(0.0))
