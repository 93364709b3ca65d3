"""KPIs as each of many runs reported them, rebuilt from one reading of the landed purchases.

A run sees the rows landed by its clock, and its date limits and outlier bound follow from these. So for each run
another set of rows is valid, and another copy of a purchase may come first. Runs are numbered by their clocks. A
row carries the stretches of runs in which it counts, and totals are taken for each stretch, of which there are few,
before they are handed out to the single runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.config import MAX_AGE_DAYS, OUTLIER_FACTOR, OUTLIER_QUANTILE, as_of_text
from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum
from achatlake.operators.quantiles import quantiles_by_step
from achatlake.plans.metrics import growth_of_last
from achatlake.plans.silver import AMOUNT, PARSED_TS, parsed_population
from achatlake.schemas import KPIS
from achatlake.session import work_folder


def kpis_by_run(bronze: DataFrame, clocks: Sequence[str | dt.datetime | None] = (None,)) -> DataFrame:
    """The KPI row of a run at each clock, with ``run_clock`` and ``rows_landed``, the number of rows it saw.

    A clock of None is the present time. Equal clocks give one row. A run before the first landed row has one too.
    Rows that land after a clock never change its row.
    """
    spark = bronze.sparkSession
    times = sorted({str(as_of_text(c)) for c in clocks})
    rows = parsed_population(bronze.withColumn("run", _runs_before("ingested_at", map(D.clock, times))), carry=["run"])
    landed = (bronze.groupBy(_runs_before("ingested_at", map(D.clock, times)).alias("run")).count()
              .where(F.col("run") < len(times)).select(_stretch("run", len(times) - 1), "count"))
    landed = _each_run(landed).groupBy("run").agg(F.sum("count").alias("rows_landed"))

    # A row can count from its landing and its date on, until it is too old.
    last = _runs_before(PARSED_TS, (D.days_before(t, MAX_AGE_DAYS) for t in times), or_equal=True) - 1
    rows = _stored(rows.where(F.col("run") < len(times)).select(
        "id_achat", "id_client", F.col(AMOUNT).alias("amount"), D.month_start(PARSED_TS).alias("month"), "source_file",
        "line_no", "run", F.greatest("run", _runs_before(PARSED_TS, map(D.clock, times))).alias("first"),
        last.alias("last")), "landed-runs")
    quantiles = quantiles_by_step(rows.select(F.col("amount").alias("x"), _stretch("run", len(times) - 1)), OUTLIER_QUANTILE)
    bounds = {r["step"]: OUTLIER_FACTOR * r["q"] for r in quantiles.collect()}
    bought = _stored(_first_copies(rows, [bounds.get(i, -1.0) for i in range(len(times))]), "purchases-by-run")

    named = spark.createDataFrame(list(enumerate(times)), "run int, clock string")
    found = named.join(landed, "run", "left")
    for part in (_totals(bought), _buyers(bought), _growth(bought),
                 quantiles_by_step(bought.select(F.col("amount").alias("x"), "stretch"), 0.5)
                 .select(F.col("step").alias("run"), F.col("q").alias("montant_median"))):
        found = found.join(part, "run", "left")
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return (found.select("clock", zero("rows_landed", "long"), zero("ca_total", "double"), zero("nb_achats_total", "long"),
                         zero("nb_clients_uniques", "long"), "taux_croissance_mensuel", "montant_median", "montant_std",
                         "montant_min", "montant_max")
            .withColumns({"run_clock": F.col("clock").cast("timestamp_ntz"),
                          "panier_moyen": F.try_divide("ca_total", "nb_achats_total"),
                          "montant_moyen_par_client": F.try_divide("ca_total", "nb_clients_uniques")})
            .select("run_clock", "rows_landed", *KPIS.fieldNames()))


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _runs_before(time: str, limits, or_equal: bool = False) -> Column:
    """How many limits, given in ascending order, lie before a time, or at it. A null time has none before it.

    The place is found by halving, so that many runs cost each row a few comparisons.
    """
    limits = list(limits)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        passed = limits[middle] <= F.col(time) if or_equal else limits[middle] < F.col(time)
        return F.when(passed, search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(limits))


def _stretch(first: str | Column, last: int | Column) -> Column:
    """Runs from ``first`` to ``last``."""
    first = F.col(first) if isinstance(first, str) else first
    return F.struct(first.alias("first"), (F.lit(last) if isinstance(last, int) else last).alias("last")).alias("stretch")


def _each_run(rows: DataFrame) -> DataFrame:
    return rows.withColumn("run", F.explode(F.sequence("stretch.first", "stretch.last")))


def _stretches(runs: Column) -> Column:
    """A sorted array of runs as the stretches that it consists of."""
    starts = F.filter(runs, lambda r: ~F.array_contains(runs, r - 1))
    ends = F.filter(runs, lambda r: ~F.array_contains(runs, r + 1))
    return F.transform(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda s: _stretch(s["first"], s["last"]))


def _first_copies(rows: DataFrame, bounds: list[float]) -> DataFrame:
    """Each purchase with the stretches of runs for which this copy of it is the first valid one."""
    whole = F.array(_stretch("first", F.col("last")))
    limits = F.array(*map(F.lit, bounds))
    allowed = F.filter(F.sequence("first", "last"), lambda r: F.col("amount") <= F.get(limits, r))
    valid = (rows.where((F.col("first") <= F.col("last")) & (F.col("amount") <= max(bounds)))
             .withColumn("stretch", F.explode(F.when(F.col("amount") <= min(bounds), whole).otherwise(_stretches(allowed)))))
    copy = F.struct("source_file", "line_no", "id_client", "amount", "month")
    # The first copy of each stretch is found before copies meet, so that an id with very many has few left.
    firsts = (valid.groupBy("id_achat", "stretch").agg(F.min(copy).alias("copy"))
              .groupBy("id_achat").agg(F.array_sort(F.collect_list(F.struct("copy", "stretch"))).alias("copies")))

    def left(copy: Column, i: Column) -> Column:
        """Runs of a copy that no earlier copy has."""
        return F.filter(F.sequence(copy["stretch"]["first"], copy["stretch"]["last"]), lambda r: ~F.exists(
            F.slice("copies", F.lit(1), i), lambda e: r.between(e["stretch"]["first"], e["stretch"]["last"])))

    shared = F.flatten(F.transform("copies", lambda c, i: F.transform(
        _stretches(left(c, i)), lambda s: F.struct(c["copy"].alias("copy"), s.alias("stretch")))))
    return (firsts.select(F.explode(F.when(F.size("copies") == 1, F.col("copies")).otherwise(shared)).alias("c"))
            .select("c.copy.id_client", "c.copy.amount", "c.copy.month", "c.stretch"))


def _totals(bought: DataFrame) -> DataFrame:
    """Revenue, count, deviation and extremes by run. Squared deviations add up over stretches."""
    n = F.count("*").cast("double")
    parts = _each_run(bought.groupBy("stretch").agg(
        exact_sum("amount").alias("ca"), F.count("*").alias("n"), F.avg("amount").alias("mean"),
        (n * F.var_pop("amount")).alias("spread"), F.min("amount").alias("low"), F.max("amount").alias("high")))
    mean = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    spread = F.sum("spread") + F.sum(F.col("n") * F.col("mean") * F.col("mean")) - F.sum("n") * mean * mean
    return parts.groupBy("run").agg(
        exact_sum("ca").alias("ca_total"), F.sum("n").alias("nb_achats_total"), F.min("low").alias("montant_min"),
        F.max("high").alias("montant_max"),
        F.when(F.sum("n") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (F.sum("n") - 1))).alias("montant_std"))


def _buyers(bought: DataFrame) -> DataFrame:
    """Distinct customers by run. A customer's stretches are few, however many purchases there are."""
    own = bought.groupBy("id_client").agg(F.collect_set("stretch").alias("stretches"))
    runs = F.array_distinct(F.flatten(F.transform("stretches", lambda s: F.sequence(s["first"], s["last"]))))
    return own.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("nb_clients_uniques"))


def _growth(bought: DataFrame) -> DataFrame:
    """Growth of the last month with purchases over the one before, by run."""
    months = _each_run(bought.groupBy("stretch", "month").agg(exact_sum("amount").alias("ca")))
    months = months.groupBy("run", "month").agg(exact_sum("ca").alias("ca"))
    return months.groupBy("run").agg(F.collect_list(F.struct("month", "ca")).alias("months")).select(
        "run", growth_of_last(F.col("months")).alias("taux_croissance_mensuel"))
