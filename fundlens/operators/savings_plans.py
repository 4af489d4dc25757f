"""Monthly savings plans compared with a single purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.asof import as_of

#: Newton steps for the yearly rate; each doubles the right digits once close.
STEPS = 15


def _daily_rate(multiple: Column, days: Column, n: int) -> Column:
    """The g at which ``n`` payments, each grown by exp(g * days), add up to ``multiple`` payments.

    The sum is convex in g, and the first guess, the rate over the mean number
    of days, never lies below the solution; from there Newton's steps fall to it.
    """
    mean = F.aggregate(days, F.lit(0.0), lambda s, d: s + d) / n
    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope"))

    def step(g: Column, _: Column) -> Column:
        grown = F.aggregate(
            days, zero, lambda s, d: F.struct((s["sum"] + F.exp(g * d)).alias("sum"), (s["slope"] + d * F.exp(g * d)).alias("slope")), lambda s: (s["sum"] - multiple) / s["slope"]
        )
        return g - grown

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.log(multiple / n) / mean, step)


def sip_vs_lumpsum(observed: DataFrame, months: int = 36) -> DataFrame:
    """Return of a monthly plan and of a single purchase, per fund and start month.

    The plan buys for the same amount on the first day of ``months`` months
    and sells on the first day of the month after.  ``observed`` has a NAV per
    fund and date, in force until the next one.  Only the first days of months
    are priced.
    """
    ranges = observed.groupBy("amfi_code").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    start = F.when(F.dayofmonth("first") == 1, F.col("first")).otherwise(F.trunc(F.add_months("first", 1), "month"))
    ranges = ranges.withColumn("start", start).where("start <= last")
    firsts = ranges.select("amfi_code", F.explode(F.sequence("start", "last", F.expr("interval 1 month"))).alias("date"))
    w = Window.partitionBy("amfi_code").orderBy("date")
    priced = as_of(firsts, observed, "amfi_code", "nav").select(
        "amfi_code",
        "date",
        F.sum(1 / F.col("nav")).over(w.rowsBetween(0, months - 1)).alias("units"),
        F.col("nav").alias("first_nav"),
        F.lead("nav", months).over(w).alias("last_nav"),
        F.lead("date", months).over(w).alias("end"),
    )
    priced = priced.where("end is not null").withColumn("multiple", F.col("units") * F.col("last_nav"))
    days = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.date_diff("end", F.add_months("date", k)).cast("double"))
    priced = priced.withColumn("days", days)
    return priced.select(
        "amfi_code",
        F.date_format("date", "yyyy-MM").alias("start_month"),
        (F.col("multiple") / months - 1).alias("sip_gain"),
        F.expm1(365 * _daily_rate(F.col("multiple"), F.col("days"), months)).alias("sip_return"),
        (F.pow(F.col("last_nav") / F.col("first_nav"), 365 / F.date_diff("end", "date")) - 1).alias("lumpsum_return"),
    )
