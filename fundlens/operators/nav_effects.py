"""What daily NAVs mean for single investors: units owed after corrections, and expenses borne."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.asof import as_of, in_force, values_by_month
from fundlens.operators.lookthrough import LEAST_UNITS


def units_due_after_correction(txns: DataFrame, observed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Transactions priced at a NAV that ``corrected`` changes, and the units to settle.

    ``units_due`` is positive where units are owed to the investor.  Both NAV
    tables hold a row per fund and date, each in force until the next one.
    They are compared by fund and month first: only transactions of months
    with a correction are looked at.
    """
    named = lambda nav, name: values_by_month(nav, "amfi_code", "nav").select(
        "amfi_code", "_month", F.array_sort("_values").alias(name), F.col("_until").alias(f"{name}_until")
    )
    changed = named(observed, "old").join(named(corrected, "new"), ["amfi_code", "_month"]).where("old != new")
    rows = txns.where("transaction_date is not null").withColumn("_month", F.trunc("transaction_date", "month")).join(changed, ["amfi_code", "_month"])
    rows = rows.withColumn("old_nav", in_force("transaction_date", "old", "old_until")).withColumn("new_nav", in_force("transaction_date", "new", "new_until"))
    rows = rows.where(F.abs(F.col("new_nav") - F.col("old_nav")) > 1e-9 * F.col("old_nav"))
    more = F.col("amount") / F.col("new_nav") - F.col("amount") / F.col("old_nav")
    due = F.when(F.col("transaction_type") == "Redemption", -more).otherwise(more)
    return rows.select("transaction_id", "investor_id", "amfi_code", "transaction_date", "old_nav", "new_nav", due.alias("units_due"))


def expenses_borne(txns: DataFrame, filled: DataFrame, ratios: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Fund expenses that each investor bore, per fund and calendar year.

    ``filled`` has a NAV for every day of a fund, ``ratios`` an
    ``expense_ratio_pct`` per fund and ``date``, in force until the next one;
    ``first`` is the date of the earliest ratio and ``last`` that of the latest NAV.

    A fund's days are summed up once, as running totals.  While an investor's
    units stay the same, what they bore is those units times the difference of
    two totals, so no row is made for an investor's single days.
    """
    day = Window.partitionBy("amfi_code").orderBy("date")
    rated = as_of(filled.where(F.col("date") >= F.lit(first)).select("amfi_code", "date", "nav"), ratios, "amfi_code", "expense_ratio_pct", until=last)
    cost = F.col("nav") * F.col("expense_ratio_pct") / 100 / 365
    totals = F.struct(F.count("*").over(day).alias("days"), F.sum("nav").over(day).alias("value"), F.sum(cost).over(day).alias("expenses"))
    totals = rated.where("expense_ratio_pct is not null").select("amfi_code", "date", totals.alias("upto"))

    units = F.nanvl(F.coalesce(F.col("units"), F.lit(0.0)), F.lit(0.0))
    signed = F.when(F.col("transaction_type") == "Redemption", -units).otherwise(units)
    changes = txns.where("transaction_date is not null").groupBy("investor_id", "amfi_code", "transaction_date").agg(F.sum(signed).alias("change"))
    holding = Window.partitionBy("investor_id", "amfi_code").orderBy("transaction_date")
    held = changes.select(
        "investor_id",
        "amfi_code",
        F.sum("change").over(holding).alias("units"),
        F.greatest("transaction_date", F.lit(first)).alias("start"),
        F.least(F.date_sub(F.lead("transaction_date").over(holding), 1), F.lit(last)).alias("end"),
    ).where((F.col("units") > LEAST_UNITS) & (F.col("start") <= F.col("end")))
    held = held.withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    before = F.date_sub(F.greatest("start", F.make_date("year", F.lit(1), F.lit(1))), 1)
    end = F.least("end", F.make_date("year", F.lit(12), F.lit(31)))
    ends = F.array(F.struct(before.alias("date"), F.lit(-1).alias("sign")), F.struct(end.alias("date"), F.lit(1).alias("sign")))
    ends = as_of(held.select("investor_id", "amfi_code", "year", "units", F.inline(ends)), totals, "amfi_code", "upto", until=last)
    total = lambda c: F.sum(F.col("sign") * F.col("units") * F.col(f"upto.{c}"))
    found = ends.groupBy("investor_id", "amfi_code", "year").agg(
        F.sum(F.col("sign") * F.col("upto.days")).alias("days_held"), total("value").alias("value"), total("expenses").alias("expenses")
    )
    return found.where("days_held > 0").select(
        "investor_id", "amfi_code", "year", "days_held", (F.col("value") / F.col("days_held")).alias("average_value"), "expenses"
    )
