"""As-of lookups: the value in force on a date, from dated observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_by_month(observed: DataFrame, key: str, value: str, until: dt.date | None = None) -> DataFrame:
    """One row per key and calendar month with the values in force during it.

    ``observed`` holds one row per key and ``date``; a value is in force until
    the next one.  ``_values`` lists (date, value), the one carried into the
    month included.  ``_until`` is the last day covered: a key's last value
    holds for its own date only, or up to ``until`` if that is later.
    """
    following = F.date_sub(F.lead("date").over(Window.partitionBy(key).orderBy("date")), 1)
    last = F.col("date") if until is None else F.greatest("date", F.lit(until))
    spans = observed.select(key, "date", F.col(value).alias("value"), F.coalesce(following, last).alias("end"))
    months = F.sequence(F.trunc("date", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    spans = spans.withColumn("_month", F.explode(months))
    return spans.groupBy(key, "_month").agg(F.collect_list(F.struct("date", "value")).alias("_values"), F.max("end").alias("_until"))


def in_force(on: str, values: str = "_values", until: str = "_until") -> Column:
    """The value on the date ``on``, read off a row of ``values_by_month`` for its month."""
    earlier = F.filter(values, lambda v: v["date"] <= F.col(on))
    return F.when(F.col(on) <= F.col(until), F.array_max(earlier)["value"])


def as_of(rows: DataFrame, observed: DataFrame, key: str, value: str, on: str = "date", until: dt.date | None = None) -> DataFrame:
    """Add ``value`` as it was on each row's ``on`` date, else the latest earlier one.

    NULL before a key's first observation, after its last one (unless ``until``
    extends it), and for unknown keys.  Rows meet the observations by key and
    month: each row joins one row of at most a month's values, a key with very
    many rows is spread over its months, and no calendar days are filled in.
    """
    table = values_by_month(observed, key, value, until)
    joined = rows.withColumn("_month", F.trunc(on, "month")).join(table, [key, "_month"], "left")
    return joined.select(*[F.col(c) for c in rows.columns], in_force(on).alias(value))
