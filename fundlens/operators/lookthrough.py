"""Look through investors' funds to what the funds hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewer units than this are a rounding rest, not a holding.
LEAST_UNITS = 0.0005


def held_funds(positions: DataFrame, latest_nav: DataFrame) -> DataFrame:
    """Value at the latest NAV of every fund that an investor still holds."""
    held = positions.where((F.col("net_units") > LEAST_UNITS) & ~F.isnan("net_units"))
    return held.join(latest_nav, "amfi_code").select("investor_id", "amfi_code", (F.col("net_units") * F.col("latest_nav")).alias("value"))


def sector_exposure(held: DataFrame, holdings: DataFrame) -> DataFrame:
    """Money and share of every investor in each sector, by the funds' latest disclosures.

    ``held`` comes from ``held_funds``; ``holdings`` has each row once.  What a
    fund's sectors leave of its value (cash, debt, stocks without a sector)
    goes to the investor's row with a NULL sector.  Sectors are summed up for
    each fund first, so an investor's fund meets one row.
    """
    weight = F.nanvl(F.coalesce(F.col("weight_pct"), F.lit(0.0)), F.lit(0.0))
    dated = holdings.groupBy("amfi_code", "portfolio_date", "sector").agg(F.sum(weight).alias("weight"))
    latest = dated.withColumn("latest", F.max("portfolio_date").over(Window.partitionBy("amfi_code"))).where("portfolio_date = latest")
    sectors = latest.where("sector is not null").groupBy("amfi_code").agg(F.collect_list(F.struct("sector", "weight")).alias("sectors"))

    found = F.coalesce("sectors", F.array().cast(sectors.schema["sectors"].dataType))
    rest = F.aggregate(found, F.lit(100.0), lambda left, s: left - s["weight"])
    # Dealt anew, the sums by sector aren't held beside those of the positions.
    parts = held.repartition("amfi_code", "investor_id").join(sectors, "amfi_code", "left").select(
        "investor_id", "value", F.inline(F.concat(found, F.array(F.struct(F.lit(None).cast("string").alias("sector"), rest.alias("weight")))))
    )
    exposure = parts.groupBy("investor_id", "sector").agg(F.sum(F.col("value") * F.col("weight") / 100).alias("exposure"))
    # Exposures add up to the value of all funds held.
    return exposure.withColumn("share_pct", 100 * F.col("exposure") / F.sum("exposure").over(Window.partitionBy("investor_id")))
