"""SIP lapse propensity: probability that an investor misses the next instalment.

Every past SIP instalment is a training example: its features describe the
investor's rhythm up to that instalment, and its label says whether the next
instalment came more than ``lapse_days`` later (or never, once the data runs
more than ``lapse_days`` past it).  A logistic regression fitted on those
examples scores the latest instalment of each active investor: one whose
last SIP lies within ``lapse_days`` of the data's end.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

LAPSE_DAYS = 35
FEATURES = ["gap_days", "prev_gap", "mean_gap", "gap_sd", "late_share", "sip_number", "amount_ratio"]


def instalment_features(txns: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """One row per dated SIP with rhythm features and the lapse label.

    ``label`` is NULL where the outcome is not yet known (the investor's
    last SIP, within ``lapse_days`` of the data's end).  The data's end is
    one scalar (the latest SIP date), read once.

    Ordered windows run per investor and month.  What crosses a month
    boundary (the neighbouring SIPs, the position in the history and the
    running gap statistics) comes from small per-(investor, month) carry
    tables whose windows see one row per month, so an investor with a very
    large share of all SIPs is still spread over many tasks.
    """
    sips = materialize(
        txns.where((F.col("transaction_type") == "SIP") & F.col("transaction_date").isNotNull()).select(
            "investor_id",
            "transaction_id",
            "transaction_date",
            "amount",
            F.trunc("transaction_date", "month").alias("_m"),
        )
    )
    last_day = sips.agg(F.max("transaction_date")).first()[0]
    order = F.struct("transaction_date", "transaction_id")
    in_month = Window.partitionBy("investor_id", "_m").orderBy("transaction_date", "transaction_id")
    month_running = in_month.rowsBetween(Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("investor_id").orderBy("_m")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    keys = ["investor_id", "_m"]

    months = sips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("transaction_date", order).alias("_last_date"),
        F.max_by("amount", order).alias("_last_amount"),
        F.min("transaction_date").alias("_first_date"),
    )
    neighbours = months.select(
        *keys,
        F.lag("_last_date").over(by_month).alias("_prev_date"),
        F.lag("_last_amount").over(by_month).alias("_prev_amount"),
        F.lead("_first_date").over(by_month).alias("_next_month_date"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    rows = sips.select(
        "*",
        F.lag("transaction_date").over(in_month).alias("_lag_date"),
        F.lag("amount").over(in_month).alias("_lag_amount"),
        F.lead("transaction_date").over(in_month).alias("_lead_date"),
        F.row_number().over(in_month).alias("_rn"),
    ).join(neighbours, keys)
    placed = rows.select(
        *keys,
        "transaction_id",
        "transaction_date",
        "amount",
        F.datediff("transaction_date", F.coalesce("_lag_date", "_prev_date")).alias("gap"),
        F.coalesce("_lag_amount", "_prev_amount").alias("_prev_amt"),
        F.coalesce("_lead_date", "_next_month_date").alias("_next"),
        (F.col("_before") + F.col("_rn")).alias("sip_number"),
    )

    late = F.when(F.col("gap").isNotNull(), (F.col("gap") > lapse_days).cast("double"))
    gap_stats = placed.groupBy(*keys).agg(
        F.count("gap").alias("_gn"),
        F.sum("gap").alias("_gs1"),
        F.sum(F.col("gap") * F.col("gap")).alias("_gs2"),
        F.sum(late).alias("_gl"),
        F.max_by("gap", order).alias("_last_gap"),
    )
    history = gap_stats.select(
        *keys,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_c{c}") for c in ["_gn", "_gs1", "_gs2", "_gl"]],
        F.lag("_last_gap").over(by_month).alias("_prev_month_gap"),
    )
    stats = placed.select(
        "*",
        F.lag("gap").over(in_month).alias("_lag_gap"),
        F.count("gap").over(month_running).alias("_wn"),
        F.sum("gap").over(month_running).alias("_ws1"),
        F.sum(F.col("gap") * F.col("gap")).over(month_running).alias("_ws2"),
        F.sum(late).over(month_running).alias("_wl"),
    ).join(history, keys)
    n = F.col("_c_gn") + F.col("_wn")
    s1 = F.col("_c_gs1") + F.coalesce(F.col("_ws1"), F.lit(0))
    s2 = F.col("_c_gs2") + F.coalesce(F.col("_ws2"), F.lit(0))
    lates = F.col("_c_gl") + F.coalesce(F.col("_wl"), F.lit(0.0))
    prev_gap = F.when(
        F.col("_lag_gap").isNotNull(), F.col("_lag_gap")
    ).otherwise(F.col("_prev_month_gap"))
    next_gap = F.datediff("_next", "transaction_date")
    end = F.lit(last_day).cast("date")
    label = F.when(F.col("_next").isNotNull(), (next_gap > lapse_days).cast("double")).when(
        F.datediff(end, "transaction_date") > lapse_days, F.lit(1.0)
    )
    return stats.select(
        "investor_id",
        "transaction_id",
        "transaction_date",
        F.coalesce(F.col("gap"), F.lit(0)).cast("double").alias("gap_days"),
        F.coalesce(prev_gap, F.lit(0)).cast("double").alias("prev_gap"),
        F.when(n > 0, s1 / n).otherwise(F.lit(0.0)).alias("mean_gap"),
        F.when(n >= 2, F.sqrt(F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0)))).otherwise(F.lit(0.0)).alias("gap_sd"),
        F.when(n > 0, lates / n).otherwise(F.lit(0.0)).alias("late_share"),
        F.col("sip_number").cast("double").alias("sip_number"),
        F.coalesce(F.try_divide(F.col("amount"), F.col("_prev_amt")), F.lit(1.0)).alias("amount_ratio"),
        F.col("_next").isNull().alias("is_latest"),
        F.datediff(end, "transaction_date").alias("days_since"),
        label.alias("label"),
    )


def fit_lapse_model(examples: DataFrame, max_iter: int = 50):
    """Logistic regression over the labelled instalments."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(examples.where(F.col("label").isNotNull()))


def lapse_propensity(txns: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Lapse probability of every active SIP investor's next instalment."""
    examples = materialize(instalment_features(txns, lapse_days))
    model = fit_lapse_model(examples)
    active = examples.where(F.col("is_latest") & F.col("label").isNull())
    scored = model.transform(active)
    return scored.select(
        "investor_id",
        F.col("transaction_date").alias("last_sip_date"),
        F.col("sip_number").cast("bigint").alias("sip_count"),
        "mean_gap",
        F.col("days_since").alias("days_since_last"),
        vector_to_array("probability")[1].alias("lapse_probability"),
    )
