"""Whether the composite score of a year end predicts the returns of the next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.metrics import fund_metric_values
from fundlens.operators.ranking import average_rank, fund_scorecard
from fundlens.operators.returns import align_to_benchmark


def scores_by_year_end(fund_returns: DataFrame, index_returns: DataFrame, master: DataFrame, last_year: int) -> DataFrame:
    """The scorecard of every year end up to ``last_year``, each from the returns known then.

    A return counts for the end of its own year and of all later ones.  Fund
    and year together take the fund's place, so all years share one
    aggregation.
    """
    years = F.explode(F.sequence(F.year("date"), F.lit(last_year)))
    known = fund_returns.where(F.year("date") <= last_year).withColumn("year", years)
    known = known.withColumn("amfi_code", F.struct("year", "amfi_code")).drop("year")
    metrics = fund_metric_values(align_to_benchmark(known, index_returns))
    metrics = metrics.withColumn("year", F.col("amfi_code.year")).withColumn("amfi_code", F.col("amfi_code.amfi_code"))
    names = master.select("amfi_code", "scheme_name", "expense_ratio_pct").distinct()
    return fund_scorecard(metrics.join(names, "amfi_code"), within=("year",))


def score_backtest(scores: DataFrame, yearly_returns: DataFrame, top: int = 5) -> DataFrame:
    """Per year scored, next year's mean return of all funds and of the best ones, and the rank correlation.

    ``yearly_returns`` has the ``fund_return`` of each fund and year.  Scores
    and returns are compared to nine decimals; tied funds share their mean rank.
    """
    after = yearly_returns.select("amfi_code", (F.col("year") - 1).alias("year"), F.col("fund_return").alias("next_return"))
    funds = scores.where("composite_score is not null").join(after.where("next_return is not null"), ["amfi_code", "year"])
    best = Window.partitionBy("year").orderBy(F.round("composite_score", 9).desc(), "amfi_code")
    rank = lambda c: average_rank(F.col(c), decimals=9, within=("year",))
    ranked = funds.select(
        "year", "next_return", F.row_number().over(best).alias("place"), rank("composite_score").alias("by_score"), rank("next_return").alias("by_return")
    )
    varies = (F.min("by_score") < F.max("by_score")) & (F.min("by_return") < F.max("by_return"))
    return ranked.groupBy("year").agg(
        F.count("*").alias("funds"),
        F.avg("next_return").alias("mean_return"),
        F.avg(F.when(F.col("place") <= top, F.col("next_return"))).alias("top_return"),
        F.when(varies, F.corr("by_score", "by_return")).alias("rank_correlation"),
    )
