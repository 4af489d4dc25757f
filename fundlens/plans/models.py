"""Model-based jobs: fund style clusters and SIP lapse propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.clustering import style_clusters
from fundlens.operators.propensity import lapse_propensity
from fundlens.plans import inputs


def fund_style_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five style clusters from standardised fund metrics."""
    return style_clusters(inputs.fund_metrics(spark, source_dir))


def sip_lapse_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each active SIP investor misses the next instalment."""
    return lapse_propensity(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type"))
