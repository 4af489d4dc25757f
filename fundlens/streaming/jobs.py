"""Streaming jobs.  Each processes everything available, then stops.

Run again with the same ``checkpoint_dir`` and ``output_dir`` to pick up
newly landed files: state and progress resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import clean_transaction_rows
from fundlens.session import run_dir
from fundlens.sources.payloads import flatten_nav_payload
from fundlens.streaming.sinks import batch_writer, compact_change_log, read_latest, run_to_end
from fundlens.streaming.sources import read_feed_stream, use_rocksdb_state

SIP_LAPSE_DAYS = 35


def _dirs(spark: SparkSession, job: str, output_dir: str | None, checkpoint_dir: str | None):
    base = run_dir(spark, job) if output_dir is None or checkpoint_dir is None else None
    out = output_dir or f"{base}/output"
    ckpt = checkpoint_dir or f"{base}/checkpoint"
    return out, ckpt


def _transactions(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return clean_transaction_rows(read_feed_stream(spark, source, "investor_transactions", max_files))


def kyc_alert_stream(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per transaction whose cleaned KYC status is No.

    A re-sent transaction id is dropped by the streaming deduplication state
    and the file sink commits each batch once, so every id is alerted
    exactly once across restarts.
    """
    use_rocksdb_state(spark)
    out, ckpt = _dirs(spark, "kyc_alert_stream", output_dir, checkpoint_dir)
    alerts = (
        _transactions(spark, source, max_files_per_trigger)
        .where(F.col("kyc_status") == "No")
        .dropDuplicates(["transaction_id"])
        .select("transaction_id", "investor_id", "amfi_code", "amount", "transaction_date")
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)
    return spark.read.parquet(out)


def transaction_stream_state_totals(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Running gross value and count of transactions per state."""
    use_rocksdb_state(spark)
    out, ckpt = _dirs(spark, "transaction_stream_state_totals", output_dir, checkpoint_dir)
    totals = (
        _transactions(spark, source, max_files_per_trigger)
        .dropDuplicates(["transaction_id"])
        .groupBy("state")
        .agg(F.sum("amount").alias("geographical_gross_sales"), F.count(F.lit(1)).alias("velocity"))
    )
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", ckpt)
        .foreachBatch(batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if compact:
        compact_change_log(spark, out, ["state"])
    return read_latest(spark, out, ["state"])


def transaction_stream_daily_fund_flows(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Daily inflow and outflow per fund, corrected however late rows arrive.

    There is no watermark, so no row is ever too late to count.  The state on
    disk keeps one entry per transaction id and per fund and day; every batch
    emits the corrected totals of the days it changed.
    """
    use_rocksdb_state(spark)
    out, ckpt = _dirs(spark, "transaction_stream_daily_fund_flows", output_dir, checkpoint_dir)
    rows = (
        _transactions(spark, source, max_files_per_trigger)
        .where(F.col("transaction_date").isNotNull())
        .dropDuplicates(["transaction_id"])
    )
    zero = F.lit(0.0)
    flows = rows.groupBy("amfi_code", "transaction_date").agg(
        F.sum(F.when(F.col("transaction_type").isin("SIP", "Lumpsum"), F.col("amount")).otherwise(zero)).alias("inflow"),
        F.sum(F.when(F.col("transaction_type") == "Redemption", F.col("amount")).otherwise(zero)).alias("outflow"),
        F.count(F.lit(1)).alias("transactions"),
    )
    query = (
        flows.writeStream.outputMode("update")
        .option("checkpointLocation", ckpt)
        .foreachBatch(batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if compact:
        compact_change_log(spark, out, ["amfi_code", "transaction_date"])
    return read_latest(spark, out, ["amfi_code", "transaction_date"])


def nav_payload_stream_merge(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert streamed NAV payloads into a NAV table keyed by fund and date.

    The state keeps, per (scheme_code, date), the row of the latest fetch
    (higher NAV on equal fetch times) as a struct maximum, which does not
    depend on arrival order or batch boundaries.
    """
    use_rocksdb_state(spark)
    out, ckpt = _dirs(spark, "nav_payload_stream_merge", output_dir, checkpoint_dir)
    flat = flatten_nav_payload(read_feed_stream(spark, source, "nav_payloads", max_files_per_trigger))
    valid = flat.where(F.col("date").isNotNull() & (F.col("nav") > 0))
    best = valid.groupBy("scheme_code", "date").agg(
        F.max(F.struct("fetched_at", "nav", "scheme_name", "fund_house")).alias("best")
    )
    merged = best.select(
        "scheme_code", "date", "best.nav", "best.fetched_at", "best.scheme_name", "best.fund_house"
    )
    query = (
        merged.writeStream.outputMode("update")
        .option("checkpointLocation", ckpt)
        .foreachBatch(batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if compact:
        compact_change_log(spark, out, ["scheme_code", "date"])
    return read_latest(spark, out, ["scheme_code", "date"])


# ------------------------------------------------------------ SIP lapses

def _lapses(sips: DataFrame) -> DataFrame:
    """Alerts of each investor, from the set of their SIPs (date and id).

    An id sent again counts once, with its earliest date.
    """
    ordered = sips.select("investor_id", F.array_sort("sips").alias("sips"))
    first_of_id = F.expr("filter(sips, (s, i) -> array_position(sips.transaction_id, s.transaction_id) = i + 1)")
    repeats = F.size(F.array_distinct("sips.transaction_id")) < F.size("sips")
    once = ordered.select("investor_id", F.when(repeats, first_of_id).otherwise(F.col("sips")).alias("sips"))
    gaps = F.expr(
        "transform(sips, (s, i) -> struct(s.transaction_id, s.transaction_date, "
        "datediff(s.transaction_date, get(sips, i - 1).transaction_date) AS gap_days))"
    )
    return once.select("investor_id", F.filter(gaps, lambda s: s["gap_days"] > SIP_LAPSE_DAYS).alias("alerts"))


def sip_lapse_alert_stream(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Alerts for SIPs more than 35 days after the investor's previous SIP.

    Per-investor state holds the investor's SIP dates and ids.  A batch logs
    all current alerts of every investor it has rows of, so a late row
    withdraws or raises alerts; the alert table is each investor's latest
    entry.
    """
    use_rocksdb_state(spark)
    out, ckpt = _dirs(spark, "sip_lapse_alert_stream", output_dir, checkpoint_dir)
    sips = (
        _transactions(spark, source, max_files_per_trigger)
        .where((F.col("transaction_type") == "SIP") & F.col("transaction_date").isNotNull())
    )
    sips = sips.groupBy("investor_id").agg(F.collect_set(F.struct("transaction_date", "transaction_id")).alias("sips"))
    query = (
        _lapses(sips).writeStream.outputMode("update")
        .option("checkpointLocation", ckpt)
        .foreachBatch(batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if compact:
        compact_change_log(spark, out, ["investor_id"])
    latest = read_latest(spark, out, ["investor_id"])
    return latest.select("investor_id", F.inline("alerts")).select("transaction_id", "investor_id", "transaction_date", "gap_days")
