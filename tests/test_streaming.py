"""Streaming jobs give the one-batch answer whatever the batching and restarts.

The raw feed is landed as several files in arrival order (ascending id),
plus a file of re-sent rows; the job runs on the first files, stops, and
resumes from its checkpoint when the rest have landed.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fundlens.streaming import jobs
from fundlens.streaming import jobs_sql
from tests.oracle import assert_matches_sql


TRANSACTIONS = pa.schema(
    [(c, pa.int64()) for c in ("transaction_id", "investor_id", "amfi_code")]
    + [(c, pa.string()) for c in ("transaction_date", "transaction_type", "amount_inr")]
    + [("units", pa.float64())]
    + [(c, pa.string()) for c in ("state", "kyc_status", "age_group")]
)


def _land(table, landing, start_index):
    for i, part in enumerate(table):
        path = os.path.join(landing, f"part-{start_index + i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + start_index + i, 1_700_000_000 + start_index + i))


def _transaction_slices(odd_dir, pieces=5):
    t = pq.read_table(os.path.join(odd_dir, "investor_transactions.parquet"))
    t = t.sort_by("transaction_id")
    n = t.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    slices = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(pieces)]
    resent = t.filter(pc.equal(pc.bit_wise_and(t["transaction_id"], 7), 3))
    return slices, resent


STREAM_JOBS = [
    "kyc_alert_stream",
    "transaction_stream_state_totals",
    "transaction_stream_daily_fund_flows",
    "sip_lapse_alert_stream",
]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_transaction_streams_survive_batching_and_restart(spark, odd_dir, name):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    slices, resent = _transaction_slices(odd_dir)
    job = getattr(jobs, name)
    _land(slices[:2], landing, 0)
    job(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=1)
    _land(slices[2:] + [resent], landing, 2)
    result = job(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=2)
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), odd_dir)


def test_nav_payload_merge_ignores_order_and_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    t = pq.read_table(os.path.join(odd_dir, "nav_payloads.parquet"))
    rows = [t.slice(i, 1) for i in reversed(range(t.num_rows))]
    _land(rows[:2], landing, 0)
    jobs.nav_payload_stream_merge(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=1)
    _land(rows[2:] + rows[:1], landing, 2)
    result = jobs.nav_payload_stream_merge(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=1)
    assert_matches_sql(result, jobs_sql.NAV_PAYLOAD_STREAM_MERGE, odd_dir)


def test_rerun_without_new_files_changes_nothing(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    slices, _ = _transaction_slices(odd_dir, pieces=2)
    _land(slices, landing, 0)
    first = sorted(jobs.kyc_alert_stream(spark, landing, output_dir=out, checkpoint_dir=ckpt).collect())
    again = sorted(jobs.kyc_alert_stream(spark, landing, output_dir=out, checkpoint_dir=ckpt).collect())
    assert first == again


@pytest.mark.parametrize(
    "name",
    ["transaction_stream_state_totals", "transaction_stream_daily_fund_flows", "sip_lapse_alert_stream"],
)
def test_compacted_change_logs_read_the_same(spark, odd_dir, name):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    slices, resent = _transaction_slices(odd_dir, pieces=4)
    job = getattr(jobs, name)
    _land(slices[:2], landing, 0)
    job(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=1, compact=True)
    assert os.path.isdir(os.path.join(out, "_compacted"))
    _land(slices[2:] + [resent], landing, 2)
    result = job(spark, landing, output_dir=out, checkpoint_dir=ckpt, max_files_per_trigger=1, compact=True)
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), odd_dir)


def test_daily_flows_count_rows_that_are_years_late(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    row = {"investor_id": 1, "amfi_code": 5, "transaction_type": "sip", "amount_inr": "10", "units": 1.0, "state": "Goa", "kyc_status": "yes", "age_group": None}
    days = ["2024-06-01", "2024-06-02", "2019-01-01", "2019-01-01"]
    os.makedirs(landing)
    for i, day in enumerate(days):
        _land([pa.Table.from_pylist([row | {"transaction_id": i, "transaction_date": day}], schema=TRANSACTIONS)], landing, i)
    found = jobs.transaction_stream_daily_fund_flows(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert sorted((str(r.transaction_date), r.inflow, r.transactions) for r in found.collect()) == [
        ("2019-01-01", 20.0, 2), ("2024-06-01", 10.0, 1), ("2024-06-02", 10.0, 1)
    ]


def test_lapse_alerts_are_logged_once_for_each_investor_and_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    row = {"amfi_code": 5, "transaction_type": "sip", "amount_inr": "10", "units": 1.0, "state": "Goa", "kyc_status": "yes", "age_group": None}
    sips = [(1, 1, "2024-01-01"), (2, 1, "2024-03-01"), (3, 2, "2024-01-01"), (4, 1, "2024-06-01")], [(5, 1, "2024-02-01"), (4, 1, "2024-06-01")]
    os.makedirs(landing)
    _land([pa.Table.from_pylist([row | {"transaction_id": t, "investor_id": i, "transaction_date": d} for t, i, d in part], schema=TRANSACTIONS) for part in sips], landing, 0)
    found = jobs.sip_lapse_alert_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert [(r.transaction_id, r.investor_id, str(r.transaction_date), r.gap_days) for r in found.collect()] == [(4, 1, "2024-06-01", 92)]
    assert sorted(r.investor_id for r in spark.read.parquet(out).collect()) == [1, 1, 2]
