"""Style clusters are a k-means fixed point; lapse scores beat chance on held-out data."""

import importlib

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fundlens.operators.clustering import STYLE_FEATURES, standardise, style_clusters
from fundlens.operators.propensity import fit_lapse_model, instalment_features
from fundlens.plans.inputs import fund_metrics, transactions


def test_clusters_are_a_fixed_point(spark, odd_dir):
    metrics = fund_metrics(spark, odd_dir)
    out = style_clusters(metrics)
    z = standardise(metrics.dropna(subset=STYLE_FEATURES), STYLE_FEATURES)
    rows = z.join(out, "amfi_code").collect()
    zcols = [f"z_{f}" for f in STYLE_FEATURES]
    pts = np.array([[r[c] for c in zcols] for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert set(labels) == set(range(5))
    centers = np.array([pts[labels == k].mean(axis=0) for k in range(5)])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, [r.distance for r in rows])


def test_lapse_model_beats_chance_on_held_out_investors(spark, odd_dir):
    examples = instalment_features(transactions(spark, odd_dir)).where(F.col("label").isNotNull())
    held_out = F.xxhash64("investor_id") % 5 == 0
    model = fit_lapse_model(examples.where(~held_out))
    scored = model.transform(examples.where(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_instalment_features_match_a_per_investor_recomputation(spark, odd_dir):
    import pandas as pd

    txns = transactions(spark, odd_dir)
    got = instalment_features(txns).toPandas().set_index("transaction_id")
    sips = (
        txns.where("transaction_type = 'SIP' AND transaction_date IS NOT NULL")
        .select("investor_id", "transaction_id", "transaction_date")
        .toPandas()
        .sort_values(["investor_id", "transaction_date", "transaction_id"])
    )
    day = pd.to_datetime(sips["transaction_date"])
    grouped = sips.groupby("investor_id")
    sips["gap"] = day.groupby(sips["investor_id"]).diff().dt.days
    sips["n"] = grouped.cumcount() + 1
    sips["prev_gap"] = sips.groupby("investor_id")["gap"].shift(1)
    sips["mean_gap"] = sips.groupby("investor_id")["gap"].transform(lambda g: g.expanding().mean())
    sips["sd"] = sips.groupby("investor_id")["gap"].transform(lambda g: g.expanding().std())
    joined = sips.set_index("transaction_id").join(got, rsuffix="_got")
    assert len(joined) == len(got)
    assert np.allclose(joined["gap"].fillna(0), joined["gap_days"])
    assert (joined["n"] == joined["sip_number"]).all()
    assert np.allclose(joined["prev_gap"].fillna(0), joined["prev_gap_got"])
    assert np.allclose(joined["mean_gap"].fillna(0), joined["mean_gap_got"])
    assert np.allclose(joined["sd"].fillna(0), joined["gap_sd"], atol=1e-6)


def test_lapse_model_shuffles_only_the_columns_it_needs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("fundlens.plans.models.lapse_propensity", lambda txns: txns)
    found = importlib.import_module("fundlens.plans.models").sip_lapse_propensity(spark, odd_dir)
    assert set(found.columns) == {"transaction_id", "investor_id", "transaction_date", "transaction_type", "amount"}
