"""Model invariants: exact logistic fit, holdout quality, importances, persistence."""

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from leadlens.operators import evaluation, models
from leadlens.plans import batches, modeling, training
from leadlens.sources import tables


def _newton(X, y):
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(A @ w)))
        g = A.T @ (p - y)
        g[1:] += w[1:]
        H = (A * (p * (1 - p))[:, None]).T @ A
        H[1:, 1:] += np.eye(d)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_the_exact_minimiser(spark, sf001):
    leads = tables.leads(spark, sf001)
    coef = {r["feature"]: r["coefficient"] for r in modeling.fit_logistic(spark, sf001).collect()}
    rows = modeling.feature_matrix(spark, sf001).select("converted", "features").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["converted"] for r in rows], dtype=float)
    w = _newton(X, y)
    names = [r["name"] for r in modeling.encoded_feature_names(spark, sf001).orderBy("position").collect()]
    got = np.array([coef["__intercept__"]] + [coef[n] for n in names])
    err = np.abs(got - w)
    assert np.all((err <= 1e-4) | (err <= 1e-3 * np.abs(w)))
    assert leads.count() == len(rows)


def _auc(df):
    pairs = df.select(F.col("converted").alias("label"), F.col("lead_score").alias("score"), F.col("prediction").alias("predicted"))
    return evaluation.roc_auc(pairs).first()["auc"]


def test_candidates_share_the_holdout_and_learn(spark, sf001):
    preds = modeling.train_candidates(spark, sf001)
    split = modeling.stratified_split(spark, sf001).where("split = 'test'")
    test_ids = split.select("lead_id", "converted")
    for name in ("Logistic Regression", "Random Forest", "Gradient Boosted Trees"):
        part = preds.where(F.col("model") == name)
        assert part.select("lead_id", "converted").exceptAll(test_ids).count() == 0
        assert test_ids.exceptAll(part.select("lead_id", "converted")).count() == 0
        assert _auc(part) >= 0.72
        assert part.where("lead_score < 0 OR lead_score > 1 OR lead_score IS NULL").count() == 0


def test_forest_importances(spark, sf001):
    imp = modeling.forest_feature_importance(spark, sf001).collect()
    train = modeling.stratified_split(spark, sf001).where("split = 'train'").drop("split")
    names = set(models.fit_encoding(train).encoder.names)
    assert {r["feature"] for r in imp} == names
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6
    assert all(r["importance"] >= 0 for r in imp)
    top = [r["feature"] for r in sorted(imp, key=lambda r: r["rank"])[:5]]
    assert any(f == "num_total_touchpoints" or f.startswith("last_stage_reached_") for f in top)


def test_training_refuses_a_table_without_label(spark, sf001, tmp_path):
    with pytest.raises(ValueError):
        training.run_training(spark, tables.leads(spark, sf001).drop("converted"), str(tmp_path / "x"))


def test_logistic_fits_of_several_penalties_take_few_passes(spark, sf001, monkeypatch):
    leads = tables.leads(spark, sf001).limit(2000)
    data = models.with_label_double(models.fit_encoding(leads).features(leads).select("converted", "features")).persist()
    passes, loss_at = [], models._loss_at
    monkeypatch.setattr(models, "_loss_at", lambda *a: passes.append(1) or loss_at(*a))
    weights = (0.01, 0.1, 1.0)
    fitted = models.fit_logistics(data, weights)
    assert len(passes) <= 15
    rows = data.collect()
    A = np.array([[*r["features"], 1.0] for r in rows])
    y = np.array([r["converted"] for r in rows])
    for c, model in zip(weights, fitted):
        w = np.r_[model.coefficients.toArray(), model.intercept]
        # At the minimum the slope of penalty plus loss is zero.
        slope = c * A.T @ (1 / (1 + np.exp(-A @ w)) - y) + np.r_[w[:-1], 0.0]
        assert np.abs(slope).max() < 1e-4


def test_blocks_hold_the_matrix_without_its_zeros(spark):
    rows = [(float(i % 2), DenseVector([i / 7, *[float(j == i % 90) for j in range(90)]])) for i in range(3000)]
    data = spark.createDataFrame(rows, ["converted", "features"])
    blocks = models._blocks(data)
    stored = sum(len(r["y"]) + len(r["place"]) + len(r["value"]) for r in blocks.collect())
    assert stored < 3000 * 91 * 8 / 10
    weights = np.linspace(-1, 1, 92)
    A, y = np.array([[*x, 1.0] for _, x in rows]), np.array([label for label, _ in rows])
    p = 1 / (1 + np.exp(-A @ weights))
    loss, gradient, curvature = models._loss_at(blocks, weights)
    assert loss == pytest.approx(-np.sum(np.log(np.where(y == 1, p, 1 - p))))
    assert np.allclose(gradient, A.T @ (p - y)) and np.allclose(curvature, (A * (p * (1 - p))[:, None]).T @ A)
