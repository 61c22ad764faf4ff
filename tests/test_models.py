"""Models checked against brute-force NumPy refits of every fold."""

import numpy as np
import pytest

from creatorlens.operators import features as feat
from creatorlens.plans import models
from tests.helpers import assert_matches_sql, assert_rows_equal


def rows_of(spark, base):
    train = feat.labelled(models.training_frame(spark, base)).orderBy("campaign_id").collect()
    return train


def encode(train_rows, rows):
    cats = {c: sorted({(r[c] if r[c] is not None else "") for r in train_rows}) for c in feat.CATEGORICAL_FEATURES}
    num = np.array([[float(r[n] or 0.0) for n in feat.NUMERIC_FEATURES] for r in train_rows])
    means, stds = num.mean(axis=0), num.std(axis=0)
    stds = np.where(stds == 0, 1.0, stds)
    out = []
    for r in rows:
        z = (np.array([float(r[n] or 0.0) for n in feat.NUMERIC_FEATURES]) - means) / stds
        onehot = [1.0 if (r[c] if r[c] is not None else "") == lv else 0.0 for c in feat.CATEGORICAL_FEATURES
                  for lv in cats[c]]
        out.append([1.0, *z, *onehot])
    return np.array(out)


def ridge(x, y, alpha=1.0):
    pen = np.eye(x.shape[1]) * alpha
    pen[0, 0] = 0
    return np.linalg.solve(x.T @ x + pen, x.T @ y)


def brute_loo(rows, kind):
    preds = {}
    for i, r in enumerate(rows):
        train = rows[:i] + rows[i + 1:]
        y = np.array([t["label_roas"] for t in train])
        x = encode(train, train)
        xr = encode(train, [r])
        if kind == "linear":
            b = np.linalg.lstsq(x, y, rcond=None)[0]
            preds[r["campaign_id"]] = float(xr[0] @ b)
        elif kind == "ridge":
            preds[r["campaign_id"]] = float(xr[0] @ ridge(x, y))
        else:
            d = np.round(((x[:, 1:] - xr[:, 1:]) ** 2).sum(axis=1), 9)
            ids = [t["campaign_id"] for t in train]
            order = sorted(range(len(train)), key=lambda j: (d[j], ids[j]))[:min(5, len(train))]
            preds[r["campaign_id"]] = float(np.mean(y[order]))
    return preds


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fits_match_numpy(spark, request, which):
    base = request.getfixturevalue(which)
    rows = rows_of(spark, base)
    x = encode(rows, rows)
    y = np.array([r["label_roas"] for r in rows])
    lin = [r.coefficient for r in models.fit_linear_roas(spark, base).orderBy("position").collect()]
    np.testing.assert_allclose(lin, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-7, atol=1e-8)
    assert abs(np.mean(x @ np.array(lin)) - np.mean(y)) < 1e-9
    rid = [r.coefficient for r in models.fit_ridge_roas(spark, base).orderBy("position").collect()]
    np.testing.assert_allclose(rid, ridge(x, y), rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("kind,query", [("linear", models.loo_linear), ("ridge", models.loo_ridge),
                                        ("knn", models.loo_knn)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leave_one_out_matches_brute_force(spark, request, which, kind, query):
    base = request.getfixturevalue(which)
    rows = rows_of(spark, base)
    expected = brute_loo(rows, kind)
    got = {r.campaign_id: r.predicted_roas for r in query(spark, base).collect()}
    assert set(got) == set(expected)
    for cid, value in expected.items():
        assert got[cid] == pytest.approx(value, rel=1e-7, abs=1e-7), cid


def test_knn_block_search_is_exact_with_small_blocks(spark, sf001):
    from creatorlens.operators import regression

    rows = rows_of(spark, sf001)
    expected = brute_loo(rows, "knn")
    got = {r.campaign_id: r.predicted_roas
           for r in regression.loo_knn(models.training_frame(spark, sf001), 5, block=7).collect()}
    for cid, value in expected.items():
        assert got[cid] == pytest.approx(value, rel=1e-9, abs=1e-9), cid


def test_cells_are_skipped_only_without_neighbours():
    """Made-up vectors around 40 centres: few cells are visited, and no nearest neighbour lies in a skipped one."""
    from dataclasses import replace

    from creatorlens.operators.regression import Cells, FoldDistance

    rng = np.random.default_rng(3)
    z = rng.normal(size=(40, 3))[rng.integers(0, 40, 3000)] + 0.05 * rng.normal(size=(3000, 3))
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    x = np.concatenate([z, np.eye(2)[rng.integers(0, 2, 3000)]], axis=1)
    distance = FoldDistance(np.ones(3), z.sum(axis=0), (z * z).sum(axis=0), 3000, ((0, 2),), x[:, 3:].sum(axis=0))
    cells = Cells(x[:55], distance)
    cell, away = cells.place(x)
    cells = replace(cells, reach=np.array([away[cell == c].max() for c in range(55)]))
    visited = 0
    for c in range(55):
        mine = x[cell == c]
        exact = distance.between(mine, x)
        limit = np.sort(exact[:, cell == c], axis=1)[:, 5] if len(mine) > 5 else np.full(len(mine), np.inf)
        visits = cells.worth_visiting(mine, c, limit, 6)
        visits[:, c] = True
        nearest = np.argsort(exact, axis=1, kind="stable")[:, :6]
        assert np.take_along_axis(visits, cell[nearest], axis=1).all()
        visited += visits.sum()
    assert visited < 0.15 * 55 * len(x)


def test_loo_edge_cases(spark):
    """Made-up training rows: singleton objective, a level seen once, constant and duplicate columns, ties."""
    from pyspark.sql import Row

    from creatorlens.operators import regression

    base = {n: 0.0 for n in feat.NUMERIC_FEATURES}
    data = []
    for i in range(9):
        r = dict(base)
        r.update(campaign_budget_krw=1e6 * (1 + i % 3), duration_days=10.0, attributed_posts=float(5 + i),
                 distinct_posts=float(5 + i), avg_observed_engagement_count=float(i % 2))
        data.append(Row(campaign_id=f"c{i}", region="KR" if i != 4 else "JP", category=["beauty", "food"][i % 2],
                        objective="conversion" if i != 8 else "awareness", label_roas=float(i % 4) / 2, **r))
    train = spark.createDataFrame(data)
    rows = sorted([r.asDict() for r in data], key=lambda r: r["campaign_id"])
    for kind in ("linear", "ridge"):
        got = {r.campaign_id: r.predicted_roas for r in regression.loo_regression(train, kind).collect()}
        for cid, value in brute_loo(rows, kind).items():
            assert got[cid] == pytest.approx(value, rel=1e-6, abs=1e-6), (kind, cid)
    got = {r.campaign_id: r.predicted_roas for r in regression.loo_knn(train, 5, block=3).collect()}
    for cid, value in brute_loo(rows, "knn").items():
        assert got[cid] == pytest.approx(value, rel=1e-9, abs=1e-9), cid
    base_rows = {r.campaign_id: r for r in feat.loo_baselines(train).collect()}
    assert base_rows["c8"].loo_objective == base_rows["c8"].loo_global


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_baselines_metrics_and_comparison(spark, request, which):
    base = request.getfixturevalue(which)
    rows = rows_of(spark, base)
    y = np.array([r["label_roas"] for r in rows])
    n, total = len(rows), y.sum()
    preds = {"global_mean_baseline_v1": {}, "objective_mean_roas_baseline_v1": {}}
    for r in rows:
        g = (total - r["label_roas"]) / (n - 1)
        same = [t["label_roas"] for t in rows if t["objective"] == r["objective"] and t is not r]
        preds["global_mean_baseline_v1"][r["campaign_id"]] = g
        preds["objective_mean_roas_baseline_v1"][r["campaign_id"]] = np.mean(same) if same else g
    preds["linear_regression_numpy_v1"] = brute_loo(rows, "linear")
    preds["ridge_regression_numpy_v1"] = brute_loo(rows, "ridge")
    preds["knn_regression_numpy_v1"] = brute_loo(rows, "knn")
    actual = {r["campaign_id"]: r["label_roas"] for r in rows}
    expected = []
    for model, p in preds.items():
        d = np.array([p[c] - actual[c] for c in actual])
        expected.append((model, n, float(np.abs(d).mean()), float(np.sqrt((d * d).mean())), float(d.mean())))
    got = models.model_metrics(spark, base).collect()
    assert_rows_equal([tuple(r) for r in got], expected, tol=1e-7)
    order = sorted(expected, key=lambda e: (e[2], e[3], feat.CANDIDATE_ORDER.index(e[0])))
    base_m = next(e for e in expected if e[0] == "objective_mean_roas_baseline_v1")
    comp = [(i + 1, e[0], e[2], e[3], i == 0, e[2] - base_m[2], e[3] - base_m[3]) for i, e in enumerate(order)]
    assert_rows_equal([tuple(r) for r in models.compare_models(spark, base).collect()], comp, tol=1e-7)


def test_score_linear_model_uses_saved_model(spark, sf001, tmp_path):
    from creatorlens.operators import regression

    rows = rows_of(spark, sf001)
    x = encode(rows, rows)
    b = np.linalg.lstsq(x, np.array([r["label_roas"] for r in rows]), rcond=None)[0]
    scoring = feat.labelled(models.training_frame(spark, sf001)).orderBy("campaign_id").collect()
    expected = {r["campaign_id"]: round(float(encode(rows, [r])[0] @ b), 6) for r in scoring}
    got = {r.campaign_id: r.predicted_roas
           for r in models.score_linear_model(spark, sf001, model_path=str(tmp_path / "m")).collect()}
    for cid, v in expected.items():
        assert got[cid] == pytest.approx(v, abs=2e-6)
    enc, _ = regression.load_model(spark, str(tmp_path / "m"))
    flat = np.zeros(len(enc.names))
    flat[0] = 0.25
    regression.save_model(spark, str(tmp_path / "flat"), "linear_regression_numpy_v1", enc, flat)
    e2, c2 = regression.load_model(spark, str(tmp_path / "flat"))
    scored = regression.score_linear(models.training_frame(spark, sf001).withColumn(
        "scoring_snapshot_date", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("2025-12-29")), e2, c2)
    assert {r.predicted_roas for r in scored.collect()} == {0.25}
    regression.save_model(spark, str(tmp_path / "other"), "some_other_model", enc, flat)
    with pytest.raises(ValueError):
        regression.load_model(spark, str(tmp_path / "other"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(models.training_set, models.TRAINING_SET_SQL),
                                       (models.fit_encoder, models.FIT_ENCODER_SQL),
                                       (models.loo_baselines, models.LOO_BASELINES_SQL),
                                       (models.scoring_set, models.SCORING_SET_SQL)],
                         ids=["training_set", "fit_encoder", "loo_baselines", "scoring_set"])
def test_feature_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)
