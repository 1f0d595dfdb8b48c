"""Model fitting from moments, checked against MLlib and against explicit per-fold refits."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mllib_models import cross_validate_mllib, fit_glm_mllib
from rainledger.operators import regression as R
from rainledger.plans import models


def synthetic_rows(spark, n=300, noise=0.0, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lat = rng.uniform(-60, 80)
        lon = rng.uniform(-180, 180)
        ele = rng.uniform(-50, 3000)
        year = rng.randint(1950, 2020)
        label = 5 + 2 * lat + 0.3 * lon + 0.01 * ele + rng.gauss(0, noise)
        rows.append((f"S{i:05d}", "CA", year, 200, lat, lon, ele, float(year), label))
    return spark.createDataFrame(rows, "station_id string, country string, year int, total_count bigint, "
                                       "lat double, lon double, ele double, yea double, label double")


def test_noise_free_fit_recovers_coefficients(spark):
    rows = synthetic_rows(spark)
    idx = [0, 1, 2]
    m = R.moments_from_row(R.moment_table(rows, []).collect()[0], 4).select(idx)
    intercept, beta = R.fit(m, 0.0)
    assert abs(intercept - 5) < 1e-6
    assert np.allclose(beta, [2, 0.3, 0.01], atol=1e-8)
    sm = R.collect_split_moments(R.split_train_test(rows)).select(idx)
    scores = R.cross_validate(sm)
    assert R.choose(scores) == 0.0
    assert scores[0][1] < 1e-6


@pytest.mark.parametrize("lam", [0.0, 0.5, 1.0])
def test_closed_form_matches_mllib(spark, lam):
    rows = synthetic_rows(spark, n=200, noise=3.0)
    features = ["lat", "lon", "yea"]
    idx = [R.FEATURES.index(f) for f in features]
    m = R.moments_from_row(R.moment_table(rows, []).collect()[0], 4).select(idx)
    intercept, beta = R.fit(m, lam)
    model = fit_glm_mllib(R.assemble_features(rows, features), lam)
    assert math.isclose(intercept, model.intercept, rel_tol=1e-6, abs_tol=1e-6)
    assert np.allclose(beta, model.coefficients.toArray(), rtol=1e-6, atol=1e-8)


def test_cross_validation_equals_explicit_refits(spark):
    rows = R.split_train_test(synthetic_rows(spark, n=250, noise=5.0)).collect()
    features = ["lat", "lon", "ele"]
    idx = [R.FEATURES.index(f) for f in features]
    df = spark.createDataFrame(rows)
    sm = R.collect_split_moments(df).select(idx)
    got = dict(R.cross_validate(sm))
    train = [r for r in rows if r.split == "train"]
    for lam in R.REG_PARAMS:
        fold_scores = []
        for k in range(R.NUM_FOLDS):
            fit_rows = [r for r in train if r.fold != k]
            held = [r for r in train if r.fold == k]
            if not held:
                continue
            x = np.array([[getattr(r, f) for f in features] for r in fit_rows])
            y = np.array([r.label for r in fit_rows])
            mx, my = x.mean(axis=0), y.mean()
            cov = (x - mx).T @ (x - mx) / len(y)
            cxy = (x - mx).T @ (y - my) / len(y)
            sigma = y.std()
            beta = np.linalg.solve(cov + (lam / sigma) * np.diag(np.diag(cov)), cxy)
            b0 = my - mx @ beta
            hx = np.array([[getattr(r, f) for f in features] for r in held])
            hy = np.array([r.label for r in held])
            fold_scores.append(math.sqrt(np.mean((b0 + hx @ beta - hy) ** 2)))
        assert math.isclose(got[lam], float(np.mean(fold_scores)), rel_tol=1e-7)


def test_split_is_reproducible_and_balanced(spark):
    rows = synthetic_rows(spark, n=2000)
    a = {(r.station_id, r.split, r.fold) for r in R.split_train_test(rows).collect()}
    b = {(r.station_id, r.split, r.fold) for r in R.split_train_test(rows.orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    train = [x for x in a if x[1] == "train"]
    assert abs(len(train) / n - 0.7) <= 4 * math.sqrt(0.21 / n)
    for k in range(10):
        share = sum(1 for x in train if x[2] == k) / len(train)
        assert abs(share - 0.1) <= 4 * math.sqrt(0.09 / len(train))
    assert all(x[2] is None for x in a if x[1] == "test")


def test_training_rows_thresholds(spark):
    sy = spark.createDataFrame(
        [("A", "CA", 1949, 200, 1.0, 2.0, 3.0, 10.0), ("B", "CA", 1950, 150, 1.0, 2.0, 3.0, 10.0),
         ("C", "CA", 1950, 149, 1.0, 2.0, 3.0, 10.0), ("D", "CA", 2000, 300, 1.0, 2.0, None, 10.0),
         ("E", "CA", None, 300, 1.0, 2.0, 3.0, 10.0)],
        "station_id string, country string, year int, total_count bigint, latitude double, longitude double, "
        "elevation double, avg_value double")
    assert [r.station_id for r in R.training_rows(sy).collect()] == ["B"]


def test_model_job_on_tables(spark, sf001):
    comparison = models.feature_set_rmse_comparison(spark, sf001).collect()
    assert len(comparison) == 6
    assert len({(r.train_rows, r.test_rows) for r in comparison}) == 1
    cv = models.cross_validated_penalty(spark, sf001).collect()
    for name in {r.feature_set for r in cv}:
        assert sum(1 for r in cv if r.feature_set == name and r.chosen) == 1
    n_test = comparison[0].test_rows
    assert models.holdout_predictions(spark, sf001).count() == 6 * n_test


def test_moment_cross_validation_equals_mllib_cross_validator(spark):
    from pyspark.ml.feature import VectorAssembler
    features = ["lat", "ele"]
    split = R.split_train_test(synthetic_rows(spark, n=160, noise=4.0, seed=11))
    train = split.where(F.col("split") == "train")
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train).select("features", "label", "fold")
    _, mllib_scores = cross_validate_mllib(assembled)
    idx = [R.FEATURES.index(f) for f in features]
    ours = R.cross_validate(R.collect_split_moments(split).select(idx))
    for (lam_a, a), (lam_b, b) in zip(ours, mllib_scores):
        assert lam_a == lam_b and math.isclose(a, b, rel_tol=1e-6)


def test_gaps_are_filled_with_the_published_coefficients(spark, sf001):
    rows = models.training_rows(spark, sf001).collect()
    terms = {(r.feature_set, r.reg_param, r.term): r.coefficient for r in models.fit_glm_coefficients(spark, sf001).collect()}
    errors = {r.feature_set: (r.test_rmse, r.reg_param) for r in models.feature_set_rmse_comparison(spark, sf001).collect()}
    best = min(errors, key=lambda name: errors[name][0])
    keys = {tuple(r[c] for c in R.KEY_COLUMNS) for r in rows}
    places = {tuple(r) for r in models.load_stations(spark, sf001).collect() if None not in tuple(r)}
    counts = {(r.station_id, r.year, r.latitude, r.longitude, r.elevation): r.total_count
              for r in models.station_year_table(spark, sf001).collect()}
    found = models.fill_station_year_gaps(spark, sf001).collect()
    expected = {(s, y, *where) for s, *where in places for y in {r.year for r in rows}} - keys
    assert {tuple(r[c] for c in R.KEY_COLUMNS) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert (r.feature_set, r.reg_param) == (best, errors[best][1])
        assert r.total_count == counts.get(tuple(r[c] for c in R.KEY_COLUMNS), 0)
        at = {"lat": r.lat, "lon": r.lon, "ele": r.ele, "yea": float(r.year)}
        estimate = sum(c * at.get(term, 1.0) for (name, lam, term), c in terms.items() if (name, lam) == (best, r.reg_param))
        assert math.isclose(r.estimate, estimate, rel_tol=1e-9, abs_tol=1e-9)


def test_no_training_rows_leave_no_estimates(spark, scratch_dir, sf0001):
    spark.read.parquet(f"{sf0001}/weather_messages.parquet").limit(0).write.parquet(f"{scratch_dir}/weather_messages.parquet")
    spark.read.parquet(f"{sf0001}/station_lines.parquet").write.parquet(f"{scratch_dir}/station_lines.parquet")
    assert models.fill_station_year_gaps(spark, scratch_dir).collect() == []
