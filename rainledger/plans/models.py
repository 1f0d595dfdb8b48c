"""The model job over a folder of weather tables: training rows from the station-year
rollup, one shared train/test split with ten folds, and penalised linear models compared
across six feature sets. Each query takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainledger.operators import regression as R
from rainledger.plans.weather import load_stations, station_year_table
from rainledger.session import cut_lineage


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-years since 1950 with at least 150 observations, as model rows."""
    return R.training_rows(station_year_table(spark, base_dir))


def _split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cut_lineage(R.split_train_test(training_rows(spark, base_dir)))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with the four features packed into one vector."""
    return R.assemble_features(training_rows(spark, base_dir))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training row assigned to train (with a fold) or test."""
    return R.split_train_test(training_rows(spark, base_dir)).select(*R.KEY_COLUMNS, "split", "fold")


def fit_glm_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients on all training rows, per feature set and penalty."""
    rows = training_rows(spark, base_dir)
    found = R.moment_table(rows, []).collect()
    total = R.moments_from_row(found[0], len(R.FEATURES))
    out = []
    for features in R.FEATURE_SETS:
        idx = [R.FEATURES.index(f) for f in features]
        for lam in R.REG_PARAMS:
            model = R.fit(total.select(idx), lam)
            if model is None:
                continue
            intercept, beta = model
            out.append((R.set_name(features), float(lam), "intercept", intercept))
            out += [(R.set_name(features), float(lam), f, float(b)) for f, b in zip(features, beta)]
    return spark.createDataFrame(out, "feature_set string, reg_param double, term string, coefficient double")


def _tuned(sm: R.SplitMoments):
    """Per feature set: its name, features, scores per penalty, chosen penalty and refit model."""
    results = []
    for features in R.FEATURE_SETS:
        idx = [R.FEATURES.index(f) for f in features]
        sub = sm.select(idx)
        scores = R.cross_validate(sub)
        lam = R.choose(scores)
        model = R.fit(sub.train, lam) if lam is not None else None
        results.append((R.set_name(features), features, scores, lam, model, sub))
    return results


def cross_validated_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ten-fold RMSE per feature set and penalty, with the chosen penalty marked."""
    sm = R.collect_split_moments(_split_rows(spark, base_dir))
    out = []
    for name, _, scores, lam, _, _ in _tuned(sm):
        out += [(name, l, s, l == lam) for l, s in scores]
    return spark.createDataFrame(out, "feature_set string, reg_param double, cv_rmse double, chosen boolean")


def holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test row scored by every feature set's tuned model."""
    rows = _split_rows(spark, base_dir)
    sm = R.collect_split_moments(rows)
    test = rows.where(F.col("split") == "test")
    # One column per feature set, then a generator: the test rows are read once.
    models = [(name, features, model) for name, features, _, _, model, _ in _tuned(sm) if model is not None]
    if not models:
        schema = T.StructType([T.StructField(c, t) for c, t in [
            ("feature_set", T.StringType()), ("station_id", T.StringType()), ("year", T.IntegerType()),
            ("lat", T.DoubleType()), ("lon", T.DoubleType()), ("ele", T.DoubleType()),
            ("prediction", T.DoubleType()), ("label", T.DoubleType())]])
        return spark.createDataFrame([], schema)
    scored = F.array(*[F.struct(F.lit(name).alias("feature_set"), R.predict(test, features, model).alias("prediction"))
                       for name, features, model in models])
    return test.select("station_id", "year", "lat", "lon", "ele", "label", F.inline(scored)).select(
        "feature_set", "station_id", "year", "lat", "lon", "ele", "prediction", "label")


def feature_set_rmse_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature set: the chosen penalty, held-out RMSE and the train and test row counts."""
    sm = R.collect_split_moments(_split_rows(spark, base_dir))
    out = []
    for name, _, _, lam, model, sub in _tuned(sm):
        out.append((name, lam, R.rmse(sub.test, model), int(sub.train.n), int(sub.test.n)))
    return spark.createDataFrame(out, "feature_set string, reg_param double, test_rmse double, train_rows bigint, test_rows bigint")


def fill_station_year_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated mean precipitation of station-years with too few observations to train on.

    The model is the feature set with the lowest held-out error at its chosen penalty, refit on all
    training rows. Without training rows that determine a model there are no estimates.
    """
    station_year = cut_lineage(station_year_table(spark, base_dir))
    rows = R.training_rows(station_year)
    sm = R.collect_split_moments(cut_lineage(R.split_train_test(rows)))
    tuned = [(R.rmse(sub.test, model), name, features, lam) for name, features, _, lam, model, sub in _tuned(sm) if model is not None]
    # With too few rows to test on, the first feature set that can be fitted serves.
    tuned.sort(key=lambda found: float("inf") if found[0] is None else found[0])
    for _, name, features, lam in tuned[:1]:
        total = R.moments_from_row(R.moment_table(rows, []).first(), len(R.FEATURES))
        model = R.fit(total.select([R.FEATURES.index(f) for f in features]), lam)
        gaps = R.station_year_gaps(rows, load_stations(spark, base_dir), station_year)
        return gaps.select(*R.KEY_COLUMNS, "total_count", R.predict(gaps, features, model).alias("estimate"),
                           F.lit(name).alias("feature_set"), F.lit(float(lam)).alias("reg_param"))
    return spark.createDataFrame([], "station_id string, year int, lat double, lon double, ele double, total_count bigint, "
                                     "estimate double, feature_set string, reg_param double")


# SQL statement of the training rows, for DuckDB over the station-year statement.
def _training_rows_sql() -> str:
    from rainledger.plans.weather import STATION_YEAR_FINAL_SQL
    return f"""
SELECT station_id, country, year, total_count, latitude AS lat, longitude AS lon, elevation AS ele,
       CAST(year AS DOUBLE) AS yea, avg_value AS label
FROM ({STATION_YEAR_FINAL_SQL})
WHERE year >= {R.TRAINING_SINCE} AND total_count >= {R.TRAINING_MIN_COUNT}
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL AND avg_value IS NOT NULL
"""


TRAINING_ROWS_SQL = _training_rows_sql()
