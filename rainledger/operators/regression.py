"""Penalised linear models of station-year precipitation.

Model: Gaussian family, identity link, with an intercept and an L2 penalty applied the way
MLlib's ``GeneralizedLinearRegression`` applies it (features and label standardised):
with population covariances ``C`` of the features and ``c`` of features with the label,
and the label's population deviation ``sigma``,

    beta = (C + (lambda / sigma) * diag(C))^-1 c,    intercept = mean(y) - mean(x) . beta.

Everything a fit, a cross-validation fold or a test score needs is a sum over rows: the
count, sums of features and label, and their cross products. One Spark aggregation
grouped by split and fold yields these moments (a handful of rows whatever the data
size); models for every feature set, penalty and fold are then small linear solves, and
squared errors expand into the same moments, so no fit re-reads the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("lat", "lon", "ele", "yea")
# Feature sets compared by the model job, in report order.
FEATURE_SETS = (
    ("lat", "lon", "ele", "yea"),
    ("lat", "lon", "ele"),
    ("lat", "lon"),
    ("lat",),
    ("lon",),
    ("lat", "lon", "yea"),
)
# Penalties tried by cross-validation.
REG_PARAMS = (0.0, 0.5, 1.0)
NUM_FOLDS = 10
TRAIN_FRACTION = 0.7
DEFAULT_SEED = 2020
# Training rows: station-years since this year with at least this many observations.
TRAINING_SINCE = 1950
TRAINING_MIN_COUNT = 150

KEY_COLUMNS = ["station_id", "year", "lat", "lon", "ele"]


def set_name(features) -> str:
    return ",".join(features)


def training_rows(station_year: DataFrame, since: int = TRAINING_SINCE, min_count: int = TRAINING_MIN_COUNT) -> DataFrame:
    """Recent, well-observed station-years as model rows; rows with a null feature or label
    are dropped once here, so every feature set sees the same rows."""
    rows = station_year.where((F.col("year") >= since) & (F.col("total_count") >= min_count)).select(
        "station_id", "country", "year", "total_count",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        F.col("elevation").cast("double").alias("ele"),
        F.col("year").cast("double").alias("yea"),
        F.col("avg_value").cast("double").alias("label"))
    return rows.dropna(subset=["lat", "lon", "ele", "yea", "label"])


def assemble_features(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Pack ``features`` (in order) into a dense ``features`` vector next to the label."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(rows).select(*KEY_COLUMNS, "features", "label")


def _unit_hash(seed: int, salt: str) -> F.Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in KEY_COLUMNS])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def split_train_test(rows: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION,
                     folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (0 to folds-1, null for test rows).

    Both are hashes of the seed and the row key, so a rerun repeats them, every feature
    set shares them, and they depend neither on the label nor on row order.
    """
    is_train = _unit_hash(seed, "split") < F.lit(train_fraction)
    fold = F.floor(_unit_hash(seed, "fold") * folds).cast("int")
    return rows.withColumns({"split": F.when(is_train, F.lit("train")).otherwise(F.lit("test")),
                             "fold": F.when(is_train, fold)})


# Moments --------------------------------------------------------------------------------

@dataclass
class Moments:
    """Sums over a row set: n, sum x (k), sum y, sum x x^T (k x k), sum x y (k), sum y^2."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy,
                       self.sxx + other.sxx, self.sxy + other.sxy, self.syy + other.syy)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.sx - other.sx, self.sy - other.sy,
                       self.sxx - other.sxx, self.sxy - other.sxy, self.syy - other.syy)

    def select(self, idx: list[int]) -> "Moments":
        return Moments(self.n, self.sx[idx], self.sy, self.sxx[np.ix_(idx, idx)], self.sxy[idx], self.syy)

    @staticmethod
    def zero(k: int) -> "Moments":
        return Moments(0.0, np.zeros(k), 0.0, np.zeros((k, k)), np.zeros(k), 0.0)


def moment_table(rows: DataFrame, group_cols: list[str], features=FEATURES) -> DataFrame:
    """One aggregation: the moments of ``features`` and ``label`` per group."""
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").alias("sy"),
            F.sum(F.col("label") * F.col("label")).alias("syy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(a).alias(f"sx_{i}"))
        aggs.append(F.sum(F.col(a) * F.col("label")).alias(f"sxy_{i}"))
        for j in range(i, len(features)):
            aggs.append(F.sum(F.col(a) * F.col(features[j])).alias(f"sxx_{i}_{j}"))
    return rows.groupBy(*group_cols).agg(*aggs)


def moments_from_row(row, k: int) -> Moments:
    sxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = row[f"sxx_{i}_{j}"] or 0.0
    return Moments(row["n"] or 0.0, np.array([row[f"sx_{i}"] or 0.0 for i in range(k)]), row["sy"] or 0.0,
                   sxx, np.array([row[f"sxy_{i}"] or 0.0 for i in range(k)]), row["syy"] or 0.0)


# Fitting and scoring ----------------------------------------------------------------------

def fit(m: Moments, reg_param: float) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients from moments; None when there are no rows."""
    if m.n <= 0:
        return None
    mean_x = m.sx / m.n
    mean_y = m.sy / m.n
    cov = m.sxx / m.n - np.outer(mean_x, mean_x)
    cxy = m.sxy / m.n - mean_x * mean_y
    var_y = max(m.syy / m.n - mean_y * mean_y, 0.0)
    sigma = math.sqrt(var_y)
    if sigma == 0.0:
        beta = np.zeros(len(mean_x))
    else:
        system = cov + (reg_param / sigma) * np.diag(np.diag(cov))
        beta = np.linalg.pinv(system) @ cxy
    return float(mean_y - mean_x @ beta), beta


def squared_error(m: Moments, intercept: float, beta: np.ndarray) -> float:
    """Sum over the rows of ``m`` of (intercept + x . beta - y)^2, from the moments alone."""
    value = (m.n * intercept ** 2 + 2 * intercept * (m.sx @ beta) - 2 * intercept * m.sy
             + beta @ m.sxx @ beta - 2 * (beta @ m.sxy) + m.syy)
    return max(float(value), 0.0)


def rmse(m: Moments, model) -> float | None:
    if model is None or m.n <= 0:
        return None
    return math.sqrt(squared_error(m, *model) / m.n)


@dataclass
class SplitMoments:
    """Moments of the test part, the whole train part and each train fold."""

    test: Moments
    train: Moments
    folds: dict[int, Moments]

    def select(self, idx: list[int]) -> "SplitMoments":
        return SplitMoments(self.test.select(idx), self.train.select(idx),
                            {k: v.select(idx) for k, v in self.folds.items()})


def collect_split_moments(split_rows: DataFrame, features=FEATURES) -> SplitMoments:
    """Aggregate moments per (split, fold): one pass, a few rows back to the driver."""
    k = len(features)
    test, train, folds = Moments.zero(k), Moments.zero(k), {}
    for row in moment_table(split_rows, ["split", "fold"], features).collect():
        m = moments_from_row(row, k)
        if row["split"] == "train":
            train = train + m
            folds[row["fold"]] = m
        else:
            test = test + m
    return SplitMoments(test, train, folds)


def cross_validate(sm: SplitMoments, reg_params=REG_PARAMS, folds: int = NUM_FOLDS) -> list[tuple[float, float | None]]:
    """(reg_param, mean fold RMSE) per penalty: each fold scored by a model fitted on the
    other train folds. Empty folds are left out of the mean."""
    out = []
    for lam in reg_params:
        scores = []
        for f in range(folds):
            held = sm.folds.get(f)
            if held is None or held.n <= 0:
                continue
            score = rmse(held, fit(sm.train - held, lam))
            if score is not None:
                scores.append(score)
        out.append((float(lam), float(np.mean(scores)) if scores else None))
    return out


def choose(scores: list[tuple[float, float | None]]) -> float | None:
    """The penalty with the lowest score, ties to the smaller penalty."""
    valid = [(s, lam) for lam, s in scores if s is not None]
    return min(valid)[1] if valid else None


def predict(rows: DataFrame, features, model) -> F.Column:
    """intercept + coefficients . features, as a column expression."""
    intercept, beta = model
    expr = F.lit(float(intercept))
    for name, b in zip(features, beta):
        expr = expr + F.lit(float(b)) * F.col(name)
    return expr


def station_year_gaps(rows: DataFrame, stations: DataFrame, station_year: DataFrame) -> DataFrame:
    """Station-years without a training row, for every located station and every year of ``rows``.

    ``rows`` has training rows, ``stations`` distinct parsed stations, ``station_year`` the rollup.
    Returns the key columns, ``yea`` and ``total_count``, 0 where nothing was observed. The years
    are the only thing collected: there are no more of them than calendar years.
    """
    years = [row.year for row in rows.select("year").distinct().orderBy("year").collect()]
    located = stations.dropna(subset=["station_id", "latitude", "longitude", "elevation"]).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("elevation").alias("ele"))
    grid = located.distinct().withColumn("year", F.explode(F.array(*map(F.lit, years)).cast("array<int>")))
    counts = station_year.select("station_id", "year", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                 F.col("elevation").alias("ele"), "total_count")
    return (grid.join(rows.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").join(counts, KEY_COLUMNS, "left")
            .select(*KEY_COLUMNS, F.col("year").cast("double").alias("yea"), F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count")))
