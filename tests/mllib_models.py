"""The library's models fitted with MLlib, for comparison."""

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.regression import NUM_FOLDS, REG_PARAMS


def fit_glm_mllib(assembled: DataFrame, reg_param: float):
    """The same model fitted with MLlib's GeneralizedLinearRegression (Gaussian, identity)."""
    glr = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=reg_param,
                                      featuresCol="features", labelCol="label")
    return glr.fit(assembled)


def cross_validate_mllib(assembled_train: DataFrame, reg_params=REG_PARAMS, folds: int = NUM_FOLDS,
                         fold_col: str = "fold", parallelism: int = 3):
    """MLlib's own cross-validation of the same model, on rows with ``features``, ``label``
    and a ``fold`` column (0 to k-1): returns the refit model and the mean RMSE per penalty.

    Each fit scans the training rows, so this costs one pass per fold, penalty and refit;
    ``cross_validate`` gets the same scores from one aggregation.
    """
    glr = GeneralizedLinearRegression(family="gaussian", link="identity", featuresCol="features", labelCol="label")
    grid = ParamGridBuilder().addGrid(glr.regParam, [float(r) for r in reg_params]).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction")
    cv = CrossValidator(estimator=glr, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism)
    model = cv.fit(assembled_train.withColumn(fold_col, F.col(fold_col).cast("int")))
    return model, list(zip([float(r) for r in reg_params], model.avgMetrics))
