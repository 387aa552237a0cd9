"""Cross-validation from factors gives what fitting each fold apart gives; the better model is the one saved."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from aerocast.model import least_squares, temperature, validation
from aerocast.plans import forecasting, upkeep


def _factor(x, y):
    return np.linalg.qr(np.column_stack([np.ones(len(x)), x, y]), mode="r")


@pytest.mark.parametrize("reg_param, l1_share", [(0.1, 0.0), (0.1, 0.5), (0.01, 1.0)])
def test_penalized_fits_equal_linear_regression(spark, reg_param, l1_share):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 5)) * [1, 2, 3, 100, 0] + [0, 1, 0, 1000, 4]  # the last term is constant
    y = x @ [1, 0, 0.5, 0.01, 0] + rng.normal(size=300) * 0.3 + 7
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    spark_fit = LinearRegression(regParam=reg_param, elasticNetParam=l1_share, maxIter=1000, tol=1e-12).fit(rows)
    intercept, slopes = validation.penalized(_factor(x, y), reg_param, l1_share)
    assert intercept == pytest.approx(spark_fit.intercept, abs=1e-5)
    assert slopes == pytest.approx(spark_fit.coefficients.toArray(), abs=1e-5)
    left = y - intercept - x @ slopes
    assert validation.rmse(_factor(x, y), intercept, slopes) == pytest.approx(np.sqrt(np.mean(left ** 2)))


def test_constant_labels_and_single_folds():
    x = np.arange(12.0).reshape(6, 2) ** 2
    intercept, slopes = validation.penalized(_factor(x, np.full(6, 3.0)), 0.1, 0.5)
    assert intercept == pytest.approx(3) and not slopes.any()
    with pytest.raises(ValueError):
        validation.training_factors({0: _factor(x, x[:, 0])})


def test_products_stand_in_the_order_of_the_expansion(spark):
    values = [2.0, 3.0, 5.0, 7.0]
    rows = spark.createDataFrame([(Vectors.dense(values),)], ["features"])
    expanded = PolynomialExpansion(degree=3, inputCol="features", outputCol="poly").transform(rows).first()["poly"]
    assert np.prod(np.array([*values, 1.0])[least_squares.product_terms(4, 3)], axis=0) == pytest.approx(list(expanded))


def test_better_model_is_saved_and_scores_alike(spark, data_root, tmp_path):
    frame = forecasting.training_frame(spark, os.path.join(data_root, "sf0.001")).persist()
    folder = str(tmp_path / "model")
    for _ in range(2):  # the second run replaces the first one's model
        rows = {r["model"]: r for r in upkeep.compare_models(frame, folder).collect()}
    assert set(rows) == {"polynomial", "other"}
    saved, = [r for r in rows.values() if r["saved"]]
    assert saved["cv_rmse"] == min(r["cv_rmse"] for r in rows.values()) and saved["test_rmse"] < saved["persistence_rmse"]
    train, test = temperature.split(frame)
    loaded = PipelineModel.load(folder)
    assert forecasting.holdout_errors(loaded, test)["rmse"] == pytest.approx(saved["test_rmse"], rel=1e-12)
    assert temperature.predict(loaded, test.drop("2t_future_1h")).columns == temperature.predict(
        temperature.fit(train), test.drop("2t_future_1h")).columns

    errors = []
    for k in range(3):
        inside, outside = train.where(temperature.fold_column() != F.lit(k)), train.where(temperature.fold_column() == k)
        errors.append(forecasting.holdout_errors(temperature.fit(inside), outside)["rmse"])
    assert rows["polynomial"]["cv_rmse"] == pytest.approx(np.mean(errors), rel=1e-3)
