"""Linear models fitted with MLlib and saved as named weights, so that scoring is a plain column expression."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from scorebox.functions.columns import sum_columns
from scorebox.models.store import load_parameters


def fit_weights(
    estimator: Estimator,
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
) -> dict:
    """Fit an MLlib linear estimator and return its `intercept` and `weights`."""
    vector = array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return {"intercept": model.intercept, "weights": weights}


def intercept_only_model(intercept: float) -> dict:
    """Return a fallback model for when there is not enough training data to fit weights."""
    return {"intercept": intercept, "weights": {}}


def load_linear_predictor(
    spark: SparkSession, model_path: str, features: Mapping[str, Column]
) -> Column:
    """Load a saved model and return its linear predictor as a column expression."""
    model = load_parameters(spark, model_path)
    return sum_columns(
        [
            lit(model["intercept"]),
            *(weight * features[name] for name, weight in model["weights"].items()),
        ]
    )
