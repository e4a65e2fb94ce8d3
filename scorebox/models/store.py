"""Model persistence: parameters and evaluation metrics, stored as human-readable JSON.

Model directories are write-once. Retrain into a new directory to avoid breaking jobs that score from the old one.
"""

import json
import logging
from datetime import date

from pyspark.sql import SparkSession

from scorebox.sources.filesystem import Location

# Models are trained on data before this date and evaluated on data from this date onwards.
HELD_OUT_FROM = date(2025, 1, 1)

log = logging.getLogger(__name__)


def _write_json(spark: SparkSession, path: str, values: dict) -> None:
    Location(spark, path).create(json.dumps(values))


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(Location(spark, path).read_text())


def save_parameters(spark: SparkSession, model_path: str, **parameters: object) -> None:
    """Save model parameters. Their size must not grow with the data."""
    _write_json(spark, f"{model_path}/parameters.json", parameters)


def load_parameters(spark: SparkSession, model_path: str) -> dict:
    """Load a model's saved parameters."""
    return _read_json(spark, f"{model_path}/parameters.json")


def save_evaluation(spark: SparkSession, model_path: str, **metrics: object) -> dict:
    """Log a model's held-out metrics, save them in its directory and return them."""
    log.info("Held-out evaluation of %s: %s", model_path, metrics)
    _write_json(spark, f"{model_path}/evaluation.json", metrics)
    return metrics


def load_evaluation(spark: SparkSession, model_path: str) -> dict:
    """Load a model's saved held-out metrics."""
    return _read_json(spark, f"{model_path}/evaluation.json")
