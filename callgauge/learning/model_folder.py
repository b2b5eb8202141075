"""Storage for trained models and their evaluation metrics."""

import json
import logging

from pyspark.sql import SparkSession

from callgauge.sources.files import Location

log = logging.getLogger(__name__)


class ModelDirectory:
    """A directory containing one or more Spark ML models and a JSON metrics file."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def model_path(self, name: str = "model") -> str:
        return (self._root / name).uri

    def report_quality(self, **metrics: object) -> None:
        """Log the figures and keep them as ``quality.json``."""
        log.info("quality of the model in %s: %s", self._root.uri, metrics)
        (self._root / "quality.json").write_text(json.dumps(metrics, indent=2))
