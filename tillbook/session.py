"""Spark session configuration for the CLI. Library functions use the caller's session instead."""

from pyspark.sql import SparkSession

_SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached batch, like any other shuffle output.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A report or micro-batch exceeds the default codegen cache of 100 classes, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a builder with the library's default config. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_DEFAULTS)
