"""Spark session configuration for the CLI. Library functions use the caller's session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the Python call site of every column triples the time that plans take to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load generates more than the default 100 classes, so a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "presslake") -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`, leaving master and resources to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
