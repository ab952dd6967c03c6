"""Spark session configuration for the CLI. Master, memory and shuffle partitions come from ``spark-submit``."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles a few hundred classes, which the next one can reuse if they are still in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("tradelake").config(map=SPARK_CONFIG)
