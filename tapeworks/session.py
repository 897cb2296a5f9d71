"""SparkSession configuration for the command-line jobs."""

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with Python call site capture disabled for column expressions.

    Capturing call sites costs several JVM calls per expression, and streams rebuild their plans for every batch.
    """
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
