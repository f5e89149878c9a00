"""Spark session defaults tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reuse generated code across loop iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Rendering full adaptive plans and capturing each expression's Python call site slows down short jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("yearbook").config(
        map={**DEFAULT_SPARK_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
