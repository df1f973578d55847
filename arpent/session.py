"""SparkSession builder with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_RECOMMENDED_CONFIG = {
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "arpent", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `config` overriding the recommended configuration.

    Results do not depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"
