"""SparkSession factory and default Spark configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs ship no custom JVM classes, and a per-session class loader slows every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # The generated method that cleans all 24 columns exceeds the JVM's JIT size limit and would
    # run about seven times slower. With this limit set, Spark splits such a codegen stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to ``spark-submit``.

    Results do not depend on this configuration, so the jobs work with any session. No job
    modifies the session passed to it.
    """
    builder = SparkSession.builder.appName("lendgauge").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
